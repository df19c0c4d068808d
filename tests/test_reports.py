"""Tests for reports, using small synthetic inputs with hand-computed expected results."""

import math
import re
from datetime import timedelta

import pytest

from boxsift.operators import archives, folders, training, transfers
from boxsift.operators.skew import (
    BROADCAST_CONF_KEY,
    DEFAULT_BROADCAST_BYTES,
    join_summary,
)
from boxsift.sources.tables import SCHEMAS
from tests.awkward_tables import BASE_TIME
from tests.small_collection import URLS, build_small_dataset
from tests.support import get_executed_plan, collect_sorted_rows, create_df


def at(seconds):
    return BASE_TIME + timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def calls(spark):
    """Return a fetch journal where two URLs fail in run 1 and one of them responds in run 2. Call 2 is duplicated."""
    rows = [
        (4, 1, URLS["a1"], at(0), 200, None, 10, 5),
        *[(2, 1, URLS["b2"], at(1), None, "reset", None, 5)] * 2,
        (3, 1, URLS["e5"], at(1.5), None, "timeout", None, 5),
        (1, 1, URLS["e5"], at(5), None, "refused", None, 5),
        (5, 2, URLS["b2"], at(9), 429, None, 3, 5),
        (6, 2, "HTTP://Y.Example", at(10), 600, None, None, 5),
    ]
    return create_df(spark, rows, SCHEMAS["fetch_journal"])


@pytest.fixture(scope="module")
def entries(spark):
    """Return directory entries where the parent of entry 6 is a file and the parent of directory 7 is missing."""
    rows = [
        (1, None, "run", True, None),
        (2, 1, "images", True, None),
        (3, 2, "a.jpg", False, 0),
        (4, 2, ".stray", False, 7),
        (5, None, "loose", False, None),
        (6, 3, "under a file", False, 1),
        (7, 99, "images", True, None),
        (8, 7, "g.jpg", False, None),
    ]
    return create_df(spark, rows, SCHEMAS["dir_entries"])


def test_walk_folder_tree_returns_paths_of_files_reachable_from_a_root(entries):
    assert collect_sorted_rows(folders.walk_folder_tree(entries)) == [
        (3, 1, "run/images/a.jpg", 2, 0),
        (4, 1, "run/images/.stray", 2, 7),
        (5, 5, "loose", 0, None),
    ]


def test_reconciles_saved_images_with_catalog(spark, entries):
    assert collect_sorted_rows(
        folders.reconcile_saved_images(entries, build_small_dataset(spark).catalog)
    ) == [
        (".stray", 0, 1, "stray"),
        ("a.jpg", 2, 1, "empty"),
        ("e.jpg?s=1", 1, 0, "missing"),
        ("g.jpg", 1, 1, "present"),
    ]


def run_match_files(spark, files, listings, boxes):
    """Run ``match_files`` on ``(entry_id, name)`` files, ``(image_id, url)`` listings and ``(image_id, label)`` boxes."""
    entries = [
        (0, None, "images", True, None),
        *((entry_id, 0, name, False, 1) for entry_id, name in files),
    ]
    return folders.match_files(
        create_df(spark, entries, SCHEMAS["dir_entries"]),
        create_df(spark, listings, "image_id string, original_url string"),
        create_df(spark, boxes, "image_id string, label_name string"),
    )


@pytest.mark.parametrize("broadcast_bytes", [0, DEFAULT_BROADCAST_BYTES])
def test_match_files_handles_nulls_duplicates_and_name_collisions(
    spark, configure, broadcast_bytes
):
    configure(
        {
            BROADCAST_CONF_KEY: broadcast_bytes,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    aliases = [(n, f"alias{n}") for n in range(10, 30)]
    files = [
        (1, "one"),
        (1, "one"),
        (1, "shared"),
        (2, "bare"),
        (3, "stray"),
        (4, None),
        (5, ""),
        *aliases,
    ]
    listings = [
        ("a", "x/one"),
        ("a", "y/one"),
        ("a", "x/shared"),
        ("b", "x/shared"),
        ("many", "x/shared"),
        ("c", "bare"),
        ("b", "x/"),
        (None, "x/stray"),
        ("a", None),
        ("d", "x/unsaved"),
        *(("many", name) for _, name in aliases),
    ]
    boxes = [
        ("a", "cat"),
        ("a", "cat"),
        ("a", "dog"),
        ("a", None),
        ("b", None),
        ("d", "cat"),
        (None, "cat"),
        ("many", "cat"),
        ("many", "owl"),
        ("many", "owl"),
        ("many", None),
    ]
    assert collect_sorted_rows(run_match_files(spark, files, listings, boxes)) == [
        *[(1, "one", 1, "a", 4, 2)] * 2,
        (1, "shared", 3, None, 9, 3),
        (2, "bare", 1, "c", 0, 0),
        (3, "stray", 0, None, 0, 0),
        (4, None, 0, None, 0, 0),
        (5, "", 1, "b", 1, 0),
        *((*alias, 1, "many", 4, 2) for alias in aliases),
    ]


def test_match_files_handles_empty_tables(spark):
    assert collect_sorted_rows(run_match_files(spark, [(1, "one")], [], [])) == [
        (1, "one", 0, None, 0, 0)
    ]
    assert (
        collect_sorted_rows(
            run_match_files(spark, [], [("a", "x/one")], [("a", "cat")])
        )
        == []
    )


@pytest.mark.parametrize("n_names, counted_first", [(2, False), (20, True)])
def test_boxes_are_preaggregated_only_when_image_has_many_file_names(
    spark, configure, monkeypatch, n_names, counted_first
):
    plans = []

    def spy_join_summary(df, summary, *args):
        plans.append(get_executed_plan(summary))
        return join_summary(df, summary, *args)

    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(folders, "join_summary", spy_join_summary)
    files = [(n + 1, f"{n}.jpg") for n in range(n_names)]
    listings = [("b", "0.jpg"), *(("a", name) for _, name in files)]
    run_match_files(
        spark, files, listings, [("a", "cat"), ("a", "dog"), ("b", "cat")] * 5
    )
    assert "ShuffledHashJoin [image_id" in plans[-1]
    assert (
        bool(re.search(r"hashpartitioning\(image_id#\d+, label_name", plans[-1]))
        == counted_first
    )


def test_box_label_join_uses_skew_join_for_hot_image(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    images = create_df(
        spark,
        [(str(n), f"{n}.jpg") for n in range(100)],
        "image_id string, file_name string",
    )
    boxes = spark.range(60_000, numPartitions=8).selectExpr(
        "string(id % 2 * id) image_id", "string(id) label_name"
    )
    label_counts = (
        folders._join_box_labels(images, boxes)
        .groupBy("file_name", "label_name")
        .sum("count")
    )
    assert "ShuffledHashJoin(skew=true)" in get_executed_plan(label_counts)


def test_audits_archive_listings(spark):
    listings = {
        "sound": [
            "Size Packed Name",
            "....A 100 40 a 1 2 b.jpg",
            "....A 20 5 c.jpg",
            "120 45 2 files",
        ],
        "cut off": ["....A 100 40 a.jpg", "....A 20 5 c.jpg"],
        "broken": ["Cannot open the archive"],
    }
    lines = [(name, "list", text) for name, texts in listings.items() for text in texts]
    lines.append(("other", "extract", "1 2 "))
    lines_df = create_df(
        spark, [(n, *line) for n, line in enumerate(lines)], SCHEMAS["archive_lines"]
    )
    assert collect_sorted_rows(archives.audit_listings(lines_df)) == [
        ("broken", 0, 0, 0, None, None, "unreadable"),
        ("cut off", 1, 100, 40, 20, 5, "mismatch"),
        ("sound", 2, 120, 45, 120, 45, "ok"),
    ]


def test_converts_cumulative_block_counts_to_deltas(spark):
    rows = [
        (3, 1, at(0), 2, 100, -1),
        *[(1, 1, at(1), 5, 100, 900)] * 2,
        (2, 1, at(1), None, None, None),
    ]
    assert collect_sorted_rows(
        transfers.cumulative_to_delta(
            create_df(spark, rows, SCHEMAS["transfer_reports"])
        )
    ) == [(1, 1, 300, 500, 900), (2, 1, -4, 496, 900), (3, 1, 200, 200, None)]


def test_batches_roll_up_to_epochs(spark):
    rows = [
        (1, 1, at(0), "batch_end", 0, (1, 99, 9), {"size": 32.0, "loss": 0.9}, None),
        (
            2,
            1,
            at(1),
            "batch_end",
            0,
            (1, 99, 9),
            {"size": math.inf, "loss": 0.5, "acc": math.nan, "batch": 1.0},
            None,
        ),
        (3, 1, at(2), "batch_end", 0, (1, 65, 32), {}, None),
        (4, 1, at(3), "epoch_end", 0, (1, 65, 32), {"loss": 0.1}, None),
        (5, 1, at(4), "batch_end", 1, (1, 65, 0), None, None),
    ]
    assert collect_sorted_rows(
        training.epoch_rollup(create_df(spark, rows, SCHEMAS["training_logs"]))
    ) == [
        (1, 0, 3, 34, 3, ["acc", "loss"], 0.5, None),
        (1, 1, 1, 1, None, [], None, None),
    ]
