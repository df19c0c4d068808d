"""Tests for export output files and rerun behavior."""

import csv
import gzip
import json
import random
from dataclasses import replace
from pathlib import Path

import pytest

from boxsift import cli
from boxsift.operators.export import (
    download_manifest,
    export,
    export_requests,
    export_subset,
    link_files_to_boxes,
    resume_from_journal,
)
from boxsift.operators.fetch import Fetcher, VirtualClock
from boxsift.operators.selection import Selection, Subset, UnknownCategoriesError
from boxsift.operators.waves import WaveScheduler
from boxsift.sources.dataset import AmbiguousColumnsError
from boxsift.sources.stores import BatchTable, KeyedTable
from boxsift.sources.tables import SCHEMAS, table_path
from boxsift.sources.transports import function_transport
from tests.awkward_tables import BASE_TIME
from tests.small_collection import (
    BOXES,
    CLASSES,
    URLS,
    RecordingNetwork,
    build_small_dataset,
)
from tests.support import collect_sorted_rows, create_df


@pytest.fixture
def network(tmp_path):
    return RecordingNetwork(tmp_path)


@pytest.fixture
def out(tmp_path):
    return tmp_path / "new" / "kick off [1]"


@pytest.fixture
def csv_files(tmp_path):
    tables = {
        "classes.csv": CLASSES,
        "boxes.csv.gz": [
            ("Side", "ImageID", "LabelName"),
            *((f"0{n}", *box) for n, box in enumerate(BOXES)),
        ],
        "catalog.csv": [
            ("ImageID", "OriginalURL", "Title"),
            *((*image, 'a "b",\nc') for image in URLS.items()),
        ],
    }
    for name, rows in tables.items():
        with (gzip.open if name.endswith(".gz") else open)(
            tmp_path / name, "wt", newline=""
        ) as file:
            csv.writer(file).writerows(rows)
    return [str(tmp_path / name) for name in tables]


def images(savepath: Path) -> dict[str, str]:
    return {file.name: file.read_text() for file in savepath.glob("images/*")}


def read_box_export(savepath: Path) -> tuple[list[str], list[list[str]]]:
    parts = [
        list(csv.reader(part.open(newline="")))
        for part in savepath.glob("bbox/bbox_data.csv/part-*")
    ]
    assert len({tuple(part[0]) for part in parts}) == 1
    return parts[0][0], sorted(row for part in parts for row in part[1:])


def labels(savepath: Path) -> list[str]:
    return (savepath / "bbox/label_data.csv").read_text().splitlines()


def run(spark, savepath, fetcher, *selection_args):
    return export_subset(
        Subset(build_small_dataset(spark), Selection(*selection_args)),
        str(savepath),
        fetcher,
    )


def manifest(spark, urls):
    return create_df(spark, list(enumerate(urls)), "pos bigint, original_url string")


def test_exports_from_csv_files(spark, csv_files, network, out):
    outcomes_df = export(
        spark,
        *csv_files,
        ["Person", "Football"],
        savepath=str(out),
        fetcher=network.fetcher(),
    )

    assert collect_sorted_rows(outcomes_df, "pos", "image_id", "outcome") == [
        (0, "a1", "overwritten"),
        (1, "b2", "saved"),
        (2, "e5", "saved"),
    ]
    assert images(out) == {"a.jpg": URLS["b2"], "e.jpg?s=1": URLS["e5"]}
    assert labels(out) == [
        ",Category,LabelName",
        "0,Person,/m/person",
        "1,Football,/m/ball",
    ]
    header, rows = read_box_export(out)
    assert header == ["ImageID", "Side", "LabelName", "OriginalURL", "Title"]
    assert len(rows) == 10 and rows[0] == [
        "a1",
        "00",
        "/m/ball",
        URLS["a1"],
        'a "b",\nc',
    ]
    assert ["d4", "06", "/m/ball", "", ""] in rows


def test_invalid_export_fails_before_fetching_or_writing_output(
    spark, csv_files, network, out
):
    with pytest.raises(UnknownCategoriesError, match="'Cat', 'dog'"):
        export(
            spark,
            *csv_files,
            ["Cat", "Dog", "dog"],
            savepath=str(out),
            fetcher=network.fetcher(),
        )
    Path(csv_files[2]).write_text("ImageID,OriginalURL,Side\na1,u,x\n")
    with pytest.raises(AmbiguousColumnsError, match="Side"):
        export(spark, *csv_files, savepath=str(out), fetcher=network.fetcher())
    assert network.take_calls() == [] and [path.name for path in out.iterdir()] == [
        "inputs"
    ]

    export(
        spark,
        *csv_files,
        savepath=str(out),
        fetcher=network.fetcher(),
        may_share=["Side"],
    )
    assert read_box_export(out)[0] == [
        "ImageID",
        "Side_x",
        "LabelName",
        "OriginalURL",
        "Side_y",
    ]
    assert len(labels(out)) == 1 + len(CLASSES)


def test_rerun_fetches_only_urls_without_a_response(spark, network, out):
    first_run_df = run(spark, out, network.fetcher({URLS["b2"]: None, URLS["e5"]: 404}))
    assert dict(collect_sorted_rows(first_run_df, "image_id", "outcome")) == {
        "a1": "saved",
        "b2": "unreachable",
        "e5": "http_error",
        "f6": "bad_name",
    }
    assert network.take_calls() == [
        URLS["a1"],
        *[URLS["b2"]] * 3,
        URLS["e5"],
        URLS["f6"],
    ]
    assert images(out) == {"a.jpg": URLS["a1"]}

    run(spark, out, network.fetcher())
    assert network.take_calls() == [URLS["b2"]]
    assert images(out) == {"a.jpg": URLS["b2"]}

    run(spark, out, network.fetcher())
    assert network.take_calls() == []
    stored_outcomes_df = BatchTable(spark, str(out / "receipts/outcomes")).read()
    assert dict(collect_sorted_rows(stored_outcomes_df, "image_id", "outcome")) == {
        "a1": "overwritten",
        "b2": "saved",
        "e5": "http_error",
        "f6": "bad_name",
    }


def test_later_export_overwrites_conflicting_files_and_csvs(spark, network, out):
    run(spark, out, network.fetcher(), ["Football"])
    assert network.take_calls() == [URLS["a1"], URLS["e5"]]

    run(spark, out, network.fetcher(), ["Person"], "sum", 2)
    assert network.take_calls() == [URLS["b2"]]
    assert images(out) == {"a.jpg": URLS["b2"], "e.jpg?s=1": URLS["e5"]}
    assert labels(out)[1:] == ["0,Person,/m/person"]
    assert [row[1] for row in read_box_export(out)[1]] == ["/m/person"] * 6

    run(spark, out, network.fetcher(), ["Football"])
    assert network.take_calls() == [URLS["a1"]]
    assert images(out)["a.jpg"] == URLS["a1"]


def test_interruption_loses_only_the_in_progress_wave(spark, network, out, monkeypatch):
    urls = [f"https://x.example/{n}.jpg" for n in range(30)]
    fetcher = network.fetcher(waves=WaveScheduler(rows=10))
    original_upsert = KeyedTable.upsert

    def interrupt_third_upsert(table, df):
        if table.batches.n_batches() == 2:
            raise InterruptedError
        return original_upsert(table, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", interrupt_third_upsert)
        download_manifest(manifest(spark, urls), str(out), fetcher)
    first_run_calls = network.take_calls()
    download_manifest(manifest(spark, urls), str(out), fetcher)
    assert 0 < len(first_run_calls) < 30 and sorted(
        first_run_calls + network.take_calls()
    ) == sorted(urls)
    assert len(images(out)) == 30


def test_write_errors_are_nonfatal_and_rerun_retries_only_failed_files(
    spark, network, out
):
    manifest_df = manifest(spark, ["x/a", "x/b", "x/c", "y/c", "x/d", "y/d"])
    for name in "bc":
        (out / "images" / name).mkdir(parents=True)
    first_run_rows = collect_sorted_rows(
        download_manifest(manifest_df, str(out), network.fetcher()),
        "pos",
        "outcome",
        "error_text",
    )
    assert [row[1] for row in first_run_rows] == [
        "saved",
        *["write_error"] * 3,
        "overwritten",
        "saved",
    ]
    assert all(
        (outcome == "write_error") == bool(error_text)
        for _, outcome, error_text in first_run_rows
    )

    network.take_calls()
    for name in "bc":
        (out / "images" / name).rmdir()
    original_inodes = {name: (out / "images" / name).stat().st_ino for name in "ad"}
    download_manifest(manifest_df, str(out), network.fetcher())
    assert network.take_calls() == ["x/b"] and images(out) == {
        "a": "x/a",
        "b": "x/b",
        "c": "y/c",
        "d": "y/d",
    }
    assert {
        name: (out / "images" / name).stat().st_ino for name in "ad"
    } == original_inodes


def test_rerun_checks_file_sizes_and_verifies_contents_only_when_enabled(
    spark, network, out
):
    manifest_df = manifest(spark, ["x/a", "x/b"])
    download_manifest(manifest_df, str(out), network.fetcher())
    network.take_calls()
    (out / "images/a").write_text("bad")
    (out / "images/b").write_text("")
    for verify, expected_calls in (False, ["x/b"]), (True, ["x/a"]):
        download_manifest(manifest_df, str(out), network.fetcher(verify_files=verify))
        assert network.take_calls() == expected_calls


def test_streams_large_response_bodies_to_files(spark, out):
    transport = function_transport(
        lambda url: (200, (bytes(1 << 20) for _ in range(int(url.split("/")[0]))))
    )
    manifest_df = manifest(spark, ["257/a", "1/b", "33/b"])
    outcomes_df = download_manifest(
        manifest_df, str(out), Fetcher(transport, clock=VirtualClock)
    )
    assert collect_sorted_rows(outcomes_df, "pos", "outcome") == [
        (0, "saved"),
        (1, "overwritten"),
        (2, "saved"),
    ]
    assert {file.name: file.stat().st_size >> 20 for file in out.glob("images/*")} == {
        "a": 257,
        "b": 33,
    }
    assert [
        file.stat().st_size >> 20 for file in out.glob("receipts/bodies/[!.]*")
    ] == [33]


def test_exports_and_links_custom_tables_from_configured_paths(
    spark, network, out, tmp_path, configure, monkeypatch
):
    monkeypatch.setattr("boxsift.sources.storage._STORES_WITHOUT_FOLDERS", ["local"])
    tables = {
        "classes": (CLASSES, "LabelName string, Category string"),
        "annotations": (BOXES, "`photo.key` string, LabelName string"),
        "catalog": (URLS.items(), "`photo.key` string, OriginalURL string"),
    }
    for role, (rows, schema) in tables.items():
        create_df(spark, rows, schema).coalesce(1).write.parquet(
            str(tmp_path / f"{role}.parquet")
        )
        configure({f"spark.boxsift.input.{role}": str(tmp_path / f"{role}.parquet")})
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_temp_tables = set(checkpoint_dir.glob("table-*"))
    column_mapping = {"image_id": "photo.key"}
    export(
        spark,
        categories=["Person"],
        savepath=str(out),
        fetcher=network.fetcher(),
        columns=column_mapping,
    )
    assert set(checkpoint_dir.glob("table-*")) == existing_temp_tables
    assert read_box_export(out)[0] == ["photo.key", "LabelName", "OriginalURL"]
    assert collect_sorted_rows(
        link_files_to_boxes(spark, str(out)).drop("body_md5")
    ) == [("a.jpg", URLS["b2"], 1, 3), ("e.jpg?s=1", URLS["e5"], 1, 0)]


def test_preserves_unusual_file_names_and_prevents_path_traversal(spark, network, out):
    valid_names = [".hidden", "_x", "a b:c?d=%2F#e", "x.gz", "..\\up", "é" * 127, "..."]
    urls = [
        f"https://x.example/../{name}"
        for name in [*valid_names, "", ".", "..", "é" * 128, "nul\0"]
    ]
    outcomes_df = download_manifest(manifest(spark, urls), str(out), network.fetcher())
    assert [
        outcome for _, outcome in collect_sorted_rows(outcomes_df, "pos", "outcome")
    ] == ["saved"] * 7 + ["bad_name"] * 5
    assert images(out) == dict(zip(valid_names, urls))
    assert list(out.parent.iterdir()) == [out]


def test_resume_skips_urls_with_a_journaled_response(spark, network, out):
    journal_rows = [
        (1, 1, URLS["a1"], BASE_TIME, 500, None, 9, 1),
        (2, 1, URLS["e5"], BASE_TIME, None, "reset", None, 1),
    ]
    journal_df = create_df(spark, journal_rows, SCHEMAS["fetch_journal"])
    result = resume_from_journal(
        Subset(build_small_dataset(spark), Selection(["Football"])),
        journal_df,
        str(out),
        network.fetcher(),
    )
    assert collect_sorted_rows(result, "origin", "new_calls", "http_status") == [
        ("fetched", 1, 200),
        ("journal", 0, 500),
    ]
    assert network.take_calls() == [URLS["e5"]]
    assert list(images(out)) == ["e.jpg?s=1"] and len(read_box_export(out)[1]) == 4


@pytest.mark.parametrize("finished, remaining", [("a1", "b2"), ("b2", "a1")])
def test_resume_resolves_file_name_collision_to_later_url_regardless_of_fetch_order(
    spark, network, out, finished, remaining
):
    (out / "images").mkdir(parents=True)
    n_bytes = (out / "images/a.jpg").write_text(URLS[finished])
    journal_df = create_df(
        spark,
        [(1, 1, URLS[finished], BASE_TIME, 200, None, n_bytes, 1)],
        SCHEMAS["fetch_journal"],
    )
    subset = Subset(build_small_dataset(spark), Selection(["Person"], ndata=2))
    result = resume_from_journal(subset, journal_df, str(out), network.fetcher())
    assert collect_sorted_rows(result, "origin", "original_url") == [
        ("fetched", URLS[remaining]),
        ("journal", URLS[finished]),
    ]
    assert network.take_calls() == [URLS[remaining]] and images(out) == {
        "a.jpg": URLS["b2"]
    }


def test_exports_each_valid_request_to_own_directory_and_deduplicates_fetches(
    spark, network, out
):
    requests = [
        (1, "inter", ["Football", "Person"], None, "same"),
        (2, "sum", ["Person"], None, "same"),
        (3, "sum", ["Cat"], None, "refused"),
        (4, None, ["Kite"], None, "../../up"),
    ]
    dataset = build_small_dataset(spark)
    classes_df = dataset.classes.union(
        create_df(spark, [(9, "/m/kite", "Kite")], SCHEMAS["class_descriptions"])
    )
    dataset = replace(dataset, classes=classes_df)
    report_df = export_requests(
        dataset,
        create_df(spark, requests, SCHEMAS["subset_requests"]),
        str(out),
        network.fetcher(),
    )

    assert collect_sorted_rows(report_df) == [
        (1, False, 2, 2),
        (2, False, 3, 2),
        (3, True, None, None),
        (4, False, 0, 0),
    ]
    assert network.take_calls() == [URLS["a1"], URLS["b2"], URLS["e5"]]
    assert sorted(path.name for path in out.glob("[0-9]*")) == [
        "1_same",
        "2_same",
        "4__up",
    ]
    assert images(out / "1_same") == {"a.jpg": URLS["a1"], "e.jpg?s=1": URLS["e5"]}
    assert images(out / "2_same") == {"a.jpg": URLS["b2"], "e.jpg?s=1": URLS["e5"]}
    assert labels(out / "1_same") == [
        ",Category,LabelName",
        "0,Football,/m/ball",
        "1,Person,/m/person",
    ]
    assert [
        len(read_box_export(out / folder)[1]) for folder in ("1_same", "2_same")
    ] == [10, 6]
    stored_bodies_df = (
        BatchTable(spark, str(out / "receipts/calls")).read().where("body IS NOT NULL")
    )
    assert collect_sorted_rows(stored_bodies_df, "original_url") == [
        (URLS["a1"],),
        (URLS["b2"],),
    ]
    assert read_box_export(out / "4__up") == (read_box_export(out / "1_same")[0], [])


def test_cli_export_show_and_run_commands(
    spark, data_root, out, tmp_path, capsys, caplog
):
    tables = {
        "classes": "class_descriptions",
        "annotations": "box_annotations",
        "catalog": "image_catalog",
        "responses": "web_responses",
    }
    command = [
        "export",
        f"--savepath={out}",
        *(
            f"--{option}={table_path(data_root / 'sf0.001', name)}"
            for option, name in tables.items()
        ),
    ]

    assert cli.main([*command, "--category", "Unicorn"]) == 2
    assert "'Unicorn'" in capsys.readouterr().err and not out.exists()

    subset_args = [
        "--category",
        "Football",
        "--category",
        "Person",
        "--type",
        "inter",
        "--ndata",
        "-1",
    ]
    assert cli.main([*command, *subset_args]) == 0
    assert f"saved: {len(list(out.glob('images/*')))}" in capsys.readouterr().out

    assert cli.main(["show", str(out / "receipts/outcomes"), "--where", "pos = 0"]) == 0
    assert "original_url" in capsys.readouterr().out

    assert (
        cli.main(
            [
                "run",
                "map_values",
                str(data_root / "sf0.001"),
                "--output",
                str(tmp_path / "titles"),
            ]
        )
        == 0
    )
    assert (
        f"'n_values': {spark.read.parquet(str(tmp_path / 'titles')).count()}"
        in caplog.text
    )
