"""Tests for file I/O, staging, persistent tables and the shared scratch directory."""

import gzip
import hashlib
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col
from boxsift.sources.files import scan_files, with_file_digest
from boxsift.sources.scratch import (
    materialize,
    new_scratch_folder,
    get_shared_folder,
    temporary_tables,
)
from boxsift.sources.staging import stage_files
from boxsift.sources.storage import Storage
from boxsift.sources.stores import BatchTable, KeyedTable
from tests.support import collect_sorted_rows, create_df


def test_file_overwrite_is_atomic(tmp_path):
    def failing_download():
        yield b"half"
        raise ConnectionError

    Storage().write(f"file:{tmp_path}", "images/a.jpg", [b"old"])
    with pytest.raises(ConnectionError):
        Storage().write(f"file:{tmp_path}", "images/a.jpg", failing_download())
    assert [file.read_bytes() for file in tmp_path.rglob("*") if file.is_file()] == [
        b"old"
    ]


@pytest.mark.parametrize(
    "path", ["../a", "images/../../a", "/a", "images/", "images/."]
)
def test_write_requires_file_path_inside_root(tmp_path, path):
    with pytest.raises(ValueError):
        Storage().write(f"file:{tmp_path}/root", path, [b""])


def test_scan_files_includes_hidden_empty_and_special_character_files(spark, tmp_path):
    files = {
        "top": b"1",
        ".hidden/_a/empty": b"",
        "a b/c:d/e%20f#?": b"22",
        "x/y/z/w.gz": b"not compressed",
    }
    for path, content in files.items():
        Storage().write(f"file:{tmp_path}", path, [content])
    (tmp_path / ".partial/left-by-a-lost-task").write_bytes(b"ha")
    listing_df = with_file_digest(scan_files(spark, str(tmp_path)), "uri")
    assert collect_sorted_rows(listing_df, "path", "n_bytes", "file.md5") == sorted(
        (path, len(content), hashlib.md5(content).hexdigest())
        for path, content in files.items()
    )


def test_staging_skips_existing_files(spark, tmp_path):
    files_df = create_df(
        spark, [("u", "a/1.csv"), ("u", "a/2.csv")], "url string, staged_path string"
    )
    assert (
        stage_files(
            files_df.where("staged_path = 'a/1.csv'"),
            str(tmp_path),
            lambda row: [b"fir", b"st"],
        )
        == 1
    )
    assert stage_files(files_df, str(tmp_path), lambda row: [b"second"]) == 1
    assert [file.read_bytes() for file in sorted(tmp_path.glob("a/*"))] == [
        b"first",
        b"second",
    ]


def test_directory_is_moved_file_by_file_on_object_stores(tmp_path, monkeypatch):
    monkeypatch.setattr("boxsift.sources.storage._STORES_WITHOUT_FOLDERS", ["local"])
    for path in ("old/a", "old/b/c"):
        Storage().write(f"file:{tmp_path}", path, [b""])
    Storage().move(f"file:{tmp_path}/old", f"file:{tmp_path}/new/place")
    assert sorted(
        str(file.relative_to(tmp_path))
        for file in tmp_path.rglob("*")
        if file.is_file()
    ) == ["new/place/a", "new/place/b/c"]


def test_scratch_folder_is_under_session_checkpoint_dir(spark):
    assert new_scratch_folder(spark, "x").startswith(
        f"file:{spark.conf.get('spark.checkpoint.dir')}/x-"
    )


def test_temporary_tables_deletes_only_tables_created_in_context(spark):
    outer_df = materialize(spark.range(1))
    with temporary_tables():
        [file] = materialize(outer_df.coalesce(1)).inputFiles()
        assert Storage().exists(file)
    assert not Storage().exists(file) and collect_sorted_rows(outer_df) == [(0,)]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_batch_writes_are_idempotent_and_atomic(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    assert collect_sorted_rows(table.read()) == []
    table.append(spark.range(2), "first")
    table.append(spark.range(9), "first")
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(9).where(assert_true(col("id") < 8, "lost").isNull()), "second"
        )
    snapshot_df = table.read()
    assert collect_sorted_rows(snapshot_df) == [(0,), (1,)]

    table.replace(spark.range(5, 6), "second")
    assert (
        collect_sorted_rows(BatchTable(spark, str(tmp_path)).read()),
        collect_sorted_rows(snapshot_df),
    ) == ([(5,)], [(0,), (1,)])
    assert any(".first." in folder for folder in table.superseded())


def test_upserts_are_correct_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], "key int, value int", compact_at=2
    )
    expected = {}
    for updates in ({1: 1, 2: 1}, {2: None, 3: 2}, {1: 3}, {3: 4}, {2: 5}):
        table.upsert(create_df(spark, updates.items(), "key int, value int"))
        expected |= updates
        assert (
            collect_sorted_rows(table.read()) == sorted(expected.items())
            and table.batches.n_batches() <= 2
        )
