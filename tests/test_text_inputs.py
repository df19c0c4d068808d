"""Tests for CSV and delimited text inputs. The malformed files are synthetic test data."""

import csv
import io
import random

import pytest
from boxsift.sources.records import (
    split_records,
    scan_records,
    transfer_totals,
    write_records,
)
from tests.support import collect_sorted_rows, create_df


def parse_ordered_fields(files, layout):
    records_df = files.records(layout).where("record_no IS NOT NULL")
    return [row.fields for row in records_df.orderBy("file_id", "record_no").collect()]


@pytest.mark.parametrize("delimiter", ["\0", "\n", "|", ".*", "\\", "→"])
def test_records_are_counted_and_round_trip_byte_for_byte(spark, tmp_path, delimiter):
    records_by_file = [[], [""], ["a", "", "é\r"], [str(n) for n in range(23)]]
    texts = [
        delimiter.join(records) + delimiter * (n % 2)
        for n, records in enumerate(records_by_file)
    ]
    files_df = create_df(spark, list(enumerate(texts)), "file_id int, file_text string")

    expected = [
        (n, record_no, text)
        for n, records in enumerate(records_by_file)
        for record_no, text in enumerate(records, 1)
    ]
    assert (
        collect_sorted_rows(
            split_records(files_df, delimiter), "file_id", "record_no", "record_text"
        )
        == expected
    )
    assert collect_sorted_rows(transfer_totals(files_df, [], delimiter)) == [
        (4, len(expected), len("".join(texts).encode()))
    ]

    write_records(
        split_records(files_df, delimiter, keep_empty_files=True).repartition(3),
        str(tmp_path),
    )
    assert [(tmp_path / str(n)).read_bytes().decode() for n in range(4)] == texts


def test_large_file_is_written_as_single_file(spark, tmp_path):
    texts = ["a\nb", "line\n" * 120_000, "c"]
    records_df = split_records(
        create_df(spark, enumerate(texts), "file_id int, file_text string").coalesce(1),
        "\n",
    )
    assert write_records(records_df, str(tmp_path), as_cut=True).count() == 120_003
    assert [file.read_text() for file in sorted(tmp_path.glob("[!.]*"))] == texts


def test_record_order_is_preserved_across_input_splits(spark, tmp_path, configure):
    configure(
        {"spark.sql.files.minPartitionNum": 8, "spark.sql.files.openCostInBytes": 1}
    )
    (tmp_path / "paths").write_text("\0".join(map(str, range(123))))
    records_df = scan_records(spark, str(tmp_path), "\0")
    assert sum(file.endswith(".parquet") for file in records_df.inputFiles()) > 5
    assert collect_sorted_rows(records_df, "record_no", "record") == [
        (n + 1, str(n)) for n in range(123)
    ]
