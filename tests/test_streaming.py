"""Test that streaming results are independent of micro-batch boundaries and stay exactly-once across restarts."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from boxsift.operators.throttle import Throttle, throttle_events
from boxsift.plans import streams_sql
from boxsift.sources.stores import BatchTable
from boxsift.sources.tables import SCHEMAS, load_table
from boxsift.streaming.job import replay_as_stream
from boxsift.streaming.meters import ProgressStream, StallStream, ThrottleStream
from boxsift.streaming.records import RecordCountStream
from boxsift.streaming.subsets import DownloadStream, IntersectionStream
from boxsift.streaming.training import TrainingStream
from tests.awkward_tables import BASE_TIME
from tests.small_collection import URLS, RecordingNetwork, build_small_dataset
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, create_df


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a function that appends rows to the source and runs the job on all available input.

    With ``fail_after``, the job first crashes after that many commits and is then restarted.
    """
    original_commit = BatchTable._commit

    def append_and_process(job, schema, rows, fail_after=None):
        create_df(spark, rows, schema).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "inbox")
        )
        stream_df = spark.readStream.schema(schema).parquet(str(tmp_path / "inbox"))
        commits = []

        def commit_and_maybe_fail(*args):
            commits.append(original_commit(*args))
            if len(commits) == fail_after:
                raise InterruptedError
            return commits[-1]

        if fail_after:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="InterruptedError"
            ):
                patch.setattr(BatchTable, "_commit", commit_and_maybe_fail)
                job.catch_up(stream_df)
        job.catch_up(stream_df)

    return append_and_process


def make_event(event_id, task_id, seconds, kind="update", delay=0):
    ts = BASE_TIME + timedelta(seconds=seconds)
    return event_id, task_id, ts, kind, None, None, ts + timedelta(seconds=delay)


@pytest.mark.parametrize("n_batches", [1, 5])
def test_progress_is_independent_of_micro_batch_count(
    spark, data_root, folder, n_batches
):
    data_dir = str(data_root / "sf0.001")
    result_df = replay_as_stream(
        ProgressStream(spark, folder),
        load_table(spark, data_dir, "progress_events"),
        "received_at",
        n_batches,
    )
    assert_same_rows(result_df, run_sql(data_dir, streams_sql.STREAM_PROGRESS))


def test_throttle_stream_with_fixed_threshold_matches_batch_job(
    spark, data_root, folder
):
    events_df = load_table(spark, data_root / "sf0.001", "progress_events")
    throttle = Throttle(min_advance=5)
    streamed_df = replay_as_stream(
        ThrottleStream(spark, folder, throttle, max_delay=30),
        events_df,
        "received_at",
        2,
    )
    on_time_df = events_df.where(
        col("received_at") <= col("ts") + timedelta(seconds=30)
    )
    assert collect_sorted_rows(streamed_df) == collect_sorted_rows(
        throttle_events(on_time_df, throttle)
    )


def test_replaying_uncommitted_batch_is_idempotent(spark, tmp_path, folder, deliver):
    for batch in range(3):
        job = ThrottleStream(
            spark, folder, Throttle(min_advance=3), max_delay=4, bucket_seconds=2
        )
        if batch == 2:
            job.finish()
        # Delete each query's latest commit log entry to simulate a crash after its output was written.
        for commits_dir in tmp_path.glob("job/queries/*/commits"):
            last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
        deliver(
            job,
            SCHEMAS["progress_events"],
            [make_event(n, 1, n) for n in range(10 * batch, 10 * batch + 10)],
        )
    assert collect_sorted_rows(job.result(), "event_id", "advance") == [
        (n, 3) for n in range(2, 30, 3)
    ]


def test_task_state_is_bucketed_and_provisional_result_matches_final(
    spark, tmp_path, folder, deliver
):
    job = ProgressStream(spark, folder, max_delay=20, bucket_seconds=2)
    schema = SCHEMAS["progress_events"]
    deliver(
        job,
        schema,
        [
            make_event(1, 1, 0),
            make_event(2, 2, 0, "close"),
            make_event(3, 1, 15),
            make_event(4, 1, 30),
        ],
    )
    assert (
        spark.read.format("statestore")
        .load(f"{folder}/queries/0")
        .where("key.task_id = 1")
        .count()
        == 2
    )
    deliver(
        job, schema, [make_event(5, 3, 40), make_event(6, 2, 40), make_event(4, 1, 30)]
    )
    assert collect_sorted_rows(job.result(), "task_id", "n", "closed") == [
        (1, 2, False),
        (2, 0, True),
    ]
    provisional_rows = collect_sorted_rows(
        job.provisional_result(spark.read.parquet(str(tmp_path / "inbox")))
    )
    job.finish()
    deliver(job, schema, [])
    assert collect_sorted_rows(job.result()) == provisional_rows and [
        row[:2] for row in provisional_rows
    ] == [(1, 3), (2, 0), (3, 1)]


def test_stall_alert_fires_without_new_events_from_stalled_task(spark, folder, deliver):
    job = StallStream(spark, folder, max_delay=20)
    schema = SCHEMAS["progress_events"]
    deliver(
        job,
        schema,
        [
            make_event(1, 1, 0),
            make_event(2, 2, 0),
            make_event(3, 3, 0, "close"),
            make_event(4, 4, 25),
        ],
    )
    assert collect_sorted_rows(job.result()) == []
    deliver(
        job,
        schema,
        [
            make_event(5, 2, 9, delay=17),
            make_event(6, 1, 5, delay=22),
            make_event(7, 4, 30),
        ],
    )
    assert collect_sorted_rows(job.result(), "event_id") == [(1,)]
    job.finish()
    deliver(job, schema, [make_event(8, 1, 39), make_event(9, 3, 25, delay=14)])
    assert collect_sorted_rows(job.result(), "event_id") == [(1,), (5,)]


def test_producer_clock_skew_does_not_make_other_events_late(spark, folder, deliver):
    job = StallStream(spark, folder, max_delay=20)
    schema = SCHEMAS["progress_events"]
    deliver(job, schema, [make_event(1, 1, 0), make_event(2, 2, 5000, delay=-5000)])
    job.finish()
    deliver(
        job,
        schema,
        [
            make_event(3, 1, 5),
            make_event(4, 1, 15),
            make_event(5, 1, 24.999999, "close"),
        ],
    )
    assert collect_sorted_rows(job.result(), "event_id") == [(3,)]


def test_url_is_added_to_manifest_once_when_image_matches_all_categories(
    spark, folder, deliver
):
    dataset = build_small_dataset(spark)
    schema = "line_no bigint, image_id string, label_name string"
    job = IntersectionStream(
        folder, dataset.classes, dataset.catalog, ["Football", "Person"]
    )
    deliver(
        job,
        schema,
        [
            (1, "a1", "/m/ball"),
            (2, "c3", "/m/ball"),
            (3, "e5", "/m/person"),
            (4, "c3", "/m/person"),
        ],
    )
    assert collect_sorted_rows(job.result()) == [(URLS["a1"], "c3", 4)]
    deliver(
        job,
        schema,
        [(5, "a1", "/m/person"), (6, "e5", "/m/ball"), (7, "c3", "/m/ball")],
        fail_after=1,
    )
    assert collect_sorted_rows(job.result()) == [
        (URLS["a1"], "c3", 4),
        (URLS["e5"], "e5", 6),
    ]


def test_download_stream_fetches_each_url_once_and_updates_outcomes(
    spark, tmp_path, folder, deliver
):
    network = RecordingNetwork(tmp_path)
    schema = "line_no bigint, original_url string"
    job = DownloadStream(spark, folder, network.fetcher({"3/a": 404}))
    deliver(job, schema, [(1, "1/a"), (2, "b"), (3, None), (4, "b")])
    deliver(job, schema, [(5, "2/a"), (6, "1/a"), (7, "3/a")], fail_after=1)
    assert network.take_calls() == ["1/a", "2/a", "3/a", "b"]
    assert collect_sorted_rows(job.result(), "first_line_no", "outcome") == [
        (1, "overwritten"),
        (2, "saved"),
        (5, "saved"),
        (7, "http_error"),
    ]
    assert {file.name: file.read_text() for file in tmp_path.glob("job/images/*")} == {
        "a": "2/a",
        "b": "b",
    }


def test_record_count_stream_publishes_counts_and_passes_files_through(
    spark, folder, deliver
):
    job = RecordCountStream(spark, folder)
    schema = "kind string, file_text string"
    deliver(job, schema, [("notes", "a\nb"), ("notes", "")])
    assert collect_sorted_rows(job.result()) == [("notes", 2, 2, 3)]
    deliver(job, schema, [("notes", "é\r\n")], fail_after=1)
    assert collect_sorted_rows(job.result()) == [("notes", 3, 3, 7)]
    assert collect_sorted_rows(spark.read.parquet(job.output), "file_text") == [
        ("",),
        ("a\nb",),
        ("é\r\n",),
    ]


def test_training_stream_handles_duplicate_and_out_of_order_logs(
    spark, folder, deliver
):
    def make_log(log_id, hook, epoch, planned=None):
        return (
            log_id,
            1,
            BASE_TIME,
            hook,
            epoch,
            (planned, None, None),
            {"size": 8.0},
            None,
        )

    job = TrainingStream(spark, folder)
    schema = SCHEMAS["training_logs"]
    deliver(
        job,
        schema,
        [make_log(4, "epoch_end", 1), make_log(3, "batch_end", 1, planned=2)],
    )
    assert collect_sorted_rows(job.result()) == [(1, 1, 2, 1, 8, False)]
    deliver(
        job,
        schema,
        [
            make_log(3, "batch_end", 1, planned=2),
            make_log(2, "epoch_end", 0, planned=9),
            make_log(1, "batch_end", 0),
        ],
        fail_after=1,
    )
    assert collect_sorted_rows(job.result()) == [(1, 2, 2, 1, 8, True)]


def test_training_micro_batch_does_not_scan_stored_tables(
    spark, folder, deliver, monkeypatch
):
    def make_log(log_id, run_id, hook, epoch, planned=None):
        return (
            2**60 + log_id,
            run_id,
            BASE_TIME,
            hook,
            epoch,
            (planned, None, None),
            {"size": 8.0},
            None,
        )

    job = TrainingStream(spark, folder)
    schema = SCHEMAS["training_logs"]
    with monkeypatch.context() as patch:
        patch.delattr(BatchTable, "_scan")
        deliver(
            job,
            schema,
            [make_log(2, 1, "batch_end", 0, planned=1), make_log(3, 2, "batch_end", 4)],
        )
        deliver(
            job,
            schema,
            [make_log(1, 1, "epoch_end", 1, planned=7), make_log(4, 2, "batch_end", 4)],
        )
    assert collect_sorted_rows(job.result()) == [
        (1, 1, 1, 1, 0, True),
        (2, 0, None, 4, 16, False),
    ]
