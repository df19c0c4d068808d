"""Backfills that replay a stored table through a streaming job, stopping the query after each micro-batch."""

from pyspark.sql import DataFrame, SparkSession

from boxsift.plans.downloads import build_recorded_fetcher
from boxsift.sources.dataset import load_dataset
from boxsift.sources.records import delimiter_for_kind
from boxsift.sources.scratch import new_scratch_folder
from boxsift.sources.tables import load_table
from boxsift.streaming.job import StreamJob, replay_as_stream
from boxsift.streaming.meters import ProgressStream, StallStream, ThrottleStream
from boxsift.streaming.records import RecordCountStream
from boxsift.streaming.subsets import DownloadStream, IntersectionStream
from boxsift.streaming.training import TrainingStream


def stream_select_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the manifest of images containing a football and a person as their boxes arrive."""
    dataset = load_dataset(spark, data_dir)
    job = IntersectionStream(
        new_scratch_folder(spark, "manifest"),
        dataset.classes,
        dataset.catalog,
        ["Football", "Person"],
    )
    return replay_as_stream(
        job, dataset.annotations.select("line_no", "image_id", "label_name"), "line_no"
    )


def stream_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download each URL when its first catalog row arrives, and return the download results."""
    job = DownloadStream(
        spark,
        new_scratch_folder(spark, "download"),
        build_recorded_fetcher(spark, data_dir),
    )
    return replay_as_stream(
        job,
        load_table(spark, data_dir, "image_catalog").select("line_no", "original_url"),
        "line_no",
    )


def stream_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each task's count, rate and estimated time remaining as its events arrive."""
    return _replay_events(
        ProgressStream(spark, new_scratch_folder(spark, "progress")), data_dir
    )


def stream_throttle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle incoming updates using a threshold that adapts to each task's rate."""
    return _replay_events(
        ThrottleStream(spark, new_scratch_folder(spark, "throttle")), data_dir
    )


def stream_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever an open task has had no events for ten seconds."""
    return _replay_events(
        StallStream(spark, new_scratch_folder(spark, "stalls")), data_dir
    )


def stream_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass incoming source files through unchanged, counting files, records and bytes per file kind."""
    job = RecordCountStream(
        spark, new_scratch_folder(spark, "records"), delimiter_for_kind()
    )
    return replay_as_stream(job, load_table(spark, data_dir, "source_files"), "file_id")


def stream_training_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each training run's completed epochs and current-epoch sample count as its logs arrive."""
    return replay_as_stream(
        TrainingStream(spark, new_scratch_folder(spark, "training")),
        load_table(spark, data_dir, "training_logs"),
        "log_id",
    )


def _replay_events(job: StreamJob, data_dir: str) -> DataFrame:
    return replay_as_stream(
        job, load_table(job.spark, data_dir, "progress_events"), "received_at"
    )
