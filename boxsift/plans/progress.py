"""Progress reporting jobs for task events, transfers, training runs and archive extractions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, rint

from boxsift.operators import archives, meters, throttle, training, transfers
from boxsift.operators.windows import ema
from boxsift.sources.tables import load_table


def running_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each task's running count and expected total after every event."""
    return meters.running_progress(_load_events(spark, data_dir))


def smoothed_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each task's exponentially smoothed rate after every event."""
    return meters.smoothed_rate(_load_events(spark, data_dir))


def active_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, active time and paused time for each segment between a task's restarts."""
    return meters.active_elapsed(_load_events(spark, data_dir))


def rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return instantaneous and overall rates per update for plotting; tasks with no total keep only their last 66 seconds."""
    return meters.rate_series(_load_events(spark, data_dir))


def progress_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each task's count, percent complete, overall rate, remaining time and projected total time."""
    return meters.progress_stats(_load_events(spark, data_dir))


def progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each task's count, total, elapsed time, remaining time and rate as human-readable strings."""
    return meters.progress_report(_load_events(spark, data_dir))


def task_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each task as succeeded, failed (closed before reaching its total) or running."""
    return meters.task_outcomes(_load_events(spark, data_dir))


def task_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tasks with gaps of at least ten seconds between events, and sum their stalled time."""
    return meters.task_stalls(_load_events(spark, data_dir))


def tune_smoothing_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score smoothing factors from 0.1 to 1.0 by how well they predict update durations, and flag the best."""
    scores = meters.score_smoothing_factors(
        _load_events(spark, data_dir), [tenths / 10 for tenths in range(1, 11)]
    )
    return scores.select(
        rint(col("smoothing") * 10).cast("int").alias("tenths"),
        "n_predictions",
        "mean_error",
        "is_best",
    )


def throttle_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep updates that are at least five items and 0.1 seconds after the last retained update."""
    return throttle.throttle_events(
        _load_events(spark, data_dir), throttle.Throttle(min_advance=5)
    ).drop("threshold")


def throttle_adaptive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle updates using a count threshold that adapts to each task's rate."""
    return throttle.throttle_events(_load_events(spark, data_dir))


def replay_meter_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each task's events and return every status line a default progress meter would have displayed."""
    return throttle.replay_meter_lines(_load_events(spark, data_dir))


def cumulative_to_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each transfer report's cumulative block count to delta and cumulative bytes, with the last known total."""
    return transfers.cumulative_to_delta(
        load_table(spark, data_dir, "transfer_reports")
    )


def transfer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each download's size, total, duration and rate as human-readable strings."""
    return transfers.transfer_report(load_table(spark, data_dir, "transfer_reports"))


def epoch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate training logs by run and epoch into sample count, expected batches and latest metrics."""
    return training.epoch_rollup(load_table(spark, data_dir, "training_logs"))


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each training run's latest epoch metrics as a single summary string."""
    return training.metrics_report(load_table(spark, data_dir, "training_logs"))


def smoothed_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponential moving average of each training run's loss after every batch."""
    batches = load_table(spark, data_dir, "training_logs").where(
        col("hook") == training.BATCH_END
    )
    losses = batches.select(
        "log_id", "run_id", "ts", training.get_metric("loss").alias("loss")
    )
    smoothed = ema(
        losses,
        ["run_id"],
        ["ts", "log_id"],
        "loss",
        name="smoothed_loss",
        drop_copies=True,
    )
    return smoothed.select("log_id", "run_id", "smoothed_loss")


def audit_archive_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the member sizes in each archive listing sum to its totals line."""
    return archives.audit_listings(load_table(spark, data_dir, "archive_lines"))


def archive_extraction_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative bytes extracted, per archive and overall, after each member."""
    return archives.compute_extraction_progress(
        load_table(spark, data_dir, "archive_lines")
    )


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "progress_events")
