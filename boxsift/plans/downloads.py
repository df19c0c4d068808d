"""Jobs that download the catalogue and audit earlier downloads using the fetch journal and storage listing."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from boxsift.operators import download, folders, journal
from boxsift.operators.export import download_manifest
from boxsift.operators.fetch import (
    Fetcher,
    RateLimit,
    fetch_round_robin,
    fetch_to_table,
    fetch_until_done,
)
from boxsift.operators.requests import DEFAULT_SAVEPATH
from boxsift.operators.selection import dedup_catalog_urls
from boxsift.operators.sequences import split_into_ranges
from boxsift.sources.dataset import load_dataset
from boxsift.sources.scratch import materialize, new_scratch_folder
from boxsift.sources.tables import load_table


def build_recorded_fetcher(
    spark: SparkSession, data_dir: str, **options: Any
) -> Fetcher:
    """Build a fetcher that replays responses from ``web_responses``; ``options`` are passed to ``Fetcher``."""
    return Fetcher.recorded(load_table(spark, data_dir, "web_responses"), **options)


def fetch_urls(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Fetch each catalogue URL with up to three attempts, and write accepted bodies and rejects to tables."""
    responses = fetch_to_table(
        _load_catalog_urls(spark, data_dir),
        build_recorded_fetcher(spark, data_dir),
        folder or new_scratch_folder(spark, "responses"),
    )
    return responses.select(
        "original_url", "n_calls", "http_status", "n_bytes", "body_md5", "accepted"
    )


def fetch_paced(
    spark: SparkSession, data_dir: str, rate: RateLimit = RateLimit(calls=5, period=5.0)
) -> DataFrame:
    """Fetch each catalogue URL once across all cores, and return the evenly spaced start times on a virtual clock."""
    responses = fetch_round_robin(
        _load_catalog_urls(spark, data_dir),
        build_recorded_fetcher(spark, data_dir, rate=rate, max_calls=1),
    )
    return materialize(responses.select("original_url", "http_status", "start_s"))


def retry_until_done(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Retry pending catalogue URLs until none remain or a round gets no response, and return per-round statistics."""
    return fetch_until_done(
        _load_catalog_urls(spark, data_dir),
        build_recorded_fetcher(spark, data_dir),
        folder or new_scratch_folder(spark, "retries"),
    )


def download_from_live_hosts(
    spark: SparkSession,
    data_dir: str,
    savepath: str | None = None,
    fetcher: Fetcher | None = None,
) -> DataFrame:
    """Download the full catalogue over real HTTP, with a default cluster-wide limit of 5 requests per 5 seconds.

    A URL that is not ``http`` or ``https``, or whose host name does not resolve, is reported without sending a request.
    """
    manifest = _load_catalog_urls(spark, data_dir, "line_no").withColumnRenamed(
        "line_no", "pos"
    )
    outcomes = download_manifest(
        materialize(manifest),
        savepath or new_scratch_folder(spark, "download"),
        fetcher or Fetcher(),
    )
    return outcomes.select(
        "original_url",
        "file_name",
        "outcome",
        "n_calls",
        "http_status",
        "n_bytes",
        "error_text",
    )


def file_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalogue URL's target path, flagging file names that are invalid or collide with another URL's."""
    return download.find_file_name_conflicts(
        _load_catalog_urls(spark, data_dir, "line_no"), "line_no", DEFAULT_SAVEPATH
    )


def merge_fetch_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the journal, in batches of runs, into a table of each URL's latest response, or else its latest failure."""
    results = journal.CallResults(spark, new_scratch_folder(spark, "results"))
    for batch_no, batch_df in enumerate(
        split_into_ranges(_load_journal(spark, data_dir), "run_id", 3)
    ):
        results.merge(f"runs-{batch_no}", batch_df)
    return results.read().drop("called_at")


def pending_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue URLs with no response in any run, with their failure count and last error."""
    return journal.pending_downloads(
        _catalog(spark, data_dir), _load_journal(spark, data_dir)
    )


def work_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, finished and remaining URLs per category, and estimate the hours left at the default rate."""
    return journal.work_summary(
        load_dataset(spark, data_dir), _load_journal(spark, data_dir)
    )


def first_failure_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each download run's first failure and the number of its failed URLs that still have no response."""
    return journal.first_failure_per_run(_load_journal(spark, data_dir))


def host_transfer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, failures and bytes by download run and host."""
    return journal.host_transfer_totals(_load_journal(spark, data_dir))


def rate_limit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each download run against the default rate limit, and count its HTTP 429 responses."""
    return journal.rate_limit_audit(_load_journal(spark, data_dir))


def approx_fetch_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate p50, p90 and p99 request duration per host, for tuning timeouts."""
    return journal.fetch_time_quantiles(
        _load_journal(spark, data_dir), {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
    )


def forecast_download_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each host's latency and throughput from the journal, and forecast the transfer time of its pending URLs."""
    return journal.forecast_download_time(
        _catalog(spark, data_dir), _load_journal(spark, data_dir)
    )


def walk_folder_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively list the full path of every file under the storage roots."""
    return folders.walk_folder_tree(load_table(spark, data_dir, "dir_entries"))


def match_files_to_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each saved image file to its images, boxes and labels by file name."""
    dataset = load_dataset(spark, data_dir)
    return folders.match_files(
        load_table(spark, data_dir, "dir_entries"), dataset.catalog, dataset.annotations
    )


def reconcile_saved_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify catalogue file names as present, empty or missing in storage, and flag orphaned files."""
    return folders.reconcile_saved_images(
        load_table(spark, data_dir, "dir_entries"), _catalog(spark, data_dir)
    )


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "image_catalog")


def _load_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "fetch_journal")


def _load_catalog_urls(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return dedup_catalog_urls(_catalog(spark, data_dir), *columns)
