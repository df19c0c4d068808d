"""End-to-end export job: select a subset, download its images, and export its labels and bounding boxes.

Output layout of a savepath::

    images/<file name>      one file per downloaded URL, named after the URL's last path segment
    bbox/label_data.csv     the requested classes
    bbox/bbox_data.csv/     all boxes in the selected categories, with their catalogue columns
    receipts/calls          every HTTP request and response; a rerun fetches only URLs without a response
    receipts/placements     files written after resolving a file name conflict
    receipts/progress.json  completed URLs, throughput and ETA, updated during the download
    receipts/outcomes       the outcome of each URL in the latest run, with the reason
    inputs/                 staged and parsed CSV inputs and their quarantined records, if any
"""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    regexp_replace,
    substring,
    when,
)

from boxsift.functions.urls import file_name
from boxsift.operators.concurrency import side_by_side
from boxsift.operators.download import IMAGES_FOLDER, backfill_receipts, download_images
from boxsift.operators.fetch import Fetcher, RateLimit
from boxsift.operators.journal import last_answers, rate_limit_audit, work_summary
from boxsift.operators.receipts import Receipts
from boxsift.operators.requests import DEFAULT_SAVEPATH, RequestedSubsets
from boxsift.operators.selection import UNION, Selection, Subset
from boxsift.operators.skew import broadcast_if_small, join_summary
from boxsift.sources.csv_exports import read_boxes, write_boxes, write_classes
from boxsift.sources.dataset import Dataset
from boxsift.sources.files import make_folders, scan_files, with_file_digest
from boxsift.sources.locations import read_dataset
from boxsift.sources.scratch import materialize, temporary_tables
from boxsift.sources.storage import Storage, qualify_path
from boxsift.sources.stores import BatchTable

log = logging.getLogger(__name__)

MAX_FOLDER_NAME_LENGTH = 100


@temporary_tables()
def export(
    spark: SparkSession,
    classes: str | None = None,
    annotations: str | None = None,
    catalog: str | None = None,
    categories: Sequence[str] = (),
    subset_type: str = UNION,
    ndata: int | None = None,
    savepath: str = DEFAULT_SAVEPATH,
    fetcher: Fetcher | None = None,
    may_share: Collection[str] = (),
    columns: Mapping[str, str] = {},
) -> DataFrame:
    """Export a subset of the dataset read from three input locations, each a Parquet table, CSV files or a URL.

    By default, downloads every image with a known class from live hosts at 5 requests per 5 seconds. See
    ``read_dataset`` for the inputs, ``Selection`` for the options and ``download_images`` for the result.
    """
    selection = Selection(categories, subset_type, ndata)
    dataset = read_dataset(
        spark, classes, annotations, catalog, f"{savepath}/inputs", may_share, columns
    )
    return export_subset(Subset(dataset, selection), savepath, fetcher or Fetcher())


@temporary_tables()
def export_subset(subset: Subset, savepath: str, fetcher: Fetcher) -> DataFrame:
    """Export ``subset`` to ``savepath`` and return the outcome of each URL.

    Images from earlier exports to the same folder are kept unless a file name is reused; the CSVs are overwritten.
    """
    return _write_csvs_during_download(
        subset,
        savepath,
        lambda: download_manifest(subset.manifest(), savepath, fetcher),
    )


@temporary_tables()
def download_manifest(
    manifest: DataFrame, savepath: str, fetcher: Fetcher
) -> DataFrame:
    """Download distinct URLs (``original_url``, ``pos``) to ``savepath`` and return the outcome of each."""
    spark = manifest.sparkSession
    root = qualify_path(spark, savepath)
    Storage().make_folder(f"{root}/{IMAGES_FOLDER}")
    return _download(manifest.withColumn("savepath", lit(root)), root, fetcher)


@temporary_tables()
def resume_from_journal(
    subset: Subset, journal: DataFrame, savepath: str, fetcher: Fetcher
) -> DataFrame:
    """Resume an export from the requests logged in ``journal``, fetching only URLs without a recorded response.

    Returns each URL with its ``origin`` (``journal``, ``fetched`` or ``unreachable``), the number of ``new_calls``,
    and the ``http_status`` and ``n_bytes`` of its response.
    """
    manifest = materialize(
        subset.manifest().join(last_answers(journal), "original_url", "left")
    )
    n_urls, n_finished = manifest.agg(count("*"), count("http_status")).first()
    log.info(
        "%d URLs: %d finished in the journal, %d remaining.",
        n_urls,
        n_finished,
        n_urls - n_finished,
    )
    has_response = col("http_status").isNotNull()
    finished = manifest.where(has_response)
    remaining = manifest.where(~has_response)
    targets = remaining.unionByName(
        _find_conflicting_downloads(finished, remaining, savepath)
    ).select("original_url", "pos", "image_id")
    outcomes = _write_csvs_during_download(
        subset, savepath, lambda: download_manifest(targets, savepath, fetcher)
    )

    columns = "original_url", "origin", "new_calls", "http_status", "n_bytes"
    from_journal = finished.withColumns({"origin": lit("journal"), "new_calls": lit(0)})
    attempted = outcomes.where(~has_response | (col("n_calls") > 0)).withColumnRenamed(
        "n_calls", "new_calls"
    )
    attempted = attempted.withColumn(
        "origin", when(has_response, "fetched").otherwise("unreachable")
    )
    return _kept(
        from_journal.select(*columns).unionByName(attempted.select(*columns)),
        f"{savepath}/receipts/origins",
    )


def assign_request_folders(requests: DataFrame) -> DataFrame:
    """Assign each request a unique ``folder``: its ID followed by its savepath, sanitized to portable characters."""
    sanitized_path = substring(
        regexp_replace("savepath", "[^A-Za-z0-9_-]+", "_"), 1, MAX_FOLDER_NAME_LENGTH
    )
    return requests.select(
        "request_id", concat_ws("_", "request_id", sanitized_path).alias("folder")
    )


@temporary_tables()
def export_requests(
    dataset: Dataset, requests: DataFrame, root: str, fetcher: Fetcher
) -> DataFrame:
    """Export each valid request to its own folder under ``root``, deduplicating URL fetches across requests.

    Returns one row per ``request_id`` with a ``refused`` flag and, for accepted requests, ``n_urls`` and ``n_files``.
    """
    root = qualify_path(requests.sparkSession, root)
    subsets = RequestedSubsets(requests, dataset.classes)
    folders = assign_request_folders(subsets.accepted)
    savepaths = folders.select(
        "request_id", concat(lit(f"{root}/"), "folder").alias("savepath")
    )

    def download() -> DataFrame:
        targets = subsets.manifests(dataset).join(
            broadcast_if_small(savepaths), "request_id"
        )
        return _download(materialize(targets), root, fetcher)

    outcomes, *_ = side_by_side(
        requests.sparkSession,
        download,
        lambda: make_folders(
            savepaths.select(concat("savepath", lit(f"/{IMAGES_FOLDER}")).alias("uri"))
        ),
        lambda: write_classes(subsets.class_rows, root, folders),
        lambda: write_boxes(subsets.boxes(dataset), root, dataset.headings, folders),
    )
    download_counts = outcomes.groupBy("request_id").agg(
        count("*").alias("n_urls"), count_if(col("outcome") == "saved").alias("n_files")
    )
    is_rejected = col("verdict") != "ok"
    count_columns = (
        when(~is_rejected, coalesce(name, lit(0))).alias(name)
        for name in ("n_urls", "n_files")
    )
    report = subsets.checked.join(download_counts, "request_id", "left")
    return _kept(
        report.select("request_id", is_rejected.alias("refused"), *count_columns),
        f"{root}/receipts/requests",
    )


def read_request_log(spark: SparkSession, savepath: str) -> DataFrame:
    """Read the HTTP requests made so far by exports to ``savepath``, using the ``fetch_journal`` schema."""
    return _receipts(spark, savepath).journal()


@temporary_tables()
def write_call_reports(
    dataset: Dataset, savepath: str, rate: RateLimit = RateLimit()
) -> None:
    """Write the ``reports/rate_limit_audit`` and ``reports/work_summary`` tables from an export's request log."""
    spark = dataset.classes.sparkSession
    request_log = read_request_log(spark, savepath)
    side_by_side(
        spark,
        lambda: _kept(
            rate_limit_audit(request_log, rate), f"{savepath}/reports/rate_limit_audit"
        ),
        lambda: _kept(
            work_summary(dataset, request_log, rate), f"{savepath}/reports/work_summary"
        ),
    )


def link_files_to_boxes(
    spark: SparkSession, savepath: str, url_column: str = "OriginalURL"
) -> DataFrame:
    """Match each image file of a completed export to its bounding boxes, using only the export folder.

    Returns ``file_name``, the ``original_url`` saved there by the latest run, ``body_md5``, the ``n_boxes`` exported
    for that URL, and the ``n_foreign_boxes`` from other URLs that a join on file name would incorrectly match.
    """
    outcomes = BatchTable(spark, f"{savepath}/receipts/outcomes").read()
    saved = outcomes.where(col("outcome") == "saved").select(
        "file_name", "original_url"
    )
    url = col(f"`{url_column.replace('`', '``')}`")
    boxes = (
        read_boxes(spark, savepath)
        .groupBy(url.alias("url"))
        .count()
        .withColumn("file_name", file_name("url"))
    )
    url_matches = col("url").eqNullSafe(col("original_url"))
    counts = (
        join_summary(boxes, saved, "file_name", "left")
        .groupBy("file_name")
        .agg(
            F.sum(when(url_matches, col("count"))).alias("n_boxes"),
            F.sum(when(~url_matches, col("count"))).alias("n_foreign_boxes"),
        )
    )
    files = with_file_digest(scan_files(spark, f"{savepath}/{IMAGES_FOLDER}"), "uri")
    return (
        files.select(col("path").alias("file_name"), col("file.md5").alias("body_md5"))
        .join(saved, "file_name", "left")
        .join(counts, "file_name", "left")
        .select("file_name", "original_url", "body_md5", "n_boxes", "n_foreign_boxes")
        .fillna(0)
    )


def _receipts(spark: SparkSession, root: str) -> Receipts:
    return Receipts(spark, f"{root}/receipts")


def _kept(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite the table in ``folder`` with ``df`` and read it back."""
    table = BatchTable(df.sparkSession, folder)
    table.replace(df)
    return table.read()


def _download(targets: DataFrame, root: str, fetcher: Fetcher) -> DataFrame:
    return _kept(
        download_images(targets, _receipts(targets.sparkSession, root), fetcher),
        f"{root}/receipts/outcomes",
    )


def _find_conflicting_downloads(
    finished: DataFrame, remaining: DataFrame, savepath: str
) -> DataFrame:
    """Return finished URLs whose saved file has the same name as a remaining URL, and backfill their receipts.

    The existing file is kept unless the remaining URL comes later in the manifest.
    """
    spark = finished.sparkSession
    root = qualify_path(spark, savepath)
    name = file_name("original_url").alias("file_name")
    if not Storage().exists(f"{root}/{IMAGES_FOLDER}"):
        return finished.limit(0)
    conflicts = join_summary(
        finished.select("*", name),
        remaining.select(name).distinct(),
        "file_name",
        "left_semi",
    )
    return backfill_receipts(conflicts.drop("file_name"), root, _receipts(spark, root))


def _write_csvs_during_download(
    subset: Subset, savepath: str, download: Callable[[], DataFrame]
) -> DataFrame:
    """Write the two CSV exports concurrently with ``download``, which spends most of its time waiting."""
    outcomes, *_ = side_by_side(
        subset.dataset.classes.sparkSession,
        download,
        lambda: write_classes(subset.categories.class_rows, savepath),
        lambda: write_boxes(subset.boxes(), savepath, subset.dataset.headings),
    )
    return outcomes
