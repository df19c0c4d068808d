"""Input tables and their declared schemas.

``line_no`` is a row's position in its source file. The four log tables (``fetch_journal``, ``progress_events``,
``transfer_reports``, ``training_logs``) have at-least-once, out-of-order delivery: rows with the same id
are exact duplicates.
"""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "class_descriptions": "line_no bigint, label_name string, category string",
    "box_annotations": (
        "line_no bigint, image_id string, drawn_by string, label_name string, x_min double, x_max double, "
        "y_min double, y_max double, is_occluded int, is_truncated int, is_group_of int"
    ),
    "image_catalog": (
        "line_no bigint, image_id string, original_url string, landing_url string, license string, "
        "author string, title string, original_size string, rotation double"
    ),
    "web_responses": "url string, dropped_calls int, http_status int, body binary",
    "subset_requests": (
        "request_id bigint, subset_type string, categories array<string>, ndata bigint, savepath string"
    ),
    "source_files": "file_id bigint, url string, kind string, file_text string",
    "fetch_journal": (
        "call_id bigint, run_id bigint, url string, called_at timestamp, http_status int, "
        "error_text string, n_bytes bigint, elapsed_ms bigint"
    ),
    "dir_entries": "entry_id bigint, parent_id bigint, entry_name string, is_dir boolean, n_bytes bigint",
    "archive_lines": "line_id bigint, archive_name string, phase string, line_text string",
    "progress_events": (
        "event_id bigint, task_id bigint, ts timestamp, kind string, delta double, total double, "
        "received_at timestamp"
    ),
    "transfer_reports": (
        "report_id bigint, transfer_id bigint, ts timestamp, blocks bigint, block_size bigint, "
        "total_size bigint"
    ),
    "training_logs": (
        "log_id bigint, run_id bigint, ts timestamp, hook string, epoch int, "
        "params struct<epochs:int, data_size:bigint, batch_size:int>, logs map<string,double>, "
        "confusion array<array<bigint>>"
    ),
}

BOX_EDGE_COLUMNS = ("x_min", "x_max", "y_min", "y_max")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of input table ``name`` under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
