"""DuckDB reference queries for the final results of the jobs in ``streams``."""

from boxsift.plans.downloads_sql import CATALOG_URLS, outcomes
from boxsift.plans.inputs_sql import SOURCE_FILE_TOTALS
from boxsift.plans.progress_sql import (
    ADAPTIVE_THRESHOLD,
    TRAINING_LOGS,
    throttled_updates_sql,
    meter_ctes,
    moving_average_sql,
)
from boxsift.plans.subsets_sql import boxes_matching_any

_ON_TIME_EVENTS = "(SELECT * FROM progress_events WHERE epoch_us(received_at) - epoch_us(ts) <= 600000000)"

STREAM_SELECT_ALL = f"""
WITH footballs AS (SELECT image_id, min(line_no) AS line_no FROM ({boxes_matching_any("Football")}) GROUP BY ALL),
persons AS (SELECT image_id, min(line_no) AS line_no FROM ({boxes_matching_any("Person")}) GROUP BY ALL)
SELECT original_url, image_id, greatest(footballs.line_no, persons.line_no) AS completed_line_no
FROM footballs JOIN persons USING (image_id) JOIN image_catalog USING (image_id) WHERE original_url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY original_url ORDER BY completed_line_no) = 1"""

STREAM_DOWNLOAD = f"""
SELECT original_url, pos AS first_line_no, file_name, outcome, body_md5
FROM ({outcomes(f"SELECT original_url, line_no AS pos FROM ({CATALOG_URLS})")})"""

STREAM_PROGRESS = f"""
WITH {meter_ctes(_ON_TIME_EVENTS)},
averages AS (
    SELECT task_id, {moving_average_sql("list(sample ORDER BY place)")} AS smoothed
    FROM readings WHERE sample IS NOT NULL GROUP BY task_id)
SELECT task_id, n, kind = 'close' AS closed,
       CASE WHEN closed OR smoothed IS NULL THEN n / nullif(elapsed_s, 0) ELSE 1 / smoothed END AS rate,
       (credible_total - n) / nullif(rate, 0) AS seconds_left
FROM readings LEFT JOIN averages USING (task_id) WHERE is_last"""

STREAM_THROTTLE = throttled_updates_sql(_ON_TIME_EVENTS, "0e0", ADAPTIVE_THRESHOLD)

STREAM_STALLS = f"""
WITH {meter_ctes(_ON_TIME_EVENTS)}
SELECT event_id, task_id, ts + INTERVAL 10 SECONDS AS alert_at FROM readings
QUALIFY kind <> 'close' AND coalesce(
    lead(at_us) OVER (PARTITION BY task_id ORDER BY place), (SELECT max(at_us) FROM ordered)) - at_us >= 10000000"""

STREAM_RECORD_COUNTS = SOURCE_FILE_TOTALS

STREAM_TRAINING_PROGRESS = f"""
SELECT run_id, count(*) FILTER (hook = 'epoch_end') AS epochs_done,
       last(params.epochs ORDER BY ts, log_id) FILTER (params.epochs IS NOT NULL) AS epochs_planned, current_epoch,
       coalesce(sum(size) FILTER (hook = 'batch_end' AND epoch = current_epoch), 0) AS n_samples,
       coalesce(epochs_done >= epochs_planned, false) AS finished
FROM (SELECT *, max(epoch) OVER (PARTITION BY run_id) AS current_epoch FROM ({TRAINING_LOGS}))
GROUP BY run_id, current_epoch"""
