"""DuckDB reference queries for the jobs in ``downloads``."""

import string

from boxsift.plans.subsets_sql import CATEGORIES, CATEGORY_BOXES

FILE_NAME = "string_split(original_url, '/')[-1]"
IS_INVALID_FILE_NAME = "(file_name IN ('', '.', '..') OR strlen(file_name) > 255)"
REACHABLE_RESPONSES = (
    "SELECT url AS original_url, * FROM web_responses WHERE dropped_calls < 3"
)
DISTINCT_CALLS = "SELECT DISTINCT * FROM fetch_journal"

CATALOG_URLS = """
    SELECT * FROM image_catalog WHERE original_url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY original_url ORDER BY line_no) = 1"""

_ANSWERED_URLS = "SELECT url FROM fetch_journal WHERE http_status IS NOT NULL"


def _host(url: str) -> str:
    after_scheme = f"CASE WHEN contains({url}, '://') THEN substr({url}, strpos({url}, '://') + 3) ELSE '' END"
    return f"translate(split_part({after_scheme}, '/', 1), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def outcomes(manifest_sql: str, max_calls: int = 3, unwritable: str = "false") -> str:
    """Build a query for the download outcome of each URL in a manifest ordered by ``pos``."""
    responses_sql = f"SELECT url AS original_url, * FROM web_responses WHERE dropped_calls < {max_calls}"
    return f"""
    SELECT *, CASE WHEN outcome = 'saved' THEN md5(body) END AS body_md5, octet_length(body) AS n_bytes
    FROM (
        SELECT *, coalesce(fault, CASE WHEN pos = max(pos) OVER (PARTITION BY file_name, fault)
                                       THEN 'saved' ELSE 'overwritten' END) AS outcome
        FROM (
            SELECT *, {FILE_NAME} AS file_name,
                   CASE WHEN http_status IS NULL THEN 'unreachable'
                        WHEN http_status BETWEEN 400 AND 599 THEN 'http_error'
                        WHEN {IS_INVALID_FILE_NAME} THEN 'bad_name' WHEN {unwritable} THEN 'write_error' END AS fault
            FROM ({manifest_sql}) LEFT JOIN ({responses_sql}) USING (original_url)))"""


FETCH_URLS = f"""
SELECT original_url, coalesce(dropped_calls + 1, 3) AS n_calls, http_status, octet_length(body) AS n_bytes,
       md5(body) AS body_md5, coalesce(http_status NOT BETWEEN 400 AND 599, false) AS accepted
FROM ({CATALOG_URLS}) LEFT JOIN ({REACHABLE_RESPONSES}) USING (original_url)"""

FIRST_CALL_STATUSES = f"""
SELECT original_url, http_status
FROM ({CATALOG_URLS}) LEFT JOIN web_responses ON url = original_url AND dropped_calls = 0"""

RETRY_UNTIL_DONE = f"""
WITH work AS (
    SELECT dropped_calls + 1 AS answered_in, octet_length(body) AS n_bytes
    FROM ({CATALOG_URLS}) LEFT JOIN web_responses ON url = original_url),
numbers AS (SELECT unnest(range(1, count(DISTINCT answered_in) + 2))::INT AS round_no FROM work),
passes AS (
    SELECT round_no, count(*) AS n_called, count(*) FILTER (answered_in = round_no) AS n_answered,
           n_called - n_answered AS n_left, coalesce(sum(n_bytes) FILTER (answered_in = round_no), 0)::BIGINT AS n_bytes
    FROM numbers JOIN work ON answered_in IS NULL OR answered_in >= round_no GROUP BY round_no)
SELECT * FROM passes WHERE round_no <= (SELECT min(round_no) FROM passes WHERE n_answered = 0 OR n_left = 0)"""

FILE_NAME_CONFLICTS = f"""
SELECT original_url, file_name,
       CASE WHEN {IS_INVALID_FILE_NAME} THEN 'bad_name' WHEN count(*) OVER named = 1 THEN 'alone'
            WHEN line_no = max(line_no) OVER named THEN 'wins' ELSE 'loses' END AS verdict,
       CASE WHEN NOT {IS_INVALID_FILE_NAME} THEN 'train_data/images/' || file_name END AS target_path,
       CASE WHEN NOT {IS_INVALID_FILE_NAME} THEN arg_max(original_url, line_no) OVER named END AS winner_url
FROM (SELECT *, {FILE_NAME} AS file_name FROM ({CATALOG_URLS}))
WINDOW named AS (PARTITION BY file_name)"""

MERGE_FETCH_JOURNAL = f"""
SELECT url, call_id, http_status, n_bytes, error_text, count(*) OVER (PARTITION BY url) AS n_calls
FROM ({DISTINCT_CALLS})
QUALIFY row_number() OVER (PARTITION BY url ORDER BY http_status IS NULL, called_at DESC, call_id DESC) = 1"""

PENDING_DOWNLOADS = f"""
SELECT original_url, line_no, image_id, count(call_id) AS failed_calls,
       last(error_text ORDER BY called_at, call_id) AS last_error
FROM ({CATALOG_URLS}) LEFT JOIN ({DISTINCT_CALLS}) ON url = original_url
WHERE original_url NOT IN ({_ANSWERED_URLS}) GROUP BY ALL"""

WORK_SUMMARY = f"""
SELECT category, count(DISTINCT original_url) AS n_urls,
       count(DISTINCT original_url) FILTER (original_url IN ({_ANSWERED_URLS})) AS n_finished,
       count(DISTINCT original_url) FILTER (original_url NOT IN ({_ANSWERED_URLS})) AS n_remaining,
       count(DISTINCT original_url) FILTER (original_url NOT IN ({_ANSWERED_URLS})) / 3600 AS hours_left
FROM ({CATEGORIES}) LEFT JOIN ({CATEGORY_BOXES}) USING (category) LEFT JOIN image_catalog USING (image_id)
GROUP BY category"""

FIRST_FAILURE_PER_RUN = f"""
WITH calls AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY called_at, call_id) - 1 AS place,
           http_status IS NULL AS failed, url IN ({_ANSWERED_URLS}) AS repaired
    FROM ({DISTINCT_CALLS}))
SELECT run_id, count(*) AS n_calls, count(*) FILTER (failed) AS n_failed, min(place) FILTER (failed) AS failure_index,
       first(url ORDER BY place) FILTER (failed) AS failed_url,
       first(error_text ORDER BY place) FILTER (failed) AS error_text,
       count(DISTINCT url) FILTER (NOT repaired) AS n_unrepaired
FROM calls GROUP BY run_id"""

HOST_TRANSFER_TOTALS = f"""
SELECT run_id, {_host("url")} AS host, count(*) AS n_calls, count(*) FILTER (http_status IS NULL) AS n_dropped,
       count(*) FILTER (http_status BETWEEN 400 AND 599) AS n_http_errors,
       count(*) FILTER (http_status NOT BETWEEN 400 AND 599) AS n_accepted,
       coalesce(sum(n_bytes), 0)::BIGINT AS n_bytes
FROM ({DISTINCT_CALLS}) GROUP BY ALL"""

RATE_LIMIT_AUDIT = f"""
WITH calls AS (
    SELECT run_id, http_status, epoch_us(called_at) - lag(epoch_us(called_at)) OVER in_time AS gap_us,
           count(*) OVER (in_time RANGE BETWEEN CURRENT ROW AND 4999999 FOLLOWING) AS in_period
    FROM ({DISTINCT_CALLS}) WINDOW in_time AS (PARTITION BY run_id ORDER BY epoch_us(called_at)))
SELECT run_id, count(*) AS n_calls, count(*) FILTER (gap_us < 1000000) AS n_too_soon, max(in_period) AS peak_calls,
       count(*) FILTER (http_status = 429) AS n_turned_away, n_too_soon = 0 AS within_limit
FROM calls GROUP BY run_id"""

FETCH_TIMES_PER_HOST = f"""
SELECT {_host("url")} AS host, list(elapsed_ms ORDER BY elapsed_ms) AS times
FROM ({DISTINCT_CALLS}) WHERE http_status IS NOT NULL AND elapsed_ms IS NOT NULL GROUP BY ALL"""

FORECAST_DOWNLOAD_TIME = f"""
WITH lines AS (
    SELECT {_host("url")} AS host, count(*) AS n_calls,
           regr_intercept(elapsed_ms, n_bytes) AS base_ms, regr_slope(elapsed_ms, n_bytes) AS ms_per_byte
    FROM ({DISTINCT_CALLS}) WHERE http_status = 200 AND n_bytes IS NOT NULL AND elapsed_ms IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT n_bytes) > 1),
pending AS (
    SELECT {_host("original_url")} AS host, TRY_CAST(original_size AS BIGINT) AS size
    FROM ({CATALOG_URLS})
    WHERE regexp_full_match(original_size, '[0-9]{{1,15}}') AND original_url NOT IN ({_ANSWERED_URLS}))
SELECT host, n_calls, base_ms, ms_per_byte, count(size) AS n_pending,
       coalesce(sum(base_ms + ms_per_byte * size), 0) / 1000 AS forecast_s
FROM lines LEFT JOIN pending USING (host) GROUP BY ALL"""

WALK_FOLDER_TREE = """
WITH RECURSIVE reached AS (
    SELECT entry_id, entry_id AS root_id, entry_name AS file_path, 0 AS depth, n_bytes, is_dir
    FROM dir_entries WHERE parent_id IS NULL
    UNION ALL
    SELECT e.entry_id, r.root_id, r.file_path || '/' || e.entry_name, r.depth + 1, e.n_bytes, e.is_dir
    FROM reached r JOIN dir_entries e ON e.parent_id = r.entry_id WHERE r.is_dir)
SELECT * EXCLUDE (is_dir) FROM reached WHERE NOT is_dir"""

_SAVED_FILES = """
    SELECT entry_id, entry_name AS file_name, n_bytes FROM dir_entries
    WHERE NOT is_dir AND parent_id IN (SELECT entry_id FROM dir_entries WHERE is_dir AND entry_name = 'images')"""

MATCH_FILES_TO_BOXES = f"""
WITH names AS (
    SELECT {FILE_NAME} AS file_name, count(DISTINCT image_id) AS n_images, min(image_id) AS image_id,
           count(DISTINCT b.line_no) AS n_boxes, count(DISTINCT label_name) AS n_labels
    FROM image_catalog LEFT JOIN box_annotations b USING (image_id) GROUP BY ALL)
SELECT entry_id, file_name, coalesce(n_images, 0) AS n_images, CASE WHEN n_images = 1 THEN image_id END AS image_id,
       coalesce(n_boxes, 0) AS n_boxes, coalesce(n_labels, 0) AS n_labels
FROM ({_SAVED_FILES}) LEFT JOIN names USING (file_name)"""

RECONCILE_SAVED_IMAGES = f"""
WITH names AS (
    SELECT {FILE_NAME} AS file_name, original_url FROM ({CATALOG_URLS}) WHERE NOT {IS_INVALID_FILE_NAME}
    UNION ALL BY NAME {_SAVED_FILES})
SELECT file_name, count(original_url) AS n_urls, count(entry_id) AS n_files,
       CASE WHEN n_urls = 0 THEN 'stray' WHEN n_files = 0 THEN 'missing'
            WHEN count(*) FILTER (n_bytes = 0) = n_files THEN 'empty' ELSE 'present' END AS state
FROM names GROUP BY file_name"""
