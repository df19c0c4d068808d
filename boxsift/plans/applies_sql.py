"""DuckDB reference queries that define the expected output of the jobs in ``applies``."""

from boxsift.plans.downloads_sql import DISTINCT_CALLS
from boxsift.sources.tables import BOX_EDGE_COLUMNS

_AREAS = "SELECT *, abs((x_max - x_min) * (y_max - y_min)) AS area FROM box_annotations"

MAP_VALUES = r"""
SELECT line_no, trim(regexp_replace(nfc_normalize(title), '[ \t\r\n\x{A0}]+', ' ', 'g'), ' ') AS tidy_title
FROM image_catalog"""

_PIXELS = ", ".join(
    f"floor(CASE WHEN {edge} < 0 THEN 0 WHEN {edge} > 1 THEN 1 ELSE {edge} END * 1024)::INT AS {edge}"
    for edge in BOX_EDGE_COLUMNS
)

MAP_CELLS = f"SELECT line_no, image_id, {_PIXELS} FROM box_annotations"

APPLY_ROWS = """
SELECT line_no,
       coalesce(title, 'Untitled') || ' by ' || coalesce(author, 'unknown')
           || ' (' || coalesce(license, 'no license') || ')' AS credit_line,
       rotation IN (90, 270) AS sideways
FROM image_catalog"""

APPLY_COLUMN_GROUPS = """
SELECT line_no, (x_min - x_low) / x_span AS x_min, (x_max - x_low) / x_span AS x_max,
       (y_min - y_low) / y_span AS y_min, (y_max - y_low) / y_span AS y_max
FROM (SELECT *, min(least(x_min, x_max)) OVER () AS x_low, min(least(y_min, y_max)) OVER () AS y_low,
             nullif(max(greatest(x_min, x_max)) OVER () - x_low, 0) AS x_span,
             nullif(max(greatest(y_min, y_max)) OVER () - y_low, 0) AS y_span
      FROM box_annotations)"""

GROUP_APPLY = f"""
WITH sorted AS (
    SELECT label_name, list(area ORDER BY area) AS areas FROM ({_AREAS}) WHERE area IS NOT NULL GROUP BY ALL),
medians AS (
    SELECT label_name, (areas[(len(areas) + 1) // 2] + areas[len(areas) // 2 + 1]) / 2 AS median_area FROM sorted)
SELECT line_no, label_name, image_id, area, median_area
FROM ({_AREAS}) JOIN medians USING (label_name) WHERE area > 8 * median_area"""

GROUP_AGGREGATE = f"""
SELECT label_name, n_areas, list_avg(areas[n_areas // 10 + 1 : n_areas - n_areas // 10]) AS trimmed_mean
FROM (SELECT label_name, count(area) AS n_areas, list(area ORDER BY area) FILTER (area IS NOT NULL) AS areas
      FROM ({_AREAS}) WHERE label_name IS NOT NULL GROUP BY label_name)"""

GROUP_TRANSFORM = f"""
SELECT line_no, label_name,
       CASE WHEN label_name IS NOT NULL THEN area / nullif(avg(area) OVER (PARTITION BY label_name), 0) END
           AS relative_area
FROM ({_AREAS})"""

ROLLING_APPLY = f"""
SELECT call_id, CASE WHEN count(elapsed_ms) OVER ten = 10 THEN median(elapsed_ms::DOUBLE) OVER ten END AS rolling_median
FROM ({DISTINCT_CALLS}) WINDOW ten AS (ORDER BY called_at, call_id ROWS 9 PRECEDING)"""

EXPANDING_APPLY = f"""
SELECT call_id, run_id, count(elapsed_ms) OVER so_far AS n_values,
       CASE WHEN n_values >= 10 THEN avg(elapsed_ms) OVER so_far END AS mean_ms,
       CASE WHEN n_values >= 10 THEN max(elapsed_ms) OVER so_far - min(elapsed_ms) OVER so_far END AS spread_ms
FROM ({DISTINCT_CALLS}) WINDOW so_far AS (PARTITION BY run_id ORDER BY called_at, call_id)"""

EXPANDING_APPLY_VALUES = f"""
SELECT call_id, run_id, count(elapsed_ms) OVER so_far AS n_values,
       CASE WHEN n_values >= 10 THEN list_mad(list(elapsed_ms::DOUBLE) OVER so_far) END AS deviation_ms
FROM ({DISTINCT_CALLS}) WINDOW so_far AS (PARTITION BY run_id ORDER BY called_at, call_id)"""

GROUP_APPLY_RECORD = """
SELECT image_id, any_value(n_boxes) AS n_boxes, count(*) AS n_clear,
       min(x_min) AS x_min, max(x_max) AS x_max, min(y_min) AS y_min, max(y_max) AS y_max
FROM (SELECT *, count(*) OVER (PARTITION BY image_id) AS n_boxes FROM box_annotations WHERE image_id IS NOT NULL)
WHERE is_occluded = 0 AND x_min < x_max AND y_min < y_max GROUP BY image_id"""

MAP_ZIPPED = f"""
SELECT pos, line_no, call_id,
       len(list_filter(range(1, length(original_url) + 1), lambda n: left(original_url, n) = left(url, n)))::INT
           AS shared_prefix
FROM (SELECT *, row_number() OVER (ORDER BY line_no) - 1 AS pos FROM image_catalog)
JOIN (SELECT *, row_number() OVER (ORDER BY called_at, call_id) - 1 AS pos FROM ({DISTINCT_CALLS})) USING (pos)"""

ENUMERATE_ROWS = "SELECT line_no, 41 + row_number() OVER (ORDER BY line_no) AS pos, image_id FROM box_annotations"

ENUMERATE_CELLS = """
SELECT log_id, row_index, generate_subscripts(cells, 1)::INT - 1 AS col_index, unnest(cells) AS cell
FROM (SELECT log_id, generate_subscripts(confusion, 1)::INT - 1 AS row_index, unnest(confusion) AS cells
      FROM (SELECT DISTINCT log_id, confusion FROM training_logs))"""

CROSS_PRODUCT = """
SELECT row_number() OVER (ORDER BY request_id, line_no) - 1 AS pos, request_id, line_no
FROM subset_requests, image_catalog"""

SCAN_RANGE_BATCHES = """
SELECT min(place) AS batch_offset, place // 64 AS batch_no, count(*) AS n_rows
FROM (SELECT row_number() OVER () - 1 AS place FROM box_annotations) GROUP BY batch_no"""

OBSERVE_ROWS = """
SELECT count(*) AS n_rows, coalesce(sum(octet_length(body)), 0)::BIGINT AS n_bytes,
       count(*) FILTER (octet_length(body) = 0) AS n_empty
FROM web_responses"""

WORK_UNITS = """
UNPIVOT (
    SELECT count(*) AS "rows", (SELECT count(*) FROM (DESCRIBE box_annotations)) AS "columns",
           count(*) * (SELECT count(*) FROM (DESCRIBE box_annotations)) AS cells,
           count(DISTINCT image_id) AS image_groups, count(DISTINCT label_name) AS label_groups,
           count(DISTINCT (image_id, label_name)) FILTER (image_id IS NOT NULL AND label_name IS NOT NULL)
               AS image_label_groups
    FROM box_annotations)
ON COLUMNS(*) INTO NAME unit_kind VALUE n_units"""
