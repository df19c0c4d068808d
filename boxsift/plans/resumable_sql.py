"""DuckDB reference queries for the jobs in ``resumable``, excluding error messages."""

PARSED_SIZES = """
SELECT line_no, CASE WHEN NOT failed THEN digits::BIGINT END AS size_bytes, attempt, failed
FROM (SELECT line_no, regexp_replace(original_size, '[^0-9]', '', 'g') AS digits,
             coalesce(length(digits) NOT BETWEEN 1 AND 18, true) AS failed,
             CASE WHEN regexp_full_match(original_size, '[0-9]{1,18}') THEN 1 ELSE 2 END AS attempt
      FROM image_catalog)"""

UNPARSED_SIZES = f"""
SELECT line_no, image_id, original_size, attempt
FROM ({PARSED_SIZES}) JOIN image_catalog USING (line_no) WHERE failed"""

READ_PARTIAL_RESULTS = """
SELECT line_no, left(original_url, strpos(original_url, '://') - 1) AS scheme,
       string_split(substr(original_url, strpos(original_url, '://') + 3), '/') AS pieces
FROM image_catalog WHERE contains(original_url, '://')"""

RESUMABLE_APPLY_ROWS = """
SELECT line_no, CASE WHEN NOT failed THEN abs(x_max - x_min) * 1024 END AS width,
       CASE WHEN NOT failed THEN abs(y_max - y_min) * 1024 END AS height, width * height AS area,
       CASE WHEN x_min <= x_max AND y_min <= y_max THEN 1 ELSE 2 END AS attempt, failed
FROM (SELECT *, x_min + x_max + y_min + y_max IS NULL AS failed FROM box_annotations)"""

_COLUMN_RUNS = {
    "x_min": 1,
    "x_max": 1,
    "y_min": 1,
    "y_max": 2,
    "is_occluded": 2,
    "is_truncated": 2,
    "is_group_of": 2,
}

RESUMABLE_APPLY_COLUMNS = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, count({name}) AS n_values, coalesce(sum({name}), 0)::DOUBLE AS value_sum,
       min({name})::DOUBLE AS value_min, max({name})::DOUBLE AS value_max, {run_no} AS run_no
FROM box_annotations""" for name, run_no in _COLUMN_RUNS.items())

RESTART_MAP = "SELECT line_no, strlen(title) AS title_length, title IS NULL AS failed, 1 AS attempt FROM image_catalog"

_RANKED_COLUMNS = ("is_occluded", "x_min", "x_max", "y_min", "y_max")
_CUME_DIST_EXPRS = ", ".join(
    f"CASE WHEN b.{name} >= 0 THEN cume_dist() OVER (PARTITION BY b.{name} >= 0 ORDER BY b.{name}) END AS {name}"
    for name in _RANKED_COLUMNS
)
_RETRIED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN min({name}) < 0 THEN '{name}' END" for name in _RANKED_COLUMNS
)

RESUMABLE_TRANSFORM_COLUMNS = f"""
SELECT line_no, {_CUME_DIST_EXPRS}, (SELECT concat_ws(',', {_RETRIED_COLUMN_EXPRS}) FROM box_annotations) AS redone FROM box_annotations b"""
