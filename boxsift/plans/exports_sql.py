"""DuckDB reference queries for the jobs in ``exports``."""

from boxsift.plans.downloads_sql import REACHABLE_RESPONSES, DISTINCT_CALLS, outcomes
from boxsift.plans.inputs_sql import CSV_CTES, fields, valid_records_sql
from boxsift.plans.subsets_sql import (
    REQUEST_CTES,
    boxes_matching_any,
    boxes_matching_all,
    manifest,
)

_URL_REPORT_SELECT = (
    "SELECT original_url, pos, image_id, file_name, outcome, body_md5 FROM"
)
_INTERSECTION_MANIFEST = manifest(boxes_matching_all("Football", "Person"))
_UNION_MANIFEST = manifest(boxes_matching_any("Football", "Person"))
_LIMITED_MANIFEST = f"SELECT * FROM ({manifest(boxes_matching_any('Person', 'Bicycle'))}) WHERE pos < 500"

EXPORT_INTERSECTION_SUBSET = (
    f"{_URL_REPORT_SELECT} ({outcomes(_INTERSECTION_MANIFEST)})"
)

EXPORT_UNION_SUBSET = f"{_URL_REPORT_SELECT} ({outcomes(_UNION_MANIFEST)})"

EXPORT_LIMITED_SUBSET = f"{_URL_REPORT_SELECT} ({outcomes(_LIMITED_MANIFEST)})"

EXPORT_ALL_CLASSES = f"""
SELECT file_name, original_url, n_bytes, body_md5 FROM ({outcomes(manifest(boxes_matching_any()))}) WHERE outcome = 'saved'"""

EXPORT_INTO_EXISTING_FOLDER = f"""
SELECT file_name, run_no, original_url, body_md5
FROM (SELECT *, 1 AS run_no FROM ({outcomes(manifest(boxes_matching_any("Football")))})
      UNION ALL SELECT *, 2 FROM ({outcomes(manifest(boxes_matching_any("Dog")))}))
WHERE outcome = 'saved' QUALIFY run_no = max(run_no) OVER (PARTITION BY file_name)"""

EXPORT_RESUME_AFTER_STOP = f"""
WITH finished AS (
    SELECT url AS original_url, http_status, n_bytes FROM ({DISTINCT_CALLS}) WHERE http_status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY called_at DESC, call_id DESC) = 1),
wanted AS ({_UNION_MANIFEST})
SELECT original_url, 'journal' AS origin, 0 AS new_calls, http_status, n_bytes
FROM wanted JOIN finished USING (original_url)
UNION ALL
SELECT original_url, CASE WHEN http_status IS NULL THEN 'unreachable' ELSE 'fetched' END,
       coalesce(dropped_calls + 1, 3), http_status, octet_length(body)
FROM wanted ANTI JOIN finished USING (original_url) LEFT JOIN ({REACHABLE_RESPONSES}) USING (original_url)"""

JOURNALLED_CALLS = f"""
SELECT original_url, call_no::INT AS call_no, CASE WHEN call_no > dropped_calls THEN http_status END AS http_status,
       CASE WHEN call_no > dropped_calls THEN octet_length(body) END AS n_bytes, n_urls AS n_total
FROM (SELECT *, unnest(generate_series(1, least(dropped_calls::BIGINT + 1, 3))) AS call_no
      FROM ({_UNION_MANIFEST}) LEFT JOIN web_responses ON url = original_url)"""

_PERSON_MANIFEST = manifest(boxes_matching_any("Person"))

REPAIR_FAILED_EXPORT = f"""
SELECT original_url, mended.file_name, broken.outcome AS first_outcome, mended.outcome, mended.body_md5
FROM ({outcomes(_PERSON_MANIFEST, unwritable="file_name LIKE '1%'")}) broken
JOIN ({outcomes(_PERSON_MANIFEST, max_calls=6)}) mended USING (original_url)"""

EXPORT_REQUESTED_SUBSETS = f"""
WITH {REQUEST_CTES}
SELECT request_id, verdict <> 'ok' AS refused, CASE WHEN verdict = 'ok' THEN count(original_url) END AS n_urls,
       CASE WHEN verdict = 'ok' THEN count(DISTINCT file_name) FILTER (fault IS NULL) END AS n_files
FROM checked_requests LEFT JOIN ({outcomes("SELECT * FROM request_manifests")}) USING (request_id)
GROUP BY request_id, verdict"""

EXPORT_FROM_CSV_FILES = f"""
WITH {CSV_CTES},
class_descriptions AS (SELECT {fields(label_name="LabelName", category="Category")} FROM {valid_records_sql("classes")}),
box_annotations AS (SELECT line_no, {fields(image_id="ImageID", label_name="LabelName")} FROM {valid_records_sql("boxes")}),
image_catalog AS (SELECT line_no, {fields(image_id="ImageID", original_url="OriginalURL")} FROM {valid_records_sql("catalog")})
SELECT file_name, original_url, n_bytes FROM ({outcomes(_INTERSECTION_MANIFEST)}) WHERE outcome = 'saved'"""

EXPORT_SEGMENT_SUBSET = f"""
WITH {CSV_CTES},
box_annotations AS (
    SELECT {fields(image_id="ImageID", label_name="LabelName", mask_path="MaskPath", box_id="BoxID")}
    FROM {valid_records_sql("segments")}),
images AS (SELECT {fields(image_id="ImageID", original_url="OriginalURL", title="Title")} FROM {valid_records_sql("catalog")})
SELECT image_id, label_name, mask_path, box_id, original_url, title,
       coalesce(http_status NOT BETWEEN 400 AND 599, false) AS fetched
FROM ({boxes_matching_any("Football", "Person")}) LEFT JOIN images USING (image_id) LEFT JOIN ({REACHABLE_RESPONSES}) USING (original_url)"""

_BOX_STRING_COLUMNS = "image_id drawn_by label_name original_url landing_url license author title original_size".split()

EXPORT_BOX_TABLE = f"""
SELECT * REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in _BOX_STRING_COLUMNS)})
FROM (SELECT b.* EXCLUDE (line_no), c.* EXCLUDE (line_no, image_id)
      FROM ({boxes_matching_any("Football", "Person")}) b LEFT JOIN image_catalog c ON b.image_id = c.image_id)"""

EXPORT_LABEL_TABLES = f"""
WITH {REQUEST_CTES}
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY place, line_no) - 1 AS pos,
       nullif(category, '') AS category, nullif(label_name, '') AS label_name
FROM request_classes"""
