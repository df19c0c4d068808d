"""DuckDB reference queries for the jobs in ``inputs``."""

CSV_CTES = r"""
csv_files AS (
    SELECT file_id, kind,
           regexp_extract_all(regexp_replace(file_text, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\n])*\n?') AS pieces
    FROM source_files WHERE kind IN ('classes', 'boxes', 'segments', 'catalog')),
csv_lines AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY place) - (kind <> 'classes')::INT AS record_no,
           list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda f: nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS fields
    FROM (SELECT file_id, kind, regexp_replace(unnest(pieces), '\r?\n$', '') AS line,
                 generate_subscripts(pieces, 1) AS place FROM csv_files)
    WHERE line <> ''),
csv_headers AS (
    SELECT f.file_id, kind, CASE WHEN kind = 'classes' THEN ['LabelName', 'Category'] ELSE fields END AS header,
           kind = 'classes' OR list_has_all(
               fields, ['ImageID', CASE WHEN kind = 'catalog' THEN 'OriginalURL' ELSE 'LabelName' END]) AS usable
    FROM csv_files f LEFT JOIN csv_lines l ON f.file_id = l.file_id AND record_no = 0),
csv_records AS (
    SELECT *, len(fields) - len(header) AS surplus, row_number() OVER (ORDER BY file_id, record_no) AS line_no
    FROM csv_lines JOIN csv_headers USING (file_id) WHERE record_no > 0)
"""


def fields(**headers_by_alias: str) -> str:
    """Build a select list that looks up ``csv_records`` fields by CSV header and aliases each to its keyword."""
    return ", ".join(
        f"fields[list_position(header, '{header}')] AS {alias}"
        for alias, header in headers_by_alias.items()
    )


def valid_records_sql(kind: str) -> str:
    return f"csv_records WHERE kind = '{kind}' AND usable AND surplus <= 0"


_CATALOG_FIELDS = fields(
    image_id="ImageID",
    original_url="OriginalURL",
    author="Author",
    title="Title",
    original_size="OriginalSize",
)

READ_CLASS_FILES = f"""
WITH {CSV_CTES}
SELECT file_id, record_no, {fields(label_name="LabelName", category="Category")} FROM {valid_records_sql("classes")}"""

READ_CATALOG_FILES = f"WITH {CSV_CTES} SELECT file_id, record_no, {_CATALOG_FIELDS} FROM {valid_records_sql('catalog')}"

READ_STAGED_CATALOG = f"WITH {CSV_CTES} SELECT file_id, {_CATALOG_FIELDS} FROM {valid_records_sql('catalog')}"

READ_BOX_FILES = rf"""
WITH {CSV_CTES},
texts AS (
    SELECT file_id, record_no, surplus, {fields(image_id="ImageID", label_name="LabelName")},
           {fields(x_min="XMin", x_max="XMax", y_min="YMin", y_max="YMax")}
    FROM csv_records WHERE kind = 'boxes' AND usable),
judged AS (
    SELECT file_id, record_no,
           CASE WHEN surplus > 0 THEN 'too_many_fields'
                WHEN len(list_filter([x_min, x_max, y_min, y_max], lambda edge: NOT (
                    regexp_full_match(edge, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                    AND isfinite(TRY_CAST(edge AS DOUBLE))))) > 0 THEN 'bad_number' END AS reject_reason
    FROM texts)
SELECT j.file_id, j.record_no, image_id, label_name, x_min::DOUBLE AS x_min, x_max::DOUBLE AS x_max,
       y_min::DOUBLE AS y_min, y_max::DOUBLE AS y_max, reject_reason
FROM judged j LEFT JOIN texts t ON j.file_id = t.file_id AND j.record_no = t.record_no AND reject_reason IS NULL"""

VALIDATE_SOURCE_FILES = f"""
WITH {CSV_CTES}
SELECT h.file_id, h.kind, count(record_no) AS n_records,
       count(*) FILTER (surplus > 0) AS n_long, count(*) FILTER (surplus < 0) AS n_short,
       CASE WHEN h.file_id NOT IN (SELECT file_id FROM csv_lines) THEN 'empty'
            WHEN NOT h.usable THEN 'missing_column' WHEN n_records = 0 THEN 'no_records'
            WHEN n_long > 0 THEN 'long_records' ELSE 'ok' END AS verdict
FROM csv_headers h LEFT JOIN csv_records USING (file_id) GROUP BY h.file_id, h.kind, h.usable"""

STAGE_REMOTE_FILES = """
SELECT file_id, kind, strlen(file_text) AS n_bytes, md5(file_text) AS file_md5,
       kind || '/' || file_id // 1000 || '/' || file_id || '.csv' AS staged_path
FROM source_files WHERE kind IN ('classes', 'boxes', 'segments', 'catalog')"""

_DELIMITED_FILES = r"""
    SELECT *, CASE WHEN kind = 'paths' THEN regexp_extract_all(file_text, '[^\x00]*\x00|[^\x00]+')
                   ELSE regexp_extract_all(file_text, '[^\n]*\n|[^\n]+') END AS records
    FROM source_files"""

COPY_DELIMITED_RECORDS = f"""
SELECT file_id, record_no, replace(record, chr(CASE WHEN kind = 'paths' THEN 0 ELSE 10 END), '') AS record_text,
       strlen(record) AS n_bytes
FROM (SELECT file_id, kind, generate_subscripts(records, 1) AS record_no, unnest(records) AS record
      FROM ({_DELIMITED_FILES}) WHERE kind IN ('paths', 'notes'))"""

SOURCE_FILE_TOTALS = f"""
SELECT kind, count(*) AS n_files, sum(len(records))::BIGINT AS n_records, sum(strlen(file_text))::BIGINT AS n_bytes
FROM ({_DELIMITED_FILES}) GROUP BY kind"""
