"""DuckDB reference queries for the jobs in ``subsets``."""


def boxes_matching_any(*categories: str) -> str:
    """Build a query for boxes in any of ``categories``, or with any known label if none are given."""
    where_clause = f"WHERE category IN {list(categories)}" if categories else ""
    return f"SELECT * FROM box_annotations WHERE label_name IN (SELECT label_name FROM class_descriptions {where_clause})"


def boxes_matching_all(first: str, *others: str) -> str:
    """Build a query for boxes of category ``first`` in images that also contain every category in ``others``."""
    return boxes_matching_any(first) + "".join(
        f" AND image_id IN (SELECT image_id FROM ({boxes_matching_any(category)}))"
        for category in others
    )


def manifest(boxes_sql: str) -> str:
    """Build a query for the distinct URLs of ``boxes_sql``, each with its first (box, catalog row) pair and index."""
    return f"""
    SELECT *, row_number() OVER (ORDER BY first_line_no, catalog_line_no) - 1 AS pos, count(*) OVER () AS n_urls
    FROM (
        SELECT c.original_url, b.image_id, b.line_no AS first_line_no, c.line_no AS catalog_line_no
        FROM ({boxes_sql}) b JOIN image_catalog c USING (image_id)
        WHERE c.original_url IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY c.original_url ORDER BY b.line_no, c.line_no) = 1)"""


CATEGORY_BOXES = """
    SELECT DISTINCT c.category, b.line_no, b.image_id, b.label_name
    FROM box_annotations b JOIN class_descriptions c USING (label_name) WHERE c.category IS NOT NULL"""

CATEGORIES = (
    "SELECT DISTINCT category FROM class_descriptions WHERE category IS NOT NULL"
)

REQUEST_CTES = f"""
request_names AS (
    SELECT request_id, coalesce(name, '') AS name, min(place) AS place
    FROM (SELECT request_id, unnest(categories) AS name, generate_subscripts(categories, 1) AS place
          FROM subset_requests)
    GROUP BY ALL),
counted_requests AS (
    SELECT request_id, ndata, coalesce(savepath, 'train_data') AS savepath,
           CASE WHEN subset_type = 'inter' THEN 'intersection' ELSE 'union' END AS set_mode,
           count(name)::INT AS n_names, arg_min(name, place) AS first_name,
           coalesce(list(name ORDER BY place) FILTER (name = '' OR (name IS NOT NULL AND category IS NULL)), [])
               AS unknown_names
    FROM subset_requests LEFT JOIN request_names USING (request_id) LEFT JOIN ({CATEGORIES}) ON name = category
    GROUP BY ALL),
checked_requests AS (
    SELECT *, CASE WHEN len(unknown_names) > 0 THEN 'unknown_category'
                   WHEN set_mode = 'intersection' AND n_names = 0 THEN 'no_category' ELSE 'ok' END AS verdict
    FROM counted_requests),
request_classes AS (
    SELECT r.request_id, r.set_mode, r.n_names, r.first_name, n.place, c.*
    FROM checked_requests r LEFT JOIN request_names n USING (request_id)
    JOIN class_descriptions c ON r.n_names = 0 OR c.category = n.name
    WHERE r.verdict = 'ok'),
request_boxes AS (
    SELECT c.request_id, b.image_id, b.line_no
    FROM request_classes c JOIN box_annotations b USING (label_name)
    QUALIFY set_mode = 'union' OR (
        category = first_name AND count(DISTINCT category) OVER (PARTITION BY request_id, image_id) = n_names)),
request_urls AS (
    SELECT request_id, original_url, image_id, b.line_no AS box_line_no, c.line_no AS catalog_line_no
    FROM request_boxes b JOIN image_catalog c USING (image_id) WHERE original_url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id, original_url ORDER BY b.line_no, c.line_no) = 1),
request_manifests AS (
    SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY box_line_no, catalog_line_no) - 1 AS pos,
           original_url, image_id
    FROM request_urls JOIN subset_requests USING (request_id)
    QUALIFY ndata IS NULL OR pos < ndata + CASE WHEN ndata < 0 THEN count(*) OVER (PARTITION BY request_id) ELSE 0 END)
"""

SELECT_MATCH_DAY = f"SELECT original_url, pos, image_id FROM ({manifest(boxes_matching_all('Football', 'Person'))})"

_MANIFEST_SELECT = "SELECT original_url, image_id, first_line_no FROM"

SELECT_ANY = (
    f"{_MANIFEST_SELECT} ({manifest(boxes_matching_any('Dog', 'Bicycle', 'Helmet'))})"
)

SELECT_ALL = (
    f"{_MANIFEST_SELECT} ({manifest(boxes_matching_all('Shoe', 'Football', 'Person'))})"
)

MANIFEST_TAKE_FIRST = (
    f"{_MANIFEST_SELECT} ({manifest(boxes_matching_any())}) WHERE pos < 100"
)

MANIFEST_DROP_LAST = (
    f"{_MANIFEST_SELECT} ({manifest(boxes_matching_any())}) WHERE pos < n_urls - 100"
)

SELECT_FOR_REQUESTS = f"WITH {REQUEST_CTES} SELECT * FROM request_manifests"

VALIDATE_REQUESTS = f"""
WITH {REQUEST_CTES}
SELECT request_id, set_mode, savepath, n_names, unknown_names, verdict FROM checked_requests"""

NAME_BOX_CATEGORIES = """
SELECT b.line_no, b.image_id, b.label_name, c.category
FROM box_annotations b JOIN class_descriptions c USING (label_name)
QUALIFY row_number() OVER (PARTITION BY b.line_no ORDER BY c.line_no DESC) = 1"""

UNION_BOXES = f"""
SELECT row_number() OVER (ORDER BY place, line_no) - 1 AS pos, category, line_no, image_id, label_name
FROM ({CATEGORY_BOXES})
JOIN (VALUES ('Dog', 1), ('Bicycle', 2), ('Pushbike', 3)) AS named(category, place) USING (category)"""

COOCCURRING_BOXES = f"""
SELECT x.line_no AS line_no_x, y.line_no AS line_no_y, image_id,
       x.x_min AS x_min_x, x.x_max AS x_max_x, x.y_min AS y_min_x, x.y_max AS y_max_x,
       y.x_min AS x_min_y, y.x_max AS x_max_y, y.y_min AS y_min_y, y.y_max AS y_max_y
FROM ({boxes_matching_any("Football")}) x JOIN ({boxes_matching_any("Person")}) y USING (image_id)"""

CATEGORY_SUBSET_SIZES = f"""
SELECT category, count(DISTINCT b.line_no) AS n_boxes, count(DISTINCT b.image_id) AS n_images,
       count(DISTINCT original_url) AS n_urls,
       n_boxes - count(DISTINCT b.line_no) FILTER (original_url IS NOT NULL) AS n_boxes_without_url,
       count(b.line_no) AS n_export_rows
FROM ({CATEGORIES}) LEFT JOIN ({CATEGORY_BOXES}) b USING (category) LEFT JOIN image_catalog USING (image_id)
GROUP BY category"""

CATEGORY_PAIR_SIZES = f"""
WITH shown AS (SELECT DISTINCT category, image_id FROM ({CATEGORY_BOXES}) WHERE image_id IS NOT NULL),
sized AS (SELECT *, count(*) OVER (PARTITION BY category) AS n FROM shown)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS n_both, a.n + b.n - count(*) AS n_either
FROM sized a JOIN sized b ON a.image_id = b.image_id AND a.category < b.category
GROUP BY a.category, b.category, a.n, b.n"""

EXACT_SUBSET_SIZES = f"""
SELECT 'category' AS scope, category AS subject, count(DISTINCT image_id) AS n_images
FROM ({CATEGORIES}) LEFT JOIN ({CATEGORY_BOXES}) USING (category) GROUP BY category
UNION ALL
SELECT 'request', request_id::VARCHAR, count(DISTINCT image_id)
FROM subset_requests r
LEFT JOIN class_descriptions c ON coalesce(len(r.categories), 0) = 0 OR list_contains(r.categories, c.category)
LEFT JOIN box_annotations USING (label_name)
GROUP BY request_id"""

AUDIT_INPUT_LINKS = """
WITH boxes AS (
    SELECT b.line_no, count(c.line_no) AS n_listed, count(c.original_url) AS n_urls
    FROM box_annotations b LEFT JOIN image_catalog c USING (image_id) GROUP BY b.line_no)
SELECT 'box_unknown_label' AS check_name, count(*) AS n_rows, min(line_no) AS first_line_no
FROM box_annotations ANTI JOIN class_descriptions USING (label_name)
UNION ALL SELECT 'box_uncatalogued', count(*), min(line_no) FROM boxes WHERE n_listed = 0
UNION ALL SELECT 'box_without_url', count(*), min(line_no) FROM boxes WHERE n_listed > 0 AND n_urls = 0
UNION ALL SELECT 'box_multiplied', count(*), min(line_no) FROM boxes WHERE n_listed > 1
UNION ALL SELECT 'catalog_without_boxes', count(*), min(line_no)
FROM image_catalog ANTI JOIN box_annotations USING (image_id)
UNION ALL SELECT 'catalog_repeated_id', count(*), min(a.line_no)
FROM image_catalog a SEMI JOIN image_catalog b ON a.image_id = b.image_id AND b.line_no < a.line_no
UNION ALL SELECT 'catalog_repeated_url', count(*), min(a.line_no)
FROM image_catalog a SEMI JOIN image_catalog b ON a.original_url = b.original_url AND b.line_no < a.line_no
UNION ALL SELECT 'class_repeated_label', count(*), min(a.line_no)
FROM class_descriptions a SEMI JOIN class_descriptions b ON a.label_name = b.label_name AND b.line_no < a.line_no"""
