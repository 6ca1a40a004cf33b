"""DuckDB SQL for the queries in ``submissions``."""

from pixloom.plans.datasets_sql import IS_IMAGE

_LINES_CTE = """
WITH parsed AS (
    SELECT DISTINCT *, coalesce(prediction IN (0, 1), false) AS mapped,
           CASE WHEN regexp_full_match(file_id, '[+-]?[0-9]+') THEN try_cast(file_id AS BIGINT) END AS value
    FROM predictions),
flagged AS (
    SELECT *, bool_and(value IS NOT NULL) OVER submission AS is_numeric,
           bool_and(mapped) OVER submission AS accepted
    FROM parsed WINDOW submission AS (PARTITION BY job_id, folder)),
coerced AS (
    SELECT *, CASE WHEN is_numeric THEN value END AS id_number,
           CASE WHEN NOT is_numeric THEN file_id END AS id_text, coalesce(id_number::VARCHAR, id_text) AS id
    FROM flagged),
lines AS (
    SELECT *, row_number() OVER (PARTITION BY job_id, folder ORDER BY id_number, seq) AS line_no FROM coerced)
"""

MAPPED_LABELS_SQL = f"""{_LINES_CTE}
SELECT job_id, seq, file_id, mapped, CASE WHEN mapped THEN prediction END AS label,
       CASE prediction WHEN 0 THEN 'cat' WHEN 1 THEN 'dog' END AS label_name
FROM lines
"""

COERCED_IDS_SQL = (
    _LINES_CTE + "SELECT job_id, seq, is_numeric, id_number, id_text FROM lines"
)

SORTED_LINES_SQL = (
    _LINES_CTE + "SELECT job_id, folder, line_no, id, prediction FROM lines"
)

FIRST_LINES_SQL = f"""{_LINES_CTE}
SELECT job_id, folder, line_no::INT AS line_no, id, prediction FROM lines WHERE line_no <= 10
"""

WRITTEN_LINES_SQL = f"""{_LINES_CTE}
SELECT job_id, folder, line_no, nullif(id, '') AS id, prediction AS label FROM lines WHERE accepted
"""

VERSIONED_FILES_SQL = f"""{_LINES_CTE},
exports AS (
    SELECT folder, job_id, max(scored_at) AS finished_at, count(*) AS n_lines,
           count(*) FILTER (prediction = 1) AS n_ones
    FROM lines WHERE accepted GROUP BY ALL)
SELECT folder, strftime(finished_at, 'submission_%Y%m%d%H%M.csv') AS file_name, job_id, n_lines, n_ones
FROM exports
QUALIFY row_number() OVER (PARTITION BY folder, file_name ORDER BY finished_at DESC, job_id DESC) = 1
"""

CLASS_SHARES_SQL = f"""{_LINES_CTE},
counts AS (
    SELECT job_id, folder, prediction, count(*) AS n_rows FROM lines WHERE prediction IS NOT NULL GROUP BY ALL)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY job_id, folder) AS share,
       (row_number() OVER (PARTITION BY job_id, folder ORDER BY n_rows DESC, prediction))::INT AS place
FROM counts
"""

RECONCILED_COUNTS_SQL = f"""{_LINES_CTE},
sizes AS (SELECT folder, count(*) AS size FROM folder_entries WHERE {IS_IMAGE} GROUP BY ALL)
SELECT job_id, folder, coalesce(any_value(size), 0) AS n_images, count(file_id) AS n_ids,
       count(prediction) AS n_predictions, n_images = n_ids AND n_ids = n_predictions AS ok
FROM lines LEFT JOIN sizes USING (folder) GROUP BY job_id, folder
"""

SUBMISSION_PROFILES_SQL = f"""{_LINES_CTE}
SELECT job_id, folder, count(*) AS n_rows, if(is_numeric, 'integer', 'text') AS id_type,
       2 * count(*) - count(file_id) - count(prediction) AS null_cells,
       coalesce(min(id_number)::VARCHAR, min(id_text)) AS id_min,
       coalesce(max(id_number)::VARCHAR, max(id_text)) AS id_max,
       coalesce(array_to_string(list_sort(list_distinct(list(prediction))), ','), '') AS label_values
FROM lines GROUP BY job_id, folder, is_numeric
"""

LATEST_LABELS_SQL = """
SELECT folder, file_id, prediction AS label, job_id
FROM predictions WHERE file_id IS NOT NULL AND prediction IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY folder, file_id ORDER BY scored_at DESC, job_id DESC, seq DESC) = 1
"""
