"""DuckDB SQL for the non-randomized queries in ``datasets``."""

IS_IMAGE = (
    "(ends_with(path, '.jpg') OR ends_with(path, '.jpeg') OR ends_with(path, '.png'))"
)

_ENTRIES_CTE = f"""
WITH named AS (
    SELECT path, folder, string_split(path, '/')[-1] AS file_name, {IS_IMAGE} AS is_image,
           ends_with(folder, '/train') AS labelled, labelled OR ends_with(folder, '/test') AS in_dataset
    FROM folder_entries),
entries AS (
    SELECT *, array_to_string(string_split(file_name, '.')[:-2], '.') AS before_last_dot,
           CASE WHEN replace(before_last_dot, '.', '') <> '' THEN before_last_dot ELSE file_name END AS id,
           CASE WHEN NOT labelled THEN -1 WHEN starts_with(lower(file_name), 'cat') THEN 0 ELSE 1 END AS label
    FROM named),
images AS (
    SELECT *, row_number() OVER (PARTITION BY folder ORDER BY path) - 1 AS position,
           count(*) OVER (PARTITION BY folder) AS folder_size
    FROM entries WHERE is_image)
"""

IMAGE_ENTRIES_SQL = _ENTRIES_CTE + "SELECT path, folder FROM images"

FILE_IDS_SQL = _ENTRIES_CTE + "SELECT path, file_name, id FROM entries"

NAME_LABELS_SQL = _ENTRIES_CTE + "SELECT path, label FROM images"

MANIFEST_SQL = (
    _ENTRIES_CTE
    + "SELECT path, folder, file_name, id, label FROM images WHERE in_dataset"
)

FOLDER_LABEL_COUNTS_SQL = f"""{_ENTRIES_CTE}
SELECT folder, label, count(*) AS n_images FROM images WHERE labelled GROUP BY ALL
"""

LABEL_HISTOGRAM_SQL = (
    _ENTRIES_CTE
    + "SELECT label, count(*) AS n_images FROM images WHERE labelled GROUP BY ALL"
)

DATASET_SIZES_SQL = f"""{_ENTRIES_CTE},
sizes AS (
    SELECT folder, labelled, count(*) AS n_entries, count(*) FILTER (is_image) AS n_images
    FROM entries WHERE in_dataset GROUP BY ALL)
SELECT folder, n_entries, n_images,
       CASE WHEN labelled THEN n_images * 65 // 100 END AS n_train, n_images - n_train AS n_valid,
       if(labelled, (n_train + 63) // 64 + (n_valid + 63) // 64, (n_images + 511) // 512) AS n_batches
FROM sizes
"""

INDEX_LOOKUPS_SQL = f"""{_ENTRIES_CTE}
SELECT request_id, path IS NOT NULL AS found, position, path
FROM index_requests r
LEFT JOIN images i ON i.folder = r.folder AND r.idx IN (i.position, i.position - i.folder_size)
"""

FOLDER_BATCHES_SQL = f"""{_ENTRIES_CTE},
batched AS (SELECT *, position // if(labelled, 64, 512) AS batch_no FROM images WHERE in_dataset)
SELECT path, folder, position, batch_no, (count(*) OVER (PARTITION BY folder, batch_no))::INT AS batch_rows
FROM batched
"""
