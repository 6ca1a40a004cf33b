"""DuckDB SQL for the non-randomized queries in ``labels``."""

_LABELS_CTE = """
WITH unpacked AS (SELECT run_id, unnest(labels) AS label FROM (SELECT DISTINCT * FROM label_batches)),
counts AS (SELECT run_id, label, count(*) AS n_label FROM unpacked WHERE label IS NOT NULL GROUP BY ALL)
"""

BALANCED_WEIGHTS_SQL = f"""{_LABELS_CTE}
SELECT *, sum(n_label) OVER run / (count(*) OVER run * n_label) AS weight
FROM counts WINDOW run AS (PARTITION BY run_id)
"""

LABEL_DOMAINS_SQL = f"""{_LABELS_CTE},
domains AS (
    SELECT run_id, coalesce(sum(n_label), 0)::BIGINT AS n_labels, count(label)::INT AS n_classes,
           min(label) AS min_label, max(label) AS max_label,
           count(label) = 0 OR list(label ORDER BY label) = range(count(label)) AS contiguous
    FROM (SELECT run_id FROM label_batches UNION SELECT run_id FROM training_runs)
    LEFT JOIN counts USING (run_id) GROUP BY run_id)
SELECT domains.*,
       CASE WHEN num_classes <> n_classes THEN 'error' WHEN contiguous THEN 'ok' ELSE 'warning' END AS status
FROM domains LEFT JOIN training_runs USING (run_id)
"""
