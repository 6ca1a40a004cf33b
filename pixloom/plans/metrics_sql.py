"""DuckDB SQL for the exact (non-approximate) queries in ``metrics``."""

_SCORED_CTE = """
WITH outputs AS (
    SELECT * REPLACE (logits::DOUBLE[] AS logits), len(logits) > 0 AND list_count(logits) = len(logits) AS whole
    FROM (SELECT DISTINCT * FROM batch_outputs)),
checked AS (
    SELECT outputs.*, list_max(logits) AS top, loss_weights, loss_weights[label::BIGINT + 1] AS entry,
           coalesce(whole AND list_bool_and([isfinite(z) FOR z IN logits])
                    AND label >= 0 AND label < len(logits), false) AS usable
    FROM outputs LEFT JOIN training_runs USING (run_id)),
scored AS (
    SELECT *, CASE WHEN whole THEN list_position(logits, top) - 1 END AS prediction,
           usable AND prediction = label AS correct, list_sum([exp(z - top) FOR z IN logits]) AS odds,
           CASE WHEN usable THEN ln(odds) + (top - logits[label + 1]) END AS loss,
           CASE WHEN label IS NULL OR label < 0 THEN 'bad_label' WHEN loss_weights IS NULL THEN 'unweighted'
                WHEN isfinite(entry) AND entry >= 0 THEN 'weighted' ELSE 'no_weight' END AS status,
           CASE status WHEN 'weighted' THEN entry WHEN 'unweighted' THEN 1 END AS weight
    FROM checked),
passes AS (
    SELECT run_id, epoch, phase, count(loss) AS n_rows, count(*) - count(loss) AS n_skipped,
           count(*) FILTER (correct) AS n_correct, n_correct / nullif(n_rows, 0) AS accuracy
    FROM scored GROUP BY run_id, epoch, phase),
batches AS (
    SELECT run_id, epoch, phase, batch_no, count(*) AS n_rows, sum(weight) AS weight_sum,
           sum(weight * loss) / nullif(sum(weight), 0) AS loss
    FROM scored WHERE usable AND weight IS NOT NULL GROUP BY run_id, epoch, phase, batch_no),
losses AS (
    SELECT run_id, epoch, phase, count(*) AS n_batches, sum(n_rows)::BIGINT AS n_rows,
           sum(loss * n_rows) / sum(n_rows) AS loss
    FROM batches WHERE weight_sum > 0 GROUP BY run_id, epoch, phase),
figures AS (SELECT passes.*, loss FROM passes LEFT JOIN losses USING (run_id, epoch, phase))
"""

PREDICTED_CLASSES_SQL = (
    _SCORED_CTE + "SELECT run_id, epoch, phase, example_id, prediction FROM scored"
)

SAMPLE_LOSSES_SQL = (
    _SCORED_CTE
    + "SELECT run_id, epoch, phase, example_id, round(loss, 6) AS loss FROM scored"
)

SAMPLE_WEIGHTS_SQL = (
    _SCORED_CTE
    + "SELECT run_id, epoch, phase, example_id, label, status, weight FROM scored"
)

ACCURACY_SQL = _SCORED_CTE + "SELECT * FROM passes"

BATCH_LOSSES_SQL = _SCORED_CTE + "SELECT * FROM batches"

EPOCH_LOSSES_SQL = _SCORED_CTE + "SELECT * FROM losses"

RUNNING_ACCURACY_SQL = f"""{_SCORED_CTE}
SELECT DISTINCT run_id, epoch, phase, batch_no, count(*) OVER so_far AS rows_so_far,
       count(*) FILTER (correct) OVER so_far AS correct_so_far, correct_so_far / rows_so_far AS accuracy
FROM scored WHERE usable WINDOW so_far AS (PARTITION BY run_id, epoch, phase ORDER BY batch_no)
"""

TRAINING_CURVES_SQL = f"""{_SCORED_CTE}
SELECT run_id, epoch,
       max(loss) FILTER (phase = 'train') AS train_loss, max(accuracy) FILTER (phase = 'train') AS train_acc,
       max(loss) FILTER (phase = 'valid') AS valid_loss, max(accuracy) FILTER (phase = 'valid') AS valid_acc
FROM figures GROUP BY ALL
"""

CUSTOM_LOSSES_SQL = f"""{_SCORED_CTE},
classes AS (
    SELECT *, unnest(logits) AS z, unnest(range(len(logits))) AS class_no
    FROM scored WHERE usable AND phase = 'valid'),
samples AS (
    SELECT run_id, epoch, example_id, correct,
           sum(pow(exp(z - top) / odds - (class_no = label)::INT, 2)) AS brier,
           sum(if(class_no = label, 0, greatest(0, 1 + z - logits[label + 1]))) AS hinge
    FROM classes GROUP BY ALL)
SELECT run_id, epoch, loss_name, count(*) AS n_rows, avg(value) AS loss, avg(correct::INT) AS accuracy
FROM samples UNPIVOT (value FOR loss_name IN (brier, hinge)) GROUP BY ALL
"""

CLASS_ACCURACY_SQL = f"""{_SCORED_CTE},
last_pass AS (
    SELECT * FROM scored WHERE usable AND phase = 'valid' QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id)),
roles AS (
    SELECT run_id, epoch, correct, label AS class_no, true AS is_label FROM last_pass
    UNION ALL SELECT run_id, epoch, correct, prediction, false FROM last_pass)
SELECT run_id, class_no, epoch, count(*) FILTER (is_label) AS n_true,
       count(*) FILTER (NOT is_label) AS n_predicted, count(*) FILTER (is_label AND correct) AS n_correct,
       n_correct / nullif(n_true, 0) AS accuracy
FROM roles GROUP BY run_id, class_no, epoch
"""
