"""DuckDB SQL for the queries in ``history``."""

# Recursive CTE over ``scores`` in epoch order. ``outcomes`` holds the final state per attempt and stopping rule.
_EARLY_STOPPING_CTE = """
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, attempt, rule ORDER BY epoch) AS n
    FROM scores WHERE score IS NOT NULL),
walk AS (
    SELECT run_id, attempt, rule, n, epoch AS best_epoch, score AS best, 0 AS counter, NULL::INT AS stop_epoch
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT run_id, attempt, rule, n + 1, if(gain, epoch, best_epoch), if(gain, score, best),
           if(gain, 0, counter + 1), CASE WHEN NOT gain AND counter + 1 >= rule.patience THEN epoch END
    FROM (
        SELECT w.*, s.epoch, s.score,
               NOT isnan(s.score) AND NOT isnan(w.best + w.rule.sign * w.rule.min_delta)
               AND if(w.rule.sign > 0, s.score > w.best + w.rule.min_delta,
                                       s.score < w.best - w.rule.min_delta) AS gain
        FROM walk w JOIN numbered s
            ON s.run_id = w.run_id AND s.attempt = w.attempt AND s.rule = w.rule AND s.n = w.n + 1
        WHERE w.stop_epoch IS NULL)),
outcomes AS (SELECT * FROM walk QUALIFY n = max(n) OVER (PARTITION BY run_id, attempt, rule))
"""

_EPOCHS_CTE = "WITH RECURSIVE epochs AS (SELECT DISTINCT * FROM epoch_history)"

STOP_DECISIONS_SQL = f"""{_EPOCHS_CTE},
scores AS (
    SELECT run_id, attempt, epoch,
           CASE coalesce(stop_mode, 'max') WHEN 'max' THEN 1 WHEN 'min' THEN -1 END AS sign,
           CASE sign WHEN 1 THEN valid_acc WHEN -1 THEN valid_loss END AS score,
           struct_pack(sign := sign, patience := coalesce(patience, 7),
                       min_delta := coalesce(min_delta, 1e-4)) AS rule
    FROM epochs LEFT JOIN training_runs USING (run_id)),
{_EARLY_STOPPING_CTE}
SELECT run_id, attempt,
       CASE WHEN sign IS NULL THEN 'bad_mode' WHEN stop_epoch IS NULL THEN 'running' ELSE 'stopped' END AS status,
       best_epoch, CASE WHEN NOT isnan(best) THEN best END AS best_score,
       CASE WHEN sign IS NOT NULL THEN coalesce(counter, 0) END AS counter, stop_epoch
FROM (SELECT DISTINCT run_id, attempt, sign FROM scores) LEFT JOIN outcomes USING (run_id, attempt)
"""

STOPPING_SWEEP_SQL = f"""{_EPOCHS_CTE},
per_patience AS (SELECT *, unnest([3, 5, 7, 10]) AS patience FROM epochs WHERE isfinite(valid_acc)),
per_rule AS (SELECT *, unnest(['0', '0.0001', '0.001', '0.01']) AS margin FROM per_patience),
scores AS (
    SELECT run_id, attempt, epoch, valid_acc AS score,
           struct_pack(sign := 1, patience := patience, min_delta := margin::DOUBLE, margin := margin) AS rule
    FROM per_rule),
{_EARLY_STOPPING_CTE}
SELECT rule.patience AS patience, rule.margin AS min_delta, count(*) AS n_attempts,
       count(stop_epoch) AS n_stopped, sum(n)::BIGINT AS epochs_used, avg(best) AS mean_best
FROM outcomes GROUP BY ALL
"""

_SAVES_CTE = f"""{_EPOCHS_CTE},
scores AS (
    SELECT run_id, attempt, epoch, valid_acc AS score,
           struct_pack(sign := 1, patience := 7, min_delta := 1e-4) AS rule
    FROM epochs),
{_EARLY_STOPPING_CTE},
improving AS (
    SELECT run_id, attempt, epoch, valid_acc, greatest(0, max(valid_acc) OVER earlier) AS previous_best
    FROM epochs JOIN outcomes USING (run_id, attempt)
    WHERE NOT isnan(valid_acc) AND coalesce(epoch < stop_epoch, true)
    WINDOW earlier AS (
        PARTITION BY run_id ORDER BY attempt, epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY valid_acc > previous_best),
saves AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY attempt DESC, epoch DESC) = 1 AS is_best
    FROM improving)
"""

SAVED_EPOCHS_SQL = _SAVES_CTE + "SELECT * FROM saves"

TOP_RUNS_SQL = f"""{_SAVES_CTE}
SELECT dataset_id, (row_number() OVER (PARTITION BY dataset_id ORDER BY valid_acc DESC, run_id))::INT AS place,
       run_id, attempt, epoch, valid_acc AS best_acc, count(*) OVER (PARTITION BY dataset_id) AS n_runs
FROM saves JOIN training_runs USING (run_id) WHERE is_best AND dataset_id IS NOT NULL QUALIFY place <= 3
"""

LEARNING_RATES_SQL = """
WITH planned AS (
    SELECT run_id, unnest(range(coalesce(num_epochs, 100)))::INT AS epoch, coalesce(lr, 3e-3) AS lr,
           coalesce(t_max, 100) AS t_max, coalesce(eta_min, 1e-6) AS eta_min
    FROM training_runs)
SELECT run_id, epoch, eta_min + (lr - eta_min) * (1 + cos(pi() * epoch / t_max)) / 2 AS rate
FROM planned WHERE t_max >= 1 AND isfinite(lr) AND isfinite(eta_min)
"""

MERGED_CURVES_SQL = """
SELECT DISTINCT run_id, epoch, attempt,
       if(isnan(train_loss), NULL, train_loss) AS train_loss, if(isnan(train_acc), NULL, train_acc) AS train_acc,
       if(isnan(valid_loss), NULL, valid_loss) AS valid_loss, if(isnan(valid_acc), NULL, valid_acc) AS valid_acc
FROM epoch_history own
WHERE NOT EXISTS (
    SELECT 1 FROM epoch_history later
    WHERE later.run_id = own.run_id AND later.attempt > own.attempt AND later.epoch <= own.epoch)
"""
