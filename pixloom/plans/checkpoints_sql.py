"""DuckDB SQL for the queries in ``checkpoints``."""

_LATEST_CTE = """
WITH latest AS (
    SELECT * FROM checkpoints
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY saved_at DESC, checkpoint_id DESC) = 1)
"""

STORED_CHECKPOINTS_SQL = f"""{_LATEST_CTE},
flat AS (
    SELECT *, flatten([t.weights FOR t IN model_state])::DOUBLE[] AS weights,
           list_concat(optimizer_state.exp_avg, optimizer_state.exp_avg_sq)::DOUBLE[] AS moments
    FROM latest)
SELECT run_id, checkpoint_id, epoch, best_acc, coalesce(len(model_state), 0)::INT AS n_tensors,
       coalesce(list_sum([abs(w) FOR w IN weights IF isfinite(w)]), 0) AS weight_sum,
       coalesce(list_sum([abs(m) FOR m IN moments IF isfinite(m)]), 0) AS moment_sum,
       optimizer_state.step AS optimizer_step, scheduler_state IS NOT NULL AS has_scheduler
FROM flat
"""

RESUME_STATES_SQL = f"""{_LATEST_CTE}
SELECT run_id,
       CASE WHEN checkpoint_id IS NULL THEN 'fresh'
            WHEN model_state IS NULL OR optimizer_state IS NULL THEN 'broken' ELSE 'resume' END AS status,
       checkpoint_id,
       CASE status WHEN 'fresh' THEN 0 WHEN 'resume' THEN coalesce(epoch, 0) + 1 END AS start_epoch,
       CASE WHEN status <> 'broken' THEN coalesce(best_acc, 0) END AS best_acc,
       CASE status WHEN 'resume' THEN optimizer_state.step END AS optimizer_step,
       CASE status WHEN 'resume' THEN scheduler_state.last_epoch END AS scheduler_epoch,
       CASE WHEN status <> 'broken' THEN greatest(0, coalesce(num_epochs, 100) - start_epoch) END AS epochs_left
FROM training_runs LEFT JOIN latest USING (run_id)
"""

SCORING_WEIGHTS_SQL = f"""{_LATEST_CTE},
flat AS (
    SELECT *, list_sort(model_state) AS tensors, flatten([t.weights FOR t IN model_state])::DOUBLE[] AS weights
    FROM latest),
judged AS (
    SELECT *,
           CASE WHEN [t.tensor FOR t IN tensors] IS DISTINCT FROM ['layer3.bias', 'layer3.weight']
                     THEN 'bad_names'
                WHEN [t.shape FOR t IN tensors] IS DISTINCT FROM [[2], [2, 20]]
                     OR [len(t.weights) FOR t IN tensors] IS DISTINCT FROM [2, 40] THEN 'bad_shape'
                WHEN len([w FOR w IN weights IF isfinite(w)]) < 42 THEN 'not_finite' ELSE 'ok' END AS verdict
    FROM flat)
SELECT run_id, coalesce(verdict, 'missing') AS status, checkpoint_id, best_acc,
       CASE verdict WHEN 'ok' THEN sqrt(list_sum([w * w FOR w IN weights])) END AS weight_norm
FROM training_runs LEFT JOIN judged USING (run_id)
"""
