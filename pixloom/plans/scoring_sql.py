"""DuckDB SQL for the exact (non-approximate) queries in ``scoring`` that take feature vectors as input."""

from pixloom.plans.checkpoints_sql import SCORING_WEIGHTS_SQL

# ``hidden`` holds the input to each head's final layer, and ``scored`` holds the two logits.
_FORWARD_CTE = """
WITH tensors AS (
    SELECT model, tensor, shape, unnest(weights)::DOUBLE AS value, unnest(range(len(weights))) AS place
    FROM model_params WHERE model IN ({models})),
units AS (
    SELECT model, split_part(tensor, '.', 1) AS layer, place // coalesce(shape[2], 1) AS unit,
           list(value ORDER BY place) FILTER (len(shape) = 2) AS incoming,
           max(value) FILTER (len(shape) = 1) AS bias
    FROM tensors GROUP BY ALL),
vectors AS (
    SELECT sample_id, dataset_id, label, features::DOUBLE[] AS x, 'layer1' AS layer FROM sample_features
    WHERE len(features) = 512 AND len([f FOR f IN features IF isfinite(f)]) = 512),
wide AS (
    SELECT model, sample_id, dataset_id, label, 'layer2' AS layer,
           list(greatest(0, bias + list_dot_product(x, incoming)) ORDER BY unit) AS x
    FROM vectors JOIN units USING (layer) GROUP BY model, sample_id, dataset_id, label),
hidden AS (
    SELECT model, sample_id, dataset_id, label, 'layer3' AS layer,
           list(greatest(0, bias + list_dot_product(x, incoming)) ORDER BY unit) AS x
    FROM wide JOIN units USING (model, layer) GROUP BY model, sample_id, dataset_id, label),
scored AS (
    SELECT model, sample_id, label, list(bias + list_dot_product(x, incoming) ORDER BY unit) AS z
    FROM hidden JOIN units USING (model, layer) GROUP BY ALL)
"""
_DEPLOYED_CTE = _FORWARD_CTE.format(models="'best'")
_PREDICTION_EXPR = "(z[2] > z[1])::INT"
_LOSS_EXPR = "list_max(z) - z[label + 1] + ln(1 + exp(-abs(z[1] - z[2])))"

_TUNED_CTE = f"""{_DEPLOYED_CTE},
saved AS (SELECT DISTINCT checkpoint_id, list_sort(model_state) AS state FROM checkpoints),
tuned AS (
    SELECT run_id, dataset_id, checkpoint_id, best_acc,
           state[1].weights::DOUBLE[] AS b, state[2].weights::DOUBLE[] AS w
    FROM ({SCORING_WEIGHTS_SQL}) JOIN training_runs USING (run_id) JOIN saved USING (checkpoint_id)
    WHERE status = 'ok')
"""
_TUNED_LOGITS_EXPR = (
    "[b[1] + list_dot_product(x, w[1:20]), b[2] + list_dot_product(x, w[21:40])]"
)

HEAD_LOGITS_SQL = (
    _DEPLOYED_CTE + "SELECT sample_id, z[1] AS logit_0, z[2] AS logit_1 FROM scored"
)

HEAD_PREDICTIONS_SQL = f"""{_DEPLOYED_CTE}
SELECT sample_id, {_PREDICTION_EXPR} AS prediction FROM sample_features LEFT JOIN scored USING (sample_id)
"""

HEAD_VALIDATION_SQL = f"""{_FORWARD_CTE.format(models="'initial', 'best'")},
weighted AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY model, label) AS weight,
           (row_number() OVER (PARTITION BY model ORDER BY sample_id) - 1) // 64 AS batch_no
    FROM scored WHERE label IN (0, 1)),
batches AS (
    SELECT model, count(*) AS size, sum(weight * ({_LOSS_EXPR})) / sum(weight) AS loss,
           count(*) FILTER ({_PREDICTION_EXPR} = label) AS correct
    FROM weighted GROUP BY model, batch_no)
SELECT model, coalesce(sum(size), 0)::BIGINT AS n_rows, count(size) AS n_batches,
       sum(loss * size) / sum(size) AS loss, sum(correct) / sum(size) AS accuracy
FROM (SELECT unnest(['initial', 'best']) AS model) LEFT JOIN batches USING (model) GROUP BY model
"""

CHECKPOINT_VALIDATION_SQL = f"""{_TUNED_CTE},
judged AS (SELECT tuned.*, label, {_TUNED_LOGITS_EXPR} AS z FROM tuned JOIN hidden USING (dataset_id))
SELECT run_id, dataset_id, checkpoint_id, count(*) AS n_rows, count(*) FILTER ({_PREDICTION_EXPR} = label) AS n_correct,
       n_correct / n_rows AS accuracy, avg({_LOSS_EXPR}) AS loss
FROM judged WHERE label IN (0, 1) GROUP BY run_id, dataset_id, checkpoint_id
"""

BEST_CHECKPOINT_PREDICTIONS_SQL = f"""{_TUNED_CTE},
chosen AS (
    SELECT * FROM tuned QUALIFY 1 = row_number() OVER (
        PARTITION BY dataset_id ORDER BY if(NOT isnan(best_acc), best_acc, 0) DESC, run_id)),
judged AS (
    SELECT sample_id, dataset_id, run_id, {_TUNED_LOGITS_EXPR} AS z
    FROM hidden LEFT JOIN chosen USING (dataset_id) WHERE label = -1)
SELECT sample_id, dataset_id, run_id, {_PREDICTION_EXPR} AS prediction FROM judged
"""
