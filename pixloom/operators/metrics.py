"""Loss and accuracy metrics for logged model outputs.

``score_outputs`` reduces each row's logits to a prediction and a loss before any shuffle. The other
operators aggregate these scored rows. A row is valid if its logits are all finite and its label is a
valid index into them; the loss is non-null if and only if the row is valid.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    explode,
    percentile_approx,
    try_divide,
    when,
)

from pixloom.functions.logits import Loss, argmax, cross_entropy, is_valid_prediction
from pixloom.operators.class_weights import attach_class_weights
from pixloom.operators.joins import lookup_join
from pixloom.operators.ordering import with_preceding_totals
from pixloom.quality import quarantine
from pixloom.storage import materialize

PASS_KEY = ("run_id", "epoch", "phase")
OUTPUT_KEY = [*PASS_KEY, "example_id"]
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def score_logits(df: DataFrame, loss_fn: Loss = cross_entropy) -> DataFrame:
    """Replace ``logits`` with ``prediction`` and, for valid rows, the ``loss`` against ``label``."""
    logits, label = col("logits"), col("label")
    scores = {
        "prediction": argmax(logits),
        "loss": when(is_valid_prediction(logits, label), loss_fn(logits, label)),
    }
    return df.withColumns(scores).drop("logits")


def score_outputs(outputs: DataFrame, loss_fn: Loss = cross_entropy) -> DataFrame:
    """Apply ``score_logits`` to a per-sample log and deduplicate on ``OUTPUT_KEY``."""
    return score_logits(outputs, loss_fn).dropDuplicates(OUTPUT_KEY)


def accuracy(scored: DataFrame, by: Sequence[str] = PASS_KEY) -> DataFrame:
    """Compute unweighted accuracy over each group's valid rows; null if there are none."""
    counts = scored.groupBy(*by).agg(
        _n_rows(), count_if(col("loss").isNull()).alias("n_skipped"), _n_correct()
    )
    return counts.withColumn("accuracy", try_divide("n_correct", "n_rows"))


def running_accuracy(scored: DataFrame, by: Sequence[str] = PASS_KEY) -> DataFrame:
    """Compute each group's cumulative accuracy up to and including each batch that has valid rows."""
    valid_rows = scored.filter(col("loss").isNotNull())
    batches = materialize(
        valid_rows.groupBy(*by, "batch_no").agg(_n_rows(), _n_correct())
    )
    totals = {"rows_before": ("sum", "n_rows"), "correct_before": ("sum", "n_correct")}
    cumulative_rows = col("rows_before") + col("n_rows")
    cumulative_correct = col("correct_before") + col("n_correct")
    return with_preceding_totals(batches, totals, ["batch_no"], by).select(
        *by,
        "batch_no",
        cumulative_rows.alias("rows_so_far"),
        cumulative_correct.alias("correct_so_far"),
        (cumulative_correct / cumulative_rows).alias("accuracy"),
    )


def aggregate_class_stats(scored: DataFrame, by: Sequence[str] = PASS_KEY) -> DataFrame:
    """Aggregate the valid row count, correct row count and ``loss_sum`` per batch and class.

    Weights depend only on the class, so they are joined to these aggregates instead of to individual rows.
    """
    loss_sum = F.sum("loss").alias("loss_sum")
    return scored.groupBy(*by, "batch_no", "label").agg(
        _n_rows(), _n_correct(), loss_sum
    )


def weighted_class_stats(
    outputs: DataFrame, runs: DataFrame, loss_fn: Loss = cross_entropy
) -> DataFrame:
    """Aggregate a per-sample log into class statistics and attach each run's class ``weight``."""
    return attach_class_weights(
        aggregate_class_stats(score_outputs(outputs, loss_fn)), runs, source=outputs
    )


def batch_loss(class_stats: DataFrame, by: Sequence[str] = PASS_KEY) -> DataFrame:
    """Compute ``sum(weight * loss) / sum(weight)`` per batch with weighted rows; null if the weights sum to 0."""
    batches = _aggregate_by_batch(class_stats, by).filter(col("n_weighted") > 0)
    return batches.select(
        *by, "batch_no", col("n_weighted").alias("n_rows"), "weight_sum", "loss"
    )


def epoch_metrics(class_stats: DataFrame, by: Sequence[str] = PASS_KEY) -> DataFrame:
    """Compute each group's ``loss``, and its ``accuracy`` over its ``n_rows`` valid rows.

    The loss is the mean of the batch losses weighted by batch size. Unlike the weighted mean over all rows,
    it depends on batch boundaries. ``n_batches`` and ``n_weighted`` count the contributing batches and rows.
    """
    batch_rows = when(col("loss").isNotNull(), col("n_weighted"))
    return (
        _aggregate_by_batch(class_stats, by)
        .groupBy(*by)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            try_divide(F.sum("n_correct"), F.sum("n_rows")).alias("accuracy"),
            count("loss").alias("n_batches"),
            F.sum(batch_rows).alias("n_weighted"),
            try_divide(F.sum(col("loss") * batch_rows), F.sum(batch_rows)).alias(
                "loss"
            ),
        )
    )


def epoch_loss(class_stats: DataFrame, by: Sequence[str] = PASS_KEY) -> DataFrame:
    """Return the ``epoch_metrics`` loss with its batch and row counts, omitting groups with no loss."""
    with_loss = epoch_metrics(class_stats, by).filter(col("n_batches") > 0)
    return with_loss.select(*by, "n_batches", col("n_weighted").alias("n_rows"), "loss")


def history_from_outputs(
    outputs: DataFrame, runs: DataFrame, quarantine_dir: str | None = None
) -> DataFrame:
    """Rebuild each run's loss and accuracy curves from its per-sample log. Invalid rows are quarantined."""
    invalid_rows = outputs.filter(
        ~is_valid_prediction(col("logits"), col("label"))
    ).dropDuplicates(OUTPUT_KEY)
    quarantine(invalid_rows, "unusable logged outputs", quarantine_dir)
    curves = [
        F.max(when(col("phase") == phase, col(metric))).alias(f"{phase}_{suffix}")
        for phase in ("train", "valid")
        for metric, suffix in (("loss", "loss"), ("accuracy", "acc"))
    ]
    return (
        epoch_metrics(weighted_class_stats(outputs, runs))
        .groupBy("run_id", "epoch")
        .agg(*curves)
    )


def evaluate_custom_loss(
    outputs: DataFrame, loss_fns: Mapping[str, Loss], phase: str = "valid"
) -> DataFrame:
    """Compute accuracy and the mean of each named loss per run and epoch for the given phase.

    A loss function maps the columns ``(logits, label)`` to a column. It may be a UDF, and only receives valid rows.
    """
    logits, label = col("logits"), col("label")
    aliases = {name: f"loss_{i}" for i, name in enumerate(loss_fns)}
    scored = outputs.filter(
        (col("phase") == phase) & is_valid_prediction(logits, label)
    ).select(
        *OUTPUT_KEY,
        (argmax(logits) == label).cast("double").alias("accuracy"),
        *(
            loss_fn(logits, label).cast("double").alias(aliases[name])
            for name, loss_fn in loss_fns.items()
        ),
    )
    means = [avg(column).alias(column) for column in ("accuracy", *aliases.values())]
    per_epoch = (
        scored.dropDuplicates(OUTPUT_KEY)
        .groupBy("run_id", "epoch")
        .agg(count("*").alias("n_rows"), *means)
    )
    loss_cols = [col(column).alias(name) for name, column in aliases.items()]
    unpivoted = per_epoch.unpivot(
        ["run_id", "epoch", "n_rows", "accuracy"], loss_cols, "loss_name", "loss"
    )
    return unpivoted.select(
        "run_id", "epoch", "loss_name", "n_rows", "loss", "accuracy"
    )


def accuracy_by_class(scored: DataFrame, phase: str = "valid") -> DataFrame:
    """Count true, predicted and correct rows per class in each run's latest epoch with valid rows in ``phase``."""
    valid_rows = scored.filter((col("phase") == phase) & col("loss").isNotNull())
    confusion = valid_rows.groupBy("run_id", "epoch", "label", "prediction").count()
    latest_epochs = confusion.groupBy("run_id").agg(F.max("epoch").alias("epoch"))
    latest_confusion = lookup_join(
        confusion, latest_epochs, ["run_id", "epoch"], ["label", "prediction"], "inner"
    )
    is_true = col("label") == col("class_no")
    is_predicted = col("prediction") == col("class_no")
    conditions = {
        "n_true": is_true,
        "n_predicted": is_predicted,
        "n_correct": is_true & is_predicted,
    }
    return (
        latest_confusion.withColumn(
            "class_no", explode(array_distinct(array("label", "prediction")))
        )
        .groupBy("run_id", "class_no", "epoch")
        .agg(
            *(
                F.sum(condition.cast("int") * col("count")).alias(name)
                for name, condition in conditions.items()
            )
        )
        .withColumn("accuracy", try_divide("n_correct", "n_true"))
    )


def approx_loss_quantiles(
    scored: DataFrame,
    by: Sequence[str] = ("run_id", "phase"),
    quantiles: Mapping[str, float] = _QUANTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Approximate the named quantiles of per-sample loss, using one mergeable sketch per group."""
    sketch = percentile_approx(
        "loss", list(quantiles.values()), int(1 / rank_error)
    ).alias("quantiles")
    group_stats = (
        scored.filter(col("loss").isNotNull()).groupBy(*by).agg(_n_rows(), sketch)
    )
    quantile_cols = [
        col("quantiles")[i].alias(name) for i, name in enumerate(quantiles)
    ]
    return group_stats.select(*by, "n_rows", *quantile_cols)


def _n_rows() -> Column:
    return count("loss").alias("n_rows")


def _n_correct() -> Column:
    return count_if(
        col("loss").isNotNull() & (col("prediction") == col("label"))
    ).alias("n_correct")


def _aggregate_by_batch(class_stats: DataFrame, by: Sequence[str]) -> DataFrame:
    weight, n_rows = col("weight"), col("n_rows")
    return class_stats.groupBy(*by, "batch_no").agg(
        F.sum(n_rows).alias("n_rows"),
        F.sum("n_correct").alias("n_correct"),
        F.sum(when(weight.isNotNull(), n_rows)).alias("n_weighted"),
        F.sum(weight * n_rows).alias("weight_sum"),
        try_divide(F.sum(weight * col("loss_sum")), F.sum(weight * n_rows)).alias(
            "loss"
        ),
    )
