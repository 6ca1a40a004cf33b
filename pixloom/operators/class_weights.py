"""Label counts, label domain validation and class weights for imbalanced data.

Labels are aggregated first, so the window functions here run over one row per class, never over the raw labels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    get,
    isnull,
    lit,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from pixloom import defaults
from pixloom.functions.logits import is_finite
from pixloom.operators.joins import lookup_join
from pixloom.operators.sampling import sample_exact, sample_per_group
from pixloom.quality import report
from pixloom.runtime import temp_column_name
from pixloom.storage import materialize

WEIGHT_MODES = ("balanced", "subsample")
BATCH_KEY = ["run_id", "batch_no"]
ENTRY_KEY = [*BATCH_KEY, "slot"]


def deduplicate_batches(batches: DataFrame) -> DataFrame:
    """Deduplicate label batches by run and batch number."""
    return batches.dropDuplicates(BATCH_KEY)


def explode_labels(batches: DataFrame) -> DataFrame:
    """Explode ``labels`` into one row per non-null ``label``, with its 0-based array index as ``slot``."""
    entries = batches.select("*", posexplode("labels").alias("slot", "label"))
    return entries.drop("labels").filter(col("label").isNotNull())


def label_entries(batches: DataFrame) -> DataFrame:
    """Deduplicate the batches and return one row per label."""
    return explode_labels(deduplicate_batches(batches))


def label_histogram(
    df: DataFrame, group_cols: Sequence[str] = (), name: str = "n_label"
) -> DataFrame:
    """Count rows per group and label."""
    return df.groupBy(*group_cols, "label").agg(count("*").alias(name))


def balanced_weight(count_col: str, group_cols: Sequence[str] = ()) -> Column:
    """Compute ``n / (k * count)`` from class counts. Empty classes are excluded from ``n`` and ``k`` and get null."""
    group_window = Window.partitionBy(*group_cols)
    class_count = col(count_col)
    return try_divide(
        F.sum(class_count).over(group_window),
        count_if(class_count > 0).over(group_window) * class_count,
    )


def class_weights_balanced(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the count ``n_label`` and the inverse-frequency ``weight`` for each group and label."""
    return label_histogram(df, group_cols).withColumn(
        "weight", balanced_weight("n_label", group_cols)
    )


def class_weights_subsample(
    df: DataFrame,
    key: Sequence[str],
    max_samples: int = defaults.WEIGHT_SAMPLE_SIZE,
    seed: int = defaults.SEED,
    strict: bool = False,
) -> DataFrame:
    """Compute balanced weights from a uniform sample, returning ``n_sample``, ``n_drawn`` and ``weight`` per label.

    The set of classes comes from the full input. If the sample misses a class, it is reported and all weights are null.
    """
    sample_counts = label_histogram(
        sample_exact(df, key, max_samples, seed), name="n_drawn"
    )
    counts = materialize(
        df.select("label")
        .distinct()
        .join(sample_counts, "label", "left")
        .fillna({"n_drawn": 0})
    )
    report(
        counts.filter(col("n_drawn") == 0), "classes missing from the sample", strict
    )
    global_window = Window.partitionBy()
    return counts.select(
        "label",
        F.sum("n_drawn").over(global_window).alias("n_sample"),
        "n_drawn",
        when(
            F.min("n_drawn").over(global_window) > 0, balanced_weight("n_drawn")
        ).alias("weight"),
    )


def split_class_weights(split_df: DataFrame) -> DataFrame:
    """Return each class's train and validation counts, and its balanced weight in the training split."""
    counts = split_df.groupBy("label").agg(
        count("*").alias("n_label"),
        count_if(col("split") == "train").alias("n_train"),
        count_if(col("split") == "valid").alias("n_valid"),
    )
    return counts.withColumn("weight", balanced_weight("n_train"))


def check_label_domain(
    batches: DataFrame, runs: DataFrame, strict: bool = False
) -> DataFrame:
    """Check that each run's labels are contiguous from 0 and that their distinct count matches ``num_classes``.

    ``status`` is ``error`` for a class count mismatch, ``warning`` for gaps, and otherwise ``ok``.
    Runs without labels and runs without settings are included. In strict mode an error fails the check.
    """
    labels = deduplicate_batches(batches).select(
        "run_id", explode_outer("labels").alias("label")
    )
    label_stats = labels.groupBy("run_id").agg(
        count("label").alias("n_labels"),
        count_distinct("label").cast("int").alias("n_classes"),
        F.min("label").alias("min_label"),
        F.max("label").alias("max_label"),
    )
    n_classes = col("n_classes")
    is_contiguous = (n_classes == 0) | _is_zero_based_range(
        col("min_label"), col("max_label"), n_classes
    )
    status = (
        when(col("num_classes") != n_classes, "error")
        .when(~is_contiguous, "warning")
        .otherwise("ok")
    )
    results = (
        label_stats.join(runs.select("run_id", "num_classes"), "run_id", "full")
        .fillna(0, ["n_labels", "n_classes"])
        .withColumns({"contiguous": is_contiguous, "status": status})
        .drop("num_classes")
    )
    if strict:
        report(
            results.filter(col("status") == "error"),
            "runs with another number of classes",
            strict,
        )
    return results


def run_class_weights(
    batches: DataFrame, runs: DataFrame, seed: int = defaults.SEED, strict: bool = False
) -> DataFrame:
    """Compute class weights for each run in ``runs``, using its configured ``weight_mode``.

    A rejected run has null ``n_used`` and ``weight``, and the first ``status`` that applies:
    ``class_count`` for a mismatch with ``num_classes``, ``bad_mode`` for an unknown mode, or
    ``class_missing`` if its sample lacks a class. Rejected runs and gaps in the labels are reported.
    """
    settings = runs.select(
        "run_id",
        "num_classes",
        coalesce("weight_mode", lit("balanced")).alias("mode"),
        coalesce("max_samples", lit(defaults.WEIGHT_SAMPLE_SIZE)).alias("max_samples"),
    )
    run_window = Window.partitionBy("run_id")
    mode = col("mode")
    # Runs within max_samples would be sampled in full, so only larger runs need a second scan.
    needs_sampling = (mode == "subsample") & (
        F.sum("n_label").over(run_window) > col("max_samples")
    )
    counts = label_histogram(label_entries(batches), ["run_id"]).join(
        settings, "run_id"
    )
    counts = materialize(counts.withColumn("sampled", needs_sampling))

    sample_sizes = counts.filter("sampled").select("run_id", "max_samples").distinct()
    effective_counts = counts.join(
        _count_sampled_labels(batches, sample_sizes, seed), ["run_id", "label"], "left"
    ).withColumn(
        "n_used", when(col("sampled"), zeroifnull("n_drawn")).otherwise(col("n_label"))
    )
    n_classes = count("*").over(run_window)
    status = (
        when(col("num_classes") != n_classes, "class_count")
        .when(~mode.isin(*WEIGHT_MODES), "bad_mode")
        .when(F.min("n_used").over(run_window) == 0, "class_missing")
        .otherwise("ok")
    )
    weights = materialize(
        effective_counts.select(
            "run_id",
            "label",
            "n_label",
            _is_zero_based_range(
                F.min("label").over(run_window),
                F.max("label").over(run_window),
                n_classes,
            ).alias("contiguous"),
            status.alias("status"),
            when(status == "ok", col("n_used")).alias("n_used"),
            when(status == "ok", balanced_weight("n_used", ["run_id"])).alias("weight"),
        )
    )
    run_statuses = weights.select("run_id", "contiguous", "status").distinct()
    report(run_statuses.filter(~col("contiguous")), "runs whose labels have gaps")
    report(
        run_statuses.filter(col("status") != "ok"), "runs refused class weights", strict
    )
    return weights


def attach_class_weights(
    df: DataFrame,
    runs: DataFrame,
    salt_by: Sequence[str] = ("epoch", "batch_no"),
    strict: bool = False,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add ``weight`` and ``status`` columns by looking up each row's ``label`` in its run's ``loss_weights``.

    The status is ``bad_label`` for a null or negative label, ``unweighted`` (weight 1) if the run sets no
    weights, ``no_weight`` if the entry is missing, negative or not finite, and otherwise ``weighted``. If the
    upstream ``source`` of ``df`` is given, it is used to detect skewed runs, so ``df`` is evaluated only once.
    All other columns are unchanged.
    """
    label = col("label")
    weights_col = temp_column_name("loss_weights", df)
    label_weight = get(weights_col, label)
    status = (
        when(label.isNull() | (label < 0), "bad_label")
        .when(isnull(weights_col), "unweighted")
        .when(is_finite(label_weight) & (label_weight >= 0), "weighted")
        .otherwise("no_weight")
    )
    weight = when(col("status") == "weighted", label_weight).when(
        col("status") == "unweighted", 1.0
    )
    joined_df = lookup_join(
        df,
        runs.select("run_id", col("loss_weights").alias(weights_col)),
        ["run_id"],
        salt_by,
        keys=source,
    )
    weighted_df = (
        joined_df.withColumn("status", status)
        .withColumn("weight", weight)
        .drop(weights_col)
    )
    if strict:
        missing_weights = weighted_df.filter(col("weight").isNull()).select(
            "run_id", "label", "status"
        )
        report(missing_weights, "labels without a weight", strict)
    return weighted_df


def _is_zero_based_range(
    min_label: Column, max_label: Column, n_classes: Column
) -> Column:
    return (min_label == 0) & (max_label == n_classes - 1)


def _count_sampled_labels(
    batches: DataFrame, sample_sizes: DataFrame, seed: int
) -> DataFrame:
    """Sample ``max_samples`` labels from each run in ``sample_sizes`` and return ``n_drawn`` per run and label."""
    batches_to_sample = lookup_join(
        batches, sample_sizes, ["run_id"], ["batch_no"], "inner"
    )
    entries = label_entries(batches_to_sample)
    sampled_entries = sample_per_group(
        entries, ENTRY_KEY, ["run_id"], col("max_samples"), seed
    )
    return label_histogram(sampled_entries, ["run_id"], "n_drawn")
