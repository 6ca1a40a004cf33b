"""Convert raw scoring job output into sorted, validated ``id,label`` submissions.

A submission consists of the rows for one ``job_id`` and ``folder``. ``seq`` is the scoring order within the job,
and rows with the same ``job_id`` and ``seq`` are deduplicated.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    desc,
    format_string,
    lit,
    map_from_arrays,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from pixloom import defaults
from pixloom.functions import names
from pixloom.operators.joins import lookup_join
from pixloom.operators.ordering import with_position
from pixloom.quality import quarantine, report
from pixloom.sources.csv_files import CsvExport, write_csv_files
from pixloom.sources.keyed_table import KeyedTable
from pixloom.storage import materialize

SUBMISSION_KEY = ["job_id", "folder"]
ROW_KEY = ["job_id", "seq"]
_EXPORT_ORDER = ["id_number", "seq"]

LabelMap = Mapping[int, int] | Mapping[int, str]


def map_labels(
    predictions: DataFrame,
    mapping: LabelMap = defaults.OUTPUT_LABELS,
    output_col: str = "label",
    strict: bool = False,
) -> DataFrame:
    """Map each ``prediction`` to its output label. Unmapped classes become null, or raise if ``strict``."""
    mapped = predictions.withColumn(output_col, _lookup_label(mapping))
    if strict:
        report(
            mapped.filter(col(output_col).isNull()),
            "predictions of an unmapped class",
            strict,
        )
    return mapped


def coerce_ids(predictions: DataFrame) -> DataFrame:
    """Cast a submission's ids to integers only if all of them parse as integers.

    Adds ``is_numeric``, populates either ``id_number`` or ``id_text``, and sets ``id`` to the exported string.
    """
    numeric_flags = predictions.groupBy(SUBMISSION_KEY).agg(_is_numeric())
    return _with_coerced_ids(predictions, numeric_flags)


def sort_predictions(predictions: DataFrame) -> DataFrame:
    """Apply ``coerce_ids`` and add a 1-based ``line_no``, ordered by id if numeric and by ``seq`` otherwise."""
    ranked = with_position(
        materialize(coerce_ids(predictions)), _EXPORT_ORDER, SUBMISSION_KEY
    )
    return ranked.withColumn("line_no", col("position") + 1).drop(
        "position", "group_rows"
    )


def preview_predictions(predictions: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` rows of each submission in export order. The limit is also applied map-side."""
    line_no = row_number().over(
        Window.partitionBy(SUBMISSION_KEY).orderBy(_EXPORT_ORDER)
    )
    numbered = coerce_ids(predictions).select(
        *SUBMISSION_KEY, line_no.alias("line_no"), "id", "prediction"
    )
    return numbered.filter(col("line_no") <= limit)


def prediction_distribution(predictions: DataFrame) -> DataFrame:
    """Compute the row count, ``share`` and frequency rank (``place``) of each predicted class per submission."""
    submission_window = Window.partitionBy(SUBMISSION_KEY)
    counts = (
        predictions.filter(col("prediction").isNotNull())
        .transform(_deduplicate_predictions, "folder", "prediction")
        .groupBy(*SUBMISSION_KEY, "prediction")
        .agg(count("*").alias("n_rows"))
    )
    return counts.select(
        "*",
        (col("n_rows") / F.sum("n_rows").over(submission_window)).alias("share"),
        row_number()
        .over(submission_window.orderBy(desc("n_rows"), "prediction"))
        .alias("place"),
    )


def reconcile_counts(
    predictions: DataFrame, folder_sizes: DataFrame, strict: bool = False
) -> DataFrame:
    """Check each submission's id and prediction counts against ``n_images`` in ``folder_sizes``."""
    counts = (
        _deduplicate_predictions(predictions, "folder", "file_id", "prediction")
        .groupBy(SUBMISSION_KEY)
        .agg(
            count("file_id").alias("n_ids"), count("prediction").alias("n_predictions")
        )
    )
    n_images = zeroifnull("n_images")
    counts_match = (n_images == col("n_ids")) & (n_images == col("n_predictions"))
    reconciled = lookup_join(counts, folder_sizes, ["folder"], ["job_id"]).select(
        *SUBMISSION_KEY,
        n_images.alias("n_images"),
        "n_ids",
        "n_predictions",
        counts_match.alias("ok"),
    )
    if strict:
        report(
            reconciled.filter(~col("ok")), "submissions whose counts disagree", strict
        )
    return reconciled


def profile_predictions(predictions: DataFrame) -> DataFrame:
    """Profile each submission: row count, id type, null count, id range and distinct label values."""
    deduplicated = _deduplicate_predictions(
        predictions, "folder", "file_id", "prediction"
    )
    return deduplicated.groupBy(SUBMISSION_KEY).agg(*profile_aggregates(lit(True)))


def profile_aggregates(condition: Column) -> list[Column]:
    """Build the ``profile_predictions`` aggregates for rows matching ``condition``.

    All other rows must have a null id and a null prediction.
    """
    id_text = col("file_id")
    id_number = names.parse_integer_id(col("file_id"))
    n_rows = count_if(condition)
    is_numeric = count(id_number) == n_rows

    def aggregate_ids(agg_fn) -> Column:
        return when(is_numeric, agg_fn(id_number).cast("string")).otherwise(
            agg_fn(id_text)
        )

    return [
        n_rows.alias("n_rows"),
        when(is_numeric, "integer").otherwise("text").alias("id_type"),
        (2 * n_rows - count(id_text) - count("prediction")).alias("null_cells"),
        aggregate_ids(F.min).alias("id_min"),
        aggregate_ids(F.max).alias("id_max"),
        array_join(
            sort_array(collect_set("prediction")).cast("array<string>"), ","
        ).alias("label_values"),
    ]


def with_export_ids(df: DataFrame) -> DataFrame:
    """Add ``id_number``, ``id_text`` and ``id`` as in ``coerce_ids``. Requires an ``is_numeric`` column."""
    is_numeric = col("is_numeric")
    file_id = col("file_id")
    typed = df.withColumns(
        {
            "id_number": when(is_numeric, file_id.try_cast("bigint")),
            "id_text": when(~is_numeric, file_id),
        }
    )
    return typed.withColumn("id", coalesce(col("id_number").cast("string"), "id_text"))


def write_predictions(
    predictions: DataFrame,
    output_dir: str,
    mapping: LabelMap = defaults.OUTPUT_LABELS,
    strict: bool = False,
    lines_per_part: int | None = None,
) -> CsvExport:
    """Write one CSV file per submission, overwriting the file from any previous run.

    A submission with a class missing from ``mapping`` is rejected entirely and reported. With ``lines_per_part``,
    each submission is split into numbered part files, which can be written in parallel to any storage backend.
    The returned export lists the current parts; stale parts from a previous, longer run are not deleted.
    """
    file_name = format_string(
        "job_%d_%s.csv", "job_id", names.folder_key(col("folder"))
    )
    export_rows = _build_export_rows(
        predictions,
        _validate_submissions(predictions, mapping, strict).withColumn(
            "file", file_name
        ),
        mapping,
    )
    return write_csv_files(
        export_rows, output_dir, _EXPORT_ORDER, SUBMISSION_KEY, lines_per_part
    )


def export_versioned(
    predictions: DataFrame,
    output_dir: str,
    mapping: LabelMap = defaults.OUTPUT_LABELS,
    strict: bool = False,
    lines_per_part: int | None = None,
) -> CsvExport:
    """Like ``write_predictions``, but write to ``<folder>/submission_<yyyyMMddHHmm>.csv``.

    The timestamp is the submission's latest ``scored_at``. Only the latest submission per folder and minute
    is written. Files with other timestamps are left untouched.
    """
    file_path = concat_ws(
        "/",
        names.folder_key(col("folder")),
        names.timestamped_file_name(col("finished_at")),
    )
    latest_submissions = (
        _validate_submissions(predictions, mapping, strict)
        .groupBy("folder", file_path.alias("file"))
        .agg(F.max(struct("finished_at", "job_id", "is_numeric")).alias("winner"))
        .select("folder", "file", "winner.*")
    )
    export_rows = _build_export_rows(predictions, latest_submissions, mapping)
    return write_csv_files(
        export_rows, output_dir, _EXPORT_ORDER, SUBMISSION_KEY, lines_per_part
    )


def latest_label_table(
    spark: SparkSession, path: str, n_buckets: int | None = None
) -> KeyedTable:
    """Return the keyed table that stores the latest label for each image."""
    schema = "folder STRING, file_id STRING, label INT, job_id BIGINT, seq BIGINT, scored_at TIMESTAMP_NTZ"
    return KeyedTable(spark, path, schema, ["folder", "file_id"], n_buckets)


def upsert_latest_predictions(
    table: KeyedTable, predictions: DataFrame, quarantine_dir: str | None = None
) -> None:
    """Upsert the latest label for each image. Rows with a null id or an unmapped class are quarantined."""
    labelled = map_labels(predictions)
    is_valid = col("file_id").isNotNull() & col("label").isNotNull()
    invalid_rows = labelled.filter(~is_valid).drop("label").distinct()
    quarantine(
        invalid_rows, "predictions without an id or a known class", quarantine_dir
    )
    table.upsert_newest(labelled.filter(is_valid), ["scored_at", "job_id", "seq"])


def _deduplicate_predictions(predictions: DataFrame, *columns: str) -> DataFrame:
    # Duplicates are exact copies. Grouping by all selected columns keeps this a hash aggregate even with strings.
    return predictions.select(*ROW_KEY, *columns).distinct()


def _lookup_label(mapping: LabelMap) -> Column:
    label_map = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return try_element_at(label_map, col("prediction"))


def _is_numeric() -> Column:
    return bool_and(names.parse_integer_id(col("file_id")).isNotNull()).alias(
        "is_numeric"
    )


def _with_coerced_ids(predictions: DataFrame, submissions: DataFrame) -> DataFrame:
    """Join predictions to ``submissions``, deduplicate, and coerce ids using each submission's ``is_numeric``."""
    projected = predictions.select(*ROW_KEY, "folder", "file_id", "prediction")
    return with_export_ids(
        lookup_join(projected, submissions, SUBMISSION_KEY, ["seq"], "inner").distinct()
    )


def _validate_submissions(
    predictions: DataFrame, mapping: LabelMap, strict: bool
) -> DataFrame:
    """Return one row per submission whose classes are all mapped, and report the rest."""
    all_mapped = bool_and(_lookup_label(mapping).isNotNull()).alias("mapped")
    finished_at = F.max("scored_at").alias("finished_at")
    submissions = materialize(
        predictions.groupBy(SUBMISSION_KEY).agg(all_mapped, _is_numeric(), finished_at)
    )
    rejected = submissions.filter(~col("mapped")).select(SUBMISSION_KEY)
    report(rejected, "submissions refused for an unmapped class", strict)
    return submissions.filter("mapped")


def _build_export_rows(
    predictions: DataFrame, submissions: DataFrame, mapping: LabelMap
) -> DataFrame:
    return map_labels(
        _with_coerced_ids(
            predictions, submissions.select(*SUBMISSION_KEY, "is_numeric", "file")
        ),
        mapping,
    )
