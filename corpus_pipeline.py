"""Preprocess raw documents into token ids for language model training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the standard tables, and processes
the full output of the previous stage. All stages except the last preserve the input columns.

Every stage processes texts of any length without truncation, returns empty output for empty input, and passes
through extra columns. All stages require ``text``; the first also requires ``lang``, and the two deduplication stages
require ``doc_id``. Stages that remove passages also update ``n_chars`` if that column is present.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, size, when

from pixloom.llm import bpe, decontamination, language_id, repeats, simhash
from pixloom.llm.queries import read_table, load_default_tokenizer
from pixloom.llm.tasks import unique_column_name
from pixloom.runtime import ensure_min_partitions
from pixloom.storage import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified by a language ID model fitted on the labelled documents.

    Texts that are null or contain no letters are dropped. Documents with a null label are scored like any other, and
    duplicate rows are either all kept or all dropped.
    """
    return language_id.filter_by_language_score(
        ensure_min_partitions(docs), language_id.fit_language_model(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Null ids sort last. Null and blank texts form a single group.
    """
    return simhash.drop_near_duplicates(ensure_min_partitions(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, and drop documents left blank as a result.

    Null and empty texts are unchanged. Rows that share an id are not deduplicated against each other.
    """
    spans_col = unique_column_name(docs)
    deduped_df = repeats.remove_repeats(ensure_min_partitions(docs), output=spans_col)
    is_unchanged = size(spans_col) == 0
    filtered_df = deduped_df.filter(is_unchanged | col("text").rlike(r"\S"))
    return _update_char_counts(filtered_df, is_unchanged).drop(spans_col)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in the ``benchmark`` table, and drop documents that contain nothing else.

    Null and empty texts are unchanged. Duplicate rows are processed identically.
    """
    original_length_col = unique_column_name(docs)
    with_length_df = ensure_min_partitions(docs).withColumn(
        original_length_col, octet_length("text")
    )
    decontaminated_df = decontamination.remove_contamination(
        with_length_df, read_table(spark, sf_dir, "benchmark")
    )
    is_unchanged = octet_length("text").eqNullSafe(col(original_length_col))
    return _update_char_counts(decontaminated_df, is_unchanged).drop(
        original_length_col
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, and replace ``text`` with the decoded tokens. Null text becomes empty."""
    return bpe.round_trip(
        ensure_min_partitions(docs), load_default_tokenizer()
    ).withColumn("n_tokens", size("token_ids").cast("long"))


def _update_char_counts(docs: DataFrame, is_unchanged: Column) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", cut_benchmark_passages),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
