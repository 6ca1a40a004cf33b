"""Predefined queries. Each takes ``(spark, data_dir)``, applies one operator to an entire standard table, and
reduces large outputs to counts and digests that can be compared between runs.
"""

from __future__ import annotations

import hashlib
import itertools
import operator
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pixloom.llm import (
    bpe,
    chat,
    clustering,
    decontamination,
    katz,
    language_id,
    minhash,
    neighbours,
    repeats,
    simhash,
    warc,
    wrappers,
)
from pixloom.llm.jaccard import SimilarityConfig
from pixloom.llm.tasks import iter_rows
from pixloom.runtime import ensure_min_partitions
from pixloom.storage import make_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"

_CONVERSATION_DIGEST_SCHEMA = """
    conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING,
    formatted_chars BIGINT"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table: ``documents``, ``pages``, ``conversations``, ``embeddings`` or ``benchmark``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_default_tokenizer(tokenizer_dir: str | None = None) -> bpe.BytePairTokenizer:
    """Load the tokenizer from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return bpe.BytePairTokenizer.load(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return bpe.round_trip(
        _read_documents(spark, data_dir), load_default_tokenizer()
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _hash_string_array(col("token_ids").cast("array<string>")).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def conversation_digests(
    turns: DataFrame,
    template: chat.ChatTemplate = chat.ChatTemplate(),
    section_turns: int = chat.SECTION_TURNS,
    **options,
) -> DataFrame:
    """Format conversations, then parse the output and compute digests of the turns and the text in loss spans.

    Single-section conversations are parsed in the partition that formatted them. Hashing is sequential, so the
    pieces of a longer conversation are shuffled again and streamed through a single task.
    """
    schema = StructType.fromDDL(_CONVERSATION_DIGEST_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def iter_digest_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, pieces in itertools.groupby(
            iter_rows(batches), operator.itemgetter("conv_id")
        ):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = 0
            n_loss_chars = 0
            n_chars = 0
            for piece in pieces:
                for role, text in template.read_turns(piece["text"]):
                    turns_hash.update(f"{role}\n{text}\n".encode())
                    n_turns += 1
                for span in piece["loss_spans"]:
                    text = template.unescape(piece["text"][span["start"] : span["end"]])
                    loss_hash.update(text.encode())
                    n_loss_chars += len(text)
                n_chars += len(piece["text"])
            yield conv_id, n_turns, turns_hash.hexdigest(), n_loss_chars, loss_hash.hexdigest(), n_chars

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in itertools.batched(iter_digest_rows(batches), 4096):
            yield pa.record_batch(
                list(map(list, zip(*rows, strict=True))), schema=arrow_schema
            )

    short_df, long_df = (
        chat.format_conversations(
            subset, template, section_turns=section_turns, **options
        )
        for subset in chat.split_by_length(turns, section_turns)
    )
    ordered_df = short_df.union(
        long_df.repartition("conv_id").sortWithinPartitions(
            "conv_id", "section", "piece"
        )
    )
    return ordered_df.select("conv_id", "text", "loss_spans").mapInArrow(
        digest_partition, schema
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted_df = wrappers.extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups_df = simhash.near_duplicates(_read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz model trained on four fifths of the corpus."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", _is_held_out(5))
    model = katz.fit_katz(docs.filter("NOT held_out"))
    return katz.score_documents(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap a benchmark item, and hash the matching item ids."""
    contamination_df = decontamination.find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination_df.select("doc_id", "contamination.*").select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _hash_string_array(col("item_ids")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back, and summarize each page's record."""
    archives = warc.write_archives(
        read_table(spark, data_dir, "pages"), make_scratch_path(spark, "warc")
    )
    return warc.summarize_records(warc.read_chunks(archives)).drop("url")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each one whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(embeddings), embeddings.filter("vec_id % 20 = 0"), k=20
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes in each document that duplicate an earlier document, and hash the remaining bytes."""
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    deduplicated_df = repeats.remove_repeats(
        _read_documents(spark, data_dir).withColumn("text", text_bytes)
    )
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduplicated_df.select(
        "doc_id",
        (length("text") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("text", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the labelled rows of a two-thirds training split."""
    model = language_id.fit_language_model(
        read_table(spark, data_dir, "documents").filter(~_is_held_out(3))
    )
    predictions_df = language_id.identify_languages(
        _read_documents(spark, data_dir), model
    )
    language = col("language.lang").alias("lang_pred")
    return predictions_df.select(
        "doc_id", _is_held_out(3).alias("held_out"), language, "language.score"
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smallest id in each document's group, linking pairs with 3-word shingle Jaccard similarity >= 0.85."""
    return minhash.find_near_duplicates(
        _read_documents(spark, data_dir),
        SimilarityConfig(shingle_words=3, threshold=0.85),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means with 40 clusters and return each embedding's cluster, distance, inertias and centroid digest."""
    result = clustering.k_means(
        read_table(spark, data_dir, "embeddings"),
        k=40,
        n_components=64,
        n_updates=5,
        seed=2,
    )
    clusters_df = result.clusters.withColumn(
        "centroid_sha256", _hash_string_array(col("centroid").cast("array<string>"))
    )
    enriched_df = clustering.KMeansResult(result.assignments, clusters_df).described()
    return enriched_df.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the held-out fold. Documents with a null id are never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(1)


def _hash_string_array(strings: Column) -> Column:
    return sha2(array_join(strings, ","), 256)
