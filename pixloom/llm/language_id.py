"""Word-based language identification with backoff to character n-grams (Jauhiainen et al., 2016).

A word seen in any language costs its negative log frequency in each language, or a penalty where it is missing. Any
other word costs the mean over its longest character n-grams seen in any language. The lowest-cost language is chosen.

A model is a persisted table. If its measured size is small, it is broadcast to the executors to avoid shuffling the
texts. Larger models are joined with the texts' words, with equivalent results.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    coalesce,
    col,
    collect_list,
    count_distinct,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log10,
    make_valid_utf8,
    md5,
    octet_length,
    pmod,
    row_number,
    sort_array,
    sqrt,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from pixloom.llm.arrays import Grouping, to_list_array, to_struct_array, parent_indices
from pixloom.llm.language_costs import (
    UNDETERMINED,
    CostTables,
    extract_features,
    has_letters,
    tokenize_words,
)
from pixloom.llm.tasks import (
    prepare_session,
    make_text_udf,
    split_by_text_size,
    unique_column_name,
)
from pixloom.operators.joins import lookup_join
from pixloom.runtime import parallelism, broadcast_model
from pixloom.storage import materialize, make_scratch_path, temporary_table, write_table

MAX_BROADCAST_BYTES = 64 << 20

_TEXT_BYTES = 1 << 21
_ENTRY_BYTES = 20
# The join path sums costs in fixed point so that results are independent of summation order.
_COST_SCALE = 1 << 30


@dataclass(frozen=True)
class LanguageModel:
    """A table of the ``cost`` of each ``feature`` per ``lang``. A feature missing from a language costs ``penalty``.

    Features of ``size`` 0 are words, and the others are n-grams of up to ``max_characters``.
    """

    costs: DataFrame
    max_characters: int = 5
    penalty: float = 7.0

    @functools.cached_property
    def n_bytes(self) -> int:
        """The estimated in-memory size of the table in bytes, or 0 if it is empty."""
        return (
            self.costs.agg(
                F.sum(length("feature") + octet_length("lang") + _ENTRY_BYTES)
            ).first()[0]
            or 0
        )

    def in_memory(self) -> CostTables:
        """Collect the full table to the driver. Check ``n_bytes`` first."""
        return CostTables(self.costs.toArrow(), self.max_characters, self.penalty)


def fit_language_model(
    docs: DataFrame,
    texts_per_language: int = 2000,
    max_characters: int = 5,
    penalty: float = 7.0,
    text_col: str = "text",
    lang_col: str = "lang",
    path: str | None = None,
) -> LanguageModel:
    """Train on full labelled texts, sampling up to ``texts_per_language`` distinct texts per language by hash.

    Every word and n-gram of those texts is kept, however many languages there are. The costs are written as a new table
    to ``path`` or to scratch space. Rows with a null text or label are ignored, and duplicate texts count once.
    """
    labelled = docs.select(
        col(lang_col).cast("string").alias("lang"),
        make_valid_utf8(text_col).alias("text"),
    ).dropna()
    sample = _sample_per_language(labelled, texts_per_language)

    def count_partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for chunk in split_by_text_size(texts, _TEXT_BYTES):
                    yield from _count_features(texts[chunk], language, max_characters)

    spark = docs.sparkSession
    group_keys = ["lang", "size"]
    prepare_session(spark)
    partial_counts = sample.mapInArrow(
        count_partition_features, "lang STRING, size BIGINT, feature BINARY, n DOUBLE"
    )
    with temporary_table(
        spark, partial_counts.groupBy(*group_keys, "feature").agg(F.sum("n").alias("n"))
    ) as counts:
        totals = materialize(
            counts.groupBy(group_keys).agg(F.sum("n").alias("total")), "totals"
        )
        cost = (
            least(-log10(col("n") / col("total")), lit(penalty))
            .cast("float")
            .alias("cost")
        )
        costs = lookup_join(counts, totals, group_keys, ["feature"], "inner").select(
            *group_keys, "feature", cost
        )
        return LanguageModel(
            write_table(costs, path or make_scratch_path(spark, "languages")),
            max_characters,
            penalty,
        )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    output_col: str = "language",
    max_shared_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add a struct column with each text's predicted ``lang`` and a confidence ``score`` from 0 to 1.

    A text that is null or has no letters gets ``und`` with a score of 0, as does every text if the model is
    empty. Long texts are not truncated. Ties go to the language whose name sorts first. Identical
    texts get identical results. A model larger than ``max_shared_bytes`` is joined rather than broadcast.
    """
    if model.n_bytes > max_shared_bytes:
        return _identify_by_joins(docs, model, text_col, output_col)
    broadcast = broadcast_model(docs.sparkSession, model.in_memory())
    return_type = "STRUCT<lang STRING, score DOUBLE>"
    identify_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: broadcast.value.identify(texts),
        return_type,
        _TEXT_BYTES,
    )
    return docs.withColumn(output_col, identify_udf(make_valid_utf8(text_col)))


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return, unchanged, the rows whose text contains a letter and has a language score of at least ``min_score``.

    An empty model cannot score texts, so every row whose text contains a letter is kept.
    """
    if not model.n_bytes:
        return docs.filter(col(text_col).rlike(r"\p{L}"))
    temp_col = unique_column_name(docs)
    score = col(temp_col)["score"]
    return (
        identify_languages(docs, model, text_col, temp_col)
        .filter((score > 0) & (score >= min_score))
        .drop(temp_col)
    )


def _identify_by_joins(
    docs: DataFrame, model: LanguageModel, text_col: str, output_col: str
) -> DataFrame:
    """Identify languages by summing word savings (penalty minus cost) per text and language. Most savings are 0."""
    spark = docs.sparkSession
    digest = unhex(md5(text_col)).alias("digest")
    bag_type = "STRUCT<n_words BIGINT, words ARRAY<STRUCT<word BINARY, n BIGINT>>>"
    bag_of_words = make_text_udf(spark, _count_words, bag_type, _TEXT_BYTES)(
        make_valid_utf8(text_col)
    ).alias("bag")
    bags = (
        docs.select(digest, bag_of_words)
        .select("digest", "bag.*")
        .filter("n_words > 0")
        .dropDuplicates(["digest"])
    )
    bags = materialize(bags, "words")
    words = bags.select("digest", inline("words"))
    savings = materialize(
        _compute_word_savings(words.select("word").distinct(), model), "savings"
    )
    scored = lookup_join(words, savings, ["word"], ["digest"], "inner").select(
        "digest", "n", inline("savings")
    )
    scored = scored.groupBy("digest", "lang").agg(
        (-F.sum(col("n") * col("saving"))).alias("cost")
    )
    ranked = scored.groupBy("digest").agg(
        sort_array(collect_list(struct("cost", "lang"))).alias("ranked")
    )

    n_languages, default_lang = model.costs.agg(
        count_distinct("lang"), F.min("lang")
    ).first()
    costs = coalesce("ranked.cost", array())
    min_cost = zeroifnull(get(costs, 0))
    scale = sqrt("n_words") * _COST_SCALE
    unranked_mass = (n_languages - F.size(costs)) * F.pow(lit(10), min_cost / scale)
    normalizer = aggregate(
        costs,
        unranked_mass,
        lambda acc, cost: acc + F.pow(lit(10), (min_cost - cost) / scale),
    )
    lang = coalesce(get("ranked.lang", 0), lit(default_lang)).alias("lang")
    predictions = bags.join(ranked, "digest", "left").select(
        "digest", lang, (1 / normalizer).alias("score")
    )

    rows = docs.select(struct("*").alias("row"), digest)
    joined = lookup_join(
        rows, materialize(predictions, "verdicts"), ["digest"], ["digest"]
    )
    joined = joined.fillna({"lang": UNDETERMINED, "score": 0.0})
    return joined.select(
        col("row").withField(output_col, struct("lang", "score")).alias("row")
    ).select("row.*")


def _count_words(texts: pa.Array) -> pa.Array:
    """Return each text's bag of words and total word count. The total is 0 for texts without letters."""
    words = tokenize_words(texts)
    pairs = Grouping([parent_indices(words.offsets), words.ids])
    text_indices, word_ids = pairs.keys
    entries = to_struct_array(
        word=words.vocabulary.take(word_ids), n=np.bincount(pairs.numbers())
    )
    bags = to_list_array(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)), entries
    )
    return to_struct_array(
        n_words=np.diff(words.offsets) * has_letters(texts), words=bags
    )


def _compute_word_savings(words: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the per-language ``savings`` (penalty minus cost) of each ``word``, keeping only positive values."""
    sizes = range(model.max_characters + 1)
    join_keys = ["size", "feature"]

    def explode_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in sizes:
                features, word_indices = extract_features(batch["word"], size)
                columns = {
                    "size": np.full(len(word_indices), size),
                    "feature": features.cast(pa.binary()),
                }
                yield pa.record_batch(
                    {"digest": batch["digest"].take(word_indices), **columns}
                )

    words = materialize(words.withColumn("digest", unhex(md5("word"))), "vocabulary")
    saving = lit(model.penalty).cast("float").cast("double") - col("cost")
    entries = model.costs.groupBy(join_keys).agg(
        collect_list(struct("lang", saving.alias("saving"))).alias("savings")
    )
    entries = materialize(entries, "features")
    features = (
        words.mapInArrow(explode_features, "digest BINARY, size BIGINT, feature BINARY")
        .groupBy("digest", *join_keys)
        .count()
    )
    matched = lookup_join(
        materialize(features, "features"),
        entries.select(join_keys),
        join_keys,
        ["digest"],
        "inner",
    )
    word_window = Window.partitionBy("digest")
    precedence = pmod(col("size") - 1, lit(len(sizes)))
    selected = matched.withColumn("first", F.max(precedence).over(word_window)).filter(
        precedence == col("first")
    )
    selected = materialize(
        selected.withColumn("share", col("count") / F.sum("count").over(word_window)),
        "features",
    )

    weighted = lookup_join(selected, entries, join_keys, ["digest"], "inner").select(
        "digest", "share", inline("savings")
    )
    scaled_saving = F.round(col("share") * col("saving") * _COST_SCALE).cast("long")
    totals = (
        weighted.groupBy("digest", "lang")
        .agg(F.sum(scaled_saving).alias("saving"))
        .filter("saving > 0")
    )
    word_savings = totals.groupBy("digest").agg(
        collect_list(struct("lang", "saving")).alias("savings")
    )
    return words.join(word_savings, "digest").drop("digest")


def _sample_per_language(labelled: DataFrame, sample_size: int) -> DataFrame:
    """Select the ``sample_size`` distinct texts with the smallest hashes in each language."""
    spark = labelled.sparkSession
    hashed = labelled.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    # Prefilter with oversampling so that the exact selection sorts a bounded number of texts.
    rate = (2 * sample_size + 50) / greatest(approx_count_distinct("draw"), lit(1))
    rates = materialize(hashed.groupBy("lang").agg(rate.alias("rate")), "rates")
    candidates = (
        lookup_join(hashed, rates, ["lang"], ["draw"], "inner")
        .filter("draw <= rate")
        .distinct()
    )
    ranked = candidates.withColumn(
        "place", row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    )
    return ranked.filter(col("place") <= sample_size).repartition(
        parallelism(spark), "draw"
    )


def _count_features(
    texts: pa.Array, language: pa.Scalar, max_characters: int
) -> Iterator[pa.RecordBatch]:
    words = tokenize_words(texts)
    word_counts = np.bincount(words.ids, minlength=len(words.vocabulary))
    for size in range(max_characters + 1):
        features, word_indices = extract_features(words.vocabulary, size)
        encoded = pc.dictionary_encode(features)
        counts = np.bincount(
            encoded.indices.to_numpy(), word_counts[word_indices]
        ).astype(float)
        key_columns = {
            "lang": pa.repeat(language, len(counts)),
            "size": np.full(len(counts), size),
        }
        yield pa.record_batch(
            {
                **key_columns,
                "feature": encoded.dictionary.cast(pa.binary()),
                "n": counts,
            }
        )
