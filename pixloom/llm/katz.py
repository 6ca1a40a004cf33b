"""An n-gram language model with Katz backoff (Katz, 1987), trained on a full corpus.

Nothing is pruned and no part of the model is broadcast. A vocabulary table maps words to ids, and each
order has a table of counts and a table of contexts, all sharded by hash. During scoring, each block of
documents looks up the entries that it needs and runs the backoff recursion for every token.

Texts are split on ASCII whitespace, A to Z are lowercased, and one end token is appended to each text.
Words are identified by a 63-bit hash.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from pixloom.llm import exchange
from pixloom.llm.arrays import Columns, TextBuffer, TokenizedTexts, lengths_to_offsets
from pixloom.llm.exchange import (
    ShardLayout,
    ShardedTable,
    parts_to_batch,
    serialize_batch,
    pack_columns,
    deserialize_batch,
    unpack,
)
from pixloom.llm.tasks import (
    packed_row_schema,
    pack_row,
    make_arrow_udf,
    prepare_session,
    unpack_row,
    iter_rows,
)
from pixloom.storage import (
    atomic_file,
    qualify_path,
    read_bytes,
    make_scratch_path,
    temporary_path,
)

ORDER = 2

_WHITE_SPACE = b" \t\n\v\f\r"
_BLOCK_BYTES = 1 << 23
# Id 0 is reserved for unknown words, since table lookups return 0 for missing keys.
_START, _END, _FIRST_WORD = 1, 2, 3
# Fixed-point arithmetic keeps sums exact and independent of summation order.
_COUNT_UNIT, _PROBABILITY_UNIT = 1 << 16, 1 << 60
_SCORE_SCHEMA = "n_tokens BIGINT, n_known BIGINT, unigram_score DOUBLE, score DOUBLE"


@dataclass(frozen=True)
class KatzModel:
    """A persisted model trained on ``n_tokens`` tokens, ``n_types`` of them distinct.

    ``tables`` holds two tables for each order: the count of each n-gram, and the total and backoff weight of each
    context. ``deductions`` holds, for each order, the amount subtracted from an n-gram count of 0, 1, 2, and so on.
    """

    vocabulary: ShardedTable
    tables: Sequence[ShardedTable]
    deductions: Sequence[Sequence[float]]
    n_tokens: int
    n_types: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KatzModel:
        """Load the model that ``fit_katz`` wrote to ``folder``."""
        folder = qualify_path(spark, folder)
        metadata = json.loads(read_bytes(f"{folder}/model.json"))
        vocabulary, *tables = (
            ShardedTable(
                spark.read.schema(exchange.PART_SCHEMA).parquet(f"{folder}/{name}"),
                ShardLayout(*layout),
            )
            for name, layout in metadata.pop("layouts").items()
        )
        return cls(vocabulary, tables, **metadata)

    def counts(self, order: int) -> DataFrame:
        """Return the n-grams of the given order as a DataFrame of ``context`` ids, ``word_id`` and ``count``.

        The start token has id 1 and the end token has id 2.
        """
        context_columns = [f"word{i}" for i in range(order - 1)]
        df = _table_to_dataframe(
            self.tables[2 * order - 2],
            **dict.fromkeys([*context_columns, "word_id", "count"], np.int64),
        )
        return df.select(
            array(*context_columns).cast("array<bigint>").alias("context"),
            "word_id",
            "count",
        )

    def contexts(self, order: int) -> DataFrame:
        """Return each ``context`` of the given order with its normalizing ``total`` and ``backoff_weight``."""
        keys = [f"word{i}" for i in range(max(order - 1, 1))]
        dtypes = dict.fromkeys([*keys, "total"], np.int64)
        df = _table_to_dataframe(
            self.tables[2 * order - 1], **dtypes, backoff_weight=np.float64
        )
        context = array(*keys[: order - 1]).cast("array<bigint>")
        return df.select(context.alias("context"), "total", "backoff_weight")

    def word_ids(self, words: DataFrame) -> DataFrame:
        """Return each distinct ``word`` with its ``word_id``, which is 0 for out-of-vocabulary words."""

        def hash_words(column: pa.Array) -> pa.Array:
            return pa.array(
                [
                    xxhash.xxh3_64_intdigest((word or b"").lower()) >> 1
                    for word in column.to_pylist()
                ]
            )

        word_hash = make_arrow_udf(words.sparkSession, hash_words, "BIGINT")(
            col("word").cast("binary")
        )
        vocabulary = _table_to_dataframe(
            self.vocabulary, hash=np.int64, word_id=np.int64
        )
        joined = (
            words.select("word")
            .distinct()
            .withColumn("hash", word_hash)
            .join(vocabulary, "hash", "left")
        )
        return joined.select("word", zeroifnull("word_id").alias("word_id"))


def fit_katz(
    docs: DataFrame,
    order: int = ORDER,
    max_discounted: int = 5,
    text_col: str = "text",
    folder: str | None = None,
) -> KatzModel:
    """Count all n-grams up to ``order`` and write the model to a new ``folder`` or to scratch space.

    Counts up to ``max_discounted`` get Good-Turing discounts. Each context's backoff weight redistributes exactly the
    discounted mass to words not seen after it, and the discounted unigram mass goes to the unknown word. If a
    context has no discounted mass, its total is incremented by one. A null or empty text is a single end token, and
    duplicate rows are counted separately.
    """
    if order < 1:
        raise ValueError(f"order must be positive, not {order}")
    spark = docs.sparkSession
    folder = qualify_path(spark, folder) if folder else make_scratch_path(spark, "katz")
    tables, deductions, corpus_stats = {}, [], {}
    with temporary_path(spark) as token_path:
        with temporary_path(spark) as word_path:
            words = exchange.materialize_parts(
                _build_word_blocks(_select_text_bytes(docs.select(text_col), text_col)),
                word_path,
            )
            vocabulary = _build_vocabulary(words, f"{folder}/vocabulary")
            tokens = exchange.materialize_parts(
                _build_token_blocks(words, vocabulary), token_path
            )
        for n in range(1, order + 1):
            counts = _count_ngrams(tokens, n, max_discounted, f"{folder}/counts{n}")
            n_tokens, n_distinct, *frequencies = exchange.totals(
                counts.shards, max_discounted + 3
            )
            corpus_stats = corpus_stats or {"n_tokens": n_tokens, "n_types": n_distinct}
            deductions.append(good_turing_deductions(frequencies))
            contexts = _compute_backoff_weights(
                counts, list(tables.values()), deductions, f"{folder}/contexts{n}"
            )
            tables |= {f"counts{n}": counts, f"contexts{n}": contexts}
    layouts = {
        name: table.layout
        for name, table in {"vocabulary": vocabulary, **tables}.items()
    }
    with atomic_file(f"{folder}/model.json") as file:
        file.write(
            json.dumps(
                {"layouts": layouts, "deductions": deductions, **corpus_stats}
            ).encode()
        )
    return KatzModel.load(spark, folder)


def score_documents(
    docs: DataFrame, model: KatzModel, text_col: str = "text"
) -> DataFrame:
    """Replace the text column with ``score``, the log10 probability of the full text, and supporting statistics.

    These are ``n_tokens``, ``n_known`` (tokens seen in training) and ``unigram_score``, the log10 unigram
    probability with add-0.5 smoothing. A null or empty text is a single end token, and duplicate rows
    are each scored. A very long text gets its own block and is scored in full by one task. A model trained on an
    empty corpus contains only the unknown word and scores everything 0.
    """
    deductions = model.deductions
    smoothed_total = model.n_tokens + 0.5 * (model.n_types + 1)

    def build_request(block: dict) -> tuple[tuple[bytes, np.ndarray], list[Columns]]:
        tokens, lengths = unpack(block["data"])
        return (block["rows"], lengths), _build_lookup_keys(
            _build_ngrams(tokens, lengths, len(deductions))
        )

    def score_block(
        state: tuple[bytes, np.ndarray], results: list[Columns]
    ) -> Iterator[pa.RecordBatch]:
        (rows, lengths), (counts,) = state, results[0]
        starts = lengths_to_offsets(lengths)[:-1]
        n_known = np.add.reduceat(counts > 0, starts, dtype=np.int64)
        unigram_score = np.add.reduceat(
            np.log10((counts + 0.5) / smoothed_total), starts
        )
        score = np.add.reduceat(
            np.log10(_compute_probabilities(deductions, results)), starts
        )
        yield pa.record_batch(
            [deserialize_batch(rows)["row"], lengths, n_known, unigram_score, score],
            column_names,
        )

    rows = _select_text_bytes(docs, text_col)
    schema = packed_row_schema(rows, _SCORE_SCHEMA)
    column_names = schema.names
    with temporary_path(docs.sparkSession) as word_path:
        tokens = exchange.materialize_parts(
            _build_token_blocks(
                exchange.materialize_parts(_build_word_blocks(rows), word_path),
                model.vocabulary,
            )
        )
    return unpack_row(
        exchange.lookup_keys(tokens, model.tables, build_request, score_block, schema)
    ).drop(text_col)


def good_turing_deductions(frequencies: Sequence[int]) -> list[float]:
    """Compute the amounts to subtract from counts 0, 1, ..., given how many n-grams occur 1 to k + 1 times.

    The last deduction, 0, applies to all higher counts. If the estimate for k is not a valid discount, as can happen
    on small samples, k is lowered. The final fallback subtracts 0.5 from singleton counts.
    """
    for k in range(len(frequencies) - 1, 1, -1):
        count_freqs = np.array(frequencies[: k + 1], float)
        counts = np.arange(1, k + 1)
        if (
            not count_freqs.all()
            or (cutoff_ratio := (k + 1) * count_freqs[k] / count_freqs[0]) >= 1
        ):
            continue
        discounted = (
            (counts + 1) * count_freqs[1:] / count_freqs[:-1] - counts * cutoff_ratio
        ) / (1 - cutoff_ratio)
        deductions = np.round((counts - discounted) * _COUNT_UNIT) / _COUNT_UNIT
        if ((deductions > 0) & (deductions < counts)).all():
            return [0.0, *deductions.tolist(), 0.0]
    return [0.0, 0.5, 0.0]


def _table_to_dataframe(table: ShardedTable, **dtypes: type) -> DataFrame:
    def unpack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_rows(batches):
            columns = zip(dtypes, exchange.unpack_entries(shard), strict=True)
            yield pa.record_batch(
                {name: column.view(dtypes[name]) for name, column in columns}
            )

    prepare_session(table.shards.sparkSession)
    schema = pa.schema(
        {name: pa.from_numpy_dtype(dtype) for name, dtype in dtypes.items()}
    )
    return table.shards.mapInArrow(unpack_shards, from_arrow_schema(schema))


def _compute_probabilities(
    deductions: Sequence[Sequence[float]], results: Sequence[Columns]
) -> np.ndarray | float:
    """Compute each token's probability given its context, from the lookup results for ``_build_lookup_keys``."""
    if not deductions:
        return 1.0
    backoff_probs = _compute_probabilities(deductions[:-1], results[:-2])
    (counts,), (totals, weights) = results[-2:]
    backoff_probs *= np.where(totals > 0, weights.view(np.float64), 1.0)
    discounted = counts - np.take(deductions[-1], counts, mode="clip")
    return np.divide(discounted, totals, out=backoff_probs, where=counts > 0)


def _build_lookup_keys(ngrams: Columns) -> list[Columns]:
    """Build the lookup keys for the model's tables: each n-gram suffix, shortest first, followed by its context."""
    suffixes = [ngrams[-n:] for n in range(1, len(ngrams) + 1)]
    return [keys for suffix in suffixes for keys in (suffix, _get_context(suffix))]


def _get_context(ngrams: Columns) -> Columns:
    return ngrams[:-1] or [np.zeros(len(ngrams[0]), np.int8)]


def _build_ngrams(tokens: np.ndarray, lengths: np.ndarray, n: int) -> Columns:
    """Build the n-gram ending at each token, left-padding each text with start tokens."""
    columns = [tokens]
    starts = lengths_to_offsets(lengths)[:-1]
    for _ in range(n - 1):
        columns.insert(0, np.roll(columns[0], 1))
        columns[0][starts] = _START
    return columns


def _select_text_bytes(docs: DataFrame, text_col: str) -> DataFrame:
    return docs.select(pack_row(text_col), col(text_col).cast("binary").alias("text"))


def _build_word_blocks(rows: DataFrame) -> DataFrame:
    """Encode words as indices into a per-block list of hashes, with each block's distinct word and token counts."""

    def encode(batch: pa.RecordBatch) -> dict:
        words = TokenizedTexts.of(TextBuffer.of(batch["text"]), _WHITE_SPACE)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words.vocabulary.to_numpy(False)), np.uint64
        )
        data = pack_columns(
            [(hashes >> np.uint64(1)).view(np.int64), words.ids, np.diff(words.offsets)]
        )
        stats = [len(hashes), len(words.ids) + len(batch)]
        return {
            "data": data,
            "rows": serialize_batch(batch.select(["row"])),
            "tally": stats,
        }

    return exchange.to_blocks(rows, encode, _BLOCK_BYTES)


def _build_vocabulary(words: DataFrame, path: str) -> ShardedTable:
    """Assign an id to each word hash. Within a shard, the most frequent words get the smallest ids."""
    n_shards = exchange.choose_shard_count(words, exchange.totals(words, 1)[0])

    def emit_word_counts(block: dict) -> tuple[Columns, Columns]:
        hashes, indices, _ = unpack(block["data"])
        return [hashes], [np.bincount(indices, minlength=len(hashes))]

    def assign_ids(
        shard_id: int, keys: Columns, values: Columns
    ) -> tuple[Columns, Columns, list[int]]:
        ids = np.empty_like(values[0])
        ids[np.argsort(-values[0], kind="stable")] = (
            _FIRST_WORD + shard_id + n_shards * np.arange(len(ids))
        )
        return keys, [ids], []

    return exchange.reduce_by_key(
        words, emit_word_counts, [np.add], ShardLayout(n_shards, 1, 1), assign_ids, path
    )


def _build_token_blocks(words: DataFrame, vocabulary: ShardedTable) -> DataFrame:
    """Convert word blocks to token ids and per-text token counts, appending an end token to each text."""

    def build_request(
        block: dict,
    ) -> tuple[tuple[dict, np.ndarray, np.ndarray], list[Columns]]:
        hashes, indices, lengths = unpack(block["data"])
        return (block, indices, lengths), [[hashes]]

    def encode_tokens(
        state: tuple[dict, np.ndarray, np.ndarray], results: list[Columns]
    ) -> Iterator[pa.RecordBatch]:
        (block, indices, lengths), (ids,) = state, results[0]
        yield parts_to_batch(
            [
                {
                    **block,
                    "data": pack_columns(
                        [np.insert(ids[indices], lengths.cumsum(), _END), lengths + 1]
                    ),
                }
            ]
        )

    return exchange.lookup_keys(words, [vocabulary], build_request, encode_tokens)


def _count_ngrams(
    tokens: DataFrame, n: int, max_discounted: int, path: str
) -> ShardedTable:
    """Count each n-gram, recording the total count, distinct count and counts of counts for each shard."""

    def emit_ngrams(block: dict) -> tuple[Columns, Columns]:
        ngrams = _build_ngrams(*unpack(block["data"]), n)
        return ngrams, [np.ones(len(ngrams[0]), np.int64)]

    def compute_stats(
        _: int, keys: Columns, values: Columns
    ) -> tuple[Columns, Columns, list[int]]:
        (counts,) = values
        return (
            keys,
            values,
            [
                counts.sum(),
                len(counts),
                *((counts == r).sum() for r in range(1, max_discounted + 2)),
            ],
        )

    n_words, n_tokens = exchange.totals(tokens, 2)
    layout = ShardLayout(
        exchange.choose_shard_count(tokens, n_words if n == 1 else n_tokens), n, 1
    )
    return exchange.reduce_by_key(
        tokens, emit_ngrams, [np.add], layout, compute_stats, path
    )


def _compute_backoff_weights(
    counts: ShardedTable,
    lower_tables: Sequence[ShardedTable],
    deductions: Sequence[Sequence[float]],
    path: str,
) -> ShardedTable:
    """Compute the total and backoff weight of each context in ``counts``, the highest order counted so far."""
    *lower_deductions, current_deductions = deductions

    def build_request(
        shard: dict,
    ) -> tuple[tuple[int, Columns, np.ndarray], list[Columns]]:
        *ngrams, ngram_counts = exchange.unpack_entries(shard)
        return (shard["part"], _get_context(ngrams), ngram_counts), _build_lookup_keys(
            ngrams[1:]
        )

    def compute_terms(
        state: tuple[int, Columns, np.ndarray], results: list[Columns]
    ) -> tuple[int, Columns, Columns]:
        shard_id, contexts, ngram_counts = state
        deducted = np.take(current_deductions, ngram_counts, mode="clip") * _COUNT_UNIT
        # Unigrams back off to the unknown word only, so observed words have no lower-order probability mass.
        seen_mass = (
            _compute_probabilities(lower_deductions, results) * _PROBABILITY_UNIT
            if results
            else np.zeros(len(ngram_counts))
        )
        return (
            shard_id,
            contexts,
            [ngram_counts, deducted.astype(np.int64), seen_mass.astype(np.int64)],
        )

    def normalize(
        _: int, keys: Columns, values: Columns
    ) -> tuple[Columns, Columns, list[int]]:
        context_counts, deducted, seen_mass = values
        totals = context_counts + (deducted == 0)
        deducted = np.where(deducted == 0, 1.0, deducted / _COUNT_UNIT)
        unseen_mass = np.maximum(_PROBABILITY_UNIT - seen_mass, 1) / _PROBABILITY_UNIT
        return keys, [totals, (deducted / totals / unseen_mass).view(np.int64)], []

    # There are about as many contexts as n-grams of the next lower order.
    n_shards = lower_tables[-2].layout.n_shards if lower_tables else 1
    reducer = exchange.ShardReducer(
        [np.add] * 3, ShardLayout(n_shards, max(len(lower_deductions), 1), 2)
    )
    packets = exchange.lookup_keys(
        counts.shards,
        lower_tables,
        build_request,
        lambda *args: reducer.packets(*compute_terms(*args)),
    )
    return reducer.table(packets, normalize, path)
