"""Near-duplicate detection using SimHash fingerprints and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Fingerprints within a small Hamming distance are even closer in at least one segment. Each fingerprint therefore
enumerates a small Hamming ball around each of its segments, looks up the candidates indexed under those values,
and verifies their full distance. Identical fingerprints are deduplicated first.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    isnull,
    struct,
    to_json,
    xxhash64,
)

from pixloom.llm.components import connected_components
from pixloom.llm.tasks import make_arrow_udf
from pixloom.operators.joins import lookup_join
from pixloom.storage import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_PIECE_BYTES = 1 << 20
_MAX_HAMMING_BALL_SIZE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash of a text: the bits set in more than half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_words`` words
    is a single shingle, and a text with no words has fingerprint 0.
    """
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingle_chunks(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and empty texts have
    fingerprint 0 and are matched like any other. Very long texts are hashed in full, one megabyte at a time.
    Every input row produces an output row, including duplicates. ``component_id`` is null only if every id in the
    component is null.
    """
    fingerprints_df = _compute_fingerprints(docs, col(doc_id), text, shingle_words)
    labelled_df = lookup_join(
        fingerprints_df,
        _find_canonical_ids(fingerprints_df, max_distance),
        ["fingerprint"],
        ["id"],
    )
    return labelled_df.select(
        col("id").alias(doc_id),
        "fingerprint",
        coalesce("leader", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``near_duplicates`` component, the one with the smallest id.

    Null ids sort last, and ties are broken by a hash of the row contents.
    """
    metadata_json = to_json(struct("*").withField(text, isnull(text)))
    row_key = struct(
        isnull(doc_id).alias("unnamed"),
        col(doc_id).alias("id"),
        xxhash64(text, metadata_json),
    )
    fingerprints_df = _compute_fingerprints(docs, row_key, text, shingle_words)
    labelled_df = lookup_join(
        fingerprints_df,
        _find_canonical_ids(fingerprints_df, max_distance),
        ["fingerprint"],
        ["id"],
        "inner",
    )
    duplicates_df = labelled_df.groupBy("id").agg(
        F.max(col("id") == col("leader")).alias("leads"), count("*").alias("n")
    )
    # The lookup only needs the rows to drop and the canonical rows that occur more than once.
    duplicates_df = materialize(
        duplicates_df.filter("NOT leads OR n > 1").drop("n"), "verdicts"
    )

    keyed_df = docs.select(struct("*").alias("row"), row_key.alias("id"))
    deduplicated_df = (
        lookup_join(keyed_df, duplicates_df, ["id"], ["id"], keys=fingerprints_df)
        .filter("leads IS NULL")
        .select("row")
    )
    if not (repeated_canonical_df := duplicates_df.filter("leads")).isEmpty():
        deduplicated_df = deduplicated_df.union(
            lookup_join(
                keyed_df,
                repeated_canonical_df,
                ["id"],
                ["id"],
                "inner",
                fingerprints_df,
            )
            .dropDuplicates(["id"])
            .select("row")
        )
    return deduplicated_df.select("row.*")


def find_hamming_pairs(
    fingerprints_df: DataFrame, max_distance: int = MAX_DISTANCE, n_segments: int = 2
) -> DataFrame:
    """Return each pair of distinct fingerprints within ``max_distance`` bits once, as ``fingerprint`` and ``other``.

    A bucket is hot if it holds more fingerprints than the Hamming ball over the bits outside its segment. Probes
    enumerate that ball instead of scanning a hot bucket, which avoids quadratic cost without truncating buckets.
    """
    segments = list(_iter_segments(max_distance, n_segments))
    segment_masks = [
        (segment_id, mask) for segment_id, (mask, _) in enumerate(segments)
    ]
    flips = [
        (segment_id, mask, flip)
        for segment_id, (mask, radius) in enumerate(segments)
        for flip in _iter_hamming_ball(mask, radius)
    ]
    fingerprint_col = col("fingerprint")
    bucket_keys = ["segment", "value"]

    index_df = fingerprints_df.select(
        fingerprint_col.alias("other"), _rows(segment_masks, "segment", "mask")
    )
    index_df = index_df.select("other", "segment", expr("other & mask").alias("value"))
    probes_df = fingerprints_df.select(
        fingerprint_col, _rows(flips, "segment", "mask", "flip")
    )
    # When two segment values differ, probe only from the larger one to avoid finding the pair twice.
    probes_df = probes_df.withColumn(
        "value", expr("(fingerprint & mask) ^ flip")
    ).filter("value <= (fingerprint & mask)")

    remainder_flips = [
        list(_iter_hamming_ball(~mask, max_distance)) for mask, _ in segments
    ]
    hot_buckets_df = (
        index_df.groupBy(*bucket_keys)
        .count()
        .filter(col("count") > len(remainder_flips[0]))
        .select(*bucket_keys)
    )
    hot_buckets_df = materialize(hot_buckets_df, "crowded")
    candidates_df = probes_df.join(hot_buckets_df, bucket_keys, "anti").join(
        index_df.join(hot_buckets_df, bucket_keys, "anti"), bucket_keys
    )
    if not hot_buckets_df.isEmpty():
        allowed_flips = F.filter(
            _to_signed_literal(remainder_flips)[col("segment").cast("int")],
            lambda remainder_flip: _is_within_distance(remainder_flip, max_distance),
        )
        enumerated_df = probes_df.join(hot_buckets_df, bucket_keys, "semi").withColumn(
            "rest", explode(allowed_flips)
        )
        enumerated_df = enumerated_df.withColumn(
            "other", expr("fingerprint ^ flip ^ rest")
        ).drop("rest")
        candidates_df = candidates_df.unionByName(
            enumerated_df.join(
                fingerprints_df.select(fingerprint_col.alias("other")), "other", "semi"
            )
        )

    differing_bits = fingerprint_col.bitwiseXOR(col("other"))
    is_match = (bit_count(differing_bits) <= max_distance) & (
        (col("flip") != 0) | (fingerprint_col > col("other"))
    )
    for segment_id, (mask, radius) in enumerate(segments):
        is_match &= (col("segment") <= segment_id) | (
            bit_count(differing_bits.bitwiseAND(_to_signed_literal(mask))) > radius
        )
    return candidates_df.filter(is_match).select("fingerprint", "other")


def _iter_shingle_chunks(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield a text's shingles, processing one bounded-size chunk at a time."""
    words, partial_word, is_short = [], b"", True
    for start in range(0, len(text), _PIECE_BYTES):
        chunk = partial_word + text[start : start + _PIECE_BYTES].lower()
        words += chunk.split()
        partial_word = (
            words.pop()
            if start + _PIECE_BYTES < len(text) and not chunk[-1:].isspace()
            else b""
        )
        if len(words) >= shingle_words:
            yield map(
                b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
            )
            words, is_short = words[len(words) - shingle_words + 1 :], False
    if is_short and words:
        yield [b" ".join(words)]


def _compute_fingerprints(
    docs: DataFrame, row_key: Column, text: str, shingle_words: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be positive, not {shingle_words}")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(value.as_py() or b"", shingle_words) for value in texts],
            pa.int64(),
        )

    fingerprint_col = make_arrow_udf(docs.sparkSession, fingerprint_batch, "BIGINT")(
        col(text).cast("binary")
    )
    return materialize(
        docs.select(row_key.alias("id"), fingerprint_col.alias("fingerprint")),
        "fingerprints",
    )


def _find_canonical_ids(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Map each fingerprint in a multi-row component to the component's smallest id, in the ``leader`` column."""
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("id").alias("id"), count("*").alias("n")
    )
    distinct_df = materialize(distinct_df, "classes")
    roots_df = connected_components(find_hamming_pairs(distinct_df, max_distance))
    components_df = roots_df.union(
        roots_df.select("root").distinct().select("root", "root")
    ).toDF("fingerprint", "root")
    members_df = distinct_df.join(components_df, "fingerprint", "left").filter(
        "root IS NOT NULL OR n > 1"
    )
    members_df = materialize(
        members_df.withColumn("root", coalesce("root", "fingerprint")), "members"
    )
    canonical_ids_df = materialize(
        members_df.groupBy("root").agg(F.min("id").alias("leader")), "leaders"
    )
    labelled_df = lookup_join(
        members_df, canonical_ids_df, ["root"], ["fingerprint"], "inner"
    )
    return materialize(labelled_df.select("fingerprint", "leader"), "groups")


def _iter_segments(max_distance: int, n_segments: int) -> Iterator[tuple[int, int]]:
    """Yield each segment's bit mask and search radius. Any pair within ``max_distance`` is within some radius."""
    if max_distance < 0 or not 1 <= n_segments <= 64:
        raise ValueError(
            "max_distance must not be negative, and n_segments must lie from 1 to 64"
        )
    max_width = max(64 - 64 // n_segments, 64 // n_segments)
    if (
        sum(math.comb(max_width, n_bits) for n_bits in range(max_distance + 1))
        > _MAX_HAMMING_BALL_SIZE
    ):
        raise ValueError(
            f"a distance of {max_distance} has too many neighbours to enumerate"
        )
    radius, remainder = divmod(max_distance, n_segments)
    for segment_id in range(min(n_segments, max_distance + 1)):
        low = 64 * segment_id // n_segments
        high = 64 * (segment_id + 1) // n_segments
        yield (1 << high) - (1 << low), radius - (segment_id > remainder)


def _iter_hamming_ball(mask: int, radius: int) -> Iterator[int]:
    """Iterate over every submask of ``mask`` with at most ``radius`` bits set."""
    bits = [1 << bit for bit in range(64) if mask >> bit & 1]
    return (
        sum(subset)
        for size in range(radius + 1)
        for subset in itertools.combinations(bits, size)
    )


def _is_within_distance(remainder_flip: Column, max_distance: int) -> Column:
    return bit_count(remainder_flip) + bit_count("flip") <= max_distance


def _to_signed_literal(value: int | list) -> Column:
    """Convert unsigned 64-bit values to signed literals, mapping lists to arrays and tuples to structs."""

    def to_sql(item: int | list | tuple) -> str:
        if isinstance(item, int):
            return f"{item - (item >> 63 << 64)}L"
        return f"{'array' if isinstance(item, list) else 'struct'}({', '.join(map(to_sql, item))})"

    return expr(to_sql(value))


def _rows(constants: list[tuple], *names: str) -> Column:
    return inline(_to_signed_literal(constants)).alias(*names)
