"""One-bit quantization of a block of vectors using a random rotation (RaBitQ; Gao and Long, 2024).

A block stores the packed sign bits of each vector's randomly rotated residual from the centroid. Queries are quantized
to a few bit planes, so the inner product with a code needs only bitwise AND and popcount. Two scalars per vector
convert that product into an unbiased estimate with an error bound.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

from pixloom.llm.arrays import run_start_mask

INDEX_BLOCK_SCHEMA = pa.schema(
    {
        "seed": pa.int64(),
        "centroid": pa.list_(pa.float64()),
        "ids": pa.list_(pa.int64()),
        "codes": pa.binary(),
        "radii": pa.list_(pa.float64()),
        "alignments": pa.list_(pa.float64()),
        "vectors": pa.list_(pa.float64()),
    }
)

_QUERY_PLANES = 4
_QUERY_STEPS = (1 << _QUERY_PLANES) - 1
# Quantization error variance, given that a rotated query's components span at most about eight standard deviations.
_QUANTIZATION_VARIANCE = (8 / _QUERY_STEPS) ** 2 / 12
_PAIRS_PER_COUNT = 1 << 15
_PAIRS_PER_PRODUCT = 1 << 12
# Allows for rounding error in the estimates, which are computed in float32.
_TOLERANCE = 1e-5


def encode(
    ids: np.ndarray, vectors: np.ndarray, min_bits: int, seed: int
) -> pa.RecordBatch:
    """Quantize a block of vectors into a single row with schema ``INDEX_BLOCK_SCHEMA``."""
    n_bits = -(-max(min_bits, vectors.shape[1]) // 64) * 64
    centroid = vectors.mean(axis=0)
    rotated = (vectors - centroid) @ _rotation(vectors.shape[1], n_bits, seed)
    radii = np.linalg.norm(rotated, axis=1)
    # Cosine similarity between each rotated residual and its code. A vector at the centroid is represented exactly.
    alignments = np.divide(
        np.abs(rotated).sum(axis=1),
        radii * np.sqrt(n_bits),
        np.ones(len(ids)),
        where=radii > 0,
    )
    fields = (
        seed,
        centroid,
        ids,
        np.packbits(rotated > 0).tobytes(),
        radii,
        alignments,
        vectors.ravel(),
    )
    return pa.record_batch([[field] for field in fields], schema=INDEX_BLOCK_SCHEMA)


class QuantizedBlock:
    """A searchable index block. Score estimates are normalized by the block's largest radius."""

    def __init__(self, row: pa.RecordBatch, confidence: float):
        columns = "centroid", "ids", "radii", "alignments", "vectors"
        self.centroid, self.ids, radii, alignments, vectors = (
            row[name].flatten().to_numpy() for name in columns
        )
        self._vectors = vectors.reshape(len(self.ids), -1)
        self._words = (
            np.frombuffer(row["codes"][0].as_py(), np.uint64)
            .reshape(len(self.ids), -1)
            .T.copy()
        )
        n_bits = 64 * len(self._words)
        self._ones = np.bitwise_count(self._words).sum(axis=0, dtype=np.float32)
        self._rotation = _rotation(len(self.centroid), n_bits, row["seed"][0].as_py())
        self._unit = radii.max() + _TOLERANCE * (
            radii.max() + np.linalg.norm(self.centroid)
        )
        self._factors = (radii / self._unit / alignments / np.sqrt(n_bits)).astype(
            np.float32
        )
        std_errors = (
            radii
            / self._unit
            * np.sqrt(
                ((1 + _QUANTIZATION_VARIANCE) * alignments**-2 - 1) / (n_bits - 1)
            )
        )
        self._errors = (confidence * std_errors + _TOLERANCE).astype(np.float32)

    def ceilings(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score, based on the bounding ball around the centroid."""
        return queries @ self.centroid + np.linalg.norm(queries, axis=1) * self._unit

    def nearest(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, cutoffs: np.ndarray
    ) -> pa.RecordBatch:
        """Return each query's top ``k`` neighbours that score at or above its cutoff, which may be ``-inf``.

        The ``query`` column of the result holds the index into ``queries``.
        """
        norms = np.linalg.norm(queries, axis=1)
        estimates = self._estimates(queries / norms[:, None])
        not_self = query_ids[:, None] != self.ids
        selected, cutoffs, unset = (
            np.zeros_like(not_self),
            cutoffs.copy(),
            np.flatnonzero(np.isinf(cutoffs)),
        )
        if len(unset) and len(self.ids) > 2 * k:
            # Initialize unset cutoffs from the exact scores of the candidates with the highest estimates.
            candidates = np.argpartition(
                np.where(not_self[unset], estimates[unset], -np.inf), -2 * k
            )[:, -2 * k :]
            pairs = np.repeat(unset, 2 * k), candidates.ravel()
            scores = np.where(
                not_self[pairs], self.scores(queries, *pairs), -np.inf
            ).reshape(-1, 2 * k)
            cutoffs[unset], selected[pairs] = np.sort(scores, axis=1)[:, k], True

        estimates += self._errors
        selected |= (
            estimates
            >= ((cutoffs - queries @ self.centroid) / norms / self._unit).clip(
                -1e30, 1e30
            )[:, None]
        )
        query_idx, row_idx = np.divmod(
            np.flatnonzero(selected & not_self), len(self.ids)
        )
        scores = self.scores(queries, query_idx, row_idx)
        matches = pa.record_batch(
            {"query": query_idx, "id": self.ids[row_idx], "score": scores}
        )
        return top_k_per_query(matches.filter(scores >= cutoffs[query_idx]), k)

    def scores(
        self, queries: np.ndarray, query_idx: np.ndarray, row: np.ndarray
    ) -> np.ndarray:
        """Compute exact inner products for the given pairs of query and vector indices."""
        scores = np.empty(len(query_idx))
        for start in range(0, len(query_idx), _PAIRS_PER_PRODUCT):
            chunk = slice(start, start + _PAIRS_PER_PRODUCT)
            scores[chunk] = (queries[query_idx[chunk]] * self._vectors[row[chunk]]).sum(
                axis=1
            )
        return scores

    def _estimates(self, unit_queries: np.ndarray) -> np.ndarray:
        rotated = (unit_queries @ self._rotation).astype(np.float32)
        low = rotated.min(axis=1, keepdims=True)
        step = np.ptp(rotated, axis=1, keepdims=True) / _QUERY_STEPS
        levels = np.rint((rotated - low) / step).astype(np.uint8)
        planes = [
            np.packbits(levels >> bit & 1, axis=1).view(np.uint64)
            for bit in reversed(range(_QUERY_PLANES))
        ]

        # Sum each query's quantization levels over each code's set bits, most significant bit plane first.
        sums = np.zeros(
            (len(levels), len(self.ids)),
            np.min_scalar_type(levels.shape[1] * _QUERY_STEPS),
        )
        chunk_size = max(_PAIRS_PER_COUNT // len(self.ids), 1)
        for start in range(0, len(levels), chunk_size):
            chunk_sums = sums[start : start + chunk_size]
            for plane in planes:
                chunk_sums <<= 1
                for query_words, code_words in zip(
                    plane[start : start + chunk_size].T, self._words, strict=True
                ):
                    chunk_sums += np.bitwise_count(query_words[:, None] & code_words)

        estimates = sums * (2 * step)
        estimates += 2 * low * self._ones - (low + step * levels).sum(
            axis=1, keepdims=True
        )
        estimates *= self._factors
        return estimates


def top_k_per_query(matches: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Return the top ``k`` rows per ``query``, sorted by descending ``score`` with ties broken by ascending ``id``."""
    query_idx, ids, scores = (column.to_numpy() for column in matches.columns)
    order = np.lexsort((ids, -scores, query_idx))
    positions = np.arange(len(matches))
    return matches.take(
        order[
            positions
            - np.maximum.accumulate(positions * run_start_mask(query_idx[order]))
            < k
        ]
    )


@functools.lru_cache(maxsize=8)
def _rotation(length: int, n_bits: int, seed: int) -> np.ndarray:
    """Return a random row-orthonormal matrix that maps vectors to ``n_bits`` dimensions, preserving inner products."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((n_bits, length)))
    return (q * np.sign(np.diag(r))).T
