import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from pixloom.llm import lsh_forest, minhash, queries
from pixloom.llm.jaccard import SimilarityConfig
from pixloom.llm.shingles import ShingleSets
from pixloom.runtime import create_small_dataframe
from tests.comparing import assert_same_rows, read_stored_rows
from tests.llm.corpora import make_documents_df, generate_text

NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(3, 0.85)


def plain_set(text, size=3):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def reference_duplicate_groups(rows, size=3, threshold_pct=85):
    shingles = {doc_id: plain_set(text, size) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in itertools.combinations(shingles, 2):
        overlap = groups[a] is not groups[b] and len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return [
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = rng.choice(["", "other", f"word{rng.random()}"])
    return " ".join(words)


def test_shingle_set_sizes_and_overlaps_are_exact():
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \n",
        "One",
        "one\tTWO",
        "one two",
        "a a a a a",
        "É\xa0x\x1cy z w",
        "é\xa0x\x1cy z w",
    ]
    texts += [apply_random_edits(generate_text(1, 2500), rng, 40) for _ in range(30)]
    shingles = ShingleSets(pa.array(texts), 3)
    reference_sets = list(map(plain_set, texts))
    expected = np.triu(
        [[len(a & b) for b in reference_sets] for a in reference_sets], 1
    )
    assert shingles.sizes.tolist() == list(map(len, reference_sets))
    assert (shingles.overlaps(len(texts)) == expected).all() and (
        shingles.overlaps(15) == expected[:15]
    ).all()
    assert all(
        shingles.overlap(a, b) == expected[a, b]
        for a, b in itertools.combinations(range(len(texts)), 2)
    )


@pytest.mark.parametrize("n_words", [20, 400])
def test_label_collision_rate_tracks_jaccard_similarity_across_batches(n_words):
    rng = random.Random(2)
    originals = [generate_text(seed, n_words) for seed in range(400)]
    edited = [apply_random_edits(text, rng, 1 + n_words // 50) for text in originals]
    similarities = np.array(
        [
            len(a & b) / len(a | b)
            for a, b in zip(map(plain_set, originals), map(plain_set, edited))
        ]
    )
    left, right = (
        lsh_forest.signatures_to_labels(
            ShingleSets(pa.array(batch), 3).signatures(256, 1)
        )
        for batch in (originals, edited)
    )
    for depth in (1, 4, 8):
        collision_rate = ((left ^ right) >> 8 * (8 - depth) == 0).mean(axis=1)
        expected_rate = similarities**depth
        assert collision_rate.mean() == pytest.approx(expected_rate.mean(), abs=0.02)
        assert (collision_rate - expected_rate).var() < 1.3 * (
            expected_rate * (1 - expected_rate)
        ).mean() / 32


def test_lsh_region_depth_adapts_to_density(spark):
    sparse = [0x01010101_00000000, 0x01010101_FFFFFFFF, 0x01010102_00000000]
    dense = [
        0x02020202_01000000,
        0x02020202_01FF0000,
        0x02020202_02000000,
        0x02020202_03030301,
    ]
    labels = [*sparse, *dense, *[0x02020202_03030303] * 3]
    labels_df = create_small_dataframe(
        spark, enumerate([label] for label in labels), "node INT, labels ARRAY<BIGINT>"
    )
    forest = lsh_forest.build_lsh_forest(labels_df, region_size=2)
    assert_same_rows(forest.neighbours, [(1, 0), (4, 3)])
    assert_same_rows(forest.crowded.select("node"), [(7,), (8,), (9,)])


def test_dense_clusters_transitive_chains_and_boilerplate_match_brute_force(
    spark, as_if_large
):
    rng = random.Random(3)
    base_text = generate_text("story", 150)
    boilerplate = generate_text("notice", 70)
    texts = [apply_random_edits(base_text, rng, rng.randint(1, 7)) for _ in range(400)]
    variant = apply_random_edits(base_text, rng, 7)
    texts += [apply_random_edits(variant, rng, rng.randint(0, 3)) for _ in range(100)]
    prefixed_texts = [
        f"{boilerplate} {generate_text(seed, rng.randint(5, 40))}"
        for seed in range(200)
    ]
    texts += [
        *prefixed_texts,
        *(apply_random_edits(text, rng, 2) for text in prefixed_texts[:60]),
        generate_text("chain", 120),
    ]
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], rng, 2))
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts, strict=True))
    assert_same_rows(
        minhash.find_near_duplicates(
            make_documents_df(spark, rows), NEAR_DUPLICATE_SIMILARITY, block_texts=50
        ),
        reference_duplicate_groups(rows),
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_text = generate_text(4, 300_000)
    words = [f"w{i}" for i in range(22)]
    rows = [
        (5, long_text),
        (6, long_text + " more"),
        (None, long_text),
        (1, None),
        (2, ""),
        (3, " \t"),
        (7, "A b"),
        (7, "A b"),
    ]
    rows += [
        (8, "a\nB"),
        (9, "a"),
        (None, "alone"),
        *((n, " ".join(words[:n])) for n in (22, 19, 16)),
    ]
    size = len(plain_set(long_text))
    expected = [
        (5, size, 5, True),
        (6, size + 1, 5, False),
        (None, size, 5, False),
        *[(7, 1, 7, True)] * 2,
    ]
    expected += [(n, 0, n, True) for n in (1, 2, 3)] + [
        (8, 1, 7, False),
        (9, 1, 9, True),
        (None, 1, None, True),
    ]
    expected += [(22, 20, 19, False), (19, 17, 19, True), (16, 14, 16, True)]
    assert_same_rows(
        minhash.find_near_duplicates(
            make_documents_df(spark, rows), NEAR_DUPLICATE_SIMILARITY
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert minhash.find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_stored_rows(data_dir, "documents")
    ]
    assert_same_rows(
        queries.similar_document_groups(spark, data_dir),
        reference_duplicate_groups(rows),
    )
