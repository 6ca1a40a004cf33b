import functools
import math
import zlib
from collections import Counter, defaultdict

import pytest

from pixloom.llm import exchange, katz, queries
from pixloom.runtime import create_small_dataframe
from tests.comparing import assert_same_rows, read_stored_rows
from tests.llm.corpora import make_documents_df, generate_text


def reference_discounts(n):
    """Return Katz discounts, rounded to 1 / 65536, for the largest k <= 5 whose discount ratios are all in (0, 1)."""
    for k in (5, 4, 3, 2):
        if (
            all(n[r] for r in range(1, k + 2))
            and (correction := (k + 1) * n[k + 1] / n[1]) < 1
        ):
            ratios = {
                r: ((r + 1) * n[r + 1] / (r * n[r]) - correction) / (1 - correction)
                for r in range(1, k + 1)
            }
            if all(0 < ratio < 1 for ratio in ratios.values()):
                return [
                    0,
                    *(
                        round(r * (1 - ratio) * 65536) / 65536
                        for r, ratio in ratios.items()
                    ),
                    0,
                ]
    return [0, 0.5, 0]


class ReferenceKatzModel:
    """Dictionary-based reference implementation of the Katz backoff model."""

    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        self.deductions = {}
        for n in range(order):
            counts = Counter(
                ngram[order - 1 - n :] for text in texts for ngram in self.grams(text)
            )
            count_of_counts = Counter(counts.values())
            self.deductions[n] = reference_discounts(count_of_counts)
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
        self.discounted = functools.cache(self.discounted)

    def grams(self, text):
        tokens = (
            ["start"] * (self.order - 1)
            + (text or "").encode().lower().split()
            + ["end"]
        )
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def discounted(self, context):
        counts = self.after[context]
        discounts = self.deductions[len(context)]
        adjusted = {
            word: count - discounts[min(count, len(discounts) - 1)]
            for word, count in counts.items()
        }
        total = counts.total() + (adjusted == counts)
        lower_order_mass = (
            math.fsum(self.probability(context[1:], word) for word in counts)
            if context
            else 0
        )
        return {word: count / total for word, count in adjusted.items()}, (
            1 - sum(adjusted.values()) / total
        ) / (1 - lower_order_mass)

    def probability(self, context, word):
        probs, backoff_weight = self.discounted(context)
        return probs.get(word) or backoff_weight * (
            self.probability(context[1:], word) if context else 1
        )

    def figures(self, text):
        ngrams = self.grams(text)
        unigram_counts = self.after[()]
        smoothed_total = unigram_counts.total() + 0.5 * (len(unigram_counts) + 1)
        unigram_score = sum(
            math.log10((unigram_counts[ngram[-1]] + 0.5) / smoothed_total)
            for ngram in ngrams
        )
        score = sum(
            math.log10(self.probability(ngram[:-1], ngram[-1])) for ngram in ngrams
        )
        return (
            len(ngrams),
            sum(ngram[-1] in unigram_counts for ngram in ngrams),
            unigram_score,
            score,
        )


def test_discounts_sum_to_good_turing_unseen_mass():
    count_of_counts = [10_000, 3000, 1500, 900, 600, 430]
    discounts = katz.good_turing_deductions(count_of_counts)
    assert len(discounts) == 7
    assert math.sumprod(discounts[1:], count_of_counts) == pytest.approx(
        count_of_counts[0], rel=1e-4
    )
    assert katz.good_turing_deductions([3, 0, 9, 0, 0, 0]) == [0, 0.5, 0]


def test_saved_trigram_model_is_normalized_and_scores_edge_case_rows(spark, tmp_path):
    texts = (
        [generate_text(seed, 80, ("a", "b", "C")) for seed in range(20)]
        + [None, ""]
        + ["always so"] * 9
    )
    reference = ReferenceKatzModel(texts, 3)
    for context in [
        ("start", "start"),
        ("start", b"always"),
        (b"a", b"b"),
        (b"new", b"a"),
        (b"new", b"new"),
    ]:
        assert sum(
            reference.probability(context, word)
            for word in [*reference.after[()], b"new"]
        ) == pytest.approx(1)

    katz.fit_katz(
        make_documents_df(spark, enumerate(texts)), 3, folder=str(tmp_path / "model")
    )
    rows = [
        *enumerate([*texts, "new words so always", generate_text(99, 150_000, "abcd")]),
        (None, "a b"),
        (None, "a b"),
    ]
    scored_df = katz.score_documents(
        make_documents_df(spark, rows),
        katz.KatzModel.load(spark, str(tmp_path / "model")),
    )
    actual_df = scored_df.select(
        "doc_id", "row", "n_tokens", "n_known", "unigram_score", "score"
    )
    assert_same_rows(
        actual_df, [(doc_id, "mine", *reference.figures(text)) for doc_id, text in rows]
    )


def test_counts_and_backoff_weights_are_exposed_as_columns(spark):
    texts = [generate_text(seed, 80, ("a", "b", "C")) for seed in range(20)]
    reference = ReferenceKatzModel(texts, 2)
    model = katz.fit_katz(make_documents_df(spark, enumerate(texts)), 2)
    words_df = create_small_dataframe(
        spark, zip([*" ".join(texts).split(), "unseen"]), "word STRING"
    )
    vocab = {1: "start", 2: "end"} | {
        word_id: word.lower().encode()
        for word, word_id in model.word_ids(words_df).collect()
    }
    assert vocab[0] == b"unseen"
    counts, weights = defaultdict(dict), {}
    for order in (1, 2):
        for context, word_id, count in model.counts(order).collect():
            counts[tuple(map(vocab.get, context))][vocab[word_id]] = count
        weights |= {
            tuple(map(vocab.get, row.context)): row.backoff_weight
            for row in model.contexts(order).collect()
        }
    assert counts == reference.after
    assert weights == pytest.approx(
        {context: reference.discounted(context)[1] for context in counts}
    )


def test_scores_match_reference_with_multiple_shuffle_rounds(spark, monkeypatch):
    monkeypatch.setattr(exchange, "FAN_OUT", 4)
    texts = [generate_text(seed, 80) for seed in range(20)]
    reference = ReferenceKatzModel(texts[:15], katz.ORDER)
    model = katz.fit_katz(make_documents_df(spark, enumerate(texts[:15])))
    scored_df = katz.score_documents(make_documents_df(spark, enumerate(texts)), model)
    expected = [(doc_id, *reference.figures(text)) for doc_id, text in enumerate(texts)]
    assert_same_rows(
        scored_df.select("doc_id", "n_tokens", "n_known", "unigram_score", "score"),
        expected,
    )


def test_empty_input(spark):
    model = katz.fit_katz(make_documents_df(spark, []))
    assert katz.score_documents(make_documents_df(spark, []), model).collect() == []
    scored_df = katz.score_documents(make_documents_df(spark, [(1, "a b")]), model)
    assert_same_rows(
        scored_df.select("n_tokens", "n_known", "unigram_score", "score"),
        [(3, 0, 0.0, 0.0)],
    )


def test_query_matches_reference_and_beats_unigram_baseline_on_held_out_texts(
    spark, small_dir
):
    rows = read_stored_rows(small_dir, "documents")
    docs = [
        (row["doc_id"], zlib.crc32(str(row["doc_id"]).encode()) % 5 == 1, row["text"])
        for row in rows
    ]
    reference = ReferenceKatzModel(
        [text for _, held_out, text in docs if not held_out], katz.ORDER
    )
    metrics = [
        (doc_id, held_out, *reference.figures(text)) for doc_id, held_out, text in docs
    ]
    expected = [(*row[:4], reference.after[()].total(), *row[4:]) for row in metrics]
    assert_same_rows(queries.document_likelihoods(spark, small_dir), expected)
    assert (
        sum(
            score - unigram_score
            for _, held_out, *_, unigram_score, score in metrics
            if held_out
        )
        > 0
    )
