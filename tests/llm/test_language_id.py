import functools
import itertools
import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import regex

from pixloom.llm import language_id, queries
from pixloom.runtime import create_small_dataframe
from tests.comparing import assert_same_rows, read_stored_rows
from tests.llm.corpora import make_documents_df, generate_text, with_conflicting_columns

LABELLED_SCHEMA = "lang STRING, text STRING"
# Syllables for two synthetic languages.
SYLLABLES = {"aa": ("ka", "lo", "mi", "tu"), "bb": ("жу", "бе", "ст", "ол")}


class ReferenceScorer:
    """Dictionary-based reference implementation of the language model."""

    def __init__(self, labelled):
        counts = defaultdict(Counter)
        self.costs = defaultdict(dict)
        for lang, text in set(labelled):
            for word, ngram_size in itertools.product(self.words(text), range(6)):
                counts[lang, ngram_size].update(self.features(word, ngram_size))
        for (lang, ngram_size), feature_counts in counts.items():
            total = feature_counts.total()
            for feature, count in feature_counts.items():
                self.costs[ngram_size, feature][lang] = min(
                    -math.log10(count / total), 7
                )
        self.languages, self.word_costs = sorted(
            {lang for lang, _ in counts}
        ), functools.cache(self.word_costs)

    def words(self, text):
        return regex.findall(r"[\p{L}\p{M}]+", text.lower())

    def features(self, word, ngram_size):
        padded = f" {word} " if ngram_size > 1 else word
        return (
            [padded[i : i + ngram_size] for i in range(len(padded) - ngram_size + 1)]
            if ngram_size
            else [word]
        )

    def word_costs(self, word):
        for n in (0, 5, 4, 3, 2, 1):
            if known_costs := [
                self.costs[n, feature]
                for feature in self.features(word, n)
                if (n, feature) in self.costs
            ]:
                return [
                    sum(costs.get(lang, 7) for costs in known_costs) / len(known_costs)
                    for lang in self.languages
                ]
        return [0] * len(self.languages)

    def identify(self, text):
        if not regex.search(r"\p{L}", text):
            return "und", 0.0
        words = self.words(text)
        costs = list(map(math.fsum, zip(*map(self.word_costs, words))))
        relative_likelihoods = [
            10 ** ((min(costs) - cost) / math.sqrt(len(words))) for cost in costs
        ]
        return self.languages[costs.index(min(costs))], 1 / sum(relative_likelihoods)


def test_broadcast_and_join_scoring_match_reference(
    spark, small_dir, tmp_path, monkeypatch
):
    documents = read_stored_rows(small_dir, "documents")
    labelled = [(row["lang"], row["text"]) for row in documents[::2]]
    reference = ReferenceScorer(labelled)
    path = str(tmp_path / "costs")
    language_id.fit_language_model(
        create_small_dataframe(spark, labelled, LABELLED_SCHEMA), path=path
    )
    model = language_id.LanguageModel(spark.read.parquet(path))
    # Confidence saturates on full documents, so also score a short suffix of each.
    rows = [
        (row["doc_id"], text)
        for row in documents
        for text in (row["text"], row["text"][-9:])
    ]
    expected = [(doc_id, text, *reference.identify(text)) for doc_id, text in rows]
    for limit in (model.n_bytes, model.n_bytes - 1):
        predictions_df = language_id.identify_languages(
            make_documents_df(spark, rows), model, max_shared_bytes=limit
        )
        assert_same_rows(
            predictions_df.select("doc_id", "text", "language.*"), expected, 1e-5
        )
        monkeypatch.setattr(language_id.LanguageModel, "in_memory", None)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(seed, 40, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(99)
    ]
    rows += [("bb", "kalokalomitu " * 9 + text) for _, text in rows[99:]] + [
        (None, "ka ka"),
        ("cc", None),
    ]
    return language_id.fit_language_model(
        with_conflicting_columns(
            create_small_dataframe(spark, rows * 2, LABELLED_SCHEMA)
        ),
        texts_per_language=20,
    )


def test_known_words_take_precedence_and_unseen_words_back_off_to_char_ngrams(
    spark, model
):
    rows = [
        (1, "kalokalomitu", "bb"),
        (2, "kalokalomituka", "aa"),
        (3, "ЖУЖУЖУЖУЖУБЕ!", "bb"),
        (4, "k", "aa"),
    ]
    predictions_df = language_id.identify_languages(
        make_documents_df(spark, [row[:2] for row in rows]), model
    )
    assert_same_rows(predictions_df.select("doc_id", "text", "language.lang"), rows)


@pytest.mark.parametrize(
    "limit", [language_id.MAX_BROADCAST_BYTES, 0], ids=["copied", "joined"]
)
def test_handles_edge_case_texts(spark, model, limit):
    rows = [
        (1, None, "und", 0.0),
        (2, "", "und", 0.0),
        (3, "12 €… ́", "und", 0.0),
        (None, "漢字", "aa", 0.5),
    ]
    rows += [(4, "ka " * 10 + "жу " * 900_000, "bb", 1.0)] * 2
    docs_df = make_documents_df(spark, [row[:2] for row in rows])
    predictions_df = language_id.identify_languages(
        docs_df, model, max_shared_bytes=limit
    )
    assert predictions_df.columns == docs_df.columns
    assert_same_rows(
        predictions_df.select("doc_id", "language.*"),
        [(row[0], *row[2:]) for row in rows],
    )
    filtered_df = language_id.filter_by_language_score(docs_df, model, min_score=0.6)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id", "language"), [(4, "mine")] * 2)


def test_empty_model_filters_out_only_texts_without_letters(spark):
    model = language_id.fit_language_model(
        create_small_dataframe(spark, [], LABELLED_SCHEMA)
    )
    docs_df = make_documents_df(spark, [(1, "word"), (2, "12")])
    assert_same_rows(
        language_id.identify_languages(docs_df, model).select("language.*"),
        [("und", 0.0)] * 2,
    )
    assert_same_rows(
        language_id.filter_by_language_score(docs_df, model).select("doc_id"), [(1,)]
    )
    assert (
        language_id.identify_languages(make_documents_df(spark, []), model).collect()
        == []
    )


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_stored_rows(data_dir, "documents")
    }
    rows = queries.document_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


@pytest.mark.parametrize(
    ("n_languages", "n_words"), [(2, 21_000), (100, 400), (600, 50)]
)
def test_model_retains_full_training_vocabulary(spark, n_languages, n_words):
    # The synthetic languages share an alphabet, so only whole-word features distinguish them.
    words = list(map("".join, itertools.product("ab", repeat=16)))
    random.Random(0).shuffle(words)
    vocabularies = {
        f"l{n}": words[n * n_words : (n + 1) * n_words] for n in range(n_languages)
    }
    rows = [(lang, " ".join(vocabulary)) for lang, vocabulary in vocabularies.items()]
    model = language_id.fit_language_model(
        create_small_dataframe(spark, rows, LABELLED_SCHEMA)
    ).in_memory()
    assert len(model.features[0]) == n_languages * n_words
    predicted_langs = model.identify(pa.array(words[: n_languages * n_words])).field(
        "lang"
    )
    assert predicted_langs.to_pylist() == [
        lang for lang, vocabulary in vocabularies.items() for _ in vocabulary
    ]
