import pytest

import corpus_pipeline
from pixloom.runtime import create_small_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_documents_df, generate_text, with_conflicting_columns

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def tables(spark, output_dir, texts, benchmark_items):
    rows = [
        (doc_id, text, text and "aa", None, text and len(text) or None)
        for doc_id, text in texts
    ]
    with_conflicting_columns(
        create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    ).write.parquet(f"{output_dir}/documents.parquet")
    create_small_dataframe(
        spark, enumerate(benchmark_items), "item_id BIGINT, text STRING"
    ).write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    long_text = generate_text(1, 5000)
    question = generate_text(2, 12)
    text_a = generate_text(3, 90)
    text_b = generate_text(4, 90)
    text_c = generate_text(5, 90)
    texts = [
        (1, long_text),
        (1, long_text),
        (2, long_text + " ka"),
        (3, f"{text_a}!{long_text[:200]}?"),
        (4, f"{text_b}: {question}"),
    ]
    texts += [(5, None), (6, "1234"), (7, ""), (8, long_text[500:700]), (None, text_c)]
    result_df = corpus_pipeline.run(
        spark, tables(spark, tmp_path, texts, [question, None])
    )
    expected = [(1, long_text), (3, f"{text_a}!?"), (4, f"{text_b}: "), (None, text_c)]
    actual_df = result_df.selectExpr(
        "doc_id",
        "text",
        "n_chars",
        "row",
        "n_tokens = size(token_ids) AND n_tokens > 0",
    )
    assert_same_rows(
        actual_df,
        [(doc_id, text, len(text), "mine", True) for doc_id, text in expected],
    )


def test_language_filter_drops_unidentified_texts(spark):
    # Syllables for three synthetic languages.
    languages = {"aa": ("ka", "lo"), "bb": ("жу", "бе"), "cc": ("ξη", "ψω")}
    known = [
        (lang, generate_text(seed, 30, syllables))
        for lang, syllables in languages.items()
        for seed in (1, 1, 2)
    ]
    known += [(None, generate_text(3, 300_000, languages["bb"]))]
    unknown = [("aa", None), ("aa", ""), (None, "12"), (None, "漢字")]
    docs = with_conflicting_columns(
        create_small_dataframe(spark, known + unknown, "lang STRING, text STRING")
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df.select("lang", "text"), known)


@pytest.mark.parametrize(
    "name", ["simhash_near_dedup", "suffix_array_dedup", "decontamination", "bpe"]
)
def test_downstream_stage_handles_edge_case_rows_without_metadata_columns(
    spark, tmp_path, name
):
    long_text = generate_text(1, 200_000)
    question = generate_text(2, 12, "xyz")
    rows = [
        (1, long_text),
        (1, long_text),
        (2, f"!{long_text}"),
        (3, None),
        (4, ""),
        (None, f"{question}?!a"),
    ]
    expected = {
        "simhash_near_dedup": [rows[0], rows[3], rows[5]],
        "suffix_array_dedup": [*rows[:2], (2, "!"), *rows[3:]],
        "decontamination": [*rows[:5], (None, "?!a")],
        "bpe": [(doc_id, text or "") for doc_id, text in rows],
    }
    docs = make_documents_df(spark, rows)
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs, tables(spark, tmp_path, [], [question])
    )
    assert result_df.drop("token_ids", "n_tokens").columns == docs.columns
    assert_same_rows(
        result_df.select("doc_id", "text", "row"),
        [(*row, "mine") for row in expected[name]],
    )


def test_empty_input(spark, tmp_path):
    input_dir = tables(spark, tmp_path, [], [])
    result_df = corpus_pipeline.run(spark, input_dir)
    assert result_df.collect() == []
    assert (
        result_df.drop("token_ids", "n_tokens").schema
        == spark.read.parquet(f"{input_dir}/documents.parquet").schema
    )
