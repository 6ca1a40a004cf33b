import hashlib
import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pixloom.llm import bpe, queries
from pixloom.runtime import create_small_dataframe
from tests.comparing import assert_same_rows, read_stored_rows
from tests.llm.corpora import make_documents_df

TEXT_FRAGMENTS = [
    *"a's1²!é漢😀= \n\t\0\x1c\x85\xa0　",
    "aa",
    "'re",
    "ll",
    "the",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_default_tokenizer()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )


def encode_with_reference(reference_tokenizer, text):
    return reference_tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text() | st.none(),
        max_size=8,
    )
)
def test_encoding_matches_reference_and_round_trips(tokenizer, library, texts):
    encoded = tokenizer.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [
        encode_with_reference(library, text) for text in texts
    ]
    assert tokenizer.decode(encoded).to_pylist() == [text or "" for text in texts]


def test_long_word_merges_match_reference(tokenizer, library):
    rng = random.Random(1)
    char_runs = "".join(rng.choice("aes0=-.") * rng.randint(1, 700) for _ in range(200))
    texts = [
        "x" + "a" * 5001,
        "".join(rng.choices("abcdehst", k=200_000)),
        " " * 2000 + "a",
        char_runs,
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        encode_with_reference(library, text) for text in texts
    ]


def in_two_steps(docs, tokenizer):
    return bpe.decode(bpe.encode(docs, tokenizer), tokenizer)


@pytest.mark.parametrize("round_trip", [bpe.round_trip, in_two_steps])
def test_edge_case_rows_round_trip(spark, tokenizer, library, round_trip):
    rows = [
        (1, None),
        (2, ""),
        (None, "it's"),
        (3, "twice"),
        (3, "twice"),
        (4, "word " * 600_000),
    ]
    decoded_df = round_trip(make_documents_df(spark, rows), tokenizer)
    expected = [
        (doc_id, text or "", len(encode_with_reference(library, text)), "mine")
        for doc_id, text in rows
    ]
    assert_same_rows(
        decoded_df.selectExpr("doc_id", "text", "size(token_ids)", "row"), expected
    )
    assert round_trip(make_documents_df(spark, []), tokenizer).collect() == []


def test_decoding_invalid_token_ids_matches_reference(spark, tokenizer, library):
    partial_char_ids = encode_with_reference(library, "😀")[:1]
    df = create_small_dataframe(
        spark,
        [(None,), ([None, -1, 10**9, 64],), (partial_char_ids,)],
        "token_ids ARRAY<INT>",
    )
    assert_same_rows(
        bpe.decode(df, tokenizer).select("text"),
        [("",), ("a",), (library.decode(partial_char_ids),)],
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairTokenizer.load(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_query_matches_reference(spark, small_dir, library):
    expected = []
    for row in read_stored_rows(small_dir, "documents"):
        ids = encode_with_reference(library, row["text"])
        texts = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert_same_rows(queries.token_round_trip(spark, small_dir), expected)
