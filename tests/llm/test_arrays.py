import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from pixloom.llm.arrays import stable_argsort
from pixloom.llm.suffixes import rolling_hashes


@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 9))),
    st.sampled_from([4, 15, 40, 61]),
)
def test_argsort_is_stable_for_any_key_width(key_parts, shift):
    keys = [high << shift | low for high, low in key_parts]
    assert stable_argsort(np.array(keys, np.int64)).tolist() == sorted(
        range(len(keys)), key=keys.__getitem__
    )


@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=90),
    st.integers(1, 33),
    st.sampled_from([np.uint8, np.uint16]),
)
def test_rolling_hashes_match_iff_windows_match(symbols, width, dtype):
    symbols = symbols * 2
    windows = [tuple(symbols[i : i + width]) for i in range(len(symbols) - width + 1)]
    hashes = rolling_hashes(np.array(symbols, dtype), width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )
