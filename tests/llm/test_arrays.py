import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rookery.llm.arrays import (
    from_binary,
    segment_sums,
    slices_by_weight,
    argsort_with_runs,
    to_binary,
)
from rookery.llm.words import split_words
from tests.llm.corpora import tokenize

UINT64_VALUES = st.one_of(st.integers(0, 3), st.integers(0, 2**64 - 1))


@settings(deadline=None)
@given(st.lists(st.tuples(UINT64_VALUES, UINT64_VALUES, UINT64_VALUES)))
def test_argsort_with_runs_is_stable_and_groups_equal_rows(rows):
    order, runs = argsort_with_runs(*np.array(rows, np.uint64).reshape(-1, 3).T)
    assert order.tolist() == sorted(range(len(rows)), key=rows.__getitem__)
    assert [rows[order[start]] for start in runs[:-1]] == sorted(set(rows))


@settings(deadline=None)
@given(
    st.lists(
        st.one_of(st.none(), st.text("aAÄä \t\n\x0b\x00 "), st.text("ab", min_size=20))
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    actual = split_words(pa.array(texts, pa.string()))
    expected = [tokenize(text) for text in texts]
    assert np.diff(actual.offsets).tolist() == [len(words) for words in expected]
    all_words = [word for words in expected for word in words]
    hashes = actual.hashes.tolist()
    assert (
        len(set(zip(all_words, hashes, strict=True)))
        == len(set(all_words))
        == len(set(hashes))
    )


def test_sliced_binary_array_round_trips():
    values, offsets = from_binary(
        to_binary(np.arange(6), np.array([0, 1, 1, 4, 6]))[1:3], np.int64
    )
    assert (values.tolist(), offsets.tolist()) == ([1, 2, 3], [0, 0, 3])


def test_empty_segments_sum_to_zero():
    assert segment_sums(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]


def test_element_over_weight_limit_gets_separate_slice():
    assert list(slices_by_weight(np.array([2, 2, 9, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
    ]
