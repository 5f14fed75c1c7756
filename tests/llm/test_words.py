import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from cityvane.llm import arrays
from cityvane.llm.words import Words
from tests.llm.corpora import split

TEXTS = st.lists(st.none() | st.text("ab é\n\x00", max_size=60), max_size=6)


@given(TEXTS)
def test_splits_on_whitespace_and_maps_tokens_to_hashes_one_to_one(texts):
    texts = [*texts, "a" * 33, "a" * 32, "a" * 33 + "b", "a" * 8, "a" * 9]
    words = Words.verbatim(pa.array(["skipped", *texts], pa.string())[1:])
    tokens = [
        word.decode() for word in words.spelled(np.arange(len(words))).to_pylist()
    ]
    assert tokens == [word for text in texts for word in split(text)]
    assert np.diff(words.bounds).tolist() == [len(split(text)) for text in texts]
    assert (
        len(set(zip(tokens, words.hashes)))
        == len(set(tokens))
        == len(set(words.hashes))
    )


def test_normalization_lowercases_and_strips_punctuation():
    # The second text deliberately contains invalid UTF-8.
    raw = pa.array(["«ÉTÉ», l’an 2—OK".encode(), b"bad \xff byte"]).view(pa.string())
    words = Words.normalized(raw)
    tokens = [
        word.decode() for word in words.spelled(np.arange(len(words))).to_pylist()
    ]
    assert tokens == ["été", "l", "an", "2", "ok", "bad", "�", "byte"]


@given(st.lists(st.integers(0, 2**64 - 1), max_size=30), st.integers(1, 12))
def test_rolling_hash_matches_polynomial_hash_of_each_window(values, width):
    expected = [
        sum(
            value * arrays.GOLDEN_RATIO_64**power
            for power, value in enumerate(reversed(values[start : start + width]))
        )
        % 2**64
        for start in range(len(values) - width + 1)
    ]
    assert (
        arrays.rolling_hashes(np.array(values, np.uint64), width).tolist() == expected
    )


@given(st.lists(st.tuples(st.integers(0, 20), st.integers(1, 5)), max_size=8))
def test_spans_to_mask_marks_covered_positions(spans):
    starts, lengths = np.array(spans, int).reshape(-1, 2).T
    expected = [
        any(start <= pos < start + length for start, length in spans)
        for pos in range(25)
    ]
    assert arrays.spans_to_mask(starts, starts + lengths, 25).tolist() == expected
