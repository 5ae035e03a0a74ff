"""Tests that word boundaries and hashes are consistent with Python's built-in splitting."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gradmart.llm.words import ASCII_LOWER, Words, split_batches_by_size
from tests.llm.corpora import split

TEXTS = st.lists(
    st.none() | st.text("aA \t\r\x00\x0e é", max_size=60), min_size=1, max_size=8
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split(text)]
    assert [
        bytes(words.data[start:end]) for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(split(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None, database=None)
def test_ngrams_respect_text_boundaries_and_short_text_yields_one_ngram(texts, n):
    hashes, counts = Words(pa.array(texts, pa.string()), ASCII_LOWER).ngrams(
        n, keep_short=True
    )
    lowercased = [[word.lower() for word in split(text)] for text in texts]
    ngrams = [
        tuple(words[i : i + n])
        for words in lowercased
        if words
        for i in range(max(len(words) - n + 1, 1))
    ]
    assert counts.sum() == len(ngrams)
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))


def test_long_word_hashes_depend_on_last_byte_and_chunk_order():
    texts = [
        "a" * 99 + "b",
        "a" * 100,
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
    ]
    assert len(set(Words(pa.array(texts)).hashes)) == len(texts)


def test_splits_batches_by_byte_size_without_dropping_rows():
    texts = ["x" * 50, None, "y" * 500, "", "z" * 60, "w" * 60]
    batches = [
        batch["text"].to_pylist()
        for batch in split_batches_by_size([pa.record_batch({"text": texts})], size=100)
    ]
    assert sum(batches, []) == texts and len(batches) == 3
