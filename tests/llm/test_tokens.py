"""Tests that token IDs and counts match the reference tokenizers and that token files round-trip."""

import os
from pathlib import Path
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from gradmart.llm import token_files, tokenizing, varbyte
from gradmart.llm.jobs import (
    SENTENCEPIECE_FILENAME,
    TOKENIZER_FILENAME,
    unigram_token_counts,
)
from gradmart.llm.token_counts import count_tokens
from gradmart.llm.token_files import (
    pack_block,
    read_token_files,
    unpack_block,
    write_token_files,
)
from gradmart.llm.tokenizing import Encoder, resolve_tokenizer_path
from gradmart.llm.unigram import COST_SCALE, WORD_START, UnigramModel, read_pieces
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    random_prose,
    split,
    random_words,
)


@pytest.fixture(scope="module")
def pieces() -> dict[str, float]:
    return read_pieces(resolve_tokenizer_path(SENTENCEPIECE_FILENAME))


def viterbi(
    word: bytes, costs: dict[bytes, int], fallback_cost: int
) -> tuple[int, int]:
    """Return (cost, token count) of the word's minimum-cost segmentation, breaking ties by fewest tokens."""
    best = [(0, 0)]
    for end in range(1, len(word) + 1):
        candidates = [(end - 1, fallback_cost)]
        candidates += [
            (start, costs[word[start:end]])
            for start in range(max(0, end - 50), end)
            if word[start:end] in costs
        ]
        best.append(
            min(
                (best[start][0] + cost, best[start][1] + 1)
                for start, cost in candidates
            )
        )
    return best[-1]


def to_token_costs(log_probabilities: dict[str, float]) -> dict[bytes, int]:
    return {
        piece.encode(): round(-log_prob * COST_SCALE)
        for piece, log_prob in log_probabilities.items()
    }


@pytest.mark.parametrize("name", [TOKENIZER_FILENAME, "byte_bpe_50k.json"])
def test_encoder_matches_reference_when_cache_overflows(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 4_000)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = Encoder(Path(resolve_tokenizer_path(name)).read_text("utf-8"))
    unicode_texts = ["ΟΔΟΣ ΟΔΟΣ.", "e ́é x", "a<|startoftext|>b 's"]
    batches = [[text for _, text in edge_case_rows()], unicode_texts, [None]] + [
        [random_prose(Random(seed), 300)] for seed in range(4)
    ]
    for texts in batches:
        ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=2)
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
            for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_per_word_encoding_matches_reference_on_random_unicode_and_special_tokens():
    path = resolve_tokenizer_path(TOKENIZER_FILENAME)
    rng = Random(0)
    tokenizer = Tokenizer.from_file(path)
    encoder = Encoder(Path(path).read_text("utf-8"))
    fragments = [
        *"abJÉßÿ×µİΣ1'<>.,!?$&    \n\xa0\x85\u0301\u030c",
        "'s",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(1_000)]
    with patch.object(
        encoder, "_encode_words", wraps=encoder._encode_words
    ) as encode_words_spy:
        ids, _ = encoder.encode(pa.array(texts), end_id=2)
    assert encode_words_spy.called
    assert ids.tolist() == [
        token for text in texts for token in [*tokenizer.encode(text).ids, 2]
    ]


@given(
    st.lists(
        st.integers(0, 2**32 - 1)
        | st.sampled_from([255, 256, 65_535, 65_536, 2**24 - 1, 2**24])
    )
)
@settings(deadline=None, database=None)
def test_varbyte_round_trips_with_minimal_bytes(values):
    control, data = varbyte.encode(np.array(values, np.uint32))
    assert varbyte.decode(control, data, len(values)).tolist() == values
    assert (
        len(data)
        == sum(max(1, (value.bit_length() + 7) // 8) for value in values)
        + -len(values) % 4
    )


def test_varbyte_separates_control_and_data_bytes():
    control, data = varbyte.encode(np.array([7, 0x0102, 0x030405, 0x06070809]))
    assert (control.tolist(), data.tolist()) == (
        [0b11_10_01_00],
        [7, 2, 1, 5, 4, 3, 9, 8, 7, 6],
    )


def test_rejects_corrupt_block():
    block = pack_block(np.array([5]), np.array([0, 2]), np.array([1, 300]))
    # Deliberately corrupt the last byte.
    with pytest.raises(ValueError, match="damaged"):
        unpack_block(block[:-1] + b"\xff")


def test_token_files_round_trip_documents_in_order(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 500)
    rng = Random(1)
    folder = str(tmp_path / "token ids")
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILENAME))
    rows = (
        edge_case_rows()
        + [(10, "another text")]
        + [(doc_id, random_prose(rng, 80)) for doc_id in rng.sample(range(20, 999), 99)]
    )
    write_token_files(
        make_documents_df(spark, rows),
        folder,
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        end_id=2,
    )
    # Simulate a partial file orphaned by a task whose executor was lost.
    (tmp_path / "token ids" / "0000000000000000-lost.tokens").write_bytes(b"GMT1")

    expected, token_stream = [], []
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    ):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [2]
        expected.append((doc_id, len(token_stream), np.array(ids, "<u4").tobytes()))
        token_stream += ids
    assert_rows_equal(read_token_files(spark, folder), expected)

    blocks = spark.read.parquet(f"{folder}/index").orderBy("file", "offset").collect()
    assert len({block.file for block in blocks}) > 1
    assert [block.start for block in blocks] == sorted(block.start for block in blocks)
    ranking = spark.read.parquet(f"{folder}/ranking").orderBy("rank").head(50)
    assert [row["count"] for row in ranking] == sorted(
        np.bincount(token_stream), reverse=True
    )[:50]
    assert sum(block.size for block in blocks) < 1.6 * len(token_stream)
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, rows),
            folder,
            resolve_tokenizer_path(TOKENIZER_FILENAME),
            end_id=2,
        )


def test_empty_input_writes_no_token_files(spark, target):
    write_token_files(
        make_documents_df(spark, []),
        target,
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        end_id=2,
    )
    assert read_token_files(spark, target).isEmpty() and sorted(os.listdir(target)) == [
        "index",
        "ranking",
    ]


@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4),
        st.sampled_from([-1.0, -2.0, -3.0]),
        max_size=20,
    ),
    st.lists(st.text("abcé", max_size=10), max_size=30),
    st.integers(0, 4),
)
@settings(deadline=None, database=None)
def test_trie_segmentation_matches_per_word_viterbi(
    vocabulary, texts, branch_threshold
):
    model = UnigramModel(vocabulary)
    with patch("gradmart.llm.unigram.FEW_BRANCHES", branch_threshold):
        counts, costs = model.segment(pa.array(texts, pa.string()))
    expected = [
        viterbi(text.encode(), to_token_costs(vocabulary), model.fallback_cost)
        for text in texts
    ]
    assert list(zip(costs, counts)) == expected


def test_token_counts_match_reference_unigram_model(pieces):
    reference_model = Unigram(list(pieces.items()), 0)
    prefixed_words = [WORD_START + word for word in random_words(Random(2), 2_000)]
    counts, _ = UnigramModel(pieces).segment(pa.array(prefixed_words))
    assert counts.tolist() == [
        len(reference_model.tokenize(word)) for word in prefixed_words
    ]
    assert np.exp(list(pieces.values())).sum() == pytest.approx(1)


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_document_token_count_is_sum_of_per_word_counts(spark, pieces, rows):
    costs = to_token_costs(pieces)
    fallback_cost = UnigramModel(pieces).fallback_cost
    expected = []
    for doc_id, text in rows:
        word_results = [
            viterbi(WORD_START.encode() + word, costs, fallback_cost)
            for word in split(text)
        ]
        cost, count = map(sum, zip((0, 0), *word_results))
        expected.append((doc_id, len(word_results), count, -cost / COST_SCALE))
    assert_rows_equal(count_tokens(make_documents_df(spark, rows), pieces), expected)


def test_token_count_job_does_not_truncate_text_larger_than_a_batch(
    spark, pieces, tmp_path
):
    word, n_words = "internationalisation", 900_000
    make_documents_df(spark, [(1, f"{word} " * n_words), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    cost, count = viterbi(
        (WORD_START + word).encode(),
        to_token_costs(pieces),
        UnigramModel(pieces).fallback_cost,
    )
    expected = [
        (1, n_words, n_words * count, -n_words * cost / COST_SCALE),
        (2, 0, 0, 0.0),
    ]
    assert_rows_equal(unigram_token_counts(spark, str(tmp_path)), expected)
