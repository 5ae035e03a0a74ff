"""Tests that packing follows the sum-of-squares heuristic, is near-optimal, and preserves all tokens."""

import re
from collections import Counter
from math import ceil
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gradmart.llm.jobs import TOKENIZER_FILENAME
from gradmart.llm.packing import (
    assemble_sequences,
    tokenize_into_chunks,
    pack_chunks,
    pack_by_sum_of_squares,
)
from gradmart.llm.tokenizing import resolve_tokenizer_path
from tests.comparing import assert_rows_equal, assert_results_equal
from tests.llm.corpora import make_documents_df, edge_case_rows, random_prose
from tests.test_plans import get_query_plan


def sum_squared_gap_counts(gaps: list[int]) -> int:
    return sum(count**2 for gap, count in Counter(gaps).items() if gap)


@given(st.lists(st.integers(1, 12), max_size=60))
@settings(deadline=None, database=None)
def test_bin_assignment_minimizes_sum_of_squares(lengths):
    gaps = []
    for length, assigned_bin, offset in zip(
        lengths, *pack_by_sum_of_squares(np.array(lengths), 12)
    ):
        bin_costs = {
            bin_id: (
                sum_squared_gap_counts(
                    [*gaps[:bin_id], gap - length, *gaps[bin_id + 1 :]]
                ),
                gap,
            )
            for bin_id, gap in enumerate(gaps)
            if gap >= length
        }
        if bin_costs:
            assert bin_costs[assigned_bin] == min(bin_costs.values())
        else:
            gaps.append(12)
        assert offset == 12 - gaps[assigned_bin]
        gaps[assigned_bin] -= length


def test_packing_is_near_optimal_for_realistic_document_lengths():
    lengths = np.sort(
        np.random.default_rng(0).lognormal(6.3, 1.0, 8_000).astype(int) % 4_096 + 1
    )[::-1]
    bins, _ = pack_by_sum_of_squares(lengths, 4_096)
    assert bins.max() + 1 <= ceil(lengths.sum() / 4_096) + 2


@pytest.mark.parametrize("length", [0, 13])
def test_rejects_out_of_range_chunk_length(length):
    with pytest.raises(ValueError, match="from 1 to 12"):
        pack_by_sum_of_squares(np.array([length]), 12)


def test_sequences_preserve_all_tokens_of_edge_case_documents(spark):
    rng = Random(1)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILENAME))
    rows = edge_case_rows() + [(20, "a " * 255), (21, "a " * 256)]
    rows += [(doc_id, random_prose(rng, doc_id % 90)) for doc_id in range(30, 400)]
    chunks_df = tokenize_into_chunks(
        make_documents_df(spark, rows),
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        end_id=1,
        capacity=256,
    )
    conflicting_columns = dict.fromkeys(
        ["number", "row", "group", "offset"], F.lit("other")
    )
    packed_df = pack_chunks(
        chunks_df.withColumns(conflicting_columns), 256, group_pieces=300
    ).cache()

    expected = []
    for doc_id, text in rows:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), 256)):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(ids[start : start + 256]),
                    ids[start : start + 256].tobytes(),
                )
            )
    assert_rows_equal(packed_df.select(chunks_df.columns), expected)

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) == 4 * 256
    assert sum(map(len, sequences.values())) == 4 * sum(
        length for *_, length, _ in expected
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_df.collect()
    )
    packed_df.unpersist()


def test_empty_input_returns_no_sequences(spark):
    chunks_df = tokenize_into_chunks(
        make_documents_df(spark, []),
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        end_id=1,
        capacity=8,
    )
    assert assemble_sequences(pack_chunks(chunks_df, 8)).isEmpty()


def test_packing_and_assembly_shuffle_token_ids_once(spark):
    chunks_df = spark.range(300).selectExpr(
        "id AS doc_id", "id % 7 + 1 AS length", "binary(string(id)) AS ids"
    )
    packed_df = pack_chunks(chunks_df, 10, group_pieces=100, group_as="group")
    sequences_df = assemble_sequences(packed_df, within=["group"])
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", get_query_plan(sequences_df))
    assert (
        sum(
            bool(re.search(r"\b(row|ids|buf|_extract_ids)#", columns))
            for columns in exchange_inputs
        )
        == 1
    )
    assert_results_equal(sequences_df, assemble_sequences(packed_df.drop("group")))
