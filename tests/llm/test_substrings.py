"""Tests that substring deduplication removes the same words as a brute-force search of earlier documents."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gradmart.llm import repeats, substrings
from gradmart.llm.repeats import Occurrences, find_repeats
from gradmart.llm.substrings import remove_repeated_passages
from gradmart.sources.inline import create_local_dataframe
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    apply_random_edits,
    make_documents_df,
    edge_case_rows,
    random_prose,
    split,
)


def reference_substring_dedup(rows, window: int) -> list[tuple]:
    def get_windows(text) -> list[tuple]:
        words = split(text)
        return list(zip(*(words[offset:] for offset in range(window))))

    min_doc_ids = {}
    for doc_id, text in rows:
        for passage in get_windows(text) if doc_id is not None else ():
            min_doc_ids[passage] = min(min_doc_ids.get(passage, doc_id), doc_id)
    expected = []
    for doc_id, text in rows:
        starts = [
            i
            for i, passage in enumerate(get_windows(text))
            if doc_id is not None and min_doc_ids[passage] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        deduped_text = b" ".join(
            word for i, word in enumerate(split(text)) if i not in removed_positions
        )
        expected.append(
            (doc_id, len(split(text)), len(removed_positions), deduped_text)
        )
    return sorted(expected, key=repr)


def collect_sorted_results(deduped_df) -> list[tuple]:
    rows = [
        (row.doc_id, row.n_words, row.n_removed, b" ".join(split(row.text)))
        for row in deduped_df.collect()
    ]
    return sorted(rows, key=repr)


def test_deduplicates_edited_copies_and_shared_passages_with_two_partitioning_rounds(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(repeats, "FAN_OUT", 4)
    monkeypatch.setattr(repeats, "TEXT_BYTES_PER_RANGE", 20_000)
    monkeypatch.setattr(substrings, "SECTION_NODES", 16)
    rng = Random(1)
    passages = [random_prose(rng, length) for length in (12, 13, 14, 60)]
    texts = [random_prose(rng, 300)]
    for _ in range(60):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randint(0, 8)))
        texts.append(
            " ".join(
                [random_prose(rng, 20), *rng.sample(passages, 2), random_prose(rng, 5)]
            )
        )
    rows = list(zip(rng.sample(range(-999, 999), len(texts)), texts))
    assert collect_sorted_results(
        remove_repeated_passages(make_documents_df(spark, rows))
    ) == reference_substring_dedup(rows, 13)


def test_matches_reference_on_graph_with_branches_and_cycles(spark):
    rng = Random(2)
    rows = [
        (doc_id, " ".join(rng.choices("aab", k=rng.randint(0, 40))))
        for doc_id in range(60)
    ]
    rows += [
        rows[30],
        (69, "b " * 30),
        (70, "b " * 50),
        (71, "a b " * 20),
        (72, "b a " * 35),
    ]
    assert collect_sorted_results(
        remove_repeated_passages(make_documents_df(spark, rows), window=9)
    ) == reference_substring_dedup(rows, 9)


def test_cycle_is_verified_once_per_window_not_per_traversal(spark, monkeypatch):
    original_claims = substrings._claims
    walk_counts = []

    def spy_on_claims(walks_df, *args):
        walk_counts.append(walks_df.count())
        return original_claims(walks_df, *args)

    monkeypatch.setattr(substrings, "_claims", spy_on_claims)
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, [(1, "la " * 13), (2, "x " + "la " * 1_311 + "y")])
    )
    assert_rows_equal(deduped_df.where("doc_id = 2").select("text"), [("x y",)])
    assert walk_counts == [101]


def test_preserves_passthrough_columns_for_edge_case_rows(spark):
    deduped_df = remove_repeated_passages(make_documents_df(spark, edge_case_rows()))
    assert collect_sorted_results(deduped_df) == reference_substring_dedup(
        edge_case_rows(), 13
    )
    passthrough_columns = [name for name in CONFLICTING_COLUMNS if name != "n_words"]
    assert deduped_df.columns == [
        "doc_id",
        "text",
        "lang",
        *passthrough_columns,
        "n_words",
        "n_removed",
        "removed_spans",
    ]
    unchanged_df = deduped_df.where("doc_id between 1 and 3").select(
        "text", "lang", "`a.b`"
    )
    assert_rows_equal(
        unchanged_df, [(text, None, "other") for _, text in edge_case_rows()[1:4]]
    )


def test_texts_sharing_a_doc_id_are_deduplicated_independently(spark):
    rows = [(1, "a b c d"), (2, "a b c d x"), (2, "p q r s t")]
    deduped_df = remove_repeated_passages(make_documents_df(spark, rows), window=3)
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [(1, "a b c d"), (2, "x"), (2, "p q r s t")],
    )


def test_removes_trailing_duplicate_from_text_larger_than_a_batch(spark):
    passage = random_prose(Random(9), 20)
    rows = [
        (1, passage),
        (2, " ".join([*(f"{i:0100}" for i in range(50_000)), passage])),
    ]
    assert collect_sorted_results(
        remove_repeated_passages(make_documents_df(spark, rows))
    ) == reference_substring_dedup(rows, 13)


def test_reports_spans_preserves_whitespace_and_respects_min_words(spark):
    rows = [
        (1, "a b c d e"),
        (2, " x\na b c d\ty\n\nz a  b c"),
        (3, "a b c q"),
        (4, "w\nb c d e\n"),
    ]
    deduped_rows = (
        remove_repeated_passages(make_documents_df(spark, rows), window=3, min_words=4)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in deduped_rows] == [
        "a b c d e",
        " x\ny\n\nz a  b c",
        "a b c q",
        "w",
    ]
    assert [[tuple(span) for span in row.removed_spans] for row in deduped_rows] == [
        [],
        [(1, 5)],
        [],
        [(1, 5)],
    ]


def test_hash_collision_does_not_remove_text(spark, monkeypatch):
    collision_df = create_local_dataframe(
        spark,
        [(2, 1, 0, 0), (3, 1, 0, 0)],
        "doc_id long, source_id long, shift long, tail long",
    )
    monkeypatch.setattr(substrings, "_repeated_edges", lambda *_: collision_df)
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, [(1, "a b c"), (2, "a b x"), (3, "a b c")]), window=3
    )
    assert_rows_equal(
        deduped_df.select("doc_id", "text"), [(1, "a b c"), (2, "a b x"), (3, "")]
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(remove_repeated_passages(make_documents_df(spark, [])), [])


@pytest.mark.parametrize(
    "needed, steps", [(1, [128]), (129, [128, 256]), (10**6, [128, 16_384, 1_015_808])]
)
def test_larger_corpus_uses_more_partitioning_rounds(needed, steps):
    assert repeats._plan_range_counts(needed) == steps


def test_skewed_hash_is_combined_before_shuffle(spark):
    def assign_constant_hash(batch: pa.RecordBatch) -> Occurrences:
        zeros = np.zeros(batch.num_rows, np.int64)
        return Occurrences(zeros.view(np.uint64), batch["doc_id"].to_numpy(), zeros)

    documents_df = spark.range(0, 4_000, numPartitions=4).select(
        F.col("id").alias("doc_id"), F.lit("text").alias("text")
    )
    counts_df = find_repeats(
        documents_df,
        assign_constant_hash,
        lambda matches: pa.record_batch({"n": [len(matches.doc_id)]}),
        "n long",
    )
    assert sorted(row.n for row in counts_df.collect() if row.n) == [
        3,
        999,
        999,
        999,
        999,
    ]
