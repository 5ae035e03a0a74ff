"""Test phrase counts and collocations against a pure-Python reference. Inline texts are synthetic."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from gradmart.llm import jobs, phrase_counts
from gradmart.llm.collocations import mine_collocations, rank_collocations
from gradmart.llm.phrase_counts import count_phrases
from gradmart.sources.inline import create_local_dataframe
from gradmart.sql_files import get_job_sql
from tests.comparing import assert_rows_equal, assert_results_equal, run_sql
from tests.llm.corpora import make_documents_df, edge_case_rows


def make_language_documents_df(spark, rows, num_partitions: int = 2):
    documents = create_local_dataframe(
        spark, rows, "lang string, text string"
    ).coalesce(num_partitions)
    return documents.select(
        "*",
        *(
            F.lit("other").alias(name)
            for name in ("lang_key", "phrase", "count", "shard")
        ),
    )


def all_phrases(rows) -> Counter:
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = [word.decode() for word in segment.split()]
            ngrams = (
                words[i : i + length]
                for length in range(1, 6)
                for i in range(len(words) - length + 1)
            )
            counts.update(("und" if lang is None else lang, *ngram) for ngram in ngrams)
    return counts


def reference_collocations(rows, min_count: int, top: int) -> list[tuple]:
    counts, ranked = all_phrases(rows), []
    for lang in {lang for lang, *_ in counts}:
        freqs = {
            " ".join(words): count
            for (phrase_lang, *words), count in counts.items()
            if phrase_lang == lang
        }
        n_words = sum(count for phrase, count in freqs.items() if " " not in phrase)
        candidates, scored = {
            phrase: freq
            for phrase, freq in freqs.items()
            if " " in phrase and freq >= min_count
        }, []
        for phrase, freq in candidates.items():
            if not any(
                freqs[other] >= freq
                and other != phrase
                and f" {phrase} " in f" {other} "
                for other in candidates
            ):
                splits = [
                    (freqs[phrase[:i]], freqs[phrase[i + 1 :]])
                    for i, char in enumerate(phrase)
                    if char == " "
                ]
                scores = [
                    1000 * freq * n_words // (left * right) for left, right in splits
                ]
                scored.append(
                    (
                        phrase,
                        freq,
                        *splits[scores.index(min(scores))],
                        n_words,
                        min(scores),
                    )
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        ranked += [(lang, rank, *row) for rank, row in enumerate(scored[:top], start=1)]
    return ranked


def random_rows(seed: int) -> list[tuple]:
    rng = Random(seed)
    terms = ["a", "A", "b", "c", "é", "É", "ｚ", "\U0001f393"]
    terms += ["new york city", "one two three four five six", "x x x"]
    separators = [" "] * 20 + ["\t", "  ", ".", ", ", "\n", "\r", "\x0b", "?!", "\xa0"]
    texts = (
        "".join(rng.choice(terms) + rng.choice(separators) for _ in range(size))
        for size in range(70)
    )
    return [
        (rng.choice(["en", "en", "und", "", None]), text) for text in (*texts, None)
    ]


@pytest.mark.parametrize("shards, filter_bits", [(1, 16), (4, 16), (3, 8)])
def test_counts_are_exact_across_shard_counts_and_filter_collisions(
    spark, shards, filter_bits
):
    rows = random_rows(shards)
    phrases, word_totals = count_phrases(
        make_language_documents_df(spark, rows),
        4,
        5,
        shards,
        filter_bits,
        bucket_words=2_000,
    )
    counts = [
        (lang, " ".join(words), len(words), count)
        for (lang, *words), count in all_phrases(rows).items()
    ]
    assert_rows_equal(phrases, [row for row in counts if row[-1] >= 4])
    expected_totals = Counter(
        lang for lang, _, length, count in counts if length == 1 for _ in range(count)
    )
    assert_rows_equal(word_totals, expected_totals.items())


def test_phrase_lengths_share_scans_and_scanning_stops_after_last_cycle(
    spark, monkeypatch
):
    original_scan = phrase_counts._PhraseCounter._scan
    active_lengths = []

    def spy_scan(phrase_counter, number, frequent, counters):
        if counters is not None:
            active_lengths.append(
                sorted(
                    row.length for row in counters.where("length(keys) > 0").collect()
                )
            )
        return original_scan(phrase_counter, number, frequent, counters)

    monkeypatch.setattr(phrase_counts._PhraseCounter, "_scan", spy_scan)
    phrases, _ = count_phrases(
        make_language_documents_df(spark, [("en", "a b c. " * 5)] * 3, 1),
        min_count=5,
        max_words=3,
    )
    assert active_lengths == [[1], [1, 2], [2, 3], [3]]
    assert {row["count"] for row in phrases.collect()} == {15} and phrases.count() == 6


def test_collocations_match_reference(spark, as_if_large):
    rows = random_rows(7)
    actual = mine_collocations(
        make_language_documents_df(spark, rows), top=40, min_count=3, shards=1
    )
    assert_rows_equal(actual, reference_collocations(rows, min_count=3, top=40))


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    freq, n_words = 10**16 + 1, 3 * 10**17
    counts = {
        "x": 3 * freq,
        "y": 5 * freq + 1,
        "z": 6 * freq,
        "x y": freq,
        "y z": 2 * freq,
        "x y z": freq,
    }
    rows = [
        ("en", phrase, len(phrase.split()), count) for phrase, count in counts.items()
    ]
    phrases = create_local_dataframe(
        spark, rows, "lang string, phrase string, length long, count long"
    )
    ranked = rank_collocations(
        phrases,
        create_local_dataframe(spark, [("en", n_words)], "lang string, n_words long"),
        top=5,
    )
    expected = [
        (1, "x y z", freq, 3 * freq, 2 * freq),
        (2, "y z", 2 * freq, 5 * freq + 1, 6 * freq),
    ]
    assert_rows_equal(
        ranked,
        [
            ("en", *row, n_words, 1000 * row[2] * n_words // (row[3] * row[4]))
            for row in expected
        ],
    )


def test_handles_edge_cases_multi_block_text_and_empty_input(spark):
    rows = [*edge_case_rows(), (11, ("so very " + "long" * 500 + " a text. ") * 2_200)]
    actual = mine_collocations(
        make_documents_df(spark, rows).drop("lang"), min_count=8, shards=1
    )
    assert_rows_equal(
        actual,
        reference_collocations(
            [(None, text) for _, text in rows], min_count=8, top=2_000
        ),
    )
    assert mine_collocations(make_documents_df(spark, [])).isEmpty()
    assert mine_collocations(
        make_documents_df(spark, [(1, None), (2, " . ")]), shards=1
    ).isEmpty()


def test_job_matches_reference_sql(spark, sample_folder):
    expected = run_sql(sample_folder, get_job_sql(jobs.strongest_collocations))
    assert expected.num_rows > 50
    assert_results_equal(jobs.strongest_collocations(spark, sample_folder), expected)
