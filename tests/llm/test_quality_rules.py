"""Tests for the quality rules against Python and SQL references and held-out labels. All texts are synthetic."""

import re
from collections import Counter
from itertools import pairwise
from math import log
from random import Random
from statistics import fmean
from string import punctuation

import pytest
from pyspark.sql import functions as F

from gradmart.llm import jobs
from gradmart.llm.ngram_ratio import SMOOTHING_COUNT
from gradmart.llm.quality_rules import apply_quality_rules, select_trusted_documents
from gradmart.sql_files import get_job_sql
from tests.comparing import (
    assert_rows_equal,
    assert_results_equal,
    sorted_rows,
    run_sql,
)
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    random_prose,
    split,
    random_words,
)


def reference_quality_rules(text: str | None) -> tuple:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    windows = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    window_counts = Counter(windows)
    n_repeated = len(
        {
            start + offset
            for start, window in enumerate(windows)
            if window_counts[window] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        len(b"".join(words).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def ngrams(text: str) -> list:
    escaped_punct = re.escape(punctuation)
    tokens = re.findall(rf"[{escaped_punct}]+|[^{escaped_punct}\x20\x09-\x0D]+", text)
    return [*tokens, *pairwise(tokens)]


def test_counts_match_reference_and_only_base_rules_apply_without_trusted_documents(
    spark,
):
    rng = Random(1)
    fragments = [
        "a",
        "b",
        "é",
        "#",
        "<b>",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
    ]
    rows = [
        *edge_case_rows(),
        *(
            (doc_id, "".join(rng.choices(fragments, k=doc_id)))
            for doc_id in range(20, 320)
        ),
    ]
    five_gram = "a b c d e "
    filler = " ".join(map(str, range(40)))
    rows += [
        (400, five_gram * 2 + filler),
        (401, five_gram * 2 + filler[2:]),
        (402, " ".join(random_words(rng, 700_000))),
    ]
    verdicts_df = apply_quality_rules(
        make_documents_df(spark, rows), make_documents_df(spark, [])
    )
    expected = {text: reference_quality_rules(text) for _, text in rows}
    assert_rows_equal(
        verdicts_df,
        [
            (doc_id, *expected[text], not expected[text][-1], 0.0)
            for doc_id, text in rows
        ],
    )
    assert [expected[text][-1] for _, text in rows[-3:-1]] == [False, True]


def test_log_ratio_matches_multinomial_reference_regardless_of_partitioning(spark):
    rng = Random(2)
    texts = [random_prose(rng, 30) for _ in range(8)] + [
        "BUY!!! NOW### ka|lo " * 3 + random_prose(rng, 60),
        "",
        "ka",
    ]
    trusted_counts, corpus_counts = (
        Counter(gram for text in subset for gram in ngrams(text))
        for subset in (texts[:5], texts)
    )
    scale = trusted_counts.total() / corpus_counts.total()
    ngram_ratios = {
        gram: log(
            (trusted_counts[gram] + SMOOTHING_COUNT)
            / (corpus_counts[gram] * scale + SMOOTHING_COUNT)
        )
        for gram in corpus_counts
    }
    expected = [
        fmean([ngram_ratios[gram] for gram in ngrams(text)] or [0]) for text in texts
    ]

    def collect_verdicts(partitions: int, threshold: float) -> list[tuple]:
        documents_df = make_documents_df(spark, enumerate(texts), partitions)
        trusted_df = make_documents_df(spark, enumerate(texts[:5]))
        verdicts_df = apply_quality_rules(
            documents_df, trusted_df, threshold, bucket_bits=22
        )
        return sorted_rows(verdicts_df.select("doc_id", "kept", "log_ratio"))

    ratios = [row[2] for row in collect_verdicts(1, 0)]
    assert ratios == pytest.approx(expected)
    assert collect_verdicts(5, ratios[6]) == [
        (doc_id, doc_id < 9 and ratio >= ratios[6], ratio)
        for doc_id, ratio in enumerate(ratios)
    ]


def test_empty_input_returns_no_rows_and_trusted_ids_are_capped(spark):
    documents_df = make_documents_df(spark, edge_case_rows())
    assert apply_quality_rules(make_documents_df(spark, []), documents_df).isEmpty()
    trusted_ids_df = make_documents_df(
        spark, [(doc_id, None) for doc_id in (4, 5, 5, 6, 99, None)]
    )
    assert sorted(
        row.doc_id
        for row in select_trusted_documents(documents_df, trusted_ids_df).collect()
    ) == [4, 5, 6]
    assert (
        select_trusted_documents(
            documents_df, trusted_ids_df.where("doc_id < 9"), max_trusted=2
        ).count()
        == 2
    )


def test_keeps_high_quality_and_drops_low_quality_held_out_documents(spark, data_root):
    documents_df, labels_df = (
        jobs.read_table(spark, data_root / "sf0.1", name)
        for name in ("documents", "labels")
    )
    trusted_df = select_trusted_documents(
        documents_df, labels_df.where("quality = 1 and doc_id % 2 = 0")
    )
    verdicts_df = apply_quality_rules(documents_df, trusted_df).join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    )
    keep_rates_df = (
        verdicts_df.where(~F.col("base_failed"))
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
    )
    keep_rates = dict(keep_rates_df.collect())
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.05


def test_job_counts_match_reference_sql(spark, sample_folder):
    expected = run_sql(
        sample_folder, get_job_sql(jobs.quality_verdicts, "plain_quality_rules")
    )
    assert_results_equal(
        jobs.quality_verdicts(spark, sample_folder).drop("kept", "log_ratio"), expected
    )
