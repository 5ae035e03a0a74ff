"""Test that the classifiers generalise to unlabelled documents and return valid scores for edge cases."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gradmart.llm import toxicity
from gradmart.llm.positive_unlabelled import (
    SparseMatrix,
    fit_non_negative,
    estimate_risks,
    sigmoid,
)
from gradmart.llm.quality import (
    FourierFeatures,
    compute_document_statistics,
    fit_quality,
    fit_isotonic_curve,
    compute_normal_equations,
    score_quality,
)
from gradmart.llm.text_statistics import STATISTICS, text_statistics
from gradmart.llm.toxicity import TrainingSettings, score_toxicity
from gradmart.sources.inline import create_local_dataframe
from gradmart.sources.shipping import ship_library
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    random_prose,
    random_words,
)

# Synthetic stems used as placeholders for abusive words.
ABUSIVE_WORDS = ("grxx", "snrrk", "blwy")


def random_low_quality_text(rng: Random) -> str:
    """Generate low-quality text that is upper case with exclamation marks, pipe-delimited or repetitive."""
    words = random_words(rng, rng.randint(30, 200))
    return rng.choice(
        ["!! ".join(words).upper(), " | ".join(words), " ".join(words[:2] * len(words))]
    )


def random_abusive_text(rng: Random) -> str:
    insults = [
        rng.choice(ABUSIVE_WORDS).title() + suffix + ","
        for suffix in random_words(rng, rng.randint(2, 5))
    ]
    return " ".join([random_prose(rng, rng.randint(20, 200)), *insults])


def make_labels_df(spark, labels):
    return create_local_dataframe(spark, labels, "doc_id long, quality int").withColumn(
        "statistics", F.lit("other")
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    scales = np.array([1.0, 2.0, 0.5])
    features = FourierFeatures.draw(scales, 20_000, seed=1)(points)[:, :-1]
    kernel = np.exp(-0.5 * (((points[:, None] - points) / scales) ** 2).sum(axis=2))
    assert np.abs(features @ features.T - kernel).max() < 0.03


def test_distributed_normal_equations_match_local_computation(spark):
    points = np.random.default_rng(1).normal(size=(50, 2))
    labels = np.arange(50) % 2
    features = FourierFeatures.draw(np.ones(2), 6, seed=0)
    examples_df = create_local_dataframe(
        spark,
        zip(points.tolist(), labels.tolist()),
        "statistics array<double>, label int",
    )
    gram, moments = compute_normal_equations(examples_df.repartition(4), features)
    assert np.allclose(gram, features(points).T @ features(points)) and np.allclose(
        moments, labels @ features(points)
    )


def test_isotonic_curve_matches_max_min_formula():
    rng = np.random.default_rng(2)
    scores = np.arange(25.0)
    counts = rng.integers(1, 6, 25)
    positives = rng.binomial(counts, scores / 25)

    def pooled_mean(first: int, last: int) -> float:
        return positives[first : last + 1].sum() / counts[first : last + 1].sum()

    expected = [
        max(
            min(pooled_mean(first, last) for last in range(i, 25))
            for first in range(i + 1)
        )
        for i in range(25)
    ]
    assert np.allclose(
        np.interp(scores, *fit_isotonic_curve(scores, counts, positives)), expected
    )


def test_text_statistics_match_expected_values_regardless_of_adjacent_rows():
    actual = dict(
        zip(
            STATISTICS,
            text_statistics(pa.array(["no", "no no no no YES!", None, "YES!"]))[1],
        )
    )
    expected_ratios = {
        "upper_case": 3 / 16,
        "exclamations": 1 / 16,
        "repeated_words": 3 / 5,
        "commonest_word": 4 / 5,
    }
    expected_ratios |= {
        "stutter": 3 / 5,
        "repeated_trigrams": 1 / 5,
        "short_words": 4 / 5,
        "digits": 0,
    }
    assert {name: actual[name] ** 2 for name in expected_ratios} == pytest.approx(
        expected_ratios
    )


def test_quality_matches_ridge_regression_with_leave_one_out_calibration(spark):
    rng = Random(8)
    texts = [
        (
            random_prose(rng, rng.randint(30, 200))
            if doc_id % 3
            else random_low_quality_text(rng)
        )
        for doc_id in range(90)
    ]
    labels = np.array(
        [(doc_id % 3 > 0) != (doc_id % 11 == 0) for doc_id in range(60)], int
    )
    statistics_df = compute_document_statistics(
        make_documents_df(spark, enumerate(texts))
    )
    model = fit_quality(
        statistics_df,
        make_labels_df(spark, enumerate(labels.tolist())),
        feature_count=24,
        ridge=0.1,
    )
    features = model.features(text_statistics(pa.array(texts)))

    def fit_ridge(train_ids: np.ndarray) -> np.ndarray:
        return np.linalg.solve(
            features[train_ids].T @ features[train_ids] + 0.1 * np.eye(25),
            labels[train_ids] @ features[train_ids],
        )

    loo_scores = np.round(
        [
            features[doc_id] @ fit_ridge(np.delete(np.arange(60), doc_id))
            for doc_id in range(60)
        ],
        3,
    )
    unique_scores, bin_indices = np.unique(loo_scores, return_inverse=True)
    curve = fit_isotonic_curve(
        unique_scores, np.bincount(bin_indices), np.bincount(bin_indices, labels)
    )
    scores = [score for _, score in sorted(model.score(statistics_df).collect())]
    assert scores == pytest.approx(
        np.interp(features @ fit_ridge(np.arange(60)), *curve), abs=1e-6
    )


def test_quality_generalises_to_unlabelled_documents_and_handles_edge_cases(spark):
    rng = Random(3)
    rows = [
        (
            doc_id,
            (
                random_prose(rng, rng.randint(30, 200))
                if doc_id % 4
                else random_low_quality_text(rng)
            ),
        )
        for doc_id in range(100, 500)
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(100, 300)] + [
        (None, 0),
        (1, None),
        (2, 0),
        (2, 1),
        (3, 7),
    ]
    scored_rows = score_quality(
        make_documents_df(spark, rows + edge_case_rows()), make_labels_df(spark, labels)
    ).collect()
    assert len(scored_rows) == len(rows + edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    score_by_id = dict(scored_rows)
    assert (
        sum(
            (score_by_id[doc_id] >= 0.3) == (doc_id % 4 > 0)
            for doc_id in range(300, 500)
        )
        >= 198
    )
    assert score_by_id[1] == score_by_id[2]


@pytest.mark.parametrize(
    "rows, labels, score",
    [
        ([(1, "a"), (2, None)], [], 0.5),
        ([(1, "a"), (2, None)], [(1, 0)], 0.0),
        ([], [], None),
    ],
)
def test_quality_handles_missing_classes_and_empty_input(spark, rows, labels, score):
    assert_rows_equal(
        score_quality(make_documents_df(spark, rows), make_labels_df(spark, labels)),
        [(doc_id, score) for doc_id, _ in rows],
    )


def test_prior_corrected_risk_matches_risk_on_unlabelled_negatives():
    positives = np.array([0.9, 0.7])
    negatives = np.array([0.1, 0.2, 0.3, 0.0, 0.4, 0.2])
    assert estimate_risks(
        positives, np.append(positives, negatives), prior=0.25
    ) == pytest.approx((0.25 * 0.2, 0.75 * 0.2))


def test_negative_class_risk_stays_near_zero_when_model_can_overfit_positives():
    is_positive = np.arange(400) < 100
    positives = np.column_stack([np.ones(30), np.eye(30)])
    unlabelled = np.column_stack([is_positive, np.zeros((400, 30))])
    weights = fit_non_negative(positives, unlabelled, 0.25, np.full(31, 1e-5))
    positive_scores, unlabelled_scores = (
        sigmoid(features @ weights[:-1] + weights[-1])
        for features in (positives, unlabelled)
    )
    assert estimate_risks(positive_scores, unlabelled_scores, 0.25)[1] == pytest.approx(
        0, abs=0.02
    )
    assert ((unlabelled_scores >= 0.7) == is_positive).all()


def test_toxicity_is_detected_in_unlabelled_documents_and_at_end_of_long_document(
    spark,
):
    rng = Random(4)
    rows = [
        (
            doc_id,
            (
                random_prose(rng, rng.randint(20, 200))
                if doc_id % 5
                else random_abusive_text(rng)
            ),
        )
        for doc_id in range(100, 900)
    ]
    positives_df = create_local_dataframe(
        spark,
        [(doc_id,) for doc_id in [*range(100, 500, 5), 100, None, 9_999]],
        "doc_id long",
    )
    scores_df, model = score_toxicity(
        make_documents_df(spark, rows + edge_case_rows()),
        positives_df,
        prior=0.2,
        max_positives=70,
    )
    scored_rows = scores_df.collect()
    assert len(scored_rows) == len(rows + edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    score_by_id = dict(scored_rows)
    assert (
        sum(
            (score_by_id[doc_id] >= 0.7) == (doc_id % 5 == 0)
            for doc_id in range(500, 900)
        )
        >= 396
    )
    assert score_by_id[1] == score_by_id[2] < 0.7

    (long_doc_row,) = model.score(
        make_documents_df(
            spark, [(1, " ".join([random_prose(rng, 5_000), *ABUSIVE_WORDS * 3]))]
        )
    ).collect()
    assert long_doc_row.score >= 0.7


@pytest.mark.parametrize(
    "rows, keys, prior",
    [
        ([(1, "a"), (2, None)], [], 0.25),
        ([(1, "a")], [1], 1),
        ([(1, "a")], [], 0),
        ([], [1], 0.5),
    ],
)
def test_toxicity_falls_back_to_prior_for_degenerate_input(spark, rows, keys, prior):
    scores_df, _ = score_toxicity(
        make_documents_df(spark, rows),
        create_local_dataframe(spark, zip(keys), "doc_id long"),
        prior,
    )
    assert_rows_equal(scores_df, [(doc_id, float(prior)) for doc_id, _ in rows])


def test_sparse_fit_matches_dense_fit():
    dense = [
        np.random.default_rng(5).poisson(rate, (60, 4))
        for rate in ([2, 0.2, 1, 0], [0.5, 0.2, 0.3, 0])
    ]
    sparse = [
        SparseMatrix(*matrix.nonzero(), matrix[matrix > 0], matrix.shape)
        for matrix in dense
    ]
    assert fit_non_negative(*sparse, 0.25, 1e-3) == pytest.approx(
        fit_non_negative(*dense, 0.25, 1e-3), abs=1e-6
    )


def test_word_and_stem_document_frequencies_match_local_counts(spark):
    ship_library(spark)
    texts = [" ".join(random_words(Random(seed), 30)) for seed in range(50)]
    expected = Counter()
    for words in (text.encode().split() for text in texts):
        expected.update(
            {
                *words,
                *(
                    (word[:length],)
                    for word in words
                    for length in range(3, min(len(word), 8) + 1)
                ),
            }
        )
    actual = toxicity._compute_document_frequencies(
        make_documents_df(spark, enumerate(texts)).select("text")
    ).collect()
    assert sorted(row.holders for row in actual) == sorted(expected.values())


def test_toxicity_learns_rare_predictive_word_among_40k_more_frequent_words(spark):
    rng = Random(6)
    # 60 topics of 700 synthetic words each. Each topic occurs in 10 labelled positives, but the rare insult in only 9.
    topics = [
        " ".join(f"{word:03}{topic:02}" for word in range(700)) for topic in range(60)
    ]
    rare_doc_ids = {*range(9), *range(600, 603)}
    insults = [
        "qqzzv " * 3 if doc_id in rare_doc_ids else f"{rng.choice(ABUSIVE_WORDS)} " * 3
        for doc_id in range(800)
    ]
    rows = [
        (doc_id, f"{topics[doc_id % 60]} {insults[doc_id] if doc_id < 800 else ''}")
        for doc_id in range(9_000)
    ]
    scores_df, _ = score_toxicity(
        make_documents_df(spark, rows),
        spark.range(600).toDF("doc_id"),
        prior=800 / 9_000,
    )
    assert {row.doc_id for row in scores_df.where("score >= 0.7").collect()} == set(
        range(800)
    )


def test_bagged_predictions_match_single_model(spark):
    rng = Random(7)
    rows = [
        (
            doc_id,
            (
                random_prose(rng, rng.randint(20, 200))
                if doc_id % 5
                else random_abusive_text(rng)
            ),
        )
        for doc_id in range(2_000)
    ]
    documents_df = make_documents_df(spark, rows)
    positives_df = spark.range(0, 500, 5).toDF("doc_id")
    baseline_scores, bagged_scores = (
        dict(
            score_toxicity(
                documents_df,
                positives_df,
                0.2,
                training=TrainingSettings(bag_documents=bag_size),
            )[0].collect()
        )
        for bag_size in (2_000, 400)
    )
    assert (
        sum(
            (baseline_scores[doc_id] >= 0.7)
            == (bagged_scores[doc_id] >= 0.7)
            == (doc_id % 5 == 0)
            for doc_id in baseline_scores
        )
        >= 1_990
    )


def test_toxicity_returns_valid_scores_when_labelled_positives_have_no_words(spark):
    scores_df, _ = score_toxicity(
        make_documents_df(spark, [(1, None), (2, "")]),
        create_local_dataframe(spark, [(1,)], "doc_id long"),
        0.1,
    )
    assert [0 <= row.score < 0.7 for row in scores_df.collect()] == [True, True]
