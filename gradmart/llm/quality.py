"""A quality classifier: kernel ridge regression on text statistics, calibrated to a probability.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which makes the model linear. Each
partition computes partial sums of the normal equations, and only the fixed-size total is solved on the driver.
Isotonic regression calibrates the scores to probabilities. Both steps use every labelled document.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.llm.arrays import lists_to_matrix, matrix_to_lists
from gradmart.llm.documents import clean_labels, select_texts
from gradmart.llm.staging import keep, workspace
from gradmart.llm.text_statistics import STATISTICS, text_statistics
from gradmart.llm.words import split_batches_by_size
from gradmart.sources.shipping import ship_library

# Ridge scores are clipped to [-1, 2] and rounded to this step before calibration.
CALIBRATION_STEP = 0.001
# Lower bound on the standard deviation, so that scaling does not amplify near-constant statistics.
MIN_SPREAD = 0.05

_FEATURE_BATCH_SIZE = 2_048


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to features whose inner products approximate a Gaussian kernel, plus an intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, feature_count: int, seed: int
    ) -> "FourierFeatures":
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(length_scales), feature_count))
            / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, feature_count))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        cosine_features = np.cos(statistics @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([cosine_features, np.ones(len(statistics))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge `weights` on `features`, with a monotonic calibration curve from `raw_scores` to `probabilities`."""

    features: FourierFeatures
    weights: np.ndarray
    raw_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics_df: DataFrame) -> DataFrame:
        """Return `doc_id` and `score`, the probability of label 1, for each row of `compute_document_statistics`."""

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, feature_matrix in _with_features(batches, self.features):
                score = np.interp(
                    feature_matrix @ self.weights, self.raw_scores, self.probabilities
                )
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": score})

        ship_library(statistics_df.sparkSession)
        return statistics_df.mapInArrow(score_batches, "doc_id long, score double")


def score_quality(
    documents: DataFrame, labels: DataFrame, label: str = "quality", **options
) -> DataFrame:
    """Train on the documents labelled 0 or 1 in `labels`, and return `doc_id` and `score` for every row.

    The score depends only on the text, which is read once, in full. Null text is scored as empty text. Rows with a
    null or duplicate `doc_id` are scored too. Null and conflicting labels are ignored; if no labels remain every
    score is 0.5, and if only one class remains every score equals that class. Other columns are ignored, and empty
    input produces empty output.
    """
    statistics_df = keep(compute_document_statistics(documents), "text-statistics")
    return fit_quality(statistics_df, labels, label, **options).score(statistics_df)


def compute_document_statistics(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and the text `statistics` for each document."""

    def compute_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            statistics = matrix_to_lists(text_statistics(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "statistics": statistics})

    ship_library(documents.sparkSession)
    return select_texts(documents).mapInArrow(
        compute_statistics, "doc_id long, statistics array<double>"
    )


def fit_quality(
    statistics_df: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    feature_count: int = 384,
    bandwidth: float = 4.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to the output of `compute_document_statistics`. The kernel `bandwidth` is in standard deviations."""
    ship_library(statistics_df.sparkSession)
    with workspace(statistics_df.sparkSession, "quality") as stage:
        examples = stage(
            statistics_df.join(clean_labels(labels, label), "doc_id").select(
                "statistics", "label"
            )
        )
        stddevs = examples.agg(
            *(F.stddev_pop(F.col("statistics")[i]) for i in range(len(STATISTICS)))
        ).first()
        length_scales = bandwidth * np.array(
            [max(stddev or 0.0, MIN_SPREAD) for stddev in stddevs]
        )
        features = FourierFeatures.draw(length_scales, feature_count, seed)

        gram, moments = compute_normal_equations(examples, features)
        inverse = np.linalg.inv(gram + ridge * np.eye(len(gram)))
        weights = inverse @ moments
        return QualityModel(
            features,
            weights,
            *fit_isotonic_curve(
                *_leave_one_out_histogram(examples, features, weights, inverse)
            ),
        )


def compute_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z'Z and Z'y over all examples by summing within each partition, then merging by equation."""
    size = len(features.phases) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size + 1))
        for batch, feature_matrix in _with_features(batches, features):
            sums += feature_matrix.T @ np.column_stack(
                [feature_matrix, batch["label"].to_numpy()]
            )
        if sums.any():
            yield pa.record_batch(
                {"equation": np.arange(size), "terms": matrix_to_lists(sums)}
            )

    def merge_sums(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            lists_to_matrix(batch["terms"]).sum(axis=0, keepdims=True)
            for batch in batches
        )
        yield pa.record_batch(
            {"equation": [key[0].as_py()], "terms": matrix_to_lists(total)}
        )

    schema = "equation long, terms array<double>"
    sums = np.zeros((size, size + 1))
    for row in (
        examples.mapInArrow(sum_partition, schema)
        .groupBy("equation")
        .applyInArrow(merge_sums, schema)
        .collect()
    ):
        sums[row.equation] = row.terms
    return sums[:, :-1], sums[:, -1]


def fit_isotonic_curve(
    scores: np.ndarray, counts: np.ndarray, positives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic curve to bins sorted by ascending score, using the pool adjacent violators algorithm.

    The curve passes through each pool's positive rate at both its minimum and its maximum score.
    """
    pools = []
    for score, count, positive_count in zip(scores, counts, positives):
        min_score = score
        while pools and pools[-1][3] * count >= positive_count * pools[-1][2]:
            min_score, _, pooled_count, pooled_positive_count = pools.pop()
            count = count + pooled_count
            positive_count = positive_count + pooled_positive_count
        pools.append((min_score, score, count, positive_count))
    pools = np.array(pools or [(0.0, 0.0, 1.0, 0.5)])
    return pools[:, :2].ravel(), np.repeat(pools[:, 3] / pools[:, 2], 2)


def _leave_one_out_histogram(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a histogram of leave-one-out scores, which have a closed form for ridge regression.

    Calibrating on these instead of in-sample scores avoids overfitting without needing a holdout set.
    """

    def bin_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, feature_matrix in _with_features(batches, features):
            leverage = np.einsum("ij,ij->i", feature_matrix @ inverse, feature_matrix)
            scores = (
                feature_matrix @ weights - leverage * batch["label"].to_numpy()
            ) / (1 - leverage)
            bins = np.rint(np.clip(scores, -1, 2) / CALIBRATION_STEP).astype(np.int64)
            yield pa.record_batch({"step": bins, "label": batch["label"]})

    histogram = (
        examples.mapInArrow(bin_scores, "step long, label int")
        .groupBy("step")
        .agg(F.count("*"), F.sum("label"))
    )
    bins, counts, positives = (
        np.array(sorted(map(tuple, histogram.collect())), float).reshape(-1, 3).T
    )
    return bins * CALIBRATION_STEP, counts, positives


def _with_features(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for offset in range(0, batch.num_rows, _FEATURE_BATCH_SIZE):
            chunk = batch.slice(offset, _FEATURE_BATCH_SIZE)
            yield chunk, features(lists_to_matrix(chunk["statistics"]))
