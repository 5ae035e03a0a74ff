"""A positive-unlabelled (PU) toxicity classifier, trained on confirmed toxic documents without negative labels.

The features are terms with a higher relative document frequency among the positives than in the corpus: whole
words, plus word prefixes to match inflected forms. Every term is counted over the full corpus and weighted, with no
minimum frequency. The full corpus is also the unlabelled set. It is hash-partitioned into bags, one task fits a PU
classifier to each bag, and their weights are averaged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    find_runs,
    to_binary,
)
from gradmart.llm.documents import replace_invalid_utf8, select_texts
from gradmart.llm.positive_unlabelled import SparseMatrix, fit_non_negative, sigmoid
from gradmart.llm.staging import Stage, keep, workspace
from gradmart.llm.words import Words, split_batches_by_size
from gradmart.sources.shipping import ship_library

STEM_BYTES = range(3, 9)

_BATCH_BYTES = 1 << 21
_TYPICAL_WORDS = 256
_PUNCTUATION_TO_SPACE = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))
_TERM_COUNT_DTYPE = np.dtype([("term", "<u4"), ("times", "u1")])


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters that limit overfitting and control task size.

    A term is high-confidence if an estimated fraction above `sure_share` of the documents containing it are toxic,
    with more evidence than any term would get by chance. All high-confidence terms are features. Other terms must
    rank by evidence within both the top `doubtful_terms` and the top `terms_per_positive` times the number of
    positives; more would overfit a small positive set. A single occurrence may be just a mention, but occurrences
    beyond `telling_uses` add no signal, so term frequency is capped there. `penalty` is the regularization strength,
    and each task fits a bag of about `bag_documents` documents.
    """

    sure_share: float = 0.75
    doubtful_terms: int = 384
    terms_per_positive: int = 4
    telling_uses: int = 3
    penalty: float = 3e-6
    bag_documents: int = 20_000

    def __post_init__(self):
        if (
            min(self.doubtful_terms, self.terms_per_positive, self.bag_documents) < 1
            or not 0 < self.telling_uses < 256
        ):
            raise ValueError(
                "need at least one term and one document a bag, and from 1 to 255 telling uses"
            )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over hashed `terms`. `weights` holds one weight per term, one for text brevity, and the bias."""

    terms: np.ndarray
    weights: np.ndarray
    telling_uses: int = TrainingSettings.telling_uses

    @classmethod
    def constant(cls, score: float) -> "ToxicityModel":
        with np.errstate(divide="ignore"):
            return cls(
                np.empty(0, np.int64), np.array([0, np.log(score) - np.log1p(-score)])
            )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id` and a `score` between 0 and 1 for each row of any corpus."""
        ship_library(documents.sparkSession)
        return self.score_uses(
            _compute_term_frequencies(
                replace_invalid_utf8(select_texts(documents)),
                self.terms,
                self.telling_uses,
            )
        )

    def score_uses(self, term_freqs_df: DataFrame) -> DataFrame:
        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                margins = (
                    _build_feature_matrix(batch, len(self.terms)) @ self.weights[:-1]
                    + self.weights[-1]
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "score": sigmoid(margins)}
                )

        return term_freqs_df.mapInArrow(score_partition, "doc_id long, score double")


def score_toxicity(
    documents: DataFrame,
    confirmed_df: DataFrame,
    prior: float,
    max_positives: int = 10_000,
    training: TrainingSettings = TrainingSettings(),
) -> tuple[DataFrame, ToxicityModel]:
    """Train with the `doc_id`s in `confirmed_df` as positives; return each row's `doc_id` and `score`, and the model.

    `prior` is the fraction of toxic documents in the corpus. At most `max_positives` confirmed documents are sampled
    by id hash, which also bounds the model's vocabulary. All documents are used as unlabelled examples. The score
    depends only on the text, which is read in full, ignoring case and ASCII punctuation.

    Null or empty text is scored as having no feature terms. Every row is scored, including those with a null or
    duplicate `doc_id`. Duplicate and unmatched confirmations are ignored. With no positives, or a prior of 0 or 1,
    every score equals the prior. Other columns are ignored, and empty input yields empty output.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior is a share, from 0 to 1")
    ship_library(documents.sparkSession)
    texts_df = replace_invalid_utf8(select_texts(documents))
    sampled_ids_df = (
        confirmed_df.select("doc_id")
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_positives)
    )
    with workspace(documents.sparkSession, "toxicity") as stage:
        positives_df = texts_df.join(F.broadcast(sampled_ids_df), "doc_id", "left_semi")
        positives_df = stage(
            positives_df.groupBy("doc_id").agg(F.max("text").alias("text"))
        )
        num_positives = positives_df.count()
        if not num_positives or prior in (0, 1):
            model = ToxicityModel.constant(prior)
            return model.score(documents), model
        terms, scales = _select_features(
            _compute_term_weights(positives_df, texts_df, prior, stage),
            num_positives,
            training,
        )
        positive_freqs = _compute_term_frequencies(
            positives_df, terms, training.telling_uses
        ).toArrow()
    term_freqs_df = keep(
        _compute_term_frequencies(texts_df, terms, training.telling_uses), "toxic-terms"
    )
    model = ToxicityModel(
        terms,
        _fit_bagged_weights(positive_freqs, term_freqs_df, scales, prior, training),
        training.telling_uses,
    )
    return model.score_uses(term_freqs_df), model


class _Terms:
    """The hashed terms (words and word prefixes) in a batch of texts, computed once per distinct word."""

    def __init__(self, batch: pa.RecordBatch):
        words = Words(pc.utf8_lower(batch["text"]), _PUNCTUATION_TO_SPACE)
        encoded_hashes = pa.array(words.hashes).dictionary_encode()
        self.word_counts = words.counts
        self._kind = encoded_hashes.indices.to_numpy()
        unique_indices = np.empty(len(encoded_hashes.dictionary), np.int64)
        unique_indices[self._kind] = np.arange(len(self._kind))
        terms = np.column_stack(
            [
                words.hashes[unique_indices],
                *(words.prefixes(unique_indices, length) for length in STEM_BYTES),
            ]
        )
        length_mask = words.lengths[unique_indices, None] >= np.array([0, *STEM_BYTES])
        self.hashes = pa.array(terms[length_mask].view(np.int64))
        self._of_kind = parent_indices(length_mask.sum(axis=1))

    def uses(self, vocabulary: np.ndarray) -> np.ndarray:
        """Return sorted flat indices into the document-term matrix, one per occurrence of a vocabulary term."""
        vocab_indices = (
            pc.index_in(self.hashes, value_set=pa.array(vocabulary))
            .fill_null(-1)
            .to_numpy()
        )
        match_counts = np.bincount(self._of_kind, vocab_indices >= 0).astype(np.int64)
        matched_words = np.flatnonzero(match_counts[self._kind])
        word_ids = self._kind[matched_words]
        doc_indices = parent_indices(self.word_counts)[matched_words]
        term_indices = vocab_indices[vocab_indices >= 0][
            concat_ranges(
                lengths_to_offsets(match_counts)[word_ids], match_counts[word_ids]
            )
        ]
        return np.sort(
            np.repeat(doc_indices * len(vocabulary), match_counts[word_ids])
            + term_indices
        )

    def holders(self, vocabulary: np.ndarray) -> np.ndarray:
        """Return the document frequency of each vocabulary term in this batch."""
        flat_indices = self.uses(vocabulary)
        return np.bincount(
            flat_indices[run_start_mask(flat_indices)] % max(len(vocabulary), 1),
            minlength=len(vocabulary),
        )


def _compute_document_frequencies(texts_df: DataFrame) -> DataFrame:
    """Return each `term` in the texts with its document frequency (`holders`)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for terms in map(_Terms, split_batches_by_size(batches, size=_BATCH_BYTES)):
            vocabulary = terms.hashes.unique().to_numpy()
            yield pa.record_batch(
                {"term": vocabulary, "holders": terms.holders(vocabulary)}
            )

    return (
        texts_df.mapInArrow(count_partition, "term long, holders long")
        .groupBy("term")
        .agg(F.sum("holders").alias("holders"))
    )


def _compute_term_weights(
    positives_df: DataFrame, texts_df: DataFrame, prior: float, stage: Stage
) -> DataFrame:
    """Score each `term` that is overrepresented among the positives.

    `evidence` is its log-likelihood ratio, and `toxic_share` is the estimated toxic fraction of documents containing it.
    """
    num_positives = positives_df.count()
    doc_freqs_df = (
        _compute_document_frequencies(positives_df)
        .toDF("term", "confirmed")
        .join(_compute_document_frequencies(texts_df), "term")
    )
    p_positive = F.col("confirmed") / (num_positives + 0.5)
    p_corpus = (F.col("holders") + 0.5) / (texts_df.count() + 1)
    evidence = num_positives * (
        p_positive * F.log(p_positive / p_corpus)
        + (1 - p_positive) * F.log((1 - p_positive) / (1 - p_corpus))
    )
    candidates_df = doc_freqs_df.where((p_positive > p_corpus) & (evidence > 0))
    return stage(
        candidates_df.select(
            "term",
            evidence.alias("evidence"),
            (prior * p_positive / p_corpus).alias("toxic_share"),
        )
    )


def _select_features(
    weights_df: DataFrame, num_positives: int, training: TrainingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected terms and their feature scales.

    Low-confidence terms are scaled down, so they gain weight only where no other feature explains the data.
    """
    is_confident = (F.col("toxic_share") > training.sure_share) & (
        F.col("evidence") > log(1 + weights_df.count())
    )
    flagged_df = weights_df.select("term", "evidence", is_confident.alias("sure"))
    sort_keys = (F.desc("evidence"), "term")
    top_k = min(training.doubtful_terms, training.terms_per_positive * num_positives)
    top_terms_df = flagged_df.orderBy(*sort_keys).limit(top_k)
    selected = (
        top_terms_df.union(flagged_df.where("sure"))
        .distinct()
        .orderBy(*sort_keys)
        .toArrow()
    )
    evidence = selected["evidence"].to_numpy()
    return selected["term"].to_numpy(), np.where(
        selected["sure"].to_numpy(), 1, evidence / evidence[:1]
    )


def _compute_term_frequencies(
    texts_df: DataFrame, vocabulary: np.ndarray, max_term_freq: int
) -> DataFrame:
    """Return `doc_id`, `n_words` and `uses`, the sparse vocabulary term counts capped at `max_term_freq`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, size=_BATCH_BYTES):
            terms = _Terms(batch)
            flat_indices = terms.uses(vocabulary)
            run_starts, run_lengths = find_runs(flat_indices)
            term_counts = np.empty(len(run_starts), _TERM_COUNT_DTYPE)
            doc_indices, term_counts["term"] = np.divmod(
                flat_indices[run_starts], max(len(vocabulary), 1)
            )
            term_counts["times"] = np.minimum(run_lengths, max_term_freq)
            packed_counts = to_binary(
                term_counts,
                lengths_to_offsets(np.bincount(doc_indices, minlength=batch.num_rows)),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": terms.word_counts,
                    "uses": packed_counts,
                }
            )

    return texts_df.mapInArrow(
        count_partition, "doc_id long, n_words long, uses binary"
    )


def _fit_bagged_weights(
    positives: pa.Table,
    term_freqs_df: DataFrame,
    term_scales: np.ndarray,
    prior: float,
    training: TrainingSettings,
) -> np.ndarray:
    scales = np.append(term_scales, 1)

    def build_scaled_features(table: pa.Table) -> SparseMatrix:
        (batch,) = table.sort_by("doc_id").combine_chunks().to_batches()
        return _build_feature_matrix(batch, len(term_scales)) * scales

    def fit_bag(bag: pa.Table) -> pa.Table:
        weights = fit_non_negative(
            build_scaled_features(positives),
            build_scaled_features(bag),
            prior,
            training.penalty,
        )
        return pa.table(
            {"slot": np.arange(len(weights)), "weight": weights * np.append(scales, 1)}
        )

    num_bags = ceil(term_freqs_df.count() / training.bag_documents)
    bagged_df = term_freqs_df.distinct().withColumn(
        "bag", F.pmod(F.xxhash64(*term_freqs_df.columns), F.lit(num_bags)).cast("int")
    )
    weights_df = (
        bagged_df.repartitionById(num_bags, "bag")
        .groupBy("bag")
        .applyInArrow(fit_bag, "slot long, weight double")
    )
    return np.array(
        [
            weight
            for _, weight in sorted(weights_df.groupBy("slot").avg("weight").collect())
        ]
    )


def _build_feature_matrix(batch: pa.RecordBatch, num_terms: int) -> SparseMatrix:
    """Build a sparse matrix of term counts plus a brevity feature, since longer texts match more terms by chance."""
    term_counts, offsets = from_binary(batch["uses"], _TERM_COUNT_DTYPE)
    return SparseMatrix(
        rows=np.append(parent_indices(np.diff(offsets)), np.arange(batch.num_rows)),
        columns=np.append(term_counts["term"], np.full(batch.num_rows, num_terms)),
        values=np.append(
            term_counts["times"],
            -np.log1p(batch["n_words"].to_numpy() / _TYPICAL_WORDS),
        ),
        shape=(batch.num_rows, num_terms + 1),
    )
