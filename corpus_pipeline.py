"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. `sf_dir` is the directory
containing `documents.parquet`, `labels.parquet` and `benchmark.parquet`. Every stage except the last preserves the
columns of `docs`, regardless of their names, and empty input always yields empty output. Passages are removed per row;
the other filters operate on `doc_id`, so rows that share an ID are kept or dropped together. Rows with a null ID pass
through unchanged, and texts are processed without truncation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.llm.decontamination import (
    find_benchmark_passages,
    find_residual_contamination,
)
from gradmart.llm.documents import select_texts_with_id, quoted
from gradmart.llm.jaccard import find_near_duplicate_groups
from gradmart.llm.jobs import predict_quality, read_table, build_training_sequences
from gradmart.llm.staging import keep, workspace
from gradmart.llm.substrings import remove_repeated_passages
from gradmart.operators.sieve import BloomFilter, anti_join_keys


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as empty. No-op if there are no labels."""
    return _exclude_documents(
        docs,
        predict_quality(docs, read_table(spark, sf_dir, "labels")).where(
            "predicted = 0"
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` in each near-duplicate group. Texts with no words are never treated as duplicates."""
    return _exclude_documents(
        docs, find_near_duplicate_groups(docs).where("doc_id != component_id")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents whose words are all removed.

    `n_chars` is recomputed for shortened texts. Null and empty texts pass through unchanged.
    """
    metadata = F.struct(
        *(quoted(name) for name in docs.columns if name != "text")
    ).alias("row")
    deduped = remove_repeated_passages(docs.select("doc_id", "text", metadata)).where(
        "n_removed = 0 or n_removed < n_words"
    )
    columns = {
        name: F.col(name) if name == "text" else F.col("row")[name]
        for name in docs.columns
    }
    if "n_chars" in columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("n_removed") > 0, text_length).otherwise(
            columns["n_chars"]
        )
    return deduped.select(*(expr.alias(name) for name, expr in columns.items()))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, or contained one before passage removal and retain part of it.

    The remaining fragment may be too short to detect, so the original version of each shortened text is searched too.
    Texts with no words never match and are kept.
    """
    texts = select_texts_with_id(docs)
    benchmark = read_table(spark, sf_dir, "benchmark")
    with workspace(spark, "uncut") as materialize:
        raw = select_texts_with_id(read_table(spark, sf_dir, "documents")).withColumn(
            "bytes", F.octet_length("text")
        )
        sizes = texts.select(
            F.col("doc_id").alias("kept_id"), F.octet_length("text").alias("kept_bytes")
        )
        was_trimmed = (F.col("doc_id") == F.col("kept_id")) & (
            F.col("bytes") > F.col("kept_bytes")
        )
        trimmed = materialize(raw.drop("text").join(sizes, was_trimmed, "left_semi"))
        originals = (
            BloomFilter(trimmed)
            .candidates(raw)
            .join(trimmed, trimmed.columns, "left_semi")
            .drop("bytes")
        )
        matches = find_benchmark_passages(
            texts.union(materialize(originals)), benchmark
        )
    return _exclude_documents(
        docs, find_residual_contamination(texts, benchmark, matches)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its token `ids` and the `doc_ids` and `offsets` of its chunks.

    Every row is packed, and long texts are split into chunks. A null or empty text yields only an end token.
    """
    return build_training_sequences(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output for the next.

    The sequences are written as Parquet to the new directory `target` (on shared storage by default) and returned.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (final_name, final_stage) = STAGES
    with workspace(spark, "corpus") as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return keep(final_stage(spark, docs, sf_dir), final_name, target)


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    excluded_ids = keep(excluded_docs.select("doc_id"), "dropped")
    return anti_join_keys(docs, excluded_ids).select(*map(quoted, docs.columns))
