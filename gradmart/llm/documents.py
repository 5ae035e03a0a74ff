"""Helpers for the corpus schema that operators expect: an integer `doc_id` and a `text`, plus any other columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_texts(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with intermediate columns. Null text becomes empty."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Apply `select_texts` and drop rows with a null `doc_id`."""
    return select_texts(documents).where(F.col("doc_id").isNotNull())


def replace_invalid_utf8(texts: DataFrame) -> DataFrame:
    """Replace invalid UTF-8 bytes with the Unicode replacement character, since some libraries reject them."""
    return texts.withColumn("text", F.make_valid_utf8("text"))


def clean_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one `label` (0 or 1) per `doc_id`. Drop null IDs, other values and documents with conflicting labels."""
    typed_df = labels.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col(label_col).cast("int").alias("label"),
    )
    grouped = typed_df.where(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    ).groupBy("doc_id")
    return (
        grouped.agg(F.min("label").alias("label"), F.max("label").alias("most"))
        .where("label = most")
        .drop("most")
    )


def quoted(name: str) -> Column:
    """Return a backtick-quoted column reference so that dots in the name are treated literally."""
    return F.col("`" + name.replace("`", "``") + "`")
