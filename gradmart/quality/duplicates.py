"""Detect duplicate employer and graduate records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.functions.logic import all_set
from gradmart.functions.text import normalize_ascii_name, normalize_person_name
from gradmart.model.tables import EMPLOYERS, GRADUATES, OUTCOMES
from gradmart.operators.aggregation import add_counts
from gradmart.operators.components import connected_components
from gradmart.operators.joins import lookup
from gradmart.sources.scratch import checkpoint, materialize
from gradmart.sources.warehouse import Source, open_warehouse

# Normalized placeholders that graduates enter instead of an employer name: 'undisclosed' and '100% freelance'.
PLACEHOLDER_NAMES = ("dirahasiakan", "100lepas")

EMPLOYER_ID = EMPLOYERS.business_key


def find_duplicate_employer_pairs(
    versions_df: DataFrame, placeholders: Sequence[str] = PLACEHOLDER_NAMES
) -> DataFrame:
    """Return pairs of business keys that share a normalized name and province in any of their versions.

    Each key is paired only with the minimum matching key, which connects them all with a linear number of edges.
    """
    match_keys = ["match_name", "nama_provinsi"]
    names_df = versions_df.select(
        EMPLOYER_ID,
        normalize_ascii_name("company_name").alias("match_name"),
        "nama_provinsi",
    )
    names_df = names_df.where(
        all_set(EMPLOYER_ID, *match_keys) & ~F.col("match_name").isin("", *placeholders)
    )
    min_ids_df = names_df.groupBy(*match_keys).agg(F.min(EMPLOYER_ID).alias("least_id"))
    return lookup(names_df, min_ids_df, match_keys, probe=names_df).select(
        EMPLOYER_ID, "least_id"
    )


def employer_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each employer business key to a group of keys linked transitively by shared names, including former names.

    Duplicate records split an employer's graduates in every ranking. Names are compared on letters and digits only,
    within the same province. `group_id` is the minimum key in the group, and `group_responses` is the number of
    responses the employer would have if its keys were merged.
    """
    warehouse = open_warehouse(spark, source)
    versions_df = warehouse[EMPLOYERS].where(all_set(EMPLOYER_ID))
    components_df = connected_components(
        find_duplicate_employer_pairs(versions_df)
    ).toDF(EMPLOYER_ID, "group_id")
    employers_df = checkpoint(
        versions_df.join(
            warehouse[OUTCOMES].groupBy(EMPLOYERS.key).count(), EMPLOYERS.key, "left"
        )
        .groupBy(EMPLOYER_ID)
        .agg(add_counts("count").alias("responses"))
        .join(components_df, EMPLOYER_ID, "left")
        .withColumn("group_id", F.coalesce("group_id", EMPLOYER_ID))
    )
    totals = [
        F.count("*").alias("group_size"),
        F.sum("responses").alias("group_responses"),
    ]
    result_df = lookup(
        employers_df,
        employers_df.groupBy("group_id").agg(*totals),
        ["group_id"],
        probe=employers_df,
    )
    return result_df.select(EMPLOYER_ID, "group_id", "group_size", "group_responses")


def graduate_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Return graduates who share a student number, ignoring case, spaces and punctuation.

    A person with two keys is counted twice, which lowers the response rate. `first_id` is the minimum key with
    that student number. If `same_name` is false, the number is more likely a typo than a duplicate registration.
    Names are compared on letters and digits only, ignoring case and accents.
    """
    graduates_df = open_warehouse(spark, source)[GRADUATES].withColumn(
        "number", normalize_ascii_name("nim")
    )
    valid_df = graduates_df.where(F.col("number") != "")
    normalized_name = normalize_person_name(F.coalesce("nama", F.lit("")))
    registrations_df = valid_df.groupBy("number").agg(
        F.min(GRADUATES.key).alias("first_id"),
        F.count("*").alias("registrations"),
        (
            (F.min(normalized_name) == F.max(normalized_name))
            & (F.min(normalized_name) != "")
        ).alias("same_name"),
    )
    duplicate_numbers_df = materialize(
        registrations_df.where(F.col("registrations") > 1), "shared-numbers"
    )
    duplicates_df = lookup(
        valid_df, duplicate_numbers_df, ["number"], probe=valid_df
    ).where(all_set("first_id"))
    return duplicates_df.select(
        GRADUATES.key,
        "nim",
        "nama",
        "tahun_lulus",
        "first_id",
        "registrations",
        "same_name",
    )
