"""Data quality rules for validating submissions before they are loaded."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.functions.logic import count_true
from gradmart.loading.submissions import without_copies
from gradmart.model.policy import MAX_SCORE, MIN_SCORE, SELECTED_VALUE
from gradmart.model.tables import (
    AMOUNT_FIELDS,
    PROGRAMMES,
    SCORE_FIELDS,
    SUBMISSIONS,
    MULTI_SELECT_FIELDS,
)
from gradmart.operators.joins import lookup
from gradmart.operators.parallel import run_concurrently
from gradmart.operators.repeats import deduplicate_candidates
from gradmart.sources.store import TableStore
from gradmart.sources.warehouse import Source, open_warehouse

CLEAN_TABLE = "clean_submissions"
REJECTED_TABLE = "quarantined_submissions"


def _build_validation_rules() -> dict[str, list[Column]]:
    """Map each rule name to its violation conditions, one per checked field."""
    return {
        "no_graduate": [F.col("id_alumni").isNull()],
        "unknown_programme": [F.col("known_programme").isNull()],
        "no_status": [F.coalesce("f8.kode", F.lit("")) == ""],
        "bad_score": [
            ~F.col(field).between(MIN_SCORE, MAX_SCORE) for field in SCORE_FIELDS
        ],
        "bad_tick": [
            ~F.col(field).isin(0, SELECTED_VALUE) for field in MULTI_SELECT_FIELDS
        ],
        "negative_amount": [F.col(amount) < 0 for amount in AMOUNT_FIELDS],
    }


def with_rule_violations(submissions: DataFrame, programmes_df: DataFrame) -> DataFrame:
    """Add `broken_rules`, an array with the name and invalid field count of each rule the submission violates."""
    known_programmes_df = (
        programmes_df.select("id_prodi")
        .distinct()
        .withColumn("known_programme", F.lit(True))
    )
    rule_results = [
        F.struct(
            F.lit(name).alias("rule_name"), count_true(conditions).alias("bad_fields")
        )
        for name, conditions in _build_validation_rules().items()
    ]
    violations = F.filter(
        F.array(*rule_results), lambda result: result["bad_fields"] > 0
    )
    joined_df = lookup(
        submissions, known_programmes_df, ["id_prodi"], probe=submissions
    )
    return joined_df.select(*submissions.columns, violations.alias("broken_rules"))


def validate_submissions(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write deduplicated submissions to the clean table, or quarantine them with their rule violations.

    A submission needs a graduate ID, a known programme and a status. Scores must be in range, multi-select flags
    0 or 1, and amounts non-negative. Returns one row per submission and violated rule, with the invalid field count
    in `bad_fields`.
    """
    warehouse = open_warehouse(spark, source)
    raw_df = warehouse[SUBMISSIONS]
    duplicate_keys_df = (
        raw_df.groupBy(SUBMISSIONS.key)
        .count()
        .where(F.col("count") > 1)
        .select(SUBMISSIONS.key)
    )
    checked_df = with_rule_violations(raw_df, warehouse[PROGRAMMES])
    is_clean = F.size("broken_rules") == 0
    tables = {
        CLEAN_TABLE: deduplicate_candidates(
            checked_df.where(is_clean).drop("broken_rules"),
            duplicate_keys_df,
            without_copies,
        ),
        REJECTED_TABLE: without_copies(checked_df.where(~is_clean)),
    }
    with TableStore(spark, target).edit() as draft:
        run_concurrently(
            spark, [partial(draft.replace, name, df) for name, df in tables.items()]
        )
    return draft.read(REJECTED_TABLE).select(SUBMISSIONS.key, F.inline("broken_rules"))
