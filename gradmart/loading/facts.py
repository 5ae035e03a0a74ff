"""Build fact rows from answers: look up surrogate keys, and unpivot scores and multi-select fields."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.loading.submissions import (
    QUESTIONS,
    STUDY_KEY,
    extract_answers,
    get_latest_submissions,
    without_copies,
)
from gradmart.loading.wages import with_wage_flag
from gradmart.model.dimensions import INDICATOR
from gradmart.model.policy import MAX_SCORE, MIN_SCORE, SELECTED_VALUE
from gradmart.model.tables import (
    CHOICES,
    QUESTIONNAIRE,
    RATINGS,
    SCORE_FIELDS,
    STUDIES,
    SUBMISSIONS,
    MULTI_SELECT_FIELDS,
    VERSIONED,
    WAGES,
    Table,
)
from gradmart.operators.joins import lookup
from gradmart.operators.versions import get_version_as_of
from gradmart.sources.store import TableStore
from gradmart.sources.warehouse import Source, Warehouse, open_warehouse

# The `jenis` of the questionnaire rows that are questions rather than answer options.
INDICATOR_KIND = "indikator"


def with_version_keys(warehouse: Warehouse, answers: DataFrame) -> DataFrame:
    """Add the surrogate keys of the programme, employer and business versions valid on the submission date."""
    enriched = answers
    for table in VERSIONED:
        versions = get_version_as_of(answers, warehouse[table], table, "submitted_on")
        enriched = lookup(
            enriched, versions, [table.business_key, "submitted_on"], probe=answers
        )
    return enriched


def with_outcome_keys(warehouse: Warehouse, answers: DataFrame) -> DataFrame:
    """Add the wage flag and all outcome foreign keys except the snapshot key."""
    answers = with_version_keys(warehouse, answers)
    studies = (
        warehouse[STUDIES]
        .groupBy(*STUDY_KEY)
        .agg(F.max(STUDIES.key).alias(STUDIES.key))
    )
    answers = lookup(answers, studies, STUDY_KEY)
    questionnaire_keys = (
        warehouse[QUESTIONNAIRE].groupBy("kode_field").agg(F.max(QUESTIONNAIRE.key))
    )
    for dimension in QUESTIONS:
        business_key = f"{dimension.role}_key"
        answers = lookup(
            answers,
            questionnaire_keys.toDF(business_key, dimension.foreign_key),
            [business_key],
        )
    return with_wage_flag(answers, warehouse[WAGES], warehouse.policy)


def to_ratings(
    answers: DataFrame, questionnaire: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per in-range score, with the `keep` columns, the indicator's field and key, and `skor`."""
    scores = _unpivot_fields(answers, SCORE_FIELDS, keep, "skor")
    return _with_indicator_key(
        scores.where(F.col("skor").between(MIN_SCORE, MAX_SCORE)), questionnaire
    )


def to_choices(
    answers: DataFrame, questionnaire: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per selected option, with the `keep` columns and the indicator's field and key."""
    options = _unpivot_fields(answers, MULTI_SELECT_FIELDS, keep, "tick")
    return _with_indicator_key(
        options.where(F.col("tick") == SELECTED_VALUE).drop("tick"), questionnaire
    )


# Fact tables built by unpivoting submission columns into rows.
UNPIVOT_FUNCTIONS = {RATINGS: to_ratings, CHOICES: to_choices}


def fact_rows(
    fact: Table, answers: DataFrame, questionnaire: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build a fact table's rows from answers, each with a unique `row_no` derived from its `answer_no`."""
    if fact not in UNPIVOT_FUNCTIONS:
        return answers.withColumn("row_no", F.col("answer_no"))
    fields = [*SCORE_FIELDS, *MULTI_SELECT_FIELDS]
    unpivoted = UNPIVOT_FUNCTIONS[fact](
        answers, questionnaire, ["answer_no", "id_alumni", "prodi_sk", *keep]
    )
    field_position = F.array_position(F.lit(fields), F.col("kode_field"))
    return unpivoted.withColumn(
        "row_no", F.col("answer_no") * len(fields) + field_position
    )


def _unpivot_fields(
    answers: DataFrame, fields: Sequence[str], keep: Sequence[str], value_col: str
) -> DataFrame:
    return answers.unpivot(list(keep), list(fields), "kode_field", value_col)


def _with_indicator_key(df: DataFrame, questionnaire: DataFrame) -> DataFrame:
    indicators = questionnaire.where(F.col("jenis") == INDICATOR_KIND).groupBy(
        "kode_field"
    )
    return lookup(
        df,
        indicators.agg(F.max(QUESTIONNAIRE.key).alias(INDICATOR.foreign_key)),
        ["kode_field"],
    )


def submission_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each submission's programme, employer and business version keys.

    The point-in-time lookup uses the business key and UTC submission date, so late-arriving submissions get
    historical versions. The result is null for an unknown key, or for a date that falls in a gap in the history.
    """
    warehouse = open_warehouse(spark, source)
    base_cols = [SUBMISSIONS.key, "submitted_on"]
    answers = extract_answers(warehouse[SUBMISSIONS]).select(
        *base_cols, *(table.business_key for table in VERSIONED)
    )
    return without_copies(
        with_version_keys(warehouse, answers).select(
            *base_cols, *(table.key for table in VERSIONED)
        )
    )


def load_ratings(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the valid scores from each graduate's latest submission to `submitted_ratings`.

    The grain is one row per graduate and scored question. Skipped questions are not filled from earlier submissions.
    """
    ratings = _store_unpivoted(
        spark, source, target, "submitted_ratings", SCORE_FIELDS, to_ratings
    )
    return ratings.select(
        "id_alumni", "kode_field", INDICATOR.foreign_key, SUBMISSIONS.key, "skor"
    )


def load_choices(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the selected options from each graduate's latest submission to `submitted_choices`.

    The grain is one row per graduate and selected reason. Options selected only in earlier submissions are dropped.
    """
    choices = _store_unpivoted(
        spark, source, target, "submitted_choices", MULTI_SELECT_FIELDS, to_choices
    )
    return choices.select(
        "id_alumni", "kode_field", INDICATOR.foreign_key, SUBMISSIONS.key
    )


def _store_unpivoted(
    spark: SparkSession,
    source: Source,
    target: str | None,
    table_name: str,
    fields: Sequence[str],
    unpivot_fn: Callable,
) -> DataFrame:
    warehouse = open_warehouse(spark, source)
    id_cols = ["id_alumni", SUBMISSIONS.key]
    latest = get_latest_submissions(
        warehouse[SUBMISSIONS].select(*id_cols, "submitted_at", *fields), ["id_alumni"]
    )
    with TableStore(spark, target).edit() as txn:
        return txn.replace(
            table_name, unpivot_fn(latest, warehouse[QUESTIONNAIRE], id_cols)
        )
