"""Plausibility checks for fact values, which the standard measures use without validation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.functions.logic import all_set
from gradmart.model.policy import MAX_SCORE, MIN_SCORE, Policy
from gradmart.model.tables import CHOICES, OUTCOMES, RATINGS, Table
from gradmart.operators.filters import Filter, compare, equals, is_set, none_of
from gradmart.operators.measures import count, ratio, total
from gradmart.operators.rows import union_by_name
from gradmart.plans.indicators import RATING_SCALE, MULTI_SELECT_SCALE
from gradmart.plans.requests import summarize
from gradmart.sources.warehouse import Source, open_warehouse

Rules = Mapping[Table, Mapping[str, Sequence[Filter]]]

# Durations over ten years are treated as placeholders; respondents enter 999 for 'not yet'.
MAX_PLAUSIBLE_MONTHS = 120

# Duration columns (in months), keyed by the suffix used in rule names.
DURATION_COLUMNS = {
    "wait": "masa_tunggu_bekerja",
    "business_wait": "masa_tunggu_wirausaha",
    "search_lead": "bulan_sebelum_lulus",
    "hire_lag": "bulan_sesudah_lulus",
}


def build_plausibility_rules(policy: Policy) -> Rules:
    """Return each fact table's rules, mapping rule names to the filters that match violating rows."""
    not_working = none_of("status_code", policy.working)
    # An indicator row without a scale is an answer option. Orphaned foreign keys are left to the key audit.
    not_a_question = [is_set("indicator_sk"), equals("jenis_skala", None)]
    return {
        OUTCOMES: {
            **{
                f"negative_{name}": [compare(column, "<", 0)]
                for name, column in DURATION_COLUMNS.items()
            },
            **{
                f"placeholder_{name}": [compare(column, ">", MAX_PLAUSIBLE_MONTHS)]
                for name, column in DURATION_COLUMNS.items()
            },
            "wait_without_work": [is_set("masa_tunggu_bekerja"), not_working],
            "pay_not_positive": [compare("take_home_pay", "<=", 0)],
            "pay_without_work": [is_set("take_home_pay"), not_working],
            "wage_flag_without_pay": [
                is_set("flag_above_ump"),
                equals("take_home_pay", None),
            ],
            "unknown_wage_flag": [none_of("flag_above_ump", [0, 1])],
        },
        RATINGS: {
            "score_off_scale": [none_of("skor", range(MIN_SCORE, MAX_SCORE + 1))],
            "not_a_rated_question": [none_of("jenis_skala", [RATING_SCALE])],
            "not_a_question": not_a_question,
        },
        CHOICES: {
            "not_a_tick_box": [none_of("jenis_skala", [MULTI_SELECT_SCALE])],
            "not_a_question": not_a_question,
        },
    }


def check_fact_values(
    spark: SparkSession, source: Source, rules: Rules | None = None
) -> DataFrame:
    """Return the count and share of rows that violate each rule, per fact table and week.

    These rows distort the mean wait, pay and score, and a week-over-week spike suggests a faulty load.
    All rules for a fact table are evaluated in a single scan.
    """
    warehouse = open_warehouse(spark, source)
    rules = rules or build_plausibility_rules(warehouse.policy)

    def count_violations(fact: Table) -> DataFrame:
        measures = [
            count("fact_rows"),
            *(count(name, where=filters) for name, filters in rules[fact].items()),
        ]
        weekly_counts = summarize(warehouse, measures, ["minggu_snapshot"], over=fact)
        id_columns = [
            F.lit(fact.name).alias("fact_table"),
            "minggu_snapshot",
            "fact_rows",
        ]
        return weekly_counts.unpivot(
            id_columns, list(rules[fact]), "rule_name", "offending_rows"
        )

    return union_by_name(map(count_violations, rules)).withColumn(
        "share", F.col("offending_rows") / F.col("fact_rows")
    )


def check_uniform_ratings(
    spark: SparkSession, source: Source, min_scores: int = 10
) -> DataFrame:
    """Count straight-lined questionnaires per degree level and week, and compute mean scores with and without them.

    A questionnaire is a graduate's valid scores in one snapshot. It is straight-lined if it has at least `min_scores`
    scores, all identical. This suggests inattentive answering and biases every competency gap towards zero.
    """
    warehouse = open_warehouse(spark, source)
    is_valid = all_set("id_alumni", "id_waktu") & F.col("skor").between(
        MIN_SCORE, MAX_SCORE
    )
    questionnaires = (
        warehouse[RATINGS]
        .where(is_valid)
        .groupBy("id_alumni", "id_waktu")
        .agg(
            F.max_by("prodi_sk", RATINGS.key).alias("prodi_sk"),
            F.count("*").alias("scores"),
            F.sum("skor").alias("points"),
            ((F.count("*") >= min_scores) & (F.min("skor") == F.max("skor"))).alias(
                "uniform"
            ),
        )
    )
    non_uniform = [equals("uniform", False)]
    measures = [
        count("sheets"),
        count("uniform_sheets", where=[equals("uniform", True)]),
        ratio(
            "score_avg", total("all_points", "points"), total("all_scores", "scores")
        ),
        ratio(
            "varied_score_avg",
            total("varied_points", "points", non_uniform),
            total("varied_scores", "scores", non_uniform),
        ),
    ]
    return summarize(
        warehouse, measures, ["jenjang", "minggu_snapshot"], over=questionnaires
    )
