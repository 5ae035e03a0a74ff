"""Model expected pay from degree level, cohort and employer attributes, as a baseline for reported pay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.operators.effects import MAX_LOCAL_ENTRIES, fit_effects, with_predictions
from gradmart.plans.answers import get_latest_outcomes
from gradmart.plans.star import Versions
from gradmart.sources.scratch import checkpoint
from gradmart.sources.store import TableStore
from gradmart.sources.warehouse import Source, Warehouse, open_warehouse

MODEL_NAME = "pay_effects"
PAY_COLUMN = "take_home_pay"
FACTORS = ("jenjang", "tahun_lulus", "employer_province", "employer_reach")


def get_paid_graduates(warehouse: Warehouse) -> DataFrame:
    """Return pay and model factors for each graduate whose latest outcome has positive pay."""
    return get_latest_outcomes(
        warehouse, [PAY_COLUMN, *FACTORS], Versions.AS_ANSWERED
    ).where(F.col(PAY_COLUMN) > 0)


def pay_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    local_limit: int = MAX_LOCAL_ENTRIES,
) -> DataFrame:
    """Fit and save the factor effects on log pay, then compare each graduate's pay with the prediction.

    The factors are degree level, cohort, and the employer's province and reach. A `pay_ratio` above 1 means higher pay
    than is typical for similar graduates. `score_pay` applies the saved model to a later load. Linear systems with
    more than `local_limit` entries are solved in Spark.
    """
    graduates = checkpoint(get_paid_graduates(open_warehouse(spark, source)))
    effects = fit_effects(
        graduates.withColumn("log_pay", F.log(PAY_COLUMN)),
        FACTORS,
        "log_pay",
        local_limit,
    )
    with TableStore(spark, target).edit() as transaction:
        return _compare_to_expected_pay(
            graduates, transaction.replace(MODEL_NAME, effects)
        )


def score_pay(warehouse: Warehouse, store: TableStore) -> DataFrame:
    """Score the pay in a later load against the saved model, without retraining."""
    return _compare_to_expected_pay(
        get_paid_graduates(warehouse), store.read(MODEL_NAME)
    )


def _compare_to_expected_pay(graduates: DataFrame, effects: DataFrame) -> DataFrame:
    expected = F.exp("fitted")
    return with_predictions(graduates, effects, FACTORS, "fitted").select(
        "id_alumni",
        PAY_COLUMN,
        expected.alias("expected_pay"),
        (F.col(PAY_COLUMN) / expected).alias("pay_ratio"),
    )
