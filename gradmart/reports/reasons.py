"""Reports on why graduates work outside their field of study."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.model.tables import CHOICES, GRAIN, OUTCOMES
from gradmart.operators.filters import equals, is_set, one_of
from gradmart.plans.answers import deduplicate_outcomes
from gradmart.plans.indicators import MULTI_SELECT_SCALE, get_indicator_keys
from gradmart.plans.star import label
from gradmart.sources.scratch import checkpoint
from gradmart.sources.warehouse import Source, open_warehouse

REASON_KEY = "id_indikator_evaluasi"


def mismatch_reasons(spark: SparkSession, source: Source) -> DataFrame:
    """Return the share of field-mismatched graduates per snapshot and reason, including unselected reasons.

    The denominator is employed graduates who rate their job as barely or not at all related to their field. The
    question is multi-select, so a snapshot's shares can sum to more than 1.
    """
    warehouse = open_warehouse(spark, source)
    policy = warehouse.policy
    grain = list(GRAIN[OUTCOMES])
    reasons = get_indicator_keys(warehouse, MULTI_SELECT_SCALE)
    outcomes = deduplicate_outcomes(
        warehouse[OUTCOMES], ["status_alumni_sk", "kesesuaian_bidang_sk"]
    )
    mismatch_filters = [
        one_of("status_code", policy.employed),
        one_of("field_fit_code", policy.field_mismatch),
    ]
    mismatched = label(warehouse, outcomes, grain, mismatch_filters)

    # Each collected set is bounded by the number of reasons in the questionnaire, even with duplicate rows.
    choices = warehouse[CHOICES].where(F.col(REASON_KEY).isin(reasons))
    selected_reasons = choices.groupBy(*grain).agg(
        F.collect_set(REASON_KEY).alias("given")
    )
    keys = [F.lit(reason).cast("long") for reason in reasons]
    counts = F.map_from_arrays(
        F.array(*keys),
        F.array(*(F.count_if(F.array_contains("given", key)) for key in keys)),
    )
    shares = (
        mismatched.join(selected_reasons, grain, "left")
        .groupBy("id_waktu")
        .agg(
            F.count("*").alias("mismatched"),
            counts.cast("map<bigint,bigint>").alias("tallies"),
        )
        .select(
            "id_waktu", "mismatched", F.explode("tallies").alias(REASON_KEY, "ticked")
        )
        .withColumn("share", F.col("ticked") / F.col("mismatched"))
    )
    columns = ["id_waktu", REASON_KEY, "kode_field", "mismatched", "ticked", "share"]
    return label(warehouse, shares, columns).withColumnRenamed(REASON_KEY, "item_sk")


def reason_sets(
    spark: SparkSession, source: Source, min_support: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Return the frequent itemsets of reasons with support of at least `min_support`.

    A basket is the set of reasons one graduate selected in one snapshot, so the questionnaire bounds its size.
    """
    warehouse = open_warehouse(spark, source)
    members = [*GRAIN[OUTCOMES], "kode_field"]
    choices = label(
        warehouse,
        warehouse[CHOICES],
        members,
        [equals("jenis_skala", MULTI_SELECT_SCALE), *map(is_set, members)],
    )
    per_graduate = choices.groupBy(*GRAIN[OUTCOMES]).agg(
        F.collect_set("kode_field").alias("items")
    )
    baskets = checkpoint(per_graduate.select("items"))
    basket_count = max(baskets.count(), 1)

    # FPGrowth takes minSupport as a float. Subtract half a basket so rounding cannot drop itemsets at the threshold.
    threshold = max(ceil(min_support * basket_count) - 0.5, 0) / basket_count
    frequent_itemsets = (
        FPGrowth(itemsCol="items", minSupport=threshold).fit(baskets).freqItemsets
    )
    return frequent_itemsets.select(
        F.array_join(F.sort_array("items"), ",").alias("reasons"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("baskets"),
        (F.col("freq") / basket_count).alias("support"),
    )
