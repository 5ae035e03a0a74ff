"""Reports on graduates' competency and teaching ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.functions.idsets import bitmap_contains_id, id_block
from gradmart.model.policy import MAX_SCORE, MIN_SCORE
from gradmart.model.tables import OUTCOMES, RATINGS
from gradmart.operators.aggregation import ID_BLOCK, accumulate
from gradmart.operators.comoments import integer_correlation, compute_pairwise_sums
from gradmart.operators.filters import equals, is_set, none_of, one_of
from gradmart.operators.joins import lookup
from gradmart.operators.measures import count, count_distinct, difference, mean
from gradmart.plans.answers import (
    OUTCOME_CLASSES,
    classify_outcome,
    deduplicate_outcomes,
)
from gradmart.plans.indicators import (
    RATING_SCALE,
    get_indicator_keys,
    get_score_vectors,
)
from gradmart.plans.requests import summarize
from gradmart.plans.star import with_members
from gradmart.sources.scratch import materialize
from gradmart.sources.warehouse import Source, open_warehouse

# Each competency is rated in two categories: the level acquired by graduation and the level the job requires.
ACQUIRED_COMPETENCY_CATEGORY = "Kompetensi_A"
REQUIRED_COMPETENCY_CATEGORY = "Kompetensi_B"


def rating_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return the histogram and sum of scores per indicator, degree level and week.

    Shows whether a mid-range mean hides polarized scores. Null and out-of-range scores are counted separately, so
    the bins sum to `rating_count`.
    """
    scale = range(MIN_SCORE, MAX_SCORE + 1)
    measures = [
        "rating_count",
        *(count(f"score_{score}", where=[equals("skor", score)]) for score in scale),
        count("unscored", where=[equals("skor", None)]),
        count("out_of_range", where=[none_of("skor", scale)]),
        "rating_sum",
    ]
    return summarize(
        open_warehouse(spark, source),
        measures,
        ["kode_field", "jenjang", "minggu_snapshot"],
    )


def competency_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean competency level required at work (b) minus the mean level acquired by graduation (a).

    One row per programme, cohort and competency. A positive `gap` indicates a competency that needs more curriculum
    coverage. The means are computed independently, so a graduate need not have rated both.
    """
    acquired, required = (
        [equals("kategori_pertanyaan", category)]
        for category in (ACQUIRED_COMPETENCY_CATEGORY, REQUIRED_COMPETENCY_CATEGORY)
    )
    acquired_avg = mean("a_avg", "skor", acquired)
    required_avg = mean("b_avg", "skor", required)
    gap = difference("gap", required_avg, acquired_avg)
    return summarize(
        open_warehouse(spark, source),
        [
            count("a_count", "skor", acquired),
            acquired_avg,
            count("b_count", "skor", required),
            required_avg,
            gap,
        ],
        by=["jenjang", "nama_prodi", "tahun_lulus", "grup_gap"],
        where=[
            is_set("grup_gap"),
            one_of(
                "kategori_pertanyaan",
                [ACQUIRED_COMPETENCY_CATEGORY, REQUIRED_COMPETENCY_CATEGORY],
            ),
        ],
        over=RATINGS,
    )


def ratings_by_outcome(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate scores by indicator and the graduate's outcome class in the same snapshot.

    Shows where absorbed and not absorbed graduates rate their competencies differently. Ratings with no matching
    outcome in that snapshot are grouped under 'no_outcome', so every rating is counted exactly once.

    Outcomes are first encoded as ID bitmaps, 64 graduates per row. This keeps that side of the join broadcastable
    at much larger volumes; ratings, the largest fact table, are shuffled only if the bitmaps are too big to broadcast.
    """
    warehouse = open_warehouse(spark, source)
    graduate_id = F.col("id_alumni")
    outcomes = with_members(
        warehouse,
        deduplicate_outcomes(warehouse[OUTCOMES], ["status_alumni_sk"]),
        ["status_code"],
    )
    classified = outcomes.withColumn(
        "outcome", classify_outcome(F.col("status_code"), warehouse.policy)
    )
    class_measures = [
        count_distinct(name, "id_alumni", [equals("outcome", name)])
        for name in OUTCOME_CLASSES
    ]
    bitmaps = materialize(
        accumulate(classified, ["id_waktu"], class_measures), "outcome-sets"
    )

    ratings = warehouse[RATINGS].withColumn(ID_BLOCK, id_block(graduate_id))
    class_matches = [
        F.when(bitmap_contains_id(F.col(name), graduate_id), name)
        for name in OUTCOME_CLASSES
    ]
    outcome = F.coalesce(*class_matches, F.lit("no_outcome"))
    enriched = lookup(
        ratings, bitmaps, ["id_waktu", ID_BLOCK], probe=ratings
    ).withColumn("outcome", outcome)
    return summarize(
        warehouse,
        ["rating_count", "rating_avg"],
        ["outcome", "kode_field"],
        over=enriched,
    )


def rating_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the correlation of each indicator pair over the questionnaires in which both were scored.

    Shows which teaching methods are associated with which competencies. `pairs` is the number of such questionnaires,
    and the correlation is null if either score has zero variance. To avoid a self-join on ratings, each questionnaire
    is converted to a vector, and tasks aggregate the vectors using matrix products.
    """
    warehouse = open_warehouse(spark, source)
    indicators = get_indicator_keys(warehouse, RATING_SCALE)
    keys = F.lit(indicators).cast("array<bigint>")
    sums = compute_pairwise_sums(
        get_score_vectors(warehouse, indicators), "scores", len(indicators)
    )
    return sums.where(F.col("a") < F.col("b")).select(
        keys[F.col("a")].alias("item_a"),
        keys[F.col("b")].alias("item_b"),
        F.col("n").cast("long").alias("pairs"),
        integer_correlation().alias("correlation"),
    )
