"""Jobs that materialize a rollup and return its rows or the result of a query against it.

Each of the nine dashboard rollups is grouped by programme, cohort and snapshot week in addition to its own members;
see `definitions`. Each is stored with the sums and counts used to compute its means and with the refresh key it was
built at. `target` is the rollup output folder; if omitted, the job writes to a new folder on shared storage.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.model.dimensions import BUSINESS, EMPLOYER, Dimension
from gradmart.model.tables import CHOICES
from gradmart.operators.filters import one_of
from gradmart.operators.rows import union_by_name
from gradmart.plans.snapshots import Calendar, exclude_snapshots
from gradmart.rollups import definitions
from gradmart.rollups.definitions import Rollup
from gradmart.rollups.refresh import RefreshStrategy, update_rollups
from gradmart.rollups.sketches import estimate_graduates, sketch_graduates
from gradmart.rollups.stored import MERGED_ROWS, StoredRollup
from gradmart.sources.scratch import scratch_folder
from gradmart.sources.store import TableStore
from gradmart.sources.warehouse import Source, open_warehouse

CHOICE_SKETCHES = "choice_sketches"


def rollup_main(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Materialize absorption, fast placement, job wait, pay and field match by programme, status, cohort and week."""
    return _build_rollup(spark, source, definitions.MAIN_ROLLUP, target).rows()


def rollup_job_wait(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Materialize time to first job: three bands for working graduates, and mean, min and max for all graduates."""
    return _build_rollup(spark, source, definitions.JOB_WAIT_ROLLUP, target).rows()


def rollup_pay(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Materialize mean, min and max pay, and the counts above and below the wage threshold."""
    return _build_rollup(spark, source, definitions.PAY_ROLLUP, target).rows()


def rollup_job_fit(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Materialize response counts by how closely the job matches the field and level of study."""
    return _build_rollup(spark, source, definitions.JOB_FIT, target).rows()


def rollup_employers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Materialize response counts by employer type, reach, city and province."""
    return _alias_dimension_columns(
        _build_rollup(spark, source, definitions.BY_EMPLOYER, target).rows(), EMPLOYER
    )


def rollup_businesses(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Materialize response counts and months to start a business by business reach, position and location."""
    return _alias_dimension_columns(
        _build_rollup(spark, source, definitions.BY_BUSINESS, target).rows(), BUSINESS
    )


def rollup_further_study(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Materialize further-study response counts by institution, programme and funding source."""
    return _build_rollup(spark, source, definitions.FURTHER_STUDY, target).rows()


def rollup_ratings(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Materialize competency and teaching scores per indicator."""
    return _build_rollup(spark, source, definitions.SCORES, target).rows()


def rollup_choices(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Materialize choice counts and distinct graduates per reason for working outside the field of study."""
    return _build_rollup(spark, source, definitions.REASONS, target).rows()


def pay_from_rollup(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    degree_levels: Sequence[str] = ("D3", "D4"),
) -> DataFrame:
    """Materialize the pay rollup, then query it for pay by department and cohort at the given degree levels.

    The mean is computed from the stored sums and counts, so the result exactly matches a query on the fact table.
    """
    return _build_rollup(spark, source, definitions.PAY_ROLLUP, target).answer(
        ["responses", "pay_avg", "pay_min", "pay_max", "wage_above", "wage_comparable"],
        by=["jurusan", "tahun_lulus"],
        where=[one_of("jenjang", degree_levels)],
    )


def respondents_from_rollup(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Materialize the choices rollup, then return exact distinct graduate counts per reason, per level and overall.

    Distinct counts are not additive because a graduate can belong to several groups. The rollup stores sets of
    graduate IDs, which are merged instead.
    """
    stored = _build_rollup(spark, source, definitions.REASONS, target)
    grains = {"option": "kode_field", "level": "jenjang", "all": None}
    return stored.answer_each(["choice_count", "choice_respondents"], grains)


def respondents_from_sketches(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Materialize respondent sketches, then estimate distinct graduates per reason, level, week and overall.

    Use this when the exact ID sets of `respondents_from_rollup` are too large to store. Choice counts remain exact.
    """
    warehouse = open_warehouse(spark, source)
    sketches = sketch_graduates(
        warehouse, warehouse[CHOICES], ["kode_field", "jenjang", "minggu_snapshot"]
    )
    with TableStore(spark, target and f"{target}/{CHOICE_SKETCHES}").edit() as draft:
        stored = draft.replace(CHOICE_SKETCHES, sketches)
    grains = {
        "option": "kode_field",
        "level": "jenjang",
        "week": "minggu_snapshot",
        "all": None,
    }
    estimates = _union_grains(lambda by: estimate_graduates(stored, by), grains)
    return estimates.withColumnsRenamed(
        {"row_count": "choice_count", "estimate": "respondents_estimate"}
    )


def merge_latest_ratings(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Incrementally merge new loads into the yearly ratings rollup without rereading earlier ratings.

    A missing rollup is first built from all but the latest load. `merged_rows` counts the ratings merged into each
    group. A year is recomputed only if one of its loads was rewritten, removed or relabelled.
    """
    warehouse = open_warehouse(spark, source)
    folder = target or scratch_folder(spark, "rollups")
    rollups = [definitions.YEARLY_SCORES]
    if not StoredRollup(spark, *rollups, folder).exists():
        latest_keys = [snapshot.key for snapshot in Calendar(warehouse).dated[-1:]]
        update_rollups(exclude_snapshots(warehouse, latest_keys), folder, rollups)
    (stored,) = update_rollups(warehouse, folder, rollups, RefreshStrategy.CATCH_UP)
    return stored.rows(MERGED_ROWS.name)


def _build_rollup(
    spark: SparkSession, source: Source, rollup: Rollup, target: str | None
) -> StoredRollup:
    warehouse = open_warehouse(spark, source)
    return StoredRollup(spark, rollup.under(warehouse.policy), target).build(warehouse)


def _alias_dimension_columns(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Rename a dimension's members to their source column names. Use only where those names are unambiguous."""
    return df.withColumnsRenamed(
        {member: dimension.members[member] for member in dimension.owned(df.columns)}
    )


def _union_grains(
    aggregate: Callable[[list[str]], DataFrame], grains: Mapping[str, str | None]
) -> DataFrame:
    """Union the results of several single-member groupings. A grain with no member is the grand total."""
    results = []
    for grain, member in grains.items():
        df = aggregate([member] if member else [])
        label = (F.col(member) if member else F.lit(None).cast("string")).alias(
            "member"
        )
        value_columns = [column for column in df.columns if column != member]
        results.append(df.select(F.lit(grain).alias("grain"), label, *value_columns))
    return union_by_name(results)
