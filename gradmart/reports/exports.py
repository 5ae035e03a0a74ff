"""Denormalized fact table exports for tools that do not support joins.

Each export is written under its table name in the `target` store, partitioned by snapshot week.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.model.dimensions import (
    FIELD_FIT,
    HIERARCHY,
    INDICATOR,
    LEVEL_FIT,
    STATUS,
    Dimension,
)
from gradmart.model.tables import CHOICES, OUTCOMES, RATINGS, Table
from gradmart.operators.rows import union_all
from gradmart.operators.sizing import can_broadcast
from gradmart.plans.star import (
    select_dimension_members,
    label,
    get_required_dimensions,
    with_members,
)
from gradmart.sources.store import TableStore
from gradmart.sources.warehouse import Source, Warehouse, open_warehouse

WEEK = "minggu_snapshot"
WEEK_PARTITION_COLUMN = "week"


def export_outcomes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the `outcomes` table: every outcome row joined to its nine dimensions."""
    warehouse = open_warehouse(spark, source)
    members = [
        *("id_fact", "id_alumni", "nim", "tahun_lulus", WEEK, *HIERARCHY),
        *("status_label", "field_fit_label", "level_fit_label"),
        *("company_name", "employer_province", "jabatan", "business_province"),
        *("perguruan_tinggi", "program_studi", "masa_tunggu_bekerja", "take_home_pay"),
    ]
    return export_by_week(
        warehouse, warehouse[OUTCOMES], members, TableStore(spark, target), "outcomes"
    )


def export_ratings(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the `ratings` table: every rating joined to its four dimensions."""
    warehouse = open_warehouse(spark, source)
    members = [
        *(
            "id_fact",
            "id_alumni",
            "tahun_lulus",
            "label_sumber_biaya",
            WEEK,
            "jenjang",
            "nama_prodi",
        ),
        *("kode_field", "kategori_pertanyaan", "grup_gap", "skor"),
    ]
    ratings = warehouse[RATINGS].withColumnRenamed(RATINGS.key, "id_fact")
    return export_by_week(
        warehouse, ratings, members, TableStore(spark, target), "ratings"
    )


def export_choices(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the `choices` table: every selected reason joined to its four dimensions."""
    warehouse = open_warehouse(spark, source)
    members = [
        *(
            "id_multi_select",
            "id_alumni",
            "nim",
            "tahun_lulus",
            WEEK,
            "tanggal_refresh",
        ),
        *(*HIERARCHY, "kode_field", "label_pertanyaan"),
    ]
    return export_by_week(
        warehouse, warehouse[CHOICES], members, TableStore(spark, target), "choices"
    )


def coded_answers(spark: SparkSession, source: Source) -> DataFrame:
    """Return all single-choice, rating and multi-select answers in long format, for statistics packages.

    `answer_value` is the score for ratings and 1 otherwise. Answers with a null item key are excluded.
    """
    warehouse = open_warehouse(spark, source)

    def select_answers(name: str, fact: Table, dimension: Dimension) -> DataFrame:
        answered = warehouse[fact].where(F.col(dimension.foreign_key).isNotNull())
        value = "skor" if fact is RATINGS else F.lit(1)
        return answered.select(
            F.lit(name),
            "id_alumni",
            "id_waktu",
            "prodi_sk",
            dimension.foreign_key,
            value,
        )

    outcomes = [
        select_answers(dimension.role, OUTCOMES, dimension)
        for dimension in (STATUS, FIELD_FIT, LEVEL_FIT)
    ]
    answers = union_all(
        [
            *outcomes,
            select_answers("rating", RATINGS, INDICATOR),
            select_answers("choice", CHOICES, INDICATOR),
        ]
    )
    return answers.toDF(
        "source", "id_alumni", "id_waktu", "prodi_sk", "item_sk", "answer_value"
    )


def export_by_week(
    warehouse: Warehouse,
    df: DataFrame,
    members: Sequence[str],
    store: TableStore,
    name: str,
) -> DataFrame:
    """Write the requested members of every row, partitioned by snapshot week, and return the written rows.

    Facts are stored in load order, so if every dimension can be broadcast, each task writes one or two weeks with
    no shuffle. A shuffle join spreads the weeks across all tasks. In that case the rows are rebalanced by week, to
    produce few, evenly sized files, before the small dimensions add their string columns. Either way each task
    writes to few partitions, so the wide rows are written without a sort.
    """
    growing_dimensions = [
        dimension
        for dimension in get_required_dimensions(df, members)
        if dimension.table.grows
    ]
    shuffle_join_members = [
        member
        for dimension in growing_dimensions
        if not can_broadcast(
            select_dimension_members(warehouse, dimension, dimension.owned(members)),
            to=df,
        )
        for member in dimension.owned(members)
    ]
    joined = with_members(warehouse, df, [*shuffle_join_members, WEEK], probe=df)
    if shuffle_join_members:
        joined = joined.hint("rebalance", WEEK)
    denormalized = label(
        warehouse,
        joined.withColumn(WEEK_PARTITION_COLUMN, _week_partition_value(F.col(WEEK))),
        [*members, WEEK_PARTITION_COLUMN],
    )
    with store.edit() as transaction:
        return transaction.replace(
            name, denormalized, partition_by=[WEEK_PARTITION_COLUMN]
        ).drop(WEEK_PARTITION_COLUMN)


def read_week(store: TableStore, name: str, week: str) -> DataFrame:
    """Read one week of an export, using partition pruning to skip other partitions."""
    partition_filter = F.col(WEEK_PARTITION_COLUMN).eqNullSafe(
        _week_partition_value(F.lit(week))
    )
    return (
        store.read(name)
        .where(partition_filter & (F.col(WEEK) == week))
        .drop(WEEK_PARTITION_COLUMN)
    )


def _week_partition_value(week: Column) -> Column:
    """Return the week label if it is a safe directory name. Unsafe and missing labels share the null partition."""
    return F.when(week.rlike(r"^[\w-]{1,64}$"), week)
