"""Copies and exports write fact rows without buffering them, so task memory does not grow with the row count."""

from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from gradmart import open_warehouse, tables
from gradmart.loading.bucketed import publish_bucketed_copy
from gradmart.loading.serving import publish_serving_copy, refresh_serving_copy
from gradmart.reports.exports import export_ratings
from gradmart.sources.folders import MAX_OPEN_FILES
from tests.comparing import assert_rows_equal, assert_results_equal
from tests.test_plans import get_query_plan
from tests.warehouses import LARGE_DATA_SETTINGS, make_calendar_rows

MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
WEEKS = MAX_OPEN_FILES + 4


@pytest.fixture
def long_history(spark, folder_of):
    """Return a synthetic warehouse where one graduate has ratings in more weeks than the per-task open file limit."""
    calendar_rows = make_calendar_rows(
        *(str(date(2025, 1, 6) + timedelta(weeks=week)) for week in range(WEEKS))
    )
    ratings = [
        {"id_alumni": 1, "id_waktu": week + 1, "skor": 3} for week in range(WEEKS)
    ]
    rows = {
        tables.CALENDAR: calendar_rows,
        tables.GRADUATES: [{"tahun_lulus": "2024"}],
        tables.RATINGS: ratings,
    }
    return open_warehouse(spark, folder_of(rows))


@pytest.fixture
def sorts(monkeypatch) -> list[bool]:
    """Record whether each partitioned write of ratings needs a sort, due to a join or the concurrent writer limit."""
    sort_flags = []
    original_partition_by = DataFrameWriter.partitionBy

    def spy_partition_by(writer, *columns):
        df = writer._df
        if columns and "skor" in df.columns:
            partitions_per_task = (
                df.groupBy(F.spark_partition_id())
                .agg(F.count_distinct(*columns))
                .collect()
            )
            max_writers = int(df.sparkSession.conf.get(MAX_WRITERS_SETTING))
            sort_flags.append(
                "Sort" in get_query_plan(df)
                or any(count >= max_writers for _, count in partitions_per_task)
            )
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", spy_partition_by)
    return sort_flags


def test_bucketed_copy_is_written_without_sorting(spark, long_history, sorts):
    bucketed_copy = publish_bucketed_copy(long_history, buckets=2)
    assert sorts == [False] and spark.conf.get(MAX_WRITERS_SETTING) == "0"
    assert len(bucketed_copy.edition.read(tables.RATINGS.name).inputFiles()) == WEEKS
    assert_results_equal(
        bucketed_copy[tables.RATINGS].select(*tables.RATINGS.columns),
        long_history[tables.RATINGS],
    )


def test_serving_copy_joins_and_writes_facts_without_sorting(
    spark, long_history, sorts, as_if_large
):
    totals_df = publish_serving_copy(spark, long_history)
    assert sorts == [False]
    assert_rows_equal(totals_df, [(tables.RATINGS.name, "2024", None, WEEKS)])


@pytest.mark.parametrize(
    "planning", [{}, LARGE_DATA_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_export_does_not_sort_wide_rows(spark, dirty, sorts, settings, planning):
    with settings(planning):
        exported_df = export_ratings(spark, dirty)
    assert sorts == [False] and exported_df.count() == dirty[tables.RATINGS].count()


@pytest.mark.parametrize(
    "planning", [{}, LARGE_DATA_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_refresh_counts_relabelled_rows_without_sort_merge_join(
    spark, folder_of, target, settings, planning
):
    rows = {
        tables.CALENDAR: make_calendar_rows("2026-01-26"),
        tables.RATINGS: [{"id_alumni": 1, "id_waktu": 1}],
    }
    with settings(planning):
        for cohort in ("2024", "2025"):
            source = open_warehouse(
                spark, folder_of(rows | {tables.GRADUATES: [{"tahun_lulus": cohort}]})
            )
            totals_df = refresh_serving_copy(source, target)
        assert "SortMergeJoin" not in get_query_plan(totals_df)
        assert_rows_equal(
            totals_df.select("tahun_lulus", "written_rows", "relabelled_rows"),
            [("2025", 0, 1)],
        )
