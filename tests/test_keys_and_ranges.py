"""New keys are allocated from free ranges, and loads rewrite only changed key ranges. All test data is synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from gradmart import TableStore, open_warehouse, tables
from gradmart.loading.dimensions import (
    graduates_after,
    upsert_graduates,
    upsert_versions,
    versions_after,
)
from gradmart.loading.key_ranges import store_in_ranges
from gradmart.loading.weekly import load_outcome_snapshot, load_week
from gradmart.loading.working_copy import import_warehouse, rewrite
from gradmart.operators.free_keys import (
    GREATEST_KEY,
    LEAST_KEY,
    KeyRange,
    find_free_ranges,
    nth_key,
    allocate_keys,
)
from gradmart.operators.ordering import number_as_they_lie
from tests.comparing import assert_rows_equal, assert_results_equal
from tests.test_loading_snapshots import select_snapshot
from tests.warehouses import make_calendar_rows, make_submission

EXTREME_KEYS = [LEAST_KEY, GREATEST_KEY]
GRADUATES = [{"nama": f"Graduate {key}"} for key in range(1, 2_001)]
EMPLOYERS = [
    {
        "id_perusahaan": f"E{key // 2}" if key % 99 else None,
        "company_name": "Lama",
        "flag_perusahaan": key % 2 == 0,
    }
    for key in range(1_500)
]


def count_rewritten_parts(before: dict, after: dict) -> int:
    return len(before.items() - after.items())


def test_free_ranges_exclude_used_keys_and_vary_by_seed(spark):
    hashed_df = (
        spark.range(200_000)
        .select(F.xxhash64("id"))
        .union(spark.range(1).select(F.explode(F.lit(EXTREME_KEYS))))
    )
    free_ranges = find_free_ranges(hashed_df)
    used_keys = hashed_df.toPandas().iloc[:, 0].sort_values().to_numpy()
    starts, ends = zip(*((start, start + size - 1) for start, size in free_ranges))
    assert (
        used_keys.searchsorted(starts) == used_keys.searchsorted(ends, "right")
    ).all()
    assert 50_000 < len(free_ranges) <= 65_537 and set(free_ranges) != set(
        find_free_ranges(hashed_df, seed=1)
    )
    assert find_free_ranges(hashed_df.limit(0)) == [(LEAST_KEY, 2**64)]


def test_key_allocation_prefers_single_positive_range_and_falls_back_to_widest(spark):
    free_ranges = [
        KeyRange(LEAST_KEY, 5),
        KeyRange(-9, 2),
        KeyRange(20, 3),
        KeyRange(GREATEST_KEY - 3, 4),
    ]
    assert allocate_keys(free_ranges, 3) == [(20, 3)]
    keys_df = spark.range(10).select(
        nth_key(F.col("id"), allocate_keys(free_ranges, 10))
    )
    assert_rows_equal(
        keys_df,
        [
            (key,)
            for key in (*range(LEAST_KEY, LEAST_KEY + 5), 20, *range(2**63 - 4, 2**63))
        ],
    )
    with pytest.raises(OverflowError):
        allocate_keys(free_ranges, 15)


def test_row_numbers_are_consecutive_across_uneven_and_empty_partitions(spark):
    numbered_df, count = number_as_they_lie(
        spark.range(0, 90, 1, 9).where("id % 7 = 0 and id div 30 != 1"), "number"
    )
    assert_rows_equal(
        numbered_df, list(zip([0, 7, 14, 21, 28, 63, 70, 77, 84], range(count)))
    )


@pytest.mark.parametrize("load", [load_outcome_snapshot, load_week])
def test_fact_load_assigns_unique_consecutive_keys_when_existing_keys_span_int64(
    spark, folder_of, target, load
):
    keys = [
        *EXTREME_KEYS,
        0,
        *(i * 0x9E3779B97F4A7C15 % 2**64 + LEAST_KEY for i in range(1, 38)),
    ]
    facts = {
        fact: [
            {fact.key: key, **dict.fromkeys(tables.GRAIN[fact], 1), "id_alumni": key}
            for key in keys
        ]
        for fact in tables.FACTS
    }
    facts[tables.OUTCOMES].append(
        {"id_fact": 5, "id_waktu": GREATEST_KEY, "perusahaan_sk": GREATEST_KEY}
    )
    submissions = [
        make_submission(1, 0, r1=4),
        make_submission(
            2, 1, perusahaan={"id_perusahaan": "E", "company_name": "Baru"}
        ),
    ]
    load(
        spark,
        folder_of(
            facts
            | {
                tables.CALENDAR: make_calendar_rows("2026-02-02"),
                tables.SUBMISSIONS: submissions,
            }
        ),
        target,
    )

    warehouse = open_warehouse(spark, target)
    assert (
        select_snapshot(warehouse, tables.OUTCOMES, ["id_alumni"]).count()
        == len(keys) + 1
    )
    employed_df = select_snapshot(warehouse, tables.OUTCOMES, ["company_name"]).dropna()
    assert_rows_equal(employed_df, [("Baru",)] if load is load_week else [])
    for fact in tables.FACTS if load is load_week else [tables.OUTCOMES]:
        stored_keys = [key for (key,) in warehouse[fact].select(fact.key).collect()]
        new_keys = set(stored_keys) - {row[fact.key] for row in facts[fact]}
        assert len(stored_keys) == len(facts[fact]) + len(new_keys) and max(
            new_keys
        ) - min(new_keys) + 1 == len(new_keys)


def test_small_load_rewrites_only_affected_partitions(spark, folder_of, target):
    submissions = [
        make_submission(
            1,
            700,
            nama="Renamed",
            perusahaan={"id_perusahaan": "E40", "company_name": "Baru"},
        ),
        make_submission(
            2,
            1_400,
            nama="Graduate 1400",
            perusahaan={"id_perusahaan": "E700", "company_name": "Lama"},
        ),
        make_submission(3, 2_001, nama="New"),
    ]
    rows = {
        tables.CALENDAR: make_calendar_rows("2026-02-02"),
        tables.GRADUATES: GRADUATES,
        tables.EMPLOYERS: EMPLOYERS,
    }
    source = open_warehouse(spark, folder_of(rows | {tables.SUBMISSIONS: submissions}))
    store = TableStore(spark, target)
    import_warehouse(source, store)
    before = store.latest()
    load_week(spark, source, target)

    warehouse = open_warehouse(spark, target)
    submissions_df = source[tables.SUBMISSIONS]
    expected = {
        tables.GRADUATES: (
            2,
            graduates_after(source[tables.GRADUATES], submissions_df),
        ),
        tables.EMPLOYERS: (
            1,
            versions_after(
                source[tables.EMPLOYERS],
                submissions_df,
                len(EMPLOYERS),
                tables.EMPLOYERS,
            ),
        ),
    }
    for table, (expected_rewrites, expected_df) in expected.items():
        assert len(before.parts(table.name)) > 10
        assert (
            count_rewritten_parts(
                before.parts(table.name), store.latest().parts(table.name)
            )
            == expected_rewrites
        )
        assert_results_equal(warehouse[table], expected_df.select(*table.columns))


def test_oversized_range_is_split_and_overwritten_table_is_repartitioned(
    spark, folder_of, target
):
    submissions = [make_submission(key, key, nama="New") for key in range(3_000, 9_000)]
    source = open_warehouse(
        spark, folder_of({tables.GRADUATES: GRADUATES, tables.SUBMISSIONS: submissions})
    )
    table_name = tables.GRADUATES.name
    submissions_df = source[tables.SUBMISSIONS]
    expected_df = graduates_after(source[tables.GRADUATES], submissions_df)
    with TableStore(spark, target).edit() as transaction:
        store_in_ranges(transaction, tables.GRADUATES, source[tables.GRADUATES])
        before = transaction.parts(table_name)
        assert_results_equal(upsert_graduates(transaction, submissions_df), expected_df)
        after = transaction.parts(table_name)
        assert count_rewritten_parts(before, after) == 1 and len(after) > len(before)
        assert (
            upsert_graduates(transaction, submissions_df)
            .where("action != 'unchanged'")
            .isEmpty()
        )
        assert transaction.parts(table_name) == after

        rewrite(transaction, tables.GRADUATES, source[tables.GRADUATES])
        upsert_graduates(transaction, submissions_df)
        assert len(transaction.parts(table_name)) > 10
        assert_results_equal(transaction.read(table_name), expected_df.drop("action"))


def test_all_versions_of_a_business_key_share_one_partition(spark, folder_of, target):
    submissions = [
        make_submission(key, 1, perusahaan={"id_perusahaan": f"E{key}"})
        for key in range(0, 900, 3)
    ]
    source = open_warehouse(
        spark, folder_of({tables.EMPLOYERS: EMPLOYERS, tables.SUBMISSIONS: submissions})
    )
    table = tables.EMPLOYERS
    upsert_args = (source[tables.SUBMISSIONS], len(EMPLOYERS))
    with TableStore(spark, target).edit() as transaction:
        store_in_ranges(transaction, table, source[table])
        versions_df = upsert_versions(
            transaction, table, *upsert_args, as_of=date(2026, 2, 9)
        )
    assert_results_equal(
        versions_df,
        versions_after(source[table], *upsert_args, table, as_of=date(2026, 2, 9)),
    )
    key_files_df = (
        transaction.read(table.name)
        .select(table.business_key, F.input_file_name())
        .distinct()
    )
    assert (
        key_files_df.count()
        == key_files_df.select(table.business_key).distinct().count()
    )
