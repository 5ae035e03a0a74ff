"""Tests that every job with a reference SQL query returns the same results as that query."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from gradmart.catalogue import JOBS
from gradmart.model.tables import CALENDAR
from gradmart.sql_files import get_job_sql
from tests.comparing import assert_results_equal, run_sql
from tests.warehouses import LARGE_DATA_SETTINGS, make_calendar_rows, write_warehouse

# Spark settings per warehouse fixture. The dirty warehouse forces shuffle joins and uses a non-UTC time zone.
WAREHOUSE_SETTINGS = {
    "sample_folder": {},
    "dirty_folder": LARGE_DATA_SETTINGS
    | {"spark.sql.session.timeZone": "Asia/Jakarta"},
    "empty_folder": {},
}


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory) -> str:
    """Create a warehouse with no facts or submissions, only the snapshot date that a load requires."""
    return write_warehouse(
        tmp_path_factory.mktemp("empty"), {CALENDAR: make_calendar_rows("2026-02-02")}
    )


@pytest.fixture(scope="module")
def comparisons(request, spark) -> dict[tuple[str, str], Future]:
    """Run the selected test cases concurrently, since a single small job leaves most cores idle."""
    folders = {
        warehouse: request.getfixturevalue(warehouse)
        for warehouse in WAREHOUSE_SETTINGS
    }
    sessions = {warehouse: spark.newSession() for warehouse in WAREHOUSE_SETTINGS}
    for warehouse, session in sessions.items():
        for key, value in WAREHOUSE_SETTINGS[warehouse].items():
            session.conf.set(key, value)

    def assert_job_matches_sql(warehouse: str, name: str) -> None:
        job, folder = JOBS[name], folders[warehouse]
        assert_results_equal(
            job(sessions[warehouse], folder), run_sql(folder, get_job_sql(job))
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(8) as pool:
        return {
            (case["warehouse"], case["name"]): pool.submit(
                inheritable_thread_target(spark)(assert_job_matches_sql), **case
            )
            for case in cases
        }


@pytest.mark.parametrize("warehouse", WAREHOUSE_SETTINGS)
@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_job_sql(job)]
)
def test_job_matches_reference_sql(comparisons, warehouse, name):
    comparisons[warehouse, name].result()
