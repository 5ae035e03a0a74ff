"""Update the dimensions from submissions.

The `*_after` functions, `merge_studies` and `find_new_options` compute the rows to write. The `load_*` jobs write them
to the table store `target`, starting from its existing data or else from `source`. Loads are idempotent. For growing
dimensions, only the key ranges referenced by the submissions are read, and only those that change are rewritten.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.functions.dates import utc_date
from gradmart.functions.logic import all_set
from gradmart.loading.key_ranges import upsert_ranges
from gradmart.loading.keys_in_use import get_key_offsets
from gradmart.loading.submissions import (
    SUBMISSION_ORDER,
    QUESTIONS,
    STUDY_KEY,
    selected_option_key,
    get_latest_submissions,
)
from gradmart.loading.working_copy import rewrite, working_copy
from gradmart.model.tables import (
    BUSINESSES,
    EMPLOYERS,
    GRADUATES,
    QUESTIONNAIRE,
    STUDIES,
    SUBMISSIONS,
    VersionedTable,
)
from gradmart.operators.ordering import assign_keys
from gradmart.operators.rows import explode_entries, first_per_key, union_by_name
from gradmart.operators.upserts import update_matched, find_inserts
from gradmart.operators.versions import add_versions
from gradmart.sources.store import Transaction
from gradmart.sources.warehouse import Source, Warehouse, open_warehouse

# The submission struct column that holds the attributes of each SCD Type 2 dimension.
SUBMISSION_FIELD_BY_TABLE = {EMPLOYERS: "perusahaan", BUSINESSES: "wirausaha"}

# Default for standalone `load_businesses` runs, which do not read the calendar. The weekly load uses the calendar date.
DEFAULT_LOAD_DATE = date(2026, 2, 9)


def graduates_after(stored: DataFrame, submissions: DataFrame) -> DataFrame:
    """Merge the non-null values of each graduate's latest submission into `stored`, adding an `action` column."""
    details = submissions.select(*SUBMISSION_ORDER, *GRADUATES.columns)
    changes = get_latest_submissions(details, [GRADUATES.key]).select(
        *GRADUATES.columns
    )
    updated = update_matched(stored, changes, [GRADUATES.key], keep_on_null=True)
    return union_by_name([updated, find_inserts(stored, changes, [GRADUATES.key])])


def merge_studies(
    stored: DataFrame, submissions: DataFrame, keys_above: int
) -> DataFrame:
    """Return the merged further-study dimension with `old_id` and `action`. The latest submission sets the funding."""
    changes = get_latest_submissions(
        submissions.select(*SUBMISSION_ORDER, "studi_lanjut.*"), STUDY_KEY
    ).drop(*SUBMISSION_ORDER)
    updated = update_matched(stored, changes, STUDY_KEY).withColumn(
        "old_id", F.col(STUDIES.key)
    )
    inserted = assign_keys(
        find_inserts(stored, changes, STUDY_KEY), STUDIES.key, keys_above, STUDY_KEY
    )
    return union_by_name([updated, inserted]).select(
        STUDIES.key, "old_id", *STUDIES.columns[1:], "action"
    )


def find_new_options(
    stored: DataFrame, submissions: DataFrame, keys_above: int
) -> DataFrame:
    """Return the answer options missing from the questionnaire, each with the label from its earliest submission."""
    choices = (
        {
            "jenis": F.lit(kind),
            "kode_field": selected_option_key(question),
            "label": F.col(f"{question}.label"),
        }
        for question, kind in QUESTIONS.values()
    )
    submitted_options = explode_entries(submissions, SUBMISSION_ORDER, choices).where(
        all_set("kode_field")
    )
    key_cols = ["jenis", "kode_field"]
    new_options = find_inserts(
        stored,
        first_per_key(submitted_options, key_cols, SUBMISSION_ORDER),
        ["kode_field"],
    )
    return assign_keys(new_options, QUESTIONNAIRE.key, keys_above, key_cols).to(
        QUESTIONNAIRE.schema
    )


def versions_after(
    stored: DataFrame,
    submissions: DataFrame,
    keys_above: int,
    table: VersionedTable,
    as_of: date | None = None,
) -> DataFrame:
    """Apply submissions to the employers or businesses as SCD Type 2 changes; return all versions with `old_sk`.

    The latest submission per business key and day can open a version effective that day. With `as_of`, only the
    latest submission per business key is used, and it takes effect on that date.
    """
    effective_date = F.lit(as_of) if as_of else utc_date("submitted_at")
    details = submissions.select(
        *SUBMISSION_ORDER,
        f"{SUBMISSION_FIELD_BY_TABLE[table]}.*",
        effective_date.alias("valid_from"),
    )
    changes = get_latest_submissions(details, [table.business_key, "valid_from"])
    return add_versions(stored, changes, table, keys_above, skip_stale=as_of is None)


def upsert_graduates(txn: Transaction, submissions: DataFrame) -> DataFrame:
    """Upsert the graduates using `graduates_after` and return the full dimension."""
    merge_fn = partial(graduates_after, submissions=submissions)
    is_changed = F.col("action") != "unchanged"
    touched, untouched = upsert_ranges(
        txn, GRADUATES, submissions.select(GRADUATES.key), merge_fn, is_changed
    )
    return union_by_name([touched, untouched.withColumn("action", F.lit("unchanged"))])


def upsert_versions(
    txn: Transaction,
    table: VersionedTable,
    submissions: DataFrame,
    keys_above: int,
    as_of: date | None = None,
) -> DataFrame:
    """Upsert using `versions_after` and return all versions. A version is closed only when a new one supersedes it."""
    business_keys = submissions.select(
        f"{SUBMISSION_FIELD_BY_TABLE[table]}.{table.business_key}"
    )
    merge_fn = partial(
        versions_after,
        submissions=submissions,
        keys_above=keys_above,
        table=table,
        as_of=as_of,
    )
    touched, untouched = upsert_ranges(
        txn, table, business_keys, merge_fn, F.isnull("old_sk")
    )
    return union_by_name([touched, untouched.withColumn("old_sk", F.col(table.key))])


def load_graduates(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert the graduates and return the full dimension with an `action` column.

    Non-null values in a graduate's latest submission overwrite the stored ones. The `action` is
    'inserted', 'updated' or 'unchanged'.
    """
    warehouse = open_warehouse(spark, source)
    with working_copy(warehouse, target, [GRADUATES]) as txn:
        return upsert_graduates(txn, warehouse[SUBMISSIONS])


def load_further_study(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert the further-study dimension by institution and programme, and return all its rows.

    The dimension is SCD Type 1: the latest submission overwrites the funding source. Keys must match exactly, so a
    different spelling creates a new row. `old_id` is null for new rows.
    """
    warehouse = open_warehouse(spark, source)
    with working_copy(warehouse, target, [STUDIES]) as txn:
        keys_above = get_key_offsets(txn, [STUDIES])[STUDIES]
        return rewrite(
            txn,
            STUDIES,
            merge_studies(txn.read(STUDIES.name), warehouse[SUBMISSIONS], keys_above),
        )


def load_employers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load employer changes as SCD Type 2 versions effective on the submission date; return all versions.

    The latest submission per employer and day is used. If it differs from the current version, that version is closed
    and a new one is opened. Submissions no later than the newest stored version are ignored, so history is never
    rewritten. `old_sk` is null for new versions.
    """
    return _load_versioned_dimension(open_warehouse(spark, source), target, EMPLOYERS)


def load_businesses(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    load_date: date = DEFAULT_LOAD_DATE,
) -> DataFrame:
    """Load changes to graduate-owned businesses as SCD Type 2 versions effective on `load_date`; return all versions.

    Only the latest submission per business is used. If it differs from the current version, or there is none, all
    current versions are closed and exactly one is opened. `old_sk` is null for new versions.
    """
    return _load_versioned_dimension(
        open_warehouse(spark, source), target, BUSINESSES, load_date
    )


def load_new_options(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append the new status and fit options found in submissions, and return the appended rows.

    A new questionnaire edition then appears on dashboards without a code change. Existing options keep
    their keys and labels.
    """
    warehouse = open_warehouse(spark, source)
    with working_copy(warehouse, target, [QUESTIONNAIRE]) as txn:
        keys_above = get_key_offsets(txn, [QUESTIONNAIRE])[QUESTIONNAIRE]
        new_options = find_new_options(
            txn.read(QUESTIONNAIRE.name), warehouse[SUBMISSIONS], keys_above
        )
        appended = txn.put(QUESTIONNAIRE.name, f"keys-above-{keys_above}", new_options)
    return appended.select(QUESTIONNAIRE.key, "jenis", "kode_field", "label")


def _load_versioned_dimension(
    warehouse: Warehouse,
    target: str | None,
    table: VersionedTable,
    as_of: date | None = None,
) -> DataFrame:
    with working_copy(warehouse, target, [table]) as txn:
        return upsert_versions(
            txn,
            table,
            warehouse[SUBMISSIONS],
            get_key_offsets(txn, [table])[table],
            as_of,
        )
