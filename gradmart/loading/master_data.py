"""Update the dimensions sourced from master data rather than submissions: programmes and minimum wages.

The jobs start from the existing data in the table store `target`, or else from the warehouse. They are idempotent:
reapplying the same extract changes nothing.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.functions.logic import all_set
from gradmart.loading.keys_in_use import get_key_offsets
from gradmart.loading.wages import WAGE_BUSINESS_KEY, get_effective_wages
from gradmart.loading.working_copy import rewrite, working_copy
from gradmart.model.tables import (
    PROGRAMME_EXTRACTS,
    PROGRAMME_LIST,
    PROGRAMMES,
    WAGE_LIST,
    WAGES,
    Table,
)
from gradmart.operators.joins import lookup
from gradmart.operators.ordering import assign_keys
from gradmart.operators.rows import collect_or_fail, last_per_key, union_by_name
from gradmart.operators.upserts import find_inserts
from gradmart.operators.versions import (
    add_versions,
    close_versions,
    apply_full_extracts,
)
from gradmart.plans.snapshots import MAX_SNAPSHOTS
from gradmart.sources.schema_check import conform_to_schema
from gradmart.sources.warehouse import Source, Warehouse, open_warehouse


def load_programmes(
    warehouse: Warehouse, extract: DataFrame, target: str, effective_date: date
) -> DataFrame:
    """Sync the programme dimension with the registrar's full extract and return all versions.

    New, renamed or moved programmes get a version from `effective_date`, and those missing from the extract are
    closed on that date. This changes the labels of historical facts, so force a rollup refresh afterwards.
    """
    extract = _validate_master_list(extract, PROGRAMME_LIST, [PROGRAMMES.business_key])
    if extract.isEmpty():
        raise ValueError("an empty list would close every programme")
    with working_copy(warehouse, target) as txn:
        key_offset = get_key_offsets(txn, [PROGRAMMES])[PROGRAMMES]
        updates = extract.withColumn("valid_from", F.lit(effective_date))
        versions = add_versions(
            txn.read(PROGRAMMES.name), updates, PROGRAMMES, key_offset, skip_stale=False
        )
        active_keys = extract.select(
            PROGRAMMES.business_key, F.lit(True).alias("listed")
        )
        flagged = lookup(versions, active_keys, [PROGRAMMES.business_key])
        merged = close_versions(
            flagged, PROGRAMMES, F.when(~all_set("listed"), F.lit(effective_date))
        )
        return rewrite(txn, PROGRAMMES, merged.select(*versions.columns))


def load_programme_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load SCD Type 2 programme history from the registrar's extracts, tracking renames, moves, closures and reopenings.

    Each date in `raw_programmes` is a full extract, deduplicated to the last row per programme. All extracts are
    applied at once, in date order. Returns every version with `old_sk`: the stored key, or null for a new version.
    """
    warehouse = open_warehouse(spark, source)
    extracts = warehouse[PROGRAMME_EXTRACTS].withColumnRenamed(
        "extracted_on", "valid_from"
    )
    key = PROGRAMMES.business_key
    dates = [
        day
        for (day,) in collect_or_fail(
            extracts.select("valid_from").distinct(), MAX_SNAPSHOTS, "lists"
        )
    ]
    deduplicated = last_per_key(
        extracts.where(all_set(key)), [key, "valid_from"], [PROGRAMME_EXTRACTS.key]
    )
    with working_copy(warehouse, target) as txn:
        key_offset = get_key_offsets(txn, [PROGRAMMES])[PROGRAMMES]
        versions = apply_full_extracts(
            txn.read(PROGRAMMES.name), deduplicated, dates, PROGRAMMES, key_offset
        )
        return rewrite(txn, PROGRAMMES, versions)


def load_wages(warehouse: Warehouse, extract: DataFrame, target: str) -> DataFrame:
    """Insert the new or revised minimum wages from the extract and return all wages.

    A revision is inserted as a new row with a higher key, so facts keep referencing the wage they were compared
    with until `restate_wage_flags` updates them.
    """
    valid_wages = _validate_master_list(extract, WAGE_LIST, WAGE_BUSINESS_KEY).where(
        all_set("nilai_ump")
    )
    with working_copy(warehouse, target) as txn:
        key_offset = get_key_offsets(txn, [WAGES])[WAGES]
        stored = txn.read(WAGES.name)
        changes = find_inserts(
            get_effective_wages(stored), valid_wages, [*WAGE_BUSINESS_KEY, "nilai_ump"]
        )
        inserted = assign_keys(changes, WAGES.key, key_offset, WAGE_BUSINESS_KEY)
        return rewrite(
            txn,
            WAGES,
            union_by_name([stored, inserted]).fillna({"action": "unchanged"}),
        )


def _validate_master_list(
    extract: DataFrame, table: Table, key_cols: list[str]
) -> DataFrame:
    """Conform the extract to its schema and reject missing or duplicate keys. It has no ordering to deduplicate by."""
    extract = conform_to_schema(table, extract)
    invalid_key = (
        extract.groupBy(*key_cols)
        .count()
        .where((F.col("count") > 1) | ~all_set(*key_cols))
        .first()
    )
    if invalid_key:
        raise ValueError(
            f"{table.name} has an incomplete or repeated entry: {invalid_key.asDict()}"
        )
    return extract
