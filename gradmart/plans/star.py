"""Star joins that add dimension members to rows by foreign key."""

from collections.abc import Iterable, Sequence
from enum import Enum

from pyspark.sql import DataFrame

from gradmart.functions.options import option_code
from gradmart.model.dimensions import (
    DIMENSIONS,
    GRADUATE,
    OPTION_CODE,
    SNAPSHOT,
    Dimension,
    get_joinable_dimensions,
)
from gradmart.model.tables import Table, VersionedTable
from gradmart.operators.filters import Filter, combine_filters
from gradmart.operators.joins import lookup
from gradmart.operators.rows import collect_or_fail
from gradmart.operators.versions import get_current_versions, restate_versions
from gradmart.plans.snapshots import MAX_SNAPSHOTS, filter_by_snapshots
from gradmart.sources.warehouse import BUCKET_KEYS, GRADUATE_SALT, Warehouse


class Versions(Enum):
    """Which SCD Type 2 version of a programme, employer or business is joined to a fact row."""

    CURRENT = (
        "only if the fact's own version is still current; otherwise its labels are null"
    )
    AS_ANSWERED = "the version that the fact points to, current or not"
    RESTATED = "today's version of whatever the fact points to"


def get_table_rows(
    warehouse: Warehouse, table: Table, versions: Versions = Versions.CURRENT
) -> DataFrame:
    """Read a table, filtering versioned tables to their current rows unless `versions` is AS_ANSWERED."""
    df = warehouse[table]
    if isinstance(table, VersionedTable) and versions is not Versions.AS_ANSWERED:
        return get_current_versions(df, table)
    return df


def select_dimension_members(
    warehouse: Warehouse,
    dimension: Dimension,
    members: Iterable[str],
    versions: Versions = Versions.CURRENT,
) -> DataFrame:
    """Build a lookup table of the given members, with one row per foreign key value that the dimension resolves."""
    table = dimension.table
    if isinstance(table, VersionedTable) and versions is Versions.RESTATED:
        df = restate_versions(warehouse[table], table, "_stands_for")
        join_key = "_stands_for"
    else:
        df = get_table_rows(warehouse, table, versions)
        join_key = table.key
    sources = {member: dimension.members[member] for member in members}
    columns = [
        option_code("kode_field") if source == OPTION_CODE else source
        for source in sources.values()
    ]
    return df.select(join_key, *columns).toDF(dimension.foreign_key, *sources)


def get_required_dimensions(df: DataFrame, members: Iterable[str]) -> list[Dimension]:
    """Return the dimensions to join to `df` for these members. Raise ValueError for an unknown or unreachable member."""
    missing_members = _get_missing_members(df, members)
    required = [
        dimension
        for dimension in get_joinable_dimensions(df.columns)
        if dimension.owned(missing_members)
    ]
    for member in missing_members:
        owner = next(
            (dimension for dimension in DIMENSIONS if member in dimension.members), None
        )
        if owner is None:
            raise ValueError(f"unknown member {member!r}")
        if owner not in required:
            raise ValueError(
                f"member {member!r} cannot be reached: the rows have no {owner.foreign_key}"
            )
    return required


def get_source_columns(df: DataFrame, members: Sequence[str]) -> list[str]:
    """Return the columns of `df` needed to resolve these members: the members themselves, or their foreign keys."""
    existing_members = [member for member in members if member in df.columns]
    return list(
        dict.fromkeys(
            [
                *existing_members,
                *(
                    dimension.foreign_key
                    for dimension in get_required_dimensions(df, members)
                ),
            ]
        )
    )


def label(
    warehouse: Warehouse,
    df: DataFrame,
    members: Iterable[str],
    where: Sequence[Filter] = (),
    versions: Versions = Versions.CURRENT,
) -> DataFrame:
    """Join dimensions, apply the filters and select the given members, which may already be columns of `df`.

    Only referenced dimensions are joined, always with left joins: a null or unmatched key yields null members,
    and the joins never drop or duplicate rows. Filtered dimensions are joined first, then those that may need
    a shuffle, then the rest, to minimize the number and width of shuffled rows.
    """
    members = list(dict.fromkeys(members))
    df, where = _prune_snapshots(warehouse, df, where)
    filter_members = [f.member for f in where]
    df = _join_colocated_graduates(warehouse, df, [*members, *filter_members])
    missing_members = _get_missing_members(df, [*members, *filter_members])
    df = unjoined_df = _apply_member_filters(df, where, df.columns)
    for dimension in sorted(
        get_required_dimensions(df, missing_members),
        key=lambda dim: _join_priority(dim, filter_members),
    ):
        dim_members = dimension.owned(missing_members)
        dim_df = select_dimension_members(warehouse, dimension, dim_members, versions)
        df = _apply_member_filters(
            lookup(df, dim_df, [dimension.foreign_key], probe=unjoined_df, stored=True),
            where,
            dim_members,
        )
    return df.select(*members)


def with_members(
    warehouse: Warehouse,
    df: DataFrame,
    members: Iterable[str],
    versions: Versions = Versions.CURRENT,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add the given members to `df`, keeping all existing columns.

    Unlike `label`, this does not rescan the input to detect skewed keys, so it suits aggregated data. If the
    keys are still skewed, pass their source table as `probe`.
    """
    members = list(members)
    df = _join_colocated_graduates(warehouse, df, members)
    missing_members = _get_missing_members(df, members)
    for dimension in sorted(
        get_required_dimensions(df, missing_members), key=_join_priority
    ):
        dim_df = select_dimension_members(
            warehouse, dimension, dimension.owned(missing_members), versions
        )
        df = lookup(df, dim_df, [dimension.foreign_key], probe, stored=True)
    return df


def is_colocated_with_graduates(warehouse: Warehouse, df: DataFrame) -> bool:
    """Whether the rows are those of a bucketed copy, which need no shuffle to meet their graduates."""
    return warehouse.bucketed_graduates is not None and GRADUATE_SALT in df.columns


def _join_colocated_graduates(
    warehouse: Warehouse, df: DataFrame, members: Sequence[str]
) -> DataFrame:
    """In a bucketed copy the graduates are joined before any other join can move the rows."""
    if not (
        is_colocated_with_graduates(warehouse, df)
        and (graduate_members := GRADUATE.owned(_get_missing_members(df, members)))
    ):
        return df
    graduates_df = warehouse.bucketed_graduates.select(
        *BUCKET_KEYS, *map(GRADUATE.members.get, graduate_members)
    )
    # A hash join on each bucket of graduates avoids sorting the fact table.
    return df.join(
        graduates_df.toDF(*BUCKET_KEYS, *graduate_members).hint("shuffle_hash"),
        list(BUCKET_KEYS),
        "left",
    )


def _get_missing_members(df: DataFrame, members: Iterable[str]) -> list[str]:
    existing_columns = set(df.columns)
    return [member for member in members if member not in existing_columns]


def _apply_member_filters(
    df: DataFrame, where: Sequence[Filter], members: Sequence[str]
) -> DataFrame:
    """Apply only the filters that reference one of `members`."""
    applicable_filters = [f for f in where if f.member in members]
    return (
        df.where(combine_filters(applicable_filters, df.schema))
        if applicable_filters
        else df
    )


def _join_priority(dimension: Dimension, tested: Sequence[str] = ()) -> int:
    if dimension.owned(tested):
        return 1 if dimension.table.grows else 0
    return 2 if dimension.table.grows else 3


def _prune_snapshots(
    warehouse: Warehouse, df: DataFrame, where: Sequence[Filter]
) -> tuple[DataFrame, list[Filter]]:
    """Resolve calendar filters to a list of snapshot keys, so that the scan can skip all other snapshots."""
    calendar_filters = [
        f
        for f in where
        if not f.accepts_null and SNAPSHOT in get_required_dimensions(df, [f.member])
    ]
    if calendar_filters:
        calendar_df = select_dimension_members(warehouse, SNAPSHOT, SNAPSHOT.members)
        keys_df = calendar_df.where(
            combine_filters(calendar_filters, calendar_df.schema)
        ).select(SNAPSHOT.foreign_key)
        df = filter_by_snapshots(
            df, [key for (key,) in collect_or_fail(keys_df, MAX_SNAPSHOTS, "loads")]
        )
    return df, [f for f in where if f not in calendar_filters]
