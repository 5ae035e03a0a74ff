"""Row-level security: a caller sees only the facts of the programmes granted to them."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.model.tables import FACTS, PROGRAMMES, QUARANTINE, SUBMISSIONS, Table
from gradmart.operators.rows import explode_entries
from gradmart.sources.inline import create_local_dataframe
from gradmart.sources.warehouse import Warehouse

GRANTABLE_COLUMNS = (PROGRAMMES.business_key, *PROGRAMMES.attributes)

# Maps each principal to (programme column, value) pairs: [("jurusan", "Niaga Terapan"), ...].
Grants = Mapping[str, Sequence[tuple[str, object]]]


def get_granted_programmes(warehouse: Warehouse, grants: Grants) -> DataFrame:
    """Return one row per principal and id_prodi where any version of the programme matches a grant."""
    grant_rows = [
        (principal, column, value)
        for principal, pairs in grants.items()
        for column, value in pairs
    ]
    if unknown := {column for _, column, _ in grant_rows} - set(GRANTABLE_COLUMNS):
        raise ValueError(
            f"cannot grant by {sorted(unknown)}; use one of {', '.join(GRANTABLE_COLUMNS)}"
        )
    grants_df = create_local_dataframe(
        warehouse.spark,
        [
            (principal, column, str(value))
            for principal, column, value in grant_rows
            if value is not None
        ],
        "principal string, attribute string, value string",
    )
    attributes_df = explode_entries(
        warehouse[PROGRAMMES].where(F.col("id_prodi").isNotNull()),
        ["id_prodi"],
        (
            {"attribute": F.lit(column), "value": F.col(column).cast("string")}
            for column in GRANTABLE_COLUMNS
        ),
    )
    return (
        attributes_df.join(grants_df, ["attribute", "value"])
        .select("principal", "id_prodi")
        .distinct()
    )


def get_visible_versions(warehouse: Warehouse, grants: Grants) -> DataFrame:
    """Return one row per principal and prodi_sk, covering current and historical versions of granted programmes."""
    versions_df = warehouse[PROGRAMMES].join(
        get_granted_programmes(warehouse, grants), "id_prodi"
    )
    return versions_df.select("principal", PROGRAMMES.key)


def scoped(
    warehouse: Warehouse, grants: Grants, principals: str | Iterable[str]
) -> Warehouse:
    """Return a view of the warehouse restricted to the facts and submissions that the principals may access.

    Facts on expired versions of a granted programme stay visible. Facts without a known programme are
    always hidden, and a principal without grants sees no facts. Dimensions are not restricted.
    """
    principal_names = [principals] if isinstance(principals, str) else principals
    allowed_df = get_granted_programmes(
        warehouse, {name: grants.get(name, ()) for name in principal_names}
    )
    versions_df = warehouse[PROGRAMMES].join(allowed_df, "id_prodi", "left_semi")

    def read_table(table: Table) -> DataFrame:
        df = warehouse[table]
        if table in FACTS:
            return df.join(versions_df, "prodi_sk", "left_semi").select(*df.columns)
        if table in (SUBMISSIONS, QUARANTINE):
            return df.join(allowed_df, "id_prodi", "left_semi").select(*df.columns)
        return df

    scoped_warehouse = warehouse.derived(read_table)
    scoped_warehouse.restricted = True
    return scoped_warehouse
