"""Adapter for warehouses that split answer options and indicators across four dimension tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradmart.model.tables import FACTS, KEY, QUESTIONNAIRE, TEXT, Table, build_schema
from gradmart.operators.rows import union_by_name
from gradmart.sources.warehouse import Warehouse


def _table(name: str, key: str, *text_columns: str) -> Table:
    return Table(
        name,
        build_schema(**{key: KEY}, **dict.fromkeys(text_columns, TEXT)),
        grows=False,
    )


# Dimension table per `jenis` (item type). Each starts with its surrogate key, business key and label.
SPLIT_TABLES = {
    "status": _table(
        "dim_status_alumni", "status_alumni_sk", "id_status_alumni", "label"
    ),
    "bidang": _table(
        "dim_kesesuaian_bidang", "kesesuaian_bidang_sk", "id_kesesuaian_bidang", "label"
    ),
    "level": _table(
        "dim_kesesuaian_level", "kesesuaian_level_sk", "id_kesesuaian_level", "label"
    ),
    "indikator": _table(
        "dim_indikator_evaluasi",
        "id_indikator_evaluasi",
        "kode_field",
        "label_pertanyaan",
        "kategori_pertanyaan",
        "jenis_skala",
        "grup_gap",
    ),
}
_KEYS = [table.key for table in SPLIT_TABLES.values()]


def with_merged_questionnaire(source: Warehouse) -> Warehouse:
    """Return a warehouse with the four tables unioned into one questionnaire and the fact foreign keys remapped.

    The tables assign surrogate keys independently, so the keys are interleaved arithmetically to avoid collisions.
    Remapping the facts needs no join, and orphaned foreign keys remain unmatched.
    """

    def read(table: Table) -> DataFrame:
        if table is QUESTIONNAIRE:
            items_df = union_by_name(
                _to_questionnaire_items(source[dim], kind)
                for kind, dim in SPLIT_TABLES.items()
            )
            return items_df.select(*QUESTIONNAIRE.columns)
        if table in FACTS:
            return source[table].withColumns(
                {key: _remap_foreign_key(key) for key in _KEYS if key in table.columns}
            )
        return source[table]

    return source.derived(read)


def _to_questionnaire_items(df: DataFrame, kind: str) -> DataFrame:
    surrogate_key, business_key, label_column, *attribute_columns = df.columns
    return df.select(
        _item_key(surrogate_key).alias(QUESTIONNAIRE.key),
        F.lit(kind).alias("jenis"),
        F.col(business_key).alias("kode_field"),
        F.col(label_column).alias("label"),
        *attribute_columns,
    )


def _item_key(key: str) -> Column:
    return F.col(key) * len(_KEYS) + _KEYS.index(key)


def _remap_foreign_key(key: str) -> Column:
    """Remap a fact foreign key. Keys that would overflow cannot match any item and become null."""
    return F.when(
        F.try_multiply(F.col(key), F.lit(len(_KEYS))).isNotNull(), _item_key(key)
    )
