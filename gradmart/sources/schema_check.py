"""Schema validation and type coercion for stored tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
    TimestampNTZType,
)

from gradmart.functions.dates import utc_date
from gradmart.model.tables import DATE, TIMESTAMP, Table

_INTEGER_TYPES = [ByteType(), ShortType(), IntegerType(), LongType()]


class SchemaDriftError(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


def check_schema(table: Table, actual_schema: StructType) -> None:
    """Raise `SchemaDriftError` listing any declared columns that are missing or have the wrong type."""
    if mismatches := _find_schema_mismatches(table.name, table.schema, actual_schema):
        raise SchemaDriftError("; ".join(mismatches))


def conform_to_schema(table: Table, df: DataFrame) -> DataFrame:
    """Validate the schema of `df` and select the declared columns, dropping any others."""
    check_schema(table, df.schema)
    return df.select(*table.columns)


def coerce_to_schema(table: Table, df: DataFrame) -> DataFrame:
    """Like `conform_to_schema`, for external tables. Widens numeric types and converts timestamps to dates."""
    source_types = {column.name: column.dataType for column in df.schema}

    def coerce_column(name: str, target_type: DataType) -> Column:
        if (source_types[name], target_type) == (TIMESTAMP, DATE):
            return utc_date(df[name])
        if (source_types[name], target_type) == (
            TimestampNTZType(),
            DATE,
        ) or _can_coerce(source_types[name], target_type):
            return df[name].cast(target_type)
        return df[name]

    fields = [column for column in table.schema if column.name in source_types]
    return conform_to_schema(
        table,
        df.withColumns(
            {field.name: coerce_column(field.name, field.dataType) for field in fields}
        ),
    )


def _can_coerce(source_type: DataType, target_type: DataType) -> bool:
    if source_type in _INTEGER_TYPES and target_type in _INTEGER_TYPES:
        return _INTEGER_TYPES.index(source_type) <= _INTEGER_TYPES.index(target_type)
    if isinstance(source_type, DecimalType) and isinstance(target_type, DecimalType):
        integer_digits_fit = (
            source_type.precision - source_type.scale
            <= target_type.precision - target_type.scale
        )
        return integer_digits_fit and source_type.scale <= target_type.scale
    return False


def _find_schema_mismatches(
    prefix: str, expected_schema: StructType, actual_schema: StructType
) -> list[str]:
    mismatches = []
    for field in expected_schema:
        name = f"{prefix}.{field.name}"
        expected_type = field.dataType
        actual_type = (
            actual_schema[field.name].dataType
            if field.name in actual_schema.names
            else None
        )
        if actual_type is None:
            mismatches.append(f"{name} is missing")
        elif isinstance(expected_type, StructType) and isinstance(
            actual_type, StructType
        ):
            mismatches += _find_schema_mismatches(name, expected_type, actual_type)
        elif actual_type != expected_type:
            mismatches.append(
                f"{name} is {actual_type.simpleString()} but is declared {expected_type.simpleString()}"
            )
    return mismatches
