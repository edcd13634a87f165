"""Conform DataFrames to the schema of their target table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructField, StructType

_DEFAULT_METADATA_KEYS = ("CURRENT_DEFAULT", "EXISTS_DEFAULT")


def with_defaults(schema: StructType, **defaults: str) -> StructType:
    """Return ``schema`` with a constant SQL expression as the default for each named column."""
    fields = {field.name: field for field in schema}
    for name, default in defaults.items():
        metadata = dict.fromkeys(_DEFAULT_METADATA_KEYS, default)
        fields[name] = StructField(name, schema[name].dataType, metadata=metadata)
    return StructType(list(fields.values()))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Return ``df`` with exactly the columns and types of ``schema``, matched by name.

    Missing columns get their declared default, or null if they have none. Explicit nulls are
    preserved. Columns not in the schema raise an error instead of being silently dropped.
    """
    input_columns = set(df.columns)
    if unknown_columns := input_columns - set(schema.names):
        raise ValueError(
            f"The table has no column named {', '.join(sorted(unknown_columns))}"
        )
    defaults = {
        field.name: expr(field.metadata.get("CURRENT_DEFAULT", "NULL"))
        for field in schema
        if field.name not in input_columns
    }
    return df.withColumns(defaults).select(
        *(col(field.name).cast(field.dataType) for field in schema)
    )
