"""Row-level DataFrame and Column helpers."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    octet_length,
    struct,
    to_json,
    xxhash64,
)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by a group-by on the common key replaces a full outer join with a single
    shuffle, and hot keys are aggregated on the map side instead of fanning out.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to the scan."""
    return reduce(and_, (col(column).isNotNull() for column in columns))


def null_safe_isin(column: str, values: Collection[object]) -> Column:
    """Check whether the column is in ``values``, which may include None. Never returns null."""
    non_null_values = [value for value in values if value is not None]
    return coalesce(col(column).isin(non_null_values), lit(False)) | (
        col(column).isNull() & lit(None in values)
    )


def row_hash(columns: Sequence[str]) -> Column:
    """Compute a 64-bit hash of the columns, adding null flags because ``xxhash64`` skips nulls."""
    return xxhash64(*columns, *map(isnull, columns))


def measure_json_bytes(df: DataFrame) -> int:
    """Return the rows' size in bytes as JSON. Spark's own estimate uses compressed file sizes."""
    return df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however many filters reference it.

    Predicate pushdown through ``withColumn`` inlines the expression at every reference in the
    filter. Spark cannot push a filter on a generator's output below the generator.
    """
    return df.select("*", explode(array(expr)).alias(name))
