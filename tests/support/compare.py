"""Compare a DataFrame with expected rows or with the result of a reference SQL query in DuckDB."""

import math

import duckdb
from pyspark.sql.functions import spark_partition_id

from tallyhouse.sources.tables import ALL_TABLES


def collect_rows(df):
    """Collect rows as tuples, using Arrow to avoid converting timestamps to the local time zone."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def run_sql(sql, data_dir):
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for table in ALL_TABLES:
            conn.execute(f"CREATE VIEW {table.name} AS FROM '{table.path(data_dir)}'")
        relation = conn.sql(sql)
        return list(relation.columns), relation.fetchall()


def assert_rows_equal(df, expected):
    """Assert that rows and duplicate counts match, ignoring order and floating-point rounding."""
    actual, expected = (
        sorted(rows, key=_sort_key) for rows in (collect_rows(df), expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, sql, data_dir):
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns, f"{df.columns} are not {columns}"
    assert_rows_equal(df, expected)


def get_final_plan(df):
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.rpartition("== Initial Plan ==")[0] or plan


def get_largest_task_share(df):
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = [
        size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted


def _sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]
