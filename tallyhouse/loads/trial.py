"""Temporary target tables for running loads without modifying a real warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.loads.marts import MARTS
from tallyhouse.sources.tables import InputTable
from tallyhouse.warehouse import Table, Warehouse


def make_temp_table(spark: SparkSession, name: str) -> Table:
    """Return a table handle in a new temporary warehouse, without creating the table."""
    return Warehouse.temporary(spark).table(name)


def copy_to_temp_table(spark: SparkSession, data_dir: str, source: InputTable) -> Table:
    """Return a table in a new temporary warehouse, seeded with the rows of an input table."""
    return make_temp_table(spark, source.name).attach(
        source.path(data_dir), source.schema
    )


def build_temp_mart(spark: SparkSession, data_dir: str, mart_name: str) -> DataFrame:
    """Build one of the ``MARTS`` in a new temporary warehouse and read it back."""
    target = make_temp_table(spark, mart_name)
    MARTS[mart_name].build(data_dir, target)
    return target.read()
