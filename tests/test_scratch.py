"""Test that scratch data uses the shared checkpoint directory and cleanup removes only its own files."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, reflect

from tallyhouse import scratch
from tests.support.compare import collect_rows


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(10))
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert materialized_df.inputFiles() and all(
        checkpoint_dir in file for file in materialized_df.inputFiles()
    )


def test_materialized_rows_are_computed_once(spark):
    computed_at = reflect(lit("java.lang.System"), lit("nanoTime")).alias("computed_at")
    materialized_df = scratch.materialize(spark.range(10).select(computed_at))
    assert sorted(collect_rows(materialized_df)) == sorted(
        collect_rows(materialized_df)
    )


def test_cleanup_removes_only_dirs_in_its_scope_even_on_failure(spark):
    outer_dir = Path(scratch.create_scratch_dir(spark, "outer"))
    with pytest.raises(ZeroDivisionError), scratch.cleanup():
        inner_dir = Path(scratch.create_scratch_dir(spark, "inner"))
        assert inner_dir.is_dir()
        raise ZeroDivisionError
    assert outer_dir.is_dir() and not inner_dir.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
