import os
from datetime import datetime

import pytest

from tallyhouse.loads import marts, queries
from tallyhouse.plans.sessions import read_resolved_sessions, resolve_clean_sessions
from tallyhouse.sources.tables import SESSION_LOG
from tallyhouse.sql_files import load_sql
from tallyhouse.warehouse import TableExistsError
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_final_plan,
    collect_rows,
)
from tests.support.sessions import Session, create_session_dfs, make_session_rows


def make_session_log(spark, channel, months):
    sessions = [
        Session(1, datetime(2024, month, 1), str(month), channel, [(False, 5)])
        for month in months
    ]
    return create_session_dfs(spark, make_session_rows(sessions))


def test_create_summary_reads_catalog_tables_and_fails_if_target_exists(
    spark, warehouse
):
    for table, df in zip(
        SESSION_LOG, make_session_log(spark, "search", [1]), strict=True
    ):
        warehouse.table(table.name).create(df)
    target = warehouse.table("summary")
    marts.create_channel_summary(warehouse.database, target)
    with pytest.raises(TableExistsError):
        marts.create_channel_summary(warehouse.database, target)
    assert_rows_equal(target.read(), [("2024-01", "search", 1, 1, 1.0, 5, 5)])


def test_rebuild_overwrites_facts_and_supports_partition_pruning_by_month(
    spark, warehouse
):
    target = warehouse.table("facts")
    marts.rebuild_session_facts(*make_session_log(spark, "old", [1, 2]), target)
    marts.rebuild_session_facts(*make_session_log(spark, "new", [2, 3]), target)
    assert_rows_equal(
        target.read().select("sessionid", "channel"), [("2", "new"), ("3", "new")]
    )
    assert "FileIndex(1 paths)" in get_final_plan(
        target.read().filter("year_month = '2024-03'")
    )


def test_refresh_overwrites_only_requested_month_partitions(spark, warehouse):
    target = warehouse.table("facts")
    marts.rebuild_session_facts(*make_session_log(spark, "old", [1, 2, 3]), target)
    marts.refresh_session_facts(
        *make_session_log(spark, "new", [1, 2]), target, ["2024-02", "2024-03"]
    )
    assert_rows_equal(
        target.read().select("sessionid", "channel"), [("1", "old"), ("2", "new")]
    )


def test_clean_sessions_mart_matches_resolved_log_without_shuffle(
    spark, warehouse, awkward_dir
):
    target = warehouse.table("clean")
    marts.MARTS["clean_sessions"].build(awkward_dir, target)
    stored_df = resolve_clean_sessions(target.read())
    computed_df = read_resolved_sessions(spark, awkward_dir)
    assert stored_df.dtypes == computed_df.dtypes and "Exchange" not in get_final_plan(
        stored_df
    )
    assert_rows_equal(stored_df, collect_rows(computed_df))


def test_summary_build_is_idempotent(warehouse, awkward_dir):
    target = warehouse.table("summary")
    for _ in range(2):
        marts.MARTS["channel_summary"].build(awkward_dir, target)
    assert_matches_sql(target.read(), load_sql("channel_monthly_summary"), awkward_dir)


def test_relative_data_dir_resolves_against_working_directory(spark, awkward_dir):
    summary_df = queries.channel_monthly_summary(spark, os.path.relpath(awkward_dir))
    assert_matches_sql(summary_df, load_sql("channel_monthly_summary"), awkward_dir)
