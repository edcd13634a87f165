"""Test the physical plan properties that determine how the core queries scale."""

import re

import pytest
from pyspark.sql.functions import explode, lit, nullif

from tallyhouse.operators.hot_keys import HOT_KEY_THRESHOLD_CONF
from tallyhouse.plans import activity, channels, journeys, queries, sessions, visits
from tallyhouse.registry import discover_queries
from tallyhouse.sources.tables import (
    PAYMENTS,
    SESSION_LOG,
    SESSIONS,
    SESSION_TIMES,
    read_tables,
)
from tests.support.compare import get_final_plan, get_largest_task_share, collect_rows
from tests.support.settings import NO_BROADCAST_CONF, NO_AQE_CONF
from tests.support.work import measured_work


def make_log_with_hot_session(spark, hot_table):
    """Build the three session tables, with a third of the rows in ``hot_table`` duplicating one row."""
    columns = {
        "sessions": ["id AS userid", "'search' AS channel"],
        "times": ["TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, id) AS ts"],
        "payments": ["false AS refunded", "id AS amount"],
    }
    ids = spark.range(0, 30_000, 1, 120)
    skewed_ids = ids.selectExpr("greatest(id, 10000) AS id")
    return [
        (skewed_ids if name == hot_table else ids).selectExpr(
            "string(id) AS sessionid", *exprs
        )
        for name, exprs in columns.items()
    ]


def test_channel_summary_scans_and_shuffles_each_table_once(
    spark, configure, sample_dir
):
    configure(NO_BROADCAST_CONF)
    log = read_tables(spark, sample_dir, *SESSION_LOG)
    plan = get_final_plan(channels.channel_monthly_summary(*log))
    assert plan.count("FileScan") == plan.count("hashpartitioning(sessionid") == 3
    assert not re.search("Expand|Window|Python|Broadcast", plan)


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("monthly_active_users", (SESSIONS, SESSION_TIMES)),
        ("first_last_channel", (SESSIONS, SESSION_TIMES)),
        ("top_users_by_gross_revenue", (SESSIONS, PAYMENTS)),
        ("channel_monthly_summary", SESSION_LOG),
    ],
)
def test_reads_each_row_once_across_jobs_with_precomputed_hot_keys(
    spark, sample_dir, name, tables
):
    input_row_count = sum(
        table.count() for table in read_tables(spark, sample_dir, *tables)
    )
    sessions.read_hot_sessions(spark, sample_dir, SESSIONS, SESSION_TIMES)
    with measured_work(spark) as metrics:
        result = collect_rows(discover_queries()[name](spark, sample_dir))
    assert input_row_count <= metrics.rows_read <= input_row_count + len(result)


def test_hot_user_is_preaggregated_to_half_hour_buckets_before_window(spark):
    sessions_df = spark.range(400_000).selectExpr(
        "1L AS userid", "string(id) AS sessionid"
    )
    offset_expr = "pmod(xxhash64(sessionid, col), 90 * 86400)"
    times_df = sessions_df.select("sessionid", explode(lit([1, 2]))).selectExpr(
        "sessionid",
        f"TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, {offset_expr}) AS ts",
    )
    with measured_work(spark) as metrics:
        result = collect_rows(
            visits.user_visits(sessions_df, times_df).select("visit_no", "sessions")
        )
    assert result == [(1, 400_000)]
    session_window_rows, user_window_rows = metrics.window_rows
    assert user_window_rows == 90 * 48 and session_window_rows < 800_000 / 3


def test_bucketed_tables_avoid_shuffle_on_session_id(
    spark, configure, warehouse, sample_dir
):
    configure(NO_BROADCAST_CONF)
    names = [f"{warehouse.database}.{table.name}" for table in SESSION_LOG]
    for name, df in zip(
        names, read_tables(spark, sample_dir, *SESSION_LOG), strict=True
    ):
        df.write.bucketBy(8, "sessionid").saveAsTable(name)
    log = [spark.table(name) for name in names]
    for result in (
        channels.channel_monthly_summary(*log),
        sessions.session_facts(*log),
    ):
        assert "hashpartitioning(sessionid" not in get_final_plan(result)


def test_sessions_are_resolved_with_one_sort(spark, sample_dir):
    assert (
        get_final_plan(sessions.read_resolved_sessions(spark, sample_dir)).count(
            "Sort ["
        )
        == 1
    )


def test_daily_nps_scans_two_columns_once(spark, sample_dir):
    plan = get_final_plan(queries.daily_nps(spark, sample_dir))
    assert re.findall(r"ReadSchema: (\S+)", plan) == [
        "struct<created_at:timestamp_ntz,score:int>"
    ]


def test_first_last_channel_uses_no_window(spark, sample_dir):
    assert "Window" not in get_final_plan(queries.first_last_channel(spark, sample_dir))


def test_top_k_limits_are_applied_before_shuffle(spark, sample_dir):
    assert "TakeOrdered" in get_final_plan(
        queries.top_users_by_gross_revenue(spark, sample_dir)
    )
    per_channel_plan = get_final_plan(
        queries.top_users_per_channel_month(spark, sample_dir)
    )
    assert re.search("WindowGroupLimit .* Partial", per_channel_plan)


def test_as_of_filter_is_pushed_down_to_scan(spark, sample_dir):
    plan = get_final_plan(queries.forecast_as_of(spark, sample_dir))
    assert re.search(r"DataFilters: \[[^\]]*fetched_at#\d+ <=", plan)


def test_flattening_parses_each_body_once(spark, sample_dir):
    assert (
        get_final_plan(queries.forecast_flatten(spark, sample_dir)).count("from_json")
        == 1
    )


@pytest.mark.parametrize("hot_table", ["sessions", "times", "payments"])
@pytest.mark.parametrize("join", [sessions.monthly_sessions, sessions.session_facts])
def test_hot_session_is_distributed_across_tasks(spark, configure, join, hot_table):
    configure(NO_BROADCAST_CONF | NO_AQE_CONF | {HOT_KEY_THRESHOLD_CONF: "1000"})
    assert (
        get_largest_task_share(join(*make_log_with_hot_session(spark, hot_table))) < 0.2
    )


@pytest.mark.parametrize(
    "report",
    [activity.monthly_active_users, journeys.first_last_channel, visits.user_visits],
)
def test_salts_hot_session_id_but_not_null_id(spark, configure, report):
    configure(NO_BROADCAST_CONF | {HOT_KEY_THRESHOLD_CONF: "1000"})
    sessions_df, times_df, _ = (
        table.coalesce(4) for table in make_log_with_hot_session(spark, "sessions")
    )

    def is_salted(df):
        with measured_work(spark) as metrics:
            report(df, times_df).collect()
        return re.search(r"hashpartitioning\(sessionid#\d+, _left_salt", metrics.plans)

    assert is_salted(sessions_df)
    null_id_df = sessions_df.withColumn("sessionid", nullif("sessionid", lit("10000")))
    assert not is_salted(null_id_df)
