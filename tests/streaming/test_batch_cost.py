"""Verify that micro-batch cost scales with batch size rather than accumulated history."""

from datetime import datetime, timedelta

import pytest

from tallyhouse.sources.tables import PAYMENTS, SESSIONS, SESSION_TIMES
from tallyhouse.streaming.jobs import STREAM_JOBS
from tallyhouse.streaming.lookups import StaticTable
from tests.support.compare import assert_rows_equal
from tests.support.settings import NO_BROADCAST_CONF
from tests.support.tables import add_input_file, write_tables
from tests.support.work import measured_work

HISTORY_ROWS, STATIC_ROWS = 10_000, 100_000
ROW_FACTORIES = {
    SESSIONS: lambda n: (n % 5_000 if n % 3 else -1, f"s{n}", "search"),
    SESSION_TIMES: lambda n: (
        f"s{n}",
        datetime(2024, 1, 1) + timedelta(minutes=11 * n),
    ),
    PAYMENTS: lambda n: (f"s{n}", False, 10),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tables = {
        table: list(map(ROW_FACTORIES[table], range(STATIC_ROWS)))
        for table in (SESSIONS, SESSION_TIMES)
    }
    return write_tables(tmp_path_factory.mktemp("static"), tables)


@pytest.mark.parametrize(
    "name", [name for name, job in STREAM_JOBS.items() if SESSION_TIMES in job.inputs]
)
def test_small_batch_does_not_shuffle_history_and_scans_static_table_once(
    spark, configure, warehouse, tmp_path, data_dir, name
):
    configure(NO_BROADCAST_CONF)
    job = STREAM_JOBS[name]

    def ingest_batch(row_ids):
        for table in set(job.inputs) - {job.static}:
            add_input_file(
                tmp_path / table.name, table, list(map(ROW_FACTORIES[table], row_ids))
            )
        job.run(
            str(tmp_path),
            warehouse.table("target"),
            str(tmp_path / "checkpoint"),
            data_dir,
        )

    ingest_batch(range(HISTORY_ROWS))
    with measured_work(spark) as metrics:
        ingest_batch(range(HISTORY_ROWS - 5, HISTORY_ROWS + 5))
    assert 0 < metrics.rows_shuffled < 300
    assert metrics.rows_read < bool(job.static) * STATIC_ROWS + 4 * HISTORY_ROWS


def test_batches_too_large_to_broadcast_share_one_probe(monkeypatch, spark, data_dir):
    monkeypatch.setattr("tallyhouse.operators.joins.MAX_BROADCAST_BYTES", 0)
    sessions = StaticTable(SESSIONS.read(spark, data_dir))
    with measured_work(spark) as metrics:
        for row_id in range(3):
            batch_df = spark.sql(f"SELECT 's{row_id}' AS sessionid")
            assert_rows_equal(
                sessions.matching(batch_df).select(SESSIONS.columns),
                [ROW_FACTORIES[SESSIONS](row_id)],
            )
    assert metrics.rows_read < 4.1 * STATIC_ROWS


def test_large_batch_of_single_session_visits_shuffles_only_its_own_sessions(
    monkeypatch, spark, configure, warehouse, tmp_path, data_dir
):
    monkeypatch.setattr("tallyhouse.operators.joins.MAX_BROADCAST_BYTES", 0)
    configure(NO_BROADCAST_CONF)
    target = warehouse.table("target")

    def ingest_batch(row_ids):
        add_input_file(
            tmp_path / SESSION_TIMES.name,
            SESSION_TIMES,
            list(map(ROW_FACTORIES[SESSION_TIMES], row_ids)),
        )
        STREAM_JOBS["user_visits"].run(
            str(tmp_path), target, f"{tmp_path}/checkpoint", data_dir
        )

    ingest_batch(range(HISTORY_ROWS))
    with measured_work(spark) as metrics:
        ingest_batch(range(HISTORY_ROWS, 2 * HISTORY_ROWS))
    assert metrics.rows_shuffled < 10 * HISTORY_ROWS
    assert_rows_equal(
        target.read().groupBy("sessions").count(), [(1, 2 * HISTORY_ROWS)]
    )


def test_large_batch_does_not_shuffle_history_of_unrelated_sessions(
    monkeypatch, spark, configure, warehouse, tmp_path
):
    monkeypatch.setattr("tallyhouse.operators.joins.MAX_BROADCAST_BYTES", 0)
    configure(NO_BROADCAST_CONF)
    job = STREAM_JOBS["channel_monthly_summary"]
    target = warehouse.table("target")
    row_factories = ROW_FACTORIES | {SESSIONS: lambda n: (n % 10, f"s{n}", "search")}

    def ingest_batch(row_ids):
        for table in job.inputs:
            add_input_file(
                tmp_path / table.name, table, list(map(row_factories[table], row_ids))
            )
        job.run(str(tmp_path), target, str(tmp_path / "checkpoint"))

    ingest_batch(range(HISTORY_ROWS))
    with measured_work(spark) as metrics:
        ingest_batch(range(HISTORY_ROWS - 100, HISTORY_ROWS + 100))
    assert metrics.rows_shuffled < HISTORY_ROWS
    # Join fan-out: a session appearing twice in all three tables has its payment counted eight times.
    revenue = 10 * (HISTORY_ROWS + 8 * 100)
    assert_rows_equal(
        target.read().groupBy().sum("gross_revenue", "net_revenue"),
        [(revenue, revenue)],
    )
