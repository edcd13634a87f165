"""Test CLI commands in the shared Spark session, and cross-session persistence in subprocesses."""

import os
import subprocess
import sys
from datetime import date, datetime
from pathlib import Path

import pytest

import tallyhouse
from tallyhouse import cli
from tallyhouse.registry import discover_queries
from tallyhouse.sources.csv_exports import read_csv
from tallyhouse.sources.tables import ANSWERS, NAMES, RESPONSES
from tests.support.awkward import make_forecast_body
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.tables import add_input_file, create_df, write_files

ANSWER_ROWS = [
    (1, datetime(2024, 3, 1), 10, 5, "a,b"),
    (2, datetime(2024, 3, 2), 0, None, None),
]


@pytest.fixture(autouse=True)
def use_the_test_session(monkeypatch, spark):
    monkeypatch.setattr(
        cli.commands, "build_session", lambda settings, metastore: spark
    )


@pytest.fixture
def command(warehouse):
    """Provide a function that runs a CLI command on the test warehouse and returns its exit code."""
    warehouse_args = ["--warehouse", warehouse.root, "--database", warehouse.database]
    return lambda *args: cli.main([*map(str, args), *warehouse_args])


def test_list_describes_every_query(capsys):
    assert cli.main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )


def test_run_validates_and_applies_query_parameters(spark, tmp_path, awkward_dir):
    args = [
        "run",
        "forecast_as_of",
        "--data",
        awkward_dir,
        "--output",
        str(tmp_path / "out"),
    ]
    assert cli.main([*args, "--set", "misspelt=1"]) == 1
    assert cli.main([*args, "--set", "moment=yesterday"]) == 1
    assert cli.main([*args, "--set", "moment=2024-02-27T00:00"]) == 0
    max_date_df = spark.read.parquet(str(tmp_path / "out")).selectExpr(
        "max(created_date)"
    )
    assert collect_rows(max_date_df) == [(datetime(2024, 2, 27),)]


@pytest.mark.parametrize(
    ("name", "setting"),
    [("top_users_by_gross_revenue", "k=20"), ("first_last_channel", "limit=20")],
)
def test_run_applies_row_limit(spark, tmp_path, awkward_dir, name, setting):
    output_path = str(tmp_path / "out")
    assert (
        cli.main(
            [
                "run",
                name,
                "--data",
                awkward_dir,
                "--set",
                setting,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 20


def test_raw_response_ingestion_is_idempotent(command, warehouse, tmp_path):
    write_files(
        tmp_path, {"today.json": make_forecast_body(date(2024, 3, 1), range(8))}
    )
    options = [
        "--location-id",
        5,
        "--fetched-at",
        "2024-03-01T01:00",
        "--history",
        "past",
    ]
    for _ in range(2):
        assert (
            command(
                "ingest-responses", "--table", "calls", "--files", tmp_path, *options
            )
            == 0
        )
    table_names = ["calls", "weather_forecast_fullrefresh", "past"]
    assert [warehouse.table(name).read().count() for name in table_names] == [1, 7, 7]


def test_rejected_files_cause_nonzero_exit_code(command, warehouse, tmp_path):
    options = ["--table", "names", "--files", tmp_path]
    write_files(tmp_path, {"delivered_on=2024-01-01/a.csv": "name,gender\nAda,F"})
    assert command("refresh-csv", *options) == 0
    write_files(tmp_path, {"delivered_on=2024-01-08/a.csv": "name,gender\nno comma"})
    assert command("refresh-csv", *options) == 1
    assert command("append-csv", *options) == 1
    assert_rows_equal(
        warehouse.table("names").read(),
        [("Ada", "F"), ("name", "gender"), ("Ada", "F")],
    )


def test_labelled_append_to_attached_table_is_idempotent(command, warehouse, tmp_path):
    add_input_file(tmp_path / "existing", NAMES, [("Kim", "F")])
    attach_args = ["attach", "--table", "names", "--path", tmp_path / "existing"]
    assert [command(*attach_args), command(*attach_args)] == [0, 1]
    input_dir = write_files(tmp_path / "delivered", {"a.csv": "Ada,F"})
    for _ in range(2):
        assert (
            command(
                "append-csv", "--table", "names", "--files", input_dir, "--label", "1"
            )
            == 0
        )
    assert_rows_equal(warehouse.table("names").read(), [("Kim", "F"), ("Ada", "F")])


def test_backfill_facts_loads_only_selected_months(
    command, warehouse, empty_dir, awkward_dir
):
    assert (
        command("build", "session_facts", "--table", "facts", "--data", empty_dir) == 0
    )
    month_args = ["--months", "2023-01", "2024-02"]
    assert (
        command(
            "backfill-facts", "--table", "facts", "--data", awkward_dir, *month_args
        )
        == 0
    )
    months_df = warehouse.table("facts").read().select("year_month").distinct()
    assert_rows_equal(months_df, [("2023-01",), ("2024-02",)])


def test_rotate_promotes_bulk_loaded_staging_table(command, warehouse, tmp_path):
    write_files(tmp_path, {"part.csv": '1,2024-03-01 00:00:00,10,5,"a,b"\nno record\n'})
    load_args = ["bulk-load", "--table", "answers_incoming", "--files", tmp_path]
    assert command(*load_args, "--strict") == 1
    assert command(*load_args) == 0
    assert command("rotate", "--table", "answers") == 0
    assert command("compact", "--table", "answers") == 0
    assert_rows_equal(warehouse.table("answers").read(), ANSWER_ROWS[:1])


def test_published_summary_can_be_backfilled(command, warehouse, tmp_path, capsys):
    add_input_file(tmp_path / "answers", ANSWERS, ANSWER_ROWS)
    job_args = ["--jobs", "nps_summary_refresh", "--answers", tmp_path / "answers"]
    assert command("daily", "--label", "1", *job_args) == 0
    assert command("daily", "--label", "1", "--jobs", "forecast_incremental") == 1

    summary = warehouse.table("nps_summary")
    write_files(
        tmp_path,
        {"zeros.sql": f"SELECT date, 0D AS nps_score FROM {summary.full_name}"},
    )
    assert (
        command(
            "publish", "--table", summary.name, "--sql-file", tmp_path / "zeros.sql"
        )
        == 0
    )
    assert command("backfill-nps", "--first", "2024-03-02", "--last", "2024-03-09") == 0
    assert_rows_equal(summary.read(), [("2024-03-01", 0.0), ("2024-03-02", -1.0)])
    assert command("unused-folders") == 0
    assert len(capsys.readouterr().out.splitlines()) == 1


def test_built_table_can_be_exported_to_csv(
    command, warehouse, tmp_path, awkward_dir, capsys
):
    assert (
        command("build", "clean_sessions", "--table", "clean", "--data", awkward_dir)
        == 0
    )
    assert command("export-csv", "--table", "clean", "--to", tmp_path) == 0
    table_df = warehouse.table("clean").read()
    export_dir = capsys.readouterr().out.strip()
    assert_rows_equal(
        read_csv(warehouse.spark, export_dir, table_df.schema), collect_rows(table_df)
    )


def test_merge_answers_supports_partitioned_jdbc_reads(spark, command, warehouse):
    url = f"jdbc:derby:memory:{warehouse.database}"
    create_df(spark, ANSWERS, ANSWER_ROWS).write.jdbc(f"{url};create=true", "nps")
    source_args = ["--answers", url, "--jdbc-slices", "id:1:3:2"]
    assert command("merge-answers", "--table", "copy", *source_args) == 0
    assert_rows_equal(
        warehouse.table("copy").read(), [(*row, "inserted") for row in ANSWER_ROWS]
    )


def test_stream_processes_inbox_files(command, warehouse, tmp_path):
    add_input_file(tmp_path / "nps", ANSWERS, ANSWER_ROWS)
    path_args = ["--inbox", tmp_path, "--checkpoint", tmp_path / "checkpoint"]
    assert command("stream", "daily_nps", "--table", "scores", *path_args) == 0
    assert_rows_equal(
        warehouse.table("scores").read(),
        [("2024-03-01", 1, 1.0), ("2024-03-02", 1, -1.0)],
    )


def test_new_process_resumes_partially_failed_run(tmp_path):
    def run_daily_loads():
        command_line = (
            "daily --label 1 --warehouse tables --responses responses --answers answers"
        )
        return subprocess.run(
            [sys.executable, "-m", "tallyhouse", *command_line.split()],
            cwd=tmp_path,
            env={**os.environ, "PYTHONPATH": str(Path(tallyhouse.__file__).parents[1])},
            capture_output=True,
            text=True,
            timeout=600,
        )

    body = make_forecast_body(date(2024, 3, 1), range(7))
    add_input_file(
        tmp_path / "responses", RESPONSES, [(1, 1, datetime(2024, 3, 1), body)]
    )
    failed_run = run_daily_loads()
    assert "These jobs failed: nps_summary_refresh\n" in failed_run.stderr
    assert failed_run.returncode == 1

    add_input_file(tmp_path / "answers", ANSWERS, ANSWER_ROWS)
    resumed_run = run_daily_loads()
    assert resumed_run.returncode == 0, resumed_run.stderr
    assert "Run 1 has loaded weather_forecast already" in resumed_run.stderr
    assert "Committed `tallyhouse`.`nps_summary`" in resumed_run.stderr
