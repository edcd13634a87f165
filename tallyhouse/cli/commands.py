"""CLI command handlers. Each handler's docstring is used as the command's help text."""

from __future__ import annotations

import inspect
import os
from argparse import Namespace
from typing import get_args, get_type_hints

from pyspark.sql import SparkSession

from tallyhouse.loads import bulk, daily, deliveries, forecasts, marts, nps
from tallyhouse.registry import Query, discover_queries
from tallyhouse.session import build_session
from tallyhouse.sources import csv_exports, csv_files, saved_responses, text_lines
from tallyhouse.sources.jdbc import JdbcTable
from tallyhouse.sources.tables import ANSWERS, SESSION_LOG, read_tables
from tallyhouse.streaming.jobs import STREAM_JOBS
from tallyhouse.warehouse import Batch, Table, Warehouse
from tallyhouse.warehouse.rotation import promote_table

# Read JDBC credentials from the environment so they never appear in a process listing.
JDBC_LOGIN_VARIABLES = {
    "user": "TALLYHOUSE_JDBC_USER",
    "password": "TALLYHOUSE_JDBC_PASSWORD",
}


class CommandError(Exception):
    """Raised when a command fails or only partially succeeds."""


def list_queries(args: Namespace) -> None:
    """List the reports, models and trial loads available to 'run'."""
    for name, query in discover_queries().items():
        params_help = "".join(
            f" [{key}={value}]" for key, value in _get_parameter_defaults(query).items()
        )
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}{params_help}")


def run_query(args: Namespace) -> None:
    """Run a report, model or trial load on a folder of input tables."""
    query = discover_queries()[args.name]
    parameters = _parse_parameters(query, dict(args.set))
    result_df = query(_get_session(args), args.data, **parameters)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show)


def run_daily(args: Namespace) -> None:
    """Run the daily loads. To resume an interrupted run, rerun with the same label."""
    answers_source = _get_answers_source(args)
    inputs = daily.DailyInputs(
        args.responses, answers_source, args.stage, args.zone, args.strict
    )
    reports = daily.run_daily_loads(args.jobs, inputs, _get_warehouse(args), args.label)
    if failed_jobs := [report.job for report in reports if report.error]:
        raise CommandError(f"These jobs failed: {', '.join(failed_jobs)}")


def ingest_responses(args: Namespace) -> None:
    """Archive raw weather API response files and refresh the outlook table from them."""
    archive = _get_table(args)
    responses_df = saved_responses.read_response_files(
        archive.spark, args.files, args.location_id, args.fetched_at, args.fetch_id
    )
    outlook = archive.warehouse.table(args.outlook)
    forecasts.ingest(responses_df, archive, outlook, args.zone, args.strict)
    if args.history:
        forecasts.incremental(
            responses_df, archive.warehouse.table(args.history), args.zone
        )


def build_mart(args: Namespace) -> None:
    """Build a data mart table for dashboards and downstream jobs."""
    marts.MARTS[args.mart].build(args.data, _get_table(args))


def merge_answers(args: Namespace) -> None:
    """Upsert survey answers into a replica by ID, soft-deleting those removed at the source."""
    replica = _get_table(args).declare(ANSWERS.schema)
    nps.merge_copy(nps.read_answers(replica.spark, _get_answers_source(args)), replica)


def refresh_csv(args: Namespace) -> None:
    """Overwrite a table with the latest valid delivered_on=DATE partition of plain CSV files."""
    target = _get_table(args).declare(args.columns)
    scan = text_lines.scan_lines(target.spark, args.files)
    if rejections := deliveries.refresh_from_deliveries(scan, target):
        raise CommandError(f"{len(rejections)} deliveries were refused")


def append_csv(args: Namespace) -> None:
    """Append plain CSV files to a table, accepting or rejecting each file as a whole."""
    target = _get_table(args).declare(args.columns)
    if args.label:
        target = target.once(Batch("append", args.label))
    rejected_df = deliveries.append_files(
        text_lines.read_lines(target.spark, args.files), target
    )
    if not rejected_df.isEmpty():
        raise CommandError("Some files were refused; the others have been appended")


def bulk_load(args: Namespace) -> None:
    """Overwrite a table with the valid records from headerless standard CSV files."""
    target = _get_table(args).declare(args.columns)
    bulk.bulk_load(
        csv_files.read_records(target.spark, args.files), target, args.strict
    )


def export_csv(args: Namespace) -> None:
    """Export a table to a destination as headerless standard CSV and print the output path."""
    print(csv_exports.export_csv(_get_table(args).read(), args.to))


def leftover_exports(args: Namespace) -> None:
    """List superseded and abandoned exports in a destination or staging folder."""
    for folder, state in csv_exports.list_stale_exports(
        _get_session(args), args.at
    ).items():
        print(f"{state}\t{folder}")


def publish(args: Namespace) -> None:
    """Publish a SQL query's result as a table, only if the query succeeds and returns rows."""
    _get_table(args).publish(args.sql_file.read_text(encoding="utf-8"))


def backfill_nps(args: Namespace) -> None:
    """Backfill a date range of the NPS summary from the warehouse's answers replica."""
    warehouse = _get_warehouse(args)
    replica = warehouse.table(daily.ANSWERS_TABLE)
    summary = warehouse.table(daily.SUMMARY_TABLE)
    nps.backfill_summary(replica.read(), summary, args.first, args.last)


def backfill_facts(args: Namespace) -> None:
    """Backfill the given months of the session fact table, leaving other months unchanged."""
    target = _get_table(args)
    session_dfs = read_tables(target.spark, args.data, *SESSION_LOG)
    marts.refresh_session_facts(*session_dfs, target, args.months)


def attach(args: Namespace) -> None:
    """Register existing Parquet data as a new table. The source files are never modified."""
    table = _get_table(args)
    table.attach(args.path, table.spark.read.parquet(args.path).schema)


def rotate(args: Namespace) -> None:
    """Promote TABLE_incoming to TABLE, keeping the old table as TABLE_previous."""
    live_table = _get_table(args)
    promote_table(
        live_table.companion("incoming"), live_table, live_table.companion("previous")
    )


def stream(args: Namespace) -> None:
    """Incrementally update a table from the files that have arrived since the last run."""
    job = STREAM_JOBS[args.job]
    job.run(
        args.inbox, _get_table(args), args.checkpoint, args.data, args.files_per_batch
    )


def compact(args: Namespace) -> None:
    """Compact a table to the target file size and print the file counts before and after."""
    files_before, files_after = _get_table(args).compact(args.file_mb * 1024**2)
    print(f"{files_before} files before, {files_after} after")


def unused_folders(args: Namespace) -> None:
    """List warehouse folders that are no longer referenced by any table."""
    for folder in _get_warehouse(args).unused_folders():
        print(folder)


def _get_parameter_defaults(query: Query) -> dict[str, object]:
    parameters = inspect.signature(query).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def _parse_parameters(query: Query, raw_values: dict[str, str]) -> dict[str, object]:
    """Convert each string value to the annotated type of its query parameter."""
    hints = get_type_hints(query)
    param_types = {
        name: next(iter(get_args(hints[name])), hints[name])
        for name in _get_parameter_defaults(query)
    }
    if unknown := sorted(set(raw_values) - set(param_types)):
        raise CommandError(
            f"{query.__name__} has no parameter named {', '.join(unknown)}"
        )
    parsers = {
        name: getattr(type_, "fromisoformat", type_)
        for name, type_ in param_types.items()
    }
    try:
        return {name: parsers[name](value) for name, value in raw_values.items()}
    except ValueError as error:
        raise CommandError(
            f"Cannot read a parameter of {query.__name__}: {error}"
        ) from error


def _get_answers_source(args: Namespace) -> JdbcTable | str | None:
    if not (args.answers or "").startswith("jdbc:"):
        return args.answers
    env_vars = JDBC_LOGIN_VARIABLES.items()
    credentials = {
        option: os.environ[name] for option, name in env_vars if name in os.environ
    }
    return JdbcTable(
        args.answers, args.jdbc_table, slicing=args.jdbc_slices, options=credentials
    )


def _get_session(args: Namespace, metastore: bool = False) -> SparkSession:
    return build_session(dict(args.conf), metastore)


def _get_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(_get_session(args, metastore=True), args.database, args.warehouse)


def _get_table(args: Namespace) -> Table:
    return _get_warehouse(args).table(args.table)
