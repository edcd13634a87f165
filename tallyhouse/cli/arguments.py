"""CLI subcommand and argument definitions."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import date, datetime
from pathlib import Path

from tallyhouse.cli import commands
from tallyhouse.loads.daily import JOBS, OUTLOOK_TABLE
from tallyhouse.loads.marts import MARTS
from tallyhouse.registry import discover_queries
from tallyhouse.sources.jdbc import Slicing
from tallyhouse.sources.tables import ANSWERS, NAMES, InputTable
from tallyhouse.streaming.jobs import STREAM_JOBS

AddCommand = Callable[[str, Callable[[Namespace], None]], ArgumentParser]


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Parsing stores the selected command's function in ``handler``."""
    parser = ArgumentParser(
        prog="tallyhouse", description="Reports and table loads on Spark."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)

    def add_command(name: str, handler: Callable[[Namespace], None]) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(handler=handler)
        return _add_key_value_arg(command, "--conf", "a Spark setting")

    _add_query_commands(add_command)
    _add_scheduled_commands(add_command)
    _add_csv_commands(add_command)
    _add_maintenance_commands(add_command)
    return parser


def _add_query_commands(add_command: AddCommand) -> None:
    add_command("list", commands.list_queries)

    run = add_command("run", commands.run_query)
    run.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see 'list'"
    )
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument("--output", help="new folder for the whole result, as Parquet")
    run.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )
    _add_key_value_arg(run, "--set", "a parameter of the query")


def _add_scheduled_commands(add_command: AddCommand) -> None:
    daily = _add_answers_args(
        _add_warehouse_args(add_command("daily", commands.run_daily))
    )
    daily.add_argument("--jobs", nargs="+", choices=JOBS, default=list(JOBS))
    daily.add_argument(
        "--label", required=True, help="which run this is, usually its date"
    )
    daily.add_argument("--responses", help="folder of the saved weather responses")
    daily.add_argument(
        "--zone", default="UTC", help="time zone in which forecasts are dated"
    )
    daily.add_argument(
        "--strict", action="store_true", help="fail on any unsound response"
    )
    daily.add_argument("--stage", help="folder through which CSV exports pass")

    ingest = _add_table_args(add_command("ingest-responses", commands.ingest_responses))
    ingest.add_argument(
        "--files", required=True, help="a response file, or a folder of them"
    )
    ingest.add_argument(
        "--outlook", default=OUTLOOK_TABLE, help="table of the seven-day outlook"
    )
    ingest.add_argument(
        "--history", help="a table of past forecasts to merge them into as well"
    )
    ingest.add_argument(
        "--location-id", type=int, help="the place, unless the paths name it"
    )
    ingest.add_argument(
        "--fetched-at", type=datetime.fromisoformat, help="likewise the UTC time"
    )
    ingest.add_argument(
        "--fetch-id", type=int, help="likewise the id, for a single file"
    )
    ingest.add_argument(
        "--zone", default="UTC", help="time zone in which forecasts are dated"
    )
    ingest.add_argument(
        "--strict", action="store_true", help="fail on any unsound response"
    )

    build = _add_table_args(add_command("build", commands.build_mart))
    build.add_argument("mart", choices=MARTS)
    build.add_argument("--data", required=True, help="folder of the input tables")

    publish = _add_table_args(add_command("publish", commands.publish))
    publish.add_argument(
        "--sql-file", required=True, type=Path, help="file with one SELECT"
    )

    _add_answers_args(
        _add_table_args(add_command("merge-answers", commands.merge_answers))
    )

    stream = _add_table_args(add_command("stream", commands.stream))
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--inbox", required=True, help="folder with a subfolder per input table"
    )
    stream.add_argument(
        "--checkpoint", required=True, help="the job's own checkpoint folder"
    )
    stream.add_argument(
        "--data", help="folder of the table that the stream is joined to"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="commit after this many files"
    )


def _add_csv_commands(add_command: AddCommand) -> None:
    _add_file_args(
        _add_table_args(add_command("refresh-csv", commands.refresh_csv)), NAMES
    )

    append = _add_file_args(
        _add_table_args(add_command("append-csv", commands.append_csv)), NAMES
    )
    append.add_argument(
        "--label", help="names the run, so that retrying it appends nothing twice"
    )

    bulk_load = _add_file_args(
        _add_table_args(add_command("bulk-load", commands.bulk_load)), ANSWERS
    )
    bulk_load.add_argument(
        "--strict", action="store_true", help="fail on any bad record"
    )

    export = _add_table_args(add_command("export-csv", commands.export_csv))
    export.add_argument(
        "--to", required=True, help="the address: a folder with manifest.json"
    )

    stale_exports = add_command("leftover-exports", commands.leftover_exports)
    stale_exports.add_argument(
        "--at", required=True, help="the address or staging folder"
    )


def _add_maintenance_commands(add_command: AddCommand) -> None:
    backfill_nps = _add_warehouse_args(
        add_command("backfill-nps", commands.backfill_nps)
    )
    backfill_nps.add_argument(
        "--first", required=True, type=date.fromisoformat, metavar="DATE"
    )
    backfill_nps.add_argument(
        "--last", required=True, type=date.fromisoformat, metavar="DATE"
    )

    backfill_facts = _add_table_args(
        add_command("backfill-facts", commands.backfill_facts)
    )
    backfill_facts.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    backfill_facts.add_argument("--months", required=True, nargs="+", metavar="YYYY-MM")

    attach = _add_table_args(add_command("attach", commands.attach))
    attach.add_argument("--path", required=True, help="the Parquet file or folder")

    compact = _add_table_args(add_command("compact", commands.compact))
    compact.add_argument(
        "--file-mb", type=int, default=128, help="wanted size of a file"
    )

    _add_table_args(add_command("rotate", commands.rotate))
    _add_warehouse_args(add_command("unused-folders", commands.unused_folders))


def _add_warehouse_args(command: ArgumentParser) -> ArgumentParser:
    command.add_argument(
        "--warehouse", required=True, help="folder of the tables' files"
    )
    command.add_argument(
        "--database", default="tallyhouse", help="their catalog database"
    )
    return command


def _add_table_args(command: ArgumentParser) -> ArgumentParser:
    _add_warehouse_args(command).add_argument(
        "--table", required=True, help="name of the table"
    )
    return command


def _add_answers_args(command: ArgumentParser) -> ArgumentParser:
    command.add_argument("--answers", help="JDBC URL or Parquet path of the answers")
    command.add_argument(
        "--jdbc-table", default=ANSWERS.name, help="their table in the database"
    )
    command.add_argument(
        "--jdbc-slices", type=slicing, metavar="COLUMN:LOWER:UPPER:COUNT"
    )
    return command


def _add_file_args(
    command: ArgumentParser, default_table: InputTable
) -> ArgumentParser:
    command.add_argument("--files", required=True, help="folder of the files")
    command.add_argument(
        "--columns", default=default_table.schema, help="schema of a new table"
    )
    return command


def _add_key_value_arg(
    command: ArgumentParser, flag: str, help_text: str
) -> ArgumentParser:
    command.add_argument(
        flag,
        type=key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )
    return command


def key_value(text: str) -> tuple[str, str]:
    """Parse ``KEY=VALUE``."""
    key, value = text.split("=", 1)
    return key, value


def slicing(text: str) -> Slicing:
    """Parse a JDBC partitioning spec of the form ``COLUMN:LOWER:UPPER:COUNT``."""
    column, lower_bound, upper_bound, n_partitions = text.split(":")
    return Slicing(column, int(lower_bound), int(upper_bound), int(n_partitions))
