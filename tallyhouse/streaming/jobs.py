"""Registry of streaming jobs and their input tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.sources.tables import (
    ANSWER_RECORDS,
    ANSWERS,
    RESPONSES,
    SESSION_LOG,
    SESSIONS,
    SESSION_TIMES,
    InputTable,
)
from tallyhouse.streaming import answers, channels, forecasts, traffic, users, visits
from tallyhouse.streaming.batches import read_file_stream
from tallyhouse.warehouse import Table


@dataclass(frozen=True)
class StreamJob:
    """A job whose ``function`` takes its ``inputs``, a target table and a checkpoint directory."""

    function: Callable[..., None]
    inputs: tuple[InputTable, ...]
    static: InputTable | None = None
    """The input, if any, that is read as a static table instead of a stream."""

    def run(
        self,
        inbox: str,
        target: Table,
        checkpoint: str,
        data_dir: str | None = None,
        files_per_batch: int | None = None,
    ) -> None:
        """Process new files in ``inbox/TABLE_NAME``, reading any static table from ``data_dir``."""
        if self.static and not data_dir:
            raise ValueError(
                f"This job needs the data folder that holds {self.static.name}"
            )

        def read_input(table: InputTable) -> DataFrame:
            if table == self.static:
                return table.read(target.spark, data_dir)
            return read_file_stream(
                target.spark, table, f"{inbox}/{table.name}", files_per_batch
            )

        self.function(*map(read_input, self.inputs), target, checkpoint)


STREAM_JOBS = {
    "forecast_incremental": StreamJob(forecasts.merge_forecasts, (RESPONSES,)),
    "forecast_full_refresh": StreamJob(forecasts.refresh_outlook, (RESPONSES,)),
    "staged_csv_load": StreamJob(answers.load_records, (ANSWER_RECORDS,)),
    "daily_nps": StreamJob(answers.keep_daily_nps, (ANSWERS,)),
    "channel_monthly_summary": StreamJob(channels.keep_channel_summary, SESSION_LOG),
    "monthly_active_users": StreamJob(
        users.keep_monthly_active_users, (SESSIONS, SESSION_TIMES), SESSIONS
    ),
    "first_last_channel": StreamJob(
        users.keep_first_last_channel, (SESSIONS, SESSION_TIMES), SESSION_TIMES
    ),
    "user_visits": StreamJob(
        visits.keep_user_visits, (SESSIONS, SESSION_TIMES), SESSIONS
    ),
    "hourly_traffic": StreamJob(
        traffic.keep_hourly_traffic, (SESSIONS, SESSION_TIMES), SESSIONS
    ),
}
