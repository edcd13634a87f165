"""Input table definitions. Explicit schemas avoid running a schema inference job on read."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class InputTable:
    """A table stored in a data directory as the Parquet file or directory ``NAME.parquet``."""

    name: str
    schema: str

    @property
    def columns(self) -> list[str]:
        """The column names."""
        return [column.split()[0] for column in self.schema.split(",")]

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``data_dir``."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        # limit(0) tells the optimizer the result is empty, so no Python worker is started.
        return spark.createDataFrame([], self.schema).limit(0)


# Web sessions: user and acquisition channel, timestamps, and payments.
# No key is enforced: a session may be missing from, or duplicated in, any of the three tables.
SESSIONS = InputTable(
    "user_session_channel", "userid bigint, sessionid string, channel string"
)
SESSION_TIMES = InputTable("session_timestamp", "sessionid string, ts timestamp_ntz")
PAYMENTS = InputTable(
    "session_transaction", "sessionid string, refunded boolean, amount bigint"
)
SESSION_LOG = (SESSIONS, SESSION_TIMES, PAYMENTS)
# Snapshot of the payments from when the stored session facts were built.
PAYMENTS_COPY = InputTable("session_transaction_copy", PAYMENTS.schema)

# A list of first names, and the raw lines of the CSV files that deliver new versions of it.
NAMES = InputTable("name_gender", "given_name string, gender string")
NAME_LINES = InputTable(
    "name_gender_lines", "file_id bigint, line_no int, delivered_on date, line string"
)

# Saved weather API responses, and the stored forecasts they are merged into.
RESPONSES = InputTable(
    "forecast_payloads",
    "fetch_id bigint, location_id bigint, fetched_at timestamp_ntz, body string",
)
FORECASTS = InputTable(
    "weather_forecast",
    "location_id bigint, forecast_date date, day_temp double, min_temp double, max_temp double, "
    "created_date timestamp_ntz",
)

# Net Promoter Score (NPS) survey answers: the operational table, its warehouse copy, and the
# records of an archived CSV export.
ANSWERS = InputTable(
    "nps",
    "id bigint, created_at timestamp_ntz, score int, userid bigint, feedback string",
)
ANSWERS_COPY = InputTable("nps_copy", ANSWERS.schema)
ANSWER_RECORDS = InputTable(
    "nps_staged_csv", "file_id bigint, record_no int, csv_text string"
)
# Arrival time of each answer in the operational database. Entries may be duplicated or missing.
ANSWER_ENTRIES = InputTable("nps_entry_log", "id bigint, entered_at timestamp_ntz")

ALL_TABLES = (
    *SESSION_LOG,
    PAYMENTS_COPY,
    NAMES,
    NAME_LINES,
    RESPONSES,
    FORECASTS,
    ANSWERS,
    ANSWERS_COPY,
    ANSWER_RECORDS,
    ANSWER_ENTRIES,
)


def read_tables(
    spark: SparkSession, data_dir: str, *tables: InputTable
) -> list[DataFrame]:
    """Read the given tables from ``data_dir``."""
    return [table.read(spark, data_dir) for table in tables]
