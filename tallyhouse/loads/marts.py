"""Build the data mart tables read by downstream jobs and dashboards."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse import scratch
from tallyhouse.functions.dates import month_label
from tallyhouse.models.trends import fit_forecast_bias
from tallyhouse.operators.hot_keys import HotKeys
from tallyhouse.plans.channels import channel_monthly_summary
from tallyhouse.plans.forecasts import build_revision_history
from tallyhouse.plans.sessions import clean_sessions, resolve_sessions, session_facts
from tallyhouse.plans.sketches import build_daily_user_sketches
from tallyhouse.plans.users import user_profiles
from tallyhouse.sources.tables import (
    ANSWERS,
    RESPONSES,
    SESSION_LOG,
    SESSIONS,
    SESSION_TIMES,
    InputTable,
    read_tables,
)
from tallyhouse.warehouse import Table


def create_channel_summary(
    source_database: str, target: Table, hot_keys: HotKeys | None = None
) -> None:
    """Summarize the session tables of a catalog database into a new table; fail if it exists."""
    inputs = (
        target.spark.table(f"{source_database}.{table.name}") for table in SESSION_LOG
    )
    target.create(channel_monthly_summary(*inputs, hot=hot_keys))


def publish_channel_summary(
    sessions: DataFrame, times: DataFrame, payments: DataFrame, target: Table
) -> None:
    """Overwrite the channel summary, unless the new result is empty."""
    target.publish(channel_monthly_summary(sessions, times, payments))


def rebuild_session_facts(
    sessions: DataFrame, times: DataFrame, payments: DataFrame, target: Table
) -> None:
    """Rebuild the session fact table, partitioned by month to allow partition pruning."""
    target.rebuild(session_facts(sessions, times, payments), partition_by="year_month")


def refresh_session_facts(
    sessions: DataFrame,
    times: DataFrame,
    payments: DataFrame,
    target: Table,
    months: Sequence[str],
) -> None:
    """Recompute and overwrite only the session fact partitions for ``months`` (``yyyy-MM``)."""
    filtered_times = times.filter(month_label("ts").isin(list(months)))
    target.replace_partitions(session_facts(sessions, filtered_times, payments), months)


def rebuild_clean_sessions(
    sessions: DataFrame, times: DataFrame, payments: DataFrame, target: Table
) -> None:
    """Write one row per session, so downstream joins cannot fan out and inflate revenue."""
    target.rebuild(clean_sessions(sessions, times, payments))


def publish_user_profiles(
    sessions: DataFrame,
    times: DataFrame,
    payments: DataFrame,
    answers: DataFrame,
    target: Table,
) -> None:
    """Publish one profile row per user, unless the result is empty."""
    target.publish(user_profiles(resolve_sessions(sessions, times, payments), answers))


def add_user_sketches(sessions: DataFrame, times: DataFrame, target: Table) -> None:
    """Append daily user sketches for the sessions. Overlapping loads do not double-count users."""
    sketches = build_daily_user_sketches(sessions, times)
    target.declare(sketches.schema).append(sketches)


def rebuild_forecast_revisions(responses: DataFrame, target: Table) -> None:
    """Write every version of each forecast with its validity period."""
    target.rebuild(build_revision_history(responses))


def rebuild_forecast_bias(responses: DataFrame, target: Table) -> None:
    """Write the per-location bias coefficients used to correct future forecasts."""
    target.rebuild(fit_forecast_bias(responses))


@dataclass(frozen=True)
class Mart:
    """A mart definition: a build function called with its ``inputs`` and a target table."""

    function: Callable[..., None]
    inputs: tuple[InputTable, ...]

    @scratch.cleanup()
    def build(self, data_dir: str, target: Table) -> None:
        """Populate the target from the input tables in ``data_dir``."""
        self.function(*read_tables(target.spark, data_dir, *self.inputs), target)


MARTS = {
    "channel_summary": Mart(publish_channel_summary, SESSION_LOG),
    "session_facts": Mart(rebuild_session_facts, SESSION_LOG),
    "clean_sessions": Mart(rebuild_clean_sessions, SESSION_LOG),
    "user_profiles": Mart(publish_user_profiles, (*SESSION_LOG, ANSWERS)),
    "user_sketches": Mart(add_user_sketches, (SESSIONS, SESSION_TIMES)),
    "forecast_revisions": Mart(rebuild_forecast_revisions, (RESPONSES,)),
    "forecast_bias": Mart(rebuild_forecast_bias, (RESPONSES,)),
}
