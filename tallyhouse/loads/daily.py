"""Single entry point for the three daily load jobs.

Each step writes one table and records the run label in the same commit. Retrying an interrupted
run with the same label therefore skips completed steps and needs no cleanup.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhouse import scratch
from tallyhouse.loads import bulk, forecasts, nps
from tallyhouse.operators.rows import union_by_name
from tallyhouse.sources.jdbc import JdbcTable
from tallyhouse.sources.saved_responses import read_saved_responses
from tallyhouse.warehouse import Batch, Table, Warehouse

log = logging.getLogger(__name__)

OUTLOOK_TABLE = "weather_forecast_fullrefresh"
HISTORY_TABLE = "weather_forecast"
ANSWERS_TABLE = "nps_copy"
SUMMARY_TABLE = "nps_summary"


@dataclass(frozen=True)
class DailyInputs:
    """Input configuration for the daily loads. Inputs unused by the selected jobs are optional."""

    responses: str | None = None
    """The directory of saved weather responses."""
    answers: JdbcTable | str | None = None
    """The operational answers table, as a JDBC table or a Parquet path."""
    stage_root: str | None = None
    """The staging directory for CSV exports; defaults to scratch space."""
    zone: str = "UTC"
    """The time zone used to derive forecast dates."""
    strict: bool = False
    """Whether an invalid response fails its job in addition to being quarantined."""

    def read_responses(self, spark: SparkSession) -> DataFrame:
        """Read all saved weather responses."""
        if not self.responses:
            raise ValueError("No folder of weather responses was given")
        return read_saved_responses(spark, self.responses)


@dataclass
class JobReport:
    """The results of a job's steps, each identified by its target table name."""

    job: str
    loaded: list[str] = field(default_factory=list)
    skipped: list[str] = field(default_factory=list)
    failed: str | None = None
    error: Exception | None = None


def _refresh_outlook(inputs: DailyInputs, target: Table) -> None:
    forecasts.full_refresh(
        inputs.read_responses(target.spark), target, inputs.zone, inputs.strict
    )


def _merge_forecasts(inputs: DailyInputs, target: Table) -> None:
    forecasts.incremental(
        inputs.read_responses(target.spark), target, inputs.zone, inputs.strict
    )


def _copy_answers(inputs: DailyInputs, target: Table) -> None:
    stage_root = inputs.stage_root or scratch.create_scratch_dir(target.spark, "stage")
    bulk.replicate(nps.read_answers(target.spark, inputs.answers), stage_root, target)


def _publish_scores(inputs: DailyInputs, target: Table) -> None:
    nps.publish_summary(target.warehouse.table(ANSWERS_TABLE), target)


# Each job's steps in execution order, keyed by target table.
JOBS: dict[str, dict[str, Callable[[DailyInputs, Table], None]]] = {
    "forecast_full_refresh": {OUTLOOK_TABLE: _refresh_outlook},
    "forecast_incremental": {HISTORY_TABLE: _merge_forecasts},
    "nps_summary_refresh": {
        ANSWERS_TABLE: _copy_answers,
        SUMMARY_TABLE: _publish_scores,
    },
}


def run_daily_loads(
    jobs: Sequence[str], inputs: DailyInputs, warehouse: Warehouse, run_label: str
) -> list[JobReport]:
    """Run the named ``JOBS``. A failed step is reported and stops its job; other jobs continue.

    ``run_label`` identifies the run and is usually the run date.
    """
    if unknown := sorted(set(jobs) - set(JOBS)):
        raise ValueError(f"Unknown jobs {unknown}; choose from {list(JOBS)}")
    return [_run_job(job, inputs, warehouse, Batch("daily", run_label)) for job in jobs]


def get_table_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return ``(table_name, row_count)`` for each table written by the daily loads."""
    tables = [warehouse.table(name) for steps in JOBS.values() for name in steps]
    counts = (table.read().agg(lit(table.name), F.count("*")) for table in tables)
    return union_by_name(*(count.toDF("table_name", "row_count") for count in counts))


def _run_job(
    job: str, inputs: DailyInputs, warehouse: Warehouse, batch: Batch
) -> JobReport:
    report = JobReport(job)
    for name, step in JOBS[job].items():
        target = warehouse.table(name)
        try:
            if target.has_applied(batch):
                log.info("Run %s has loaded %s already", batch.label, name)
                report.skipped.append(name)
            else:
                step(inputs, target.once(batch))
                report.loaded.append(name)
        except Exception as error:
            log.exception("Job %s failed while loading %s", job, name)
            report.failed, report.error = name, error
            break
    return report
