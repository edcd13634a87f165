"""Collect input and shuffle metrics for all Spark jobs in a block, using a dedicated event log."""

import json
import tempfile
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path


@dataclass
class ExecutionMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0
    window_rows: list[int] = field(default_factory=list)
    """Row count of the largest task in each stage with a Window operator, in submission order."""
    plans: str = ""


@contextmanager
def measured_work(spark):
    """Yield an ``ExecutionMetrics`` instance that is populated when the block exits."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    metrics = ExecutionMetrics()
    log_conf = sc.getConf().set("spark.eventLog.compress", "false")
    log_conf.set("spark.eventLog.rolling.enabled", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            sc.applicationAttemptId(),
            log_uri,
            log_conf,
            sc.hadoopConfiguration(),
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        _aggregate_metrics(
            map(json.loads, Path(log_dir, "events").read_text().splitlines()), metrics
        )


def _aggregate_metrics(events, metrics):
    window_rows_by_stage = {}
    for event in events:
        if event["Event"] == "SparkListenerStageSubmitted":
            stage = event["Stage Info"]
            if any(
                '"Window"' in rdd_info.get("Scope", "")
                for rdd_info in stage["RDD Info"]
            ):
                window_rows_by_stage[stage["Stage ID"]] = []
        elif task_metrics := event.get("Task Metrics"):
            metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
            metrics.rows_shuffled += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            shuffle_rows_read = task_metrics["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            window_rows_by_stage.get(event["Stage ID"], []).append(shuffle_rows_read)
        metrics.plans += event.get("physicalPlanDescription", "")
    metrics.window_rows = list(map(max, window_rows_by_stage.values()))
