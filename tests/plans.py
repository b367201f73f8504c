"""Helpers for inspecting Spark's executed plans and task metrics."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


@dataclass
class WorkloadMetrics:
    jobs: int = 0
    rows_read: int = 0
    rows_shuffled: int = 0
    most_task_bytes: int = 0
    most_task_rows: int = 0


@contextmanager
def measured_work(spark: SparkSession, folder: Path) -> Iterator[WorkloadMetrics]:
    """Collect Spark job and task metrics for a ``with`` block.

    The metrics are populated after the block exits, from an event log written to ``folder``, which must not exist yet.
    """
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    metrics = WorkloadMetrics()
    folder.mkdir(parents=True)
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_text().splitlines()):
        metrics.jobs += event["Event"] == "SparkListenerJobStart"
        if task_metrics := event.get("Task Metrics"):
            metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
            metrics.rows_shuffled += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics.most_task_bytes = max(
                metrics.most_task_bytes, task_metrics["Peak Execution Memory"]
            )
            metrics.most_task_rows = max(
                metrics.most_task_rows,
                task_metrics["Shuffle Read Metrics"]["Total Records Read"],
            )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan as a string."""
    return _execute_plan(df).toString()


def count_join_output_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of rows output by all joins in its plan."""
    joins = (
        node
        for node in _iter_plan_nodes(_execute_plan(df))
        if "Join" in node.nodeName()
    )
    return sum(join.metrics().apply("numOutputRows").value() for join in joins)


def _execute_plan(df: DataFrame):
    fresh_df = df.select("*")
    fresh_df.collect()
    plan = fresh_df._jdf.queryExecution().executedPlan()
    return plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan


def _iter_plan_nodes(plan):
    yield plan
    if plan.nodeName().endswith("QueryStage"):
        yield from _iter_plan_nodes(plan.plan())
    children = plan.children()
    for index in range(children.size()):
        yield from _iter_plan_nodes(children.apply(index))
