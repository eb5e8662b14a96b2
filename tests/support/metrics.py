"""Collect execution metrics for a block of code from the Spark session's status store."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    jobs: int = 0
    shuffled_rows: int = 0
    broadcast_rows: int = 0
    scans: list[dict] = field(default_factory=list)

    def scans_of(self, table) -> list[dict]:
        return [
            scan
            for scan in self.scans
            if re.search(rf"/{table.name}(/|\.parquet)", scan["description"])
        ]


def _iter_jvm_collection(collection) -> Iterator:
    iterator = collection.iterator()
    while iterator.hasNext():
        yield iterator.next()


@contextmanager
def measured(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Record the block's job count, shuffled and broadcast row counts, and file scan metrics."""
    jvm_context = spark.sparkContext._jsc.sc()
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_execution_ids(count: int) -> list[int]:
        jvm_context.listenerBus().waitUntilEmpty()
        executions = status_store.executionsList(
            max(status_store.executionsCount() - count, 0), count
        )
        return [
            execution.executionId() for execution in _iter_jvm_collection(executions)
        ]

    metrics = ExecutionMetrics()
    baseline_id = max(get_latest_execution_ids(50), default=-1)
    jobs_before = jvm_context.dagScheduler().numTotalJobs()
    yield metrics
    metrics.jobs = jvm_context.dagScheduler().numTotalJobs() - jobs_before
    for execution_id in (
        id for id in get_latest_execution_ids(100) if id > baseline_id
    ):
        totals = {
            pair._1(): pair._2()
            for pair in _iter_jvm_collection(
                status_store.executionMetrics(execution_id)
            )
        }
        for node in _iter_jvm_collection(
            status_store.planGraph(execution_id).allNodes()
        ):
            if node.name().startswith(
                ("Scan parquet", "Exchange", "BroadcastExchange")
            ):
                sum_metrics = (
                    metric
                    for metric in _iter_jvm_collection(node.metrics())
                    if metric.metricType() == "sum"
                )
                node_metrics = {
                    metric.name(): int(
                        totals.get(metric.accumulatorId(), "0").replace(",", "")
                    )
                    for metric in sum_metrics
                }
                metrics.shuffled_rows += node_metrics.get("shuffle records written", 0)
                if node.name().startswith("Broadcast"):
                    metrics.broadcast_rows += node_metrics["number of output rows"]
                if node.name().startswith("Scan"):
                    metrics.scans.append(node_metrics | {"description": node.desc()})
