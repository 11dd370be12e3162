"""Helpers for inspecting the physical plans a job executes."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class PlanNode(NamedTuple):
    """A step of a plan that ran, with its counts such as `number of output rows`."""

    name: str
    description: str
    counts: dict[str, int]


@contextmanager
def executed_nodes(spark: SparkSession) -> Iterator[list[PlanNode]]:
    """Yield a list that is populated on exit with the nodes of all plans executed in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_execution_ids() -> set[int]:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return {
            execution.executionId()
            for execution in as_java(status_store.executionsList())
        }

    previous_ids, nodes = get_execution_ids(), []
    yield nodes
    for execution_id in sorted(get_execution_ids() - previous_ids):
        entries = as_java(status_store.executionMetrics(execution_id).toList())
        metric_values = {entry._1(): entry._2().replace(",", "") for entry in entries}
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            sum_metrics = (
                metric
                for metric in as_java(node.metrics())
                if metric.metricType() == "sum"
            )
            counts = {
                metric.name(): int(metric_values.get(metric.accumulatorId(), 0))
                for metric in sum_metrics
            }
            nodes.append(PlanNode(node.name().strip(), node.desc(), counts))


def count_scanned_rows(nodes: list[PlanNode], column: str) -> int:
    """Return the total number of rows output by Parquet scans that read `column`."""
    scans = [
        node
        for node in nodes
        if node.name == "Scan parquet" and f"{column}#" in node.description
    ]
    return sum(scan.counts["number of output rows"] for scan in scans)


def count_shuffled_rows(nodes: list[PlanNode]) -> int:
    """Return the total number of shuffle records written by all exchanges."""
    return sum(node.counts.get("shuffle records written", 0) for node in nodes)
