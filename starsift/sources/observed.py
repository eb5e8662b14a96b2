"""Collect aggregate metrics with Spark's Observation API, without an extra scan or shuffle."""

from collections.abc import Callable
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, Observation

Result = TypeVar("Result")


def run_with_metrics(
    rows: DataFrame, action: Callable[[DataFrame], Result], *metrics: Column
) -> tuple[Result, list[Any]]:
    """Run `action` and return its result with the observed metric values. The action must consume all rows."""
    if not metrics:
        return action(rows), []
    observation = Observation()
    result = action(
        rows.observe(
            observation,
            *(metric.alias(f"_{index}") for index, metric in enumerate(metrics)),
        )
    )
    return result, list(observation.get.values())


def discard(rows: DataFrame) -> None:
    """Force evaluation by writing to the `noop` sink, for when only the observed metrics are needed."""
    rows.write.format("noop").mode("append").save()
