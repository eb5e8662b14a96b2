"""Positions, ranks and medians in groups of any size.

A window would sort each group in one task. These operators range-partition the rows instead, so a
large group spans many tasks, and then derive offsets from its cumulative row count per partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.operators.keyed import lookup
from starsift.sources.scratch import materialize


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's zero-based `position` in its group, and the `group_size`. `order_by` must have no ties."""
    sorted_df = df.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    indexed_df = materialize(
        sorted_df.selectExpr(
            "*",
            "0 AS _all",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_keys = [*(group_by or ["_all"]), "_slice"]
    group_window = Window.partitionBy(*partition_keys[:-1])
    stats = indexed_df.groupBy(*partition_keys).agg(
        F.count("*").alias("_rows"), F.max("_serial").alias("_last")
    )
    offsets = stats.select(
        *partition_keys,
        (
            F.sum("_rows").over(group_window.orderBy("_slice")) - F.expr("_last + 1")
        ).alias("_offset"),
        F.sum("_rows").over(group_window).alias("group_size"),
    )
    return lookup(indexed_df, offsets, partition_keys).select(
        *df.columns, F.expr("_serial + _offset AS position"), "group_size"
    )


def with_ranks(
    df: DataFrame, value: Column, group_by: Sequence[str], id_col: str
) -> DataFrame:
    """Rank the rows of each group by descending `value`, starting at 1.

    Tied rows share their minimum position as `rank` and their mean position as `mean_rank`.
    """
    positioned = with_position(
        df.withColumn("_value", value), [F.desc("_value"), id_col], group_by
    )
    tie_keys = [*group_by, "_value"]
    ranks = positioned.groupBy(*tie_keys).agg(
        F.expr("min(position) + 1 AS rank"),
        F.expr("(min(position) + max(position)) / 2 + 1 AS mean_rank"),
    )
    return lookup(positioned, ranks, tie_keys).select(*df.columns, "rank", "mean_rank")


def median_by_position(value_col: str) -> Column:
    """Return an aggregate for the exact median of rows that `with_position` has ordered by `value_col`."""
    return F.expr(
        f"avg({value_col}) FILTER (WHERE abs(2 * position + 1 - group_size) <= 1)"
    )
