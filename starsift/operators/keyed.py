"""Deduplication, lookup joins and weighted modes by key, without collecting all of a key's rows in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.sources.scratch import materialize


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    select_fn: Callable,
    aggs: dict[str, Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    selected = df.groupBy(*keys).agg(
        select_fn(F.struct(*value_cols), F.struct(*order_by)).alias("_row"),
        *(agg.alias(name) for name, agg in aggs.items()),
    )
    return selected.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns), *aggs
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return the first row per key by `order_by`, nulls first, with optional per-key aggregates.

    This is an aggregation, so each task shuffles at most one row per key.
    """
    return _one_per_key(df, keys, order_by, F.min_by, aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggs: Column
) -> DataFrame:
    """Like `first_per_key`, but return the last row."""
    return _one_per_key(df, keys, order_by, F.max_by, aggs)


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top `n` rows of each group, numbered from 1 in `rank_col`.

    For `n` below 1,000, Spark applies the group limit both before and after the shuffle.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= n)


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup_df`, which has one row per key, using null-safe equality.

    Spark broadcasts `lookup_df` if its measured size is small. Otherwise adaptive query execution (AQE) splits
    skewed partitions, but only if the join shuffles both sides itself. Plain equality would reuse the partitioning
    of a `lookup_df` aggregated by the join key and lose that skew handling; null-safe equality does not.
    """
    aliases = {name: f"_lookup_{name}" for name in keys}
    join_condition = " AND ".join(
        f"{name} <=> {alias}" for name, alias in aliases.items()
    )
    return df.join(
        lookup_df.withColumnsRenamed(aliases), F.expr(join_condition), how
    ).drop(*aliases.values())


def weighted_mode_per_key(
    df: DataFrame,
    key: str,
    attributes: Sequence[str],
    weight_col: str,
    extra_sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the weighted mode of each attribute per key, ignoring nulls; ties go to the smallest value.

    Each attribute is resolved independently and comes with `<attribute>_values`, its distinct count.
    `weight_col` and `extra_sum_cols` are summed. Unlike `mode`, this supports weights and does not buffer
    a key's values in memory.

    Computing the mode shuffles one record per row and attribute, twice. So with several attributes, one aggregation
    first resolves the keys whose rows all agree, and `df` is read again for the keys with conflicting values.
    """
    sum_cols = list(dict.fromkeys([weight_col, *extra_sum_cols]))
    if len(attributes) == 1:
        return _aggregate_votes(df, key, attributes, weight_col, sum_cols)
    df = df.select(key, *attributes, *sum_cols)
    attribute_struct = F.struct(*attributes)
    key_stats = materialize(
        df.groupBy(key).agg(
            F.min(attribute_struct).alias("_choice"),
            (F.min(attribute_struct) == F.max(attribute_struct)).alias("_agreed"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
    )
    count_exprs = (
        f"bigint(_choice.{name} IS NOT NULL) AS {name}_values" for name in attributes
    )
    consistent_df = key_stats.filter("_agreed").selectExpr(
        key, "_choice.*", *count_exprs, *sum_cols
    )
    # Materialize the conflicting keys separately so Spark knows their size when choosing the join strategy.
    conflicting_keys = materialize(key_stats.filter("NOT _agreed").select(key))
    conflicting_df = materialize(lookup(df, conflicting_keys, [key], "left_semi"))
    return consistent_df.unionByName(
        _aggregate_votes(conflicting_df, key, attributes, weight_col, sum_cols)
    )


def _aggregate_votes(
    df: DataFrame,
    key: str,
    attributes: Sequence[str],
    weight_col: str,
    sum_cols: Sequence[str],
) -> DataFrame:
    value_totals = df.groupingSets(
        [[key, name] for name in attributes], key, *attributes
    ).agg(
        F.expr(f"grouping({attributes[0]}) = 0 AS _counted"),
        *(F.expr(f"sum({name}) AS {name}") for name in sum_cols),
    )
    mode_template = (
        "min_by({0}, struct(-{1}, {0})) FILTER (WHERE {0} IS NOT NULL) AS {0}"
    )
    return value_totals.groupBy(key).agg(
        *(F.expr(mode_template.format(name, weight_col)) for name in attributes),
        *(F.expr(f"count({name}) AS {name}_values") for name in attributes),
        *(
            F.expr(f"sum({name}) FILTER (WHERE _counted) AS {name}")
            for name in sum_cols
        ),
    )
