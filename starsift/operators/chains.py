"""Traverse chains of linked nodes within each group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.keyed import lookup
from starsift.sources.scratch import materialize

MAX_NODES_PER_ROW = 1_000


def follow_chains(
    edges: DataFrame,
    group_cols: Sequence[str],
    max_length: int,
    max_nodes_per_row: int = MAX_NODES_PER_ROW,
) -> DataFrame:
    """Follow `node` -> `target` edges from each group's node of smallest `priority`, for up to `max_length` nodes.

    `edges` has one row per group and node. The result has one row per group: its number of `nodes`, the
    number `reached`, the `last_node`, and the stop reason in `ending`: `end` for a null target, `loop` for
    an already visited target, `missing` for a target that is not in the group, and otherwise `limit`.

    Small groups are collected into a single row and traversed there. Larger groups are first pruned with
    joins to their reachable nodes, which are few enough to traverse the same way.
    """
    edges = materialize(edges)
    groups = materialize(
        edges.groupBy(*group_cols).agg(
            F.count("*").alias("nodes"), F.min_by("node", "priority").alias("start")
        )
    )
    candidates = edges.select(*group_cols, "node", "target")
    large_groups = groups.filter(F.col("nodes") > max_nodes_per_row).select(
        *group_cols, F.col("start").alias("node")
    )
    if not large_groups.isEmpty():
        large_group_edges = candidates.join(
            large_groups.select(*group_cols), list(group_cols), "left_semi"
        )
        reachable = large_group_edges.join(
            _find_reachable_nodes(
                large_group_edges, large_groups, group_cols, max_length
            ),
            [*group_cols, "node"],
            "left_semi",
        )
        candidates = candidates.join(
            large_groups.select(*group_cols), list(group_cols), "left_anti"
        ).unionByName(reachable)

    adjacency_maps = candidates.groupBy(*group_cols).agg(
        F.expr("map_from_entries(collect_list(struct(node, target))) AS targets")
    )
    next_node = "targets[element_at(path, -1)]"
    path_sql = f"""aggregate(
        array_repeat(0, least(size(targets), {max_length}) - 1),
        array(start),
        (path, step) -> if(
            map_contains_key(targets, {next_node}) AND NOT array_contains(path, {next_node}),
            array_append(path, {next_node}),
            path))"""
    ending_sql = f"""CASE
        WHEN {next_node} IS NULL THEN 'end'
        WHEN array_contains(path, {next_node}) THEN 'loop'
        WHEN NOT map_contains_key(targets, {next_node}) THEN 'missing'
        ELSE 'limit' END"""
    paths = groups.join(adjacency_maps, list(group_cols)).withColumn(
        "path", F.expr(path_sql)
    )
    return paths.selectExpr(
        *group_cols,
        "nodes",
        "size(path) AS reached",
        "element_at(path, -1) AS last_node",
        f"{ending_sql} AS ending",
    )


def _find_reachable_nodes(
    edges: DataFrame, starts: DataFrame, group_cols: Sequence[str], hops: int
) -> DataFrame:
    """Find all nodes within `hops` edges of `starts` by pointer doubling. May return up to twice as many nodes."""
    join_keys = [*group_cols, "node"]
    visited = starts
    jumps = edges.filter("target IS NOT NULL")
    for iteration in range(hops.bit_length()):
        if iteration:
            midpoints = jumps.selectExpr(
                *group_cols, "node AS origin", "target AS node"
            )
            doubled = lookup(midpoints, jumps, join_keys, "inner")
            jumps = materialize(
                doubled.selectExpr(*group_cols, "origin AS node", "target")
            )
        next_nodes = jumps.join(visited, join_keys, "left_semi").selectExpr(
            *group_cols, "target AS node"
        )
        visited = materialize(visited.unionByName(next_nodes).distinct())
    return visited
