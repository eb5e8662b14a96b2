"""Assign documents to shards balanced by byte, token and row counts.

This is vector bin packing with the dot-product heuristic (Panigrahy et al., "Heuristics for Vector Bin Packing",
2011). The few heavy groups are assigned first, and the rest follow in tiers of decreasing size. Each tier is
hash-partitioned into lanes. A lane packs its groups, in a separate task, into its share of the capacity left by
earlier tiers. Tiers with larger groups use fewer lanes.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starsift.functions.arrow import register_pickle_by_value
from starsift.llm.corpus import (
    digest,
    fetch_rows,
    join_groups_salted,
    row_key,
    text_or_empty,
    word_count,
)
from starsift.operators.ordering import with_position
from starsift.sources.scratch import materialize

GROUPS_PER_LANE = 50_000

# A group is heavy if it fills at least 1/N of a shard, so each load dimension has at most N heavy groups per shard.
_HEAVY_GROUP_DIVISOR = 64
# For each row it still needs, a shard reserves this fraction of the mean byte size of the remaining rows.
_ROW_RESERVE = 0.85
_COPIES_PER_BLOCK = 1000
_LOAD_COLUMNS = ("size", "tokens", "rows")


def plan_shards(
    docs: DataFrame,
    shards: int = 16,
    group: Column | None = None,
    tokens: Column | None = None,
    spread_oversized: bool = False,
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id`, `row_key`, `size`, `tokens`, `text_crc32`, `shard` and `slot` for each input row.

    `size` is the text's UTF-8 byte length plus 1, and `tokens` defaults to the word count. Byte balance takes
    priority, with tokens and rows close behind. Slots are zero-based positions within a shard, shuffled by `seed`,
    so any contiguous range is a random sample of the shard and duplicate rows are spread out.

    Rows with the same `group` (by default the text) are co-located, whatever the group's size. A group that exceeds
    a shard's byte capacity gets a dedicated shard, and the remaining shards are balanced among themselves. With
    `spread_oversized`, the rows of such a group are split across shards instead, which balances all shards.

    A null text or group is treated as empty, and null tokens as 0. Duplicate rows and rows with null ids each get
    their own slot. Ties are broken by digest, so the plan does not depend on partitioning. Empty input produces an
    empty plan. Other columns only affect the shuffled order.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    text = text_or_empty()
    doc_stats = docs.select(
        "doc_id",
        row_key().alias("row_key"),
        digest(
            text if group is None else F.coalesce(group.cast("string"), F.lit(""))
        ).alias("group"),
        (F.octet_length(text).cast("bigint") + 1).alias("size"),
        F.coalesce(
            word_count(text) if tokens is None else tokens.cast("bigint"), F.lit(0)
        ).alias("tokens"),
        F.crc32(text).alias("text_crc32"),
    )
    rows = materialize(_with_random_keys(doc_stats, seed))
    totals = np.array(
        [total or 1 for total in rows.agg(*_load_aggregates()).first()], float
    )
    if spread_oversized:
        rows = _split_oversized(
            rows, totals[0] / shards, pieces=_HEAVY_GROUP_DIVISOR * shards
        )
    groups = materialize(rows.groupBy("group").agg(*_load_aggregates()))
    assigned = materialize(
        join_groups_salted(rows, _place(groups, totals, shards), "group", "rows", "lot")
    )
    ranked = with_position(assigned, ["lot", "row_key"], ["shard"])
    return ranked.select(
        "doc_id",
        "row_key",
        "size",
        "tokens",
        "text_crc32",
        "shard",
        F.col("position").alias("slot"),
    )


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Add `shard` and `slot` from `plan_shards` to the documents, replacing existing columns with those names."""
    return fetch_rows(plan_shards(docs, shards), docs, ["shard", "slot"])


def bin_pack(
    loads: np.ndarray, capacity: np.ndarray, future_load: np.ndarray | float = 0.0
) -> np.ndarray:
    """Assign each load, largest first, to the shard whose remaining capacity has the highest dot product with it.

    A shard is eligible if it would keep enough bytes for the rows it still needs. If none would, fall back to shards
    where the bytes fit, then to those with the most free bytes. `capacity` has one row per shard and is updated in
    place. `future_load` is the total load that will be packed into the same capacity afterwards.
    """
    assignments = np.empty(len(loads), np.int32)
    order = np.argsort(-loads.sum(axis=1), kind="stable")
    remaining_load = np.cumsum(loads[order][::-1], axis=0)[::-1] + future_load
    for item, reserve in zip(
        order, _ROW_RESERVE * remaining_load[:, 0] / remaining_load[:, 2]
    ):
        load = loads[item]
        free_bytes = capacity[:, 0] - load[0]
        fits = free_bytes >= reserve * np.maximum(capacity[:, 2] - load[2], 0)
        if not fits.any():
            fits = free_bytes >= min(free_bytes.max(), 0)
        assignments[item] = np.where(fits, capacity @ load, -np.inf).argmax()
        capacity[assignments[item]] -= load
    return assignments


def _load_aggregates() -> list[Column]:
    return [
        F.sum("size").alias("size"),
        F.sum("tokens").alias("tokens"),
        F.count("*").alias("rows"),
    ]


def _with_random_keys(rows: DataFrame, seed: int) -> DataFrame:
    """Add a pseudorandom sort key, `lot`. Duplicate rows are numbered in blocks to spread the work across tasks."""
    row_counts = rows.groupBy(rows.columns).count()
    blocks = row_counts.withColumn(
        "first", F.explode(F.sequence(F.lit(1), "count", F.lit(_COPIES_PER_BLOCK)))
    )
    copy_numbers = F.sequence(
        "first", F.least("count", F.col("first") + _COPIES_PER_BLOCK - 1)
    )
    copies = blocks.repartition("row_key", "first").withColumn(
        "copy", F.explode(copy_numbers)
    )
    return copies.select(
        *rows.columns, F.xxhash64(F.lit(seed), "row_key", "copy").alias("lot")
    )


def _pack_heavy(loads: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each load's shard and the remaining capacity. Loads above the per-shard byte target get their own shard."""
    assignments = np.full(len(loads), -1, np.int32)
    remaining_load = np.ones(len(_LOAD_COLUMNS))
    shared_shards = shards
    for item in np.argsort(-loads[:, 0], kind="stable")[: shards - 1]:
        if loads[item, 0] > remaining_load[0] / shared_shards:
            shared_shards -= 1
            assignments[item], remaining_load = (
                shared_shards,
                remaining_load - loads[item],
            )
    capacity = np.zeros((shards, len(_LOAD_COLUMNS)))
    capacity[:shared_shards] = remaining_load / shared_shards
    assignments[assignments < 0] = bin_pack(
        loads[assignments < 0], capacity[:shared_shards]
    )
    return assignments, capacity


def _split_oversized(rows: DataFrame, shard_bytes: float, pieces: int) -> DataFrame:
    """Split groups that exceed a shard's capacity by salting their keys. There are fewer such groups than shards."""
    sizes = rows.groupBy("group").agg(F.sum("size").alias("size"))
    oversized = [
        row["group"]
        for row in sizes.filter(F.col("size") > float(shard_bytes)).collect()
    ]
    salted_key = F.concat(
        "group", F.pmod("lot", F.lit(pieces)).cast("string").cast("binary")
    )
    return rows.withColumn(
        "group",
        F.when(F.col("group").isin(oversized), salted_key).otherwise(F.col("group")),
    )


def _place(groups: DataFrame, totals: np.ndarray, shards: int) -> DataFrame:
    """Return the assigned `shard` and number of `rows` of each `group`. Loads are fractions of the totals."""
    register_pickle_by_value()
    dominant_share = F.greatest(
        *(F.col(name) / float(total) for name, total in zip(_LOAD_COLUMNS, totals))
    )
    heavy_threshold = 1 / (_HEAVY_GROUP_DIVISOR * shards)
    heavy_groups = sorted(
        groups.filter(dominant_share >= heavy_threshold)
        .select("group", *_LOAD_COLUMNS)
        .collect()
    )
    assignments, capacity = _pack_heavy(_load_fractions(heavy_groups, totals), shards)
    heavy_columns = {
        "group": pa.array([bytes(row["group"]) for row in heavy_groups], pa.binary()),
        "rows": pa.array([row["rows"] for row in heavy_groups], pa.int64()),
        "shard": assignments,
    }
    assignment_dfs = [groups.sparkSession.createDataFrame(pa.table(heavy_columns))]

    # Each size class (`grade`) spans a factor of two, so there are at most a few dozen classes.
    light_groups = groups.filter(dominant_share < heavy_threshold).withColumn(
        "grade", F.floor(-F.log2(dominant_share))
    )
    sums = [F.sum(name).alias(name) for name in _LOAD_COLUMNS]
    summary = light_groups.groupBy("grade").agg(
        F.count("*").alias("groups"), F.max(dominant_share).alias("largest"), *sums
    )
    size_classes = sorted(summary.collect())
    while size_classes:
        num_classes, num_lanes = _next_tier(size_classes, shards)
        tier, size_classes = size_classes[:num_classes], size_classes[num_classes:]
        tier_groups = light_groups.filter(
            F.col("grade").between(tier[0]["grade"], tier[-1]["grade"])
        )
        tier_load, future_load = (
            _load_fractions(part, totals).sum(axis=0) for part in (tier, size_classes)
        )
        packed = _pack_lanes(
            tier_groups, num_lanes, totals, capacity, tier_load, future_load
        )
        if size_classes:
            packed = materialize(packed)
            shard_loads = packed.groupBy("shard").agg(*sums).collect()
            capacity[[row["shard"] for row in shard_loads]] -= _load_fractions(
                shard_loads, totals
            )
        assignment_dfs.append(packed.select("group", "rows", "shard"))
    return reduce(DataFrame.unionByName, assignment_dfs)


def _load_fractions(rows: list[Row], totals: np.ndarray) -> np.ndarray:
    return (
        np.array(
            [[row[name] for name in _LOAD_COLUMNS] for row in rows], float
        ).reshape(-1, len(_LOAD_COLUMNS))
        / totals
    )


def _next_tier(size_classes: list[Row], shards: int) -> tuple[int, int]:
    """Return the number of size classes, largest first, to pack in the next tier, and the number of lanes to use.

    Lanes are packed independently, so each may overfill the same shard by one group. A tier stops adding size
    classes once that combined excess could reach the heavy-group threshold.
    """
    lane_counts = (
        np.cumsum([row["groups"] for row in size_classes])
        // max(GROUPS_PER_LANE, _HEAVY_GROUP_DIVISOR * shards)
        + 1
    )
    num_classes = max(
        int(
            (
                lane_counts * size_classes[0]["largest"]
                < 1 / (_HEAVY_GROUP_DIVISOR * shards)
            ).sum()
        ),
        1,
    )
    return num_classes, int(lane_counts[num_classes - 1])


def _pack_lanes(
    groups: DataFrame,
    num_lanes: int,
    totals: np.ndarray,
    capacity: np.ndarray,
    tier_load: np.ndarray,
    future_load: np.ndarray,
) -> DataFrame:
    """Assign a `shard` to a tier's groups. `tier_load` is their total load, and `future_load` that of later tiers."""
    # A shard with no byte capacity left is full, even if it is below its token or row target.
    capacity = np.maximum(capacity * (capacity[:, :1] > 0), 1e-12)
    quota = capacity / capacity.sum(axis=0)

    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by("group")
        loads = (
            np.column_stack([lane[name].to_numpy() for name in _LOAD_COLUMNS]) / totals
        )
        lane_future_load = future_load * loads[:, 0].sum() / tier_load[0]
        lane_capacity = quota * (loads.sum(axis=0) + lane_future_load)
        # Row counts are integers. Each lane uses its own rounding offset, or all would round up for the same shards.
        row_bounds = np.floor(
            lane_capacity[:, 2].cumsum() * totals[2]
            + (lane["lane"][0].as_py() + 0.5) / num_lanes
        )
        lane_capacity[:, 2] = np.diff(row_bounds, prepend=0) / totals[2]
        assignments = bin_pack(loads, lane_capacity, lane_future_load)
        return pa.table(
            {
                **{name: lane[name] for name in ("group", *_LOAD_COLUMNS)},
                "shard": assignments,
            }
        )

    by_lane = groups.withColumn(
        "lane", F.pmod(F.xxhash64("group"), F.lit(num_lanes))
    ).groupBy("lane")
    return by_lane.applyInArrow(
        pack_lane, "group BINARY, size BIGINT, tokens BIGINT, rows BIGINT, shard INT"
    )
