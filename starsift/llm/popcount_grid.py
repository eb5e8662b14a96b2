"""Link 64-bit fingerprints within a Hamming radius using a range join on a popcount grid.

Each fingerprint is split into segments whose popcounts define a point on an integer grid. Flipping a bit moves the
point by one step, so the Manhattan distance between points is a lower bound on the Hamming distance between their
fingerprints. Each fingerprint is replicated to the cells within half the radius of its point. Any candidate pair
then shares a cell halfway between its points, where the exact Hamming distance is checked.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.arrow import register_pickle_by_value
from starsift.llm.batches import run_start_mask
from starsift.llm.corpus import broadcast_if_small
from starsift.operators.components import find_local_roots
from starsift.sources.scratch import materialize

BITS = 64
# A point with more fingerprints than this is a hot key, and the cells around it are split into tiles of this size.
TILE_FINGERPRINTS = 256

_ENTRIES_PER_BUCKET = 200_000
_MIN_BUCKETS = 64
# Unrelated fingerprints fall within two steps with probability 3e-7 on 16 segments and 2e-11 on 32. At or above
# this many fingerprints, false-positive candidates cost more than the finer grid's additional cells.
_FINE_GRID_THRESHOLD = 300_000_000


@dataclass(frozen=True)
class Grid:
    """A popcount grid with one axis per segment, used to find fingerprints at most `radius` bits apart.

    Each fingerprint is replicated to `2 * segments + 1` cells for a radius of 1 or 2, and to about half the square
    of that for a radius of 3 or 4.
    """

    radius: int = 2
    segments: int = 16

    def __post_init__(self) -> None:
        if self.radius < 0 or self.segments not in (2, 4, 8, 16, 32):
            raise ValueError(
                "radius must not be negative, and segments must be 2, 4, 8, 16 or 32"
            )

    @classmethod
    def for_size(cls, n_fingerprints: int, radius: int) -> Self:
        """Return the cheapest grid for `n_fingerprints` distinct fingerprints. All grids find the same links."""
        return cls(radius, 16 if n_fingerprints < _FINE_GRID_THRESHOLD else 32)

    def counts(self, fingerprints: np.ndarray) -> np.ndarray:
        """Embed each fingerprint as a row of per-segment popcounts."""
        masks = np.array(
            [self._mask << self._width * axis for axis in range(self.segments)],
            np.uint64,
        )
        return np.bitwise_count(fingerprints.view(np.uint64)[:, None] & masks).astype(
            np.int8
        )

    def point(self, fingerprint: str) -> Column:
        """Return the cell id for the named fingerprint column, encoding each segment's popcount as one digit."""
        digits = (
            f"bit_count(shiftrightunsigned({fingerprint}, {self._width * axis}) & {self._mask}L) * {stride}L"
            for axis, stride in enumerate(self._strides)
        )
        return F.expr(" + ".join(digits))

    def around(self, points: DataFrame) -> DataFrame:
        """Replicate each row to every `cell` within half the radius (rounded up) of its `point`.

        Out-of-bounds offsets map to unrelated cells, where the lower-bound check rejects the false positives.
        """
        offsets = {0}
        for _ in range((self.radius + 1) // 2):
            offsets |= {
                offset + sign * stride
                for offset in offsets
                for stride in self._strides
                for sign in (1, -1)
            }
        offset_array = F.expr(
            f"array({', '.join(f'{offset}L' for offset in sorted(offsets))})"
        )
        exploded = points.withColumn("move", F.explode(offset_array))
        return exploded.withColumn("cell", F.expr("point + move")).drop("point", "move")

    @property
    def _width(self) -> int:
        return BITS // self.segments

    @property
    def _mask(self) -> int:
        return (1 << self._width) - 1

    @property
    def _strides(self) -> list[int]:
        return [(self._width + 1) ** axis for axis in range(self.segments)]


def find_spanning_edges(
    fingerprints: DataFrame, radius: int = 2, segments: int | None = None
) -> DataFrame:
    """Return edges between distinct `fingerprint` values with the same connectivity as all pairs within `radius` bits.

    Each task reduces its verified pairs to a spanning forest, so the edge count of a dense cluster is linear rather
    than quadratic in its size. By default, the number of `segments` is chosen from the row count.
    """
    register_pickle_by_value()
    n_fingerprints = fingerprints.count()
    grid = Grid(radius, segments) if segments else Grid.for_size(n_fingerprints, radius)
    replication_factor = (2 * grid.segments + 1) ** ((radius + 1) // 2)
    n_buckets = max(
        n_fingerprints * replication_factor // _ENTRIES_PER_BUCKET, _MIN_BUCKETS
    )

    def find_bucket_edges(entries: pa.Table) -> pa.Table:
        return _build_spanning_forest(
            entries["meeting"].to_numpy(), entries["fingerprint"].to_numpy(), grid
        )

    entries = _build_comparison_groups(
        fingerprints.select("fingerprint", grid.point("fingerprint").alias("point")),
        grid,
    )
    bucketed = entries.groupBy(F.pmod("meeting", F.lit(n_buckets)))
    return bucketed.applyInArrow(find_bucket_edges, "fingerprint BIGINT, linked BIGINT")


def _build_comparison_groups(points: DataFrame, grid: Grid) -> DataFrame:
    """Assign fingerprints to comparison groups (`meeting`): one per cell, or one per tile pair in a hot cell.

    Each cell receives rows from a fixed number of points, so per-point counts are enough to bound every group's size.
    """
    hot_cells = grid.around(
        points.groupBy("point").count().filter(F.col("count") > TILE_FINGERPRINTS)
    )
    tile_counts = materialize(
        hot_cells.groupBy("cell").agg(
            F.ceil(F.sum("count") / TILE_FINGERPRINTS).alias("tiles")
        )
    )
    entries = (
        grid.around(points)
        .join(broadcast_if_small(tile_counts), "cell", "left")
        .fillna({"tiles": 1})
    )
    tile_id = F.pmod(F.xxhash64("fingerprint"), "tiles")
    tile_pairs = entries.withColumn(
        "other", F.explode(F.expr("sequence(0L, tiles - 1)"))
    )
    group_id = F.xxhash64(
        "cell", F.least(tile_id, "other"), F.greatest(tile_id, "other")
    )
    return tile_pairs.select(group_id.alias("meeting"), "fingerprint")


def _build_spanning_forest(
    group_ids: np.ndarray, fingerprints: np.ndarray, grid: Grid
) -> pa.Table:
    """Build a spanning forest from the pairs in each group, checking the lower bound before the Hamming distance."""
    order = np.argsort(group_ids)
    is_group_start = run_start_mask(group_ids[order])
    order = order[~(is_group_start & np.roll(is_group_start, -1))]
    group_ids = group_ids[order]
    nodes, node_idx = np.unique(fingerprints[order], return_inverse=True)
    popcounts = grid.counts(nodes)
    roots = np.arange(len(nodes))

    entry_idx = np.arange(len(group_ids))
    n_following = np.searchsorted(group_ids, group_ids, "right") - entry_idx - 1
    for lag in range(1, n_following.max(initial=0) + 1):
        entry_idx = entry_idx[n_following[entry_idx] >= lag]
        pairs = node_idx[np.stack([entry_idx, entry_idx + lag])]
        pairs = pairs[:, roots[pairs[0]] != roots[pairs[1]]]
        pairs = pairs[
            :,
            np.abs(popcounts[pairs[0]] - popcounts[pairs[1]]).sum(axis=1)
            <= grid.radius,
        ]
        pairs = pairs[
            :,
            np.bitwise_count((nodes[pairs[0]] ^ nodes[pairs[1]]).view(np.uint64))
            <= grid.radius,
        ]
        if pairs.size:
            roots = find_local_roots(*roots[pairs], len(nodes))[roots]
    is_non_root = nodes != nodes[roots]
    return pa.table(
        {"fingerprint": nodes[is_non_root], "linked": nodes[roots][is_non_root]}
    )
