"""Numbering new rows, and telling them from old ones by their ids alone.

Stored ids come from elsewhere and can lie anywhere in the BIGINT range, even at its very end. So the range is cut
into 256 blocks, and ids only have to grow within each block.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCK_BITS = 56
_BLOCK_SIZE = 2**_BLOCK_BITS
_ID_UPPER_BOUND = 2**63
_NUM_BUCKETS = 65_536


def id_block(column: str) -> Column:
    """The block that an id lies in, as `id_block`."""
    return F.shiftright(F.col(column).cast("bigint"), _BLOCK_BITS).alias("id_block")


@dataclass(frozen=True)
class IdHighWaterMarks:
    """The `highest` id seen in each block that has any, in ascending order. Most tables use a single block."""

    highest: tuple[int, ...] = ()

    @classmethod
    def of(cls, ids: Iterable[int]) -> Self:
        """The marks of a few ids."""
        return cls(tuple({block_start(mark): mark for mark in sorted(ids)}.values()))

    def including(self, ids: DataFrame) -> Self:
        """The marks after a one-column table of ids has been seen as well. Nulls do not count."""
        found = (
            ids.toDF("id").dropna().groupBy(id_block("id")).agg(F.max("id")).collect()
        )
        return self.of([*self.highest, *(mark for _, mark in found)])

    def cover(self, others: Self) -> bool:
        """Whether none of the other marks lies beyond these."""
        return self.of(self.highest + others.highest) == self

    def is_new(self, column: str) -> Column:
        """Whether an id lies beyond the marks. Parquet statistics skip the rows for which it does not."""
        beyond = (
            f"({column} < {block_start(mark)}L OR {column} > {mark}L)"
            for mark in self.highest
        )
        return F.expr(" AND ".join(beyond) or "true")

    def free_id(self, offset: Column) -> Column:
        """The unused positive id at an offset from 0: above all marks, or else above the last one with ample room."""
        marks = [mark for mark in self.highest if mark >= 0]
        if not marks or marks[0] >= _BLOCK_SIZE:
            marks.insert(0, 0)
        ends = [*map(block_start, marks[1:]), _ID_UPPER_BOUND]
        room, mark = max(
            (min(end - mark - 1, _BLOCK_SIZE), mark) for mark, end in zip(marks, ends)
        )
        return F.when(offset < room, offset + 1 + mark).otherwise(
            F.raise_error("no stretch of free ids is left")
        )


def with_new_ids(
    rows: DataFrame, key: Sequence[str], in_use: IdHighWaterMarks
) -> DataFrame:
    """Add `new_id`: unique, beyond the marks, and dependent only on them and the set of distinct keys.

    Keys are hashed into lanes that count independently. That takes one even shuffle and no global sort,
    and unlike a bare 64-bit hash it cannot collide. The ids have gaps.
    """
    laned = rows.withColumn("_lane", F.pmod(F.xxhash64(*key), F.lit(_NUM_BUCKETS)))
    step = (
        F.row_number().over(Window.partitionBy("_lane").orderBy(*key)).cast("bigint")
        - 1
    )
    placed = laned.withColumn("_offset", step * _NUM_BUCKETS + F.col("_lane"))
    return placed.withColumn("new_id", in_use.free_id(F.col("_offset"))).drop(
        "_lane", "_offset"
    )


def block_start(mark: int) -> int:
    """The lowest id of the block that an id lies in."""
    return mark - mark % _BLOCK_SIZE
