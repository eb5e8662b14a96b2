"""Find heavy hitters (frequent values) in a single pass with bounded memory.

Each task keeps a Misra-Gries summary, and summaries merge by addition with no loss of accuracy
(Agarwal et al., "Mergeable Summaries", 2012). The long tail of rare values is never shuffled.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.arrow import register_pickle_by_value
from starsift.sources.scratch import materialize

_SUMMARY_SCHEMA = pa.schema({"value": pa.string(), "count": pa.int64()})


def find_heavy_hitters(values: DataFrame, share: float, error: float) -> DataFrame:
    """Return the frequent strings in a single-column DataFrame as `value`, estimated `count` and exact `total`.

    Every value with a relative frequency of at least `share` is reported, and none below `share - error`. Counts
    are never overestimated, and are underestimated by at most `error` times the total. Nulls are ignored.
    """
    if not 0 < error < share:
        raise ValueError("the error must be positive and smaller than the share")
    max_counters = ceil(2 / error)
    register_pickle_by_value()
    non_null_values = values.toDF("value").dropna()
    summaries = materialize(
        non_null_values.mapInArrow(
            lambda batches: _summarize(batches, max_counters),
            "value STRING, count BIGINT",
        )
    )
    total = summaries.filter("value IS NULL").agg(F.sum("count")).scalar()
    counts = summaries.dropna().groupBy("value").agg(F.sum("count").alias("count"))
    return counts.withColumn("total", total).filter(
        F.col("count") >= F.col("total") * (share - error / 2)
    )


def _summarize(
    batches: Iterator[pa.RecordBatch], max_counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's Misra-Gries summary, then its row count in a sentinel row with a null value."""
    summary = _SUMMARY_SCHEMA.empty_table()
    row_count = 0
    for batch in batches:
        row_count += batch.num_rows
        batch_counts = pa.Table.from_arrays(
            batch["value"].value_counts().flatten(), schema=_SUMMARY_SCHEMA
        )
        combined = pa.concat_tables([summary, batch_counts])
        merged = combined.group_by("value", use_threads=False).aggregate(
            [("count", "sum")]
        )
        counts = merged["count_sum"].to_numpy()
        if len(counts) > max_counters:
            counts = counts - np.partition(counts, -max_counters - 1)[-max_counters - 1]
        summary = pa.Table.from_arrays(
            [merged["value"], counts], schema=_SUMMARY_SCHEMA
        ).filter(counts > 0)
    yield from summary.to_batches()
    yield pa.record_batch([[None], [row_count]], schema=_SUMMARY_SCHEMA)
