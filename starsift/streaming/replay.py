"""Backfill a stream from stored tables."""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.sources.files import Location
from starsift.sources.scratch import scratch_path, scratch_scope
from starsift.sources.warehouse import Warehouse
from starsift.tables import Table

REPLAY_BATCHES = 3


def replay(
    warehouse: Warehouse,
    start_query: Callable[[Warehouse, str], StreamingQuery],
    keys_by_table: Mapping[Table, Sequence[Column | str]],
    num_batches: int = REPLAY_BATCHES,
    in_order: Collection[Table] = (),
) -> None:
    """Replay every row of the tables, unchanged, through a stream in `num_batches` batches.

    Rows with the same key go into the same batch. Batches are assigned by key hash, except for tables in
    `in_order`, which are split into ascending ranges of their first key column. For each batch, the stream
    resumes from its checkpoint and stops once all available data is processed.
    """
    spark = warehouse.spark
    with scratch_scope(spark):
        staging = scratch_path(spark)
        inbox = scratch_path(spark)
        for table, keys in keys_by_table.items():
            df = warehouse.read(table)
            hash_bucket = F.pmod(F.xxhash64(*keys), F.lit(num_batches))
            batch_col = (
                _assign_ordered_batch(df, keys[0], num_batches)
                if table in in_order
                else hash_bucket
            )
            df.withColumn("wave", batch_col).write.partitionBy("wave").parquet(
                f"{staging}/{table.name}"
            )
            Location(spark, f"{inbox}/{table.name}").make_folder()

        for batch_index in range(num_batches):
            for table in keys_by_table:
                batch_dir = Location(
                    spark, f"{staging}/{table.name}/wave={batch_index}"
                )
                if batch_dir.exists():
                    batch_dir.move_to(f"{inbox}/{table.name}/wave-{batch_index}")
            start_query(warehouse, inbox).awaitTermination()


def _assign_ordered_batch(df: DataFrame, column: str, num_batches: int) -> Column:
    (bounds,) = df.agg(
        F.percentile_approx(column, [(i + 1) / num_batches for i in range(num_batches)])
    ).first()
    return sum(
        ((F.col(column) > bound).cast("int") for bound in (bounds or [])[:-1]), F.lit(0)
    )
