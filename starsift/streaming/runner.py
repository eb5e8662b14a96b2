"""Helpers for streaming from inbox directories and running a handler on each micro-batch."""

from collections.abc import Callable, Iterable, Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from starsift.sources.files import Location, escape_glob
from starsift.sources.scratch import materialize, scratch_scope
from starsift.sources.warehouse import Warehouse
from starsift.tables import Table

BatchHandler = Callable[[Warehouse, DataFrame], object]

MAX_BATCH_BYTES = 2**40
MAX_BATCH_FILES = 100_000


def read_inbox(spark: SparkSession, table: Table, inbox: str) -> DataFrame:
    """Stream Parquet files recursively from `<inbox>/<table name>` using the table's declared schema.

    A large backlog is split across multiple micro-batches.
    """
    return (
        _inbox_reader(spark, table)
        .option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        .parquet(f"{inbox}/{table.name}")
    )


def _inbox_reader(spark: SparkSession, table: Table) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the newest file.
    return spark.readStream.schema(table.schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream by id, keeping the first occurrence.

    Streaming `dropDuplicates` has no map-side combine, so each task deduplicates locally before the
    shuffle. This prevents a heavily duplicated row from overloading a single state partition.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch[id_column].to_numpy(), return_index=True)[1]
            )

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_column]
    )


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    handler: BatchHandler,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `handler` on each micro-batch, resuming from the stream's checkpoint.

    `handler` receives a warehouse labelled with the batch id, so a batch replayed after a failure skips
    its committed writes. The query triggers every `interval`, such as `"5 minutes"`. Without an
    interval, it processes all available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A new checkpoint resets batch ids but also gets a new query id, which keeps labels unique.
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(warehouse.spark):
            handler(warehouse.labelled(f"{name}.{query_id}.{batch_id}"), batch_df)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=f"{warehouse.output_dir}/checkpoints/{name}")


def start_aggregation(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    handler: BatchHandler,
    interval: str | None = None,
) -> StreamingQuery:
    """Like `start_stream`, but for stateful streams: `handler` receives the groups updated by each micro-batch.

    The updates are materialized first because state is committed only when a batch is fully computed, which
    a replay that skips its writes would not do. The stream's own session also lacks adaptive query execution.
    """

    def process_batch(batch: Warehouse, updates: DataFrame) -> None:
        handler(batch, materialize(updates, batch.spark))

    return start_stream(warehouse, name, stream, process_batch, interval)


def start_delivery_stream(
    warehouse: Warehouse,
    name: str,
    table: Table,
    inbox: str,
    handler: BatchHandler,
    interval: str | None = None,
) -> StreamingQuery:
    """Like `start_stream`, but never splits a delivery (a top-level file or directory in the inbox).

    Spark's micro-batch size limit could split a directory, so the stream is used only for file discovery. `handler`
    receives the backlog in chunks of complete deliveries, oldest first, each with its own label. Spark groups and
    sorts the files, and the driver fetches the list one partition at a time.
    """
    spark = warehouse.spark
    root = Location(spark, f"{inbox}/{table.name}").qualified()

    def process_chunks(batch: Warehouse, files: DataFrame) -> None:
        deliveries = _group_files_by_delivery(
            materialize(files.distinct(), spark), root
        )
        for chunk_index, paths in enumerate(
            _batch_deliveries(deliveries.toLocalIterator())
        ):
            chunk_df = spark.read.schema(table.schema).parquet(*map(escape_glob, paths))
            with scratch_scope(spark):
                handler(batch.labelled(f"{batch.label}.{chunk_index}"), chunk_df)

    metadata_cols = (
        f"_metadata.{field}"
        for field in ("file_modification_time", "file_path", "file_size")
    )
    stream = _inbox_reader(spark, table).parquet(root).select(*metadata_cols)
    return start_stream(warehouse, name, stream, process_chunks, interval)


def _group_files_by_delivery(files: DataFrame, root: str) -> DataFrame:
    """Return the file URIs (`addresses`) and total `size` of each delivery, oldest first."""
    path_segments = F.array_remove(F.split("file_path", "/"), "")
    deliveries = files.groupBy(
        F.get(path_segments, len(list(filter(None, root.split("/"))))).alias("name")
    ).agg(
        F.min("file_modification_time").alias("arrived_at"),
        F.sort_array(F.collect_list("file_path")).alias("addresses"),
        F.sum("file_size").alias("size"),
    )
    return deliveries.orderBy("arrived_at", "name").select("addresses", "size")


def _batch_deliveries(deliveries: Iterable[Row]) -> Iterator[list[str]]:
    """Yield chunks of paths within `MAX_BATCH_BYTES` and `MAX_BATCH_FILES`. An oversized delivery is its own chunk."""
    chunk, chunk_bytes = [], 0
    for uris, size in deliveries:
        if chunk and (
            chunk_bytes + size > MAX_BATCH_BYTES
            or len(chunk) + len(uris) > MAX_BATCH_FILES
        ):
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk += map(unquote, uris)
        chunk_bytes += size
    if chunk:
        yield chunk
