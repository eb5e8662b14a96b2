"""Read crawled pages stored as individual HTML files.

Tasks open the files listed in an index through Arrow file systems. This avoids listing a potentially large
directory or shuffling HTML, and a bad file affects only its own index entry.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.functions.arrow import register_pickle_by_value
from starsift.sources.files import Location, resolve_arrow_path, escape_glob
from starsift.sources.scratch import materialize
from starsift.sources.warehouse import Warehouse
from starsift.tables import SNAPSHOTS, Table

INDEX_NAME = "index.jsonl"
UNREAD_PAGE_FILES = Table(
    "unread_page_files", "snapshot_id BIGINT, file STRING, status STRING, reason STRING"
)

# One JSON line per crawled page. `file` is relative to the pages directory, or null if the fetch failed.
_INDEX_SCHEMA = """snapshot_id BIGINT, product_url STRING, page_url STRING, kind STRING, page_no INT,
    fetched_at TIMESTAMP, file STRING, category_url STRING"""
_LOAD_RESULT_TYPE = pa.struct(
    {"content": pa.binary(), "status": pa.string(), "reason": pa.string()}
)

_FILES_PER_TASK = 2_000
_FILES_PER_BATCH = 64


def read_page_files(spark: SparkSession, index_path: str, pages_dir: str) -> DataFrame:
    """Return the deduplicated entries of a crawler's JSON Lines index with `html`, `status` and `reason` columns.

    `status` is `read` on success, including for empty files. Otherwise it is `missing` or `unreadable`, `html` is
    null and `reason` is set. Valid UTF-8 is preserved and invalid bytes are replaced with U+FFFD. Files outside
    `pages_dir` are never opened.
    """
    register_pickle_by_value()
    qualified_dir = Location(spark, pages_dir).qualified()

    def load_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_arrow_path(qualified_dir)
        for batch in batches:
            for start in range(0, batch.num_rows, _FILES_PER_BATCH):
                entries = batch.slice(start, _FILES_PER_BATCH)
                results = [
                    _load_file(fs, root, relative_path)
                    for relative_path in entries["file"].to_pylist()
                ]
                yield entries.append_column(
                    "page", pa.array(results, _LOAD_RESULT_TYPE)
                )

    index_df = materialize(
        spark.read.schema(_INDEX_SCHEMA).json(index_path, mode="FAILFAST").distinct()
    )
    num_partitions = max(
        index_df.count() // _FILES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    pages_df = index_df.repartition(num_partitions).mapInArrow(
        load_files,
        f"{_INDEX_SCHEMA}, page STRUCT<content: BINARY, status: STRING, reason: STRING>",
    )
    html = F.make_valid_utf8(F.col("page.content").cast("string"))
    return pages_df.select(
        *index_df.columns, html.alias("html"), "page.status", "page.reason"
    )


def import_pages(
    warehouse: Warehouse, pages_dir: str, index_path: str | None = None
) -> DataFrame:
    """Overwrite the snapshots table with the pages in `pages_dir`, and return its rows with their `status`.

    Entries that could not be read are quarantined. They also stay in the table with null `html`, so that ingestion
    detects the visit as incomplete instead of treating its remaining pages as the full visit.
    """
    index_path = index_path or f"{escape_glob(pages_dir)}/{INDEX_NAME}"
    pages_df = materialize(read_page_files(warehouse.spark, index_path, pages_dir))
    failed_df = pages_df.filter("status != 'read'").select(
        "snapshot_id", "file", "status", "reason"
    )
    warehouse.replace(UNREAD_PAGE_FILES, failed_df)
    columns = StructType.fromDDL(SNAPSHOTS.schema).names
    warehouse.replace(SNAPSHOTS, pages_df.select(columns))
    return pages_df.select(*columns, "status")


def _load_file(
    fs: FileSystem, root: str, relative_path: str | None
) -> tuple[bytes | None, str, str | None]:
    if not relative_path:
        return None, "missing", "the entry names no file"
    if relative_path.startswith("/") or ".." in relative_path.split("/"):
        return None, "unreadable", "the name leads out of the capture folder"
    try:
        with fs.open_input_stream(
            f"{root}/{relative_path}", compression=None
        ) as stream:
            return stream.read(), "read", None
    except FileNotFoundError:
        return None, "missing", "no such file"
    except (OSError, pa.ArrowInvalid) as error:
        return None, "unreadable", str(error)
