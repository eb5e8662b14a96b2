"""Write pages to WARC archives and read archives as a table of payload chunks.

Executors open the archives through Arrow's file systems, so the folder must be accessible to all of them:
HDFS, an object store or a shared mount.
"""

import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starsift.functions.arrow import register_pickle_by_value
from starsift.llm.corpus import digest, join_groups_salted, text_or_empty
from starsift.llm.warc_format import (
    CHUNK_SCHEMA,
    encode_base32,
    read_chunks,
    write_record,
)
from starsift.sources.files import Location, resolve_arrow_path
from starsift.sources.scratch import materialize

ARCHIVE_BYTES = 256 << 20
CHUNK_BYTES = 64 << 10

_BATCH_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 1024
_BUFFER_BYTES = 256 << 10
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame,
    folder: str,
    revisit_from_bytes: int = 0,
    date: datetime | None = None,
    level: int = 1,
) -> DataFrame:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to a new folder and return the `path` manifest.

    Identical payloads of at least `revisit_from_bytes` are deduplicated: the page with the largest id becomes a
    response record and the rest become revisit records. Spark commits the manifest as `<folder>/manifest`, so it
    excludes archives orphaned by failed or retried tasks. Read only the archives listed in the manifest.

    Null HTML becomes an empty payload, and a null URL becomes `about:blank`. Payloads are never truncated. Null
    ids rank lowest, and ties are broken by record id. Duplicate rows produce duplicate records. Empty input
    produces no archives. Other columns are ignored.
    """
    register_pickle_by_value()
    folder = Location(pages.sparkSession, folder).qualified()
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for record in _serialize_records(batch, timestamp)
        )
        for first in records:
            path = f"{folder}/{uuid4().hex}.warc.gz"
            yield pa.record_batch(
                {
                    "path": [path],
                    "records": [_write_archive(path, chain([first], records), level)],
                }
            )

    manifest = _build_records(pages, revisit_from_bytes).mapInArrow(
        write_partition, "path STRING, records BIGINT"
    )
    manifest.write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(manifest.schema).parquet(f"{folder}/manifest")


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` of every `.warc` and `.warc.gz` file in a folder written by another tool."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup="true"
    )
    return reader.load(folder).select(
        F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))).alias("path")
    )


def read_archive_chunks(
    archives: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the archives in the `path` column as payload chunks, each with a `record_id` and `chunk_no`.

    Each row has up to `chunk_bytes` of `data`, plus the running length and base32 SHA-1 of the payload. The
    `is_last` chunk (the only chunk of an empty payload) also has the WARC `headers` and the `http_head`. Headers
    are read in full regardless of size, but a task buffers only a few megabytes of payload. A corrupt archive is
    read up to the corruption, then yields one `error` row. Transfer and content encodings are not decoded.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be positive")
    register_pickle_by_value()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            filesystem, fs_path = resolve_arrow_path(path)
            with filesystem.open_input_stream(fs_path, compression=None) as raw_stream:
                buffered = io.BufferedReader(raw_stream, _BUFFER_BYTES)
                archive = (
                    gzip.GzipFile(fileobj=buffered)
                    if path.endswith(".gz")
                    else buffered
                )
                yield from _batch_chunks(read_chunks(path, archive, chunk_bytes))

    paths = archives.select("path").dropna()
    return paths.repartition(max(paths.count(), 1)).mapInArrow(
        read_partition, from_arrow_schema(CHUNK_SCHEMA)
    )


def resolve_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record in a chunk table, with the length and digest of its full payload.

    A revisit record inherits both from the referenced response, whose page id is `refers_to`; they are null if that
    response is in none of the archives. `intact` indicates whether the computed digest matches the declared one.
    """
    get_header = F.col("headers").getItem
    records = materialize(
        chunks.filter("is_last").select(
            "archive",
            "record_no",
            "record_id",
            get_header("page-id").try_cast("bigint").alias("page_id"),
            get_header("warc-target-uri").alias("url"),
            get_header("warc-type").alias("record_type"),
            get_header("warc-refers-to").alias("target"),
            F.substring_index(get_header("warc-payload-digest"), ":", -1).alias(
                "declared"
            ),
            F.col("bytes_so_far").alias("payload_bytes"),
            F.col("digest_so_far").alias("payload_digest"),
            "error",
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.filter(is_revisit).drop("payload_bytes", "payload_digest")
    payload = F.struct(
        F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest"
    )
    originals = (
        records.filter(~is_revisit)
        .groupBy(F.col("record_id").alias("target"))
        .agg(F.max(payload).alias("found"))
    )
    targets = (
        revisits.groupBy("target")
        .count()
        .join(originals, "target", "left")
        .select("target", "count", "found.*")
    )
    resolved = join_groups_salted(
        revisits, targets, "target", "count", F.struct("archive", "record_no"), "left"
    )
    all_records = records.filter(~is_revisit).unionByName(
        resolved, allowMissingColumns=True
    )
    return all_records.withColumn("intact", F.expr("declared = payload_digest")).drop(
        "target", "count", "declared"
    )


def read_verified_records(manifest: DataFrame) -> DataFrame:
    """Read and resolve the records of a `write_archives` manifest. Raise if any archive is corrupt or incomplete."""
    records = resolve_records(read_archive_chunks(manifest))
    stats = records.groupBy(F.expr("archive AS path")).agg(
        F.expr("count(*) AS found"), F.expr("min(error) AS error")
    )
    failures = manifest.join(stats, "path", "left").filter(
        "error IS NOT NULL OR found IS DISTINCT FROM records"
    )
    if failure := failures.first():
        reason = (
            failure.error or f"it has {failure.found or 0} of {failure.records} records"
        )
        raise ValueError(f"{failure.path} is damaged: {reason}")
    return records


def _build_records(pages: DataFrame, revisit_from_bytes: int) -> DataFrame:
    """Return each `page` with its `payload` and, for revisit records, the `original` page it duplicates."""
    html = text_or_empty("html")
    # Replace whitespace and control characters so that a URL cannot terminate its header line.
    url = F.regexp_replace(
        F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20]", "%20"
    )
    normalized = pages.select(
        F.col("page_id"),
        url.alias("url"),
        digest(html).alias("digest"),
        html.cast("binary").alias("payload"),
    )
    records = normalized.select(
        F.struct("page_id", _record_id(), "url").alias("page"), "digest", "payload"
    )
    duplicate_groups = (
        records.filter(F.length("payload") >= revisit_from_bytes)
        .groupBy("digest")
        .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined = join_groups_salted(
        records, duplicate_groups, "digest", "copies", "page", "left"
    )
    return joined.select(
        "page", F.nullif("original", "page").alias("original"), "payload"
    )


def _record_id() -> Column:
    """Derive a deterministic UUIDv8 from the page, so that a retried task writes the same record."""
    page_hash = F.sha2(F.to_json(F.struct("page_id", "url", "digest")), 256)
    return F.regexp_replace(
        page_hash, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    ).alias("record_id")


def _serialize_records(
    batch: pa.RecordBatch, timestamp: str
) -> Iterator[tuple[bytes, memoryview]]:
    """Yield the headers and body of each record. Bodies are zero-copy views of the batch's buffer."""
    for page, original, value in zip(
        batch["page"].to_pylist(), batch["original"].to_pylist(), batch["payload"]
    ):
        payload = memoryview(value.as_buffer())
        http_head = _HTTP_HEAD.format(len(payload))
        body = payload[:0] if original else payload
        fields = {
            "WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": page["record_id"],
            "WARC-Date": timestamp,
            "WARC-Target-URI": page["url"],
            "WARC-Payload-Digest": f"sha1:{encode_base32(hashlib.sha1(payload).digest())}",
            "WARC-Profile": original and _REVISIT_PROFILE,
            "WARC-Refers-To": original and original["record_id"],
            "WARC-Refers-To-Target-URI": original and original["url"],
            "WARC-Refers-To-Date": original and timestamp,
            "Page-ID": page["page_id"],
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(http_head) + len(body),
        }
        header_lines = "".join(
            f"{name}: {field}\r\n"
            for name, field in fields.items()
            if field is not None
        )
        yield f"WARC/1.1\r\n{header_lines}\r\n{http_head}".encode(), body


def _write_archive(
    path: str, records: Iterable[tuple[bytes, memoryview]], level: int
) -> int:
    """Write records until the archive reaches `ARCHIVE_BYTES` or the input is exhausted. Return the number written."""
    filesystem, fs_path = resolve_arrow_path(path)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    record_count = 0
    with filesystem.open_output_stream(
        fs_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as archive:
        for record in records:
            write_record(archive, record, level)
            record_count += 1
            if archive.tell() >= ARCHIVE_BYTES:
                break
    return record_count


def _batch_chunks(chunks: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    for first in chunks:
        rows, size_bytes = [], 0
        for row in chain([first], chunks):
            rows.append(row)
            if (
                size_bytes := size_bytes + len(row[-1]) + _ROW_OVERHEAD_BYTES
            ) >= _BATCH_BYTES:
                break
        yield pa.record_batch([list(column) for column in zip(*rows)], CHUNK_SCHEMA)
