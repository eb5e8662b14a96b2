"""Versioned Parquet storage for the tables that a job reads and writes."""

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Self
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from starsift.operators.ids import IdHighWaterMarks
from starsift.operators.keyed import last_per_key
from starsift.operators.salting import fits_broadcast
from starsift.session import warn_unless_skew_safe
from starsift.sources.files import Location
from starsift.sources.marks import IdWatermarkStore
from starsift.sources.partitions import Partitioning
from starsift.sources.scratch import materialize, scratch_path
from starsift.sources.versions import (
    ADDED,
    FOLDED,
    VERSION,
    WHOLE,
    TableVersions,
    get_compaction_level,
    get_write_mode,
)
from starsift.tables import Table

log = logging.getLogger(__name__)

# Appends that trigger compaction. Keyed tables merge them into their partitions; others merge them with each other.
MAX_PENDING_CHANGES = 32

_WATERMARKS_PREFIX = "_marks-"


@dataclass(frozen=True)
class Warehouse:
    """Versioned Parquet tables in an output directory, layered over a read-only input directory.

    A table starts as `<input_dir>/<name>.parquet`. Every write creates a numbered version directory in
    `<output_dir>/<name>/` and becomes visible only once committed. Readers see the latest full version
    plus the deltas after it. Versions are immutable, so a failed write leaves the table unchanged and
    previously read DataFrames are unaffected. Each table must have one writer at a time.

    A `label` acts as an idempotency key: each table is written at most once per label, so a restarted
    run or a replayed micro-batch skips the writes that it has already committed.
    """

    spark: SparkSession
    input_dir: str
    output_dir: str
    label: str = ""
    _written_schemas: dict[str, StructType] = field(
        default_factory=dict, repr=False, compare=False
    )
    _folders: dict[str, TableVersions] = field(
        default_factory=dict, repr=False, compare=False
    )
    _partition_folders: dict[str, dict[str, str]] = field(
        default_factory=dict, repr=False, compare=False
    )
    _saved_marks: dict[str, IdWatermarkStore] = field(
        default_factory=dict, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        warn_unless_skew_safe(self.spark)

    @classmethod
    def over(cls, spark: SparkSession, input_dir: str) -> Self:
        """Create a warehouse for an ad hoc query that writes to a scratch directory."""
        return cls(spark, input_dir, scratch_path(spark))

    def labelled(self, label: str) -> Self:
        """Return a view of the same tables that uses `label` as the idempotency key for writes."""
        return replace(self, label=quote(label, safe=""))

    def read(self, table: Table, missing_ok: bool = False) -> DataFrame:
        """Read the table's current rows. With `missing_ok`, a missing table is treated as empty."""
        return self._read(table, missing_ok)

    def matching(
        self, table: Table, keys: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Semi join the table with `keys` on all columns of `keys`. Upserts must not change these columns.

        The scan is pruned to `partitions` if given, otherwise to the partitions derived from the keys. The join is
        applied directly to the scans, so the table is not shuffled if the keys are small enough to broadcast.
        """
        keys = (
            keys if fits_broadcast(keys) else materialize(keys.distinct(), self.spark)
        )
        base, deltas = self._current(table)
        is_partitioned = any(
            self._partitions(table, version) for version in (base, *deltas)
        )
        if (
            partitions is None
            and is_partitioned
            and table.partitioning.column in keys.columns
        ):
            partitions = table.partitioning.touched_by(keys)
        return self._read(table, True, partitions, keys)

    def read_beyond(self, table: Table, watermarks: IdHighWaterMarks) -> DataFrame:
        """Read an unkeyed table's rows with an `id` above the high-water marks, skipping versions that have none."""
        base, deltas = self._current(table)
        versions = [
            version
            for version in (base, *deltas)
            if not watermarks.cover(self._marks(table, version, "id"))
        ]
        return self._stored(table, versions, missing_ok=True).filter(
            watermarks.is_new("id")
        )

    def id_marks(self, id_columns: Mapping[Table, str]) -> IdHighWaterMarks:
        """Return the combined high-water marks of the given tables' id columns.

        Every write persists its own high-water marks. An input table is scanned once, by the first job that needs them.
        """
        max_ids = []
        for table, column in id_columns.items():
            base, deltas = self._current(table)
            max_ids += [
                max_id
                for version in (base, *deltas)
                for max_id in self._marks(table, version, column).highest
            ]
        return IdHighWaterMarks.of(max_ids)

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with `rows` and return the written rows."""
        return self._write_rows(table, rows, WHOLE)

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append to a table with a declared schema and return the written rows.

        For a keyed table this is an upsert whose cost is proportional to the change. Keys must be unique
        within `rows`.
        """
        if table.key and len(self._pending(table)) >= MAX_PENDING_CHANGES:
            self.labelled("")._rewrite(table)
        elif not table.key and not table.write_once:
            self.labelled("")._fold_appends(table)
        return self._write_rows(table, rows, ADDED)

    def retire(self, table: Table, rows: DataFrame) -> None:
        """Delete rows from a keyed table by rewriting the affected partitions."""
        self.labelled("")._rewrite(table, rows)

    def compact(self, table: Table) -> DataFrame:
        """Compact the base version and all deltas into a single full version."""
        return self.replace(table, self.read(table))

    def publish(self, table: Table, write_fn: Callable[[str], None]) -> str:
        """Replace a non-Parquet output by calling `write_fn` on a new version directory, and return its path."""
        return self._path(table, self._write(table, WHOLE, write_fn))

    def has_written(self, table: Table) -> bool:
        """Return whether a write to the table has been committed under this label."""
        return bool(self._own(table))

    def written_rows(self, table: Table) -> DataFrame:
        """Return the rows of the first write to the table under this label."""
        return self._stored(table, [self._own(table)[0]])

    def folder(self, table: Table) -> str:
        """Return the table's root output directory."""
        return f"{self.output_dir}/{table.name}"

    def current_folders(self, table: Table) -> list[str]:
        """Return the active version directories. All others may be expired by a storage lifecycle policy."""
        base, deltas = self._current(table)
        if table.key and table.partitioning:
            latest_by_partition = {
                value: version
                for version in deltas
                for value in self._partitions(table, version)
            }
            deltas = sorted({*latest_by_partition.values(), *self._pending(table)})
        return [self._path(table, version) for version in filter(None, [base, *deltas])]

    def _path(self, table: Table, version: str | None) -> str:
        """Return a version's path. Here and below, a version of None refers to the input table."""
        return (
            f"{self.folder(table)}/{version}"
            if version
            else f"{self.input_dir}/{table.name}.parquet"
        )

    def _versions(self, table: Table) -> TableVersions:
        table_dir = self.folder(table)
        return self._folders.setdefault(table_dir, TableVersions(self.spark, table_dir))

    def _current(self, table: Table) -> tuple[str | None, list[str]]:
        return self._versions(table).current()

    def _pending(self, table: Table, level: int = 0) -> list[str]:
        return [
            version
            for version in self._current(table)[1]
            if get_compaction_level(version) <= level
        ]

    def _fold_appends(self, table: Table, level: int = 0) -> None:
        """Compact a full level of appends into one version at the next level. Each row is rewritten once per level."""
        if len(pending := self._pending(table, level)) >= MAX_PENDING_CHANGES:
            self._write_rows(
                table, self._stored(table, pending), f"{FOLDED}{level + 1}"
            )
            self._fold_appends(table, level + 1)

    def _rewrite(self, table: Table, deletes: DataFrame | None = None) -> None:
        """Rewrite only the partitions of a keyed table that are affected by pending upserts or `deletes`."""
        partitions = None
        if table.partitioning:
            changes = [self._stored(table, self._pending(table)), deletes]
            partition_dfs = (
                df.select(table.partitioning.column) for df in changes if df is not None
            )
            partitions = table.partitioning.touched_by(
                reduce(DataFrame.union, partition_dfs)
            )
        df = self._read(table, True, partitions)
        if deletes is not None:
            df = df.join(deletes, list(table.key), "left_anti").select(df.columns)
        self._write_rows(
            table, df, WHOLE if partitions is None else f"{FOLDED}1", partitions or ()
        )

    def _own(self, table: Table) -> list[str]:
        return self._versions(table).labelled(self.label)

    def _reader(self, table: Table) -> DataFrameReader:
        schema = table.schema or self._written_schemas.get(table.name)
        return self.spark.read.schema(schema) if schema else self.spark.read

    def _read(
        self,
        table: Table,
        missing_ok: bool,
        partitions: Collection[str] | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        def semi_join(rows: DataFrame) -> DataFrame:
            return (
                rows
                if keys is None
                else rows.join(keys, keys.columns, "left_semi").select(rows.columns)
            )

        base, deltas = self._current(table)
        upserts = self._pending(table) if table.key else []
        base_versions = [
            base,
            *(version for version in deltas if version not in upserts),
        ]
        df = semi_join(
            self._stored(table, base_versions, missing_ok or bool(deltas), partitions)
        )
        if not upserts:
            return df
        changes = self._scan(table, [self._path(table, version) for version in upserts])
        changes = semi_join(
            changes
            if partitions is None
            else changes.filter(table.partitioning.is_among(partitions))
        )
        latest = (
            last_per_key(changes, table.key, [VERSION]) if len(upserts) > 1 else changes
        )
        return (
            df.join(changes, list(table.key), "left_anti")
            .select(df.columns)
            .unionByName(latest.drop(VERSION))
        )

    def _stored(
        self,
        table: Table,
        versions: list[str | None],
        missing_ok: bool = False,
        only: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the versions, optionally `only` some partitions. Keyed tables use each partition's latest copy."""
        partition_dirs = [
            item
            for version in versions
            for item in self._partitions(table, version).items()
        ]
        flat_paths = [
            self._path(table, v)
            for v in versions
            if v and not self._partitions(table, v)
        ]
        dfs = [self._scan(table, flat_paths).drop(VERSION)] if flat_paths else []
        if None in versions and (
            not missing_ok or Location(self.spark, self._path(table, None)).exists()
        ):
            dfs.insert(0, self._reader(table).parquet(self._path(table, None)))
        if only is not None:
            partition_dirs = [
                (value, path) for value, path in partition_dirs if value in only
            ]
            dfs = [df.filter(table.partitioning.is_among(only)) for df in dfs]
        if partition_dirs and table.key:
            partition_dirs = dict(partition_dirs).items()
            dfs = [
                df.filter(~table.partitioning.is_among(dict(partition_dirs)))
                for df in dfs
            ]
        if partition_dirs:
            dfs.append(
                self._scan(table, [path for _, path in partition_dirs]).drop(
                    VERSION, table.partitioning.name
                )
            )
        return (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else self.spark.createDataFrame([], table.schema).limit(0)
        )

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        return (
            self._reader(table).option("basePath", self.folder(table)).parquet(*paths)
        )

    def _partitions(self, table: Table, version: str | None) -> dict[str, str]:
        if not version or not _get_partitioning(table, get_write_mode(version)):
            return {}
        path = self._path(table, version)
        if path not in self._partition_folders:
            self._partition_folders[path] = table.partitioning.folders(
                Location(self.spark, path)
            )
        return self._partition_folders[path]

    def _marks(
        self, table: Table, version: str | None, column: str
    ) -> IdHighWaterMarks:
        if (path := self._path(table, version)) not in self._saved_marks:
            source = Location(self.spark, path)
            if not source.exists():
                return IdHighWaterMarks()
            store_dir = (
                source
                if version
                else Location(
                    self.spark, f"{self.folder(table)}/_input-{source.signature()}"
                )
            )
            self._saved_marks[path] = IdWatermarkStore(
                store_dir, lambda: self._stored(table, [version]), table.ids
            )
        return self._saved_marks[path].of(column)

    def _write_rows(
        self, table: Table, rows: DataFrame, mode: str, rewritten: Collection[str] = ()
    ) -> DataFrame:
        """Write a version. Every `rewritten` partition gets a directory, so even empty ones supersede older copies."""
        partitioning = _get_partitioning(table, mode)
        output_df, partition_cols = (
            (partitioning.gathered(rows), [partitioning.name])
            if partitioning
            else (rows, None)
        )

        def write_parquet(path: str) -> None:
            version_dir = Location(self.spark, path)
            watermark_store = IdWatermarkStore(
                version_dir, lambda: self._scan(table, [path]), table.ids
            )
            watermark_store.observe(
                output_df, lambda df: df.write.parquet(path, partitionBy=partition_cols)
            )
            for value in rewritten:
                version_dir.child(f"{partitioning.name}={value}").make_folder()

        version = self._write(table, mode, write_parquet)
        self._written_schemas[table.name] = rows.schema
        return self._stored(table, [version])

    def _write(self, table: Table, mode: str, write_fn: Callable[[str], None]) -> str:
        for version in self._own(table):
            if get_write_mode(version) == mode:
                return version
        version = self._versions(table).add(mode, self.label, write_fn)
        log.info("Wrote %s/%s", self.folder(table), version)
        return version


def _get_partitioning(table: Table, mode: str) -> Partitioning | None:
    """Return a version's partitioning. Upserts are small, so they stay unpartitioned until compaction."""
    return None if table.key and mode == ADDED else table.partitioning
