"""Parallel JDBC reads and writes for relational database tables."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import (
    AbstractContextManager,
    ExitStack,
    closing,
    contextmanager,
    nullcontext,
    suppress,
)
from dataclasses import dataclass, field
from math import ceil
from typing import NamedTuple
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession

from starsift.operators.ids import IdHighWaterMarks, block_start
from starsift.sources.scratch import materialize

DATABASE_SETTING = "spark.starsift.database.url"


class _IdRange(NamedTuple):
    first: int
    last: int
    rows: int


@dataclass(frozen=True)
class Database:
    """JDBC database client. Tables must have lowercase column names and an integer `id` column."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    writers: int = 8
    readers: int = 8
    min_rows_per_reader: int = 2_000

    def write(self, table: str, df: DataFrame, mode: str = "errorifexists") -> None:
        """Write `df` to a new table, or to an existing one if `mode` is `append`."""
        options = {
            "numPartitions": str(self.writers),
            "batchsize": "10000",
            **self.properties,
        }
        df.write.jdbc(self.url, table, mode, options)

    def read(self, table: str) -> DataFrame:
        """Read a table partitioned into ID ranges with similar row counts. The ranges cover every ID exactly once."""
        boundaries = self._cuts(table)
        lower_bounds = ["1 = 1", *(f'"id" >= {boundary}' for boundary in boundaries)]
        upper_bounds = [*(f'"id" < {boundary}' for boundary in boundaries), "1 = 1"]
        predicates = [
            f"{lower} AND {upper}" for lower, upper in zip(lower_bounds, upper_bounds)
        ]
        options = {"fetchsize": "10000", **self.properties}
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )

    def matching(
        self, table: str, keys_df: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """Return the join keys and `columns` of rows matching `keys_df`. Keys must be numbers, dates or timestamps.

        The keys are staged in the database so that the join can use its indexes.
        """
        with self._staged(table, keys_df.dropna().distinct()) as stage:
            condition = " AND ".join(
                f't."{name}" = s."{name}"' for name in keys_df.columns
            )
            projection = _column_list_sql([*keys_df.columns, *columns], "t.")
            return materialize(
                self.read(
                    f"(SELECT {projection} FROM {stage} s JOIN {table} t ON {condition}) agreeing"
                )
            )

    def id_marks(self, columns: Mapping[str, str]) -> IdHighWaterMarks:
        """Return the high-water marks across the given column of each table, with one index lookup per used ID block."""
        max_ids = []
        for table, column in columns.items():
            where = ""
            while (
                max_id := self._ask(
                    f'SELECT MAX("{column}") AS mark FROM {table} {where}'
                )[0][0]
            ) is not None:
                max_ids.append(max_id)
                where = f'WHERE "{column}" < {block_start(max_id)}'
        return IdHighWaterMarks.of(max_ids)

    def apply(
        self, upserts: Mapping[str, DataFrame], inserts: Mapping[str, DataFrame]
    ) -> None:
        """Apply upserts (keyed on `id`) and inserts in one transaction. Columns not in the input are unchanged."""
        with ExitStack() as stack:
            statements = [
                build_sql(
                    table, stack.enter_context(self._staged(table, df)), df.columns
                )
                for build_sql, changes in (
                    (_merge_sql, upserts),
                    (_insert_sql, inserts),
                )
                for table, df in changes.items()
            ]
            self.execute(*statements)

    def execute(self, *statements: str) -> None:
        """Execute SQL statements in one transaction, rolling back if any of them fails."""
        java = self.spark._jvm.java
        connection_properties = java.util.Properties()
        connection_properties.putAll(dict(self.properties))
        with closing(
            java.sql.DriverManager.getConnection(self.url, connection_properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    @contextmanager
    def _staged(self, table: str, df: DataFrame) -> Iterator[str]:
        """Load `df` into a staging table with the column types of `table`, yield its name, and drop it on exit."""
        stage = f"stage_{uuid4().hex[:20]}"
        self.execute(
            f"CREATE TABLE {stage} AS SELECT {_column_list_sql(df.columns)} FROM {table} WITH NO DATA"
        )
        try:
            self.write(stage, df, "append")
            if "id" in df.columns:
                # Spark retries a task that is lost just after committing. Fail here rather than load duplicates.
                self.execute(f'CREATE UNIQUE INDEX {stage}_id ON {stage} ("id")')
            yield stage
        finally:
            self.execute(f"DROP TABLE {stage}")

    def _cuts(self, table: str) -> list[int]:
        """Return the boundary IDs that split the table into partitions with similar row counts.

        With a fixed stride, a single outlier ID would put almost every row in one partition.
        """
        (full_range,) = self._id_ranges(table)
        rows_per_partition = max(
            self.min_rows_per_reader, ceil(full_range.rows / self.readers)
        )
        boundaries, cumulative_rows = [], 0
        for subrange in self._subdivide(table, full_range, rows_per_partition):
            if cumulative_rows >= rows_per_partition * (len(boundaries) + 1):
                boundaries.append(subrange.first)
            cumulative_rows += subrange.rows
        return boundaries

    def _subdivide(
        self, table: str, id_range: _IdRange, max_rows: int
    ) -> Iterator[_IdRange]:
        """Compute a histogram of the ID range in the database, recursively splitting bins that exceed `max_rows`."""
        if id_range.rows <= max_rows or id_range.first == id_range.last:
            yield id_range
            return
        width = max(1, (id_range.last - id_range.first) // (8 * self.readers))
        sql = f'SELECT "id", "id" / {width} AS bar FROM {table} WHERE "id" BETWEEN {id_range.first} AND {id_range.last}'
        for bin_range in self._id_ranges(f"({sql}) bars GROUP BY bar"):
            yield from self._subdivide(table, bin_range, max_rows)

    def _id_ranges(self, source: str) -> list[_IdRange]:
        rows = self._ask(
            f'SELECT MIN("id") AS first_id, MAX("id") AS last_id, COUNT(*) AS n FROM {source}'
        )
        return sorted(_IdRange(*row) for row in rows)

    def _ask(self, query: str) -> list[Row]:
        return self.spark.read.jdbc(
            self.url, f"({query}) answer", properties=dict(self.properties)
        ).collect()


def _column_list_sql(columns: Sequence[str], prefix: str = "") -> str:
    return ", ".join(f'{prefix}"{name}"' for name in columns)


def _insert_sql(table: str, stage: str, columns: Sequence[str]) -> str:
    return f"INSERT INTO {table} ({_column_list_sql(columns)}) SELECT {_column_list_sql(columns)} FROM {stage}"


def _merge_sql(table: str, stage: str, columns: Sequence[str]) -> str:
    assignments = ", ".join(
        f'"{name}" = s."{name}"' for name in columns if name != "id"
    )
    return (
        f'MERGE INTO {table} t USING {stage} s ON t."id" = s."id" WHEN MATCHED THEN UPDATE SET {assignments} '
        f"WHEN NOT MATCHED THEN INSERT ({_column_list_sql(columns)}) VALUES ({_column_list_sql(columns, 's.')})"
    )


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Create an in-memory Derby database and drop it on exit. Requires local mode because it opens no port."""
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "executors cannot reach an embedded database; give the address of a shared one"
        )
    url = f"jdbc:derby:memory:starsift{uuid4().hex}"
    java = spark._jvm.java
    # Without this, Derby leaves a log file in the working directory.
    java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    try:
        # Derby inserts contend for the same page, so adding writers only reduces throughput.
        yield Database(spark, f"{url};create=true", writers=2)
    finally:
        # Derby reports a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")


def open_query_database(spark: SparkSession) -> AbstractContextManager[Database]:
    """Open the database for a one-off query, which is expected to be empty.

    Uses the URL in `DATABASE_SETTING` if set, and falls back to an embedded database.
    """
    url = spark.conf.get(DATABASE_SETTING, None)
    return nullcontext(Database(spark, url)) if url else embedded_database(spark)
