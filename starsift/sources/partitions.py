"""Hive-style table partitioning, so that a batch reads and rewrites only the affected partitions."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.salting import fits_broadcast
from starsift.sources.files import Location
from starsift.sources.observed import discard, run_with_metrics


@dataclass(frozen=True)
class Partitioning:
    """Partition spec for `<name>=<value>` directories, with values derived from `column` by the SQL `formula`.

    Values are days, months or hash buckets, so cardinality is low enough to list them all.
    """

    name: str
    column: str
    formula: str

    def value(self) -> Column:
        """Return a row's partition value as it appears in the directory name."""
        return F.expr(self._sql)

    def is_among(self, values: Collection[str]) -> Column:
        """Return a predicate that matches rows in the given partitions."""
        return F.expr(
            f"{self._sql} IN ({', '.join(map(repr, sorted(values)))})"
            if values
            else "false"
        )

    def touched_by(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in `df`."""
        _, (values,) = run_with_metrics(
            df.select(self.column), discard, F.collect_set(self.value())
        )
        return set(values)

    def gathered(self, df: DataFrame) -> DataFrame:
        """Add the partition column and repartition by it, avoiding small files while splitting large partitions.

        Small writes are dominated by file open overhead, so they are spread across cores rather than coalesced
        into one task.
        """
        keyed_df = df.withColumn(self.name, self.value())
        cores = df.sparkSession.sparkContext.defaultParallelism
        return (
            keyed_df.repartition(cores, self.name)
            if fits_broadcast(df)
            else keyed_df.hint("rebalance", self.name)
        )

    def folders(self, parent: Location) -> dict[str, str]:
        """Map each partition value under `parent` to its directory path."""
        prefix = f"{self.name}="
        return {
            name.removeprefix(prefix): f"{parent.path}/{name}"
            for name in parent.names(prefix)
        }

    @property
    def _sql(self) -> str:
        return f"coalesce(string({self.formula.format(self.column)}), 'none')"


def by_day(timestamp_column: str) -> Partitioning:
    """Partition by UTC day."""
    return Partitioning(
        "day",
        timestamp_column,
        "date_from_unix_date(int(floor(unix_seconds({}) / 86400)))",
    )


def by_month(date_column: str) -> Partitioning:
    """Partition by month, with values such as 202504."""
    return Partitioning("month", date_column, "year({0}) * 100 + month({0})")


def by_hash(column: str, num_buckets: int = 1024) -> Partitioning:
    """Partition by hash into evenly sized buckets."""
    return Partitioning("bucket", column, f"pmod(xxhash64({{}}), {num_buckets})")
