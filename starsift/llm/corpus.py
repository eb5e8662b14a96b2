"""Shared helpers for corpus operators: word counts, document keys and skew-tolerant joins.

A documents table has `doc_id` and `text` columns. IDs may be duplicated or null. Operators read only the
columns they explicitly reference, so additional columns can have any name.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsift.sources.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"

# Assumes a few numeric columns per row: about 100 MB as a hash table.
MAX_BROADCAST_ROWS = 1_000_000

# Maximum Bloom filter size in blocks of 64-bit words (64 MB total). Each key sets one bit per word in one block.
_BLOOM_BLOCKS = 1_000_000
_WORDS_PER_BLOCK = 8

_MIN_ROWS_PER_SALT = 200
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from an input folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD)).cast("bigint")


def digest(value: Column) -> Column:
    """Return a string's binary SHA-256 digest, used to avoid shuffling the full string."""
    return F.unhex(F.sha2(value, 256))


def doc_key() -> Column:
    """Build a join key that distinguishes different texts with the same ID. Using a struct makes it null-safe."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))


def row_key() -> Column:
    """Return a digest of all columns. Rows with the same key are interchangeable."""
    return digest(F.to_json(F.struct("*"), _MICROSECOND_TIMESTAMP_OPTIONS))


def broadcast_if_small(narrow: DataFrame) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if it is within `MAX_BROADCAST_ROWS`."""
    return F.broadcast(narrow) if narrow.count() <= MAX_BROADCAST_ROWS else narrow


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, key: str, listed: bool = True
) -> DataFrame:
    """Semi-join wide `rows` to `keys` on `key`, or anti-join if `listed` is false.

    `keys` should be materialized, and its key column must have the same name and type as in `rows`.

    If `keys` is too large to broadcast, a fixed-size Bloom filter prefilters the rows, and only those that pass
    are shuffled for the exact join. The false positive rate is negligible at 10 million keys, about 1/6 at
    100 million and close to 1 at 300 million. The result is exact at any size.
    """
    keys = keys.select(key)
    how = "left_semi" if listed else "left_anti"
    if keys.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(keys), key, how)
    bloom, might_contain = _build_bloom_filter(keys, key)
    verified = rows.join(bloom, might_contain, "left_semi").join(keys, key, how)
    return (
        verified
        if listed
        else verified.unionByName(rows.join(bloom, might_contain, "left_anti"))
    )


def join_sparse(rows: DataFrame, narrow: DataFrame, key: str) -> DataFrame:
    """Inner-join to a materialized table that matches few rows.

    Like `filter_by_keys`, this uses a broadcast join or a Bloom filter to avoid shuffling unmatched rows.
    """
    if narrow.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(narrow), key)
    return rows.join(*_build_bloom_filter(narrow, key), "left_semi").join(narrow, key)


def _build_bloom_filter(keys: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """Return a broadcast table of Bloom filter blocks and the join condition that tests membership."""
    block_id = F.pmod(F.xxhash64(key), F.lit(_BLOOM_BLOCKS))
    masks = {
        f"_word_{word}": F.expr(
            f"shiftleft(1L, int(shiftrightunsigned(xxhash64({key}, 1), {6 * word}) & 63))"
        )
        for word in range(_WORDS_PER_BLOCK)
    }
    blocks = keys.groupBy(block_id.alias("_block")).agg(
        *(F.bit_or(mask).alias(word) for word, mask in masks.items())
    )
    bit_checks = (mask.bitwiseAND(F.col(word)) != 0 for word, mask in masks.items())
    return F.broadcast(materialize(blocks)), reduce(
        and_, bit_checks, block_id == F.col("_block")
    )


def exclude_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop documents whose `doc_key` appears in the `key` column of `keys`, preserving all columns."""
    keyed_docs = docs.select(doc_key().alias("key"), F.struct("*").alias("row"))
    return filter_by_keys(
        keyed_docs, materialize(keys.select("key")), "key", listed=False
    ).select("row.*")


def fetch_rows(
    plan: DataFrame, docs: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Look up the document for each row of `plan` by `row_key` and add the plan's `extra_columns`.

    These overwrite columns of the same name. Each distinct document is shuffled once, however often it is used.
    """
    keyed_docs = docs.select(
        row_key().alias("row_key"), F.struct("*").alias("row")
    ).dropDuplicates(["row_key"])
    row = F.col("row")
    for name in extra_columns:
        row = row.withField(name, F.col(name))
    return (
        keyed_docs.join(plan.select("row_key", *extra_columns), "row_key")
        .select(row.alias("row"))
        .select("row.*")
    )


def join_groups_salted(
    rows: DataFrame,
    groups: DataFrame,
    key: str,
    count_column: str,
    salt_by: Column | str,
    how: str = "inner",
    may_broadcast: bool = True,
) -> DataFrame:
    """Join `rows` to `groups`, which has one row per `key`, salting hot keys to mitigate skew.

    `count_column` in `groups` holds each key's row count, and `salt_by` is hashed to assign each row a salt. Only
    groups larger than an average shuffle partition are salted, so the broadcast table of hot keys has at most one
    row per partition. If `may_broadcast` is false, a sort-merge join shuffles both sides regardless of file size.
    """
    groups = materialize(groups)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_salt = max(
        (groups.agg(F.sum(count_column)).first()[0] or 0) / num_partitions,
        _MIN_ROWS_PER_SALT,
    )
    num_salts = F.ceil(F.col(count_column) / rows_per_salt)
    hot_keys = groups.filter(F.col(count_column) > rows_per_salt).select(
        key, num_salts.alias("_salts")
    )
    salt = F.pmod(F.xxhash64(salt_by), F.coalesce("_salts", F.lit(1)))
    salted_rows = rows.join(F.broadcast(hot_keys), key, "left").withColumn(
        "_salt", salt
    )
    replicated_groups = groups.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    if not may_broadcast:
        replicated_groups = replicated_groups.hint("merge")
    return salted_rows.join(replicated_groups, [key, "_salt"], how).drop(
        "_salt", "_salts"
    )


def with_running_total(
    rows: DataFrame,
    name: str,
    value: str,
    order: Sequence[str],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add column `name` with the inclusive running total of `value` per group. Scales to groups of any size.

    Rows are range-partitioned. Each task computes a local running total, which is then offset by the group's
    total in the preceding partitions.
    """
    partitioned = rows.repartitionByRange(*group, *order)
    sliced = materialize(
        partitioned.withColumn(
            "_slice", F.struct(*group, F.spark_partition_id().alias("_no"))
        )
    )
    offset_window = Window.partitionBy(
        F.lit(0), *(f"_slice.{column}" for column in group)
    ).orderBy("_slice._no")
    subtotals = sliced.groupBy("_slice").agg(F.sum(value).alias("_sum"))
    offsets = subtotals.select(
        "_slice", (F.sum("_sum").over(offset_window) - F.col("_sum")).alias("_offset")
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = F.col("_offset") + F.sum(value).over(running_window)
    return sliced.join(offsets, "_slice").select(
        *rows.columns, running_total.alias(name)
    )
