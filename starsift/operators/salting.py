"""Hot-key salting for large skewed joins.

Adaptive query execution splits a partition only once it is several times the median size and hundreds of
megabytes, and only if the shuffle statistics are accurate enough to show it. Salting has none of these
requirements, but costs an extra pass over the join key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.keyed import lookup

# At most 100 keys can reach this share of the rows, which bounds both the hot-key list and the replicated rows.
HOT_KEY_MIN_SHARE = 0.01

_SALTS_PER_PARTITION = 8
_MAX_SALTS = 10_000


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the session's broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the non-null keys found in at least `HOT_KEY_MIN_SHARE` of the rows. May include false positives."""
    return [
        value
        for value in df.freqItems([key], HOT_KEY_MIN_SHARE).first()[0]
        if value is not None
    ]


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, hot_keys: Sequence, id_col: str
) -> DataFrame:
    """Inner join on `key`, salting the rows of `hot_keys` by `id_col` and replicating their `lookup_df` rows."""
    if not hot_keys:
        return df.join(lookup_df, key)
    salted, replicated = _add_salt(
        df, lookup_df, F.col(key).isin(list(hot_keys)), id_col
    )
    return salted.join(replicated, [key, "_salt"]).drop("_salt")


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    how: str = "left",
    census: DataFrame | None = None,
) -> DataFrame:
    """Run a `lookup` that salts hot keys, including null, by `id_col`, unless `lookup_df` can be broadcast.

    Hot keys are detected by scanning the key columns of `df`. If those are expensive to compute, pass a DataFrame
    with a similar key distribution as `census`. It affects only load balancing across tasks, never the result.
    """
    if fits_broadcast(lookup_df):
        return lookup(df, lookup_df, keys, how)
    is_hot = _has_hot_key(df, keys, df if census is None else census)
    return lookup(
        *_add_salt(df, lookup_df, is_hot, id_col), [*keys, "_salt"], how
    ).drop("_salt")


def shuffled_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    how: str = "left",
) -> DataFrame:
    """Like `salted_lookup`, but never broadcast either side. Use when `df` is far larger than Spark estimates.

    This happens after an explode, where Spark assumes the row count is unchanged.
    """
    salted, replicated = _add_salt(df, lookup_df, _has_hot_key(df, keys, df), id_col)
    return lookup(salted, replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def _has_hot_key(df: DataFrame, keys: Sequence[str], census: DataFrame) -> Column:
    # Hashes depend on the data type, so cast the keys to make both sides agree on which are hot.
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in keys)
    )
    return key_hash.isin(find_hot_keys(census.select(key_hash.alias("hash")), "hash"))


def _add_salt(
    df: DataFrame, lookup_df: DataFrame, is_hot: Column, id_col: str
) -> tuple[DataFrame, DataFrame]:
    """Add `_salt` to both sides. For hot keys, each `df` row gets one salt and `lookup_df` is replicated per salt."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = min(_SALTS_PER_PARTITION * num_partitions, _MAX_SALTS)
    replication_factor = F.when(is_hot, num_salts).otherwise(1).cast("bigint")
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(id_col), replication_factor))
    return salted, lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), replication_factor - 1))
    )
