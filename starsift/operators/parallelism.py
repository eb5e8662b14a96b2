"""Repartitioning to use all cores when a small input feeds expensive per-row work."""

from pyspark.sql import DataFrame


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a batch file scan whose splits occupy at most half the cores; return other inputs unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or 2 * df.rdd.getNumPartitions() > num_cores:
        return df
    return df.repartition(num_cores)
