"""SparkSession builder and the configuration the jobs are tuned for."""

import logging
from collections.abc import Mapping
from functools import lru_cache

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

_SKEW_SETTINGS = {
    # One product, category or text can account for a third of a table, so always split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, Spark averages shuffle block sizes above 2,000 partitions, which hides the skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
}

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    **_SKEW_SETTINGS,
    # When there are too many failed visits to broadcast, a Bloom filter of at most 32 MB still avoids
    # shuffling the HTML of the other visits.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "4g",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": str(2**25),
    "spark.sql.optimizer.runtime.bloomFilter.maxNumItems": str(2**25),
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(2**28),
    "spark.sql.optimizer.runtime.bloomFilter.maxNumBits": str(2**28),
    # Streaming state never expires, so store it off-heap and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Unlike INT96, this type has Parquet statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Listing a few years of monthly partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # JVM lowercasing is faster than ICU and has no lookup tables to initialize.
    "spark.sql.icu.caseMappings.enabled": "false",
    # The default cache size of 100 is too small to reuse compiled classes across micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # AQE regenerates the full plan description after every stage; simple mode is much faster to render.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "starsift", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with `overrides` applied on top of `SETTINGS`. The caller sets master, memory and partitions."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


@lru_cache(maxsize=8)
def warn_unless_skew_safe(spark: SparkSession) -> None:
    """Warn once per session if an externally built session is missing the skew join settings."""
    actual = {
        key: spark.conf.get(key, "true" if key.endswith(".enabled") else None)
        for key in _SKEW_SETTINGS
    }
    if missing := [
        f"{key}={value}"
        for key, value in _SKEW_SETTINGS.items()
        if actual[key] in (None, "false")
    ]:
        log.warning(
            "Joins on hot keys may be slow in this session. Set %s", ", ".join(missing)
        )
