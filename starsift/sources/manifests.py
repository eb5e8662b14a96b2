"""Read and write URL manifests. Each file contains one UTF-8 JSON array of product URLs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

URLS_PER_FILE = 100_000


def _folder_name(list_name: Column) -> Column:
    """Build a slug that is safe and short enough for any file system, with a hash suffix for uniqueness."""
    slug = F.right(F.regexp_replace(list_name, r"[^A-Za-z0-9]+", "-"), F.lit(100))
    return F.concat_ws("-", F.btrim(slug, F.lit("-")), F.md5(list_name))


def write_manifests(
    df: DataFrame, list_name: Column, path: str, urls_per_file: int = URLS_PER_FILE
) -> None:
    """Write each list's `product_url` values, ordered by `idx`, to `list=<name>/part=<n>/`.

    Lists longer than `urls_per_file` are split into parts so that no task has to hold an entire list in memory.
    """
    part = F.floor(F.col("idx") / urls_per_file)
    urls = F.sort_array(F.collect_list(F.struct("idx", "product_url")))["product_url"]
    manifests_df = df.groupBy(list_name.alias("list"), part.alias("part")).agg(
        F.to_json(urls).alias("body")
    )
    partition_columns = {
        "list": _folder_name(F.col("list")),
        "part": F.format_string("%06d", "part"),
    }
    manifests_df.withColumns(partition_columns).write.partitionBy(
        *partition_columns
    ).text(path)


def read_manifests(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under `path` as one manifest. `manifest_id` is a hash of the file path."""
    files_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files_df.selectExpr(
        "xxhash64(_metadata.file_path) AS manifest_id", "value AS body"
    )
