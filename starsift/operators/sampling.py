"""Deterministic uniform sampling with an exact sample size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.operators.keyed import lookup, top_per_group
from starsift.sources.scratch import materialize


def exact_sample(
    df: DataFrame, id_col: str, size: int, seed: int, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the `size` rows of each group with the smallest MD5 of `<seed>:<id>`, plus the group's `population`.

    A first pass builds a histogram of the hashes by bit length. That gives the exact bit-length cutoff
    for the sample, so only about twice `size` rows per group are shuffled and sorted.
    """
    if size < 0:
        raise ValueError(f"a sample cannot have {size} rows")
    hashed = df.withColumn(
        "_draw", F.md5(F.concat_ws(":", F.lit(seed), id_col))
    ).withColumn(
        "_bits", F.expr("length(bin(CAST(conv(left(_draw, 15), 16, 10) AS BIGINT)))")
    )
    bin_counts = hashed.groupBy(*group_by, "_bits").agg(F.count("*").alias("_rows"))
    histogram = materialize(bin_counts.withColumn("_all", F.lit(0)))
    group_window = Window.partitionBy("_all", *group_by)
    candidate_bins = histogram.withColumns(
        {
            "_before": F.sum("_rows").over(group_window.orderBy("_bits"))
            - F.col("_rows"),
            "population": F.sum("_rows").over(group_window),
        }
    ).filter(F.col("_before") < size)
    candidates = lookup(hashed, candidate_bins, [*group_by, "_bits"], "inner")
    sample = top_per_group(
        candidates, ["_all", *group_by], ["_draw", id_col], size, "_place"
    )
    return sample.select(*df.columns, "population")
