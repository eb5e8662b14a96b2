"""SKU rankings by score, and the correlation between them."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.numbers import round_for_ranking
from starsift.operators.keyed import top_per_group
from starsift.operators.ordering import with_ranks
from starsift.plans.scores.penalty import BALANCED, SCENARIOS, Scenario


def get_top_and_bottom_skus(
    scores: DataFrame, top_n: int = 10, scenario: Scenario = BALANCED
) -> DataFrame:
    """Return the `top_n` best and worst SKUs per category, breaking ties by descending review count."""
    categorized = scores.filter("category_id IS NOT NULL").withColumn(
        "score", round_for_ranking(scenario.column)
    )
    stacked = categorized.selectExpr(
        "*", "stack(2, 'best', -score, 'worst', score) AS (side, distance)"
    )
    ranked = top_per_group(
        stacked,
        ["category_id", "side"],
        ["distance", F.desc("reviews_count"), "sku"],
        top_n,
    )
    return ranked.select(
        "category_id", "side", "place", "sku", "brand", "reviews_count", scenario.column
    )


def _compare_ranks(measures: Sequence[str], index_a: int, index_b: int) -> Column:
    rank_a = f"rank_{index_a}"
    rank_b = f"rank_{index_b}"
    return F.struct(
        F.lit(measures[index_a]).alias("measure_a"),
        F.lit(measures[index_b]).alias("measure_b"),
        F.expr("count(*) AS skus"),
        F.expr(
            f"try_divide(covar_pop({rank_a}, {rank_b}), sqrt(var_pop({rank_a}) * var_pop({rank_b}))) AS spearman"
        ),
        F.expr(f"avg(abs({rank_a} - {rank_b})) AS mean_shift"),
        F.expr(f"max(abs({rank_a} - {rank_b})) AS max_shift"),
    )


def compute_rank_agreement(
    scores: DataFrame, scenarios: Sequence[Scenario] = SCENARIOS
) -> DataFrame:
    """Compute pairwise agreement between catalogue-wide rankings by raw rating, base score and each scenario."""
    columns = {"raw": "rating_raw", "base": "base_score"} | {
        scenario.name: scenario.column for scenario in scenarios
    }
    measures = list(columns)
    indices = range(len(columns))
    unpivoted = scores.select(
        "sku", F.posexplode(F.array(*columns.values())).alias("measure", "value")
    )
    ranked = with_ranks(unpivoted, round_for_ranking("value"), ["measure"], "sku")
    ranks = ranked.groupBy("sku").agg(
        *(
            F.expr(f"max(mean_rank) FILTER (WHERE measure = {index}) AS rank_{index}")
            for index in indices
        )
    )
    comparisons = F.array(
        *(_compare_ranks(measures, *pair) for pair in combinations(indices, 2))
    )
    return (
        ranks.agg(comparisons.alias("comparisons"))
        .select(F.inline("comparisons"))
        .filter("skus > 0")
    )
