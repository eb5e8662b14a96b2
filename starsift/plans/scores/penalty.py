"""The penalty for negative reviews, and the scenarios that set its severity."""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.numbers import clip_stars


class Scenario(NamedTuple):
    """A named set of penalty parameters."""

    name: str
    lam: float  # Base penalty, in stars, if every review text is negative.
    gamma: float  # Exponent on the negative share; values above 1 dampen the penalty for small shares.
    beta: float  # Extra weight for mismatches between sentiment and star rating.
    min_reviews: int  # With fewer reviews than this, the penalty is scaled down.

    @property
    def column(self) -> str:
        """The name of this scenario's column in the score table."""
        return f"final_score__{self.name}"


# The published scenarios, in order of increasing severity.
SCENARIOS = (
    Scenario("soft", lam=0.4, gamma=1.0, beta=0.5, min_reviews=10),
    Scenario("balanced", lam=0.8, gamma=1.2, beta=1.0, min_reviews=10),
    Scenario("strict", lam=1.3, gamma=1.5, beta=1.5, min_reviews=10),
    Scenario("very_strict", lam=1.7, gamma=1.8, beta=2.0, min_reviews=15),
)
BALANCED = SCENARIOS[1]

PARAMETERS = Scenario._fields[1:]

# The penalty is the product of these factors.
_FACTORS = {
    "negativity": "{lam} * pow(share_neg, {gamma})",
    "mismatch_boost": "1 + {beta} * mismatch_rate",
    "trust": "0.5 + 0.5 * relevant_rate",
    "confidence": "least(1, coalesce(reviews_count, 0) / greatest(1, {min_reviews}))",
}
FACTORS = tuple(_FACTORS)


def penalty(scenario: Scenario) -> Column:
    """Return a SKU's negative sentiment penalty under the scenario, in stars."""
    return F.expr(
        " * ".join(
            f"({factor.format(**scenario._asdict())})" for factor in _FACTORS.values()
        )
    )


def final_score(scenario: Scenario) -> Column:
    """Return a SKU's `base_score` minus its penalty under the scenario, clipped to the star scale."""
    return clip_stars(F.col("base_score") - penalty(scenario))


def apply_scenarios(
    skus: DataFrame, scenarios: Sequence[Scenario] = SCENARIOS
) -> DataFrame:
    """Return one row per SKU and `scenario`, with its parameters, `FACTORS`, `penalty` and `final_score`."""
    scenario_array = F.from_json(
        F.lit(json.dumps([scenario._asdict() for scenario in scenarios])),
        "ARRAY<STRUCT<name: STRING, lam: DOUBLE, gamma: DOUBLE, beta: DOUBLE, min_reviews: INT>>",
    )
    param_cols = {name: name for name in PARAMETERS}
    return (
        skus.select("*", F.inline(scenario_array))
        .withColumnRenamed("name", "scenario")
        .withColumns(
            {
                name: F.expr(factor.format(**param_cols))
                for name, factor in _FACTORS.items()
            }
        )
        .withColumn("penalty", F.expr(" * ".join(FACTORS)))
        .withColumn("final_score", clip_stars(F.expr("base_score - penalty")))
    )
