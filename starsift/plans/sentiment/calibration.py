"""Temperature scaling (Guo et al., "On Calibration of Modern Neural Networks", 2017).

The loss is convex in the inverse temperature (`sharpness`). Newton's method converges in a few
iterations, each of which runs a single aggregation for all models.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.plans.sentiment.rules import common_label
from starsift.plans.sentiment.scorer import ClassificationHead, Scorer
from starsift.sources.scratch import materialize

TEMPERATURE_RANGE = (0.05, 20.0)

_TOLERANCE = 1e-7
_MAX_PASSES = 100


@dataclass
class _NewtonBisectionSolver:
    """Bracketed Newton solver that falls back to bisection when a step would leave the bracket."""

    low: float
    high: float
    sharpness: float = 1.0
    settled: bool = False

    def step(self, gradient: float, hessian: float) -> None:
        if gradient > 0:
            self.high = self.sharpness
        else:
            self.low = self.sharpness
        candidate = self.sharpness - gradient / hessian if hessian > 0 else -1.0
        if not self.low <= candidate <= self.high:
            candidate = sqrt(self.low * self.high)
        self.settled = abs(candidate - self.sharpness) <= _TOLERANCE * candidate
        self.sharpness = candidate


def _calibration_struct(head: ClassificationHead) -> Column:
    true_class = F.array_position(
        F.lit([common_label(label) for label in head.labels]), F.col("hand_label")
    )
    return F.struct(
        F.lit(head.model).alias("model"),
        head.logits().alias("own"),
        true_class.alias("answer"),
    )


def _count_by_margins(labelled: DataFrame, scorer: Scorer) -> DataFrame:
    """Count reviews by model, fold and `margins` (each class's logit minus the true class's logit)."""
    scored = scorer.with_logits(labelled).select(
        "fold", F.inline(F.array(*map(_calibration_struct, scorer.heads)))
    )
    margins = F.expr(
        "sort_array(transform(own, logit -> logit - own[int(answer) - 1]))"
    )
    review_margins = scored.filter("answer > 0").withColumn("margins", margins)
    margin_counts = review_margins.groupBy("model", "fold", "margins").agg(
        F.count("*").alias("reviews")
    )
    return margin_counts.withColumn("top", F.array_max("margins"))


def _moment_sql(power: int, inv_temp: str) -> str:
    """Build SQL that sums the margins raised to `power`, weighted by their unnormalized softmax."""
    return f"aggregate(margins, 0D, (total, m) -> total + pow(m, {power}) * exp({inv_temp} * (m - top)))"


def _mean_loss_sql(inv_temp: str, fold: str) -> str:
    loss = f"{inv_temp} * top + ln({_moment_sql(0, inv_temp)})"
    fold_filter = f"FILTER (WHERE fold = '{fold}')"
    return f"sum(reviews * ({loss})) {fold_filter} / sum(reviews) {fold_filter}"


def _lookup_by_model(values: Mapping[str, object]) -> Column:
    return F.create_map(*map(F.lit, chain.from_iterable(values.items())))[
        F.col("model")
    ]


def _compute_loss_derivatives(
    train: DataFrame, inv_temps: Mapping[str, list[float]]
) -> dict[tuple[str, float], tuple]:
    """Compute the first and second derivatives of each model's total loss at its given inverse temperatures."""
    moments = train.withColumn(
        "sharpness", F.explode(_lookup_by_model(inv_temps))
    ).selectExpr(
        "model",
        "sharpness",
        "reviews",
        *(f"{_moment_sql(power, 'sharpness')} AS m{power}" for power in range(3)),
    )
    derivatives = moments.groupBy("model", "sharpness").agg(
        F.expr("sum(reviews * m1 / m0)"),
        F.expr("sum(reviews * (m2 / m0 - pow(m1 / m0, 2)))"),
    )
    return {row[:2]: row[2:] for row in derivatives.collect()}


def _fit_inverse_temperatures(
    train: DataFrame, models: Sequence[str]
) -> dict[str, float]:
    low, high = sorted(1 / temperature for temperature in TEMPERATURE_RANGE)
    solvers = {model: _NewtonBisectionSolver(low, high) for model in models}
    derivatives = _compute_loss_derivatives(
        train, dict.fromkeys(models, [low, 1.0, high])
    )
    for model, solver in solvers.items():
        decreasing_at_low = derivatives.get((model, low), (0,))[0] < 0
        increasing_at_high = derivatives.get((model, high), (0,))[0] > 0
        solver.settled = not (decreasing_at_low and increasing_at_high)
        if decreasing_at_low != increasing_at_high:
            solver.sharpness = high if decreasing_at_low else low

    for _ in range(_MAX_PASSES):
        for model, solver in solvers.items():
            if not solver.settled:
                solver.step(*derivatives[model, solver.sharpness])
        pending = {
            model: [solver.sharpness]
            for model, solver in solvers.items()
            if not solver.settled
        }
        if not pending:
            return {model: solver.sharpness for model, solver in solvers.items()}
        derivatives = _compute_loss_derivatives(train, pending)
    raise ArithmeticError(f"the temperatures did not converge in {_MAX_PASSES} passes")


def calibrate(labelled: DataFrame, scorer: Scorer) -> DataFrame:
    """Fit each model's temperature on the training fold and report test loss before and after scaling."""
    margin_counts = materialize(_count_by_margins(labelled, scorer))
    inv_temps = _fit_inverse_temperatures(
        margin_counts.filter("fold = 'train'"), [head.model for head in scorer.heads]
    )
    by_model = margin_counts.withColumn(
        "sharpness", _lookup_by_model(inv_temps)
    ).groupBy("model")
    report = by_model.agg(
        F.expr("sum(if(fold = 'train', reviews, 0)) AS n_train"),
        F.expr("sum(if(fold = 'test', reviews, 0)) AS n_test"),
        F.expr("1 / max(sharpness) AS temperature"),
        F.expr(_mean_loss_sql("sharpness", "train")).alias("train_loss"),
        F.expr(_mean_loss_sql("1", "test")).alias("test_loss_before"),
        F.expr(_mean_loss_sql("sharpness", "test")).alias("test_loss_after"),
    )
    return report.filter("n_train > 0")
