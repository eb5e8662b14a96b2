"""Ridge regression on two crossed factors: `wide`, of any cardinality, and `narrow`, usually of low cardinality.

Given the narrow effects, each wide effect has a closed form. Substituting it leaves a symmetric
positive-definite system (the Schur complement) with one unknown per narrow level.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.arrow import register_pickle_by_value
from starsift.operators.keyed import lookup
from starsift.sources.scratch import materialize

# Up to this many narrow levels, the system matrix takes at most 8 MB and is solved directly.
MAX_DIRECT_LEVELS = 1_000

_TOLERANCE = 1e-12
_MAX_ITERATIONS = 500


def two_way_ridge(
    cells: DataFrame, penalty: float, max_direct_levels: int = MAX_DIRECT_LEVELS
) -> DataFrame:
    """Fit the effects that minimise the sum of squared errors plus `penalty` times the sum of squared effects.

    `cells` has one row per pair of `wide` (any type) and `narrow` (BIGINT) levels, with the count `n` and
    sum `total` of its observations. The result has one row per level of either factor, with the level's
    `n`, `total` and `effect`; the other factor's column is null.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive")
    cells = materialize(cells)
    wide_stats = cells.groupBy("wide").agg(
        (F.sum("n") + penalty).alias("mass"), F.sum("total").alias("wide_total")
    )
    cells = materialize(lookup(cells, wide_stats, ["wide"]))
    system = cells.groupBy("narrow").agg(
        (F.sum("n") + penalty).alias("diagonal"),
        F.expr("sum(total - n * wide_total / mass) AS target"),
    )
    local_system = system.limit(max_direct_levels + 1).toArrow()
    use_direct_solver = local_system.num_rows <= max_direct_levels
    narrow_effects = (
        _solve_directly(cells, local_system)
        if use_direct_solver
        else _solve_iteratively(cells, system)
    )

    joined = lookup(cells, narrow_effects, ["narrow"])
    sum_exprs = F.sum("n").alias("n"), F.sum("total").alias("total")
    wide_df = joined.groupBy("wide").agg(
        *sum_exprs, F.expr("sum((total - n * effect) / mass) AS effect")
    )
    narrow_df = joined.groupBy("narrow").agg(
        *sum_exprs, F.max("effect").alias("effect")
    )
    return wide_df.unionByName(narrow_df, allowMissingColumns=True)


def _solve_directly(cells: DataFrame, system: pa.Table) -> DataFrame:
    """Build the matrix in one pass and solve on the driver. A wide level has at most one cell per narrow level."""
    system = system.sort_by("narrow")
    levels = system["narrow"].to_numpy()

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((len(levels), len(levels)))
        for batch in batches:
            row_indices = batch["cells"].value_parent_indices().to_numpy()
            narrow, weights = (
                field.to_numpy() for field in batch["cells"].flatten().flatten()
            )
            dense = np.zeros((batch.num_rows, len(levels)))
            dense[row_indices, np.searchsorted(levels, narrow)] = weights
            gram += dense.T @ dense
        nonzero_indices = np.flatnonzero(gram)
        yield pa.record_batch(
            {"entry": nonzero_indices, "value": gram.ravel()[nonzero_indices]}
        )

    register_pickle_by_value()
    vectors = cells.groupBy("wide").agg(
        F.expr("collect_list(struct(narrow, n / sqrt(mass))) AS cells")
    )
    partial_grams = vectors.select("cells").mapInArrow(
        compute_partial_gram, "entry BIGINT, value DOUBLE"
    )
    gram_entries = (
        partial_grams.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    )

    matrix = np.diag(system["diagonal"].to_numpy().astype(float))
    matrix.flat[gram_entries["entry"].to_numpy()] -= gram_entries["value"].to_numpy()
    effects = np.linalg.solve(matrix, system["target"].to_numpy())
    return cells.sparkSession.createDataFrame(
        pa.table({"narrow": levels, "effect": effects})
    )


def _solve_iteratively(cells: DataFrame, system: DataFrame) -> DataFrame:
    """Solve the system by preconditioned conjugate gradients, storing each vector as a DataFrame column."""
    init_exprs = [
        "narrow",
        "diagonal",
        "0D AS effect",
        "target AS residual",
        "target / diagonal AS direction",
    ]
    state = materialize(system.selectExpr(*init_exprs))
    error = initial_error = _sum(state, "residual * residual / diagonal")
    for _ in range(_MAX_ITERATIONS):
        if error <= initial_error * _TOLERANCE**2:
            return state.select("narrow", "effect")
        state = materialize(_with_matvec_product(cells, state))
        step_size = error / _sum(state, "direction * image")
        state = state.withColumns(
            {
                "effect": F.col("effect") + F.col("direction") * step_size,
                "residual": F.col("residual") - F.col("image") * step_size,
            }
        ).drop("image")
        previous_error = error
        error = _sum(state, "residual * residual / diagonal")
        state = state.withColumn(
            "direction",
            F.expr("residual / diagonal")
            + F.col("direction") * (error / previous_error),
        )
    raise ArithmeticError(
        f"the effects did not converge in {_MAX_ITERATIONS} iterations"
    )


def _with_matvec_product(cells: DataFrame, state: DataFrame) -> DataFrame:
    """Add `image`, the system matrix times `direction`, by aggregating per wide level and then per narrow level."""
    joined = lookup(cells, state.select("narrow", "direction"), ["narrow"])
    wide_sums = joined.groupBy("wide").agg(F.expr("sum(n * direction / mass) AS echo"))
    narrow_sums = (
        lookup(cells, wide_sums, ["wide"])
        .groupBy("narrow")
        .agg(F.expr("sum(n * echo) AS returned"))
    )
    matvec = F.expr("diagonal * direction - returned")
    return (
        state.join(narrow_sums, "narrow").withColumn("image", matvec).drop("returned")
    )


def _sum(df: DataFrame, expression: str) -> float:
    return df.selectExpr(f"sum({expression})").first()[0]
