"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

Each task computes partial moment sums, which Spark aggregates by matrix row. The driver collects a single
dimensions-by-dimensions matrix, regardless of the number of vectors. `spectral` computes its eigendecomposition,
and the resulting projection is broadcast, so applying it to a table requires no shuffle.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.arrow import (
    DOUBLES,
    map_batches,
    matrix_to_list_array,
    register_pickle_by_value,
)
from starsift.llm.spectral import leading_eigenpairs

# Larger values could overflow the norm of the covariance matrix. This is far outside the float32 range.
MAX_ABS_VALUE = 1e60
# Components below this explained variance ratio are rounding noise, which whitening would amplify.
MIN_EXPLAINED_VARIANCE_RATIO = 1e-12

_MATRIX_ROW_SCHEMA = "line BIGINT, entries ARRAY<DOUBLE>"


@dataclass(frozen=True)
class Moments:
    """The count, mean and population covariance (divisor `count`) of a set of vectors.

    The mean is `origin + offset`. Storing them separately preserves precision when centring vectors far from zero.
    """

    count: int
    origin: np.ndarray
    offset: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening transform. `components` holds unit column vectors, sorted by descending `variances`."""

    moments: Moments
    components: np.ndarray
    variances: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.moments.covariance.trace()

    def apply(self, spark: SparkSession, vector: Column) -> Column:
        """Whiten a vector column, returning null for invalid vectors that fitting would skip."""
        scaled_components = self.components / np.sqrt(self.variances)
        broadcast_params = spark.sparkContext.broadcast(
            (self.moments.origin, self.moments.offset, scaled_components)
        )

        def whiten_vectors(vectors: pa.Array) -> pa.Array:
            origin, offset, projection = broadcast_params.value
            is_valid, block = _stack_valid_vectors(vectors, len(origin))
            list_offsets = np.r_[0, np.cumsum(is_valid) * projection.shape[1]].astype(
                np.int32
            )
            whitened = (block - origin - offset) @ projection
            return pa.ListArray.from_arrays(
                list_offsets, whitened.ravel(), mask=pa.array(~is_valid)
            )

        return map_batches(vector.cast("array<double>"), whiten_vectors, DOUBLES)

    def identity_error(self, df: DataFrame, column: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened vectors' covariance and the identity matrix."""
        num_components = len(self.variances)
        stats = moments(
            df.select(self.apply(df.sparkSession, F.col(column))),
            np.zeros(num_components),
        )
        return float(np.abs(stats.covariance - np.eye(num_components)).max(initial=0))


def fit_whitening(
    df: DataFrame, column: str = "embedding", components: int | None = None
) -> WhiteningModel:
    """Fit a whitening model on the vectors in `column`, keeping the top `components` (all by default).

    The dimensionality is the most common vector length, with ties going to the larger. Vectors of other lengths are
    skipped, as are null or empty vectors and those with an entry that is null, non-finite or beyond `MAX_ABS_VALUE`.
    Rows are not deduplicated. Components of equal variance form an arbitrary basis of their eigenspace. Zero-variance
    components are dropped, so a single vector or an empty table yields none. Other columns are ignored.
    """
    if components is not None and components < 1:
        raise ValueError("components must be positive")
    length_counts = (
        df.groupBy(F.array_size(column).alias("length")).count().filter("length > 0")
    )
    dimensions = (
        length_counts.agg(F.max_by("length", F.struct("count", "length"))).first()[0]
        or 0
    )
    stats = moments(df.select(column), _compute_mean(df.select(column), dimensions))
    variances, eigenvectors = leading_eigenpairs(
        stats.covariance, components or dimensions
    )
    has_variance = variances > MIN_EXPLAINED_VARIANCE_RATIO * stats.covariance.trace()
    return WhiteningModel(stats, eigenvectors[:, has_variance], variances[has_variance])


def whiten(
    df: DataFrame, column: str = "embedding", components: int | None = None
) -> DataFrame:
    """Fit a model with `fit_whitening` and replace `column` with the whitened vectors, keeping all rows and columns."""
    model = fit_whitening(df, column, components)
    return df.withColumn(column, model.apply(df.sparkSession, F.col(column)))


def moments(vectors: DataFrame, origin: np.ndarray) -> Moments:
    """Compute the moments of the valid vectors in a single-column DataFrame, centring them on `origin` first."""

    def compute_gram_matrix(block: np.ndarray) -> np.ndarray:
        centred = _append_ones_column(block - origin)
        return centred.T @ centred

    sums = _sum_over_blocks(vectors, len(origin), compute_gram_matrix)
    count = int(sums[-1, -1])
    means = sums / max(count, 1)
    offset = means[-1, :-1]
    covariance = (means + means.T)[:-1, :-1] / 2
    # Identical vectors must have zero variance, despite any rounding error in their mean.
    has_variance = covariance.trace() > (1 + MIN_EXPLAINED_VARIANCE_RATIO) * (
        offset @ offset
    )
    return Moments(
        count, origin, offset, (covariance - np.outer(offset, offset)) * has_variance
    )


def _compute_mean(vectors: DataFrame, dimensions: int) -> np.ndarray:
    (sums,) = _sum_over_blocks(
        vectors,
        dimensions,
        lambda block: _append_ones_column(block).sum(axis=0, keepdims=True),
    )
    return sums[:-1] / max(sums[-1], 1)


def _append_ones_column(block: np.ndarray) -> np.ndarray:
    return np.column_stack([block, np.ones(len(block))])


def _stack_valid_vectors(
    vectors: pa.Array, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a validity mask and a matrix with one row per valid vector."""
    is_valid = vectors.value_lengths().fill_null(-1).to_numpy() == dimensions
    block = (
        vectors.filter(is_valid)
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(is_valid.sum(), dimensions)
    )
    in_range = (np.abs(block) <= MAX_ABS_VALUE).all(axis=1)
    is_valid[is_valid] = in_range
    return is_valid, block[in_range]


def _sum_over_blocks(
    vectors: DataFrame, dimensions: int, block_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply `block_fn` to each block of valid vectors and sum the resulting matrices."""
    register_pickle_by_value()

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (_stack_valid_vectors(batch[0], dimensions)[1] for batch in batches)
        total = sum(block_fn(block) for block in blocks if len(block))
        if np.ndim(total):
            yield pa.record_batch(
                {"line": np.arange(len(total)), "entries": matrix_to_list_array(total)}
            )

    def sum_matrix_row(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            batch["entries"].flatten().to_numpy().reshape(len(batch), -1).sum(axis=0)
            for batch in batches
        )
        yield pa.record_batch(
            {"line": [key[0].as_py()], "entries": matrix_to_list_array(total[None])}
        )

    partial_sums = (
        vectors.toDF("vector")
        .select(F.col("vector").cast("array<double>"))
        .mapInArrow(sum_partition, _MATRIX_ROW_SCHEMA)
    )
    matrix_rows = (
        partial_sums.groupBy("line")
        .applyInArrow(sum_matrix_row, _MATRIX_ROW_SCHEMA)
        .toArrow()
        .sort_by("line")
    )
    if not len(matrix_rows):
        return block_fn(np.empty((0, dimensions)))
    return (
        matrix_rows["entries"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(matrix_rows), -1)
    )
