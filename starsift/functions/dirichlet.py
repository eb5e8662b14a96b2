"""Quantiles of the mean rating when the star probabilities follow a Dirichlet distribution.

The mean is at most `x` exactly when a weighted sum of independent gamma variables is at most zero.
That probability is found by inverting the sum's characteristic function (Imhof, 1961), which is
deterministic, accurate to 0.01 stars, and far cheaper than sampling to that accuracy.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from starsift.functions.arrow import DOUBLES, map_batches, matrix_to_list_array
from starsift.functions.numbers import STARS

_STARS = np.array(STARS, dtype=float)
_LOG_STEP = 0.2
_FREQUENCIES = np.exp(np.arange(-6, 4, _LOG_STEP))
_BISECTIONS = 11


def rating_quantiles(parameters: Column, levels: Sequence[float]) -> Column:
    """Return an array of the quantiles at `levels`, given an array with one Dirichlet parameter per star."""

    def dirichlet_quantiles(batch: pa.Array) -> pa.Array:
        alphas = batch.flatten().to_numpy().reshape(len(batch), len(STARS))
        distinct, inverse = np.unique(alphas, axis=0, return_inverse=True)
        return matrix_to_list_array(
            np.column_stack([_quantile(distinct, level) for level in levels])[
                inverse.ravel()
            ]
        )

    return map_batches(parameters, dirichlet_quantiles, DOUBLES)


def _quantile(alphas: np.ndarray, level: float) -> np.ndarray:
    """Find the quantile by bisection between Cantelli's bounds, which are already close when the variance is low."""
    total = alphas.sum(axis=1)
    mean = (alphas * _STARS).sum(axis=1) / total
    stddev = np.sqrt(
        (alphas * (_STARS - mean[:, None]) ** 2).sum(axis=1) / (total * (total + 1))
    )
    min_rating = np.where(alphas > 0, _STARS, _STARS[-1]).min(axis=1)
    max_rating = np.where(alphas > 0, _STARS, _STARS[0]).max(axis=1)
    low = np.clip(mean - stddev * np.sqrt((1 - level) / level), min_rating, max_rating)
    high = np.clip(mean + stddev * np.sqrt(level / (1 - level)), min_rating, max_rating)
    for _ in range(_BISECTIONS):
        mid = (low + high) / 2
        too_low = _rating_cdf(alphas, mid) < level
        low = np.where(too_low, mid, low)
        high = np.where(too_low, high, mid)
    return (low + high) / 2


def _rating_cdf(alphas: np.ndarray, rating: np.ndarray) -> np.ndarray:
    deviations = np.where(alphas > 0, _STARS - rating[:, None], 0.0)
    scale = np.sqrt((alphas * deviations**2).sum(axis=1, keepdims=True))
    scaled_freqs = (deviations / np.where(scale > 0, scale, 1.0))[
        :, :, None
    ] * _FREQUENCIES
    phase = np.einsum("rs,rsf->rf", alphas, np.arctan(scaled_freqs))
    decay = np.einsum("rs,rsf->rf", alphas, np.log1p(scaled_freqs**2))
    integrand = np.sin(phase) * np.exp(-decay / 2)
    # Below the lowest frequency the integrand decays geometrically, so that tail has a closed form.
    integral = (
        integrand.sum(axis=1) + integrand[:, 0] / np.expm1(_LOG_STEP)
    ) * _LOG_STEP
    return 0.5 - integral / np.pi
