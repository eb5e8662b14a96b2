"""Helpers for running Python functions as Arrow UDFs."""

from collections.abc import Callable, Iterator
from importlib import import_module
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

DOUBLES = pa.list_(pa.float64())

# Python objects use far more memory than Arrow arrays, so convert results to Arrow in chunks of this size.
_CHUNK_SIZE = 64
# Output can be several times larger than input, so yield results to Spark after this many input bytes.
_SLICE_BYTES = 512 << 10


def register_pickle_by_value() -> None:
    """Pickle this package's helpers by value so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(import_module("starsift"))


def map_batches(
    column: Column | str, func: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Column:
    """Apply a vectorised function to a column."""

    def apply(values: pa.Array) -> pa.Array:
        return func(values)

    return _apply_arrow_udf(column, apply, func.__name__, return_type)


def map_values(
    column: Column | str,
    func: Callable[..., Any],
    return_type: pa.DataType,
    *args: Any,
    flag: Column | None = None
) -> Column:
    """Apply `func(value, *args)` to every non-null value of a column.

    If `flag` is given, its value for the row is passed as the last argument, with null treated as false.
    Batches are processed in small slices to limit worker memory. Duplicate inputs in a slice are evaluated once.
    """

    def map_slice(values: pa.Array, *flag_args: bool) -> pa.Array:
        encoded = values.dictionary_encode()
        chunks = (
            encoded.dictionary[i : i + _CHUNK_SIZE]
            for i in range(0, len(encoded.dictionary) + 1, _CHUNK_SIZE)
        )
        mapped = [
            pa.array(
                [func(x, *args, *flag_args) for x in chunk.to_pylist()], return_type
            )
            for chunk in chunks
        ]
        return pa.concat_arrays(mapped).take(encoded.indices)

    def map_flagged_slice(rows: pa.StructArray) -> pa.Array:
        values, flags = rows.flatten()
        by_flag = pa.concat_arrays(
            [
                map_slice(values.filter(pc.equal(flags, state)), state)
                for state in (False, True)
            ]
        )
        return by_flag.take(pc.subtract(pc.rank(flags, tiebreaker="first"), 1))

    input_col = column if flag is None else F.struct(column, flag.eqNullSafe(True))
    mapper = map_slice if flag is None else map_flagged_slice

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(mapper, _iter_slices(batch))

    return _apply_arrow_udf(input_col, apply, func.__name__, return_type)


def _iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most `_SLICE_BYTES`. An oversized value gets its own slice."""
    if len(values) <= 1 or values.nbytes <= _SLICE_BYTES:
        yield values
    else:
        yield from _iter_slices(values[: len(values) // 2])
        yield from _iter_slices(values[len(values) // 2 :])


def _apply_arrow_udf(
    column: Column | str, func: Callable, name: str, return_type: pa.DataType
) -> Column:
    register_pickle_by_value()
    func.__name__ = name
    # The UDFs are pure, but marking them nondeterministic stops Spark from re-evaluating them in pushed-down filters.
    return F.arrow_udf(func, from_arrow_type(return_type)).asNondeterministic()(column)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array of type `DOUBLES`, with one list per row."""
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1]).cast(
        DOUBLES
    )
