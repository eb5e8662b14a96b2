"""Record a table's ID high-water marks at write time so that later jobs can avoid a table scan."""

import json
from collections.abc import Callable, Sequence
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.ids import IdHighWaterMarks
from starsift.sources.files import Location
from starsift.sources.observed import discard, run_with_metrics


class IdWatermarkStore:
    """Stores the ID high-water marks of an immutable dataset in a directory, with one small file per column."""

    def __init__(
        self,
        directory: Location,
        read_rows: Callable[[], DataFrame],
        columns: Sequence[str],
    ):
        self._folder = directory
        self._read_rows = read_rows
        self._columns = columns
        self._known: dict[str, IdHighWaterMarks] = {}

    def of(self, column: str) -> IdHighWaterMarks:
        """Return a column's high-water marks, scanning the data only if the marks file is missing or corrupt."""
        if column not in self._known and self._file(column).exists():
            with suppress(ValueError):
                self._known[column] = IdHighWaterMarks.of(
                    json.loads(self._file(column).read_text())
                )
        if column not in self._known:
            self._columns = sorted({*self._columns, column})
            self.observe(self._read_rows().select(self._columns), discard)
        return self._known[column]

    def observe(self, df: DataFrame, action: Callable[[DataFrame], None]) -> None:
        """Run an action on `df`, typically a write, and save its high-water marks.

        The min and max IDs are collected as observed metrics. A column is rescanned only if they fall in different
        ID blocks, which can happen with externally assigned IDs.
        """
        metrics = (
            F.array_compact(F.array(F.min(column), F.max(column)))
            for column in self._columns
        )
        for column, min_max in zip(
            self._columns, run_with_metrics(df, action, *metrics)[1]
        ):
            marks = IdHighWaterMarks.of(min_max)
            if len(marks.highest) > 1:
                marks = marks.including(self._read_rows().select(column))
            if not self._file(column).exists():
                self._file(column).write_text(json.dumps(marks.highest))
            self._known[column] = marks

    def _file(self, column: str) -> Location:
        return self._folder.child(f"_marks-{column}")
