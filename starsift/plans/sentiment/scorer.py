"""Common interface for sentiment models that compute logits for a text column."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum input sequence length for the models.
MAX_TOKENS = 256


@dataclass(frozen=True)
class ClassificationHead:
    """A model's class labels and the offset of its logits in the `logits` column."""

    model: str
    labels: tuple[str, ...]
    offset: int = 0

    def logits(self) -> Column:
        """Return this model's logits in class order."""
        return F.expr(f"array({', '.join(self._own())})")

    def label(self, normalize: Callable[[str], str] = str) -> Column:
        """Return the label of the argmax class, mapped through `normalize`. Ties resolve to the first class."""
        branches = (
            f"WHEN {logit} THEN {index}" for index, logit in enumerate(self._own())
        )
        argmax = F.expr(f"CASE {self._greatest()} {' '.join(branches)} END")
        return F.get(F.lit([normalize(label) for label in self.labels]), argmax)

    def confidence(self) -> Column:
        """Return the softmax probability of the predicted class."""
        exp_sum = " + ".join(
            f"exp({logit} - {self._greatest()})" for logit in self._own()
        )
        return F.expr(f"1 / ({exp_sum})")

    def _greatest(self) -> str:
        return f"greatest(NULL, {', '.join(self._own())})"

    def _own(self) -> list[str]:
        return [f"logits[{self.offset + index}]" for index in range(len(self.labels))]


class Scorer(Protocol):
    """One or more models that score the same text column."""

    heads: Sequence[ClassificationHead]

    def with_logits(self, df: DataFrame) -> DataFrame:
        """Score the `text` column and add a `logits` column with the concatenated logits of all heads."""
