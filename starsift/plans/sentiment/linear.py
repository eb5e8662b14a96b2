"""Linear bag-of-words models, stored as class and weight tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starsift.functions.arrow import DOUBLES, map_batches, matrix_to_list_array
from starsift.operators.keyed import lookup
from starsift.plans.sentiment.scorer import MAX_TOKENS, ClassificationHead, Scorer

MAX_CLASSES = 1_000

# Broadcast threshold on weight rows times classes, equivalent to an 80 MB matrix.
MAX_BROADCAST_CELLS = 10_000_000


@dataclass(frozen=True)
class BroadcastScorer:
    """Scores texts using weights broadcast to every executor, avoiding a shuffle."""

    heads: Sequence[ClassificationHead]
    parameters: Broadcast

    def with_logits(self, df: DataFrame) -> DataFrame:
        """Add a `logits` column computed from `text`."""
        parameters = self.parameters

        def word_logits(texts: pa.Array) -> pa.Array:
            return _compute_logits(texts, *parameters.value)

        return df.withColumn(
            "logits", map_batches(F.lower("text"), word_logits, DOUBLES)
        )


@dataclass(frozen=True)
class JoinScorer:
    """Scores each distinct text by joining its tokens to a weight table that is too large to broadcast."""

    heads: Sequence[ClassificationHead]
    weights: DataFrame
    biases: Sequence[float]

    def with_logits(self, df: DataFrame) -> DataFrame:
        """Add a `logits` column computed from `text`."""
        hashed = df.withColumn("_digest", F.sha2("text", 256))
        texts = hashed.select("_digest", "text").distinct()
        tokens_col = map_batches(F.lower("text"), _tokens, pa.list_(pa.string()))
        tokens = texts.select("_digest", tokens_col.alias("tokens")).selectExpr(
            "_digest", "explode(tokens) AS token"
        )
        logit_exprs = [
            F.sum(F.expr(f"if(slot = {slot}, weight, 0)")) + bias
            for slot, bias in enumerate(self.biases)
        ]
        scored = (
            tokens.join(self.weights, "token")
            .groupBy("_digest")
            .agg(F.array(*logit_exprs).alias("logits"))
        )
        logits = F.coalesce("logits", F.lit(list(self.biases)))
        return (
            lookup(hashed, scored, ["_digest"])
            .withColumn("logits", logits)
            .drop("_digest")
        )


def model_classes(classes: DataFrame) -> list[Row]:
    """Collect the rows of a class table, sorted by model and class number."""
    rows = classes.orderBy("model", "class_no").limit(MAX_CLASSES + 1).collect()
    if len(rows) > MAX_CLASSES:
        raise ValueError(
            f"at most {MAX_CLASSES} classes can be scored together; name fewer models"
        )
    return rows


def build_linear_scorer(
    classes: Sequence[Row], weights: DataFrame, max_cells: int = MAX_BROADCAST_CELLS
) -> Scorer:
    """Build a scorer from `model_classes` rows. All models share a single pass over the tokens."""
    heads, offset = [], 0
    for model, class_rows in groupby(classes, lambda row: row.model):
        heads.append(
            ClassificationHead(model, tuple(row.label for row in class_rows), offset)
        )
        offset += len(heads[-1].labels)
    biases = [row.bias for row in classes]

    class_keys = F.lit([f"{row.class_no}:{row.model}" for row in classes])
    slot = F.array_position(class_keys, F.concat_ws(":", "class_no", "model")) - 1
    indexed_weights = weights.select("token", slot.alias("slot"), "weight").filter(
        "slot >= 0 AND token != ''"
    )
    max_weights = max_cells // len(classes)
    weight_table = indexed_weights.limit(max_weights + 1).toArrow()
    if weight_table.num_rows > max_weights:
        return JoinScorer(heads, indexed_weights, biases)

    tokens = weight_table["token"].combine_chunks().dictionary_encode()
    matrix = np.zeros((len(classes), len(tokens.dictionary)))
    matrix[weight_table["slot"].to_numpy(), tokens.indices.to_numpy()] = weight_table[
        "weight"
    ].to_numpy()
    parameters = weights.sparkSession.sparkContext.broadcast(
        (tokens.dictionary, matrix, np.array(biases))
    )
    return BroadcastScorer(heads, parameters)


def _tokens(texts: pa.Array) -> pa.Array:
    """Extract the first `MAX_TOKENS` alphabetic tokens of each text. Shared by both scorers for consistency."""
    splits = pc.split_pattern_regex(
        texts.fill_null(""), r"\PL+", max_splits=MAX_TOKENS + 1
    )
    tokens = splits.flatten()
    row_indices = splits.value_parent_indices().to_numpy()
    starts = splits.offsets.to_numpy()[:-1]
    is_token = pc.binary_length(tokens).to_numpy() > 0
    # Text that does not start with a letter yields a leading empty string, which must not count toward the limit.
    mask = is_token & (
        np.arange(len(tokens)) - (starts + ~is_token[starts])[row_indices] < MAX_TOKENS
    )
    offsets = np.searchsorted(row_indices[mask], np.arange(len(texts) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, tokens.filter(mask))


def _compute_logits(
    texts: pa.Array, vocabulary: pa.Array, weights: np.ndarray, biases: np.ndarray
) -> pa.Array:
    tokens = _tokens(texts)
    token_ids = pc.index_in(tokens.flatten(), vocabulary).fill_null(-1).to_numpy()
    row_indices, token_ids = (
        tokens.value_parent_indices().to_numpy()[token_ids >= 0],
        token_ids[token_ids >= 0],
    )
    weight_sums = [
        np.bincount(row_indices, class_weights[token_ids], len(texts))
        for class_weights in weights
    ]
    return matrix_to_list_array(np.column_stack(weight_sums) + biases)
