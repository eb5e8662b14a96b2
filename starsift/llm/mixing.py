"""Mix sources to target weights using weighted fair queueing, in pure Spark SQL.

Each source queues its documents in shuffled order, once per epoch. A document's virtual finish time is the
cumulative size of its source's queue through that document, divided by the source's weight. When sorted by finish
time, any prefix contains the sources in proportion to their weights, and an exhausted source's share is
redistributed to the others. The mix is the prefix that fits the budget.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.corpus import (
    fetch_rows,
    join_groups_salted,
    row_key,
    text_or_empty,
    with_running_total,
    word_count,
)
from starsift.operators.ordering import with_position
from starsift.sources.scratch import materialize


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. `schedule` has one row per document use, with its `epoch`, `finish` time and `offset`."""

    docs: DataFrame
    queued: DataFrame
    schedule: DataFrame

    def documents(self) -> DataFrame:
        """Return the scheduled documents with all their columns, one row per use."""
        return fetch_rows(self.schedule, self.docs)

    def usage(self) -> DataFrame:
        """Return each input row's `size`, its source's size and `target`, and its total size in the mix (`taken`)."""
        use_counts = self.schedule.groupBy("row_no").agg(F.count("*").alias("uses"))
        doc_usage = self.queued.join(use_counts, "row_no", "left").fillna(0, ["uses"])
        return doc_usage.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "uses * size AS taken",
            "uses",
            "queue.source",
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `docs` by `source`, with a budget of `budget_share` times their total `size`.

    `size` defaults to the word count. `weights` has `source` and `weight` columns. Each document is used at most
    `max_epochs` times; a source's shortfall is redistributed to the others by weight. Documents are never split, so
    each source ends within one document of its target, and the total never exceeds the budget.

    Null is treated as a regular source. Sources without a positive weight are excluded, and multiple weights for a
    source are summed. Documents of size 0, such as null and empty texts, are skipped. Duplicate rows and null ids
    are queued normally. Ties are broken by source, and the order depends only on the rows and `seed`. Empty input
    returns an empty mix. Other columns pass through unchanged.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be positive"
        )
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            F.struct("source").alias("queue"),
            F.greatest(
                word_count(text_or_empty()) if size is None else size.cast("bigint"),
                F.lit(0),
            ).alias("size"),
            F.xxhash64(F.lit(seed), "doc_id").alias("lot"),
            row_key().alias("row_key"),
            F.monotonically_increasing_id().alias("row_no"),
        )
    )
    weights_by_source = weights.filter("weight > 0 AND NOT isnan(weight)").groupBy(
        F.struct("source").alias("queue")
    )
    sources = materialize(
        doc_sizes.groupBy("queue")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
        .join(
            weights_by_source.agg(F.sum("weight").cast("double").alias("weight")),
            "queue",
            "left",
        )
        .fillna(0.0, ["weight"])
        .withColumn("supply", F.col("source_size") * max_epochs)
    )
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = sources.withColumn(
        "target",
        F.least("supply", F.col("weight") * _budget_exhaustion_time(sources, budget)),
    )

    shuffled = with_running_total(
        doc_sizes, "queued", "size", ["lot", "row_key", "row_no"], ["queue"]
    )
    queued = materialize(
        join_groups_salted(shuffled, targets, "queue", "documents", "row_no")
    )
    candidates = (
        queued.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
        )
        .withColumn("served", F.expr("epoch * source_size + queued"))
        # Stop each source at its target so it cannot overrun while another is delayed by a very long document.
        .filter("size > 0 AND served - size < target")
        .selectExpr(
            "doc_id",
            "row_key",
            "row_no",
            "queue.source",
            "size",
            "epoch",
            "served / weight AS finish",
        )
    )
    merged = with_running_total(
        candidates, "sent", "size", ["finish", "source", "row_no"]
    )
    schedule = (
        merged.filter(F.col("sent") <= budget)
        .withColumn("offset", F.expr("sent - size"))
        .drop("sent")
    )
    return MixPlan(docs, queued, schedule)


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign `pattern` weights round-robin to the sources of `docs`, sorted by code point with nulls last."""
    sources = with_position(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    weight = F.lit([float(value) for value in pattern])[
        F.col("position") % len(pattern)
    ]
    return sources.select("source", weight.alias("weight"))


def _budget_exhaustion_time(sources: DataFrame, budget: float) -> float:
    """Return the virtual time at which the budget would be exhausted if documents could be split.

    Each iteration redistributes the unused share of exhausted sources, until no additional source is exhausted.
    """
    virtual_time = 0.0
    while True:
        is_exhausted = F.col("supply") <= F.col("weight") * virtual_time
        totals = sources.filter("weight > 0").agg(
            F.sum(F.when(is_exhausted, F.col("supply"))),
            F.sum(F.when(~is_exhausted, F.col("weight"))),
        )
        exhausted_supply, active_weight = totals.first()
        next_time = (
            (budget - (exhausted_supply or 0)) / active_weight
            if active_weight
            else virtual_time
        )
        if next_time <= virtual_time:
            return virtual_time
        virtual_time = next_time
