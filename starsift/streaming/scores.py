"""Streaming job that updates scores as reviews arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starsift.plans.ratings.tallies import join_listing_attributes, sum_columns
from starsift.plans.scores import scoring
from starsift.plans.sentiment.labelling import DEFAULT_MODEL, load_model
from starsift.sources.warehouse import MAX_PENDING_CHANGES, Warehouse
from starsift.streaming.runner import read_inbox, start_stream
from starsift.tables import REVIEWS, Table

_STATE_TYPES = dict.fromkeys(["product_id", *scoring.SCORE_COUNTS], "BIGINT") | {
    "score_sum": "DOUBLE"
}

SCORE_STATE = Table(
    "score_state",
    ", ".join(f"{name} {data_type}" for name, data_type in _STATE_TYPES.items()),
)


def _read_running_counts(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.read(SCORE_STATE, missing_ok=True)
        .groupBy("product_id")
        .agg(*sum_columns(scoring.SCORE_COUNTS))
    )


def publish_current_scores(warehouse: Warehouse) -> DataFrame:
    """Rebuild the score table from the running counts. All SKUs are rescored because the priors change."""
    counts = join_listing_attributes(warehouse, _read_running_counts(warehouse))
    return warehouse.replace(
        scoring.SKU_SCORES,
        scoring.build_score_table(scoring.build_scoring_features(counts)),
    )


def follow_scores(
    warehouse: Warehouse,
    inbox: str,
    interval: str | None = None,
    model: str = DEFAULT_MODEL,
) -> StreamingQuery:
    """Classify each incoming review once, append the batch's counts to the state table and publish all scores."""
    scorer = load_model(warehouse, model)

    def update_scores(batch: Warehouse, reviews: DataFrame) -> None:
        if len(batch.current_folders(SCORE_STATE)) >= MAX_PENDING_CHANGES:
            batch.replace(SCORE_STATE, _read_running_counts(batch))
        batch.append(SCORE_STATE, scoring.aggregate_product_counts(reviews, scorer))
        publish_current_scores(batch)

    return start_stream(
        warehouse,
        "scores",
        read_inbox(warehouse.spark, REVIEWS, inbox),
        update_scores,
        interval,
    )
