"""Resumable end-to-end pipeline from page snapshots to published scores."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.plans.export.cleaning import (
    RAW_REVIEWS,
    export_reviews,
    select_usable_reviews,
    with_listing,
)
from starsift.plans.ingest.visits import ingest_snapshots
from starsift.plans.ratings.smoothing import PRIOR_STRENGTH, SKU_RATINGS, smooth_ratings
from starsift.plans.scores.penalty import SCENARIOS, Scenario
from starsift.plans.scores.scoring import SKU_SCORES, publish_scores
from starsift.plans.scores.summaries import SCENARIO_REPORT, publish_reports
from starsift.plans.sentiment.features import SKU_FEATURES, build_features
from starsift.plans.sentiment.labelling import DEFAULT_MODEL
from starsift.shop import DEFAULT_SHOP, ShopConfig
from starsift.sources.scratch import scratch_scope
from starsift.sources.warehouse import Warehouse
from starsift.tables import CATEGORIES, PRODUCTS, REVIEWS, SNAPSHOTS, Table

log = logging.getLogger(__name__)


def run_all_stages(
    warehouse: Warehouse,
    run_id: str,
    shop: ShopConfig = DEFAULT_SHOP,
    model: str = DEFAULT_MODEL,
    strength: float = PRIOR_STRENGTH,
    scenarios: Sequence[Scenario] = SCENARIOS,
) -> DataFrame:
    """Ingest, export, classify, smooth, score and report; return the scores with each SKU's `new_reviews`.

    Rerunning with the same `run_id` skips every stage whose final output has already been written.
    """
    if not run_id:
        raise ValueError("a run needs an id")
    run = warehouse.labelled(run_id)
    stages: dict[Table, Callable[[], object]] = {
        REVIEWS: lambda: ingest_snapshots(run, run.read(SNAPSHOTS), shop),
        RAW_REVIEWS: lambda: export_reviews(run),
        SKU_FEATURES: lambda: build_features(run, model),
        SKU_RATINGS: lambda: smooth_ratings(run, strength),
        SKU_SCORES: lambda: publish_scores(run, scenarios),
        SCENARIO_REPORT: lambda: publish_reports(run, scenarios),
    }
    for last_output, stage in stages.items():
        if run.has_written(last_output):
            log.info("Run %s has already written %s", run_id, last_output.name)
            continue
        with scratch_scope(run.spark):
            stage()
    return (
        run.read(SKU_SCORES)
        .join(_count_new_reviews(run), "sku", "left")
        .fillna({"new_reviews": 0})
    )


def _count_new_reviews(run: Warehouse) -> DataFrame:
    new_counts = (
        select_usable_reviews(run.written_rows(REVIEWS)).groupBy("product_id").count()
    )
    enriched = with_listing(new_counts, run.read(PRODUCTS), run.read(CATEGORIES))
    return enriched.groupBy("sku").agg(F.sum("count").alias("new_reviews"))
