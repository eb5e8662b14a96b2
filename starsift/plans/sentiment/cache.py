"""Cache predictions by model and SHA-256 of the text to avoid repeated inference."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.salting import salted_lookup
from starsift.plans.sentiment.labelling import with_sentiment
from starsift.plans.sentiment.scorer import Scorer
from starsift.sources.scratch import materialize
from starsift.sources.warehouse import Warehouse
from starsift.tables import Table

SENTIMENT_CACHE = Table(
    "saved_sentiment",
    "model STRING, digest BINARY, sentiment STRING, sent_score DOUBLE",
)


def label_with_cache(
    warehouse: Warehouse, reviews: DataFrame, scorer: Scorer
) -> DataFrame:
    """Label reviews from cached predictions, classifying and caching each distinct uncached text once.

    `origin` is `reused` for a cache hit and `classified` for a prediction made in this run.
    """
    (head,) = scorer.heads
    reviews = materialize(
        reviews.select(
            "review_id", "text", F.unhex(F.sha2("text", 256)).alias("digest")
        )
    )
    cached = warehouse.read(SENTIMENT_CACHE, missing_ok=True).filter(
        F.col("model") == head.model
    )
    # Filter the cache to this run's texts first, so a small run does not shuffle the entire cache.
    cache_hits = materialize(
        cached.join(reviews.select("digest").distinct(), "digest", "left_semi")
    )

    distinct_texts = reviews.select("digest", "text").dropDuplicates(["digest"])
    predictions = with_sentiment(
        distinct_texts.join(cache_hits, "digest", "left_anti"), scorer
    )
    model_predictions = predictions.withColumn("model", F.lit(head.model))
    new_entries = warehouse.append(
        SENTIMENT_CACHE, model_predictions.select(cached.columns)
    )
    all_predictions = cache_hits.withColumn("origin", F.lit("reused")).unionByName(
        new_entries.withColumn("origin", F.lit("classified"))
    )
    labelled = salted_lookup(reviews, all_predictions, ["digest"], "review_id")
    return labelled.select("review_id", "sentiment", "sent_score", "origin")
