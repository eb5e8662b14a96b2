"""Compare sentiment models with each other and against ground truth labels."""

from collections.abc import Sequence
from itertools import combinations
from time import perf_counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.text import has_content
from starsift.operators.parallelism import ensure_parallelism
from starsift.operators.sampling import exact_sample
from starsift.plans.export.cleaning import RAW_REVIEWS
from starsift.plans.sentiment.features import SAMPLE_SEED, sentiment_shares
from starsift.plans.sentiment.labelling import (
    load_model,
    list_stored_models,
    with_model_predictions,
)
from starsift.plans.sentiment.rules import SENTIMENTS, common_label
from starsift.plans.sentiment.scorer import Scorer
from starsift.sources.reports import write_report
from starsift.sources.scratch import materialize
from starsift.sources.warehouse import Warehouse
from starsift.tables import Table

MODEL_REPORT = Table("model_comparison")

SAMPLE_SIZE = 10_000

_REPORT_SCHEMA = pa.schema(
    {
        "model": pa.string(),
        "n": pa.int64(),
        "sec": pa.float64(),
        "avg_conf": pa.float64(),
    }
    | {f"share_{sentiment}": pa.float64() for sentiment in SENTIMENTS}
)


def sample_reviews(
    raw_reviews: DataFrame, size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Draw a deterministic uniform sample. For a given seed, smaller samples are subsets of larger ones."""
    reviews = raw_reviews.select("review_id", "sku", "rating", "text")
    return exact_sample(reviews, "review_id", size, seed).drop("population")


def compare_models(
    warehouse: Warehouse,
    models: Sequence[str] = (),
    size: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Benchmark each model on the same sample of the raw review table and publish a CSV report.

    Timings include model loading. If `models` is empty, all stored models are compared.
    """
    sample = sample_reviews(
        warehouse.read(RAW_REVIEWS).filter(has_content("text")), size, seed
    )
    texts = ensure_parallelism(materialize(sample.select("text")))
    # Warm up the Python workers so the first model's timing excludes their startup cost.
    texts.mapInArrow(lambda batches: batches, texts.schema).write.format("noop").mode(
        "append"
    ).save()
    results = []
    for model in models or list_stored_models(warehouse):
        start_time = perf_counter()
        by_model = with_model_predictions(texts, load_model(warehouse, model)).groupBy(
            "model"
        )
        summary = by_model.agg(
            F.count("*").alias("n"),
            F.avg("confidence").alias("avg_conf"),
            *sentiment_shares("label"),
        ).collect()
        results += [
            row.asDict() | {"sec": round(perf_counter() - start_time, 2)}
            for row in summary
        ]

    report = warehouse.spark.createDataFrame(
        pa.Table.from_pylist(results, _REPORT_SCHEMA)
    )
    warehouse.publish(
        MODEL_REPORT, lambda path: write_report(report.orderBy("sec", "model"), path)
    )
    return report


def agreement(reviews: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute Cohen's kappa for each pair of models from their joint prediction counts."""
    predictions = F.array(*(head.label(common_label) for head in scorer.heads)).alias(
        "verdicts"
    )
    joint_counts = (
        scorer.with_logits(reviews)
        .groupBy(predictions)
        .agg(F.count("*").alias("reviews"))
    )
    pairs = F.array(
        *(
            F.struct(
                F.lit(a.model),
                F.lit(b.model),
                F.col("verdicts")[i],
                F.col("verdicts")[j],
            )
            for (i, a), (j, b) in combinations(enumerate(scorer.heads), 2)
        )
    ).cast("ARRAY<STRUCT<model_a: STRING, model_b: STRING, a: STRING, b: STRING>>")

    def count_reviews_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("reviews")).otherwise(0))

    def label_share(label_col: str, label: str) -> Column:
        return count_reviews_if(F.col(label_col) == label) / F.sum("reviews")

    labels = sorted(
        {common_label(label) for head in scorer.heads for label in head.labels}
    )
    by_pair = joint_counts.select("reviews", F.inline(pairs)).groupBy(
        "model_a", "model_b"
    )
    pair_stats = by_pair.agg(
        F.sum("reviews").alias("n"),
        count_reviews_if(F.expr("a = b")).alias("agreed"),
        count_reviews_if(
            F.expr("least(a, b) = 'neg' AND greatest(a, b) = 'pos'")
        ).alias("opposite"),
        (count_reviews_if(F.expr("a = b")) / F.sum("reviews")).alias("agreement"),
        sum(
            label_share("a", label) * label_share("b", label) for label in labels
        ).alias("chance"),
    )
    return pair_stats.withColumn(
        "kappa", F.expr("try_divide(agreement - chance, 1 - chance)")
    )


def with_hand_labels(raw_reviews: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join exported reviews to ground truth labels and return `text`, `fold` and `hand_label`."""
    return raw_reviews.join(labels, "review_id").selectExpr(
        "text", "fold", "sentiment AS hand_label"
    )


def compute_classification_metrics(labelled: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute precision, recall and F1 per model and sentiment from the output of `with_hand_labels`."""
    predictions = with_model_predictions(
        labelled.filter(F.col("hand_label").isin(*SENTIMENTS)), scorer
    )
    confusion = predictions.groupBy("model", "hand_label", "label").agg(
        F.count("*").alias("reviews")
    )
    models = labelled.sparkSession.tvf.explode(
        F.lit([head.model for head in scorer.heads])
    ).toDF("model")
    padded_confusion = confusion.unionByName(models, allowMissingColumns=True)
    by_class = padded_confusion.withColumn(
        "sentiment", F.explode(F.lit(list(SENTIMENTS)))
    ).groupBy("model", "sentiment")
    counts = by_class.agg(
        F.expr("sum(if(hand_label = sentiment, reviews, 0)) AS support"),
        F.expr("sum(if(label = sentiment, reviews, 0)) AS predicted"),
        F.expr(
            "sum(if(label = sentiment AND hand_label = sentiment, reviews, 0)) AS correct"
        ),
    )
    return counts.selectExpr(
        "*",
        "try_divide(correct, predicted) AS precision_rate",
        "try_divide(correct, support) AS recall_rate",
        "try_divide(2 * correct, predicted + support) AS f1",
    )
