"""Category prediction for uncategorized products, trained on the titles of categorized ones.

Each title word votes for the category in which it is most frequent, weighted by how specific it is to
that category. The model is a table of counts, so it has no limit on vocabulary size or categories,
and subtracting a product's own counts gives exact leave-one-out predictions with no refitting.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.numbers import round_for_ranking
from starsift.operators.keyed import first_per_key, lookup, top_per_group
from starsift.plans.catalogue.identity import tokenize_product_titles
from starsift.shop import UNKNOWN_CATEGORY_URL
from starsift.sources.scratch import materialize
from starsift.sources.warehouse import Warehouse
from starsift.tables import CATEGORIES, PRODUCTS, Table

log = logging.getLogger(__name__)

PREDICTED_CATEGORIES = Table("predicted_categories")

# Smoothing term added to a word's title count, so that a word seen once does not get full confidence.
_DOUBT = 0.5

# Order of the p-norm that combines votes, so that one discriminative word outweighs several common ones.
_NORM = 8


def _build_word_profiles(title_words: DataFrame) -> DataFrame:
    """Return each word's categorized title count and top two categories, as leave-one-out may demote the first."""
    counts = materialize(
        title_words.filter("filed IS NOT NULL").groupBy("word", "filed").count()
    )
    top_by_word = top_per_group(
        counts, ["word"], [F.desc("count"), "filed"], 2
    ).groupBy("word")
    top_categories = top_by_word.agg(
        F.expr("collect_list(struct(count AS n, filed AS category)) AS leaders")
    )
    return top_categories.join(
        counts.groupBy("word").agg(F.sum("count").alias("titles")), "word"
    )


def predict_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Predict the category of every product with a title, using the titles of all other categorized products."""
    known_categories = categories.filter(F.col("url") != UNKNOWN_CATEGORY_URL)
    category_labels = known_categories.selectExpr("id AS category_id", "id AS filed")
    # Add an empty token to every title: its weak vote for the largest category is the fallback for unseen words.
    title_words = lookup(
        tokenize_product_titles(products), category_labels, ["category_id"]
    ).selectExpr(
        "id AS product_id", "filed", "explode(array_append(words, '')) AS word"
    )
    top_category_sql = """array_min(transform(leaders, leader -> struct(
        int(leader.category <=> filed) - leader.n AS negated_n, leader.category AS category)))"""
    word_votes = lookup(
        title_words, _build_word_profiles(title_words), ["word"]
    ).withColumn("favourite", F.expr(top_category_sql))
    weight = F.expr(
        f"pow(favourite.negated_n / (titles - int(filed IS NOT NULL) + {_DOUBT}D), {_NORM})"
    )
    voted_category = F.expr(
        "if(favourite.negated_n < 0, favourite.category, NULL) AS choice"
    )
    category_scores = word_votes.groupBy("product_id", "filed", voted_category).agg(
        (-round_for_ranking(F.sum(F.zeroifnull(weight)) ** (1 / _NORM))).alias(
            "negated_votes"
        )
    )
    candidates = category_scores.withColumn("abstained", F.isnull("choice"))
    predictions = first_per_key(
        candidates, ["product_id"], ["abstained", "negated_votes", "choice"]
    )
    return predictions.selectExpr(
        "product_id", "filed AS filed_category_id", "choice AS predicted_category_id"
    )


def assign_categories(warehouse: Warehouse) -> DataFrame:
    """Write the predicted categories and log the leave-one-out accuracy on categorized products."""
    predictions = predict_categories(
        warehouse.read(PRODUCTS), warehouse.read(CATEGORIES)
    )
    written = warehouse.replace(PREDICTED_CATEGORIES, predictions)
    categorized = written.filter("filed_category_id IS NOT NULL")
    metrics = categorized.selectExpr(
        "count(*)", "avg(int(predicted_category_id <=> filed_category_id))"
    ).first()
    log.info("Leave-one-out accuracy on %d filed products: %s", *metrics)
    return written
