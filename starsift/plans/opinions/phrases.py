"""Frequent phrase extraction from reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.numbers import LOW_RATING
from starsift.functions.text import normalize_whitespace, words
from starsift.operators.heavy_hitters import find_heavy_hitters
from starsift.operators.keyed import top_per_group


def top_pros_and_cons(raw_reviews: DataFrame, top_n: int = 10) -> DataFrame:
    """Split pros and cons on commas and return the `top_n` of each per category, ranked by review count."""
    unpivoted = raw_reviews.filter("category_id IS NOT NULL").unpivot(
        ["category_id", "rating"], ["pros", "cons"], "side", "listed"
    )
    phrases = F.array_remove(
        F.array_distinct(F.split(F.lower(normalize_whitespace("listed")), " ?, ?")), ""
    )
    mentions = unpivoted.filter("listed IS NOT NULL").withColumn(
        "phrase", F.explode(phrases)
    )
    counts = mentions.groupBy("category_id", "side", "phrase").agg(
        F.count("*").alias("mentions"), F.avg("rating").alias("avg_rating")
    )
    ranked = top_per_group(
        counts, ["category_id", "side"], [F.desc("mentions"), "phrase"], top_n
    )
    return ranked.select(
        "category_id", "side", "place", "phrase", "mentions", "avg_rating"
    )


def find_frequent_complaints(
    raw_reviews: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find bigrams that make up at least `min_share` of all bigrams in low-rated reviews, within `max_error`."""
    complaints = raw_reviews.filter(F.col("rating") <= LOW_RATING)
    lines = complaints.select(F.explode(F.split("text", "\n")).alias("line"))
    # The last word is concatenated with null, producing a null bigram that is not counted.
    bigrams_sql = "explode(transform(words, (word, index) -> word || ' ' || get(words, index + 1)))"
    bigrams = lines.select(words("line").alias("words")).selectExpr(bigrams_sql)
    return find_heavy_hitters(bigrams, min_share, max_error).toDF(
        "phrase", "mentions", "total"
    )
