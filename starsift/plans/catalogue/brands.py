"""Resolve each product to a canonical brand name.

When a page has no brand, it defaults to the first word of the title, which is often a noun such as "Laptop".
A brand is *confirmed* if it also appears after the first word in the title of a product with that brand. Only
confirmed brands are trusted, and they are matched against the titles of the remaining products.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.text import empty_to_null, normalize_whitespace, words
from starsift.operators.keyed import first_per_key, lookup
from starsift.sources.scratch import materialize

_WORD_PATTERN = r"[\p{L}0-9]+"

_TITLE_CONFIRMS_BRAND_SQL = "contains(concat_ws(' ', '', slice(title_words, 2, size(title_words)), ''), concat(' ', name, ' '))"
_ORIGIN_SQL = """CASE
    WHEN confirmed THEN 'own'
    WHEN title_name IS NOT NULL THEN 'title'
    WHEN name IS NOT NULL THEN 'unconfirmed'
    ELSE 'none' END"""


def resolve_product_brands(products: DataFrame) -> DataFrame:
    """Return each product's `stored_brand`, its resolved `brand` and that brand's `origin`.

    Brands with the same lower-cased words are merged under their most common spelling; ties go to the
    lexicographically smallest. The origin is `own` for a confirmed brand, else `title` if the title contains one,
    else `unconfirmed` if the stored brand is kept, else `none`, with a null brand.
    """
    normalized = materialize(
        products.select(
            F.col("id").alias("product_id"),
            F.col("brand").alias("stored_brand"),
            empty_to_null(F.array_join(words("brand", _WORD_PATTERN), " ")).alias(
                "name"
            ),
            words(F.coalesce("title", F.lit("")), _WORD_PATTERN).alias("title_words"),
        )
    )
    brand_lookup = materialize(_build_brand_lookup(normalized))
    confirmed_brands = brand_lookup.filter("confirmed").select("name", "confirmed")
    flagged = lookup(normalized, confirmed_brands, ["name"])
    title_matches = _find_brands_in_titles(
        flagged.filter("confirmed IS NULL"), confirmed_brands
    )
    resolved = flagged.join(title_matches, "product_id", "left").selectExpr(
        "product_id",
        "stored_brand",
        "coalesce(title_name, name) AS name",
        f"{_ORIGIN_SQL} AS origin",
    )
    canonicalized = lookup(resolved, brand_lookup.select("name", "brand"), ["name"])
    return canonicalized.select("product_id", "stored_brand", "brand", "origin")


def _build_brand_lookup(products: DataFrame) -> DataFrame:
    """Return each normalized `name` with its most common spelling as `brand`, and a `confirmed` flag."""
    spellings = (
        products.filter("name IS NOT NULL")
        .groupBy("name", normalize_whitespace("stored_brand").alias("brand"))
        .agg(
            F.expr("count(*) AS products"),
            F.expr(f"bool_or({_TITLE_CONFIRMS_BRAND_SQL}) AS confirmed"),
        )
    )
    return spellings.groupBy("name").agg(
        F.expr("min_by(brand, struct(-products, brand)) AS brand"),
        F.expr("bool_or(confirmed) AS confirmed"),
    )


def _find_brands_in_titles(products: DataFrame, brands: DataFrame) -> DataFrame:
    """Return the earliest, then longest, brand in each title, using an n-gram equi-join instead of substring search."""
    (ngram_lengths,) = brands.agg(F.collect_set(F.size(F.split("name", " ")))).first()
    ngrams = (
        products.withColumn("length", F.explode(F.lit(ngram_lengths or [1])))
        .filter("length <= size(title_words)")
        .withColumn(
            "start", F.expr("explode(sequence(1, size(title_words) - length + 1))")
        )
        .withColumn(
            "name", F.expr("array_join(slice(title_words, start, length), ' ')")
        )
        .selectExpr("product_id", "name", "start", "-length AS brevity")
    )
    best_matches = first_per_key(
        lookup(ngrams, brands, ["name"], "left_semi"),
        ["product_id"],
        ["start", "brevity"],
    )
    return best_matches.selectExpr("product_id", "name AS title_name")
