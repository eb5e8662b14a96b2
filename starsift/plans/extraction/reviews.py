"""Extract reviews and their ratings from review pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.binding import bind
from starsift.functions.dates import date_phrase, spelled_date
from starsift.functions.numbers import bar_width_to_stars, parse_bar_width
from starsift.functions.pages import filter_by_attribute, find_descendants, parse_page
from starsift.functions.text import contains_any, strip, text_after
from starsift.shop import DEFAULT_SHOP, ShopConfig


def _split_review_texts(page_text: Column, shop: ShopConfig) -> Column:
    """Split the page text into one segment per review, from its opening delimiter to its reply button."""

    def strip_replies(text: Column) -> Column:
        for caption in shop.reply_captions:
            text = F.substring_index(text, caption, 1)
        return text

    splits_by_language = (
        F.when(page_text.contains(delimiter), F.split(page_text, rf"\Q{delimiter}\E"))
        for delimiter in shop.review_openers
    )
    review_segments = F.filter(
        F.coalesce(*splits_by_language, F.array()), lambda _, index: index > 0
    )
    return F.transform(review_segments, strip_replies)


def _extract_review_fields(text: Column, shop: ShopConfig) -> Column:
    def is_body(line: Column) -> Column:
        return ~line.isin("", shop.pros_label, shop.cons_label) & ~contains_any(
            line, shop.purchase_labels
        )

    lines = F.transform(F.split(text, "\n"), strip)
    return F.struct(
        F.get(F.filter(lines, is_body), 0).alias("text"),
        strip(
            F.substring_index(text_after(text, shop.pros_label), shop.cons_label, 1)
        ).alias("pros"),
        strip(text_after(text, shop.cons_label)).alias("cons"),
        date_phrase(text).alias("date_text"),
    )


def _extract_bar_styles(page: Column, shop: ShopConfig) -> Column:
    bars = filter_by_attribute(
        find_descendants(page, shop.star_container_tag),
        "data-testid",
        shop.star_test_id,
    )
    return F.transform(
        bars, lambda bar: F.coalesce(bar["attributes"]["style"], F.lit(""))
    )


def extract_page_reviews(page: Column, shop: ShopConfig = DEFAULT_SHOP) -> Column:
    """Extract a page's non-empty reviews from its `parse_page` output.

    Star bars and reviews share no key, so they are matched by position: the n-th review gets the n-th bar.
    """
    texts = bind(
        F.array_join(page["nodes"], "\n"),
        lambda page_text: _split_review_texts(page_text, shop),
    )
    reviews = F.transform(texts, lambda text: _extract_review_fields(text, shop))
    non_empty_reviews = F.filter(
        reviews,
        lambda review: F.concat_ws("", review["text"], review["pros"], review["cons"])
        != "",
    )

    def attach_ratings(styles: Column) -> Column:
        return F.transform(
            non_empty_reviews,
            lambda review, index: review.withField(
                "rating", bar_width_to_stars(parse_bar_width(F.get(styles, index)))
            ),
        )

    return bind(_extract_bar_styles(page, shop), attach_ratings)


def explode_reviews(pages: DataFrame, *page_cols: str) -> DataFrame:
    """Explode the `reviews` array into one row per review, with its position `pos` and the given `page_cols`."""
    # With a non-outer explode, Spark would add a filter on the array's size and evaluate the array twice.
    exploded = pages.selectExpr(
        *page_cols, "posexplode_outer(reviews) AS (pos, review)"
    ).filter("pos >= 0")
    return exploded.select(
        *page_cols,
        "pos",
        "review.text",
        "review.pros",
        "review.cons",
        "review.date_text",
        spelled_date("review.date_text").alias("review_date"),
        "review.rating",
    )


def _parse_review_pages(snapshots: DataFrame, shop: ShopConfig) -> DataFrame:
    pages = snapshots.filter("kind = 'reviews' AND html IS NOT NULL")
    extracted_cols = {
        "reviews": extract_page_reviews(F.col("page"), shop),
        "bar_styles": _extract_bar_styles(F.col("page"), shop),
    }
    return pages.withColumn("page", parse_page("html")).withColumns(extracted_cols)


def extract_star_bars(
    snapshots: DataFrame, shop: ShopConfig = DEFAULT_SHOP
) -> DataFrame:
    """Return one row per star bar with its width and rating. Unparseable bars keep their position on the page."""
    pages = _parse_review_pages(snapshots, shop)
    bars = pages.selectExpr(
        "snapshot_id", "posexplode_outer(bar_styles) AS (pos, style)"
    ).filter("pos >= 0")
    return (
        bars.distinct()
        .withColumn("width", parse_bar_width("style"))
        .withColumn("rating", bar_width_to_stars(F.col("width")))
    )


def review_records(snapshots: DataFrame, shop: ShopConfig = DEFAULT_SHOP) -> DataFrame:
    """Return one row per review on each review page."""
    return explode_reviews(
        _parse_review_pages(snapshots, shop), "snapshot_id"
    ).distinct()


def misaligned_pages(
    snapshots: DataFrame, shop: ShopConfig = DEFAULT_SHOP
) -> DataFrame:
    """Return pages whose star bar and review counts differ, so their ratings may be misaligned."""
    counts = _parse_review_pages(snapshots, shop).selectExpr(
        "snapshot_id",
        "page_url",
        "bigint(size(reviews)) AS review_count",
        "bigint(size(bar_styles)) AS star_count",
        "bigint(size(filter(reviews, review -> review.rating IS NULL))) AS unrated",
    )
    mismatch_type = F.expr(
        "if(star_count > review_count, 'extra_stars', 'missing_stars')"
    )
    return (
        counts.filter("star_count != review_count")
        .distinct()
        .withColumn("problem", mismatch_type)
    )
