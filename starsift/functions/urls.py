"""Column functions for parsing and normalizing product URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.binding import bind
from starsift.functions.text import contains_any, first_match, strip
from starsift.shop import ShopConfig

# Matches the path segment containing the shop's product ID.
PRODUCT_SEGMENT = r"/p([0-9]+)/"


def strip_query(url: Column | str) -> Column:
    """Remove the query string: everything from the first question mark onward."""
    return F.substring_index(url, "?", 1)


def canonical_url(url: Column | str) -> Column:
    """Normalize a URL for use as the product key: no query string and exactly one trailing slash."""
    return F.concat(F.rtrim(strip_query(url), F.lit("/")), F.lit("/"))


def comments_url(product_url: Column | str) -> Column:
    """Build the URL of a product's first review page from its canonical URL."""
    return F.concat(product_url, F.lit("comments/"))


def source_product_id(url: Column | str) -> Column:
    """Extract the shop's product ID as a string, preserving leading zeros. Return null if the URL has none."""
    return first_match(url, PRODUCT_SEGMENT)


def strict_product_url(url: Column | str) -> Column:
    """Strip the query string and ensure a trailing slash.

    Return null unless the path already contains a complete product segment, including its closing slash.
    """
    path = strip_query(url)
    return F.when(
        path.rlike(PRODUCT_SEGMENT),
        F.concat(path, F.when(path.endswith("/"), "").otherwise("/")),
    )


def absolute_url(href: Column, origin: str) -> Column:
    """Prepend `origin` to links that start with a slash."""
    return F.when(href.startswith("/"), F.concat(F.lit(origin), href)).otherwise(href)


def resolve_product_url(href: Column, shop: ShopConfig) -> Column:
    """Resolve a link on a listing page to a product URL. Return null for non-product links."""
    path = strip(strip_query(absolute_url(href, shop.origin)))
    return bind(
        path,
        lambda url: F.when(
            ~contains_any(url, shop.side_pages), strict_product_url(url)
        ),
    )
