"""Review deduplication, both on append and for reviews that are already stored.

The shop provides no review ids. Two reviews of a product are duplicates if they have the same date, rating
and text prefix. A prefix is used because it is unaffected when the author later appends to the text.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.dates import spelled_date, utc_date
from starsift.functions.text import has_content
from starsift.functions.urls import canonical_url, comments_url
from starsift.operators.ids import IdHighWaterMarks, with_new_ids
from starsift.operators.keyed import first_per_key, last_per_key, lookup
from starsift.operators.salting import salted_lookup
from starsift.plans.export.cleaning import combine_review_text
from starsift.shop import DEFAULT_SHOP, ShopConfig
from starsift.sources.observed import run_with_metrics
from starsift.sources.partitions import by_day, by_month
from starsift.sources.scratch import materialize
from starsift.sources.warehouse import Warehouse
from starsift.tables import PRODUCTS, REVIEW_FEED, REVIEWS, Table

TEXT_PREFIX_LENGTH = 80
FEED_ORDER = ["fetched_at", "feed_id"]

UNKNOWN_PRODUCT_REVIEWS = Table(
    "unknown_product_reviews",
    REVIEW_FEED.schema,
    key=("feed_id", "fetched_at"),
    partitioning=by_day("fetched_at"),
)
# Duplicates share a date, so a batch of recent reviews only reads this table's recent monthly partitions.
REVIEW_IDENTITIES = Table(
    "monthly_review_identities",
    "id BIGINT, product_id BIGINT, identity BINARY, dated DATE, delivery STRING",
    partitioning=by_month("dated"),
    ids=("id",),
)
COMPACTED_REVIEWS = Table("compacted_reviews")
REMOVED_REVIEWS = Table("removed_reviews")

_DEDUP_KEY = ["product_id", "identity"]

_OUTCOME_SQL = """CASE
    WHEN product_id IS NULL THEN 'unknown_product'
    WHEN claimed_by IS NULL THEN 'stored_duplicate'
    WHEN claimed_by != delivery THEN 'batch_duplicate'
    ELSE 'inserted' END"""


class CandidateReviews(NamedTuple):
    """Normalized reviews with `identity` and `product_id`, the unmatched row count, and the matched rows' `months`."""

    rows: DataFrame
    unknown: int
    months: list[str]


class AppendedReviews(NamedTuple):
    """Append result: the candidates with their `product_id` (`attempts`) and the row kept per dedup key (`claims`).

    In `claims`, a previously stored review has a `stored_id` and `stored_delivery`, and a null `delivery`.
    """

    attempts: DataFrame
    claims: DataFrame
    in_use: IdHighWaterMarks

    def added(self) -> DataFrame:
        """Return the candidates that this append inserts."""
        return self.claims.filter("delivery IS NOT NULL")

    def rows(self) -> DataFrame:
        """Return the inserted candidates in the `REVIEWS` schema, with their new ids."""
        with_ids = with_new_ids(self.added(), ["delivery"], self.in_use)
        return with_ids.withColumnRenamed("new_id", "id").select(REVIEWS.columns)

    def outcomes(self) -> DataFrame:
        """Return every candidate with its `outcome`."""
        retained = self.claims.selectExpr(*_DEDUP_KEY, "delivery AS claimed_by")
        return salted_lookup(
            self.attempts, retained, _DEDUP_KEY, "delivery"
        ).withColumn("outcome", F.expr(_OUTCOME_SQL))

    def with_review_ids(self) -> DataFrame:
        """Return every candidate with the `review_id` stored for its `delivery` by this or an earlier append."""
        existing_ids = self.claims.filter("stored_delivery IS NOT NULL").select(
            "stored_delivery", "stored_id"
        )
        ids = self.rows().selectExpr("delivery", "id AS review_id").union(existing_ids)
        return self.attempts.join(ids, "delivery", "left")


def text_start() -> Column:
    """Return the prefix of the `text` column that is used for deduplication."""
    return F.expr(f"left(coalesce(text, ''), {TEXT_PREFIX_LENGTH})")


def _identity_hash() -> Column:
    """Return a 128-bit hash of the date, rating and text prefix, used to deduplicate a product's reviews.

    A review with no date or no rating cannot be matched reliably, so its `delivery` is hashed instead.
    It is then inserted again on every new fetch, but rerunning a job is still idempotent.
    """
    content = F.concat(F.expr("review_date || '|' || rating || '|'"), text_start())
    return F.unhex(F.substring(F.sha2(F.coalesce(content, "delivery"), 256), 1, 32))


def _with_identity(reviews: DataFrame) -> DataFrame:
    """Add the `identity` hash and `dated`: the review date, or the fetch date if the date or rating is null."""
    partition_date = F.coalesce(
        F.when(F.isnotnull("rating"), F.col("review_date")), utc_date("created_at")
    )
    return reviews.withColumns({"identity": _identity_hash(), "dated": partition_date})


def build_identity_rows(reviews: DataFrame) -> DataFrame:
    """Convert stored reviews to `REVIEW_IDENTITIES` rows."""
    return _with_identity(reviews).select(REVIEW_IDENTITIES.columns)


def reindex_reviews(warehouse: Warehouse) -> None:
    """Rebuild the identity index. Required after the reviews table has been overwritten."""
    warehouse.replace(REVIEW_IDENTITIES, build_identity_rows(warehouse.read(REVIEWS)))


def index_new_reviews(warehouse: Warehouse) -> None:
    """Update the identity index incrementally, so each stored review's text is read only once."""
    indexed_marks = warehouse.id_marks({REVIEW_IDENTITIES: "id"})
    if not indexed_marks.cover(warehouse.id_marks({REVIEWS: "id"})):
        warehouse.labelled("").append(
            REVIEW_IDENTITIES,
            build_identity_rows(warehouse.read_beyond(REVIEWS, indexed_marks)),
        )


def normalize_reviews(
    parsed: DataFrame,
    channel: str,
    key_columns: list[str],
    shop: ShopConfig = DEFAULT_SHOP,
) -> DataFrame:
    """Add the reviews table's columns to parsed reviews. `key_columns` identify a review within `channel`."""
    null_string = F.lit(None).cast("string")
    return parsed.withColumns(
        {
            "source": F.lit(shop.source),
            "source_url": comments_url("product_url"),
            **dict.fromkeys(
                ["source_review_id", "author_name", "author_badge", "raw_json"],
                null_string,
            ),
            "created_at": F.col("fetched_at"),
            "delivery": F.concat_ws(
                ":", F.lit(channel), *key_columns, F.unix_micros("fetched_at")
            ),
        }
    )


def normalize_feed(feed: DataFrame, shop: ShopConfig = DEFAULT_SHOP) -> DataFrame:
    """Return the distinct feed rows with a canonical URL, a parsed date and the reviews table's columns."""
    distinct = feed.withColumn("product_url", canonical_url("product_url")).distinct()
    return normalize_reviews(
        distinct.withColumn("review_date", spelled_date("date_text")),
        "feed",
        ["feed_id"],
        shop,
    )


def build_product_id_lookup(products: DataFrame) -> DataFrame:
    """Map each `product_url` to its `product_id`. If a URL is stored more than once, the smallest id is used."""
    return products.groupBy(F.expr("url AS product_url")).agg(
        F.expr("min(id) AS product_id")
    )


def build_review_candidates(
    normalized: DataFrame, product_ids: DataFrame, source: DataFrame
) -> CandidateReviews:
    """Add the identity hash to normalized reviews and look up their `product_id` by `product_url`.

    `source` is the feed or pages they came from. Its URLs are used to detect skewed join keys that need salting.
    """
    urls = source.select(canonical_url("product_url").alias("product_url"))
    candidates = _with_identity(
        salted_lookup(normalized, product_ids, ["product_url"], "delivery", census=urls)
    )
    is_unmatched = F.isnull("product_id")
    months = F.collect_set(
        F.when(~is_unmatched, REVIEW_IDENTITIES.partitioning.value())
    )
    rows, metrics = run_with_metrics(
        candidates, materialize, F.count_if(is_unmatched), months
    )
    return CandidateReviews(rows, *metrics)


def deduplicate_candidates(
    candidates: DataFrame,
    existing: DataFrame,
    order: list[str],
    id_marks: IdHighWaterMarks,
) -> AppendedReviews:
    """Keep one row per dedup key: the `existing` review if there is one, otherwise the first candidate by `order`."""
    stored = existing.selectExpr(
        *_DEDUP_KEY, "id AS stored_id", "delivery AS stored_delivery"
    )
    combined = candidates.filter("product_id IS NOT NULL").unionByName(
        stored, allowMissingColumns=True
    )
    return AppendedReviews(
        candidates, materialize(first_per_key(combined, _DEDUP_KEY, order)), id_marks
    )


def append_reviews(
    warehouse: Warehouse, candidates: CandidateReviews, order: list[str]
) -> AppendedReviews:
    """Append the candidates that have a product, skipping duplicates of stored reviews or earlier candidates.

    Only the identity index partitions for the candidates' months are read, and only matching rows are shuffled.
    """
    index_new_reviews(warehouse)
    candidate_keys = candidates.rows.filter("product_id IS NOT NULL").select(_DEDUP_KEY)
    existing = warehouse.matching(REVIEW_IDENTITIES, candidate_keys, candidates.months)
    appended = deduplicate_candidates(
        candidates.rows, existing, order, warehouse.id_marks({REVIEWS: "id"})
    )
    warehouse.append(REVIEWS, appended.rows())
    return appended


def build_feed_candidates(
    warehouse: Warehouse, feed: DataFrame, shop: ShopConfig = DEFAULT_SHOP
) -> CandidateReviews:
    """Build review candidates by normalizing a feed and joining it to the stored products."""
    products = warehouse.matching(
        PRODUCTS, feed.select(canonical_url("product_url").alias("url"))
    )
    return build_review_candidates(
        normalize_feed(feed, shop), build_product_id_lookup(products), feed
    )


def append_review_feed(
    warehouse: Warehouse,
    feed: DataFrame,
    shop: ShopConfig = DEFAULT_SHOP,
    order: list[str] = FEED_ORDER,
) -> AppendedReviews:
    """Append a feed's reviews, holding those with no matching product in `UNKNOWN_PRODUCT_REVIEWS`."""
    candidates = build_feed_candidates(warehouse, feed, shop)
    if candidates.unknown:
        unmatched = candidates.rows.filter("product_id IS NULL")
        warehouse.append(UNKNOWN_PRODUCT_REVIEWS, unmatched.select(REVIEW_FEED.columns))
    return append_reviews(warehouse, candidates, order)


def find_missed_edits(
    normalized: DataFrame, products: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return the stored reviews whose latest version in a normalized feed has different text.

    An append skips that version as a duplicate, so text that an author adds later, often after the product
    has failed, never reaches the sentiment model. Whitespace-only changes are ignored. So are versions
    fetched before the review was stored, and reviews with a blank text prefix, because a date and a rating
    alone do not identify a review.
    """
    comparable = normalized.filter(
        "review_date IS NOT NULL AND rating IS NOT NULL"
    ).filter(has_content(text_start()))
    versions = comparable.select(
        "product_url",
        _identity_hash().alias("identity"),
        "fetched_at",
        "feed_id",
        combine_review_text().alias("latest_text"),
    )
    latest = last_per_key(versions, ["product_url", "identity"], FEED_ORDER)
    with_product_id = lookup(latest, build_product_id_lookup(products), ["product_url"])
    matched = reviews.withColumn("identity", _identity_hash()).join(
        with_product_id, _DEDUP_KEY
    )
    refetched = matched.filter("fetched_at > created_at")
    edited = refetched.withColumn("stored_text", combine_review_text()).filter(
        "stored_text != latest_text"
    )
    return edited.selectExpr(
        "id AS review_id", "product_id", "stored_text", "latest_text", "fetched_at"
    )


def compact_reviews(warehouse: Warehouse) -> DataFrame:
    """Deduplicate the stored reviews into a new table, keeping each group's earliest with its number of `copies`.

    Unlike on append, null dates and ratings compare equal. A second table maps every removed id to the id
    that was retained, so that labels and other references can be remapped.
    """
    dedup_key = ["product_id", "review_date", "rating", "text_start"]
    reviews = warehouse.read(REVIEWS).withColumn("text_start", text_start())
    earliest = first_per_key(
        reviews, dedup_key, ["created_at", "id"], copies=F.count("*")
    )
    deduplicated = warehouse.replace(COMPACTED_REVIEWS, earliest.drop("text_start"))

    duplicate_groups = deduplicated.filter("copies > 1").withColumn(
        "text_start", text_start()
    )
    group_members = salted_lookup(
        reviews,
        duplicate_groups.selectExpr(*dedup_key, "id AS surviving_id"),
        dedup_key,
        "id",
        "inner",
    )
    removed = group_members.filter("id != surviving_id").selectExpr(
        "id AS removed_id", "surviving_id"
    )
    warehouse.replace(REMOVED_REVIEWS, removed)
    return deduplicated
