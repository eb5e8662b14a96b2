"""Input tables and their declared schemas. Derived tables are declared alongside their jobs."""

from dataclasses import dataclass

from pyspark.sql.types import StructType

from starsift.sources.partitions import Partitioning, by_hash


@dataclass(frozen=True)
class Table:
    """A table definition.

    If `schema` is omitted, it is inferred from the table's files. If `key` is set, appends act as upserts: a new
    row supersedes earlier rows with the same key and must be in the same partition. Every write records the
    high-water marks of the `ids` columns. A `write_once` table is too large for its appends to be compacted.
    """

    name: str
    schema: str | None = None
    key: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    ids: tuple[str, ...] = ()
    write_once: bool = False

    @property
    def columns(self) -> list[str]:
        """Return the column names of the declared schema."""
        return StructType.fromDDL(self.schema).names


CATEGORIES = Table("categories", "id BIGINT, name STRING, url STRING", ids=("id",))

# origin indicates whether the row came from a feed or a visit. For streamed rows, streamed_record_id is the source record.
PRODUCTS = Table(
    "products",
    """id BIGINT, category_id BIGINT, source_product_id STRING, title STRING, brand STRING, sku STRING,
    url STRING, description_html STRING, description_text STRING, specs_json STRING,
    updated_at TIMESTAMP, origin STRING, streamed_record_id BIGINT""",
    key=("id",),
    partitioning=by_hash("url"),
    ids=("id", "category_id"),
)

# delivery identifies the page position or feed record that a review came from; it is missing in older rows.
REVIEWS = Table(
    "reviews",
    """id BIGINT, product_id BIGINT, source STRING, source_review_id STRING, source_url STRING,
    author_name STRING, author_badge STRING, rating INT, review_date DATE, text STRING, pros STRING,
    cons STRING, raw_json STRING, created_at TIMESTAMP, delivery STRING""",
    ids=("id", "product_id"),
)

SNAPSHOTS = Table(
    "snapshots",
    """snapshot_id BIGINT, product_url STRING, page_url STRING, kind STRING, page_no INT,
    fetched_at TIMESTAMP, html STRING, category_url STRING""",
)

URL_MANIFESTS = Table(
    "url_manifests", "manifest_id BIGINT, category_url STRING, body STRING"
)

PRODUCT_FEED = Table(
    "product_feed",
    """feed_id BIGINT, product_url STRING, fetched_at TIMESTAMP, category_url STRING, category_name STRING,
    title STRING, brand STRING, sku STRING, description_html STRING, description_text STRING,
    specs_json STRING""",
)

REVIEW_FEED = Table(
    "review_feed",
    """feed_id BIGINT, product_url STRING, fetched_at TIMESTAMP, date_text STRING, rating INT, text STRING,
    pros STRING, cons STRING""",
)

LEGACY_REVIEWS = Table(
    "legacy_reviews",
    """review_id BIGINT, sku STRING, brand STRING, category_id STRING, category_name STRING, rating STRING,
    text STRING""",
)

SENTIMENT_LABELS = Table(
    "sentiment_labels",
    "review_id BIGINT, sentiment STRING, on_topic BOOLEAN, fold STRING",
)

MODEL_CLASSES = Table(
    "model_classes", "model STRING, class_no INT, label STRING, bias DOUBLE"
)

MODEL_WEIGHTS = Table(
    "model_weights", "model STRING, token STRING, class_no INT, weight DOUBLE"
)
