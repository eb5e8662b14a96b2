"""Builders for small test tables. All names, URLs and text are synthetic."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starsift import tables

SHOP = "https://shop.example"
DAY = date(2025, 4, 7)

_TYPES = {
    "BIGINT": pa.int64(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "DOUBLE": pa.float64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}

INPUT_TABLES = {
    table.name: table
    for table in vars(tables).values()
    if isinstance(table, tables.Table)
}

# A sentiment model with one negative and one positive token; it predicts neutral by default.
WORD_MODEL = {
    "model_classes": [
        {"model": "base", "class_no": class_no, "label": label, "bias": bias}
        for class_no, (label, bias) in enumerate(
            [("negative", 0.0), ("neutral", 0.5), ("positive", 0.0)]
        )
    ],
    "model_weights": [
        {"model": "base", "token": "bad", "class_no": 0, "weight": 1.0},
        {"model": "base", "token": "good", "class_no": 2, "weight": 1.0},
    ],
}


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    fields = (field.split() for field in INPUT_TABLES[table_name].schema.split(","))
    schema = pa.schema({column: _TYPES[data_type] for column, data_type in fields})
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(directory: Path, **rows_by_table: list[dict]) -> None:
    for table_name, rows in rows_by_table.items():
        write_table(directory / f"{table_name}.parquet", table_name, rows)


def hour(number: float) -> datetime:
    return datetime(2025, 6, 1, tzinfo=UTC) + timedelta(hours=number)


def url(number: int) -> str:
    return f"{SHOP}/ua/item/p{number}/"


def product(id: int, **values) -> dict:
    return {"id": id, "url": url(id), "sku": f"S{id}", "title": f"Item {id}"} | values


def review(id: int, product_id: int = 1, **values) -> dict:
    metadata = {
        "source": "shop",
        "source_url": url(product_id) + "comments/",
        "created_at": hour(-24),
    }
    content = {"rating": 5, "review_date": DAY, "text": f"text {id}"}
    return {"id": id, "product_id": product_id} | metadata | content | values


def feed_product(feed_id: int, number: int, at: float = 0, **values) -> dict:
    return {
        "feed_id": feed_id,
        "product_url": url(number),
        "fetched_at": hour(at),
    } | values


def feed_review(feed_id: int, number: int = 1, at: float = 0, **values) -> dict:
    content = {"date_text": "7 квітня 2025", "rating": 5, "text": f"feed {feed_id}"}
    return feed_product(feed_id, number, at) | content | values


def snapshot(
    id: int, kind: str, html: str | None, number: int = 1, at: float = 0, **values
) -> dict:
    page_fields = {
        "product_url": url(number),
        "page_url": f"{url(number)}{id}",
        "page_no": 1,
    }
    return (
        {"snapshot_id": id, "kind": kind, "html": html, "fetched_at": hour(at)}
        | page_fields
        | values
    )


def review_html(text: str, stars: float = 5, written: str = "7 квітня 2025") -> str:
    star_bar = f'<rz-comment-rating><i data-testid="stars-rating" style="width: {20 * stars}%"></rz-comment-rating>'
    return f"<article><p>Відгук від покупця.</p>{star_bar}<p>{text}<p>{written}<button>Відповісти</button></article>"


def visit(
    first_id: int, number: int, at: float, title: str, *reviews: str, **values
) -> list[dict]:
    """Build snapshots for a product page with the SKU `S<number>` and one review page."""
    product_html = f"<h1>{title}</h1><dl><dt>SKU<dd>S{number}</dl>"
    return [
        snapshot(first_id, "product", product_html, number, at, **values),
        snapshot(first_id + 1, "reviews", "".join(reviews), number, at, **values),
    ]
