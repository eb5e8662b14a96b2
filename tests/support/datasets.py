"""Read directories of input tables with plain Python or query them with DuckDB."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from starsift.plans.expected_sql import build_expected_sql
from tests.support.rows import INPUT_TABLES, write_tables

_NULLABLE = {
    "categories": "name",
    "products": "category_id source_product_id title brand sku description_text specs_json updated_at",
    "reviews": "rating review_date text pros cons",
    "snapshots": "product_url html category_url",
    "url_manifests": "category_url body",
    "product_feed": "category_url category_name title brand sku specs_json",
    "review_feed": "date_text rating text pros cons",
    "legacy_reviews": "sku brand category_id category_name rating text",
    "sentiment_labels": "on_topic",
}
_REDELIVERED = ("snapshots", "product_feed", "review_feed", "legacy_reviews")


class Dataset:
    def __init__(self, folder):
        self.path = str(folder)

    def __getitem__(self, table: str) -> list[dict]:
        return pq.read_table(f"{self.path}/{table}.parquet").to_pylist()

    def expected(self, query_name: str) -> list[dict]:
        """Run the library's reference SQL for `query_name` in DuckDB and return the rows."""
        with duckdb.connect() as connection:
            for file in Path(self.path).glob("*.parquet"):
                connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
            return (
                connection.sql(build_expected_sql(query_name))
                .to_arrow_table()
                .to_pylist()
            )


def make_dirty_copy(source: Path, target: Path) -> Dataset:
    """Copy the input tables with shuffled rows, extra nulls and duplicates.

    Redelivered tables are skewed so that about a third of their rows are duplicates of a single row.
    """
    rng = random.Random(7)
    for name in INPUT_TABLES:
        rows = Dataset(source)[name]
        for row in rows:
            # A long visit would always fail if its later pages could be nulled too.
            null_rate = 0.02 if row.get("page_no", 1) < 3 else 0
            # Seed by row ID so that duplicate rows stay identical.
            row_rng = random.Random(f"{name} {next(iter(row.values()))}")
            row.update(
                {
                    column: None
                    for column in _NULLABLE.get(name, "").split()
                    if row_rng.random() < null_rate
                }
            )
        if name in _REDELIVERED:
            rows += rng.sample(rows, len(rows) // 20) + [rng.choice(rows)] * (
                len(rows) // 2
            )
        rng.shuffle(rows)
        write_tables(target, **{name: rows})
    return Dataset(target)
