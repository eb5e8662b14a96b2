"""Small test corpora. All texts are synthetic."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Extra columns whose names collide with the operators' internal or output columns.
CLASHING_COLUMNS = "key row size score shard slot digest group rows fingerprint label source_size _salt n_links count".split()
SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        **dict.fromkeys(CLASHING_COLUMNS, pa.string()),
    }
)


def sample_folder(scale: str = "sf0.01") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def read_sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{sample_folder(scale)}/{table}.parquet").to_pylist()


def random_text(seed, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghijklmnopqrstuvwxyz", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def make_documents_table(rows) -> pa.Table:
    """Build a documents table, including the clashing columns, from (doc_id, text[, source]) tuples."""
    records = [
        {**dict.fromkeys(CLASHING_COLUMNS, "own"), **dict(zip(SCHEMA.names, row))}
        for row in rows
    ]
    return pa.Table.from_pylist(records, SCHEMA)


def documents(spark, rows):
    return spark.createDataFrame(make_documents_table(rows)).repartition(3)


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows covering null, empty, blank and very long texts, a duplicate row, a duplicate ID and a null ID."""
    texts = [None, "", " \t\n", "Ünï 😀 çödé", random_text("long", 30_000)]
    duplicate_row = (first_id + 10, random_text("repeated", 30), "b")
    return [
        *((first_id + i, text, None if i % 2 else "a") for i, text in enumerate(texts)),
        duplicate_row,
        duplicate_row,
        (first_id + 10, random_text("same id", 30), "b"),
        (None, random_text("no id", 30), "a"),
    ]
