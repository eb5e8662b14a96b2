"""End-to-end tests of the document queries on edge cases and empty input. Values are checked in the operator tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starsift.llm import queries
from tests.llm.corpora import edge_case_rows, random_text, make_documents_table
from tests.support.compare import values


@pytest.mark.parametrize("rows", [[], edge_case_rows()], ids=["empty", "odd"])
@pytest.mark.parametrize(
    "query",
    [
        queries.credential_report,
        queries.near_duplicate_classes,
        queries.shard_assignment,
        queries.benchmark_contamination,
        queries.document_token_counts,
        queries.source_mix_usage,
        queries.toxicity_scores,
        queries.deduplicated_lines,
    ],
)
def test_returns_one_row_per_input_row(spark, tmp_path, query, rows):
    pq.write_table(make_documents_table(rows), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1, None], "text": [None, random_text(1, 20)]}),
        tmp_path / "benchmark.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": [9000, 9010, None], "toxic": [None, 0, 1]}),
        tmp_path / "labels.parquet",
    )
    assert values(query(spark, str(tmp_path)), "doc_id") == values(
        make_documents_table(rows).to_pylist(), "doc_id"
    )
