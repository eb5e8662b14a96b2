import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starsift.llm import corpus
from starsift.sources.scratch import materialize
from tests.llm.corpora import SCHEMA, edge_case_rows, random_text, make_documents_table
from tests.support.compare import assert_same_rows, group_rows, collect_rows, values

ITEM = random_text("item", 25)


@pytest.fixture
def folder_with(tmp_path):
    def write_inputs(rows):
        pq.write_table(make_documents_table(rows), tmp_path / "documents.parquet")
        pq.write_table(
            pa.table({"item_id": [1], "text": [ITEM]}), tmp_path / "benchmark.parquet"
        )
        labels = {
            "doc_id": list(range(0, 130, 2)),
            "toxic": [int(i >= 100) for i in range(0, 130, 2)],
        }
        pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
        return str(tmp_path)

    return write_inputs


def test_each_stage_produces_expected_rows_without_broadcasting_ids(
    spark, folder_with, monkeypatch
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", -1)
    clean = [
        *((i, random_text(i, 40), "abc"[i % 3]) for i in range(100)),
        *edge_case_rows(),
    ]
    # The toxic text is synthetic test data.
    toxic = [
        (i, f"{random_text(i, 40)} you stupid loser", "a") for i in range(100, 130)
    ]
    duplicates = [
        (200, random_text(1, 40), "c"),
        (201, random_text(1, 39), None),
        (None, random_text(2, 40).upper(), "a"),
    ]
    contaminated = [(300, f"{random_text(300, 40)} {ITEM}", "b")]
    folder = folder_with(clean + toxic + duplicates + contaminated)

    docs_df = corpus.read_table(spark, folder, "documents")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.columns == SCHEMA.names
        stage_outputs[name] = collect_rows(docs_df)

    deduplicated = list(dict.fromkeys(clean))
    assert_same_rows(
        stage_outputs["toxicity"],
        make_documents_table(clean + duplicates + contaminated).to_pylist(),
    )
    assert_same_rows(
        stage_outputs["near_duplicates"],
        make_documents_table(deduplicated + contaminated).to_pylist(),
    )
    assert_same_rows(
        stage_outputs["decontamination"], make_documents_table(deduplicated).to_pylist()
    )
    rows_by_doc = group_rows(stage_outputs["mixing"], "doc_id", "text", "source")
    assert set(rows_by_doc) < set(deduplicated) and {
        len(rows) for rows in rows_by_doc.values()
    } == {1, 2}
    assert values(stage_outputs["sharding"], "doc_id", "text") == values(
        stage_outputs["mixing"], "doc_id", "text"
    )
    assert len(set(values(stage_outputs["sharding"], "shard", "slot"))) == len(
        stage_outputs["mixing"]
    )


def test_pipeline_handles_empty_corpus(spark, folder_with):
    result_df = corpus_pipeline.run(spark, folder_with([]))
    assert result_df.columns == SCHEMA.names and result_df.count() == 0
