import random
import zlib
from math import exp, prod

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starsift.llm.label_model import fit_label_model
from starsift.llm.queries import toxicity_scores
from starsift.llm.terms import words_to_terms
from starsift.llm.toxicity import ToxicityModel, drop_toxic, train_toxicity
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    sample_folder,
    read_sample_rows,
    make_documents_table,
)
from tests.support.compare import assert_same_rows, collect_rows


def scores(spark, model, *texts):
    return [
        row[0]
        for row in spark.createDataFrame([(text,) for text in texts], "text STRING")
        .select(model.score(F.col("text")))
        .collect()
    ]


def test_held_out_accuracy_on_the_sample(spark):
    # The smaller samples hold out only a handful of toxic documents, too few to measure a rate.
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows("labels", "sf0.1")
    }
    actual = collect_rows(toxicity_scores(spark, sample_folder("sf0.1")))
    assert len(actual) == len(read_sample_rows("documents", "sf0.1"))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in actual
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in actual
    )
    y_true, y_pred = np.array(
        [
            (labels[row["doc_id"]], row["predicted"])
            for row in actual
            if row["held_out"] and row["doc_id"] in labels
        ]
    ).T
    assert y_pred[y_true == 1].mean() >= 0.85 and y_pred[y_true == 0].mean() <= 0.01


def test_label_model_recovers_accuracies_and_correlated_voters_without_labels():
    rng = np.random.default_rng(3)
    y_true = rng.random(200_000) < 0.2
    votes = rng.random((len(y_true), 5)) < np.where(
        y_true[:, None], [0.7, 0.6, 0.5, 0.6, 0.4], [0.01, 0.02, 0.05, 0.01, 0.2]
    )
    votes = np.column_stack([votes, votes[:, 4] ^ (rng.random(len(y_true)) < 0.01)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    fit = fit_label_model(patterns, counts, np.full(len(counts), np.nan))
    assert np.allclose(
        fit.accuracies, [y_true[fired].mean() for fired in votes.T], atol=0.03
    )
    assert {
        tuple(sorted((child, parent)))
        for child, parent in enumerate(fit.model.parents)
        if parent >= 0
    } == {(4, 5)}
    p_correlated, p_independent = fit.model.posterior(
        np.array([[0, 0, 0, 0, 1, 1], [1, 1, 0, 0, 0, 0]], bool)
    )
    assert p_correlated < 0.1 and p_independent > 0.9


def test_classifier_learns_out_of_lexicon_words_without_labels(spark):
    # The toxic text is synthetic; "blarg" is not in any lexicon.
    rng = random.Random(2)
    insults = [
        " ".join(rng.sample(["idiot", "loser", "scum", "vile", "blarg", "blarg"], 3))
        for _ in range(120)
    ]
    docs = documents(
        spark,
        enumerate(
            f"{random_text(i % 50, 20)} {random_text(i, 9)} {words}"
            for i, words in enumerate(insults + [""] * 600)
        ),
    )
    model = train_toxicity(docs, max_training_rows=400)
    known, learned, clean = scores(
        spark, model, "What a LOSER, «scum»!", "blarg", random_text(1, 20)
    )
    assert known > 0.9 and learned > 5 * clean and clean < 0.05


def test_learns_new_words_and_inflections_from_labels_with_edge_case_rows(
    spark, like_a_cluster
):
    toxic = [
        (doc_id, f"{random_text(doc_id, 30)} zorblat{random_text(-doc_id, 1)}")
        for doc_id in range(1, 41)
    ]
    clean = [
        *((doc_id, random_text(doc_id, 30)) for doc_id in range(41, 300)),
        *edge_case_rows(),
    ]
    long_toxic_row = (400, f"{random_text(400, 30_000)} zorblatik")
    labels = [(doc_id, int(doc_id <= 40)) for doc_id in range(1, 300)] + [
        (1, 1),
        (50, 1),
        (9000, 0),
        (9001, None),
        (None, 1),
        (777, 1),
    ]
    docs = documents(spark, [*toxic, *clean, long_toxic_row])
    model = train_toxicity(
        docs, spark.createDataFrame(labels, "doc_id BIGINT, toxic INT")
    )
    assert_same_rows(drop_toxic(docs, model), documents(spark, clean))
    assert len(set(scores(spark, model, None, "", "..."))) == 1


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    assert scores(spark, train_toxicity(documents(spark, [])), "anything")[0] < 0.1


def test_learns_rare_word_among_many_other_toxic_documents(spark):
    # The toxic text is synthetic; neither word is in any lexicon.
    keyword_expr = (
        "CASE WHEN id < 40 THEN 'zorblat' WHEN id < 50040 THEN 'blarg' ELSE 'fine' END"
    )
    filler_expr = "regexp_replace(sha2(string(id), 256), '(.{8})', '$1 ')"
    docs = spark.range(100_000).selectExpr(
        "id AS doc_id", f"{filler_expr} || {keyword_expr} AS text"
    )
    model = train_toxicity(
        docs, docs.selectExpr("doc_id", "int(doc_id < 50040) AS toxic")
    )
    assert drop_toxic(docs, model).selectExpr("min(doc_id)", "count(*)").first() == (
        50_040,
        49_960,
    )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    # The toxic text is synthetic.
    rows = [
        *(
            (doc_id, random_text(doc_id, 20) + " blarg" * (doc_id < 60))
            for doc_id in range(300)
        ),
        *edge_case_rows(),
    ]
    pq.write_table(make_documents_table(rows), tmp_path / "documents.parquet")

    def run_scoring(flipped):
        toxic = [
            int((id < 60) != (flipped and zlib.crc32(b"%d" % id) % 5 == 0))
            for id in range(300)
        ]
        pq.write_table(
            pa.table({"doc_id": range(300), "toxic": toxic}),
            tmp_path / "labels.parquet",
        )
        return collect_rows(toxicity_scores(spark, str(tmp_path)))

    baseline = run_scoring(flipped=False)
    assert len(baseline) == len(rows) and sorted(
        row["doc_id"] for row in baseline if row["predicted"]
    ) == list(range(60))
    assert_same_rows(run_scoring(flipped=True), baseline, 0)


def test_independent_voter_posteriors_match_reference_em():
    rng = random.Random(9)
    y_true = [rng.random() < 0.3 for _ in range(400)]
    votes = [
        [rng.random() < (0.6 if toxic else 0.05) for _ in range(4)] for toxic in y_true
    ]
    posteriors = [0.9 if any(row) else 0.01 for row in votes]
    for _ in range(40):
        prior, joint = (sum(posteriors) + 0.1) / 401, []
        for class_prior, weights, pseudocount in (
            (prior, posteriors, 0.5),
            (1 - prior, [1 - p for p in posteriors], 0.01),
        ):
            rates = [
                (np.dot(weights, column) + pseudocount) / (sum(weights) + 1)
                for column in zip(*votes)
            ]
            joint.append(
                [
                    class_prior
                    * prod(abs(1 - vote - rate) for vote, rate in zip(row, rates))
                    for row in votes
                ]
            )
        posteriors = [toxic / (toxic + clean) for toxic, clean in zip(*joint)]
    patterns, inverse, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    assert fit_label_model(patterns, counts, np.full(len(counts), np.nan)).posteriors[
        inverse
    ] == pytest.approx(posteriors)


def test_score_is_sigmoid_of_matched_word_weights(spark):
    weights = {"blarg": 1.5, "zorblat": 0.25, "ґрр": 2.0}
    terms = words_to_terms(pa.array(list(weights)))
    model = ToxicityModel(
        np.sort(terms),
        np.array([*weights.values()])[terms.argsort()],
        0.5,
        -2.0,
        [],
        None,
        None,
    )
    texts = [
        "",
        "nothing here",
        "blarg blarg",
        "zorblat and ҐРР",
        f"{random_text(1, 9000)} Blarg zorblat",
    ]
    matched_words = [weights.keys() & text.lower().split() for text in texts]
    expected = [
        1 / (1 + exp(2 - 0.5 * bool(words) - sum(map(weights.get, words))))
        for words in matched_words
    ]
    assert scores(spark, model, *texts) == pytest.approx(expected)
