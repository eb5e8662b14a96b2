from itertools import accumulate, cycle

import pytest
from pyspark.sql import functions as F

from starsift.llm.mixing import plan_mix, assign_cyclic_weights
from starsift.llm.queries import source_mix_usage
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    sample_folder,
    read_sample_rows,
)
from tests.support.compare import assert_same_rows, group_rows, collect_rows, values


def make_weights_df(spark, *pairs):
    return spark.createDataFrame(list(pairs), "source STRING, weight DOUBLE")


def redistribute_targets(sizes, weights, budget):
    capped = {}
    while True:
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in capped
        }
        targets = {
            source: (budget - sum(capped.values()))
            * weight
            / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped_weights
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def test_sample_source_usage_is_within_one_document_of_target(spark):
    usage = collect_rows(source_mix_usage(spark, sample_folder()))
    assert values(usage, "doc_id", "size") == sorted(
        (row["doc_id"], len(row["text"].encode().split()))
        for row in read_sample_rows("documents")
    )
    rows_by_source = group_rows(usage, "source")
    sizes = {
        source: sum(values(rows, "size")) for source, rows in rows_by_source.items()
    }
    budget = 1.5 * sum(sizes.values())
    targets = redistribute_targets(
        sizes, dict(zip(sorted(sizes), cycle([3, 1, 2]))), budget
    )
    for source, rows in rows_by_source.items():
        assert all(
            row["source_size"] == sizes[source]
            and row["target"] == pytest.approx(targets[source])
            for row in rows
        )
        assert abs(sum(values(rows, "taken")) - targets[source]) < max(
            values(rows, "size")
        )
        assert set(values(rows, "uses")) in ({0, 1}, {1}, {1, 2}, {2})
    assert budget - max(values(usage, "size")) < sum(values(usage, "taken")) <= budget


def test_every_schedule_prefix_is_fair_regardless_of_partitioning(
    spark, like_a_cluster
):
    docs_df = documents(
        spark, [(i, random_text(i, 10), "hot" if i < 200 else None) for i in range(300)]
    )
    weights_df = make_weights_df(spark, ("hot", 1.0), (None, 3.0))
    schedule = sorted(
        collect_rows(plan_mix(docs_df, weights_df, 0.6, 2).schedule.drop("row_no")),
        key=lambda row: row["offset"],
    )
    assert values(schedule, "offset") == list(range(0, 1800, 10))
    assert (
        max(map(abs, accumulate(3 if row["source"] else -1 for row in schedule))) <= 3
    )
    hot_source_doc_ids = [row["doc_id"] for row in schedule if row["source"]]
    assert hot_source_doc_ids != sorted(hot_source_doc_ids)
    assert_same_rows(
        plan_mix(docs_df.repartition(5), weights_df, 0.6, 2).schedule.drop("row_no"),
        schedule,
    )


def test_schedule_matches_sequential_fair_queue_with_source_tiebreak(spark):
    weights = {"a": 2.0, "b": 2.0, "c": 1.0, "d": 8.0}
    docs_df = documents(
        spark, [(i, random_text(i, 2 + i % 3), "aabbcccd"[i % 8]) for i in range(160)]
    )
    queues = group_rows(docs_df.orderBy(F.xxhash64(F.lit(0), "doc_id")), "source")
    queues = {
        name: [(row["doc_id"], len(row["text"].split())) for row in rows] * 2
        for name, rows in queues.items()
    }
    sizes = {
        source: sum(size for _, size in queue) // 2 for source, queue in queues.items()
    }
    budget = 1.2 * sum(sizes.values())
    targets = redistribute_targets(sizes, weights, budget)
    served = dict.fromkeys(queues, 0)
    expected = []
    while active_sources := [
        source
        for source in queues
        if queues[source] and served[source] < targets[source]
    ]:
        finish_time, source = min(
            ((served[name] + queues[name][0][1]) / weights[name], name)
            for name in active_sources
        )
        doc_id, size = queues[source].pop(0)
        if sum(served.values()) + size > budget:
            break
        expected.append((sum(served.values()), doc_id, finish_time))
        served[source] += size
    assert len({finish_time for *_, finish_time in expected}) < len(expected)
    schedule_df = plan_mix(
        docs_df, make_weights_df(spark, *weights.items()), 1.2, 2
    ).schedule
    assert values(schedule_df, "offset", "doc_id", "finish") == expected


def test_handles_edge_cases_when_budget_exceeds_available_data(spark):
    docs_df = documents(
        spark, [*edge_case_rows(), (1, "not weighed", "c"), (2, "weighs nothing", "d")]
    )
    mix = plan_mix(
        docs_df,
        make_weights_df(
            spark, ("a", 1.0), ("b", 1.0), ("b", 1.0), (None, 1.0), ("d", 0.0)
        ),
        9,
        2,
    )
    eligible_df = docs_df.filter(r"text RLIKE '\\S' AND coalesce(source, 'a') < 'c'")
    assert_same_rows(mix.documents(), eligible_df.union(eligible_df))
    assert values(mix.usage(), "uses") == [0] * 5 + [2] * 6
    assert dict(assign_cyclic_weights(docs_df, (3, 1, 2)).collect()) == {
        "a": 3,
        "b": 1,
        "c": 2,
        "d": 3,
        None: 1,
    }
