"""Tests for the physical plan properties that determine how the jobs scale."""

import re
from unittest.mock import patch

import pytest

from starsift.operators.keyed import lookup, top_per_group, weighted_mode_per_key
from starsift.operators.parallelism import ensure_parallelism
from starsift.operators.salting import find_hot_keys, salted_join
from starsift.operators.set_similarity import jaccard_join
from starsift.plans.crawl.visits import (
    select_visit_pages,
    compute_visit_status,
    with_failure_flags,
)
from starsift.plans.export.cleaning import clean_reviews
from starsift.plans.extraction.products import product_records
from starsift.plans.extraction.reviews import misaligned_pages, review_records
from starsift.plans.ingest.visits import select_failed_pages, parse_pages
from starsift.plans.scores.scoring import aggregate_product_counts
from starsift.plans.sentiment.cache import label_with_cache
from starsift.plans.sentiment.labelling import load_model
from starsift.sources.scratch import materialize
from starsift.sources.warehouse import Warehouse
from starsift.tables import REVIEWS, SNAPSHOTS
from tests.support.compare import assert_same_rows, values

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def warehouse(spark, sample, settings):
    """Return a warehouse whose sample tables have enough input splits to be treated as large."""
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "16k",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    return Warehouse.over(spark, sample.path)


@pytest.fixture
def skewed(spark, settings):
    """Return a DataFrame with a third of its rows on one key, and lower the AQE thresholds to detect the skew."""
    settings(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    return spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 1, id % 5000) AS product_id"
    )


def get_executed_plan(df, run=False):
    if run:
        df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffles(df):
    """Return the partitioning key and input columns of each hash shuffle in the plan, as strings."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    matches = re.findall(
        r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\((.*), \d+\)",
        plan,
    )
    return [
        (re.sub(r"#\w+", "", key), re.sub(r"#\w+", "", columns))
        for columns, key in matches
    ]


def test_lookup_against_aggregate_uses_skew_join(skewed):
    assert "skew=true" in get_executed_plan(
        lookup(skewed, skewed.groupBy("product_id").count(), ["product_id"]), run=True
    )


def test_weighted_mode_uses_skew_join_for_hot_key_with_conflicting_values(skewed):
    df = skewed.selectExpr("product_id", "string(id) AS x", "id % 7 AS y", "1 AS n")
    with patch(
        "starsift.operators.keyed.materialize", side_effect=materialize
    ) as materialize_spy:
        assert weighted_mode_per_key(df, "product_id", ["x", "y"], "n").count() == 5000
    assert any(
        "skew=true" in get_executed_plan(*call.args, run=True)
        for call in materialize_spy.call_args_list
    )


def test_salted_join_balances_partitions_without_aqe(spark, skewed, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    products = spark.range(4000).selectExpr("id AS product_id", "-id AS detail")

    joined = salted_join(
        skewed, products, "product_id", find_hot_keys(skewed, "product_id"), "id"
    )

    assert_same_rows(joined, skewed.join(products, "product_id"))
    partition_sizes = values(
        joined.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
        "count",
    )
    assert max(partition_sizes) < 2 * sum(partition_sizes) / len(partition_sizes)


def test_export_salts_join_only_when_catalogue_cannot_be_broadcast(
    warehouse, sample, settings
):
    salted = clean_reviews(warehouse)
    assert "_salt" in get_executed_plan(salted)
    assert_same_rows(salted, sample.expected("export_raw_reviews"))

    settings({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    assert "_salt" not in get_executed_plan(clean_reviews(warehouse))


def test_top_per_group_applies_partial_limit_before_shuffle(skewed):
    top_rows = top_per_group(skewed, ["product_id"], ["id"], 200)
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", get_executed_plan(top_rows)
    )


def test_product_counts_use_single_scan_and_partial_aggregation(warehouse):
    plan = get_executed_plan(
        aggregate_product_counts(warehouse.read(REVIEWS), load_model(warehouse))
    )
    assert (
        plan.count("Exchange")
        == plan.count("ArrowEvalPython")
        == plan.count("FileScan")
        == 1
    )
    assert re.search(r"Exchange.*\n.*HashAggregate.*partial_", plan)
    assert "IsNotNull(rating)" in plan
    assert (
        "ReadSchema: struct<product_id:bigint,rating:int,text:string,pros:string,cons:string>"
        in plan
    )


@pytest.mark.parametrize(
    "extract", [product_records, review_records, misaligned_pages, parse_pages]
)
def test_pages_are_parsed_once_without_shuffling_html(warehouse, extract):
    after_udf, before_udf = get_executed_plan(extract(warehouse.read(SNAPSHOTS))).split(
        "ArrowEvalPython"
    )
    assert "Exchange" not in before_udf and re.search(
        r"PushedFilters: \[.*(EqualTo|In)\(kind", before_udf
    )
    assert not re.search(r"Exchange.*\bhtml#", after_udf)


def test_parsing_without_reviews_preserves_failures_and_products(spark, data):
    snapshots = Warehouse.over(spark, data.path).read(SNAPSHOTS)
    pages = parse_pages(snapshots, with_reviews=False)
    assert (
        len(
            re.findall(r"ArrowEvalPython.*kind#\d+ = product", get_executed_plan(pages))
        )
        == 1
    )
    assert_same_rows(pages, parse_pages(snapshots).drop("reviews"))


def test_ensure_parallelism_repartitions_only_inputs_with_few_splits(spark):
    assert "Exchange" in get_executed_plan(
        ensure_parallelism(spark.range(0, 10**6, 1, 1))
    )
    assert "Exchange" not in get_executed_plan(
        ensure_parallelism(spark.range(0, 10**6, 1, 4))
    )


def test_bloom_filter_drops_valid_pages_before_quarantine_shuffle(warehouse, settings):
    settings(
        {
            "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1"
        }
    )
    snapshots = warehouse.read(SNAPSHOTS)
    visits = materialize(
        compute_visit_status(with_failure_flags(select_visit_pages(snapshots)))
    )
    assert "might_contain" in get_executed_plan(select_failed_pages(snapshots, visits))


def test_jaccard_join_shuffles_signatures_without_word_arrays(spark):
    word_sets = spark.sql("SELECT array('a', 'b', 'c') AS words")
    shuffled_columns = [
        columns
        for key, columns in get_shuffles(jaccard_join(word_sets, word_sets, 0.8))
        if key == "signature"
    ]
    assert sorted(shuffled_columns) == ["left_id, signature", "right_id, signature"]


def test_label_cache_joins_on_digest_without_shuffling_text(warehouse):
    reviews = warehouse.spark.sql("SELECT 1L AS review_id, 'good' AS text")
    shuffles = get_shuffles(label_with_cache(warehouse, reviews, load_model(warehouse)))
    assert shuffles and all(
        "digest" in key and "text" not in columns for key, columns in shuffles
    )
