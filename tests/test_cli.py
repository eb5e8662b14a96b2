import pytest

from starsift.cli import build_parser, main
from starsift.plans.crawl.discovery import LISTING_MANIFESTS
from starsift.plans.scores.scoring import SKU_SCORES
from starsift.plans.scores.summaries import CATEGORY_REPORT, SCENARIO_REPORT
from starsift.tables import Table
from tests.support.compare import values
from tests.support.rows import WORD_MODEL, product, review, review_html, snapshot, visit


def run(warehouse, *arguments):
    main([*arguments, "--input", warehouse.input_dir, "--output", warehouse.output_dir])


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("starsift.cli.build_session", lambda overrides: spark)


def test_pipeline_runs_end_to_end_from_discovery_to_scores(warehouse_with):
    warehouse = warehouse_with(
        snapshots=[
            snapshot(1, "category", '<a href="/ua/item/p1/"><a href="/ua/item/p2/">'),
            *visit(
                10, 1, 1, "Listed first", review_html("bad", 2), review_html("good", 4)
            ),
            *visit(20, 2, 1, "Outside the range", review_html("good")),
        ],
        **WORD_MODEL,
    )
    run(warehouse, "discover")
    (manifest_dir,) = warehouse.current_folders(LISTING_MANIFESTS)
    run(
        warehouse,
        "ingest-range",
        "--start",
        "0",
        "--end",
        "1",
        "--manifests",
        manifest_dir,
    )
    for job in ("export", "features", "ratings"):
        run(warehouse, job)
    run(warehouse, "scores", "--scenarios", "harsh,2,1,0,1")

    assert values(
        warehouse.read(SKU_SCORES), "sku", "base_score", "final_score__harsh"
    ) == [("S1", 3, 2)]
    assert warehouse.current_folders(SCENARIO_REPORT) and not warehouse.current_folders(
        CATEGORY_REPORT
    )


def test_query_writes_to_table_of_same_name(warehouse_with):
    warehouse = warehouse_with(products=[product(1)], reviews=[review(1, rating=4)])
    run(warehouse, "query", "product_review_stats")
    assert values(
        warehouse.read(Table("product_review_stats")), "product_id", "rating_avg"
    ) == [(1, 4)]


@pytest.mark.parametrize(
    "arguments",
    [
        "ingest-range --start=-1 --end 5",
        "scores --scenarios a,1",
        "query nothing",
        "run",
        "export --conf key",
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            [*arguments.split(), "--input", "in", "--output", "out"]
        )
