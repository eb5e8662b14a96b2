"""Command-line interface with one subcommand per job."""

import logging
import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from typing import Any

from starsift.plans.crawl import archive, discovery, recrawl
from starsift.plans.export import cleaning, legacy, relational
from starsift.plans.extraction import outcomes
from starsift.plans.ingest import (
    categories,
    filing,
    held,
    loads,
    manifest_runs,
    products,
    reviews,
    visits,
)
from starsift.plans.ingest.relational import ingest_feeds
from starsift.plans.learning import categories as category_model
from starsift.plans.learning import classifiers, stars
from starsift.plans.ratings import refresh, smoothing
from starsift.plans.scores import changes, end_to_end, scoring, summaries
from starsift.plans.scores.penalty import SCENARIOS, Scenario
from starsift.plans.sentiment import comparison, features, labelling
from starsift.queries import discover_queries
from starsift.session import build_session
from starsift.shop import DEFAULT_SHOP, ShopConfig
from starsift.sources.database import Database
from starsift.sources.manifests import read_manifests
from starsift.sources.page_files import INDEX_NAME, import_pages
from starsift.sources.warehouse import Warehouse
from starsift.streaming import feeds, monitors, pending, scores, store
from starsift.tables import (
    PRODUCT_FEED,
    PRODUCTS,
    REVIEW_FEED,
    REVIEWS,
    SNAPSHOTS,
    URL_MANIFESTS,
    Table,
)

Job = Callable[[Warehouse, Namespace], None]

STREAMS = {
    "visits": store.follow_visits,
    "product-feed": store.follow_product_feed,
    "review-feed": store.follow_review_feed,
    "pending-reviews": pending.follow_pending_reviews,
    "scores": scores.follow_scores,
    "feeds": feeds.follow_feeds,
    "listings": monitors.follow_listings,
    "challenge-rate": monitors.follow_challenge_rate,
    "low-ratings": monitors.follow_low_ratings,
}

SOURCES = {table.name: table for table in loads.SOURCE_LOADERS}

TRAINERS = {
    "sentiment": classifiers.learn_sentiment,
    "relevance": classifiers.learn_relevance,
    "stars": stars.predict_stars,
    "categories": category_model.assign_categories,
}

# Read credentials from environment variables to keep them out of the process list.
_DATABASE_LOGIN = {"user": "STARSIFT_DB_USER", "password": "STARSIFT_DB_PASSWORD"}


def _get_database(warehouse: Warehouse, url: str) -> Database:
    credentials = {
        key: os.environ[env_var]
        for key, env_var in _DATABASE_LOGIN.items()
        if env_var in os.environ
    }
    return Database(warehouse.spark, url, credentials)


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parse_position(text: str) -> int:
    if int(text) < 0:
        raise ArgumentTypeError("must not be negative")
    return int(text)


def _parse_scenario(text: str) -> Scenario:
    name, lam, gamma, beta, min_reviews = text.split(",")
    if not name.isidentifier():
        raise ArgumentTypeError(
            "a scenario's name is made of letters, digits and underscores"
        )
    return Scenario(name, float(lam), float(gamma), float(beta), int(min_reviews))


_OPTIONS: dict[str, dict[str, Any]] = {
    "--input": {
        "required": True,
        "help": "folder of input tables, each as <name>.parquet; never changed",
    },
    "--output": {
        "required": True,
        "help": "folder for written tables; these take precedence over the input",
    },
    "--conf": {
        "action": "append",
        "type": _parse_setting,
        "default": [],
        "help": "a Spark setting as KEY=VALUE",
    },
    "--origin": {
        "default": DEFAULT_SHOP.origin,
        "help": "prefix for links that start with a slash",
    },
    "--index": {
        "help": f"JSON Lines with one entry per captured page; by default {INDEX_NAME} among the pages"
    },
    "--pages": {
        "required": True,
        "help": "folder of the HTML files that the index names",
    },
    "--start": {
        "type": _parse_position,
        "required": True,
        "help": "first position, from 0",
    },
    "--end": {
        "type": _parse_position,
        "required": True,
        "help": "position after the last",
    },
    "--manifests": {
        "help": "manifest file or folder, instead of the url_manifests table"
    },
    "--stale-after-hours": {"type": int, "default": recrawl.STALE_AFTER_HOURS},
    "--database-url": {
        "help": "JDBC address of the review store, instead of the Parquet tables"
    },
    "--model": {
        "default": labelling.DEFAULT_MODEL,
        "help": "a stored model's name, or onnx:<folder>",
    },
    "--models": {
        "nargs": "+",
        "default": (),
        "help": "as for --model; by default all stored models",
    },
    "--sample-size": {"type": _parse_position, "default": comparison.SAMPLE_SIZE},
    "--strength": {
        "type": float,
        "default": smoothing.PRIOR_STRENGTH,
        "help": "in reviews",
    },
    "--scenarios": {
        "nargs": "+",
        "type": _parse_scenario,
        "default": SCENARIOS,
        "metavar": "NAME,LAM,GAMMA,BETA,N",
    },
    "--run-id": {"required": True, "help": "give the id of a stopped run to resume it"},
    "--before": {"required": True, "help": "the id of the earlier run"},
    "--after": {"required": True, "help": "the id of the later run"},
    "--inbox": {
        "required": True,
        "help": "folder in which <table name>/ receives Parquet files",
    },
    "--interval": {
        "help": "such as '5 minutes'; without it the stream stops when it has caught up"
    },
    "url": {"help": "JDBC address of the database"},
    "source": {"choices": list(SOURCES)},
    "stream": {"choices": list(STREAMS)},
    "target": {"choices": list(TRAINERS)},
    "query": {
        "choices": list(discover_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}

_JOBS: dict[str, tuple[Job, Sequence[str]]] = {}


def _register_job(name: str, *options: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _JOBS[name] = job, options
        return job

    return register


@_register_job("import-pages", "--index", "--pages")
def _import_pages(warehouse: Warehouse, args: Namespace) -> None:
    """Build the snapshots table from individual HTML files and quarantine unreadable entries."""
    import_pages(warehouse, args.pages, args.index)


@_register_job("import-store", "url")
def _import_store(warehouse: Warehouse, args: Namespace) -> None:
    """Import categories, products and reviews from a relational database."""
    relational.import_store(warehouse, _get_database(warehouse, args.url))


@_register_job("archive")
def _archive(warehouse: Warehouse, args: Namespace) -> None:
    """Validate incoming pages and add them to the archive."""
    archive.archive_snapshots(warehouse)


@_register_job("discover", "--origin")
def _discover(warehouse: Warehouse, args: Namespace) -> None:
    """Write a manifest of product URLs for each captured listing."""
    discovery.discover_products(warehouse, ShopConfig(origin=args.origin))


@_register_job("plan-recrawl", "--stale-after-hours")
def _plan_recrawl(warehouse: Warehouse, args: Namespace) -> None:
    """Write a manifest of the products to fetch next."""
    recrawl.plan_recrawl(warehouse, args.stale_after_hours)


@_register_job("check-pages")
def _check_pages(warehouse: Warehouse, args: Namespace) -> None:
    """Log each page's parse outcome and quarantine the pages that fail."""
    outcomes.log_page_outcomes(warehouse)


@_register_job("ingest")
def _ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Ingest products and reviews from all captured visits."""
    visits.ingest_snapshots(warehouse, warehouse.read(SNAPSHOTS))


@_register_job("ingest-range", "--start", "--end", "--manifests")
def _ingest_range(warehouse: Warehouse, args: Namespace) -> None:
    """Ingest products and reviews for a range of positions in each manifest."""
    if args.manifests:
        manifests_df = read_manifests(warehouse.spark, args.manifests)
    else:
        manifests_df = warehouse.read(URL_MANIFESTS)
    manifest_runs.ingest_range(warehouse, manifests_df, args.start, args.end)


@_register_job("merge-categories")
def _merge_categories(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert categories from the product feed, adding new ones and updating names."""
    categories.merge_categories(
        warehouse, products.feed_to_records(warehouse.read(PRODUCT_FEED))
    )


@_register_job("merge-products")
def _merge_products(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert the product feed into the catalogue and store any pending reviews for those products."""
    products.merge_product_feed(warehouse)


@_register_job("append-reviews")
def _append_reviews(warehouse: Warehouse, args: Namespace) -> None:
    """Append the review feed to the store, skipping duplicates."""
    reviews.append_review_feed(warehouse, warehouse.read(REVIEW_FEED))


@_register_job("release-reviews")
def _release_pending_reviews(warehouse: Warehouse, args: Namespace) -> None:
    """Store pending reviews whose product is now in the catalogue."""
    held.release_reviews(warehouse)


@_register_job("load", "source")
def _load(warehouse: Warehouse, args: Namespace) -> None:
    """Load one source, keeping the latest record for each product regardless of source or load order."""
    loads.load_source(
        warehouse, SOURCES[args.source], warehouse.read(SOURCES[args.source])
    )


@_register_job("ingest-database", "url")
def _ingest_database(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert the product feed and append the review feed to existing tables in a relational database."""
    ingest_feeds(
        warehouse,
        _get_database(warehouse, args.url),
        warehouse.read(PRODUCT_FEED),
        warehouse.read(REVIEW_FEED),
    )


@_register_job("file-products", "--origin")
def _categorize_products(warehouse: Warehouse, args: Namespace) -> None:
    """Assign categories to uncategorized products based on the listings and manifests they appear in."""
    filing.file_products(warehouse, ShopConfig(origin=args.origin))


@_register_job("compact-reviews")
def _deduplicate_reviews(warehouse: Warehouse, args: Namespace) -> None:
    """Deduplicate the stored reviews and write the result along with the removed ids."""
    reviews.compact_reviews(warehouse)


@_register_job("fold-appends")
def _fold_appends(warehouse: Warehouse, args: Namespace) -> None:
    """Compact the product and review tables into one version each after many small appends."""
    for table in (PRODUCTS, REVIEWS):
        warehouse.compact(table)


@_register_job("clean-legacy")
def _clean_legacy(warehouse: Warehouse, args: Namespace) -> None:
    """Cast and clean the legacy review dumps."""
    legacy.clean_legacy_dump(warehouse)


@_register_job("export", "--database-url")
def _export(warehouse: Warehouse, args: Namespace) -> None:
    """Write the raw review table."""
    if args.database_url:
        relational.export_from_database(
            warehouse, _get_database(warehouse, args.database_url)
        )
    else:
        cleaning.export_reviews(warehouse)


@_register_job("features", "--model")
def _build_features(warehouse: Warehouse, args: Namespace) -> None:
    """Classify the raw reviews and write each SKU's sentiment features."""
    features.build_features(warehouse, args.model)


@_register_job("compare-models", "--models", "--sample-size")
def _compare_models(warehouse: Warehouse, args: Namespace) -> None:
    """Compare the speed and predictions of sentiment models on a sample of the raw reviews."""
    comparison.compare_models(warehouse, args.models, args.sample_size).orderBy(
        "sec"
    ).show(truncate=False)


@_register_job("ratings", "--strength")
def _compute_ratings(warehouse: Warehouse, args: Namespace) -> None:
    """Write each SKU's smoothed rating from the raw reviews."""
    smoothing.smooth_ratings(warehouse, args.strength)


@_register_job("refresh-ratings", "--strength")
def _refresh_ratings(warehouse: Warehouse, args: Namespace) -> None:
    """Update the ratings with the reviews appended since the last refresh."""
    refresh.refresh_ratings(warehouse, args.strength)


@_register_job("scores", "--scenarios")
def _compute_scores(warehouse: Warehouse, args: Namespace) -> None:
    """Compute final scores from the ratings and features, and publish them with CSV reports."""
    scoring.publish_scores(warehouse, args.scenarios)
    summaries.publish_reports(warehouse, args.scenarios).show(
        len(args.scenarios), truncate=False
    )


@_register_job("run", "--run-id", "--model", "--strength", "--scenarios")
def _run(warehouse: Warehouse, args: Namespace) -> None:
    """Run ingest, export, features, ratings and scores in order."""
    end_to_end.run_all_stages(
        warehouse,
        args.run_id,
        model=args.model,
        strength=args.strength,
        scenarios=args.scenarios,
    )


@_register_job("explain-changes", "--before", "--after", "--strength")
def _explain_changes(warehouse: Warehouse, args: Namespace) -> None:
    """Attribute each score change between two runs to the product's ratings, the category prior and the penalty."""
    changes.compare_runs(warehouse, args.before, args.after, strength=args.strength)


@_register_job("train", "target")
def _train(warehouse: Warehouse, args: Namespace) -> None:
    """Train a model, write its predictions and report evaluation metrics."""
    TRAINERS[args.target](warehouse)


@_register_job("follow", "stream", "--inbox", "--interval", "--model")
def _run_stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run a stream, resuming from its checkpoint."""
    options = {"model": args.model} if args.stream in ("scores", "feeds") else {}
    STREAMS[args.stream](
        warehouse, args.inbox, args.interval, **options
    ).awaitTermination()


@_register_job("query", "query")
def _run_query(warehouse: Warehouse, args: Namespace) -> None:
    """Run a query over the input folder and write its result as a table of the same name."""
    warehouse.replace(
        Table(args.query), discover_queries()[args.query](warehouse.spark, args.input)
    ).show()


def build_parser() -> ArgumentParser:
    """Build the argument parser with a subcommand for each registered job."""
    parser = ArgumentParser(
        prog="starsift", description="Product ratings from shop pages and reviews."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (job, options) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in ("--input", "--output", "--conf", *options):
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starsift").setLevel(logging.INFO)
    args.job(
        Warehouse(build_session(overrides=dict(args.conf)), args.input, args.output),
        args,
    )
