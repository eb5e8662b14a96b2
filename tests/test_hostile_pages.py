"""Check that pathological pages cause no data loss or job failures. The malformed HTML and JSON are synthetic."""

import json
from time import perf_counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.functions import pages, strict_json
from starsift.functions.markup import Outline
from starsift.plans.extraction import outcomes, queries
from starsift.plans.ingest import visits
from starsift.tables import PRODUCTS, SNAPSHOTS
from tests.support.compare import values
from tests.support.rows import product, review_html, snapshot, url, visit

CONTENT = "<h1>Acme X200</h1><dl><dt>SKU<dd>1</dl>"
DEEP_ITEM = (
    '{"@graph": [' * 10_000 + '{"@type": "Product", "sku": "deep"}' + "]}" * 10_000
)


def test_misnested_and_foreign_markup_follows_browser_parsing_rules(
    spark, warehouse_with
):
    cases = {
        f"<svg><title/></svg>{CONTENT}": ("Acme X200", "1"),
        f"<svg><style/></svg>{CONTENT}": ("Acme X200", "1"),
        "<table><tr><form><td>SKU</td><td>1</td></form></tr></table>": (
            "Unknown title",
            "1",
        ),
        "<span><dl><dt>SKU</span><dd>1</dl>": ("Unknown title", "1"),
        "<b><h1>Acme</b> X200</h1>": ("Acme X200", None),
        "<iframe><h1>no</h1></iframe><h1>yes</h1>": ("yes", None),
        "<form><dl><dt>SKU</form><dd>1</dl>": ("Unknown title", "1"),
        "<form><h1>Acme</form> X200</h1>": ("Acme X200", None),
        "<h1><span>Acme <h2>X200</h2></span></h1>": ("Acme X200", None),
        "<dl><dt>SKU</dt><div><dd>nephew</div><dd>1<dt>Код</dl><dl><dd>cousin</dl>": (
            "Unknown title",
            "1",
        ),
        f'<script type="application/ld+json">{DEEP_ITEM}</script>': (
            "Unknown title",
            "deep",
        ),
    }
    input_dir = warehouse_with(
        snapshots=[snapshot(id, "product", html) for id, html in enumerate(cases)]
    ).input_dir
    actual = values(
        queries.extract_products(spark, input_dir), "snapshot_id", "title", "sku"
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_extracted_text_is_complete_and_excludes_scripts(spark, warehouse_with):
    cases = {
        '<form><div class="product-about">a</form> b</div>': "a\nb",
        "<script><!-- <script> </script> leak --></script>": "",
        "<svg><text><![CDATA[hello]]></text></svg>": "hello",
    }
    input_dir = warehouse_with(
        snapshots=[snapshot(id, "product", html) for id, html in enumerate(cases)]
    ).input_dir
    assert values(queries.page_text(spark, input_dir), "snapshot_id", "text") == list(
        enumerate(cases.values())
    )
    assert values(queries.extract_products(spark, input_dir), "description_text") == [
        None,
        None,
        "a b",
    ]


@pytest.mark.parametrize(
    "query, kind, build",
    [
        (
            queries.extract_specs,
            "product",
            lambda n: "<dl>" + "<dt>a" * n + "<dd>" + "<i>b" * n,
        ),
        (
            queries.extract_products,
            "product",
            lambda n: "<dl>" + "<dt>".join(map(str, range(n))) + "<dd>" + "<i>b" * n,
        ),
        (
            queries.star_alignment_audit,
            "reviews",
            lambda n: "<rz-comment-rating><i data-testid=stars-rating>" * n,
        ),
    ],
)
def test_element_selection_scales_linearly_on_nested_pages(
    spark, warehouse_with, query, kind, build
):
    def time_query(repeats):
        actual_df = query(
            spark,
            warehouse_with(snapshots=[snapshot(1, kind, build(repeats))]).input_dir,
        )
        start_time = perf_counter()
        assert len(actual_df.collect()) == 1
        return perf_counter() - start_time

    assert 16 * time_query(2_500) + 2 > time_query(40_000)


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *'[]{},:" 1\\',
                '"a"',
                '"]"',
                '"\\""',
                "[0]",
                '{"a":',
                '{"a":[],"a":{}}',
                "null",
            ]
        )
    )
)
def test_deep_decoder_matches_standard_decoder(fragments):
    text = "".join(fragments)
    try:
        expected = json.loads(text)
    except ValueError:
        with pytest.raises(ValueError):
            strict_json._decode_deep(text, json.JSONDecoder())
    else:
        assert strict_json._decode_deep(text, json.JSONDecoder()) == expected


def test_parse_error_is_isolated_to_the_affected_visit(warehouse_with, monkeypatch):
    def parse_or_raise(html):
        if "poison" in html:
            raise ValueError("cannot read this")
        return Outline(html)

    monkeypatch.setattr(pages, "Outline", parse_or_raise)
    warehouse = warehouse_with(
        products=[product(1), product(2)],
        snapshots=[
            *visit(10, 1, 1, "poison", review_html("lost")),
            *visit(
                20,
                2,
                1,
                "<svg><title/></svg>With icon",
                review_html("a"),
                review_html("b"),
            )
            * 2,
            snapshot(
                30,
                "category",
                f'<a href="{url(1)}"><a href="{url(1)}?x"><a href="{url(2)}">',
                product_url=None,
            ),
            snapshot(31, "category", "poison", product_url=None),
            snapshot(32, "category", "poison cf-ray", product_url=None),
            snapshot(33, "reviews", None, product_url=None),
            snapshot(34, "product", "<p>nothing", product_url=None),
        ],
    )
    error = "ValueError('cannot read this')"

    visits.ingest_snapshots(warehouse, warehouse.read(SNAPSHOTS))
    outcomes_df = outcomes.log_page_outcomes(warehouse)

    assert values(warehouse.read(PRODUCTS), "title", "sku") == [
        ("Item 1", "S1"),
        ("With icon", "S2"),
    ]
    assert values(warehouse.read(visits.VISIT_LOG), "status", "error") == [
        ("incomplete", error),
        ("ok", None),
    ]
    assert values(outcomes_df, "snapshot_id", "status", "found") == [
        *(
            (10, "failed", 0),
            (11, "ok", 1),
            (20, "ok", 1),
            (21, "ok", 2),
            (30, "ok", 2),
        ),
        *((31, "failed", 0), (32, "blocked", 0), (33, "no_html", 0), (34, "empty", 0)),
    ]
    quarantined_df = warehouse.read(outcomes.UNPARSED_PAGES)
    assert values(quarantined_df, "snapshot_id", "error") == [
        (10, error),
        (11, None),
        (31, error),
    ]


def test_ingests_products_only_from_fully_parsed_visits(warehouse_with, monkeypatch):
    def parse_or_raise(html):
        if "poison" in html:
            raise ValueError("cannot read this")
        return Outline(html)

    monkeypatch.setattr(pages, "Outline", parse_or_raise)
    warehouse = warehouse_with(
        products=[product(1)],
        snapshots=[
            *visit(10, 1, 1, "Earlier", review_html("a")) * 2,
            *visit(20, 1, 2, "Later", review_html("poison")),
            *visit(30, 2, 1, "poison", review_html("b")),
            *visit(40, 3, 1, "", review_html("c")),
            snapshot(50, "product", None),
            snapshot(51, "reviews", ""),
            snapshot(52, "product", "<h1>No address</h1>", product_url=None),
        ],
    )

    products_df = visits.ingest_products(warehouse)

    assert values(products_df, "url", "title") == [
        (url(1), "Earlier"),
        (url(3), "Unknown title"),
    ]
