from pyspark.sql import functions as F

from starsift.plans.extraction import queries
from tests.support import brute_force
from tests.support.brute_force import pages
from tests.support.compare import assert_same_rows, group_rows, collect_rows, values
from tests.support.rows import DAY, review_html, snapshot


def _expected_products(data):
    return [
        brute_force.product(page)
        for page in pages(data, "product")
        if page["product_url"] is not None
    ]


def _extract_per_page(data, kind, extract, position_col):
    return [
        {"snapshot_id": page["snapshot_id"], position_col: position} | row
        for page in pages(data, kind)
        for position, row in enumerate(extract(page["html"]))
    ]


def test_page_text(spark, data):
    parsed_pages = [
        (page, brute_force.nodes(brute_force.tree(page["html"])))
        for page in pages(data)
    ]
    expected = [
        {
            "snapshot_id": page["snapshot_id"],
            "kind": page["kind"],
            "text": "\n".join(text_nodes),
            "nodes": len(text_nodes),
        }
        for page, text_nodes in parsed_pages
    ]
    assert_same_rows(queries.page_text(spark, data.path), expected)


def test_specs(spark, data):
    expected = [
        {"snapshot_id": page["snapshot_id"], "spec_key": key, "spec_value": value}
        for page in pages(data, "product")
        for key, value in brute_force.specs(page["html"]).items()
    ]
    assert_same_rows(queries.extract_specs(spark, data.path), expected)


def test_jsonld_items(spark, data):
    expected = _extract_per_page(data, "product", brute_force.linked_items, "item_no")
    assert_same_rows(queries.jsonld_items(spark, data.path), expected)


def test_products(spark, data):
    actual_df = queries.extract_products(spark, data.path)
    actual_df = actual_df.withColumn(
        "has_description", F.isnotnull("description_html")
    ).drop("description_html")
    assert_same_rows(
        actual_df,
        [
            {column: row[column] for column in actual_df.columns}
            for row in _expected_products(data)
        ],
    )


def test_coverage(spark, data):
    group_cols = ["category_url", "brand_source", "sku_source"]
    expected = [
        dict(zip(group_cols, group_key))
        | {
            "pages": len(rows),
            "products": len({row["url"] for row in rows}),
            "no_description": sum(row["description_text"] is None for row in rows),
            "no_specs": sum(row["spec_count"] == 0 for row in rows),
        }
        for group_key, rows in group_rows(_expected_products(data), *group_cols).items()
    ]
    assert_same_rows(queries.extraction_coverage(spark, data.path), expected)


def test_stars(spark, data):
    expected = _extract_per_page(data, "reviews", brute_force.star_bars, "pos")
    assert_same_rows(queries.extract_stars(spark, data.path), expected)


def test_reviews(spark, data):
    expected = _extract_per_page(data, "reviews", brute_force.reviews, "pos")
    assert_same_rows(queries.extract_reviews(spark, data.path), expected)


def test_star_alignment(spark, data):
    expected = []
    for page in pages(data, "reviews"):
        reviews, star_bars = brute_force.reviews(page["html"]), brute_force.star_bars(
            page["html"]
        )
        if len(reviews) != len(star_bars):
            expected.append(
                {
                    "snapshot_id": page["snapshot_id"],
                    "page_url": page["page_url"],
                    "review_count": len(reviews),
                    "star_count": len(star_bars),
                    "unrated": sum(review["rating"] is None for review in reviews),
                    "problem": (
                        "extra_stars"
                        if len(star_bars) > len(reviews)
                        else "missing_stars"
                    ),
                }
            )
    assert_same_rows(queries.star_alignment_audit(spark, data.path), expected)


def test_product_fallbacks(spark, warehouse_with):
    def build_jsonld_script(body):
        return f'<script type="application/ld+json">{body}</script>'

    # The pages, including the malformed JSON-LD, are synthetic test data.
    html_pages = [
        "",
        "<h1> </h1><h1>Second heading</h1><div class='product-about-extra'>no</div>",
        "<h1>Acme  kettle</h1><p class='a product-about'>last</p><rz-product-description></rz-product-description>",
        "<dl><dt>Марка<dt>Код<dd>listed</dl><table><tr><td>Код<td>tabled<tr><td>Brand<td>Acme</table>",
        build_jsonld_script("{broken")
        + build_jsonld_script(
            '[{"@type": "", "type": ["Product"], "sku": true, "mpn": 12}, {"@type": "Product", "sku": "S"}]'
        ),
        build_jsonld_script(
            '{"@type": "Product", "sku": 1.5, "offers": {"sku": " o  1 "}, "brand": {"name": 7}}'
        ),
    ]
    warehouse = warehouse_with(
        snapshots=[snapshot(id, "product", page) for id, page in enumerate(html_pages)]
    )
    actual_df = queries.extract_products(spark, warehouse.input_dir)
    assert values(
        actual_df,
        "snapshot_id",
        "title",
        "brand",
        "sku",
        "description_text",
        "spec_count",
    ) == [
        (0, "Unknown title", None, None, None, 0),
        (1, "Unknown title", None, None, None, 0),
        (2, "Acme kettle", "Acme", None, None, 0),
        (3, "Unknown title", "Acme", "listed", None, 3),
        (4, "Unknown title", None, "12", None, 0),
        (5, "Unknown title", None, "o 1", None, 0),
    ]


def test_review_edge_cases(spark, warehouse_with):
    # The reviews are synthetic test data.
    html = (
        review_html("Продавець: Acme", stars=1, written="")
        + review_html("Переваги:<p>екран<p>Недоліки:", stars=2, written="")
        + "<p>Відгук від покупця.<p>Отзыв от покупателя.<p>7 квітня 2025<p>Ответить<p>Недоліки: not the buyer's"
        + "<p>Відгук від покупця.<p>no bar left"
    )
    warehouse = warehouse_with(
        snapshots=[snapshot(1, "reviews", html), snapshot(2, "reviews", "<p>none")]
    )
    actual = collect_rows(queries.extract_reviews(spark, warehouse.input_dir))
    assert values(actual, "pos", "text", "pros", "cons", "review_date", "rating") == [
        (0, "екран", "екран", "", None, 1),
        (1, "Отзыв от покупателя.", None, None, DAY, 2),
        (2, "no bar left", None, None, None, None),
    ]
