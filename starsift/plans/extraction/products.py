"""Extract product records from product pages."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.binding import bind
from starsift.functions.pages import (
    filter_by_attribute,
    get_outer_html,
    parse_page,
    filter_by_tag,
    get_element_text,
)
from starsift.functions.text import SPACE, empty_to_null, squash_to_null
from starsift.functions.urls import canonical_url, source_product_id
from starsift.plans.extraction.specs import (
    get_first_spec,
    extract_spec_elements,
    extract_spec_values,
)
from starsift.shop import DEFAULT_SHOP, UNKNOWN_CATEGORY_URL, UNKNOWN_TITLE, ShopConfig


def _first_non_null(values: Column) -> Column:
    return F.get(F.array_compact(values), 0)


def _extract_item_fields(item: Column) -> Column:
    is_product = F.array_contains(item["types"], "Product").eqNullSafe(True)
    return F.struct(
        is_product.alias("is_product"),
        F.when(is_product, squash_to_null(item["brand"])).alias("brand"),
        F.when(
            is_product, _first_non_null(F.transform(item["codes"], squash_to_null))
        ).alias("sku"),
    )


def _coalesce_with_source(name: str, **sources: Column) -> dict[str, Column]:
    """Return the first non-null value in `sources` as `name`, and the name of its source as `<name>_source`."""
    source_names = (
        F.when(value.isNotNull(), source) for source, value in sources.items()
    )
    return {
        name: F.coalesce(*sources.values()),
        f"{name}_source": F.coalesce(*source_names, F.lit("none")),
    }


def _extract_description(elements: Column, shop: ShopConfig) -> Column:
    def has_description_class(element: Column) -> Column:
        return F.array_contains(
            F.split(element["attributes"]["class"], SPACE), shop.description_class
        )

    selector_matches = (
        filter_by_attribute(elements, "data-testid", shop.description_test_id),
        filter_by_tag(elements, shop.description_tag),
        F.filter(elements, has_description_class),
    )
    return F.coalesce(*(F.get(candidates, 0) for candidates in selector_matches))


def with_product_fields(pages: DataFrame, shop: ShopConfig = DEFAULT_SHOP) -> DataFrame:
    """Add product fields from the `parse_page` output in the `page` column. Only product pages populate them.

    Brand and SKU come from JSON-LD, falling back to the specifications. If neither has a brand, the first word
    of the heading is used.
    """
    intermediate_cols, fields = _build_product_columns(shop)
    return (
        pages.withColumns(intermediate_cols)
        .withColumns(fields)
        .drop(*intermediate_cols)
    )


@cache
def _build_product_columns(
    shop: ShopConfig,
) -> tuple[dict[str, Column], dict[str, Column]]:
    """Build the intermediate columns and the fields derived from them. Cached so a stream builds them only once."""
    page = F.col("page")
    intermediate_cols = {
        "heading": empty_to_null(
            bind(
                F.get(filter_by_tag(page["elements"], "h1"), 0),
                lambda h1: get_element_text(page, h1),
            )
        ),
        "description": _extract_description(page["elements"], shop),
        "specs": extract_spec_elements(page),
        "items": F.transform(page["items"], _extract_item_fields),
    }
    heading, description, specs, items = map(F.col, intermediate_cols)
    fields = {
        "title": F.coalesce(heading, F.lit(UNKNOWN_TITLE)),
        **_coalesce_with_source(
            "brand",
            jsonld=_first_non_null(items["brand"]),
            specs=get_first_spec(page, specs, shop.brand_keys),
            title=F.substring_index(heading, " ", 1),
        ),
        **_coalesce_with_source(
            "sku",
            jsonld=_first_non_null(items["sku"]),
            specs=get_first_spec(page, specs, shop.sku_keys),
        ),
        "description_html": get_outer_html(F.col("html"), description),
        "description_text": empty_to_null(get_element_text(page, description)),
        "specs_json": F.when(
            F.size(specs) > 0, F.to_json(extract_spec_values(page, specs))
        ),
        "spec_count": F.size(specs),
    }
    return {
        name: F.when(F.col("kind") == "product", column)
        for name, column in intermediate_cols.items()
    }, fields


def _parse_product_pages(snapshots: DataFrame) -> DataFrame:
    return snapshots.filter("kind = 'product' AND html IS NOT NULL").withColumn(
        "page", parse_page("html")
    )


def extract_specifications(snapshots: DataFrame) -> DataFrame:
    """Return the last value for each product page and specification name. Definition lists override tables."""
    pairs = F.explode(
        extract_spec_values(F.col("page"), extract_spec_elements(F.col("page")))
    ).alias("spec_key", "spec_value")
    return _parse_product_pages(snapshots).select("snapshot_id", pairs).distinct()


def linked_data(snapshots: DataFrame) -> DataFrame:
    """Return one row per JSON-LD item on a product page, with the brand and SKU of `Product` items."""
    items = _parse_product_pages(snapshots).selectExpr(
        "snapshot_id", "posexplode(page.items) AS (item_no, item)"
    )
    extracted_items = items.withColumn("item", _extract_item_fields(F.col("item")))
    return extracted_items.select("snapshot_id", "item_no", "item.*").distinct()


def product_records(snapshots: DataFrame, shop: ShopConfig = DEFAULT_SHOP) -> DataFrame:
    """Return one row per product page that has a `product_url`, with the fields from `with_product_fields`."""
    pages = _parse_product_pages(
        snapshots.filter("product_url IS NOT NULL")
    ).withColumn("url", canonical_url("product_url"))
    parsed = with_product_fields(pages, shop)
    source_id = source_product_id("url").alias("source_product_id")
    fields = parsed.columns[len(pages.columns) :]
    return parsed.select(
        "snapshot_id", "url", source_id, "category_url", *fields
    ).dropDuplicates(["snapshot_id"])


def compute_source_coverage(records: DataFrame) -> DataFrame:
    """Count `product_records` rows by category, brand source and SKU source."""
    categorized = records.fillna({"category_url": UNKNOWN_CATEGORY_URL})
    return categorized.groupBy("category_url", "brand_source", "sku_source").agg(
        F.expr("count(*) AS pages"),
        F.expr("count(DISTINCT url) AS products"),
        F.expr("count_if(description_text IS NULL) AS no_description"),
        F.expr("count_if(spec_count = 0) AS no_specs"),
    )
