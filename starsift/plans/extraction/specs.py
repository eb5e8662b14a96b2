"""Extract name-value pairs from a page's tables and definition lists."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.binding import bind
from starsift.functions.pages import (
    sort_by_parent,
    find_descendants,
    filter_by_tag,
    get_element_text,
    prefix_counts,
)


def extract_spec_elements(page: Column) -> Column:
    """Map each specification name to its last value element. Definition lists override tables.

    Many names can share one long value, so callers extract the value text only when they need it.
    """
    cells = sort_by_parent(filter_by_tag(page["elements"], "td", "th"))
    definitions = sort_by_parent(
        filter_by_tag(find_descendants(page, "dl"), "dt", "dd")
    )
    pairs = F.concat(
        bind(cells, _pair_table_cells), bind(definitions, _pair_terms_with_definitions)
    )
    non_empty_pairs = F.filter(
        pairs, lambda pair: _has_text(pair["name"]) & _has_text(pair["value"])
    )
    sorted_pairs = F.sort_array(
        F.transform(
            non_empty_pairs,
            lambda pair: pair.withField("name", get_element_text(page, pair["name"])),
        )
    )
    return F.map_from_entries(
        F.transform(
            bind(sorted_pairs, _deduplicate_by_name),
            lambda pair: pair.dropFields("rank"),
        )
    )


def get_first_spec(page: Column, specs: Column, names: Sequence[str]) -> Column:
    """Return the value text for the first of `names` present in the `extract_spec_elements` map."""
    return bind(
        F.coalesce(*(specs[name] for name in names)),
        lambda value: get_element_text(page, value),
    )


def extract_spec_values(page: Column, specs: Column) -> Column:
    """Convert the output of `extract_spec_elements` to a map from name to value text."""
    return F.transform_values(specs, lambda _, value: get_element_text(page, value))


def _has_text(element: Column) -> Column:
    return element["first_node"] < element["end_node"]


def _pair_siblings(name: Column, value: Column, source: int) -> Column:
    rank = F.struct(F.lit(source).alias("source"), name["no"].alias("no"))
    pair = F.struct(name.alias("name"), rank.alias("rank"), value.alias("value"))
    return F.when(name["parent"] == value["parent"], pair)


def _pair_table_cells(cells: Column) -> Column:
    def build_pair(cell: Column, index: Column) -> Column:
        is_first_in_row = ~F.get(cells, index - 1)["parent"].eqNullSafe(cell["parent"])
        return F.when(
            is_first_in_row, _pair_siblings(cell, F.get(cells, index + 1), source=0)
        )

    return F.transform(cells, build_pair)


def _pair_terms_with_definitions(items: Column) -> Column:
    """Pair each `dt` with the next `dd`, whose index among the definitions is the count of preceding `dd` elements."""

    def build_pairs(definitions: Column) -> Column:
        def build_pair(item: Column, definition_index: Column) -> Column:
            return F.when(
                item["tag"] == "dt",
                _pair_siblings(item, F.get(definitions, definition_index), source=1),
            )

        return F.zip_with(
            items,
            prefix_counts(F.transform(items, lambda item: item["tag"] == "dd")),
            build_pair,
        )

    return bind(filter_by_tag(items, "dd"), build_pairs)


def _deduplicate_by_name(pairs: Column) -> Column:
    return F.filter(
        pairs,
        lambda pair, index: ~F.get(pairs, index + 1)["name"].eqNullSafe(pair["name"]),
    )
