"""Parse HTML pages into flat arrays of text nodes and elements, and query them in Spark SQL.

Each element stores the index ranges of the nodes and elements it contains, so its text is an array slice and
containment is a range check. Every selector runs in time linear in the page size, regardless of nesting depth.
"""

from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.arrow import map_values
from starsift.functions.binding import bind
from starsift.functions.markup import VOID_TAGS, Outline
from starsift.functions.strict_json import LINKED_DATA_ITEM, flatten_json_ld
from starsift.functions.text import SPACE

_POSITION_FIELDS = dict.fromkeys(
    ("parent", "no", "end_no", "first_node", "end_node", "start", "end"), pa.int32()
)
_ELEMENT = pa.struct(
    {
        **_POSITION_FIELDS,
        "tag": pa.string(),
        "attributes": pa.map_(pa.string(), pa.string()),
    }
)
_LIST_FIELDS = {
    "nodes": pa.list_(pa.string()),
    "elements": pa.list_(_ELEMENT),
    "items": pa.list_(LINKED_DATA_ITEM),
}


def parse_page(html: Column | str, wanted: Column | None = None) -> Column:
    """Parse HTML into a struct of `nodes`, `elements` and JSON-LD `items`. If parsing raises, only `error` is set.

    The parsed outline is larger than the HTML and expensive to transfer to Spark. If `wanted` is given, the outline
    is returned only for rows where it is true. Other rows are still parsed to populate `error`.
    """

    def read_page(source: str, include_outline: bool = True) -> dict[str, Any]:
        try:
            page = Outline(source)
            items = [
                item for block in page.linked_data for item in flatten_json_ld(block)
            ]
            return (
                {"nodes": page.nodes, "elements": page.elements, "items": items}
                if include_outline
                else {}
            )
        except Exception as error:
            return {"error": ascii(error)}

    return map_values(
        html, read_page, pa.struct({**_LIST_FIELDS, "error": pa.string()}), flag=wanted
    )


def filter_by_tag(elements: Column, *tags: str) -> Column:
    """Return the elements whose tag is in `tags`."""
    return F.filter(elements, lambda element: element["tag"].isin(*tags))


def filter_by_attribute(elements: Column, attribute: str, value: str) -> Column:
    """Return the elements whose `attribute` equals `value`."""
    return F.filter(elements, lambda element: element["attributes"][attribute] == value)


def find_descendants(page: Column, tag: str) -> Column:
    """Return the descendants of all `tag` elements in document order, without duplicates."""

    def filter_outermost(ancestors: Column) -> Column:
        def drop_nested(sorted_ends: Column) -> Column:
            return F.filter(
                ancestors,
                lambda elem, i: F.nvl(F.get(sorted_ends, i - 1), F.lit(0))
                <= elem["no"],
            )

        return bind(F.sort_array(ancestors["end_no"]), drop_nested)

    ancestors = bind(filter_by_tag(page["elements"], tag), filter_outermost)
    return F.flatten(
        F.transform(
            ancestors,
            lambda elem: _slice_range(page["elements"], elem["no"] + 1, elem["end_no"]),
        )
    )


def sort_by_parent(elements: Column) -> Column:
    """Drop the elements' attributes and sort by parent so that siblings are adjacent."""
    return F.sort_array(
        F.transform(elements, lambda element: element.dropFields("attributes"))
    )


def get_element_text(page: Column, element: Column) -> Column:
    """Return an element's text on one line, with single spaces between nodes and words."""
    return spaced(
        _slice_range(page["nodes"], element["first_node"], element["end_node"])
    )


def spaced(nodes: Column) -> Column:
    """Join text nodes into one line, collapsing whitespace to single spaces."""
    return F.regexp_replace(F.array_join(nodes, " "), f"{SPACE}+", " ")


def get_outer_html(html: Column, element: Column) -> Column:
    """Return an element's source HTML, appending an end tag unless it is a void element."""
    end_tag = F.when(element["tag"].isin(*VOID_TAGS), "").otherwise(
        F.format_string("</%s>", element["tag"])
    )
    return F.concat(
        F.substr(html, element["start"] + 1, element["end"] - element["start"]), end_tag
    )


def prefix_counts(flags: Column) -> Column:
    """Return the exclusive prefix sums of a boolean array, followed by the total number of true values."""

    def expand_runs(indices: Column) -> Column:
        return F.transform(
            indices,
            lambda i, n: F.array_repeat(n, i - F.nvl(F.get(indices, n - 1), F.lit(-1))),
        )

    indices = F.transform(F.array_append(flags, True), lambda flag, i: F.when(flag, i))
    return F.flatten(bind(F.array_compact(indices), expand_runs))


def _slice_range(values: Column, start: Column, end: Column) -> Column:
    return F.slice(values, start + 1, end - start)
