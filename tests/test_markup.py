"""Tests for the HTML outline parser. The malformed markup used here is synthetic."""

from html.parser import HTMLParser
from time import process_time
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starsift.functions import markup
from starsift.functions.markup import Outline
from starsift.functions.pages import (
    find_descendants,
    get_outer_html,
    parse_page,
    filter_by_tag,
    get_element_text,
)


def texts(html, tag):
    page = Outline(html)
    return [
        " ".join(page.nodes[elem["first_node"] : elem["end_node"]])
        for elem in page.elements
        if elem["tag"] == tag
    ]


@pytest.mark.parametrize(
    "html, nodes",
    [
        ("<!DOCTYPE html><title>a <b> c</title><p>d", ["a <b> c", "d"]),
        (
            "a &amp; b&nbsp;c&nbsp;<b>d</b>e<!-- <p>f</p> -->g",
            ["a & b\xa0c", "d", "e", "g"],
        ),
        ("<script>x = '<p>a</p>'</script><STYLE>p {}</STYLE>b", ["b"]),
        ("<template><p>a<template>b</template>c</template>d", ["d"]),
        ("1 < 2 and 3 > 2 <", ["1 < 2 and 3 > 2 <"]),
        ('<a title="x > y">a</a>', ["a"]),
        ("a\r\nb", ["a\nb"]),
        ("a<!-->b<?php c ?>d</>e", ["a", "b", "d", "e"]),
        ('a<p class="cut > off', ["a"]),
        ("a<!-- cut off <p>b", ["a"]),
        ("a<script>cut off <p>b", ["a"]),
        ("<script><!-- <script> </script> leak --></script>a", ["a"]),
        (
            "<script><!-- <script> --></script>a<script><!--><script></script>b<script><!--</script>c",
            ["a", "b", "c"],
        ),
        (
            "<svg><text>a<![CDATA[<b>&lt;]]></text></svg><![CDATA[comment]]><svg><![CDATA[cut",
            ["a<b>&lt;", "cut"],
        ),
        ("<xmp>&lt;</xmp><textarea>&lt;</textarea>", ["&lt;", "<"]),
        ("a\0b<p>\0", ["ab"]),
        ("", []),
        pytest.param(f"a&#{'9' * 5000};&lt;", ["a�<"], id="endless entity"),
    ],
)
def test_text_nodes(html, nodes):
    assert Outline(html).nodes == nodes


@pytest.mark.parametrize(
    "html, tag, expected",
    [
        ("<p>a<p>b<div>c</div>", "p", ["a", "b"]),
        ("<dl><dt>a<dd>b<p>c<dt>d</dl>e", "dd", ["b c"]),
        ("<dl><dd>a<dl><dd>b</dl>c</dl>", "dd", ["a b c", "b"]),
        ("<ul><li>a<ul><li>b</ul><li>c</ul>", "li", ["a b", "b", "c"]),
        ("<table><tr><td>a<td><b>b<tr><td>c</table>d", "tr", ["a b", "c"]),
        ("<table><td>a<td>b</table>", "tr", ["a b"]),
        (
            "<table><tr><td>a<table><tr><td>b</table>c<td>d</table>",
            "td",
            ["a b c", "b", "d"],
        ),
        ("<tr><td>outside any table", "td", []),
        ("<div><table><tr><td>a</div>b</table>c</div>d", "div", ["a b c"]),
        ("<H1>a<br>b</h2>c", "h1", ["a b"]),
        ("<a>a<a>b</a>c", "a", ["a", "b"]),
        ("<div/>a</div>b", "div", ["a"]),
        ("<template><h1>a</h1></template><h1>b", "h1", ["b"]),
        ("<svg><title>cut</svg><h1>a", "h1", ["a"]),
        ("<svg><style>.x {}</style><path/><h1>a<title><b></title>", "h1", ["a <b>"]),
        ("<script>a</script x><![if b]><h1>c", "h1", ["c"]),
        ("<a><div>a</a>b</div>c", "a", ["a"]),
        ("<form><div>a</form>b</div>c", "form", ["a b"]),
        ("<form><p>a</form>b", "p", ["a"]),
        ("<form><p>a<form>b", "p", ["a b"]),
        ("<body><span>a</body></html>b", "span", ["a b"]),
        ("<h1>a<h2>b</h2>c", "h1", ["a"]),
    ],
)
def test_omitted_and_unmatched_end_tags(html, tag, expected):
    assert texts(html, tag) == expected


def test_attributes():
    (link,) = Outline(
        """<a HREF='?a=1&amp;b=2&copy=3&region' rel=next hidden rel="other" x = "&#49;">"""
    ).elements
    actual = [
        link["attributes"].get(name) for name in ("href", "rel", "hidden", "x", "next")
    ]
    assert actual == ["?a=1&b=2&copy=3&region", "next", "", "1", None]


def evaluate_selection(spark, html, elements, extract):
    page_df = spark.createDataFrame([(html,)], "html STRING").withColumn(
        "page", parse_page("html")
    )
    return page_df.select(F.transform(elements, extract)).first()[0]


def test_outer_html(spark):
    html = "😀&amp;\r\n<main><div class=x><p>a</div><p>b&lt;<br a&b></main>"
    elements = filter_by_tag(F.col("page.elements"), "div", "p", "br")
    assert evaluate_selection(
        spark, html, elements, lambda elem: get_outer_html(F.col("html"), elem)
    ) == [
        "<div class=x><p>a</div>",
        "<p>a</p>",
        "<p>b&lt;<br a&b></p>",
        "<br a&b>",
    ]


def test_descendants_of_nested_containers_are_selected_once(spark):
    html = "<i>no</i><q><i>a \n b</i><q><q></q><i>c</i></q><i>d<b>e</b></i></q><i>no</i><q></q><q><i>f"
    elements = filter_by_tag(find_descendants(F.col("page"), "q"), "i")
    assert evaluate_selection(
        spark, html, elements, lambda elem: get_element_text(F.col("page"), elem)
    ) == ["a b", "c", "d e", "f"]


def test_parse_condition_applies_per_row_even_for_duplicate_pages(spark):
    cases = [
        ("<p>a", True),
        ("<p>a", False),
        (None, True),
        ("<p>b", None),
        ("", True),
        (None, False),
        ("<p>c", True),
    ]
    pages_df = spark.createDataFrame(cases * 2, "html STRING, wanted BOOLEAN").coalesce(
        1
    )

    def collect_nodes(condition):
        return [
            nodes
            for (nodes,) in pages_df.select(
                parse_page("html", condition)["nodes"]
            ).collect()
        ]

    assert (
        collect_nodes(F.col("wanted")) == [["a"], None, None, None, [], None, ["c"]] * 2
    )
    assert collect_nodes(F.lit(True)) == collect_nodes(None)
    assert collect_nodes(F.lit(False)) == [None] * 14


def test_deep_nesting_does_not_hit_recursion_limit():
    assert texts("<h1>" + "<span>" * 20_000 + "deep", "h1") == ["deep"]


@pytest.mark.parametrize(
    "opening, stray",
    [("<span>", "</b>"), ("<span>", "<hr>"), ("<a ", "<!--"), ("<svg>", "</p>")],
)
def test_parse_time_is_linear_on_adversarial_input(opening, stray):
    def measure_parse_seconds(repeats):
        start_time = process_time()
        Outline(opening * repeats + stray * repeats)
        return process_time() - start_time

    assert measure_parse_seconds(16_000) < 32 * measure_parse_seconds(2_000) + 0.1


_PIECES = """< > </ = " ' <!-- --> <p> </p> <table> </table> <tr> <td> <dl> <dd> <template> </template> <script>
    <form> </form> <li> <h1> <svg> <![CDATA[ ]]> </a>"""


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*_PIECES.split(), "</script>", "<a ", "&amp", "&#0;", " ", "слово"]
        )
    )
)
def test_arbitrary_input_produces_trimmed_nodes(fragments):
    page = Outline(html := "".join(fragments))
    assert all(node and node == node.strip() and node.encode() for node in page.nodes)
    for index, element in enumerate(page.elements):
        assert (
            element["parent"]
            < element["no"]
            == index
            < element["end_no"]
            <= len(page.elements)
        )
        assert element["first_node"] <= element["end_node"] <= len(page.nodes)
        assert html[element["start"]] == "<" and element["start"] <= element[
            "end"
        ] <= len(html)
        assert all(
            f"{name}={value}".encode() for name, value in element["attributes"].items()
        )


def test_start_tag_cache_is_shared_across_pages_and_bounded(monkeypatch):
    monkeypatch.setattr(markup, "_known_tags", {}, raising=False)
    Outline('<div class="card"><b>one</b></div>')

    with patch.object(
        HTMLParser, "parse_starttag", side_effect=AssertionError("parsed again")
    ):
        page = Outline('<b>two</b><div class="card">three</div>')

    assert [(elem["tag"], elem["attributes"]) for elem in page.elements] == [
        ("b", {}),
        ("div", {"class": "card"}),
    ]
    Outline(
        "".join(f'<br id="{index}">' for index in range(2 * markup.MAX_CACHED_TAGS))
    )
    assert len(markup._known_tags) <= markup.MAX_CACHED_TAGS


def test_unclosed_quote_does_not_affect_later_pages():
    Outline('<a title= "x>one')
    (link,) = Outline('<a title= "x>y">two').elements
    assert link["attributes"] == {"title": "x>y"}


def test_cached_tags_use_fast_path():
    html = "<ul>" + '<li class="card"><b>one</b> two<br></li>' * 100 + "</ul>"
    Outline(html)

    with (
        patch.object(
            Outline, "parse_starttag", autospec=True, side_effect=Outline.parse_starttag
        ) as start_tag_spy,
        patch.object(
            Outline, "parse_endtag", autospec=True, side_effect=Outline.parse_endtag
        ) as end_tag_spy,
    ):
        page = Outline(html)

    assert (page.nodes, len(page.elements)) == (["one", "two"] * 100, 301)
    assert start_tag_spy.call_count + end_tag_spy.call_count <= 4


class ReferenceParser(Outline):
    """Outline parser with the cached-tag fast path disabled, so `html.parser` handles every tag."""

    def _read_familiar(self, offset):
        return offset


_TAGS = (
    "a b br dd div dl form h1 li p path script svg table td template title tr".split()
)
_SHAPES = [
    "<{0}>",
    "</{0}>",
    "<{0}></{0}>",
    "<{0} id=1> a&lt;\r\n</{0}>",
    "<{0}/>b</{0}>",
    "<{0}>c\0</{0}>",
]
_ODD_PIECES = [
    *_PIECES.split(),
    "</>",
    "<a ",
    "<a\0",
    "</P>",
    '<a title="x>y">',
    "&amp",
    "\0",
    "\r",
    " ",
    "слово",
]
_SHAPED_TAGS = st.builds(str.format, st.sampled_from(_SHAPES), st.sampled_from(_TAGS))


@settings(database=None, deadline=None, max_examples=1_000)
@given(st.lists(_SHAPED_TAGS | st.sampled_from(_ODD_PIECES)))
def test_fast_path_matches_reference_parser(fragments):
    expected = ReferenceParser("".join(fragments))
    page = Outline("".join(fragments))
    assert (page.nodes, page.elements) == (expected.nodes, expected.elements)
