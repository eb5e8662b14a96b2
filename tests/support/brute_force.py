"""Sequential Python reference implementations of logic that SQL cannot express, independent of the library.

Pages are parsed with the standard library's HTML parser, handling only the malformed markup that the test data needs.
"""

import json
import re
from datetime import date
from functools import cache
from html.parser import HTMLParser
from itertools import zip_longest
from xml.etree.ElementTree import Element, SubElement

import numpy as np

from starsift.functions.dates import MONTHS
from starsift.shop import DEFAULT_SHOP as SHOP
from tests.support.compare import group_rows
from tests.support.datasets import Dataset


class _TreeBuilder(HTMLParser):
    CLOSES = {
        "p": "p",
        "dt": "dt dd",
        "dd": "dt dd",
        "td": "td th",
        "th": "td th",
        "tr": "td th tr",
    }

    def __init__(self):
        super().__init__()
        self.open = [Element("root")]

    def handle_starttag(self, tag, attrs):
        while self.open[-1].tag in self.CLOSES.get(tag, "").split():
            self.open.pop()
        element = SubElement(self.open[-1], tag, dict(attrs))
        if tag not in ("br", "meta"):
            self.open.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.open) if element.tag == tag
        ]
        if depths:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        if self.open[-1].tag in ("script", "style"):
            self.open[-1].text = data
        elif data.strip():
            SubElement(self.open[-1], "node").text = data.strip()


@cache
def tree(html: str) -> Element:
    parser = _TreeBuilder()
    parser.feed(html)
    parser.close()
    return parser.open[0]


def nodes(element: Element) -> list[str]:
    return [node.text for node in element.iter("node")]


def _normalize_whitespace(value) -> str | None:
    return (
        re.sub(r"\s+", " ", value).strip() or None if isinstance(value, str) else None
    )


def _extract_text(element: Element | None) -> str | None:
    return None if element is None else _normalize_whitespace(" ".join(nodes(element)))


def _first_non_null(candidates):
    return next((candidate for candidate in candidates if candidate is not None), None)


def _regex_extract(pattern: str, text: str) -> str | None:
    return _first_non_null(match[1] for match in re.finditer(pattern, text, re.DOTALL))


def canonicalize_url(url: str) -> str:
    return re.sub(r"/*(\?.*)?$", "/", url, count=1)


def to_absolute_url(href: str) -> str:
    return re.sub("^(?=/)", SHOP.origin, href)


def pages(data: Dataset, kind: str | None = None) -> list[dict]:
    """Return deduplicated snapshots with non-null HTML, optionally filtered by kind."""
    distinct = {row["snapshot_id"]: row for row in data["snapshots"]}.values()
    return [
        row
        for row in distinct
        if row["html"] is not None and kind in (None, row["kind"])
    ]


def extract_product_links(html: str) -> set[str]:
    paths = (
        re.sub(r"\?.*", "", to_absolute_url(link.get("href") or "")).strip()
        for link in tree(html).iter("a")
    )
    product_pattern = re.compile(rf"(?!.*({'|'.join(SHOP.side_pages)})).*/p[0-9]+/")
    return {
        path.removesuffix("/") + "/" for path in paths if product_pattern.match(path)
    }


def find_next_link(html: str) -> tuple[str, str | None]:
    caption_pattern = re.compile("|".join(SHOP.next_captions), re.IGNORECASE)
    clickable = [
        element for element in tree(html).iter() if element.tag in ("a", "button")
    ]
    controls = [("rel", link) for link in tree(html).iterfind(".//a[@rel='next']")]
    controls += [
        ("caption", element)
        for element in clickable
        if caption_pattern.search(_extract_text(element) or "")
    ]
    rule, control = controls[0] if controls else ("none", {})
    return rule, to_absolute_url(control.get("href") or "") or None


def follow_links(links: dict, start, limit: int) -> tuple[list, str]:
    """Follow links from `start` and return the visited nodes and the stop reason."""
    path = [start]
    while True:
        target = links[path[-1]]
        stop_conditions = {
            "end": target is None,
            "loop": target in path,
            "missing": target not in links,
        }
        for reason, should_stop in (
            stop_conditions | {"limit": len(path) == limit}
        ).items():
            if should_stop:
                return path, reason
        path.append(target)


def smallest_connected(edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def fit_ridge_effects(cells: list[tuple], penalty: float) -> dict[tuple, float]:
    """Solve the full normal equations for cells of (wide level, narrow level, count, total)."""
    levels = list(
        {(cell[0], None) for cell in cells} | {(None, cell[1]) for cell in cells}
    )
    design = np.array(
        [
            [level in ((cell[0], None), (None, cell[1])) for level in levels]
            for cell in cells
        ],
        float,
    )
    counts, totals = np.array([cell[2:] for cell in cells], float).T
    matrix = design.T * counts @ design + penalty * np.eye(len(levels))
    return dict(zip(levels, np.linalg.solve(matrix, design.T @ totals)))


def specs(html: str) -> dict[str, str]:
    pairs = [
        [cell for cell in row if cell.tag != "node"][:2]
        for row in tree(html).iter("tr")
    ]
    for siblings in (
        list(parent) for dl in tree(html).iter("dl") for parent in dl.iter()
    ):
        for i, term in enumerate(siblings):
            if term.tag == "dt":
                pairs.append(
                    [
                        term,
                        _first_non_null(
                            sibling for sibling in siblings[i:] if sibling.tag == "dd"
                        ),
                    ]
                )
    texts = [tuple(map(_extract_text, pair)) for pair in pairs]
    return dict(pair for pair in texts if len(pair) == 2 and all(pair))


def _flatten(value) -> list[dict]:
    match value:
        case list(members) | {"@graph": list(members)}:
            return sum(map(_flatten, members), [])
        case dict():
            return [value]
    return []


def _get_nested(item: dict, path: str):
    for key in path.split("."):
        item = item.get(key) if isinstance(item, dict) else None
    return item


def linked_items(html: str) -> list[dict]:
    items = []
    for script in tree(html).iterfind(".//script[@type='application/ld+json']"):
        try:
            items += _flatten(json.loads(script.text or ""))
        except json.JSONDecodeError:
            continue
    records = []
    for item in items:
        item_type = item.get("@type") or item.get("type")
        fields = (
            item
            if "Product" in (item_type if isinstance(item_type, list) else [item_type])
            else {}
        )
        skus = [_get_nested(fields, path) for path in ("sku", "mpn", "offers.sku")]
        records.append(
            {
                "is_product": bool(fields),
                "brand": _first_non_null(
                    _normalize_whitespace(_get_nested(fields, path))
                    for path in ("brand", "brand.name")
                ),
                "sku": _first_non_null(
                    _normalize_whitespace(str(sku) if type(sku) is int else sku)
                    for sku in skus
                ),
            }
        )
    return records


def product(page: dict) -> dict:
    root = tree(page["html"])
    spec_map = specs(page["html"])
    items = linked_items(page["html"])
    heading = _extract_text(root.find(".//h1"))
    description = _first_non_null(
        [
            root.find(f".//*[@data-testid='{SHOP.description_test_id}']"),
            root.find(f".//{SHOP.description_tag}"),
            *(
                element
                for element in root.iter()
                if SHOP.description_class in element.get("class", "").split()
            ),
        ]
    )
    record = {
        "snapshot_id": page["snapshot_id"],
        "url": canonicalize_url(page["product_url"]),
        "source_product_id": _regex_extract(
            "/p([0-9]+)/", canonicalize_url(page["product_url"])
        ),
        "category_url": _first_non_null([page["category_url"], "about:unknown"]),
        "title": heading or "Unknown title",
        "has_description": description is not None,
        "description_text": _extract_text(description),
        "spec_count": len(spec_map),
    }
    for field, keys in (("brand", SHOP.brand_keys), ("sku", SHOP.sku_keys)):
        candidates = [("jsonld", item[field]) for item in items] + [
            ("specs", spec_map.get(key)) for key in keys
        ]
        candidates += (
            [("title", heading.split()[0])] if heading and field == "brand" else []
        )
        record[f"{field}_source"], record[field] = next(
            (pair for pair in candidates if pair[1]), ("none", None)
        )
    return record


def star_bars(html: str) -> list[dict]:
    bars = []
    for bar in tree(html).iterfind(
        f".//{SHOP.star_container_tag}//*[@data-testid='{SHOP.star_test_id}']"
    ):
        style = bar.get("style") or ""
        width_text = _regex_extract(
            r"(?i)width:(?:calc\()?([0-9]+(\.[0-9]+)?)", "".join(style.split(" "))
        )
        width = width_text and float(width_text)
        rating = width_text and sorted([1, round(width / 20), 5])[1]
        bars.append({"style": style, "width": width, "rating": rating})
    return bars


def _parse_date(date_text: str | None) -> date | None:
    try:
        day, month, year = date_text.lower().split()
        return date(int(year), MONTHS.index(month) + 1, int(day))
    except (AttributeError, ValueError):
        return None


def reviews(html: str) -> list[dict]:
    page_text = "\n".join(nodes(tree(html)))
    opener = re.escape(
        _first_non_null(marker for marker in SHOP.review_openers if marker in page_text)
        or "\0"
    )
    pros, cons = SHOP.pros_label, SHOP.cons_label
    patterns = {
        "text": rf"(?m)^(?![^\n]*(?:{'|'.join(SHOP.purchase_labels)}))(?!(?:{pros}|{cons})$)[^\S\n]*(\S[^\n]*)",
        "pros": rf"{pros}(.*?)(?:{cons}|\Z)",
        "cons": rf"{cons}(.*)",
        "date_text": r"\b([0-9][0-9]?\s[^0-9]+\s[0-9]{4})\b",
    }
    parsed = []
    for block in re.findall(
        rf"(?s){opener}(.*?)(?={opener}|{'|'.join(SHOP.reply_captions)}|\Z)", page_text
    ):
        fields = {
            name: _regex_extract(pattern, block) for name, pattern in patterns.items()
        }
        parsed.append({name: value and value.strip() for name, value in fields.items()})
    non_empty = [
        review
        for review in parsed
        if review["text"] or review["pros"] or review["cons"]
    ]
    rated = zip_longest(non_empty, star_bars(html)[: len(non_empty)], fillvalue={})
    return [
        {
            "pos": pos,
            **review,
            "review_date": _parse_date(review["date_text"]),
            "rating": bar.get("rating"),
        }
        for pos, (review, bar) in enumerate(rated)
    ]


class ReferenceIngest:
    """Expected visit reports, products and reviews from ingesting a dataset's visits sequentially, oldest first."""

    def __init__(self, data: Dataset):
        self.visits = []
        self.products = {}
        self.reviews = []
        stored_urls = {row["id"]: row["url"] for row in data["products"]}
        self._seen = {
            self._key(stored_urls.get(row["product_id"]), row)
            for row in data["reviews"]
        }

        html_by_id = {page["snapshot_id"]: page["html"] for page in pages(data)}
        review_pages = group_rows(
            data.expected("visit_review_pages"), "product_url", "fetched_at"
        )
        all_pages = group_rows(
            data.expected("marked_pages"), "url", "fetched_at", "kind"
        )
        for visit in sorted(
            data.expected("visit_statuses"), key=lambda row: row["fetched_at"]
        ):
            url, fetched_at = visit["product_url"], visit["fetched_at"]
            snapshot_ids, parsed = [], []
            if visit["status"] == "ok":
                page = max(
                    all_pages[url, fetched_at, "product"],
                    key=lambda row: row["snapshot_id"],
                )
                self.products[url] = product(page) | {"updated_at": fetched_at}
                snapshot_ids = [
                    row["snapshot_id"]
                    for row in sorted(
                        review_pages[url, fetched_at], key=lambda row: row["seq"]
                    )
                ]
                parsed = [
                    {"snapshot_id": id} | review
                    for id in snapshot_ids
                    for review in reviews(html_by_id[id])
                ]
            for review in parsed:
                self._append(url, review)
            self.visits.append(
                visit
                | {
                    "pages": len(snapshot_ids),
                    "review_count": len(parsed),
                    "attempted_insert": len(parsed),
                }
            )

    @staticmethod
    def _key(url: str | None, review: dict) -> tuple:
        return url, review["review_date"], review["rating"], (review["text"] or "")[:80]

    def _append(self, url: str, review: dict) -> None:
        key = self._key(url, review)
        if None in key or key not in self._seen:
            self._seen.add(key)
            del review["date_text"]
            self.reviews.append(
                review | {"product_url": url, "source_url": url + "comments/"}
            )
