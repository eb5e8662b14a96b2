"""A small shop dataset made up mostly of edge cases. All rows, including the malformed ones, are synthetic.

Values are sampled from short lists, so ties, duplicates and conflicts are common.
"""

import json
import random
from datetime import UTC, date, datetime
from itertools import count
from pathlib import Path

from tests.support import rows
from tests.support.datasets import Dataset
from tests.support.rows import SHOP, url

_CATEGORIES = {-3: "Kettles", 0: " Kettles\xa0", 2**40: 'Mice, "combo"', 7: None}
_PRODUCT_IDS = [-5, *range(1, 21), 2**53 + 1]

_VALUES = {
    "category_id": [*_CATEGORIES, *_CATEGORIES, 2**40 + 1, None],
    "category_url": ["c7", "c0", "new b", "new a", "", "about:unknown", None],
    "category_name": ["Renamed", "", None],
    "source_product_id": ["1", " 1", "2", "A", "", None, None, None],
    "title": [
        "Acme red mini kettle 2",
        "ACME kettle, mini (red)",
        "Unknown title",
        "?",
        None,
    ],
    "brand": ["Acme", "acme", " Acme ", "Ж", "￮", "😀", " ", None],
    "sku": ["A", " A\x1f", "a", "B", "B\nB", "C", "D", "E", "-", "\xa0", None],
    "specs_json": [
        '{"k": "v", "n": 1}',
        '{"k": "old", "k": "v", "": ""}',
        '{"k": "v", "k": null}',
        "[]",
        "{",
        None,
    ],
    "rating": [1, 1, 2, 2, 3, 4, 5, 0, 9, None],
    "review_date": [
        date(2019, 2, 28),
        date(2024, 12, 31),
        date(2025, 1, 1),
        rows.DAY,
        rows.DAY,
        rows.DAY,
        None,
    ],
    "date_text": [
        "7 квітня 2025",
        "7 квітня 2025",
        "1\xa0СІЧНЯ 2025 р.",
        "31 лютого 2025",
        "7 апреля 2025",
        None,
    ],
    "created_at": [
        datetime(*month, 1, tzinfo=UTC)
        for month in ((2024, 8), (2024, 9), (2025, 3), (2025, 5))
    ],
    "text": [
        "good",
        "Bad\t\tbad",
        "good bad",
        "ДОСТАВКА bad",
        "x " * 256 + "bad",
        "x " * 50 + "good",
        "7",
        " ",
        None,
    ],
    "pros": ["ціна, Ціна ,вага", ",", "", None, None],
    "cons": ["bad кур'єр", "вага", " ", None, None],
    "sentiment": ["neg", "neu", "pos", "POS"],
    "on_topic": [True, True, False, None],
    "fold": ["train", "train", "test", "spare"],
}

_PRODUCT_MARKUP = [
    "<h1>Acme &amp; Co<span>hit</span></h1>",
    "<H1> </H1>",
    "<div class='box product-about'><p>one<p>two</div>",
    "<section data-testid='product-description'></section>",
    "<table><tr><td>Бренд<td>Tabled<tr><th>alone<tr><td>Код<td>A<td>third<tr><td> <td>no key</table>",
    "<dl><dt>Марка<dt>SKU<dd>B<br>B<dt>no value</dl>",
    '<script type="application/ld+json">{"@graph": [3, [{"@type": ["Product"], "mpn": 7}], {}]}</script>',
    '<script type="application/ld+json">{"type": "Product", "brand": {"name": " Ж "}, "sku": "C"}</script>',
    '<script type="application/ld+json">{"@type": "Product", "sku": "cut off</script>',
    "<!-- <h1>hidden</h1> -->",
]
_LINKS = [
    "/ua/item/p1/",
    "/ua/item/p30/?a=1&amp;b",
    " /я/p31/#x",
    "/ua/item/p32",
    "/p33/comments/",
    "//cdn/p34/",
    "",
]


class _EdgeCaseBuilder(random.Random):
    def pick(self, *columns: str) -> dict:
        return {column: self.choice(_VALUES[column]) for column in columns}

    def address(self, product_id: int | None = None) -> str:
        product_id = product_id or self.choice([1, 1, 1, 2, 3, 4, 30, 31, 32])
        return url(product_id).rstrip("/") + self.choice(["/", "", "//", "/?a=/"])

    def redelivered(self, records: list[dict]) -> list[dict]:
        return self.sample(records, len(records)) + self.sample(
            records, len(records) // 5
        )

    def review(self) -> str:
        text, pros, date_text = (
            value or "" for value in self.pick("text", "pros", "date_text").values()
        )
        return rows.review_html(
            text + (pros and f"<p>Переваги: {pros}"), self.choice([1, 4.5]), date_text
        )

    def review_page(self, product_id: int) -> str:
        html = [self.review() for _ in range(self.randrange(4))]
        link = f'href="{url(product_id).removeprefix(SHOP)}{self.randrange(5)}"'
        control = self.choice(
            [
                f"<a rel=next {link}>›</a>",
                f"<a {link}><b>ДАЛІ</b></a>",
                "<button>Далі</button>",
                "",
            ]
        )
        return "".join(html) + control

    def snapshots(self) -> list[dict]:
        ids, pages = count(-3), []
        for time_offset in range(0, 400, 10):
            product_id = self.choice([1, 1, 2, 3, 30, 31])
            for kind in ["product"] * self.choice([0, 1, 1, 1, 2]) + [
                "reviews"
            ] * self.randrange(5):
                html = (
                    "".join(self.sample(_PRODUCT_MARKUP, 4))
                    if kind == "product"
                    else self.review_page(product_id)
                )
                html = self.choices(
                    [html, None, "", "<p>Just a MOMENT"], [30, 1, 1, 1]
                )[0]
                page_fields = {
                    "page_no": self.randrange(1, 4),
                    "page_url": f"{url(product_id)}{self.randrange(4)}",
                }
                product_fields = {
                    "product_url": (
                        self.address(product_id) if self.random() < 0.97 else None
                    )
                }
                page = rows.snapshot(
                    next(ids), kind, html, at=time_offset, **self.pick("category_url")
                )
                pages.append(page | page_fields | product_fields)
            listing = "".join(
                f'<a href="{link}">link</a>' for link in self.choices(_LINKS, k=3)
            )
            kind = self.choice(["category", "category", "Category"])
            pages.append(
                rows.snapshot(
                    next(ids),
                    kind,
                    listing,
                    at=time_offset,
                    page_url=self.choice(["c0", "c0/?я"]),
                )
            )
        return self.redelivered(pages)

    def feed(self, size: int, *columns: str) -> list[dict]:
        records = (
            rows.feed_product(id, 0, self.randrange(9), product_url=self.address())
            for id in range(size)
        )
        return self.redelivered([record | self.pick(*columns) for record in records])


def make_edge_case_shop(folder: Path, seed: int = 0) -> Dataset:
    builder = _EdgeCaseBuilder(seed)
    product_cols = ("title", "brand", "sku", "specs_json")
    review_cols = ("rating", "text", "pros", "cons")
    reviewed_product_ids = [*_PRODUCT_IDS[:-3], *[1] * 9, 2**53 + 1, 2**53 + 2]
    review_ids = [*range(-2, 250), 2**62]
    manifests = [
        json.dumps(
            [builder.choice([builder.address(), "", None, 5]) for _ in range(size)]
        )
        for size in (0, 3, 40)
    ]
    wide_classes = [
        ("Mixed", 0.5),
        ("LABEL_2", 0.0),
        ("Negative", 0.0),
        ("LABEL_0", 0.0),
    ]
    wide_weights = [
        ("good", 1, 0.5),
        ("bad", 1, 0.5),
        ("bad", 3, 0.75),
        ("вага", 2, 1.0),
        ("good", 9, 5.0),
    ]
    rows.write_tables(
        folder,
        categories=[
            {"id": id, "name": name, "url": f"c{id}"}
            for id, name in _CATEGORIES.items()
        ],
        products=[
            rows.product(
                id, **builder.pick("category_id", "source_product_id", *product_cols)
            )
            for id in _PRODUCT_IDS
        ],
        reviews=[
            rows.review(
                id,
                builder.choice(reviewed_product_ids),
                **builder.pick("review_date", "created_at", *review_cols),
            )
            for id in review_ids
        ],
        snapshots=builder.snapshots(),
        url_manifests=[
            {"manifest_id": id, "body": body}
            for id, body in enumerate([*manifests, "{}", '["cut', None])
        ],
        product_feed=builder.feed(20, "category_url", "category_name", *product_cols),
        review_feed=builder.feed(150, "date_text", *review_cols),
        legacy_reviews=[
            {"review_id": 1, "rating": rating, "category_id": category}
            | builder.pick("sku", "brand", "text")
            for rating in ("4.7", " 0", "5e0", "4,5", "NaN", None)
            for category in ("7.0", "7.5", "c7", None)
        ],
        sentiment_labels=[
            {"review_id": id} | builder.pick("sentiment", "on_topic", "fold")
            for id in builder.sample(review_ids, 120)
        ],
        model_classes=rows.WORD_MODEL["model_classes"]
        + [
            {"model": "Wide", "class_no": class_no, "label": label, "bias": bias}
            for class_no, (label, bias) in enumerate(wide_classes)
        ],
        model_weights=rows.WORD_MODEL["model_weights"]
        + [
            {"model": "Wide", "token": token, "class_no": class_no, "weight": weight}
            for token, class_no, weight in wide_weights
        ],
    )
    return Dataset(folder)
