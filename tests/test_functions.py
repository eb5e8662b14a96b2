"""Edge-case tests for column functions. All inputs are synthetic."""

from datetime import UTC, date, datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starsift.functions import dates, numbers, strict_json, text, urls
from starsift.functions.arrow import map_values
from starsift.functions.dirichlet import rating_quantiles
from starsift.shop import DEFAULT_SHOP
from tests.support.rows import SHOP


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, inputs, data_type="STRING"):
        input_df = spark.createDataFrame(
            [(value,) for value in inputs], f"value {data_type}"
        )
        return (
            input_df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()
        )

    return evaluate


@pytest.fixture
def check(apply):
    def assert_cases(column_fn, cases, data_type="STRING"):
        assert dict(zip(cases, apply(column_fn, cases, data_type))) == cases

    return assert_cases


def test_all_unicode_whitespace_is_normalized_and_stripped(check):
    spaces = [
        chr(code_point) for code_point in range(0x110000) if chr(code_point).isspace()
    ]
    whitespace_cases = {
        f"{space}a{space * repeats}b{space}": "a b"
        for space in spaces
        for repeats in (1, 2)
    }
    check(lambda _: text.normalize_whitespace("value"), whitespace_cases | {None: ""})
    check(
        text.strip,
        {f"{space}a{space}b{space}": f"a{space}b" for space in spaces} | {None: None},
    )
    check(
        text.has_content,
        dict.fromkeys(spaces, False) | {"​": True, "": False, None: None},
    )
    check(text.squash_to_null, whitespace_cases | {" \n": None, None: None})


def test_words_and_markers(check):
    check(text.words, {"Кур'єр 5G-ok": ["кур", "єр", "g", "ok"], "12": []})
    check(
        lambda value: text.first_marker(value, ["b", "a"]),
        {"A then B": "b", "a": "a", "c": None, None: None},
    )


def test_canonical_url(check):
    cases = {
        "x/p1//?a=b?c": "x/p1/",
        "x/p1": "x/p1/",
        "x/p1/#top": "x/p1/#top/",
        " X ": " X /",
        "": "/",
    }
    check(urls.canonical_url, cases | {None: None})
    check(urls.source_product_id, {"x/p007/p8/": "007", "x/p12": None, "x/p١/": None})


def test_resolve_product_url(check):
    check(
        lambda href: urls.resolve_product_url(href, DEFAULT_SHOP),
        {
            "/a/p1/?ref=/comments/": f"{SHOP}/a/p1/",
            "//cdn/p1/": f"{SHOP}//cdn/p1/",
            " /a/p1/ ": "/a/p1/",
            "/a/p1/#photo": f"{SHOP}/a/p1/#photo/",
            "/a/p1/comments": f"{SHOP}/a/p1/comments/",
            **dict.fromkeys(["/a/p1/comments/", "/seller/p1/", "/a/p12", "/a/P1/", ""]),
        },
    )


def test_spelled_date(check):
    check(
        dates.spelled_date,
        {
            "5 Березня 2024 р.": date(2024, 3, 5),
            "\n 29\xa0ЛЮТОГО\n20245": date(2024, 2, 29),
            "01 січня 0001": date(1, 1, 1),
            **dict.fromkeys(
                [
                    "31 лютого 2024",
                    "5 марта 2024",
                    "0 січня 2024",
                    "1 січня 0000",
                    "05.03.2024",
                ]
            ),
            **dict.fromkeys(["123 січня 2024", "з 5 січня 2024", "", None]),
        },
    )


def test_date_phrase(check):
    check(
        dates.date_phrase,
        {
            "за 900 грн\n7 квітня 2025 р.": "7 квітня 2025",
            "через 2 тижні\nмодель 2024": "2 тижні\nмодель 2024",
            **dict.fromkeys(["я7 квітня 2025", "7 квітня 2025р", "7  2025"]),
        },
    )


def test_date_and_hour_truncation_use_utc(check):
    end_of_day = datetime(2025, 6, 1, 23, 59, 59, 999_999, UTC)
    check(dates.utc_date, {end_of_day: date(2025, 6, 1)}, "TIMESTAMP")
    check(
        dates.utc_hour, {end_of_day: datetime(2025, 6, 1, 23, tzinfo=UTC)}, "TIMESTAMP"
    )


def test_parse_stars(check):
    valid_cases = {
        "4.7": 4,
        "4.": 4,
        ".9": 1,
        "5e0": 5,
        "45e-1": 4,
        "0.03E2": 3,
        "\xa0+3\n": 3,
        "0": 1,
        "-2": 1,
    }
    edge_cases = {
        "12345678901": 5,
        "1e999": 5,
        "-1e999": 1,
        "0e999": 1,
        "3.99999999999999999999": 3,
    }
    invalid_cases = dict.fromkeys(
        ["4,5", "4d", "NaN", "inf", ".", "e1", "1.2.3", "٤", "", None]
    )
    check(numbers.parse_stars, valid_cases | edge_cases | invalid_cases)


def test_parse_id(check):
    valid_cases = {"5.0": 5, " 5": 5, "5e2": 500, "500e-2": 5, "-0.0": 0, "007": 7}
    edge_cases = {
        f"{2**63 - 1}.0": 2**63 - 1,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "1e30": None,
    }
    check(
        numbers.parse_id,
        valid_cases
        | edge_cases
        | dict.fromkeys(["5.5", "1e-400", "c5", "nan", "", None]),
    )


def test_star_bars_round_half_to_even(check):
    stars_by_width = {
        "100": 5,
        "90": 4,
        "70": 4,
        "50": 2,
        "0": 1,
        "140": 5,
        "90.1": 5,
        "9" * 400: 5,
    }
    edge_cases = {
        "WIDTH : 60px": 3,
        "max-width:40%;width:100%": 2,
        "width:auto;width:20%": 1,
    }
    invalid_cases = dict.fromkeys(
        ["color:red", "width: calc(-20%)", "width:\t80%", "", None]
    )
    cases = (
        {
            f"width: calc({width}% - 2px)": stars
            for width, stars in stars_by_width.items()
        }
        | edge_cases
        | invalid_cases
    )
    check(
        lambda style: numbers.bar_width_to_stars(numbers.parse_bar_width(style)), cases
    )


def test_json_array_parsing_is_strict(check):
    check(
        lambda body: strict_json.parse_string_array(body)["strings"],
        {
            '[" a\\u0436", 1, null, true, {"k": 1, "k": 2}, ["b"]]': [
                " aж",
                *[None] * 5,
            ],
            '["\\ud800"]': ["�"],
            f"[{'9' * 5000}]": [None],
            " []\n": [],
            **dict.fromkeys(
                [
                    '["a"] x',
                    '["a",]',
                    "['a']",
                    "[NaN]",
                    '["a',
                    '{"a": []}',
                    '"a"',
                    "",
                    None,
                ]
            ),
        },
    )


def test_json_members_keep_last_value_per_key_only_if_string(check):
    check(
        strict_json.string_members,
        {
            '{"a": "1", "a": "2", "b": "3", "b": 4, "c": {"d": "5"}}': [("a", "2")],
            '["a"]': [],
            "{": [],
        },
    )


def test_dirichlet_quantiles_match_sampling(apply):
    rng = np.random.default_rng(1)
    priors = [
        rng.dirichlet(np.full(5, concentration))
        for concentration in (0.1, 0.4, 3)
        for _ in range(12)
    ]
    alphas = [
        20 * prior + rng.multinomial(rng.choice([1, 5, 500]), prior) for prior in priors
    ]
    alphas += [
        np.array(params)
        for params in ([0.05, 0, 0, 0, 21], [0.05, 0, 21, 0, 0.05], [1e9, 0, 0, 0, 1e9])
    ]
    inputs = [params.tolist() for params in alphas] + [[0.0, 0.0, 21.0, 0.0, 0.0]]

    *actual_bounds, degenerate_bounds = apply(
        lambda value: rating_quantiles(value, [0.05, 0.95]), inputs, "ARRAY<DOUBLE>"
    )

    assert degenerate_bounds == [3, 3]
    for alpha, bounds in zip(alphas, actual_bounds):
        draws = rng.gamma(alpha, size=(200_000, 5))
        sampled_bounds = np.quantile(
            draws @ np.arange(1, 6) / draws.sum(axis=1), [0.05, 0.95]
        )
        assert bounds == pytest.approx(sampled_bounds, abs=0.01)


def test_map_values_bounds_memory_and_preserves_order_on_large_batch(spark):
    def repeat_and_measure_memory(value):
        return {"text": value * 10, "held": pa.total_allocated_bytes()}

    length_expr = "if(id = 5, 600000, 1000)"
    input_df = spark.range(8_000, numPartitions=1).selectExpr(
        f"if(id % 7 = 0, NULL, rpad(id DIV 2, {length_expr}, 'x')) AS value"
    )
    return_type = pa.struct({"text": pa.string(), "held": pa.int64()})
    mapped_df = input_df.withColumn(
        "found", map_values("value", repeat_and_measure_memory, return_type)
    )

    match_count, memory_growth_bytes = mapped_df.selectExpr(
        "count_if(found.text <=> repeat(value, 10))",
        "max(found.held) - min(found.held)",
    ).first()

    assert match_count == 8_000
    assert memory_growth_bytes < 16 << 20
