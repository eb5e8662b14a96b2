from collections import Counter

from starsift.plans.catalogue.queries import resolve_brands
from tests.support.compare import assert_same_rows, values
from tests.support.rows import product, write_tables


def words(text):
    normalized_chars = (
        char if char.isalpha() or char in "0123456789" else " "
        for char in (text or "").lower()
    )
    return tuple("".join(normalized_chars).split())


def word_ngrams(tokens):
    """Return all word n-grams, ordered by start position and then by descending length."""
    return [
        tokens[start:end]
        for start in range(len(tokens))
        for end in range(len(tokens), start, -1)
    ]


def test_resolve_brands_matches_brute_force(spark, data):
    products = [
        (row, words(row["brand"]), words(row["title"])) for row in data["products"]
    ]
    confirmed_keys = {
        brand_key
        for _, brand_key, title_tokens in products
        if brand_key in word_ngrams(title_tokens[1:])
    }
    spelling_counts = Counter(
        (brand_key, " ".join(row["brand"].split()))
        for row, brand_key, _ in products
        if brand_key
    )
    canonical_brands = dict(
        sorted(
            spelling_counts,
            key=lambda pair: (-spelling_counts[pair], pair[1]),
            reverse=True,
        )
    )
    expected = []
    for row, brand_key, title_tokens in products:
        candidates = [("own", brand_key)] if brand_key in confirmed_keys else []
        candidates += [
            ("title", ngram)
            for ngram in word_ngrams(title_tokens)
            if ngram in confirmed_keys
        ]
        origin, resolved_key = (
            candidates[0]
            if candidates
            else ("unconfirmed" if brand_key else "none", brand_key)
        )
        stored_fields = {"product_id": row["id"], "stored_brand": row["brand"]}
        expected.append(
            stored_fields
            | {"brand": canonical_brands.get(resolved_key), "origin": origin}
        )
    assert_same_rows(resolve_brands(spark, data.path), expected)


def test_resolve_brands_returns_expected_brand_and_origin(spark, tmp_path):
    cases = [
        ("ACME", "Kettle Acme 2", "ACME", "own"),
        (" Acme ", None, "ACME", "own"),
        ("Acme-Pro", "Drill acme pro", "Acme-Pro", "own"),
        ("Zed", "Lamp ZED", "Zed", "own"),
        ("Kettle", "Kettle Acme Pro for Zed", "Acme-Pro", "title"),
        (None, "Zed case for Acme Pro", "Zed", "title"),
        ("Solo", "Solo consolo acmes", "Solo", "unconfirmed"),
        ("--", "Solo", None, "none"),
    ]
    write_tables(
        tmp_path,
        products=[
            product(id, brand=case[0], title=case[1]) for id, case in enumerate(cases)
        ],
    )
    actual = values(
        resolve_brands(spark, str(tmp_path)), "product_id", "brand", "origin"
    )
    assert actual == [(id, *case[2:]) for id, case in enumerate(cases)]


def test_resolve_brands_handles_empty_input(spark, tmp_path):
    write_tables(tmp_path, products=[])
    assert resolve_brands(spark, str(tmp_path)).isEmpty()
