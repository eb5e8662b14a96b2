"""Strict, standards-compliant JSON parsing.

Spark's JSON functions accept trailing text after a document, and either reject duplicate keys or
cannot distinguish `"1"` from `1`. All three matter here, so these few documents are decoded in Python.
"""

import json
import re
from collections.abc import Iterator
from decimal import Decimal
from typing import Any, NoReturn

import pyarrow as pa
from pyspark.sql import Column

from starsift.functions.arrow import map_values

_LONE_SURROGATE = re.compile(r"[\ud800-\udfff]")
_STRING_OR_BRACKET = re.compile(r"""("(?:[^"\\]++|\\.)*+"?|[][{}])""")
_MALFORMED = object()

LINKED_DATA_ITEM = pa.struct(
    {
        "types": pa.list_(pa.string()),
        "brand": pa.string(),
        "codes": pa.list_(pa.string()),
    }
)


def _reject_constant(name: str) -> NoReturn:
    raise ValueError(f"{name} is not JSON")


def _decode(text: str) -> Any:
    decoder = json.JSONDecoder(parse_int=Decimal, parse_constant=_reject_constant)
    try:
        try:
            return decoder.decode(text)
        except RecursionError:
            return _decode_deep(text, decoder)
    except ValueError:
        return _MALFORMED


def _decode_deep(text: str, decoder: json.JSONDecoder) -> Any:
    """Decode arbitrarily nested JSON without recursion.

    Each array or object is decoded separately and replaced in its parent by the placeholder `[n]`, where n is
    its index among the decoded containers.
    """
    decoded: list[Any] = []

    def resolve_placeholder(value: Any) -> Any:
        return decoded[int(value[0])] if isinstance(value, list) else value

    stack: list[list[str]] = [[]]
    for token in _STRING_OR_BRACKET.split(text):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 1:
            container = decoder.decode("".join(stack.pop()))
            for key in (
                container if isinstance(container, dict) else range(len(container))
            ):
                container[key] = resolve_placeholder(container[key])
            stack[-1].append(f"[{len(decoded)}]")
            decoded.append(container)
    return resolve_placeholder(decoder.decode("".join(stack[-1])))


def _sanitize_string(value: Any) -> str | None:
    return _LONE_SURROGATE.sub("�", value) if isinstance(value, str) else None


def _get_member(value: Any, name: str) -> Any:
    return value.get(name) if isinstance(value, dict) else None


def _array_strings(text: str) -> dict[str, Any]:
    document = _decode(text)
    strings = (
        [_sanitize_string(element) for element in document]
        if isinstance(document, list)
        else None
    )
    return {"well_formed": document is not _MALFORMED, "strings": strings}


def _string_members(text: str) -> dict[str, str]:
    document = _decode(text)
    members = document.items() if isinstance(document, dict) else ()
    return {
        _sanitize_string(name): _sanitize_string(value)
        for name, value in members
        if isinstance(value, str)
    }


def parse_string_array(text: Column | str) -> Column:
    """Parse JSON into a struct of `well_formed` and, for arrays, `strings`. Non-string elements become null."""
    return_type = pa.struct(
        {"well_formed": pa.bool_(), "strings": pa.list_(pa.string())}
    )
    return map_values(text, _array_strings, return_type)


def string_members(text: Column | str) -> Column:
    """Return a JSON object's top-level string members as a map. Duplicate keys use the last value."""
    return map_values(text, _string_members, pa.map_(pa.string(), pa.string()))


def flatten_json_ld(block: str) -> Iterator[dict[str, Any]]:
    """Flatten one JSON-LD block depth-first into values of type `LINKED_DATA_ITEM`."""
    stack = [_decode(block)]
    while stack:
        node = stack.pop()
        children = node if isinstance(node, list) else _get_member(node, "@graph")
        if isinstance(children, list):
            stack.extend(reversed(children))
        elif isinstance(node, dict):
            types = node.get("@type") or node.get("type")
            codes = (
                node.get("sku"),
                node.get("mpn"),
                _get_member(node.get("offers"), "sku"),
            )
            yield {
                "types": [
                    _sanitize_string(name)
                    for name in (types if isinstance(types, list) else [types])
                ],
                "brand": _sanitize_string(node.get("brand"))
                or _sanitize_string(_get_member(node.get("brand"), "name")),
                "codes": [
                    str(code) if isinstance(code, Decimal) else _sanitize_string(code)
                    for code in codes
                ],
            }
