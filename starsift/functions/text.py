"""Unicode-aware column functions for whitespace normalization, tokenization and substring matching."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.binding import bind

# Unicode whitespace plus U+001C to U+001F. Spark's built-in `trim` and `\s` cover only a subset.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
_NON_STANDARD_SPACE = f"[{SPACE}&&[^ ]]"

LETTERS = r"\p{L}+"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_whitespace(column: str) -> Column:
    """Trim the named column and collapse each run of whitespace to one space. Null becomes an empty string."""
    # Most text is already normalized, and checking takes half as long as replacing every space.
    needs_cleanup = (
        f"contains({column}, '  ') OR {column} RLIKE r'{_NON_STANDARD_SPACE}'"
    )
    return F.expr(
        f"trim(if({needs_cleanup}, regexp_replace({column}, r'{SPACE}+', ' '), coalesce({column}, '')))"
    )


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def squash_to_null(text: Column | str) -> Column:
    """Trim and collapse whitespace like `normalize_whitespace`, but return null for blank text."""
    return empty_to_null(F.trim(F.regexp_replace(text, f"{SPACE}+", " ")))


def has_content(text: Column | str) -> Column:
    """Return whether the text is non-blank, or null for null input. Cheaper than using `normalize_whitespace`."""
    return F.ltrim(text, F.lit(WHITE_SPACE)) != ""


def words(text: Column | str, pattern: str = LETTERS) -> Column:
    """Lowercase the text and extract all matches of `pattern`, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)


def first_match(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Return a capture group from the first match, or null (not an empty string) if there is no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0)


def contains_any(text: Column, substrings: Sequence[str]) -> Column:
    """Return whether the text contains any of `substrings` (case-sensitive)."""
    return reduce(
        or_, (text.contains(substring) for substring in substrings), F.lit(False)
    )


def first_marker(text: Column | str, markers: Sequence[str]) -> Column:
    """Return the first marker, in list order, found in the text (case-insensitive). `markers` must be lowercase."""
    marker_array = F.lit(list(markers))
    return bind(
        F.lower(text),
        lambda lowered: F.get(F.filter(marker_array, lambda x: lowered.contains(x)), 0),
    )


def text_after(text: Column, label: str) -> Column:
    """Return the substring after the first occurrence of `label`, or null if it is not found."""
    return F.when(
        text.contains(label), F.substr(text, F.instr(text, label) + len(label))
    )
