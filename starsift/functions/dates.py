"""Parse localized date text and truncate timestamps in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.text import SPACE, first_match

# Ukrainian month names in the genitive case, January first.
MONTHS = (
    "січня",
    "лютого",
    "березня",
    "квітня",
    "травня",
    "червня",
    "липня",
    "серпня",
    "вересня",
    "жовтня",
    "листопада",
    "грудня",
)

_WORD_CHAR = r"[\p{L}\p{N}_]"
_DATE_PHRASE = (
    rf"[0-9](?<!{_WORD_CHAR}.)[0-9]?{SPACE}[^0-9]+{SPACE}[0-9]{{4}}(?!{_WORD_CHAR})"
)
_TEXT_DATE_PATTERN = (
    rf"\A{SPACE}*([0-9]{{1,2}}){SPACE}+(\p{{L}}+){SPACE}+(?!0000)([0-9]{{4}})"
)


def date_phrase(text: Column | str) -> Column:
    """Extract the first substring that looks like a day, a month name and a year."""
    return first_match(text, _DATE_PHRASE, 0)


def spelled_date(text: Column | str) -> Column:
    """Parse a leading date such as `7 квітня 2025`; return null if the format, month or day is invalid."""
    day, month, year = (
        first_match(text, _TEXT_DATE_PATTERN, group) for group in (1, 2, 3)
    )
    month_lookup = F.map_from_arrays(
        F.lit(list(MONTHS)), F.lit([f"-{number}-" for number in range(1, 13)])
    )
    # Each failed cast throws an exception internally, which is slow, so obvious non-dates become null before the cast.
    return F.concat(year, month_lookup[F.lower(month)], day).try_cast("date")


def _utc_floor(timestamp: Column | str, seconds: int) -> Column:
    return F.floor(F.unix_seconds(timestamp) / seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(_utc_floor(timestamp, 86_400).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(_utc_floor(timestamp, 3_600) * 3_600)
