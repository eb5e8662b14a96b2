"""Column expressions for parsing numeric strings and handling ratings of one to five stars."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.binding import bind
from starsift.functions.text import SPACE, empty_to_null, first_match

STARS = (1, 2, 3, 4, 5)
LOW_RATING = 2
HIGH_RATING = 4

# Scores are compared at this precision so that floating-point summation order cannot break a tie.
COMPARISON_DECIMALS = 9

# Capture groups: sign, integer digits, fractional digits, exponent.
_NUMBER = rf"\A{SPACE}*([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]+))?{SPACE}*\z"
_MAX_INTEGER_DIGITS = 20

# Matches the filled width of a star bar in its style attribute, after spaces are removed.
_BAR_WIDTH = r"width:(?:calc\()?([0-9]+(?:\.[0-9]+)?)"
_WIDTH_PER_STAR = 20


def clip(value: Column | str, low: float, high: float) -> Column:
    """Clip a number to a range. Preserves nulls, which `least` and `greatest` alone would skip."""
    return F.when(
        F.isnotnull(value), F.greatest(F.lit(low), F.least(F.lit(high), value))
    )


def clip_stars(value: Column | str) -> Column:
    """Clip a rating or score to the star scale."""
    return clip(value, STARS[0], STARS[-1])


def round_for_ranking(score: Column | str) -> Column:
    """Round a score to the precision used for ranking."""
    return F.round(score, COMPARISON_DECIMALS)


def _integer_part(text: Column) -> Column:
    """Parse a number into a struct of `value` (truncated toward zero) and `whole` (true for integers), or null.

    Shifting the decimal point in the string avoids the precision loss of a double, for example with 64-bit ids.
    """
    sign, int_digits, frac_digits, exponent = (
        F.regexp_extract(text, _NUMBER, group) for group in (1, 2, 3, 4)
    )
    digits = F.ltrim(F.concat(int_digits, frac_digits), F.lit("0"))
    decimal_pos = (
        F.length(digits)
        - F.length(frac_digits)
        + F.zeroifnull(empty_to_null(exponent).cast("double"))
    )
    width = F.greatest(F.lit(0), F.least(decimal_pos, F.lit(_MAX_INTEGER_DIGITS))).cast(
        "int"
    )
    value = F.concat(sign, F.lit("0"), F.rpad(digits, width, "0")).cast(
        f"decimal({_MAX_INTEGER_DIGITS})"
    )
    is_integer = F.length(F.rtrim(digits, F.lit("0"))) <= width
    return F.when(
        text.rlike(_NUMBER), F.struct(value.alias("value"), is_integer.alias("whole"))
    )


def parse_stars(text: Column) -> Column:
    """Parse a rating, truncating it and clipping it to the star scale. Return null for non-numeric text."""
    fallback = bind(
        _integer_part(text), lambda number: clip_stars(number["value"]).cast("int")
    )
    return F.when(
        text.isin([str(star) for star in STARS]), text.try_cast("int")
    ).otherwise(fallback)


def parse_id(text: Column) -> Column:
    """Parse an id such as `5` or `5.0`. Return null unless it is an integer that fits in 64 bits."""
    fallback = bind(
        _integer_part(text), lambda number: F.when(number["whole"], number["value"])
    )
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint")).otherwise(
        fallback.try_cast("bigint")
    )


def parse_bar_width(style: Column | str) -> Column:
    """Extract the filled width of a star bar from its style attribute, ignoring the unit."""
    return first_match(F.lower(F.replace(style, F.lit(" "))), _BAR_WIDTH).cast("double")


def bar_width_to_stars(width: Column) -> Column:
    """Convert a star bar's width to a rating, rounding half to even."""
    return F.rint(bind(width / _WIDTH_PER_STAR, clip_stars)).cast("int")
