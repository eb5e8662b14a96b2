"""Plain and template tokenization for matching texts against benchmark items.

"Tom walks 5 miles" and "Mary Jane walks twenty-five km" have the same template, "<name> walks <number> <unit>". A
multi-word name or number occupies a single slot, so substituting it does not change the positions of other tokens.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.binding import bind

PLAIN, TEMPLATE = 0, 1
NUMBER = "<number>"
UNIT = "<unit>"
NAME = "<name>"

# Units of money, length, mass, volume, time and others.
UNITS = """
    $ € £ ¥ dollar dollars euro euros cent cents pound pounds yen
    mm cm km meter meters metre metres kilometer kilometers kilometre kilometres centimeter centimeters
    inch inches foot feet yard yards mile miles mph
    mg kg gram grams kilogram kilograms ounce ounces oz lb lbs ton tons tonne tonnes
    ml liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
    % percent ° degree degrees
""".split()
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Words that often start a sentence or question and are not treated as names when capitalised.
COMMON_SENTENCE_STARTERS = """
    a after an and as at before but by calculate compute each every find for from given he her his how i if in it of on
    she so suppose that the then there these they this to we what when where which while who why with you
""".split()

_LETTER = r"[\p{L}\p{M}]"
_UNIT_SYMBOL = "[%$€£¥°]"
_PLAIN_TOKEN = rf" ?({_LETTER}++|[0-9]++(?:[.,][0-9]++)*+|{_UNIT_SYMBOL})"


def _word_alternation(words: list[str]) -> str:
    """Build a case-insensitive regex for the words, with a prefix lookahead that rejects most non-matches early."""
    alpha_words = list(filter(str.isalpha, words))
    prefix_pattern = "".join(
        f"[{''.join(sorted(set(letters)))}]" for letters in zip(*alpha_words)
    )
    return rf"(?i:(?={prefix_pattern})(?:{'|'.join(alpha_words)}))(?!{_LETTER})"


_NUMBER_WORD = _word_alternation(NUMBER_WORDS)
_NAME_WORD = rf"(?=\p{{Lu}}\p{{M}}*+\p{{Ll}})(?!{_word_alternation(COMMON_SENTENCE_STARTERS + NUMBER_WORDS + UNITS)}){_LETTER}++"
# Group 1 captures a token and group 2 its first word. The empty named groups flag which continuation may follow.
_SLOT_TOKEN = rf"""(?x) \x20? (
    (   (?: {_NUMBER_WORD} | [0-9]++ (?:[.,/][0-9]++)*+ ) (?<number>)
      | (?= \p{{Lu}} {_LETTER}*+ [\x20-] \p{{Lu}} ) {_NAME_WORD} (?<name>)
      | {_LETTER}++
      | {_UNIT_SYMBOL} )
    (?: \k<number> (?: (?: (?<=hundred|thousand) \x20and\x20 | [\x20-] ) {_NUMBER_WORD} )++
      | \k<name> (?: [\x20-] {_NAME_WORD} )++ )?
)"""


def tokenize(text: Column, form: Column) -> Column:
    """Split a text into tokens, lowercased for the `PLAIN` form and case-preserved for `TEMPLATE`."""
    return F.when(form == PLAIN, _plain_words(text)).otherwise(
        F.regexp_extract_all(text, F.lit(_SLOT_TOKEN), 1)
    )


def canonical_tokens(text: Column, form: Column) -> Column:
    """Return the tokens of `tokenize` normalised for hashing, with placeholders in the `TEMPLATE` form."""
    first_words = F.regexp_extract_all(text, F.lit(_SLOT_TOKEN), 2)
    return F.when(form == PLAIN, _plain_words(text)).otherwise(
        F.transform(first_words, _placeholder)
    )


def to_template_token(token: Column) -> Column:
    """Return a token's typed placeholder, or the lowercased token if none applies."""
    return bind(
        F.substring_index(F.substring_index(token, " ", 1), "-", 1), _placeholder
    )


def is_slot(template: Column) -> Column:
    """Return whether a canonical token is a placeholder."""
    return template.startswith("<")


def _plain_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_PLAIN_TOKEN), 1)


def _placeholder(word: Column) -> Column:
    def classify_word(lowered: Column) -> Column:
        is_capitalised = (F.ascii(word) != F.ascii(lowered)) & (word != F.upper(word))
        return (
            F.when((word >= "0") & (word < ":") | lowered.isin(NUMBER_WORDS), NUMBER)
            .when(lowered.isin(UNITS), UNIT)
            .when(is_capitalised & ~lowered.isin(COMMON_SENTENCE_STARTERS), NAME)
            .otherwise(lowered)
        )

    # Fast path: most words start with a lowercase letter and need no placeholder.
    is_literal = (word >= "a") & (word < "{") & ~word.isin(NUMBER_WORDS + UNITS)
    return F.when(is_literal, word).otherwise(bind(F.lower(word), classify_word))
