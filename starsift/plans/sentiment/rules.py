"""Sentiment label normalization and rule-based review flags."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.numbers import HIGH_RATING, LOW_RATING
from starsift.functions.text import first_marker

SENTIMENTS = ("neg", "neu", "pos")

# Common model label aliases for each sentiment.
LABEL_SPELLINGS = {
    "neg": ("LABEL_0", "negative", "NEGATIVE"),
    "neu": ("LABEL_1", "neutral", "NEUTRAL"),
    "pos": ("LABEL_2", "positive", "POSITIVE"),
}

# Ukrainian words and stems about delivery, payment and service.
OFF_TOPIC_MARKERS = (
    "доставка",
    "нова пошта",
    "кур'єр",
    "упаковк",
    "сервіс",
    "менеджер",
    "оплата",
    "кредит",
    "розстрочк",
    "повернен",
    "гаранті",
    "обмін",
)

# Texts at least this long are considered relevant even if they contain an off-topic marker.
MIN_SUBSTANTIAL_LENGTH = 150


def sentiment_of(label: str) -> str:
    """Map a model label to a sentiment by case-insensitive substring match, defaulting to neutral."""
    return next(
        (sentiment for sentiment in SENTIMENTS if sentiment in label.lower()), "neu"
    )


def common_label(label: str) -> str:
    """Normalize a known label alias to its sentiment. Unknown labels are returned unchanged."""
    return next(
        (
            sentiment
            for sentiment, aliases in LABEL_SPELLINGS.items()
            if label in aliases
        ),
        label,
    )


def off_topic_marker(text: Column | str) -> Column:
    """Return the first of `OFF_TOPIC_MARKERS` found in the text, or null if none match."""
    return first_marker(text, OFF_TOPIC_MARKERS)


def is_relevant(text: Column | str) -> Column:
    """Return false for short texts that mention delivery, payment or service."""
    # Lowercasing never shortens a text, so long texts can short-circuit the marker search.
    return (
        (F.length(text) >= MIN_SUBSTANTIAL_LENGTH)
        | off_topic_marker(text).isNull()
        | (F.length(F.lower(text)) >= MIN_SUBSTANTIAL_LENGTH)
    )


def is_mismatch() -> Column:
    """Return whether the `sentiment` column contradicts the `rating` column."""
    return F.expr(
        f"(sentiment = 'neg' AND rating >= {HIGH_RATING}) OR (sentiment = 'pos' AND rating <= {LOW_RATING})"
    )
