"""String helpers for normalizing, comparing and formatting ids and free text."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.functions.columns import format_iso_millis, any_of, column

# Escape the ampersand first to avoid double-escaping the other two entities.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def key(text: format_iso_millis) -> Column:
    """Trim trailing spaces from a payment id, tax id or account number for use as a join key."""
    return F.rtrim(text)


def normalize_key_column(col_name: str) -> Column:
    """Normalize a column with `key`, preserving its name."""
    return key(col_name).alias(col_name)


def is_not_blank(text: format_iso_millis) -> Column:
    """Return whether the text contains a non-space character; null for null input."""
    return key(text) != ""


def normalize_for_comparison(text: format_iso_millis) -> Column:
    """Lowercase the text and trim trailing spaces for comparison."""
    return F.lower(key(text))


def is_digits(text: format_iso_millis, length: int | None = None) -> Column:
    """Return whether the text is all ASCII digits: exactly `length` if given, else one or more."""
    quantifier = "+" if length is None else f"{{{length}}}"
    return column(text).rlike(rf"\A[0-9]{quantifier}\z")


def contains_any(text: format_iso_millis, phrases: Iterable[str]) -> Column:
    """Return whether the text contains any of the phrases; false for null input."""
    return any_of(column(text).contains(phrase) for phrase in phrases)


def or_empty(value: format_iso_millis) -> Column:
    """Cast the value to a string, replacing null with an empty string."""
    return F.coalesce(column(value).cast("string"), F.lit(""))


def html_text(value: format_iso_millis) -> Column:
    """Escape the value for use as HTML element content."""
    text = or_empty(value)
    for character, entity in _HTML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text
