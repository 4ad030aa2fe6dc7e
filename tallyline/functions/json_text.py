"""Strict JSON parsing and whitespace normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.functions.columns import format_iso_millis, column, is_true, let

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "tallyline_end_of_text"

_STRING = r'"[^"\\]*+(?:\\[\s\S][^"\\]*+)*+"'
_SPACE_OUTSIDE_STRINGS = rf'\G((?:{_STRING}|[^"\s]++)*+)\s++'
_UP_TO_SEPARATOR = rf'\G(?:{_STRING}|[^":,]++)*+[:,]'

# U+FDD0 is a Unicode noncharacter, reserved for application-internal use.
_NUMBER_MARKER = "\ufdd0"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_SAFE_INTEGER = r"(?!-0)-?[0-9]++(?![.eE])"
_UP_TO_FRACTION = rf'\G((?:{_STRING}|[^"0-9-]++|{_SAFE_INTEGER})*+)({_NUMBER})(?!\s*:)'

# A number round-trips unchanged unless it is -0, has an exponent, or has one of these fractions.
_LOSSY_FRACTIONS = (
    r"[0-9]++(?<=0)",
    r"000[0-9]*+",
    r"[0-9]{9,}+",
    r"(?<=[0-9]{8}\.)[0-9]++",
)
_LOSSY_SUFFIX = rf"(?<=-0)|[eE][+-]?[0-9]++|\.(?:{'|'.join(_LOSSY_FRACTIONS)})"
_LOSSY_NUMBER = rf"[0-9](?:{_LOSSY_SUFFIX})\s*+[,}}\]]"


def normalize_json_spacing(text: format_iso_millis) -> Column:
    """Format JSON with one space after each colon and comma and no other space between tokens."""
    compact = F.regexp_replace(text, _SPACE_OUTSIDE_STRINGS, "$1")
    return F.regexp_replace(compact, _UP_TO_SEPARATOR, "$0 ")


def is_json(text: format_iso_millis) -> Column:
    """Return whether the text is exactly one complete, valid JSON value."""
    parsed = F.from_json(
        _wrap_with_sentinel(text), "array<string>", _STRICT_JSON_OPTIONS
    )
    return is_true(
        let(
            parsed,
            lambda arr: (F.size(arr) == 2) & F.get(arr, 1).contains(_END_SENTINEL),
        )
    )


def parse_json_object(text: format_iso_millis, fields_ddl: str) -> Column:
    """Parse the fields in `fields_ddl`; null unless the text is exactly one valid JSON object."""
    parsed = F.from_json(
        _wrap_with_sentinel(text),
        f"array<struct<{fields_ddl}, {_END_SENTINEL} int>>",
        _STRICT_JSON_OPTIONS,
    )
    return let(
        parsed,
        lambda arr: F.when(
            (F.size(arr) == 2) & (F.get(arr, 1)[_END_SENTINEL] == 1), F.get(arr, 0)
        ),
    )


def protect_numbers(text: format_iso_millis) -> Column:
    """Quote and mark JSON numbers with a fraction or exponent, if parsing could alter any.

    `from_json` converts these numbers through a double even for string fields, so 12345678.90
    would be read as 1.23456789E7. Use `restore_numbers` to remove the markers after parsing.
    """
    marked = F.regexp_replace(text, _UP_TO_FRACTION, f'$1"{_NUMBER_MARKER}$2"')
    return F.when(column(text).rlike(_LOSSY_NUMBER), marked).otherwise(column(text))


def restore_numbers(value: format_iso_millis) -> Column:
    """Restore the original number literals in a string parsed from `protect_numbers` output."""
    marker_pattern = rf'\A{_NUMBER_MARKER}(?={_NUMBER}\z)|"{_NUMBER_MARKER}({_NUMBER})"'
    restored = F.regexp_replace(value, marker_pattern, "$1")
    return F.when(column(value).contains(_NUMBER_MARKER), restored).otherwise(
        column(value)
    )


def _wrap_with_sentinel(text: format_iso_millis) -> Column:
    # Spark stops parsing after the first JSON value. Wrapping the text in an array that ends with
    # a sentinel forces it to consume the whole input, so trailing content is detected.
    return F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":1}}]'))
