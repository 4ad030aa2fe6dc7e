"""Column expressions that parse and derive values from payment fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.functions.columns import format_iso_millis, column, first_matching_name
from tallyline.settings import LINK_LABEL, TELESALES_LABEL, TRANSFER

CHANNELS = ("link", "telesales", "transfer", "checkout")
TAX_ID_LENGTH = 11

# The provider's amount and timestamp formats, and the metadata key for the account holder's tax id.
_DECIMAL = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_EXPONENT = r"[eE][+-]?[0-9]++"
_TIME = r"\A(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|[+-]\d\d:\d\d)?\z"
_HOLDER_TAX_ID_PATTERN = r'"cuit_rp":\s*"*([0-9]+)'
_HOLDER_TAX_ID_POSITION = len('{"cuit_rp": "') + 1


def parse_amount(text: format_iso_millis) -> Column:
    """Parse an amount, rounding half away from zero to cents; null if malformed or too large."""
    text = column(text)
    amount = text.try_cast("decimal(10,2)")
    magnitude = F.abs(text.try_cast("double"))
    # A decimal cast expands the exponent in full, so screen out extreme values as doubles first.
    bounded_amount = F.when(magnitude < 1e-3, F.lit(0).cast("decimal(10,2)")).when(
        magnitude < 1e9, amount
    )
    return F.when(text.rlike(rf"{_DECIMAL} *\z"), amount).when(
        text.rlike(rf"{_DECIMAL}{_EXPONENT} *\z"), bounded_amount
    )


def parse_timestamp(text: format_iso_millis) -> Column:
    """Parse ISO 8601 text as `timestamp_ntz`, ignoring any UTC offset; null if malformed."""
    return F.regexp_extract(text, _TIME, 1).try_cast("timestamp_ntz")


def holder_tax_id(metadata: format_iso_millis = "metadata") -> Column:
    """Extract the first account holder tax id at any depth in the metadata; null if absent."""
    return F.nullif(F.regexp_extract(metadata, _HOLDER_TAX_ID_PATTERN, 1), F.lit(""))


def positional_tax_id(metadata: format_iso_millis = "metadata") -> Column:
    """Extract the holder's tax id at a fixed offset, assuming it is the first metadata value."""
    return F.substring(metadata, _HOLDER_TAX_ID_POSITION, TAX_ID_LENGTH)


def channel() -> Column:
    """Derive the sales channel. The link and telesales rules must already have been applied."""
    conditions = {
        "link": F.col("metadata") == LINK_LABEL,
        "telesales": F.col("metadata") == TELESALES_LABEL,
        "transfer": F.col("operation_type") == TRANSFER,
    }
    return first_matching_name(conditions, otherwise="checkout").alias("channel")
