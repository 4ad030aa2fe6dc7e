"""Parse raw provider responses: JSON objects whose `results` array holds payment records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tallyline.functions.columns import first_matching_name, is_true
from tallyline.functions.json_text import (
    is_json,
    protect_numbers,
    parse_json_object,
    restore_numbers,
)
from tallyline.plans.sizing import repartition_if_small
from tallyline.sources.tables import RECORD_SCHEMA

# Columns of a delivered record: its position in the feed, followed by its fields.
DELIVERY_COLUMNS = (
    *("poll_id", "page_offset", "fetched_at", "item_no"),
    *(line.split()[0] for line in RECORD_SCHEMA.strip().splitlines()),
)

_STORED_BYTES_PER_TASK = 256 << 10


def repartition_for_parsing(pages_df: DataFrame) -> DataFrame:
    """Repartition pages if needed so that parsing uses all cores."""
    return repartition_if_small(pages_df, _STORED_BYTES_PER_TASK)


def result_count() -> Column:
    """Return the length of the `results` array in `body`, or null for a malformed response."""
    return F.array_size(_extract_results(F.col("body")))


def failure_reason() -> Column:
    """Return the reason code for a malformed response `body`."""
    checks = {
        "empty": ~is_true(F.col("body").rlike(r"\S")),
        "not_json": ~is_json("body"),
    }
    return first_matching_name(checks, otherwise="no_results")


def record_texts() -> Column:
    """Return the records in `body` as JSON strings, with null for non-object elements.

    The array itself is null for a malformed response.
    """
    body = F.col("body")
    json_strings = _extract_results(protect_numbers(body))
    # When parsed as a string, a double-encoded object is indistinguishable from a real object.
    variants = parse_json_object(body, "results array<variant>")["results"]
    quoted_flags = F.when(body.contains('"{'), F.transform(variants, _is_string))
    return F.zip_with(
        json_strings,
        F.coalesce(quoted_flags, F.array()),
        lambda text, is_quoted: F.when(
            text.startswith("{") & ~is_true(is_quoted), text
        ),
    )


def parse_records(df: DataFrame, json_col: str = "record") -> DataFrame:
    """Replace a column of `record_texts` elements with their fields. Malformed fields are null."""
    passthrough_cols = [name for name in df.columns if name != json_col]
    parsed_df = df.select(
        *passthrough_cols,
        F.from_json(json_col, RECORD_SCHEMA).alias(json_col),
        _quoted_metadata(json_col).alias("_quoted"),
    )
    schema = StructType.fromDDL(RECORD_SCHEMA)
    field_cols = {field.name: F.col(json_col)[field.name] for field in schema}
    field_cols["metadata"] = F.coalesce("_quoted", field_cols["metadata"])
    return parsed_df.select(
        *passthrough_cols,
        *(
            _restore_original_value(field_cols[f.name], f.dataType).alias(f.name)
            for f in schema
        ),
    )


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Explode pages into one row per result, keeping one row for each page without results.

    Each page is parsed once and its other columns are passed through. `n_results` is the element
    count, `item_no` is the element's index, and `is_record` flags JSON objects. Only malformed
    pages retain their `body`, along with a failure `reason`.
    """
    passthrough_cols = [name for name in pages_df.columns if name != "body"]
    parsed_df = repartition_for_parsing(pages_df).withColumn("_texts", record_texts())
    is_malformed = F.col("_texts").isNull()
    classified_df = parsed_df.select(
        *passthrough_cols,
        "_texts",
        F.array_size("_texts").alias("n_results"),
        F.when(is_malformed, F.col("body")).alias("body"),
        F.when(is_malformed, failure_reason()).alias("reason"),
    )
    exploded_df = classified_df.select(
        "*", F.posexplode_outer("_texts").alias("item_no", "record")
    )
    return parse_records(
        exploded_df.drop("_texts").withColumn("is_record", F.isnotnull("record"))
    )


def split_pages(pages_df: DataFrame) -> DataFrame:
    """Parse pages, keeping only the rows for records and malformed pages."""
    parsed_df = parse_pages(pages_df)
    return parsed_df.where("is_record OR reason IS NOT NULL").drop(
        "n_results", "is_record"
    )


def unnest_pages(pages_df: DataFrame) -> DataFrame:
    """Explode valid pages into one row per record, with the `payments` table's columns."""
    passthrough_cols = [name for name in pages_df.columns if name != "body"]
    explode_expr = F.posexplode(record_texts()).alias("item_no", "record")
    exploded_df = repartition_for_parsing(pages_df).select(
        *passthrough_cols, explode_expr
    )
    return parse_records(exploded_df.where(F.col("record").isNotNull()))


def _extract_results(body: Column) -> Column:
    return parse_json_object(body, "results array<string>")["results"]


def _is_string(value: Column) -> Column:
    return F.schema_of_variant(value) == "STRING"


def _quoted_metadata(json_col: str) -> Column:
    """Return string-valued metadata as JSON, since parsing it as a string would drop its quotes."""
    value = F.from_json(json_col, "metadata variant")["metadata"]
    return F.when(
        F.col(json_col).contains('"metadata":"') & _is_string(value), F.to_json(value)
    )


def _restore_original_value(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return F.struct(
            *(
                _restore_original_value(value[f.name], f.dataType).alias(f.name)
                for f in data_type
            )
        )
    return restore_numbers(value)
