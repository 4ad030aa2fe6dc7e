"""Profile the provider's JSON to detect schema drift: added or removed fields and type changes."""

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.sources.pages import repartition_for_parsing

# Objects are parsed as tuples of key-value pairs so that duplicate keys are counted separately.
_JSON_TYPE_NAMES = {
    tuple: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_PAGE_PROFILE_SCHEMA = (
    "json_path string, json_type string, n_values long, fetched_at timestamp_ntz"
)


def profile_fields(pages: DataFrame) -> DataFrame:
    """Return the count and first and last seen times for each JSON path and type in the records.

    Unexpected fields cannot be declared in a schema, so tasks traverse each page in Python and
    return per-page counts for Spark to aggregate.
    """
    bodies = repartition_for_parsing(pages).select("body", "fetched_at")
    page_profiles = bodies.mapInArrow(_profile_pages, _PAGE_PROFILE_SCHEMA)
    return page_profiles.groupBy("json_path", "json_type").agg(
        F.sum("n_values").alias("n_values"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def _profile_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        profile_rows = [
            (path.encode(errors="replace"), json_type, n_values, page_idx)
            for page_idx, body in enumerate(batch["body"])
            for (path, json_type), n_values in _count_values(
                _parse_records(body.as_py())
            ).items()
        ]
        if profile_rows:
            paths, json_types, counts, page_indices = zip(*profile_rows)
            yield pa.record_batch(
                {
                    "json_path": pa.array(paths, pa.string()),
                    "json_type": json_types,
                    "n_values": counts,
                    "fetched_at": batch["fetched_at"].take(pa.array(page_indices)),
                }
            )


def _parse_records(body: str | None) -> list[tuple]:
    try:
        page = json.loads(
            body, object_pairs_hook=tuple, parse_int=float, parse_constant=int
        )
    except (TypeError, ValueError, RecursionError):
        return []
    results = dict(page).get("results") if isinstance(page, tuple) else None
    return (
        [item for item in results if isinstance(item, tuple)]
        if type(results) is list
        else []
    )


def _count_values(records: list[tuple]) -> Counter:
    counts: Counter = Counter()
    stack = [field for record in records for field in record]
    while stack:
        path, value = stack.pop()
        json_type = _JSON_TYPE_NAMES[type(value)]
        counts[path, json_type] += 1
        if json_type == "object":
            stack += [(f"{path}.{name}", child) for name, child in value]
        elif json_type == "array":
            stack += [(f"{path}[]", child) for child in value]
    return counts
