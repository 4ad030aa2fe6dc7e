"""Remove byte ranges from documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.buffers import (
    binary_array,
    byte_view,
    lengths_to_offsets,
    run_starts,
    text_slices,
)
from tallyline.llm.frames import (
    KEY_COLUMNS,
    join_lookup,
    document_key,
    temp_column_name,
    with_struct_fields,
)

_BATCH_BYTES = 8 << 20


def remove_spans(
    docs: DataFrame, spans: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Add the columns `kept` (bytes outside all `spans`) and `removed` (the merged spans).

    `spans` contains the document key, `start` and an exclusive `end`. Overlapping and duplicate
    spans are allowed.
    """
    spans_col = temp_column_name()
    spans_by_doc = spans.groupBy(*KEY_COLUMNS).agg(
        F.collect_set(F.struct("start", "end")).alias(spans_col)
    )
    docs_with_spans = join_lookup(docs, spans_by_doc, **document_key(id_col, text_col))
    remove_spans_udf = F.arrow_udf(
        _remove_spans_from_batches,
        "kept binary, removed array<struct<start: int, end: int>>",
    )
    return with_struct_fields(
        docs_with_spans, remove_spans_udf(F.col(text_col).cast("string"), spans_col)
    ).drop(spans_col)


def _remove_spans_from_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, spans in batches:
        for rows in text_slices(texts, _BATCH_BYTES):
            yield _cut(texts[rows], spans[rows])


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = byte_view(texts)
    row_idx = np.repeat(
        np.arange(len(texts)), spans.value_lengths().fill_null(0).to_numpy()
    )
    start, end = (
        field.to_numpy() + offsets[row_idx] for field in spans.flatten().flatten()
    )
    order = np.argsort(start, kind="stable")
    start, max_end = start[order], np.maximum.accumulate(end[order])
    is_run_start = run_starts(row_idx) | (start > np.roll(max_end, 1))
    row_idx, start, end = (
        row_idx[is_run_start],
        start[is_run_start],
        max_end[np.roll(is_run_start, -1)],
    )

    boundaries = np.concatenate(
        [[0], np.column_stack([start, end]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    span_offsets = np.searchsorted(row_idx, np.arange(len(offsets)))
    kept = binary_array(
        data[keep_mask], offsets - lengths_to_offsets(end - start)[span_offsets]
    )
    relative_bounds = [
        (bound - offsets[row_idx]).astype(np.int32) for bound in (start, end)
    ]
    merged_spans = pa.StructArray.from_arrays(relative_bounds, ["start", "end"])
    removed = pa.ListArray.from_arrays(span_offsets.astype(np.int32), merged_spans)
    return pa.StructArray.from_arrays(
        [kept.cast(pa.binary()), removed], ["kept", "removed"]
    )
