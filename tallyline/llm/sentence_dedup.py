"""Passage deduplication using sliding windows of consecutive sentences."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallyline.llm.buffers import byte_view, lengths_to_offsets, text_batches
from tallyline.llm.frames import KEY_COLUMNS, select_keyed_texts
from tallyline.llm.spans import remove_spans
from tallyline.plans.lookups import lookup, same
from tallyline.plans.scratch import materialize

_BATCH_BYTES = 4 << 20
_HASH_BYTES = 16
_SENTENCE_END = re.compile(r"""(?:[.!?]["')\]]*\s|\n|。|！|？)\s*""".encode())


@dataclass(frozen=True)
class SpanRule:
    """Minimum length thresholds for a span of sentences to be considered for deduplication.

    A span needs at least `sentences` sentences and `min_words` words in total, so short sequences
    of common phrases are preserved. Fewer sentences qualify if they contain `enough_words` words.
    """

    sentences: int = 3
    min_words: int = 15
    enough_words: int = 25

    def __post_init__(self):
        if min(self.sentences, self.min_words, self.enough_words) < 1:
            raise ValueError("a span needs at least one sentence and one word")

    def shortest_runs(self, n_words: np.ndarray) -> np.ndarray:
        """Return the exclusive end index of the shortest valid span starting at each sentence.

        The index exceeds the number of sentences if there is no such span.
        """
        word_offsets = lengths_to_offsets(n_words)
        sentence_stops = np.arange(len(n_words)) + self.sentences
        default_stops = np.maximum(
            sentence_stops,
            np.searchsorted(word_offsets, word_offsets[:-1] + self.min_words),
        )
        return np.minimum(
            default_stops,
            np.searchsorted(word_offsets, word_offsets[:-1] + self.enough_words),
        )


def remove_repeated_sentences(
    docs: DataFrame,
    rule: SpanRule = SpanRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every sentence covered by a span that duplicates one starting earlier in the corpus.

    A sentence ends at a newline, full stop, question mark or exclamation mark, and includes its
    trailing whitespace. Spans are duplicates if their sentences have the same words, compared using
    a 96-bit hash. Occurrences are ordered by document id, then by offset within the document.
    Adds `kept` (the remaining text) and `removed` (the merged removed ranges as UTF-8 offsets).

    Null text is treated as empty, texts shorter than one span are unchanged, and long texts are not
    truncated. Null ids sort last, and different texts with the same id are ordered by hash. Rows
    with the same id and text count as one document and get the same result. An empty DataFrame
    stays empty.
    """
    spans = materialize(
        select_keyed_texts(docs, id_col, text_col).mapInArrow(
            partial(_hash_spans, rule=rule),
            "high long, low int, id long, digest long, start int, end int",
        )
    )
    # Counting needs only one long per span and keeps unique spans out of the first-occurrence search.
    duplicate_hashes = spans.groupBy("high").count().where("count > 1").select("high")
    candidates = materialize(lookup(spans, duplicate_hashes, "semi", high="high"))
    position = F.struct(*KEY_COLUMNS, "start")
    first_occurrences = candidates.groupBy("high", "low").agg(
        F.min(position).alias("first")
    )
    duplicates = lookup(
        candidates,
        first_occurrences,
        "semi",
        where=position > F.col("first"),
        **same("high", "low"),
    )
    deduplicated = remove_spans(docs, duplicates, id_col, text_col)
    return deduplicated.withColumn("kept", F.col("kept").cast("string"))


def _hash_spans(
    batches: Iterator[pa.RecordBatch], rule: SpanRule
) -> Iterator[pa.RecordBatch]:
    """Hash the shortest spans starting and ending at each sentence; these cover all longer ones."""
    for batch in text_batches(batches, _BATCH_BYTES):
        data, offsets = byte_view(batch["text"])
        starts, ends, n_words, sentence_hashes = _split_sentences(
            data.tobytes(), offsets.tolist()
        )
        row_idx, n = np.searchsorted(offsets, starts, "right") - 1, len(starts)
        first = np.concatenate([np.arange(n), n - rule.shortest_runs(n_words[::-1])])
        stop = np.concatenate([rule.shortest_runs(n_words), n - np.arange(n)])
        is_valid = (first >= 0) & (stop <= n)
        is_valid[is_valid] = row_idx[first[is_valid]] == row_idx[stop[is_valid] - 1]
        first, stop = np.divmod(
            np.unique(first[is_valid] * (n + 1) + stop[is_valid]), n + 1
        )

        bounds = zip((first * _HASH_BYTES).tolist(), (stop * _HASH_BYTES).tolist())
        span_hashes = b"".join(
            [xxh3_128_digest(sentence_hashes[a:b]) for a, b in bounds]
        )
        high, low = np.frombuffer(span_hashes, np.int64).reshape(-1, 2).T
        yield pa.record_batch(
            {
                "high": high,
                "low": low.astype(np.int32),
                **{name: batch[name].take(row_idx[first]) for name in KEY_COLUMNS},
                "start": (starts[first] - offsets[row_idx[first]]).astype(np.int32),
                "end": (ends[stop - 1] - offsets[row_idx[first]]).astype(np.int32),
            }
        )


def _split_sentences(
    data: bytes, offsets: list[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray, bytes]:
    """Return the sentences' start offsets, end offsets, word counts and concatenated hashes."""
    sentence_fields, hashes = [], []
    for start, text_end in pairwise(offsets):
        ends = [match.end() for match in _SENTENCE_END.finditer(data, start, text_end)]
        for end in (*ends, text_end):
            if words := data[start:end].split():
                sentence_fields += start, end, len(words)
                hashes.append(xxh3_128_digest(b" ".join(words)))
            start = end
    return *np.array(sentence_fields, np.int64).reshape(-1, 3).T, b"".join(hashes)
