"""Exact token counting using batch encoding in an Arrow UDF that returns only lengths.

Texts are split at guaranteed token boundaries, so a text of any length becomes short segments.
Each batch's segments are deduplicated and then encoded in calls of roughly equal byte size.
"""

import json
import os
import string
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyline.llm.buffers import (
    balanced_slices,
    binary_array,
    byte_view,
    split_point_mask,
    lengths_to_offsets,
    text_slices,
)

_BYTES_PER_CALL = 32 << 10
# Non-ASCII whitespace, plus characters that some regex engines also treat as whitespace.
_MULTIBYTE_SPACES = [c for c in map(chr, range(0x80, 0x3001)) if c.isspace()] + [
    "\u180e",
    "\ufeff",
]

TokenCounter = Callable[[list[str]], list[int]]


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    batch_bytes: int = 16 << 20,
) -> DataFrame:
    """Add `n_tokens`, the token count of each full text as encoded by the tokenizer's library.

    `tokenizer_path` is a `tokenizers` `.json` file or a `sentencepiece` `.model` file, and only
    needs to exist on the driver. No special tokens, truncation or padding are applied; special
    token strings in a text follow the library's defaults. Null and empty texts have 0 tokens, and
    invalid UTF-8 is replaced with U+FFFD. Rows are counted independently, so duplicates and empty
    input need no special handling. Only byte-level BPE has known safe split points; other
    tokenizers encode each text whole.
    """
    suffix = Path(tokenizer_path).suffix
    if suffix not in _LOADERS:
        raise ValueError(f"a tokenizer file must end in one of {sorted(_LOADERS)}")
    model = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_bytes())

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_counter, split_mask = _LOADERS[suffix](model.value)
        for texts in batches:
            for rows in text_slices(texts, batch_bytes):
                yield pa.array(
                    _count_batch_tokens(
                        texts[rows], token_counter, split_mask, batch_bytes
                    )
                )

    text = F.make_valid_utf8(F.col(text_col).cast("string"))
    return docs.withColumn("n_tokens", count_tokens_udf(text))


def _count_batch_tokens(
    texts: pa.Array,
    token_counter: TokenCounter,
    split_mask: np.ndarray,
    batch_bytes: int,
) -> np.ndarray:
    data, offsets = byte_view(texts)
    boundaries = _safe_boundaries(data, offsets, split_mask)
    counts = np.zeros(len(boundaries) - 1, np.int32)
    for first, stop in balanced_slices(boundaries, batch_bytes):
        segments = binary_array(data, boundaries[first : stop + 1]).dictionary_encode()
        distinct = segments.dictionary.cast(pa.large_string())
        segment_batches = (
            distinct[rows].to_pylist()
            for rows in text_slices(distinct, _BYTES_PER_CALL)
        )
        counts[first:stop] = np.concatenate(list(map(token_counter, segment_batches)))[
            segments.indices.to_numpy()
        ]
    return np.diff(lengths_to_offsets(counts)[np.searchsorted(boundaries, offsets)])


def _safe_boundaries(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> np.ndarray:
    """Return the byte offsets at which the texts can be safely split.

    The byte-pair mask cannot detect preceding multibyte whitespace, so that is checked here.
    """
    is_boundary = split_point_mask(data, offsets, split_mask)
    spaces = [space.encode() for space in _MULTIBYTE_SPACES]
    lead_byte_offsets = {
        lead_byte: np.flatnonzero(data == lead_byte)
        for lead_byte in {space[0] for space in spaces}
    }
    for space in spaces:
        matches = lead_byte_offsets[space[0]]
        for byte_idx in range(1, len(space)):
            matches = matches[data[matches + byte_idx] == space[byte_idx]]
        is_boundary[matches + len(space)] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _byte_level_split_mask(config: dict) -> np.ndarray:
    """Return a mask of the byte pairs that the ByteLevel pre-tokenizer always splits.

    Its regex has no lookbehind, and no match contains whitespace after a visible character or
    mixes letters, digits and punctuation. The mask is all False for other tokenizers.
    """
    split_mask = np.zeros((256, 256), bool)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    if (
        config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token.get(flag)
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
    ):
        return split_mask
    letters = string.ascii_letters.encode()
    digits = string.digits.encode()
    visible = bytes([*range(0x21, 0x7F), *range(0x80, 0xC0)])
    for before, after in (
        (visible, b" \t\r\n"),
        (letters + digits, b".,;:!?"),
        (letters, digits),
    ):
        split_mask[np.ix_(list(before), list(after))] = True
    for token in added_tokens:
        content = list(token["content"].encode())
        split_mask[content[:-1], content[1:]] = False
    return split_mask


def _load_json_tokenizer(model: bytes) -> tuple[TokenCounter, np.ndarray]:
    # Disable parallelism because Spark allocates one core to this task.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def get_token_counts(texts: list[str]) -> list[int]:
        return list(
            map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )

    return get_token_counts, _byte_level_split_mask(json.loads(model))


def _load_sentencepiece_tokenizer(model: bytes) -> tuple[TokenCounter, np.ndarray]:
    processor = SentencePieceProcessor(model_proto=model)

    def get_token_counts(texts: list[str]) -> list[int]:
        return list(map(len, processor.encode(texts, num_threads=1)))

    return get_token_counts, np.zeros((256, 256), bool)


_LOADERS = {".json": _load_json_tokenizer, ".model": _load_sentencepiece_tokenizer}
