"""SentencePiece subword sampling using forward filtering and backward sampling (Kudo, 2018).

A segmentation is sampled with probability proportional to the product of its piece probabilities,
each raised to the power `alpha`. The lattice splits into independent chunks at byte pairs that no
piece contains, so the forward pass runs once per distinct chunk and the backward pass once per
occurrence.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyline.llm.buffers import (
    balanced_slices,
    binary_array,
    byte_view,
    split_point_mask,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    text_slices,
)
from tallyline.llm.frames import broadcast_model, with_struct_fields

MAX_CHUNK_BYTES = 1024

_BATCH_BYTES = 4 << 20
_SAMPLE_BATCH_SIZE = 1 << 15
_DECODE_BATCH_SIZE = 1 << 20
_SPACE = 0x20
_SPLITMIX_GAMMA = 0x9E3779B97F4A7C15


class PieceVocabulary:
    """UTF-8 byte-level lookup tables for a SentencePiece model with byte fallback.

    A unigram model's scores are log probabilities. A BPE model has only ranks, which are converted
    to probabilities using Zipf's law. The model file is only needed on the driver.
    """

    def __init__(self, model_path: str):
        model = SentencePieceProcessor(model_file=str(model_path))
        ids = range(model.get_piece_size())
        self.byte_piece = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(map(model.is_byte, self.byte_piece.tolist())):
            raise ValueError("lossless encoding needs a model with byte fallback")
        self.unknown = model.unk_id()
        self.adds_space = model.encode("a", out_type=str)[0].startswith("▁")

        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        surface_to_id = {
            model.id_to_piece(piece).replace("▁", " ").encode(): piece
            for piece in ids
            if not any(check(piece) for check in special_checks)
        }
        id_to_surface = {piece: surface for surface, piece in surface_to_id.items()}
        id_to_surface |= {
            piece: bytes([byte]) for byte, piece in enumerate(self.byte_piece.tolist())
        }
        id_to_surface[self.unknown] = "\ufffd".encode()
        self.surfaces = pa.array(
            [id_to_surface.get(piece, b"") for piece in ids], pa.large_binary()
        )
        self.length = np.diff(byte_view(self.surfaces)[1])

        self.log_probability = np.array([model.get_score(piece) for piece in ids])
        if (self.log_probability % 1 == 0).all():
            zipf = 1 / np.arange(1, len(ids) + 1)
            self.log_probability = np.log(zipf / zipf.sum())
        self._index(surface_to_id)

    def _index(self, surface_to_id: dict[bytes, int]) -> None:
        """Build a trie of reversed pieces and link each to its longest proper suffix piece."""
        self.may_cut = np.ones((256, 256), bool)
        self.shorter = np.full(len(self.length), -1)
        edges, piece_at = {}, {}
        for surface in sorted(surface_to_id, key=len):
            self.may_cut[list(surface[:-1]), list(surface[1:])] = False
            node = 0
            for byte in reversed(surface):
                if node in piece_at:
                    self.shorter[surface_to_id[surface]] = piece_at[node]
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            piece_at[node] = surface_to_id[surface]
        self.edges = pd.Index(list(edges))
        self.piece_at = np.array(
            [piece_at.get(node, -1) for node in range(len(edges) + 1)]
        )


def sample_pieces(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    alpha: float = 0.5,
    seed: int = 0,
    key_col: str = "doc_id",
    text_col: str = "text",
    verify: bool = False,
) -> DataFrame:
    """Add `piece_ids`, a sampled segmentation of each full text, without BOS or EOS tokens.

    Sampling is deterministic given `seed`, the row's key and its text, so retries and duplicate
    rows produce the same ids. Null is a valid key. A smaller `alpha` gives more varied results.
    Text is not normalised and out-of-vocabulary characters use byte fallback, so `decode_pieces`
    restores it exactly. A piece boundary is forced at least every `MAX_CHUNK_BYTES` bytes. Null
    text yields null, empty text yields no ids, and an empty DataFrame stays empty.

    If `verify` is set, the same task also decodes the ids and adds a `lossless` column indicating
    whether the round trip reproduced the original bytes.
    """
    load_vocabulary = broadcast_model(docs, vocabulary)

    @F.arrow_udf("piece_ids array<int>, lossless boolean")
    def sample_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        local_vocabulary = load_vocabulary()
        for texts, seeds in batches:
            for row_slice in text_slices(texts, _BATCH_BYTES):
                ids = _encode(
                    local_vocabulary,
                    alpha,
                    texts[row_slice],
                    seeds[row_slice].to_numpy(),
                )
                lossless = pa.nulls(len(ids), pa.bool_())
                if verify:
                    is_equal = pc.equal(
                        _decode(local_vocabulary, ids),
                        texts[row_slice].cast(pa.binary()),
                    )
                    lossless = is_equal.fill_null(True)
                yield pa.StructArray.from_arrays(
                    [ids, lossless], ["piece_ids", "lossless"]
                )

    result = sample_udf(
        F.col(text_col).cast("string"), F.xxhash64(F.lit(seed).cast("long"), key_col)
    )
    return with_struct_fields(docs, result if verify else result.dropFields("lossless"))


def decode_pieces(
    df: DataFrame, vocabulary: PieceVocabulary, ids_col: str = "piece_ids"
) -> DataFrame:
    """Decode piece ids to text in a new `decoded` column.

    A null array yields null, and control pieces are skipped. Null ids, unknown ids and invalid
    UTF-8 are replaced with U+FFFD.
    """
    load_vocabulary = broadcast_model(df, vocabulary)

    @F.arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_vocabulary = load_vocabulary()
        for id_lists in batches:
            offsets = lengths_to_offsets(
                id_lists.value_lengths().fill_null(0).to_numpy()
            )
            for start, stop in balanced_slices(offsets, _DECODE_BATCH_SIZE):
                yield _decode(local_vocabulary, id_lists[start:stop])

    return df.withColumn(
        "decoded", F.make_valid_utf8(decode_udf(ids_col).cast("string"))
    )


class _Lattice:
    """Segmentation lattice for a batch of byte chunks. A chunk of n bytes has n + 1 nodes.

    The pieces ending at a node are its `longest` piece and that piece's chain of suffix links.
    `mass` is the forward score: the log of the total weight of all paths from the start of the
    chunk to the node.
    """

    def __init__(self, vocabulary: PieceVocabulary, alpha: float, chunks: pa.Array):
        self.vocabulary = vocabulary
        self.weight = alpha * vocabulary.log_probability
        data, offsets = byte_view(chunks)
        self.size = np.diff(offsets)
        self.origin = offsets[:-1] + np.arange(len(chunks))
        self.longest = np.insert(self._longest_pieces(data, offsets), offsets[:-1], -1)
        self.mass = np.zeros(len(self.longest))
        self._filter_forward()

    def sample_backward(
        self, chunk_ids: np.ndarray, rng_state: np.ndarray
    ) -> Iterator[tuple]:
        """Sample a path for each entry of `chunk_ids`, starting from the last piece.

        Yields (entry indices, piece end offsets, piece ids) at each step. The random number at a
        node is a hash of the entry's `rng_state` and the node's offset.
        """
        idx = np.arange(len(chunk_ids))
        origin = self.origin[chunk_ids]
        end = self.size[chunk_ids]
        while len(idx):
            uniform = (
                mix64(rng_state[idx] + end.view(np.uint64) * _SPLITMIX_GAMMA) >> 11
            ) * 2.0**-53
            piece = self._draw(origin + end, uniform)
            yield idx, end, piece
            end = end - self.vocabulary.length[piece]
            active = np.flatnonzero(end)
            idx = idx[active]
            origin = origin[active]
            end = end[active]

    def _longest_pieces(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        vocabulary = self.vocabulary
        longest = vocabulary.byte_piece[data]
        chunk_starts = np.repeat(offsets[:-1], self.size)
        last_pos = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        for depth in count():
            node = vocabulary.edges.get_indexer(node << 8 | data[last_pos - depth]) + 1
            piece = vocabulary.piece_at[node]
            matched = np.flatnonzero(piece >= 0)
            longest[last_pos[matched]] = piece[matched]
            active = np.flatnonzero(
                (node > 0) & (last_pos - depth > chunk_starts[last_pos])
            )
            if not len(active):
                return longest
            last_pos, node = last_pos[active], node[active]

    def _filter_forward(self) -> None:
        chunk_ids = np.arange(len(self.size))
        for offset in range(1, self.size.max() + 1):
            chunk_ids = chunk_ids[self.size[chunk_ids] >= offset]
            node = self.origin[chunk_ids] + offset
            piece = self.longest[node]
            self.mass[node] = self._mass_through(node, piece)
            while len(active := np.flatnonzero(self.vocabulary.shorter[piece] >= 0)):
                node = node[active]
                piece = self.vocabulary.shorter[piece[active]]
                self.mass[node] = np.logaddexp(
                    self.mass[node], self._mass_through(node, piece)
                )

    def _draw(self, node: np.ndarray, uniform: np.ndarray) -> np.ndarray:
        """Sample one piece ending at each node, in proportion to its share of the node's mass."""
        sampled = self.longest[node]
        idx, piece = np.arange(len(node)), sampled
        while len(idx):
            uniform = uniform - np.exp(
                self._mass_through(node, piece) - self.mass[node]
            )
            piece = self.vocabulary.shorter[piece]
            active = np.flatnonzero((uniform >= 0) & (piece >= 0))
            idx = idx[active]
            node = node[active]
            piece = piece[active]
            uniform = uniform[active]
            sampled[idx] = piece
        return sampled

    def _mass_through(self, node: np.ndarray, piece: np.ndarray) -> np.ndarray:
        return self.mass[node - self.vocabulary.length[piece]] + self.weight[piece]


def _encode(
    vocabulary: PieceVocabulary, alpha: float, texts: pa.Array, seeds: np.ndarray
) -> pa.Array:
    data, offsets = byte_view(texts)
    if vocabulary.adds_space:
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], _SPACE)
        offsets = offsets + lengths_to_offsets(non_empty)
    chunk_offsets = _find_chunk_offsets(vocabulary, data, offsets)
    n_chunks = np.diff(np.searchsorted(chunk_offsets, offsets))
    row_state = seeds.view(np.uint64) - offsets[:-1].view(np.uint64) * _SPLITMIX_GAMMA
    rng_state = (
        np.repeat(row_state, n_chunks)
        + chunk_offsets[:-1].view(np.uint64) * _SPLITMIX_GAMMA
    )

    piece_by_end = np.full(len(data), -1, np.int32)
    for start, stop in balanced_slices(chunk_offsets, 2 * _BATCH_BYTES):
        chunks = binary_array(data, chunk_offsets[start : stop + 1]).dictionary_encode()
        lattice = _Lattice(vocabulary, alpha, chunks.dictionary)
        for batch_start in range(start, stop, _SAMPLE_BATCH_SIZE):
            chunk_ids = chunks.indices.slice(
                batch_start - start, _SAMPLE_BATCH_SIZE
            ).to_numpy()
            for idx, end, piece in lattice.sample_backward(
                chunk_ids, rng_state[batch_start:]
            ):
                piece_by_end[chunk_offsets[batch_start:][idx] + end - 1] = piece
    ends = np.flatnonzero(piece_by_end >= 0)
    list_offsets = np.searchsorted(ends, offsets).astype(np.int32)
    return pa.ListArray.from_arrays(
        list_offsets, piece_by_end[ends], mask=texts.is_null()
    )


def _find_chunk_offsets(
    vocabulary: PieceVocabulary, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the offsets no piece spans, plus character-aligned splits of oversized chunks."""
    splits = np.flatnonzero(split_point_mask(data, offsets, vocabulary.may_cut))
    oversized = np.flatnonzero(np.diff(splits) > MAX_CHUNK_BYTES)
    n_extra = (splits[oversized + 1] - splits[oversized] - 1) // MAX_CHUNK_BYTES
    chunk_idx = np.repeat(oversized, n_extra)
    extra_splits = splits[chunk_idx] + MAX_CHUNK_BYTES * concat_ranges(
        np.ones_like(n_extra), n_extra
    )
    for _ in range(3):
        extra_splits -= data[extra_splits] >> 6 == 0b10
    return np.insert(splits, chunk_idx + 1, extra_splits)


def _decode(vocabulary: PieceVocabulary, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(vocabulary.length)), ids, vocabulary.unknown)
    data, offsets = byte_view(vocabulary.surfaces.take(ids))
    offsets = offsets[
        lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ]
    if vocabulary.adds_space:
        has_prefix = np.diff(offsets) > 0
        has_prefix[has_prefix] = data[offsets[:-1][has_prefix]] == _SPACE
        data = np.delete(data, offsets[:-1][has_prefix])
        offsets = offsets - lengths_to_offsets(has_prefix)
    row_idx = pa.array(
        np.arange(len(id_lists)), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
    )
    return binary_array(data, offsets).cast(pa.binary()).take(row_idx)
