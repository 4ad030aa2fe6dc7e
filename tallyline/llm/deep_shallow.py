"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) within a single task.

Multikey quicksort orders the suffixes by their first bytes. Each group that still ties goes into a
blind trie, which stores only the bits at which its members branch, so a long common prefix is
compared once per insertion attempt rather than at every level. Each step is vectorized across
all groups.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyline.llm.buffers import duplicate_mask, run_starts

SHALLOW_BYTES = 16

_COMPARE_BATCH_SIZE = 4096
_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


def sort_suffixes(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by bucket, then by their first `lengths` bytes.

    Suffixes in the same bucket must have the same length. Returns the suffix array, as indices
    into `starts`, and a mask of the entries that differ from the previous entry.
    """
    order = np.argsort(buckets, kind="stable")
    is_start = run_starts(buckets[order])
    if is_start.all():
        return order, is_start
    text = np.concatenate([text, np.zeros(lengths.max() + 8, np.uint8)])
    _multikey_quicksort(
        text, starts, order, is_start, min(SHALLOW_BYTES, lengths.min())
    )

    tied_idx = np.flatnonzero(duplicate_mask(is_start))
    if len(tied_idx):
        tied = order[tied_idx]
        ranks = _BlindTries(
            text, starts[tied], lengths[tied], is_start[tied_idx]
        ).ranks()
        sort_idx = np.argsort(ranks, kind="stable")
        order[tied_idx], is_start[tied_idx] = tied[sort_idx], run_starts(
            ranks[sort_idx]
        )
    return order, is_start


def _multikey_quicksort(
    text: np.ndarray,
    starts: np.ndarray,
    order: np.ndarray,
    is_start: np.ndarray,
    max_depth: int,
) -> None:
    """Refine `order` and `is_start` in place, using 8-byte keys that end within `max_depth`."""
    keys = np.ndarray(len(text) - 7, ">u8", text, strides=1)
    rng = np.random.default_rng(0)
    active = np.flatnonzero(duplicate_mask(is_start) & (max_depth >= 8))
    depth = np.zeros(len(active), np.int64)
    while len(active):
        group_starts = np.flatnonzero(is_start[active])
        sizes = np.diff(group_starts, append=len(active))
        suffixes = order[active]
        key = keys[starts[suffixes] + depth].astype(np.uint64)
        pivot = np.repeat(key[group_starts + rng.integers(sizes)], sizes)
        partition = np.repeat(3 * group_starts, sizes) + (key >= pivot) + (key > pivot)
        sort_idx = np.argsort(partition, kind="stable")
        is_partition_start = run_starts(partition[sort_idx])
        order[active], is_start[active] = suffixes[sort_idx], is_partition_start
        depth = (depth + 8 * (key == pivot))[sort_idx]
        unsorted = duplicate_mask(is_partition_start) & (depth + 8 <= max_depth)
        active, depth = active[unsorted], depth[unsorted]


class _BlindTries:
    """One binary blind trie per group of suffixes; `is_start` marks each group's first suffix.

    Inserting suffix i creates leaf `~i` and internal node `i`, which tests bit `branch[i]` and
    stores its children in slots `2i` and `2i + 1` of `child`. The root slots come last.
    """

    def __init__(
        self,
        text: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        is_start: np.ndarray,
    ):
        self.text = text
        self.starts = starts
        self.lengths = lengths
        n = len(starts)
        self.root = 2 * n + np.cumsum(is_start) - 1
        self.child = np.concatenate(
            [np.zeros(2 * n, np.int64), ~np.flatnonzero(is_start)]
        )
        self.branch = np.zeros(n, np.int64)
        self.leaf = np.arange(n)
        pending = np.flatnonzero(~is_start)
        while len(pending):
            pending = self._insert(pending)

    def ranks(self) -> np.ndarray:
        """Return the rank of each suffix's leaf in a left-to-right traversal of all tries."""
        frontier = self.child[2 * len(self.leaf) :]
        while len(internal := np.flatnonzero(frontier >= 0)):
            nodes = frontier[internal]
            frontier = np.insert(frontier, internal, self.child[2 * nodes])
            frontier[internal + np.arange(1, len(internal) + 1)] = self.child[
                2 * nodes + 1
            ]
        rank = np.zeros(len(self.leaf), np.int64)
        rank[~frontier] = np.arange(len(frontier))
        return rank[self.leaf]

    def _insert(self, suffixes: np.ndarray) -> np.ndarray:
        """Insert the suffixes and return those to retry after a conflict on the same edge."""
        n_bits = 8 * self.lengths[suffixes]
        leaves = ~self.child[self._descend(suffixes, n_bits)]
        mismatch = self._first_mismatch(suffixes, leaves)
        is_equal = mismatch >= n_bits
        self.leaf[suffixes[is_equal]] = leaves[is_equal]

        suffixes = suffixes[~is_equal]
        mismatch = mismatch[~is_equal]
        slots, first = np.unique(self._descend(suffixes, mismatch), return_index=True)
        new_nodes = suffixes[first]
        side = self._bit(suffixes[first], mismatch[first])
        self.branch[new_nodes] = mismatch[first]
        self.child[2 * new_nodes + side] = ~new_nodes
        self.child[2 * new_nodes + 1 - side] = self.child[slots]
        self.child[slots] = new_nodes
        return np.delete(suffixes, first)

    def _descend(self, suffixes: np.ndarray, stop_bit: np.ndarray) -> np.ndarray:
        """Return the slot each suffix reaches using only the branching bits before `stop_bit`."""
        slots = self.root[suffixes]
        active = np.arange(len(suffixes))
        while len(active):
            nodes = self.child[slots[active]]
            can_descend = (nodes >= 0) & (self.branch[nodes] < stop_bit[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            slots[active] = 2 * nodes + self._bit(suffixes[active], self.branch[nodes])
        return slots

    def _bit(self, suffixes: np.ndarray, bit_idx: np.ndarray) -> np.ndarray:
        return (
            self.text[self.starts[suffixes] + (bit_idx >> 3)] >> (7 - (bit_idx & 7)) & 1
        )

    def _first_mismatch(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's first differing bit, or a position past its end if they are equal."""
        width = self.lengths.max()
        strings = sliding_window_view(self.text, width)
        bits = np.zeros(len(left), np.int64)
        for start in range(0, len(left), _COMPARE_BATCH_SIZE):
            batch = slice(start, start + _COMPARE_BATCH_SIZE)
            diff = (
                strings[self.starts[left[batch]]] ^ strings[self.starts[right[batch]]]
            )
            byte_idx = (diff != 0).argmax(axis=1)
            byte = diff[np.arange(len(byte_idx)), byte_idx]
            bits[batch] = np.where(byte, 8 * byte_idx + _LEADING_ZEROS[byte], 8 * width)
        return bits
