"""Extract suffixes from a batch of texts, partition them by prefix, and find a group's full-depth tree nodes.

Suffixes start at word boundaries and are truncated to a fixed depth. Each word is encoded as one byte of
its hash, which keeps suffixes cheap to shuffle. A 64-bit checksum of the full path, treated as one more
symbol, separates suffixes whose one-byte hashes collide.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from askmill.llm.execution import ranges, run_start_mask
from askmill.llm.words import HASH_MULTIPLIER, extend_hashes, hash_words

CHECK_BYTES = 8

# Caps the frequent-prefix bitmap at 32 MB.
_MAX_BITMAP_BITS = 25

# Sized so that a chunk's word hashes fit in the per-core CPU cache.
_PATHS_PER_CHUNK = 4096


@dataclass(frozen=True)
class Suffixes:
    """Suffixes of at least ``depth`` words, stored as start offsets and text indices (``owners``)."""

    word_hashes: np.ndarray
    starts: np.ndarray
    owners: np.ndarray
    text_starts: np.ndarray
    depth: int

    @classmethod
    def of(cls, texts: pa.Array, depth: int) -> "Suffixes":
        hashes, offsets = hash_words(texts)
        counts = np.maximum(np.diff(offsets) - depth + 1, 0)
        text_indices = np.repeat(np.arange(len(texts), dtype=np.int32), counts)
        return cls(hashes, ranges(offsets[:-1], counts), text_indices, offsets, depth)

    def select(self, indices: np.ndarray) -> "Suffixes":
        return Suffixes(
            self.word_hashes,
            self.starts[indices],
            self.owners[indices],
            self.text_starts,
            self.depth,
        )

    def every(self, stride: int, start_offsets: np.ndarray) -> "Suffixes":
        """Sample every ``stride``-th suffix of each text from its start offset, which must be less than ``stride``."""
        boundaries = np.searchsorted(
            self.owners, np.arange(len(start_offsets) + 1, dtype=self.owners.dtype)
        )
        counts = (np.diff(boundaries) - start_offsets + stride - 1) // stride
        return self.select(
            np.repeat(boundaries[:-1] + start_offsets, counts)
            + stride * ranges(np.zeros_like(counts), counts)
        )

    def positions(self) -> np.ndarray:
        """Return the word offset of each suffix within its text."""
        return self.starts - self.text_starts[self.owners]

    def all_prefixes(self) -> np.ndarray:
        """Return the hashes of every suffix's prefixes of 1 to ``depth`` words."""
        hashes = [self._first_words()]
        for step in range(1, self.depth):
            hashes.append(
                extend_hashes(hashes[-1], self.word_hashes[step:][self.starts])
            )
        return np.concatenate(hashes)

    def shortest_rare_prefixes(
        self, frequent: "FrequentPrefixes"
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each suffix's shortest infrequent prefix, and the indices of suffixes that have none."""
        hashes = self._first_words()
        active_indices = np.flatnonzero(frequent.contain(hashes))
        for step in range(1, self.depth):
            extended = hashes[active_indices] = extend_hashes(
                hashes[active_indices],
                self.word_hashes[step:][self.starts[active_indices]],
            )
            active_indices = active_indices.compress(frequent.contain(extended))
        return hashes, active_indices

    def paths(self) -> np.ndarray:
        """Encode each suffix as a row of bytes: one symbol per word, followed by the checksum."""
        paths = np.empty((len(self.starts), self.depth + CHECK_BYTES), np.uint8)
        # The checksum is a polynomial hash over the word hashes, which are already well mixed.
        powers = np.cumprod(np.full(self.depth, HASH_MULTIPLIER))
        for chunk_start in range(0, len(self.starts), _PATHS_PER_CHUNK):
            rows = slice(chunk_start, chunk_start + _PATHS_PER_CHUNK)
            windows = sliding_window_view(self.word_hashes, self.depth)[
                self.starts[rows]
            ]
            paths[rows, : self.depth] = windows
            paths[rows, self.depth :] = (
                (windows @ powers).view(np.uint8).reshape(-1, CHECK_BYTES)
            )
        return paths

    def _first_words(self) -> np.ndarray:
        """Return the one-word prefix hashes. They differ from the raw word hashes so that word order matters."""
        hashes = self.word_hashes[self.starts]
        hashes *= HASH_MULTIPLIER
        return hashes


class FrequentPrefixes:
    """A bitmap of prefix hashes. A false positive only causes a prefix to be extended unnecessarily."""

    def __init__(self, hashes: np.ndarray):
        self.shift = np.uint64(
            64 - min(max(16, (64 * len(hashes)).bit_length()), _MAX_BITMAP_BITS)
        )
        self.bits = np.zeros(1 << 64 - int(self.shift), bool)
        self.bits[hashes >> self.shift] = True

    def contain(self, hashes: np.ndarray) -> np.ndarray:
        return self.bits.take((hashes >> self.shift).view(np.int64))


def find_full_depth_nodes(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find the full-depth internal nodes in the tree of ``paths``, as ``(leaf indices, node id of each leaf)``.

    The tree is built top-down, several levels at a time: the leaves under each internal node are sorted
    by their next symbols, and each run of two or more becomes a child that is expanded in turn. Singleton
    leaves are pruned, so most of the work happens near the root.
    """
    leaves = np.arange(len(paths))
    nodes = np.zeros(len(paths), np.uint64)
    depth = 0
    while depth < paths.shape[1] and len(leaves):
        # Pack the node id and as many symbols as fit into one 64-bit sort key.
        levels = min((64 - int(nodes[-1]).bit_length()) // 8, 7, paths.shape[1] - depth)
        labels = np.zeros((len(leaves), 8), np.uint8)
        labels[:, 8 - levels :] = paths[leaves, depth : depth + levels]
        keys = nodes << np.uint64(8 * levels) | labels.view(">u8").ravel()
        order = np.argsort(keys)
        is_run_start = run_start_mask(keys[order])
        has_duplicate = ~(is_run_start & np.append(is_run_start[1:], True))
        leaves = leaves[order[has_duplicate]]
        nodes = np.cumsum(is_run_start[has_duplicate], dtype=np.uint64)
        depth = depth + levels
    return leaves, nodes


def find_repeated_leaves(paths: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return the indices of leaves that share a full-depth node with a leaf from a document with a smaller id."""
    leaves, nodes = find_full_depth_nodes(paths)
    if not len(leaves):
        return leaves
    run_starts = np.flatnonzero(run_start_mask(nodes))
    min_doc_ids = np.repeat(
        np.minimum.reduceat(doc_ids[leaves], run_starts),
        np.diff(run_starts, append=len(leaves)),
    )
    return leaves[doc_ids[leaves] > min_doc_ids]
