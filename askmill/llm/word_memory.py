"""A fixed-size, per-worker cache from words to token ids, with batched lookups."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from askmill.llm.words import extend_hashes

# A slot holds a word and its ids, each zero-padded and followed by a length byte. Longer entries are not cached.
_WORD_BYTES, _IDS_BYTES = 24, 40
_SLOT_DTYPE = np.dtype((np.void, _WORD_BYTES + _IDS_BYTES))


class WordCache:
    """A direct-mapped cache with ``2**slot_bits`` slots of 64 bytes, a third of the memory a dict would use.

    Eviction is second-chance: an entry that has had a cache hit survives the next collision on its slot.
    """

    def __init__(self, slot_bits: int):
        self._shift = np.uint64(64 - slot_bits)
        self._slots = np.zeros(1 << slot_bits, _SLOT_DTYPE)
        self._reused = np.zeros(1 << slot_bits, bool)

    def ids_of(
        self, words: pa.Array, encode: Callable[[np.ndarray], Sequence[bytes]]
    ) -> pa.Array:
        """Return the token ids of distinct words, calling ``encode`` on cache misses. Both arrays are large binary."""
        keys, key_fits = _pad_values(words, _WORD_BYTES)
        hashes = np.zeros(len(words), np.uint64)
        for lane in keys.view(np.uint64).T:
            hashes = extend_hashes(hashes, lane)
        slot_indices = (hashes >> self._shift).view(np.int64)
        slots = (
            self._slots[slot_indices].view(np.uint8).reshape(-1, _SLOT_DTYPE.itemsize)
        )
        is_hit = key_fits & (
            slots[:, :_WORD_BYTES].view(np.uint64) == keys.view(np.uint64)
        ).all(axis=1)
        misses = np.flatnonzero(~is_hit)
        encoded = pa.array(
            encode(words.take(misses).to_numpy(zero_copy_only=False)), pa.large_binary()
        )

        ids, ids_fit = _pad_values(encoded, _IDS_BYTES)
        self._reused[slot_indices[is_hit]] = True
        should_cache = key_fits[misses] & ids_fit & ~self._reused[slot_indices[misses]]
        self._reused[slot_indices[misses]] = False
        self._slots[slot_indices[misses[should_cache]]] = (
            np.hstack([keys[misses[should_cache]], ids[should_cache]])
            .view(_SLOT_DTYPE)
            .ravel()
        )

        order = np.cumsum(is_hit) - 1
        order[misses] = np.arange(len(words) - len(misses), len(words))
        return pa.concat_arrays(
            [_unpad_values(slots[is_hit, _WORD_BYTES:]), encoded]
        ).take(order)


def _pad_values(values: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded byte row per value, ending in a length byte, and a mask of the values that fit."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    lengths = np.minimum(np.diff(offsets), width).astype(np.uint8)
    padded = sliding_window_view(
        np.append(np.frombuffer(data, np.uint8), np.zeros(width, np.uint8)), width
    )[offsets[:-1]]
    padded *= np.arange(width, dtype=np.uint8) < lengths[:, None]
    padded[:, -1] = lengths
    return padded, lengths < width


def _unpad_values(padded: np.ndarray) -> pa.Array:
    lengths = padded[:, -1]
    data = padded[np.arange(padded.shape[1], dtype=np.uint8) < lengths[:, None]]
    offsets = np.append(0, np.cumsum(lengths, dtype=np.int64))
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(padded),
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
