"""Match a batch of texts against a batch of benchmark items using q-gram filtering and banded alignment.

Texts are lowercased before comparison, and each run of non-alphanumeric characters is collapsed to a
single space. Every window of an item is searched for, so partial quotations are also found.

By the q-gram lemma, a window of m characters that occurs with at most k edits shares at least
``m + 1 - q * (k + 1)`` q-grams with that occurrence, and all of them lie on k + 1 adjacent diagonals.
Shared q-grams are counted in bands of twice that width that overlap by half, so no occurrence is
missed. Only the bands that reach the bound are aligned.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa

from askmill.llm.execution import ranges, run_start_mask

# Limits on the text, q-gram hits and candidate windows that a task holds in memory at once.
CHUNK_BYTES = 2**19
MAX_HITS = 500_000
MAX_ALIGNMENTS = 4_000

# Filter bits per q-gram. The total size is capped at 2**MAX_FILTER_BITS bits (64 MB).
FILTER_BITS_PER_GRAM = 64
MAX_FILTER_BITS = 29

_SPACE = ord(" ")
_BOUNDARY = 0


@dataclass(frozen=True)
class MatchTolerance:
    """Fuzzy match thresholds: any ``window`` characters of an item match with up to ``error_rate`` of them edited.

    An item shorter than ``window`` is a single window. Items under ``min_length`` characters must match exactly,
    on word boundaries; with fewer than ``min_words`` words, such a match may be coincidental and is inconclusive.
    """

    window: int = 80
    error_rate: float = 0.08
    min_length: int = 30
    min_words: int = 4
    q: int = 9

    def __post_init__(self):
        if (
            self.min_length > self.window
            or self.sample_bound(np.arange(self.min_length, self.window + 2)).min() < 1
        ):
            raise ValueError(
                "With these settings a match need share no q-gram; lower q or the error rate."
            )

    @property
    def band(self) -> int:
        """The maximum number of diagonals that a match can span."""
        return int(self.edits(np.array(self.window))) + 1

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        return (lengths * self.error_rate + 1e-9).astype(np.int64)

    def bound(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum number of q-grams that windows of these lengths share with any match."""
        return lengths + 1 - self.q * (self.edits(lengths) + 1)

    def sample_bound(self, lengths: np.ndarray) -> np.ndarray:
        """Return the bound when sampling every q-th q-gram of an item. Samples are disjoint, so an edit affects one."""
        samples_per_window = (
            np.where(lengths > self.window, self.window - self.q + 1, lengths) // self.q
        )
        return samples_per_window - self.edits(np.minimum(lengths, self.window))


@dataclass(frozen=True)
class Folded:
    """Normalized texts, concatenated with a boundary marker around each, and each character's original offset."""

    characters: np.ndarray
    origins: np.ndarray
    boundaries: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Folded":
        text_list = texts.to_pylist()
        characters = _build_case_fold_table()[
            np.frombuffer(" ".join(["", *text_list, ""]).encode("utf-32-le"), np.uint32)
        ]
        characters[np.cumsum([0, *(len(text) + 1 for text in text_list)])] = _BOUNDARY
        keep_mask = characters != _SPACE
        keep_mask[1:] |= characters[:-1] > _SPACE
        characters = characters[keep_mask]
        return cls(
            characters,
            np.flatnonzero(keep_mask),
            np.flatnonzero(characters == _BOUNDARY),
        )

    @property
    def starts(self) -> np.ndarray:
        return self.boundaries[:-1] + 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each normalized text, excluding any trailing space."""
        return (
            self.boundaries[1:]
            - self.starts
            - (self.characters[self.boundaries[1:] - 1] == _SPACE)
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.boundaries, positions, "right") - 1

    def spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map normalized character spans to code point offsets in their original texts."""
        text_starts = self.origins[self.boundaries[self.owners(starts)]] + 1
        return (
            self.origins[starts] - text_starts,
            self.origins[ends - 1] + 1 - text_starts,
        )

    def grams(self, length: int) -> np.ndarray:
        """Return a 32-bit hash of the ``length`` characters at each position. Collisions only add false positives."""
        hashes = np.zeros(max(len(self.characters) - length + 1, 0), np.uint32)
        for offset in range(length):
            hashes += self.characters[offset : offset + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
        return hashes

    def as_text(self) -> str:
        return self.characters.tobytes().decode("utf-32-le")


class GramFilter:
    """A single-hash Bloom filter of q-gram hashes, sized for ``num_grams`` entries."""

    def __init__(self, num_grams: int):
        self.shift = 32 - min(
            max((num_grams * FILTER_BITS_PER_GRAM).bit_length(), 6), MAX_FILTER_BITS
        )
        self.words = np.zeros(1 << 27 - self.shift, np.uint32)

    def add(self, hashes: np.ndarray) -> None:
        slots = hashes >> self.shift
        np.bitwise_or.at(self.words, slots >> 5, np.uint32(1) << (slots & 31))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        slots = hashes >> self.shift
        return np.flatnonzero(
            (self.words.take(slots >> 5) >> (slots & 31) & 1).astype(bool)
        )


class ItemIndex:
    """An inverted q-gram index over benchmark items and their windows. Uses about 40 bytes per item character."""

    def __init__(self, texts: pa.Array, tolerance: MatchTolerance):
        items = Folded.of(texts)
        self.tolerance = tolerance
        self.band = tolerance.band
        self.characters = items.characters
        self.starts = items.starts
        lengths = items.lengths

        self.short_items = ahocorasick.Automaton()
        text = items.as_text()
        self.is_conclusive = lengths >= tolerance.min_length
        for item in np.flatnonzero((lengths > 0) & ~self.is_conclusive).tolist():
            item_text = text[self.starts[item] : self.starts[item] + lengths[item]]
            self.short_items.add_word(
                item_text,
                (len(item_text), *self.short_items.get(item_text, [0])[1:], item),
            )
            self.is_conclusive[item], lengths[item] = (
                len(item_text.split()) >= tolerance.min_words,
                0,
            )
        self.short_items.make_automaton()

        self.window_lengths = np.minimum(lengths, tolerance.window)
        self.last_windows = lengths - self.window_lengths
        self.bounds = tolerance.bound(self.window_lengths)
        counts = np.maximum(lengths - tolerance.q + 1, 0)
        positions = ranges(self.starts, counts)
        hashes = items.grams(tolerance.q)[positions]
        order = np.argsort(hashes, kind="stable")
        self.gram_items = np.repeat(np.arange(len(lengths), dtype=np.int32), counts)[
            order
        ]
        self.gram_offsets = (positions[order] - self.starts[self.gram_items]).astype(
            np.int32
        )
        self.hashes, self.first_gram, self.gram_counts = np.unique(
            hashes[order], return_index=True, return_counts=True
        )
        self.present = GramFilter(len(self.hashes))
        self.present.add(self.hashes)

    def matches(self, texts: pa.Array) -> np.ndarray:
        """Return rows ``(text, item, start, end, edits)``, with one column per run of overlapping matched windows."""
        folded = Folded.of(texts)
        match_batches = [self._exact_matches(folded)]
        for candidates in self._candidates(folded):
            for batch_start in range(0, candidates.shape[1], MAX_ALIGNMENTS):
                aligned = self._align(
                    folded.characters,
                    *candidates[:, batch_start : batch_start + MAX_ALIGNMENTS],
                )
                match_batches.append(_merge_overlaps(aligned))
        items, starts, ends, edits = _merge_overlaps(np.hstack(match_batches))
        return np.stack(
            [folded.owners(starts), items, *folded.spans(starts, ends), edits]
        )

    def _exact_matches(self, folded: Folded) -> np.ndarray:
        """Return columns ``(item, start, end, 0)`` for short items that match exactly on word boundaries."""
        matches = []
        text = folded.as_text() if len(self.short_items) else ""
        for last_index, (length, *items) in self.short_items.iter(text) if text else ():
            if text[last_index - length] <= " " and text[last_index + 1] <= " ":
                matches += [
                    (item, last_index + 1 - length, last_index + 1, 0) for item in items
                ]
        return np.array(matches, np.int64).reshape(-1, 4).T

    def _candidates(self, folded: Folded) -> Iterator[np.ndarray]:
        """Yield columns ``(item, window offset, first diagonal of the band)`` that meet the q-gram lemma's bound."""
        hashes = folded.grams(self.tolerance.q)
        positions = self.present.find(hashes)
        gram_ids = np.minimum(
            np.searchsorted(self.hashes, hashes[positions]), len(self.hashes) - 1
        )
        is_indexed = self.hashes[gram_ids] == hashes[positions]
        positions = positions[is_indexed]
        gram_ids = gram_ids[is_indexed]

        # Count hits one chunk of text at a time. Chunks overlap by a full window plus its band.
        chunk_ends = np.flatnonzero(
            run_start_mask(np.cumsum(self.gram_counts[gram_ids]) // MAX_HITS)
        )[1:]
        start = 0
        for end in [*chunk_ends.tolist(), len(positions)] if len(positions) else []:
            overlap_end = np.searchsorted(
                positions, positions[end - 1] + self.tolerance.window + 2 * self.band
            )
            yield self._count_bands(
                positions[start:overlap_end], gram_ids[start:overlap_end]
            )
            start = end

    def _count_bands(self, positions: np.ndarray, gram_ids: np.ndarray) -> np.ndarray:
        counts = self.gram_counts[gram_ids]
        hits = ranges(self.first_gram[gram_ids], counts)
        items = self.gram_items[hits].astype(np.int64)
        offsets = self.gram_offsets[hits]
        # Each key packs an item and a half-band index. Diagonals can be negative, so the index is biased by 2**32.
        half_band_keys = (
            (items << 33)
            + (np.repeat(positions, counts) - offsets) // self.band
            + (1 << 32)
        )
        order = np.argsort(half_band_keys)
        half_band_keys = half_band_keys[order]
        offsets = offsets[order]

        starts = np.flatnonzero(run_start_mask(half_band_keys))
        bands = half_band_keys[starts]
        ends = np.searchsorted(half_band_keys, bands + 2)
        meets_bound = ends - starts >= self.bounds[bands >> 33]
        candidates = [np.empty((3, 0), np.int64)]
        for band, start, end in zip(
            bands[meets_bound].tolist(),
            starts[meets_bound].tolist(),
            ends[meets_bound].tolist(),
        ):
            item = band >> 33
            diagonal = ((band & (1 << 33) - 1) - (1 << 32)) * self.band
            windows = self._windows_meeting_bound(item, np.sort(offsets[start:end]))
            # Edits before the first shared q-gram can shift the alignment into the previous half-band.
            candidates.append(
                np.stack(np.broadcast_arrays(item, windows, diagonal - self.band))
            )
        return np.hstack(candidates)

    def _windows_meeting_bound(self, item: int, hit_offsets: np.ndarray) -> np.ndarray:
        last_gram = self.window_lengths[item] - self.tolerance.q
        windows = np.arange(
            max(hit_offsets[0] - last_gram, 0),
            min(hit_offsets[-1], self.last_windows[item]) + 1,
        )
        hit_counts = np.searchsorted(
            hit_offsets, windows + last_gram, "right"
        ) - np.searchsorted(hit_offsets, windows)
        return windows[hit_counts >= self.bounds[item]]

    def _align(
        self,
        text: np.ndarray,
        items: np.ndarray,
        windows: np.ndarray,
        diagonals: np.ndarray,
    ) -> np.ndarray:
        """Return columns ``(item, start, end, edits)`` for the windows that align within their bands.

        The edit distance matrix is computed one row at a time, vectorized across candidates. Each cell
        stores its edit count in the high bits and its alignment's start column in the low bits.
        """
        width = 3 * self.band
        lengths = self.window_lengths[items]
        band_starts = diagonals + windows
        edit_cost = np.int32(1 << width.bit_length())
        text_chars = text.take(
            band_starts + np.arange(lengths.max() + width)[:, None], mode="clip"
        )
        # Crossing a text boundary costs more than the maximum edit budget.
        costs = edit_cost * np.where(
            text_chars == _BOUNDARY, np.int32(1 + self.band), np.int32(1)
        )
        cells = np.tile(np.arange(width, dtype=np.int32)[:, None], len(items))
        best_cell = np.zeros_like(items)
        best_column = np.zeros_like(items)
        for row in range(lengths.max()):
            item_chars = self.characters.take(
                self.starts[items] + windows + row, mode="clip"
            )
            prev_cells = cells
            cells = cells + costs[row : row + width] * (
                text_chars[row : row + width] != item_chars
            )
            np.minimum(cells[:-1], prev_cells[1:] + edit_cost, out=cells[:-1])
            for column in range(1, width):
                np.minimum(
                    cells[column],
                    cells[column - 1] + costs[row + column],
                    out=cells[column],
                )
            if (done := lengths == row + 1).any():
                best_cell[done], best_column[done] = cells[:, done].min(axis=0), cells[
                    :, done
                ].argmin(axis=0)
        alignments = np.stack(
            [
                items,
                band_starts + best_cell % edit_cost,
                band_starts + lengths + best_column,
                best_cell // edit_cost,
            ]
        )
        return alignments[:, alignments[3] <= self.tolerance.edits(lengths)]


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a lookup table mapping alphanumeric code points to lowercase and all others to a space."""
    chars = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(char.lower()[0]) if char.isalnum() else _SPACE for char in chars),
        np.uint32,
    )


def _merge_overlaps(matches: np.ndarray) -> np.ndarray:
    """Merge overlapping matches of the same item, given as columns ``(item, start, end, edits)``."""
    if not matches.size:
        return matches
    items, starts, ends, edits = matches[:, np.lexsort((matches[1], matches[0]))]
    running_max_end = np.maximum.accumulate((items << 32) + ends)
    run_starts = np.flatnonzero(
        np.append(True, (items[1:] << 32) + starts[1:] > running_max_end[:-1])
    )
    return np.stack(
        [
            items[run_starts],
            starts[run_starts],
            np.maximum.reduceat(ends, run_starts),
            np.minimum.reduceat(edits, run_starts),
        ]
    )
