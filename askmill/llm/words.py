"""Split batches of text into word arrays, so that work can be done once per distinct word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from askmill.llm.execution import chunk_slices

# An odd constant with well-distributed bits (2**64 divided by the golden ratio).
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# The shifts and multipliers of SplitMix64's finalizer (Steele, Lea and Flood, 2014).
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_MIX_LAST_SHIFT = 31

# Hashing is vectorized, eight bytes per step, for words up to this size. The rare longer ones are hashed individually.
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Sized so that a chunk's intermediate arrays fit in the per-core CPU cache.
_HASH_CHUNK_BYTES = 2**17


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words: word ``i`` is ``vocabulary[codes[i]]``; text ``t`` spans ``bounds[t]:bounds[t + 1]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        distinct_words = self.vocabulary.cast(pa.binary()).to_pylist()
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )[self.codes]

    def sum_by_text(self, vocabulary_values: np.ndarray) -> np.ndarray:
        """Sum the values of each text's words, given one value per vocabulary entry."""
        prefix_sums = np.concatenate(
            [[0], np.cumsum(vocabulary_values[self.codes], dtype=np.int64)]
        )
        return np.diff(prefix_sums[self.bounds])


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on runs of ASCII whitespace (space, and tab through carriage return) and encode the words."""
    words, offsets = flatten_words(texts)
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def flatten_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words in order, and the offsets that delimit each text's words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    is_word = pc.binary_length(words).to_numpy() > 0
    if is_word.all():
        return words, offsets
    return words.filter(pa.array(is_word)), offsets - np.searchsorted(
        np.flatnonzero(~is_word), offsets
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word from ``flatten_words``, stable across batches, and the same offsets.

    Individual words are not copied, and texts are processed in small chunks so that the arrays stay in the CPU cache.
    """
    chunk_results = [
        _hash_in_place(texts[chunk].cast(pa.binary()).to_pylist())
        for chunk in chunk_slices(texts, _HASH_CHUNK_BYTES)
    ]
    hashes, counts = map(np.concatenate, zip(*chunk_results))
    return hashes, np.append(0, np.cumsum(counts))


def _hash_in_place(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes and the number of words in each text."""
    joined = b" ".join([b"", *texts, b" " * 8])
    data = np.frombuffer(joined, np.uint8)
    is_space = (data == ord(" ")) | (
        data - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
    )
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[0::2] + 1
    lengths = boundaries[1::2] - boundaries[0::2]
    # Overlapping view: element i holds the eight bytes starting at offset i.
    lanes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    hashes = _mix_bits(
        (lengths.view(np.uint64) * HASH_MULTIPLIER)
        ^ (lanes[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = _mix_bits(
            hashes[pending]
            ^ (
                lanes[starts[pending] + offset]
                & _LOW_BYTE_MASKS.take(remaining, mode="clip")
            )
        )
        pending = pending[remaining > 8]
    spans = zip(starts[pending].tolist(), lengths[pending].tolist())
    hashes[pending] = [
        xxhash.xxh3_64_intdigest(joined[start : start + length])
        for start, length in spans
    ]
    text_ends = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)
    return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer in place, so that every output bit depends on every input bit."""
    for shift, multiplier in _MIX_STEPS:
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(_MIX_LAST_SHIFT)
    return values


def extend_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Extend each sequence hash by one word. The empty sequence hashes to 0."""
    hashes = prefix_hashes ^ word_hashes
    hashes *= HASH_MULTIPLIER
    hashes ^= hashes >> np.uint64(32)
    return hashes


def hash_sequences(
    word_hashes: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Hash the n-gram of ``length`` words at each start index."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = extend_hashes(hashes, word_hashes[offset:][starts])
    return hashes


def matches(words: pa.Array, pattern: str) -> np.ndarray:
    """Return a boolean mask of the words that contain a regex match."""
    return pc.match_substring_regex(words, pattern).to_numpy(zero_copy_only=False)


def count_matches(words: pa.Array, pattern: str) -> np.ndarray:
    """Count the regex matches in each word."""
    return pc.count_substring_regex(words, pattern).to_numpy()


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.FixedSizeListArray.from_arrays(
        pa.array(matrix.ravel()), matrix.shape[1]
    ).cast(pa.list_(pa.float64()))
