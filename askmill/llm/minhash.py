"""Shingling, circulant MinHash signatures, and exact Jaccard clustering within a block of shingle sets."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from askmill.llm.execution import get_worker_cached, ranges, run_start_mask
from askmill.llm.words import extend_hashes, hash_sequences, split_words

# Shingle hashes are truncated to this many bits, which defines the domain of both permutations.
UNIVERSE_BITS = 22

_SHINGLE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings, with a Jaccard threshold of ``percent`` over shingles of ``words`` words.

    Two sets with Jaccard similarity s collide in no band with probability ``(1 - s**rows)**bands``. With
    the defaults, this false negative rate is 3 in a million at 0.8 and 7 in a billion at 0.85.
    """

    words: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 5
    seed: int = 0


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words yields one shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text to complete the shingle of a short text and stop shingles from spanning two texts.
    offsets = words.bounds[:-1] + (shingle_size - 1) * np.arange(len(texts))
    padded = np.zeros(len(words.codes) + (shingle_size - 1) * len(texts), np.uint64)
    padded[ranges(offsets, words.counts)] = words.hashes()
    shingle_counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    shingles = hash_sequences(padded, ranges(offsets, shingle_counts), shingle_size)
    sorted_shingles = map(np.sort, np.split(shingles, np.cumsum(shingle_counts))[:-1])
    return [hashes[run_start_mask(hashes)] for hashes in sorted_shingles]


def compute_signature(
    shingles: np.ndarray, coordinates: int, seed: int = 0
) -> np.ndarray:
    """Compute a circulant MinHash signature (Li and Li, 2021): coordinate k is ``min(pi(sigma(x) + k))``.

    The permutation sigma removes any structure in the set. The permutation pi is shifted by one position
    per coordinate, so a shingle's values are contiguous in memory and can be read as a single slice.
    """
    sigma, pi_windows = get_worker_cached(_build_permutations, coordinates, seed)
    indices = sigma[(shingles >> np.uint64(64 - UNIVERSE_BITS)).astype(np.int64)]
    signature = np.full(coordinates, 1 << UNIVERSE_BITS, np.int32)
    for start in range(0, len(indices), _SHINGLE_BATCH_SIZE):
        np.minimum(
            signature,
            pi_windows[indices[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0),
            out=signature,
        )
    return signature


def compute_band_keys(
    sets: list[np.ndarray], similarity: SimilarityConfig
) -> np.ndarray:
    """Return one LSH bucket key per set and band. The band index is hashed in to keep the bands distinct."""
    signatures = np.array(
        [
            compute_signature(
                hashes, similarity.bands * similarity.rows, similarity.seed
            )
            for hashes in sets
        ]
    )
    bands = signatures.reshape(len(sets), similarity.bands, similarity.rows).astype(
        np.uint64
    )
    keys = extend_hashes(
        np.zeros(bands.shape[:2], np.uint64),
        np.arange(1, similarity.bands + 1, dtype=np.uint64),
    )
    for row in range(similarity.rows):
        keys = extend_hashes(keys, bands[:, :, row])
    return keys.view(np.int64)


def cluster_similar_sets(
    sets: list[np.ndarray], band_keys: np.ndarray, percent: int
) -> np.ndarray:
    """Label each set with the lowest index in its cluster. Linked sets share a band key and meet the Jaccard threshold.

    Sets already in the same cluster are not compared, so a cluster of near duplicates takes linear time.
    """
    sizes = np.array([len(hashes) for hashes in sets])
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    # A shingle that occurs in only one set cannot contribute to any intersection.
    is_shared = doc_freqs[shingle_ids] > 1
    shared_ids = shingle_ids[is_shared]
    shared_counts = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)
    offsets = np.cumsum(shared_counts) - shared_counts

    labels = np.arange(len(sets))
    in_current_set = np.zeros(len(doc_freqs), bool)
    eligible = np.flatnonzero(100 * shared_counts >= percent * sizes)
    for i, current in enumerate(eligible):
        candidates = eligible[i + 1 :]
        candidates = candidates[labels[candidates] != labels[current]]
        candidates = candidates[
            (band_keys[candidates] == band_keys[current]).any(axis=1)
        ]
        max_overlap = np.minimum(shared_counts[candidates], shared_counts[current])
        candidates = candidates[
            100 * max_overlap
            >= percent * (sizes[candidates] + sizes[current] - max_overlap)
        ]
        if not len(candidates):
            continue
        current_ids = shared_ids[
            offsets[current] : offsets[current] + shared_counts[current]
        ]
        counts = shared_counts[candidates]
        in_current_set[current_ids] = True
        overlap = np.add.reduceat(
            in_current_set[shared_ids[ranges(offsets[candidates], counts)]],
            np.cumsum(counts) - counts,
            dtype=np.int64,
        )
        in_current_set[current_ids] = False
        to_merge = np.append(
            labels[
                candidates[
                    100 * overlap
                    >= percent * (sizes[candidates] + sizes[current] - overlap)
                ]
            ],
            labels[current],
        )
        labels[np.isin(labels, to_merge)] = to_merge.min()
    return labels


def _build_permutations(coordinates: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the permutation sigma and the circular sliding windows of length ``coordinates`` over pi."""
    rng = np.random.default_rng(seed)
    sigma, pi = (rng.permutation(1 << UNIVERSE_BITS).astype(np.int32) for _ in range(2))
    return sigma, sliding_window_view(
        np.concatenate([pi, pi[: coordinates - 1]]), coordinates
    )
