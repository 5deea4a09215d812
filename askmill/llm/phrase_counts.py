"""Compute exact counts of all frequent phrases using Rabin-Karp fingerprints.

Nearly all phrases in a corpus are rare, so they are never materialized as strings:

1. Texts are stored as *segments* (keyed by ``sheet``): bounded, dictionary-encoded runs of words in one language.
2. Each phrase in a segment is fingerprinted from polynomial prefix sums. Occurrences with equal fingerprints are
   compared word by word, and each distinct phrase is emitted as eight bytes: fingerprint, pointer and count.
3. A shuffle sums the counts by fingerprint and routes the pointers of frequent ones back to their segments.
4. Only those phrases are decoded and counted as strings.

A hash collision can therefore let a rare phrase reach the last step, but cannot change any count.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
)

from askmill.llm.execution import (
    group_batches_by_key,
    split_batches_by_key,
    map_chunks,
    pack_by_key,
    coalesce_batches,
    release_memory,
    run_start_mask,
    store,
    unpack_blocks,
    sanitize_text,
)
from askmill.llm.words import HASH_MULTIPLIER, hash_words

UNKNOWN_LANGUAGE = "und"

# Phrases never span a character in STOPS. Both STOPS and BLANKS delimit words.
STOPS, BLANKS = b".,;:!?\n\v\f\r", b" \t"

# A 64-bit sort key packs a fingerprint and a segment position; a 32-bit pointer packs a position and a count.
POSITION_BITS = 18
FINGERPRINT_BITS = 64 - POSITION_BITS
COUNT_BITS = 32 - POSITION_BITS

# Target size of a fingerprint bucket. A task holds one bucket in memory at a time.
ENTRIES_PER_BUCKET = 1_000_000

# Buckets are hash-partitioned across tasks, so many are needed to avoid skew.
MIN_BUCKETS = 256

_SEGMENT_SCHEMA = (
    "lang string, size long, vocabulary string, codes binary, reach binary"
)


@dataclass(frozen=True)
class PhraseCounts:
    """Result tables: ``phrases(lang, phrase, length, count)``, with space-joined words, and ``languages(lang, words)``."""

    phrases: DataFrame
    languages: DataFrame


def count_phrases(
    documents: DataFrame,
    min_count: int,
    max_words: int,
    sheet_words: int = 1 << POSITION_BITS,
    bucket_entries: int = ENTRIES_PER_BUCKET,
    fingerprint_bits: int = FINGERPRINT_BITS,
) -> PhraseCounts:
    """Count the phrases of 1 to ``max_words`` words that occur at least ``min_count`` times per ``lang``.

    Overlapping occurrences are counted, and A-Z are lowercased. A null text has no words, and a null ``lang``
    is treated as ``und``. The last three arguments only tune performance and do not affect the result.
    """
    if (
        not 0 < sheet_words <= 1 << POSITION_BITS
        or not 0 < max_words <= np.iinfo(np.uint8).max
    ):
        raise ValueError(
            f"A sheet has 1 to {1 << POSITION_BITS} words, and a phrase 1 to 255."
        )
    lang = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    texts = documents.select(lang.alias("lang"), sanitize_text().alias("text"))
    raw_segments = map_chunks(
        texts,
        partial(_build_segments, sheet_words=sheet_words, max_words=max_words),
        _SEGMENT_SCHEMA,
    )
    # Materialize the segments so that pointers still refer to the same words if a stage is recomputed.
    segments = store(
        raw_segments.withColumn("sheet", monotonically_increasing_id()), large_rows=True
    )
    buckets = max(
        MIN_BUCKETS,
        math.ceil((segments.agg(F.sum("size")).first()[0] or 0) / bucket_entries),
    )

    def find_frequent_pointers(length: int) -> DataFrame:
        """Process one phrase length at a time, so each shuffle frees its disk space before the next starts."""
        emit_fn = partial(
            _emit_entries, length=length, buckets=buckets, bits=fingerprint_bits
        )
        entries = segments.mapInArrow(
            emit_fn, "bucket long, entries binary, sheet long"
        )
        select_fn = partial(
            _select_frequent, min_count=min_count, portion=bucket_entries
        )
        by_bucket = entries.repartition("bucket").sortWithinPartitions("bucket")
        return store(
            by_bucket.mapInArrow(select_fn, "sheet long, pointers binary")
        ).withColumn("length", lit(length))

    pointers = reduce(
        DataFrame.union, map(find_frequent_pointers, range(1, max_words + 1))
    )
    decoded = (
        segments.drop("size", "reach")
        .unionByName(pointers, allowMissingColumns=True)
        .repartition("sheet")
        .sortWithinPartitions("sheet", asc_nulls_first("length"))
        .mapInArrow(
            _decode_phrases, "lang string, phrase string, length int, count long"
        )
    )
    phrases = decoded.groupBy("lang", "phrase", "length").agg(
        F.sum("count").alias("count")
    )
    languages = segments.groupBy("lang").agg(F.sum("size").alias("words"))
    return PhraseCounts(store(phrases.filter(col("count") >= min_count)), languages)


def compute_fingerprints(
    values: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Compute the polynomial hash (mod 2**64) of the ``length`` values at each start, using prefix sums."""
    inverse = np.uint64(pow(int(HASH_MULTIPLIER), -1, 2**64))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        values * np.cumprod(np.full(len(values), HASH_MULTIPLIER)), out=prefix_sums[1:]
    )
    return (prefix_sums[starts + length] - prefix_sums[starts]) * np.cumprod(
        np.full(len(values), inverse)
    )[starts]


def _build_segments(
    batch: pa.RecordBatch, sheet_words: int, max_words: int
) -> pa.RecordBatch:
    """Split texts into segments of ``size`` phrase start positions, plus the overlap their last phrases need.

    ``codes`` holds each word's index in ``vocabulary``, and ``reach`` the maximum phrase length at each start.
    """
    segments = []
    for lang in batch["lang"].unique():
        words, max_lengths = _split_words(
            batch["text"].filter(pc.equal(batch["lang"], lang)), max_words
        )
        for start in range(0, len(words), sheet_words):
            segment_max_lengths = max_lengths[start : start + sheet_words]
            encoded = words[
                start : start + sheet_words + max_words - 1
            ].dictionary_encode()
            dictionary = encoded.dictionary
            [vocabulary] = pc.binary_join(
                pa.ListArray.from_arrays([0, len(dictionary)], dictionary), " "
            ).to_pylist()
            codes = encoded.indices.to_numpy().astype(_code_dtype(len(dictionary)))
            segments.append(
                (
                    lang.as_py(),
                    len(segment_max_lengths),
                    vocabulary,
                    codes.tobytes(),
                    segment_max_lengths.tobytes(),
                )
            )
    types = (pa.string(), pa.int64(), pa.string(), pa.binary(), pa.binary())
    columns = [
        pa.array([segment[i] for segment in segments], dtype)
        for i, dtype in enumerate(types)
    ]
    return pa.record_batch(columns, ["lang", "size", "vocabulary", "codes", "reach"])


def _split_words(texts: pa.Array, max_words: int) -> tuple[pa.Array, np.ndarray]:
    """Return all words in order and the word count from each to the next stop character, capped at ``max_words``."""
    data = np.frombuffer(
        STOPS[:1].join([b"", *texts.cast(pa.binary()).to_pylist(), b""]).lower(),
        np.uint8,
    )
    class_table = np.zeros(256, np.uint8)
    class_table[list(BLANKS)], class_table[list(STOPS)] = 1, 2
    byte_classes = class_table.take(data)
    in_word = byte_classes == 0
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = edges[0::2]
    offsets = np.append(0, np.cumsum(edges[1::2] - edges[0::2])).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.string(),
        len(starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(data[in_word])],
    )
    words_before_stop = np.searchsorted(starts, np.flatnonzero(byte_classes == 2))
    words_until_stop = np.repeat(
        words_before_stop, np.diff(words_before_stop, prepend=0)
    ) - np.arange(len(starts))
    return words, np.minimum(words_until_stop, max_words).astype(np.uint8)


def _code_dtype(vocabulary_size: int) -> np.dtype:
    return np.min_scalar_type(vocabulary_size)


def _emit_entries(
    batches: Iterable[pa.RecordBatch], length: int, buckets: int, bits: int
) -> Iterator[pa.RecordBatch]:
    """Emit an entry per distinct phrase, grouped by segment and bucket: 32 more fingerprint bits and a pointer."""
    for segment in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        word_hashes, _ = hash_words(segment["vocabulary"])
        word_hashes ^= np.uint64(
            xxhash.xxh3_64_intdigest(segment["lang"][0].as_py().encode())
        )
        codes = unpack_blocks(segment["codes"], _code_dtype(len(word_hashes)))
        starts = np.flatnonzero(unpack_blocks(segment["reach"], np.uint8) >= length)
        fingerprints = compute_fingerprints(
            word_hashes[codes], starts, length
        ) >> np.uint64(64 - bits)
        keys = np.sort(fingerprints << np.uint64(64 - bits) | starts.view(np.uint64))
        fingerprints = (keys >> np.uint64(POSITION_BITS)).view(np.int64)
        starts = keys.view(np.int64) % (1 << POSITION_BITS)

        is_run_start = run_start_mask(fingerprints)
        duplicates = np.flatnonzero(~is_run_start)
        for offset in range(length):
            is_run_start[duplicates] |= (
                codes[starts[duplicates] + offset]
                != codes[starts[duplicates - 1] + offset]
            )
        # Split long runs so that each count fits in COUNT_BITS.
        is_run_start[:: (1 << COUNT_BITS) - 1] = True
        run_starts = np.flatnonzero(is_run_start)
        entries = (
            fingerprints[run_starts] << 32
            | starts[run_starts] << COUNT_BITS
            | np.diff(run_starts, append=len(keys))
        )
        entry_buckets = (
            fingerprints[run_starts] >> FINGERPRINT_BITS - 31
        ) * buckets >> 31
        bucket_ids, [blocks] = pack_by_key(entry_buckets, entries)
        segment_ids = pa.repeat(segment["sheet"][0], len(blocks))
        yield pa.record_batch(
            {"bucket": bucket_ids, "entries": blocks, "sheet": segment_ids}
        )
    release_memory()


def _select_frequent(
    batches: Iterable[pa.RecordBatch], min_count: int, portion: int
) -> Iterator[pa.RecordBatch]:
    """Yield the pointers of each bucket's frequent fingerprints, packed into blocks by segment.

    Buckets are read in chunks, and an entry is emitted as soon as its fingerprint is known to be
    frequent, so the entries of a phrase that occurs in every segment are never all in memory at once.
    """
    for bucket in group_batches_by_key(batches, "bucket"):
        entries = segment_ids = frequent = np.zeros(0, np.int64)
        for blocks, _ in coalesce_batches(bucket, portion * entries.itemsize):
            block_sizes = (
                pc.binary_length(blocks["entries"]).to_numpy() // entries.itemsize
            )
            entries = np.append(entries, unpack_blocks(blocks["entries"], np.int64))
            segment_ids = np.append(
                segment_ids, np.repeat(blocks["sheet"].to_numpy(), block_sizes)
            )

            order = np.argsort(entries)
            fingerprints = entries[order] >> 32
            counts = entries[order] % (1 << COUNT_BITS)
            run_starts = np.flatnonzero(run_start_mask(fingerprints))
            is_frequent = (np.add.reduceat(counts, run_starts) >= min_count) | np.isin(
                fingerprints[run_starts], frequent
            )
            frequent = np.union1d(frequent, fingerprints[run_starts[is_frequent]])
            emit_mask = np.empty(len(order), bool)
            emit_mask[order] = np.repeat(
                is_frequent, np.diff(run_starts, append=len(order))
            )

            block_segment_ids, [pointers] = pack_by_key(
                segment_ids[emit_mask], entries[emit_mask].astype(np.uint32)
            )
            yield pa.record_batch({"sheet": block_segment_ids, "pointers": pointers})
            entries = entries[~emit_mask]
            segment_ids = segment_ids[~emit_mask]
    release_memory()


def _decode_phrases(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode pointers into phrase strings. Each segment's row must precede its pointer rows."""
    for _, rows in split_batches_by_key(batches, "sheet"):
        if rows["lang"][0].is_valid:
            lang, vocabulary = (
                rows["lang"][0],
                pc.split_pattern(rows["vocabulary"][:1], " ").flatten(),
            )
            codes, rows = (
                unpack_blocks(rows["codes"][:1], _code_dtype(len(vocabulary))),
                rows[1:],
            )
        for length, blocks in split_batches_by_key([rows], "length"):
            starts, counts = np.divmod(
                unpack_blocks(blocks["pointers"], np.uint32).astype(np.int64),
                1 << COUNT_BITS,
            )
            words = [
                vocabulary.take(codes[starts + offset]) for offset in range(length)
            ]
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(starts)),
                    "phrase": pc.binary_join_element_wise(*words, " "),
                    "length": np.full(len(starts), length, np.int32),
                    "count": counts,
                }
            )
    release_memory()
