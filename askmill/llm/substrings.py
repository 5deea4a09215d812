"""Deduplicate substrings across documents using prefix-partitioned suffix trees.

The suffix tree of a corpus is far too large for one machine, but the subtree under any prefix can be
built independently. Prefixes are extended until each covers few suffixes, then hashed into groups that
fit in a task's memory. A group's internal nodes at the target depth are its repeats, and overlapping
repeats within a document are merged into maximal spans.

Groups can far outnumber partitions: each task reads its groups in order and builds one tree at a time.
An oversized group is repartitioned by the remaining words of its suffixes instead of being held in memory.

Each suffix takes about 30 bytes in the shuffle, five times the size of its word. Groups are therefore built
in a few passes (``waves``), each of which rescans the texts and frees its disk space before the next starts.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, desc, isnotnull, isnull

from askmill.llm.execution import (
    group_batches_by_key,
    map_chunks,
    pack_by_key,
    coalesce_batches,
    run_start_mask,
    store,
    make_text_udf,
    unpack_blocks,
    sanitize_text,
)
from askmill.llm.suffix_groups import (
    CHECK_BYTES,
    FrequentPrefixes,
    Suffixes,
    find_repeated_leaves,
)
from askmill.llm.words import HASH_MULTIPLIER, flatten_words
from askmill.session import shuffle_partitions

WINDOW_WORDS = 13
SUFFIXES_PER_GROUP = 500_000
NUM_PASSES = 4

# Extend a prefix if it exceeds this fraction of a group's suffixes, estimated from this many samples.
FREQUENT_PREFIX_RATIO = 0.25
SAMPLES_PER_FREQUENT_PREFIX = 32

# Caps the broadcast size. Hitting the cap makes groups more skewed but does not change the result.
MAX_FREQUENT_PREFIXES = 2_000_000

# Groups that exceed the target suffix count by this factor are repartitioned.
OVERSIZE_FACTOR = 3

# Leaves are shuffled in blocks: one row per destination, with the leaf columns packed as binary.
_LEAF_DTYPES = {"doc_ids": np.int64, "variants": np.uint32, "positions": np.int32}
_BLOCK_SCHEMA = "destination int, paths binary, " + ", ".join(
    f"{name} binary" for name in _LEAF_DTYPES
)
_POSITIONS_SCHEMA = "doc_id long, variant long, positions array<int>"
_RESULT_SCHEMA = "struct<n_words: long, n_removed: long, spans: array<struct<start: int, end: int>>, text: string>"


def remove_repeats(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    group_suffixes: int = SUFFIXES_PER_GROUP,
    waves: int = NUM_PASSES,
) -> DataFrame:
    """Remove duplicate passages, returning ``(doc_id, n_words, n_removed, spans, text)`` for each input row.

    A word is removed if it is in a run of ``window`` words that also occurs in a document with a smaller
    id. Words are split on ASCII whitespace and compared without normalization. ``spans`` are the maximal
    removed runs as word offsets, end exclusive; ``text`` is the remaining words, joined by single spaces.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, and rows
    with a null id are excluded from matching. Texts are searched in full regardless of length, other
    columns are ignored, and empty input produces empty output.
    """
    texts = documents.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )
    # The variant checksum distinguishes texts that share an id.
    texts = texts.withColumn("variant", crc32("text"))
    repeated_windows = _find_repeated_windows(
        texts.filter(col("doc_id").isNotNull()), window, group_suffixes, waves
    )
    remove_windows_udf = make_text_udf(
        documents.sparkSession, partial(_remove_windows, window=window), _RESULT_SCHEMA
    )
    joined = texts.join(repeated_windows, ["doc_id", "variant"], "left")
    return joined.select(
        "doc_id", remove_windows_udf("text", "positions").alias("result")
    ).select("doc_id", "result.*")


def _find_repeated_windows(
    texts: DataFrame, window: int, group_suffixes: int, waves: int
) -> DataFrame:
    """Return ``(doc_id, variant, positions)``: the start offsets of windows that also occur in an earlier document."""
    suffix_count, prefix_hashes = _sample_frequent_prefixes(
        texts, window, group_suffixes
    )
    frequent = texts.sparkSession.sparkContext.broadcast(
        FrequentPrefixes(prefix_hashes)
    )
    waves = min(waves, max(1, math.ceil(suffix_count / group_suffixes)))
    groups = max(1, math.ceil(suffix_count / group_suffixes / waves))

    leaf_bytes = (
        window
        + CHECK_BYTES
        + sum(np.dtype(dtype).itemsize for dtype in _LEAF_DTYPES.values())
    )
    tree_kwargs = {
        "groups": groups,
        "tree_bytes": int(OVERSIZE_FACTOR * group_suffixes * leaf_bytes),
    }

    def partition_by_destination(blocks: DataFrame) -> DataFrame:
        num_partitions = min(groups, shuffle_partitions(texts.sparkSession))
        return blocks.repartitionById(
            num_partitions, col("destination") % num_partitions
        ).sortWithinPartitions("destination")

    def run_pass(wave: int) -> DataFrame:
        partition_fn = partial(
            _partition_leaves,
            window=window,
            frequent=frequent,
            groups=groups,
            waves=waves,
            wave=wave,
        )
        partitioned = partition_by_destination(
            map_chunks(texts, partition_fn, _BLOCK_SCHEMA)
        )
        blocks = store(
            partitioned.mapInArrow(partial(_build_trees, **tree_kwargs), _BLOCK_SCHEMA)
        )
        if (overflow := blocks.filter(isnotnull("paths"))).isEmpty():
            return blocks
        overflow_repeats = store(
            partition_by_destination(overflow).mapInArrow(
                partial(_build_trees_incrementally, **tree_kwargs), _BLOCK_SCHEMA
            )
        )
        return blocks.filter(isnull("paths")).union(overflow_repeats)

    repeats = reduce(DataFrame.union, map(run_pass, range(waves)))
    return store(
        partition_by_destination(repeats).mapInArrow(
            _group_positions_by_text, _POSITIONS_SCHEMA
        )
    )


def _sample_frequent_prefixes(
    texts: DataFrame, window: int, group_suffixes: int
) -> tuple[int, np.ndarray]:
    """Return the approximate suffix count and the hashes of the frequent prefixes.

    Scans every text and samples its suffixes at a fixed stride. This affects only partitioning, not the result.
    """
    stride = max(
        1, int(group_suffixes * FREQUENT_PREFIX_RATIO / SAMPLES_PER_FREQUENT_PREFIX)
    )

    def sample_prefixes(batch: pa.RecordBatch) -> pa.RecordBatch:
        suffixes = Suffixes.of(batch["text"], window)
        # Vary the start offset by document so that duplicates are not all sampled at the same words.
        start_offsets = (
            batch["doc_id"].to_numpy().view(np.uint64) * HASH_MULTIPLIER
            >> np.uint64(33)
        ).view(np.int64)
        sampled = suffixes.every(stride, start_offsets % stride)
        prefixes, counts = np.unique(
            sampled.all_prefixes().view(np.int64), return_counts=True
        )
        # The empty prefix (hash 0) matches every suffix, so its count is the total.
        return pa.record_batch(
            {
                "prefix": np.append(prefixes, 0),
                "suffixes": np.append(counts * stride, len(suffixes.starts)),
            }
        )

    prefix_counts = (
        map_chunks(texts, sample_prefixes, "prefix long, suffixes long")
        .groupBy("prefix")
        .agg(F.sum("suffixes").alias("suffixes"))
        .filter(col("suffixes") > group_suffixes * FREQUENT_PREFIX_RATIO)
        .orderBy(desc("suffixes"), "prefix")
        .limit(MAX_FREQUENT_PREFIXES)
        .toArrow()
    )
    return pc.max(prefix_counts["suffixes"]).as_py() or 0, prefix_counts[
        "prefix"
    ].to_numpy().view(np.uint64)


def _partition_leaves(
    batch: pa.RecordBatch,
    window: int,
    frequent: Broadcast,
    groups: int,
    waves: int,
    wave: int,
) -> pa.RecordBatch:
    """Partition a batch's leaves into this pass's ``groups``. Blocks with null paths hold confirmed repeats.

    A window whose prefixes are all frequent cannot be split by prefix. Its node is built map-side for
    this batch, and only the earliest document's leaves are sent to the group's tree.
    """
    suffixes = Suffixes.of(batch["text"], window)
    doc_ids = batch["doc_id"].to_numpy()
    variants = batch["variant"].to_numpy()
    prefixes, unsplittable = suffixes.shortest_rare_prefixes(frequent.value)
    group_ids = _hash_to_bucket(prefixes, groups * waves) - groups * wave
    in_pass = (group_ids >= 0) & (group_ids < groups)

    unsplittable = unsplittable[in_pass[unsplittable]]
    local_suffixes = suffixes.select(unsplittable)
    repeat_indices = unsplittable[
        find_repeated_leaves(local_suffixes.paths(), doc_ids[local_suffixes.owners])
    ]
    in_pass[repeat_indices] = False

    def get_leaf_columns(leaves: Suffixes) -> list[np.ndarray]:
        return [doc_ids[leaves.owners], variants[leaves.owners], leaves.positions()]

    pending_indices = np.flatnonzero(in_pass)
    pending_leaves = suffixes.select(pending_indices)
    repeat_columns = get_leaf_columns(suffixes.select(repeat_indices))
    return pa.concat_batches(
        [
            _pack_blocks(
                group_ids[pending_indices],
                get_leaf_columns(pending_leaves),
                pending_leaves.paths(),
            ),
            _pack_blocks(_bucket_doc_ids(repeat_columns[0], groups), repeat_columns),
        ]
    )


def _build_trees(
    batches: Iterable[pa.RecordBatch], groups: int, tree_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated leaves of each group in a partition, as blocks bucketed by document id.

    An oversized group is read in chunks. Each chunk is deduplicated with its own tree, and the remaining
    leaves are emitted with their paths, to be repartitioned by the hash of the full window.
    """
    for blocks in group_batches_by_key(batches, "destination"):
        for chunk, is_whole_group in coalesce_batches(blocks, tree_bytes):
            repeats, columns, paths = _split_repeated_leaves(
                chunk, groups, keep_others=not is_whole_group
            )
            yield repeats
            if not is_whole_group:
                checksums = (
                    np.ascontiguousarray(paths[:, -CHECK_BYTES:])
                    .view(np.uint64)
                    .ravel()
                )
                yield _pack_blocks(_hash_to_bucket(checksums, groups), columns, paths)


def _build_trees_incrementally(
    batches: Iterable[pa.RecordBatch], groups: int, tree_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated leaves of repartitioned groups, which are balanced by distinct windows, not occurrences.

    Each tree is built one chunk at a time, retaining only the earliest document's leaves for each window.
    """
    for blocks in group_batches_by_key(batches, "destination"):
        retained_blocks = []
        for chunk, _ in coalesce_batches(blocks, tree_bytes):
            repeats, columns, paths = _split_repeated_leaves(
                pa.concat_batches([*retained_blocks, chunk]), groups, keep_others=True
            )
            retained_blocks = [
                _pack_blocks(np.zeros(len(paths), np.int32), columns, paths).cast(
                    chunk.schema
                )
            ]
            yield repeats


def _split_repeated_leaves(
    blocks: pa.RecordBatch, buckets: int, keep_others: bool
) -> tuple[pa.RecordBatch, list, np.ndarray]:
    """Build a tree from ``blocks`` and return the repeats as blocks, plus the remaining leaves' columns and paths."""
    confirmed = blocks.filter(blocks["paths"].is_null())
    pending = blocks.filter(blocks["paths"].is_valid())
    columns = _unpack_blocks(pending)
    paths = unpack_blocks(pending["paths"], np.uint8)
    paths = paths.reshape(len(columns[0]), -1 if len(paths) else CHECK_BYTES)
    repeat_indices = find_repeated_leaves(paths, columns[0])
    repeats = _pack_blocks(
        _bucket_doc_ids(columns[0][repeat_indices], buckets),
        [column[repeat_indices] for column in columns],
    )
    remaining_indices = (
        np.delete(np.arange(len(paths)), repeat_indices)
        if keep_others
        else repeat_indices[:0]
    )
    repeats = pa.concat_batches([confirmed.cast(repeats.schema), repeats])
    return (
        repeats,
        [column[remaining_indices] for column in columns],
        paths[remaining_indices],
    )


def _group_positions_by_text(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Collect repeat positions into one row per text. A bucket holds at most about one group's suffixes per pass."""
    for blocks in group_batches_by_key(batches, "destination"):
        doc_ids, variants, positions = _unpack_blocks(pa.concat_batches(list(blocks)))
        order = np.lexsort((variants, doc_ids))
        doc_ids = doc_ids[order]
        variants = variants[order].astype(np.int64)
        run_starts = np.flatnonzero(run_start_mask(doc_ids) | run_start_mask(variants))
        position_lists = pa.ListArray.from_arrays(
            pa.array(np.append(run_starts, len(order)), pa.int32()), positions[order]
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids[run_starts],
                "variant": variants[run_starts],
                "positions": position_lists,
            }
        )


def _hash_to_bucket(hashes: np.ndarray, count: int) -> np.ndarray:
    """Map each hash to a bucket in ``[0, count)``, using multiply-shift to avoid a division."""
    scaled = hashes >> np.uint64(32)
    scaled *= np.uint64(count)
    scaled >>= np.uint64(32)
    return scaled.astype(np.int32)


def _bucket_doc_ids(doc_ids: np.ndarray, buckets: int) -> np.ndarray:
    return _hash_to_bucket(doc_ids.view(np.uint64) * HASH_MULTIPLIER, buckets)


def _pack_blocks(
    destinations: np.ndarray, columns: list[np.ndarray], paths: np.ndarray | None = None
) -> pa.RecordBatch:
    order = np.argsort(
        destinations.astype(np.min_scalar_type(destinations.max(initial=0))),
        kind="stable",
    )
    typed_columns = map(np.asarray, columns, _LEAF_DTYPES.values())
    arrays = {"paths": paths, **dict(zip(_LEAF_DTYPES, typed_columns))}
    sorted_arrays = {
        name: array.take(order, axis=0)
        for name, array in arrays.items()
        if array is not None
    }
    keys, packed = pack_by_key(destinations[order], *sorted_arrays.values())
    blocks = {"destination": keys, "paths": pa.nulls(len(keys), pa.binary())}
    return pa.record_batch(blocks | dict(zip(sorted_arrays, packed)))


def _unpack_blocks(blocks: pa.RecordBatch) -> list[np.ndarray]:
    return [unpack_blocks(blocks[name], dtype) for name, dtype in _LEAF_DTYPES.items()]


def _remove_windows(texts: pa.Array, positions: pa.Array, window: int) -> pa.Array:
    """Merge the windows starting at ``positions`` into maximal spans and remove them from the texts."""
    words, offsets = flatten_words(texts)
    text_indices = pc.list_parent_indices(positions).to_numpy()
    starts = offsets[text_indices] + positions.flatten().to_numpy()
    order = np.argsort(starts)
    starts, text_indices = starts[order], text_indices[order]
    is_span_start = run_start_mask(text_indices) | (np.diff(starts, prepend=0) > window)
    ends = starts[np.roll(is_span_start, -1)] + window
    starts, text_indices = starts[is_span_start], text_indices[is_span_start]

    deltas = np.zeros(len(words) + 1, np.int8)
    deltas[starts] += 1
    deltas[ends] -= 1
    remaining_words = words.filter(pa.array(np.cumsum(deltas[:-1], dtype=np.int8) == 0))
    removed_counts = np.bincount(text_indices, ends - starts, len(texts)).astype(
        np.int64
    )
    remaining_offsets = pa.array(
        offsets - np.append(0, np.cumsum(removed_counts)), pa.int32()
    )
    spans = pa.StructArray.from_arrays(
        [
            pa.array(boundary - offsets[text_indices], pa.int32())
            for boundary in (starts, ends)
        ],
        ["start", "end"],
    )
    span_offsets = pa.array(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)), pa.int32()
    )
    return pa.StructArray.from_arrays(
        [
            pa.array(np.diff(offsets)),
            pa.array(removed_counts),
            pa.ListArray.from_arrays(span_offsets, spans),
            pc.binary_join(
                pa.ListArray.from_arrays(remaining_offsets, remaining_words),
                pa.scalar(" ", remaining_words.type),
            ),
        ],
        ["n_words", "n_removed", "spans", "text"],
    )
