"""Table-backed q-gram index for benchmarks that are too large to broadcast.

The table stores every q-th q-gram of each item (its *samples*); a matching passage preserves a known minimum
number of them. A single corpus scan against a bitmap filter extracts the regions around possible samples.
Their q-grams are joined to the table and counted in overlapping diagonal bands. When a band reaches the
threshold, that segment of the region is paired with the item.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    count,
    explode,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from askmill.llm.execution import map_chunks, ranges, run_start_mask, store
from askmill.llm.qgrams import CHUNK_BYTES, Folded, GramFilter, MatchTolerance

_SAMPLE_SCHEMA = "item long, offset long, needed long, length long, gram long"
_SEED_TYPE = "struct<gram: long, position: long, start: long, end: long>"
_REGION_SCHEMA = (
    f"doc_id long, text_key long, origin long, text string, seeds array<{_SEED_TYPE}>"
)


def find_candidate_pairs(
    texts: DataFrame, items: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    """Return ``(doc_id, text_key, origin, text, item_id, item_text)`` for text segments that may match an item.

    Every passage is fully contained in a segment paired with its item; ``origin`` is the segment's start offset.
    Both sides of each join are materialized so that Spark can split partitions skewed by a common q-gram or item.
    """
    items = store(items.withColumn("item", monotonically_increasing_id()))
    samples = store(
        map_chunks(
            items,
            partial(_sample_grams, tolerance=tolerance),
            _SAMPLE_SCHEMA,
            size=CHUNK_BYTES,
        )
    )
    counts_by_length = dict(samples.groupBy("length").count().collect())
    gram_filter = texts.sparkSession.sparkContext.broadcast(
        _build_gram_filter(samples, sum(counts_by_length.values()))
    )
    extract_regions = partial(
        _extract_seed_regions,
        present=gram_filter,
        lengths=sorted(counts_by_length),
        margin=tolerance.window + tolerance.band,
    )
    regions = map_chunks(texts, extract_regions, _REGION_SCHEMA, size=CHUNK_BYTES)
    regions = store(regions.withColumn("region", monotonically_increasing_id()))

    diagonal_bucket = floor((col("position") - col("offset")) / tolerance.band)
    span_aggs = F.min("start").alias("start"), F.max("end").alias("end")
    pairs = store(
        regions.select("region", inline("seeds"))
        .join(samples, "gram")
        .withColumn("band", explode(array(diagonal_bucket - 1, diagonal_bucket)))
        .groupBy("region", "item", "band", "needed")
        .agg(count("*").alias("shared"), *span_aggs)
        .filter("shared >= needed")
        .groupBy("region", "item")
        .agg(*span_aggs)
    )
    segment_text = col("text").substr(
        col("start") - col("origin") + 1, col("end") - col("start")
    )
    segments = pairs.join(regions, "region").select(
        "item",
        "doc_id",
        "text_key",
        col("start").alias("origin"),
        segment_text.alias("text"),
    )
    return (
        store(segments)
        .join(items.withColumnRenamed("text", "item_text"), "item")
        .drop("item")
    )


def _sample_grams(batch: pa.RecordBatch, tolerance: MatchTolerance) -> pa.RecordBatch:
    """Return each item's sampled q-grams and how many must match. Items requiring an exact match need only one."""
    folded = Folded.of(batch["text"])
    is_short = folded.lengths < tolerance.min_length
    counts = np.where(is_short, folded.lengths > 0, folded.lengths // tolerance.q)
    row_indices = np.repeat(np.arange(len(batch)), counts)
    offsets = ranges(np.zeros_like(counts), counts) * tolerance.q
    lengths = np.minimum(folded.lengths, tolerance.q)[row_indices]
    grams = np.zeros(len(row_indices), np.int64)
    for length in np.unique(lengths):
        grams[lengths == length] = folded.grams(length)[
            (folded.starts[row_indices] + offsets)[lengths == length]
        ]
    min_matches = np.where(is_short, 1, tolerance.sample_bound(folded.lengths))[
        row_indices
    ]
    return pa.record_batch(
        {
            "item": batch["item"].take(row_indices),
            "offset": offsets,
            "needed": min_matches,
            "length": lengths,
            "gram": grams,
        }
    )


def _build_gram_filter(samples: DataFrame, num_samples: int) -> GramFilter:
    """Build the bitmap filter. Only its words are collected, so driver memory is bounded for any number of samples."""
    gram_filter = GramFilter(num_samples)
    bit_index = shiftright("gram", gram_filter.shift)
    bit_mask = call_function("shiftleft", lit(1), (bit_index % 32).cast("int"))
    word_indices, words = (
        samples.groupBy(shiftright(bit_index, 5).cast("int"))
        .agg(bit_or(bit_mask))
        .toArrow()
        .columns
    )
    gram_filter.words[word_indices.to_numpy()] = words.to_numpy().view(np.uint32)
    return gram_filter


def _extract_seed_regions(
    batch: pa.RecordBatch, present: Broadcast, lengths: list[int], margin: int
) -> pa.RecordBatch:
    """Return the text regions within ``margin`` of a *seed* (a q-gram that passes the filter), with their seeds."""
    folded = Folded.of(batch["text"])
    hits = [np.zeros((2, 0), np.int64)]
    for length in lengths:
        hashes = folded.grams(length)
        hit_positions = np.setdiff1d(
            present.value.find(hashes), folded.boundaries, assume_unique=True
        )
        hits.append(np.stack([hit_positions, hashes[hit_positions]]))
    seeds = np.hstack(hits)
    positions, grams = seeds[:, np.argsort(seeds[0])]

    row_indices = folded.owners(positions)
    window_starts = np.maximum(positions - margin, folded.starts[row_indices])
    window_ends = np.minimum(positions + margin, folded.boundaries[row_indices + 1])
    first_seed_indices = np.flatnonzero(
        run_start_mask(row_indices) | (window_starts > np.roll(window_ends, 1))
    )
    starts, ends = folded.spans(window_starts, window_ends)
    seed_offsets = np.append(first_seed_indices, len(positions))
    texts = batch["text"].to_pylist()
    region_spans = zip(
        row_indices[first_seed_indices].tolist(),
        starts[first_seed_indices].tolist(),
        ends[seed_offsets[1:] - 1].tolist(),
    )
    seed_structs = pa.StructArray.from_arrays(
        [grams, positions, starts, ends], ["gram", "position", "start", "end"]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices[first_seed_indices]),
            "text_key": batch["text_key"].take(row_indices[first_seed_indices]),
            "origin": starts[first_seed_indices],
            "text": pa.array(
                [texts[row_index][start:end] for row_index, start, end in region_spans],
                pa.string(),
            ),
            "seeds": pa.ListArray.from_arrays(
                pa.array(seed_offsets, pa.int32()), seed_structs
            ),
        }
    )
