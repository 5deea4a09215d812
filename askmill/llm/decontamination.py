"""Find benchmark passages in documents using q-gram filtering and banded alignment.

The corpus is scanned once regardless of benchmark size. A small benchmark's index is broadcast, which avoids
a shuffle. A larger benchmark's index is stored as a table and joined only to regions that pass a prefilter.

In all functions, null and empty texts on either side match nothing, and texts are never truncated. An empty
benchmark produces no matches, empty input produces empty output, and other columns do not affect matching.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    length,
    size,
    struct,
    when,
)

from askmill.llm.execution import map_chunks, row_key, store, sanitize_text
from askmill.llm.gram_table import find_candidate_pairs
from askmill.llm.qgrams import CHUNK_BYTES, ItemIndex, MatchTolerance
from askmill.llm.selection import drop_listed_documents

# Maximum benchmark size for a broadcast index. At this size the index takes about 80 MB.
MAX_BROADCAST_CHARACTERS = 2_000_000

PASSAGE_SCHEMA = "doc_id long, text_key long, item_id long, start long, end long, edits long, conclusive boolean"


def find_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    broadcast_characters: int = MAX_BROADCAST_CHARACTERS,
) -> DataFrame:
    """Locate the items of ``benchmark(item_id, text)`` in documents.

    Each ``(doc_id, text_key, item_id, start, end, edits, conclusive)`` row is a run of overlapping matched
    windows. Offsets are code points in the original text, end exclusive, and ``edits`` is the edit distance
    of the best window. A match is inconclusive if the item is short enough to occur by chance. ``text_key``
    distinguishes texts that share an id. Null ids are preserved, and duplicate rows yield duplicate passages.
    """
    items = benchmark.select(
        col("item_id").cast("long").alias("item_id"), sanitize_text().alias("text")
    ).distinct()
    texts = documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        row_key().alias("text_key"),
        sanitize_text().alias("text"),
    )
    if (items.agg(F.sum(length("text") + 1)).first()[0] or 0) > broadcast_characters:
        verify = partial(_verify_pairs, tolerance=tolerance)
        return map_chunks(
            find_candidate_pairs(texts, items, tolerance),
            verify,
            PASSAGE_SCHEMA,
            size=CHUNK_BYTES,
        )

    item_ids, item_texts = (
        column.combine_chunks() for column in items.toArrow().columns
    )
    broadcast_index = documents.sparkSession.sparkContext.broadcast(
        (ItemIndex(item_texts, tolerance), item_ids)
    )

    def scan_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        index, ids = broadcast_index.value
        row_indices, item_indices, *match_columns = index.matches(batch["text"])
        return _build_passage_batch(
            batch,
            row_indices,
            ids.take(item_indices),
            *match_columns,
            index.is_conclusive[item_indices],
        )

    return map_chunks(texts, scan_batch, PASSAGE_SCHEMA, size=CHUNK_BYTES)


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
) -> DataFrame:
    """Return one ``(doc_id, contaminated, passages, short_matches)`` row per input row.

    Both arrays hold ``(start, end, item_id, edits)`` structs sorted by start. ``passages`` holds the
    conclusive matches and is empty for a clean document; ``short_matches`` holds the inconclusive ones.
    """
    passage = struct("start", "end", "item_id", "edits")
    conclusive = col("conclusive")
    matches = (
        find_passages(documents, benchmark, tolerance)
        .groupBy("text_key", col("doc_id").alias("id"))
        .agg(
            collect_set(when(conclusive, passage)).alias("passages"),
            collect_set(when(~conclusive, passage)).alias("short_matches"),
        )
    )

    def sorted_or_empty(name: str) -> Column:
        return array_sort(
            coalesce(name, array().cast(matches.schema[name].dataType))
        ).alias(name)

    join_condition = (col("row") == col("text_key")) & col("doc_id").eqNullSafe(
        col("id")
    )
    joined = documents.select("doc_id", row_key().alias("row")).join(
        matches, join_condition, "left"
    )
    contaminated = (size(sorted_or_empty("passages")) > 0).alias("contaminated")
    return joined.select(
        "doc_id",
        contaminated,
        sorted_or_empty("passages"),
        sorted_or_empty("short_matches"),
    )


def remove_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
) -> DataFrame:
    """Drop rows that contain a conclusive benchmark match, preserving all columns."""
    contaminated_keys = (
        find_passages(documents, benchmark, tolerance)
        .filter("conclusive")
        .select("doc_id", "text_key")
    )
    return drop_listed_documents(documents, store(contaminated_keys.distinct()))


def _verify_pairs(batch: pa.RecordBatch, tolerance: MatchTolerance) -> pa.RecordBatch:
    """Return the passages where each row's text segment matches the item it is paired with."""
    items = batch["item_text"].dictionary_encode()
    index = ItemIndex(items.dictionary, tolerance)
    matches = index.matches(batch["text"])
    row_indices, item_indices, starts, ends, edits = matches[
        :, items.indices.to_numpy()[matches[0]] == matches[1]
    ]
    item_ids = batch["item_id"].take(row_indices)
    origins = batch["origin"].to_numpy()[row_indices]
    return _build_passage_batch(
        batch,
        row_indices,
        item_ids,
        origins + starts,
        origins + ends,
        edits,
        index.is_conclusive[item_indices],
    )


def _build_passage_batch(
    batch: pa.RecordBatch, row_indices: np.ndarray, *columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    names = [field.split()[0] for field in PASSAGE_SCHEMA.split(",")]
    return pa.record_batch(
        [
            batch["doc_id"].take(row_indices),
            batch["text_key"].take(row_indices),
            *columns,
        ],
        names,
    )
