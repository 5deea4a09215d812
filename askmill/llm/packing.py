"""Pack documents into training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split, into full-length pieces plus a remainder. Documents are
sharded by a hash of their id and text. Within a shard, pieces are processed longest first, and each is
assigned to the open sequence with the least remaining capacity that fits it. Each shard wastes about one
sequence in total, and the result is independent of partitioning and cluster size.
"""

import math
import os
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from askmill.llm.execution import (
    SMALL_CHUNK_BYTES,
    get_worker_cached,
    split_batches_by_key,
    map_chunks,
    prepare_workers,
    row_key,
    unique_column_name,
    sanitize_text,
)
from askmill.llm.tokens import TOKEN_DTYPE, TokenEncoder

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT_ID = 1
TOKENIZER_FILE = "byte_bpe_50k.json"
DOCUMENTS_PER_SHARD = 4096

PIECE_SCHEMA = (
    "doc_id long, text_key long, start long, length long, doc_tokens long, ids binary"
)
_ARROW_PIECE_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("doc_id", "text_key", "start", "length", "doc_tokens")
    ]
    + [("ids", pa.binary())]
)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Return the pieces from ``tokenize_and_split`` with their assigned ``sequence_id`` and ``offset``."""
    pieces = tokenize_and_split(documents, tokenizer_path, sequence_length, end_id)
    return pack_pieces(pieces, compute_shard_count(documents), sequence_length)


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split the token ids into pieces that fit in a sequence.

    The output columns are ``doc_id``, ``text_key`` (distinguishes texts that share an id), ``start``,
    ``length``, ``doc_tokens`` and ``ids`` (little-endian uint32 values). A null or empty text produces
    only ``end_id``. Duplicate rows and rows with a null id are packed like any other. Extra columns
    are ignored, and empty input produces empty output.

    The tokenizer file (in ``$TOKENIZER_DIR`` by default) is read on the driver and broadcast to the executors.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE)
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )
    end_token = np.array([end_id], TOKEN_DTYPE).tobytes()
    max_piece_bytes = sequence_length * TOKEN_DTYPE.itemsize

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoded = get_worker_cached(TokenEncoder, tokenizer_broadcast.value).encode(
            batch["text"]
        )
        pieces = []
        for doc_id, text_key, ids in zip(
            batch["doc_id"].to_pylist(), batch["text_key"].to_pylist(), encoded
        ):
            ids += end_token
            for start in range(0, len(ids), max_piece_bytes):
                piece = ids[start : start + max_piece_bytes]
                token_counts = (
                    num_bytes // TOKEN_DTYPE.itemsize
                    for num_bytes in (start, len(piece), len(ids))
                )
                pieces.append((doc_id, text_key, *token_counts, piece))
        return pa.record_batch(
            list(map(list, zip(*pieces))) or [[]] * len(_ARROW_PIECE_SCHEMA),
            schema=_ARROW_PIECE_SCHEMA,
        )

    texts = documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        row_key().alias("text_key"),
        sanitize_text().alias("text"),
    )
    return map_chunks(texts, tokenize_batch, PIECE_SCHEMA, size=SMALL_CHUNK_BYTES)


def compute_shard_count(
    documents: DataFrame, documents_per_shard: int = DOCUMENTS_PER_SHARD
) -> int:
    """Return a shard count that gives each shard enough pieces to fill its sequences."""
    return max(1, math.ceil(documents.count() / documents_per_shard))


def pack_pieces(
    pieces: DataFrame, shards: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` columns, filling each sequence contiguously from offset 0.

    Pieces of equal length are placed in ``doc_id`` order. Sequence ids are unique but not consecutive.
    All columns are shuffled, so drop ``ids`` first if only the layout is needed.
    """
    prepare_workers(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    shard_col = unique_column_name(pieces, "shard")
    schema = StructType(
        [
            *pieces.schema,
            StructField("sequence_id", LongType()),
            StructField("offset", LongType()),
        ]
    )
    return (
        pieces.withColumn(shard_col, pmod(xxhash64("text_key", "start"), lit(shards)))
        .repartition(shard_col)
        .sortWithinPartitions(shard_col, desc("length"), "doc_id", "text_key", "start")
        .mapInArrow(
            partial(_place, shard=shard_col, shards=shards, capacity=sequence_length),
            schema,
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated, unpadded ``ids`` and the ``lengths`` of its pieces."""
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    sequence_tokens = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, piece: concat(acc, piece)
    )
    return packed_pieces.groupBy("sequence_id").agg(
        sequence_tokens.alias("ids"), sorted_pieces["length"].alias("lengths")
    )


class OpenSequences:
    """Partially filled sequences, indexed by remaining capacity in a segment tree.

    Each node stores the maximum remaining capacity in its subtree, so best-fit lookups and
    updates take O(log capacity) time.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.leaves = 1 << capacity.bit_length()
        self.largest = [0] * (2 * self.leaves)
        self.with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fit sequence, or a new one if none fits, and return ``(sequence, offset)``."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit a sequence of {self.capacity}."
            )
        if self.largest[1] >= length:
            remaining = self._tightest(length)
            sequence = self.with_room[remaining].pop()
            self._refresh(remaining)
        else:
            remaining, sequence = self.capacity, self.opened
            self.opened += 1
        if remaining > length:
            self.with_room[remaining - length].append(sequence)
            self._refresh(remaining - length)
        return sequence, self.capacity - remaining

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self.leaves:
            node = 2 * node if self.largest[2 * node] >= length else 2 * node + 1
        return node - self.leaves

    def _refresh(self, remaining: int) -> None:
        node = self.leaves + remaining
        self.largest[node] = remaining if self.with_room[remaining] else 0
        while node := node // 2:
            self.largest[node] = max(self.largest[2 * node], self.largest[2 * node + 1])


def _place(
    batches: Iterable[pa.RecordBatch], shard: str, shards: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    """Assign a partition's sorted pieces to sequences, keeping only one shard's open sequences in memory."""
    current_shard_id, sequences = None, None
    for shard_id, batch in split_batches_by_key(batches, shard):
        if shard_id != current_shard_id:
            current_shard_id, sequences = shard_id, OpenSequences(capacity)
        placements = np.array(
            [sequences.place(length) for length in batch["length"].to_pylist()],
            np.int64,
        )
        yield (
            batch.drop_columns([shard])
            .append_column(
                "sequence_id", pa.array(placements[:, 0] * shards + shard_id)
            )
            .append_column("offset", pa.array(placements[:, 1]))
        )
