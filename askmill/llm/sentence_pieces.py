"""Encode and decode SentencePiece token ids, exactly matching the ``sentencepiece`` library.

No shuffle is needed. The model file, located in ``$TOKENIZER_DIR`` by default, is read on the driver and
broadcast. Each function preserves all input rows and columns, including duplicate rows and null ids,
but overwrites any column with the same name as one of its outputs. Empty input gives empty output,
and texts are never truncated.

Only BPE models are supported. They may use character normalization, space collapsing and user-defined
pieces. Without byte fallback, each run of out-of-vocabulary characters produces a single unknown id.
"""

import os
import re
from array import array
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
)

from askmill.llm.execution import (
    chunk_slices,
    get_worker_cached,
    prepare_workers,
    release_memory,
    unique_column_name,
    sanitize_text,
)
from askmill.llm.piece_model import (
    SPACE_MARKER,
    BacktrackingEncoder,
    PieceType,
    SentencePieceModel,
)
from askmill.llm.piece_text import Normalizer, byte_pairs
from askmill.llm.word_memory import WordCache

MODEL_FILE = "piece_bpe_32k.model"

# Each worker caches the token ids of up to a million words (64 MB).
MEMORY_BITS = 20

# Bytes of text encoded per chunk.
BYTES_AT_ONCE = 2**20

_TOKEN_ID_DTYPE = np.dtype(np.intc)
_UNDECODABLE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_texts(
    documents: DataFrame,
    model_path: str | None = None,
    begin: bool = False,
    end: bool = False,
) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column, adding the BOS id if ``begin`` and the EOS id if ``end``.

    Null or empty text produces no tokens of its own. Literal BOS or EOS strings in the text never encode to those ids.
    """
    ids = _make_codec_udf(
        documents.sparkSession, model_path, SentencePieceCodec.encode, "array<int>"
    )(sanitize_text())
    if begin or end:
        model = SentencePieceModel(_read_model_bytes(model_path))
        ids = array_prepend(ids, model.control_id(model.begin_piece)) if begin else ids
        ids = array_append(ids, model.control_id(model.end_piece)) if end else ids
    return documents.withColumn("ids", ids)


def decode_ids(sequences: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each ``ids`` array into a ``decoded`` text column.

    A null array decodes to an empty string, null ids are skipped, and an out-of-range id raises an error.
    """
    decode_udf = _make_codec_udf(
        sequences.sparkSession, model_path, SentencePieceCodec.decode, "string"
    )
    ids = coalesce(array_compact("ids"), F.array()).cast("array<int>")
    return sequences.withColumn("decoded", decode_udf(ids))


def encode_and_decode(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add the ``ids`` and ``decoded`` columns in one pass, to inspect the text a model would receive."""

    def round_trip(codec: SentencePieceCodec, texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "decoded"])

    round_trip_udf = _make_codec_udf(
        documents.sparkSession,
        model_path,
        round_trip,
        "struct<ids: array<int>, decoded: string>",
    )
    result_col = unique_column_name(documents, "result")
    result_df = documents.withColumn(result_col, round_trip_udf(sanitize_text()))
    return result_df.withColumns(
        {name: col(result_col)[name] for name in ("ids", "decoded")}
    ).drop(result_col)


class SentencePieceCodec:
    """Encodes and decodes batches. Each distinct word is tokenized once, and its ids are gathered with Arrow."""

    def __init__(self, model_bytes: bytes):
        model = SentencePieceModel(model_bytes)
        self.adds_space = model.adds_space
        self.collapses_spaces = model.collapses_spaces
        self.normalize = Normalizer(model)
        self.byte_ids = model.byte_ids()
        normal_ids = model.ids_of(PieceType.NORMAL)
        user_defined_ids = model.ids_of(PieceType.USER_DEFINED)
        self.ids = normal_ids | user_defined_ids
        self.unknown_id = model.kinds.index(PieceType.UNKNOWN)
        self.user_pieces = (
            re.compile(model.user_pattern()) if user_defined_ids else None
        )
        self.backtracker = BacktrackingEncoder(
            {piece: model.scores[token_id] for piece, token_id in normal_ids.items()}
        )
        self.memory = WordCache(MEMORY_BITS)
        surface_by_id = {
            token_id: piece.replace(SPACE_MARKER, " ").encode()
            for piece, token_id in self.ids.items()
        }

        # It is safe to split between two bytes that are never adjacent in any piece, except inside a UTF-8 character.
        self.ends_word = np.tile(np.arange(256) >> 6 != 0b10, 256)
        self.ends_word[
            [
                first << 8 | second
                for piece in surface_by_id.values()
                for first, second in pairwise(piece)
            ]
        ] = False

        self.kinds = np.array(model.kinds, np.uint8)
        surface_by_id |= {
            token_id: bytes([byte]) for byte, token_id in enumerate(self.byte_ids)
        }
        surface_by_id[self.unknown_id] = model.unknown_text
        self.surfaces = pa.array(
            [surface_by_id.get(token_id, b"") for token_id in range(len(self.kinds))],
            pa.binary(),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                self._encode_together(texts[chunk])
                for chunk in chunk_slices(texts, BYTES_AT_ONCE)
            ]
        )

    def decode(self, sequences: pa.Array) -> pa.Array:
        ids = sequences.flatten().to_numpy()
        offsets = sequences.offsets.to_numpy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self.kinds):
            raise ValueError(
                f"The model has the ids from 0 to {len(self.kinds) - 1} only."
            )
        return pa.array(
            map(self._decode_one, np.split(ids, offsets[1:] - offsets[0])[:-1]),
            pa.string(),
        )

    def _encode_together(self, texts: pa.Array) -> pa.Array:
        words, text_offsets = self._words(
            [self.normalize(text) for text in texts.cast(pa.binary()).to_pylist()]
        )
        dict_encoded = words.dictionary_encode()
        ids_by_word = self.memory.ids_of(
            dict_encoded.dictionary,
            lambda cache_misses: list(map(self._encode_word, cache_misses)),
        )
        _, byte_offsets, data = ids_by_word.take(dict_encoded.indices).buffers()
        id_offsets = (
            np.frombuffer(byte_offsets, np.int64)[text_offsets]
            // _TOKEN_ID_DTYPE.itemsize
        )
        ids = np.frombuffer(data, _TOKEN_ID_DTYPE, id_offsets[-1])
        if not self.byte_ids:
            is_unknown = ids == self.unknown_id
            repeated_unknowns = np.setdiff1d(
                np.flatnonzero(is_unknown[1:] & is_unknown[:-1]) + 1, id_offsets
            )
            ids = np.delete(ids, repeated_unknowns)
            id_offsets = id_offsets - np.searchsorted(repeated_unknowns, id_offsets)
        return pa.ListArray.from_arrays(pa.array(id_offsets, pa.int32()), ids)

    def _words(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Split texts at boundaries that no merge can cross. Return the words and each text's offsets into them."""
        joined = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = np.zeros(len(joined) + 1, bool)
        is_boundary[1:-1] = self.ends_word.take(byte_pairs(joined))
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(joined)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ), np.searchsorted(word_offsets, text_offsets)

    def _encode_word(self, word: bytes) -> bytes:
        ids = array(_TOKEN_ID_DTYPE.char)
        for piece in self._divide(word.decode().replace(" ", SPACE_MARKER)):
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self.byte_ids:
                ids.extend(self.byte_ids[byte] for byte in piece.encode())
            else:
                ids.append(self.unknown_id)
        return ids.tobytes()

    def _divide(self, word: str) -> list[str]:
        if not self.user_pieces:
            return self.backtracker.divide(word)
        first, *rest = self.user_pieces.split(word)
        pieces = self.backtracker.divide(first)
        for user_piece, segment in zip(rest[::2], rest[1::2]):
            pieces += [user_piece, *self.backtracker.divide(segment)]
        return pieces

    def _decode_one(self, ids: np.ndarray) -> str:
        if self.collapses_spaces:
            is_blank = (self.kinds[ids] == PieceType.CONTROL) | (
                ids == self.ids.get(SPACE_MARKER, -1)
            )
            ids = ids[~np.logical_and.accumulate(is_blank)]
        piece_types = self.kinds[ids]
        # Control ids decode to nothing, but the bytes on either side must not combine into one character.
        control_positions = np.flatnonzero(piece_types == PieceType.CONTROL)
        text = "".join(
            self._text_of(segment) for segment in np.split(ids, control_positions)
        )
        starts_with_piece = text and piece_types[
            np.argmax(piece_types != PieceType.CONTROL)
        ] in (PieceType.NORMAL, PieceType.USER_DEFINED)
        return (
            text.removeprefix(" ")
            if starts_with_piece and (self.adds_space or self.collapses_spaces)
            else text
        )

    def _text_of(self, ids: np.ndarray) -> str:
        """Decode ids to text, replacing each invalid UTF-8 byte with U+FFFD."""
        _, offsets, data = self.surfaces.take(ids).buffers()
        joined = data[: np.frombuffer(offsets, np.int32)[len(ids)]].to_pybytes()
        try:
            return joined.decode()
        except UnicodeDecodeError:
            return _UNDECODABLE_PATTERN.sub(
                "\N{REPLACEMENT CHARACTER}", joined.decode(errors="surrogateescape")
            )


def _read_model_bytes(model_path: str | None) -> bytes:
    return Path(
        model_path or Path(os.environ["TOKENIZER_DIR"]) / MODEL_FILE
    ).read_bytes()


def _make_codec_udf(
    spark: SparkSession,
    model_path: str | None,
    compute: Callable[[SentencePieceCodec, pa.Array], pa.Array],
    schema: str,
) -> Callable[[Column], Column]:
    model_bytes = _read_model_bytes(model_path)
    # Validate the model on the driver to fail fast rather than in every task.
    SentencePieceModel(model_bytes)
    prepare_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(model_bytes)

    def apply_codec(column: pa.Array) -> pa.Array:
        result = compute(
            get_worker_cached(SentencePieceCodec, broadcast_model.value), column
        )
        release_memory()
        return result

    # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it for each use of its result.
    return arrow_udf(apply_codec, schema).asNondeterministic()
