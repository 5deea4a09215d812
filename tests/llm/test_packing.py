import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from askmill.llm import queries
from askmill.llm.packing import (
    TOKENIZER_FILE,
    OpenSequences,
    assemble_sequences,
    tokenize_and_split,
    pack_documents,
    pack_pieces,
)
from askmill.llm.tokens import BYTES_AT_ONCE, TOKEN_DTYPE, TokenEncoder
from tests.llm.corpus import bag, documents, edge_case_rows, generate_text

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER = Tokenizer.from_file(str(TOKENIZER_DIR / TOKENIZER_FILE))
ENCODER = TokenEncoder((TOKENIZER_DIR / TOKENIZER_FILE).read_text(encoding="utf-8"))
FRAGMENTS = [
    *"  \n\t\u00a0\u0085\u2003aéß漢🙂!",
    "  ",
    "The",
    "'s",
    "12",
    "<|endoftext|>",
]


def ids_of(text: str | None) -> list[int]:
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]


def assert_contiguous(pieces: list, capacity: int) -> dict[int, int]:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
        max_size=5,
    )
)
def test_per_word_encoding_matches_tokenizer(texts):
    encoded = ENCODER.encode(pa.array(texts, pa.string()))
    assert [np.frombuffer(ids, TOKEN_DTYPE).tolist() for ids in encoded] == [
        ids_of(text)[:-1] for text in texts
    ]


def test_large_batch_preserves_text_boundaries_and_order():
    texts = [
        generate_text(1, 300),
        "",
        generate_text(2, 5),
        " \n",
        generate_text(3, 900),
    ]
    num_copies = 3 * BYTES_AT_ONCE // sum(map(len, texts))
    encoded = ENCODER.encode(pa.array(texts * num_copies))
    assert (
        encoded
        == [np.array(ids_of(text)[:-1], TOKEN_DTYPE).tobytes() for text in texts]
        * num_copies
    )


def test_normalising_tokenizer_encodes_whole_texts():
    path = TOKENIZER_DIR / "word_bpe_49k.json"
    [ids] = TokenEncoder(path.read_text(encoding="utf-8")).encode(
        pa.array(["Two  WORDS"])
    )
    assert (
        np.frombuffer(ids, TOKEN_DTYPE).tolist()
        == Tokenizer.from_file(str(path))
        .encode("Two  WORDS", add_special_tokens=False)
        .ids
    )


@pytest.mark.parametrize("capacity", [1, 7, 64])
def test_place_selects_best_fit_sequence(capacity):
    sequences, free_space = OpenSequences(capacity), []
    for length in random.Random(0).choices(range(1, capacity + 1), k=500):
        best_fit = min(
            (space for space in free_space if space >= length), default=capacity
        )
        sequence_id, offset = sequences.place(length)
        free_space += [capacity] * (sequence_id == len(free_space))
        assert free_space[sequence_id] == best_fit == capacity - offset
        free_space[sequence_id] -= length


def test_every_token_is_packed_exactly_once(spark):
    rows = [
        *((doc_id, generate_text(doc_id, doc_id)) for doc_id in range(60)),
        *edge_case_rows(),
    ]
    packed_df = pack_documents(documents(spark, rows), sequence_length=64)
    pieces = packed_df.collect()
    expected = [
        (doc_id, start, len(ids), ids[start : start + 64])
        for doc_id, text in rows
        for ids in [ids_of(text)]
        for start in range(0, len(ids), 64)
    ]
    assert bag(
        (p.doc_id, p.start, p.doc_tokens, np.frombuffer(p.ids, TOKEN_DTYPE).tolist())
        for p in pieces
    ) == bag(expected)
    sequence_lengths = assert_contiguous(pieces, 64)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert {
        sequence_id: sum(row.lengths) for sequence_id, row in sequences.items()
    } == sequence_lengths
    assert all(
        sequences[p.sequence_id].ids[4 * p.offset : 4 * (p.offset + p.length)] == p.ids
        for p in pieces
    )


def test_layout_is_independent_of_partitioning(spark):
    pieces_df = tokenize_and_split(
        documents(
            spark,
            [(doc_id, generate_text(doc_id, doc_id % 9)) for doc_id in range(200)],
        ),
        sequence_length=32,
    )
    layouts = [
        bag(pack_pieces(pieces_df.repartition(num_partitions), 5, 32).collect())
        for num_partitions in (1, 7)
    ]
    assert layouts[0] == layouts[1]


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, [])).count() == 0


def test_sample_data_packs_with_under_one_percent_padding(spark, sample_dir):
    rows = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    ids = {row.doc_id: np.array(ids_of(row.text), TOKEN_DTYPE) for row in rows}
    pieces = queries.packed_layout(spark, sample_dir).collect()
    assert all(
        p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes())
        for p in pieces
    )
    sequence_lengths = assert_contiguous(pieces, 2048)
    assert (
        sum(sequence_lengths.values())
        == sum(map(len, ids.values()))
        > 0.99 * 2048 * len(sequence_lengths)
    )
