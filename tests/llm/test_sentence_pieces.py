import hashlib
import os
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from askmill.llm import piece_model, queries, sentence_pieces
from askmill.llm.piece_model import BacktrackingEncoder, PieceType, SentencePieceModel
from askmill.llm.sentence_pieces import (
    MODEL_FILE,
    SentencePieceCodec,
    decode_ids,
    encode_texts,
    encode_and_decode,
)
from tests.llm.corpus import (
    bag,
    documents,
    generate_long_text,
    edge_case_rows,
    generate_text,
)

MODEL = (Path(os.environ["TOKENIZER_DIR"]) / MODEL_FILE).read_bytes()
REFERENCE_PROCESSOR = sentencepiece.SentencePieceProcessor(model_proto=MODEL)
CODEC = SentencePieceCodec(MODEL)

FRAGMENTS = [
    *" \t\r\n\0.;){}=-01éß漢🙂▁�",
    " " * 7,
    "the",
    "ing",
    "tion",
    "inter",
    "aa",
    "====",
    "<s>",
    "<0x41>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
    "".join
)


def encode_proto_field(field_number: int, value: int | bytes) -> bytes:
    """Serialize a protobuf field. Appending it to a model adds a piece or overrides a setting."""

    def encode_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 0x80
            else bytes([value & 0x7F | 0x80]) + encode_varint(value >> 7)
        )

    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    return encode_varint(field_number << 3) + encode_varint(value)


def encode_added_pieces(piece_type: PieceType, *pieces: str) -> bytes:
    return b"".join(
        encode_proto_field(
            1, encode_proto_field(1, piece.encode()) + encode_proto_field(3, piece_type)
        )
        for piece in pieces
    )


USER_PIECES = ["<|turn|>", "<|turn|>\n", "<|tu", "▁<sep>", "hethe", "ﬁ①", "a  b"]
VARIANTS = [
    "user",
    "collapse",
    "unknown",
    "map",
    "bare user",
    "bare collapse",
    "map user collapse unknown",
]
NORMALIZATION_FRAGMENTS = [
    *"ﬁ①Ａ¨\u00a0\u3000\u200b\x01\ufdfa",
    "e\u0301",
    "\u0323",
    "ｶﾞ",
    "\u1100\u1161\u11a8",
]
VARIED_TEXTS = st.lists(
    st.sampled_from([*FRAGMENTS, *USER_PIECES, *NORMALIZATION_FRAGMENTS, "<sep>"])
    | st.text(max_size=2)
)


@cache
def variant(
    changes: str,
) -> tuple[SentencePieceCodec, sentencepiece.SentencePieceProcessor]:
    """Return this package's codec and the reference processor for the model with ``changes`` applied."""
    model_proto = MODEL
    if "unknown" in changes:
        fields = piece_model._iter_protobuf_fields(MODEL)
        model_proto = b"".join(
            encode_proto_field(field_number, value)
            for field_number, value in fields
            if not value.startswith(b"\n\x06<0x")
        )
    overrides = {
        "map": sentencepiece.SentencePieceNormalizer(
            rule_name="nmt_nfkc"
        ).serialized_model_proto()
        + encode_proto_field(
            3,
            encode_proto_field(3, True)
            + encode_proto_field(4, False)
            + encode_proto_field(5, True),
        ),
        "user": encode_added_pieces(PieceType.USER_DEFINED, *USER_PIECES),
        "collapse": encode_proto_field(3, encode_proto_field(4, True)),
        "bare": encode_proto_field(3, encode_proto_field(3, False)),
        "unknown": encode_proto_field(2, encode_proto_field(35, False)),
    }
    model_proto += b"".join(overrides[change] for change in changes.split())
    return SentencePieceCodec(model_proto), sentencepiece.SentencePieceProcessor(
        model_proto=model_proto
    )


def reference_bpe_merge(text: str, scores: dict[str, float]) -> list[str]:
    """Merge the highest-scoring adjacent pair, leftmost on ties, until no merges remain."""
    symbols = list(text)
    while candidates := [
        index
        for index in range(len(symbols) - 1)
        if "".join(symbols[index : index + 2]) in scores
    ]:
        index = max(
            candidates, key=lambda index: scores["".join(symbols[index : index + 2])]
        )
        symbols[index : index + 2] = ["".join(symbols[index : index + 2])]
    return symbols


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=1, max_size=5), st.integers(0, 6), max_size=25
    ),
    st.text("aabbc"),
)
def test_backtracking_matches_reference_bpe_with_ties_and_unreachable_pieces(
    scores, text
):
    assert BacktrackingEncoder(scores).divide(text) == reference_bpe_merge(text, scores)


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(TEXTS, max_size=4))
def test_encode_and_decode_match_reference(texts):
    ids = CODEC.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [REFERENCE_PROCESSOR.encode(text) for text in texts]
    assert CODEC.decode(ids).to_pylist() == [
        REFERENCE_PROCESSOR.decode(REFERENCE_PROCESSOR.encode(text)) for text in texts
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([0, 1, 2, 35, 172, 198, 229, 259, 264, 28705])
        | st.integers(0, 31999),
        max_size=8,
    )
)
def test_decoding_arbitrary_ids_matches_reference(ids):
    assert CODEC.decode(pa.array([[5], ids], pa.list_(pa.int32()))[1:]).to_pylist() == [
        REFERENCE_PROCESSOR.decode(ids)
    ]


@pytest.mark.parametrize("changes", VARIANTS)
@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(VARIED_TEXTS.map("".join), max_size=4),
    st.lists(
        st.sampled_from(
            ["<unk>", "<s>", "<0x20>", "<0xC3>", "▁", "▁▁", "▁a", "a", *USER_PIECES]
        ),
        max_size=6,
    ),
)
def test_model_variants_match_reference(changes, texts, pieces):
    codec, reference = variant(changes)
    expected = [reference.encode(text) for text in texts]
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == expected
    sequences = [*expected, [reference.piece_to_id(piece) for piece in pieces]]
    decoded = codec.decode(pa.array(sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [reference.decode(ids) for ids in sequences]


def test_loads_model_from_custom_path(spark, tmp_path):
    _, reference = variant(VARIANTS[-1])
    (tmp_path / "own.model").write_bytes(reference.serialized_model_proto())
    rows = [
        *edge_case_rows(),
        (
            1,
            "  ".join([*USER_PIECES, *NORMALIZATION_FRAGMENTS, "\U00013000\U00013001"]),
        ),
    ]
    expected = [
        (doc_id, ids, reference.decode(ids))
        for doc_id, text in rows
        for ids in [reference.encode(text or "")]
    ]
    result_df = encode_and_decode(documents(spark, rows), str(tmp_path / "own.model"))
    assert bag(result_df.select("doc_id", "ids", "decoded").collect()) == bag(expected)


def test_encoding_matches_reference_with_repeated_characters_and_full_caches(
    monkeypatch,
):
    monkeypatch.setattr(sentence_pieces, "MEMORY_BITS", 3)
    monkeypatch.setattr(sentence_pieces, "BYTES_AT_ONCE", 500)
    monkeypatch.setattr(piece_model, "MAX_REMEMBERED_PAIRS", 500)
    texts = [f"{char * length}x" for char in " =a" for length in range(70)] + [
        "ab" * 50_000,
        " " * 100_001,
        generate_text(1, 900),
    ]
    assert SentencePieceCodec(MODEL).encode(
        pa.array(texts)
    ).to_pylist() == REFERENCE_PROCESSOR.encode(texts)


def test_rejects_unsupported_models():
    with pytest.raises(ValueError, match="not of the merging kind"):
        SentencePieceModel(b"")
    with pytest.raises(ValueError, match="unused pieces"):
        SentencePieceModel(MODEL + encode_added_pieces(PieceType.UNUSED, "hethe"))


def test_round_trip_preserves_columns_for_edge_case_rows(spark):
    rows = [*edge_case_rows(), (1, generate_long_text())]
    df = documents(spark, rows).withColumn("ids", lit("extra"))
    expected = [
        (doc_id, ids, REFERENCE_PROCESSOR.decode(ids))
        for doc_id, text in rows
        for ids in [REFERENCE_PROCESSOR.encode(text or "")]
    ]
    for result_df in (encode_and_decode(df), decode_ids(encode_texts(df))):
        assert result_df.columns == [*df.columns, "decoded"]
        assert bag(
            result_df.filter("result = 'extra'")
            .select("doc_id", "ids", "decoded")
            .collect()
        ) == bag(expected)
    assert encode_and_decode(documents(spark, [])).collect() == []


def test_decode_skips_null_ids_and_rejects_out_of_range_ids(spark):
    df = spark.createDataFrame([(None,), ([],), ([None, 264],)], "ids array<long>")
    assert [row.decoded for row in decode_ids(df).collect()] == ["", "", "a"]
    with pytest.raises(ValueError, match="ids from 0 to 31999"):
        CODEC.decode(pa.array([[-1]], pa.list_(pa.int32())))


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    rows = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    expected = [
        (
            row.doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(REFERENCE_PROCESSOR.decode(ids)),
        )
        for row, ids in zip(
            rows, REFERENCE_PROCESSOR.encode([row.text for row in rows])
        )
    ]
    assert bag(queries.piece_round_trip(spark, sample_dir).collect()) == bag(expected)


@pytest.mark.parametrize(("begin", "end"), [(True, False), (False, True), (True, True)])
def test_bos_and_eos_ids_match_reference(spark, begin, end):
    texts = [None, "", "<s> spelled out </s>"]
    encoded_df = encode_texts(
        documents(spark, list(enumerate(texts))), begin=begin, end=end
    ).select("doc_id", "ids")
    expected = REFERENCE_PROCESSOR.encode(
        [text or "" for text in texts], add_bos=begin, add_eos=end
    )
    assert [row.ids for row in sorted(encoded_df.collect())] == expected


def test_rejects_non_control_bos_piece():
    model = SentencePieceModel(
        MODEL + encode_proto_field(2, encode_proto_field(46, b"the"))
    )
    with pytest.raises(ValueError, match="no control piece the"):
        model.control_id(model.begin_piece)
