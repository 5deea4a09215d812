"""Encode batches of texts as token ids, using a tokenizer file from the ``tokenizers`` library."""

import json
import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from askmill.llm.execution import chunk_slices
from askmill.llm.word_memory import WordCache

TOKEN_DTYPE = np.dtype("<u4")

# Each worker caches the token ids of up to half a million words, in 32 MB.
MEMORY_BITS = 19

# Per-call tokenizer overhead exceeds the cost of a word, so uncached words are joined into strings of this many.
WORDS_PER_CALL = 200

# Bytes of text encoded per chunk. Larger chunks are no faster, and tokenizer output is memory-intensive.
BYTES_AT_ONCE = 2**19


class TokenEncoder:
    """Batch encoder that returns exactly the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges a word with the following space. Texts can therefore be split into
    words, each distinct word encoded once, and the ids gathered with Arrow, which is many times faster.
    Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Each task has a single core, and every tokenizer thread would hold its own memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.token_bytes = _get_token_bytes(json.loads(tokenizer_json))
        self.memory = WordCache(MEMORY_BITS)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids, packed as little-endian unsigned 32-bit integers."""
        return [
            ids
            for rows in chunk_slices(texts, BYTES_AT_ONCE)
            for ids in self._encode_together(texts[rows])
        ]

    def _encode_together(self, texts: pa.Array) -> list[bytes]:
        utf8_texts = texts.cast(pa.binary()).to_pylist()
        if self.token_bytes is None:
            return self._ids(utf8_texts)
        words, text_offsets = _split_before_spaces(utf8_texts)
        dict_encoded = words.dictionary_encode()
        ids = self.memory.ids_of(dict_encoded.dictionary, self._word_ids).take(
            dict_encoded.indices
        )
        _, offsets, data = ids.buffers()
        return [
            data[start:end].to_pybytes()
            for start, end in pairwise(np.frombuffer(offsets, np.int64)[text_offsets])
        ]

    def _word_ids(self, words: np.ndarray) -> np.ndarray:
        data = np.frombuffer(b"".join(words), np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths)
        ids = np.empty(len(words), object)
        is_joinable = (data[ends - lengths] == ord(" ")) & _follows_visible_char(
            data, ends
        )
        for mask, encode_fn in (
            (is_joinable, self._joined_ids),
            (~is_joinable, self._ids),
        ):
            ids[mask] = np.array(encode_fn(words[mask].tolist()), object)
        return ids

    def _joined_ids(self, words: list[bytes]) -> list[bytes]:
        """Encode words as concatenated strings, then split the ids back into words using token byte lengths."""
        strings = [
            b"".join(words[i : i + WORDS_PER_CALL])
            for i in range(0, len(words), WORDS_PER_CALL)
        ]
        ids = b"".join(self._ids(strings))
        token_ends = np.cumsum(self.token_bytes[np.frombuffer(ids, TOKEN_DTYPE)])
        offsets = (
            np.searchsorted(token_ends, np.cumsum([0, *map(len, words)]), "right")
            * TOKEN_DTYPE.itemsize
        )
        return [ids[start:end] for start, end in pairwise(offsets.tolist())]

    def _ids(self, texts: list[bytes]) -> list[bytes]:
        encodings = self.tokenizer.encode_batch_fast(
            [text.decode() for text in texts], add_special_tokens=False
        )
        return [np.array(encoding.ids, TOKEN_DTYPE).tobytes() for encoding in encodings]


def _get_token_bytes(config: dict) -> np.ndarray | None:
    """Return the byte length of each token by id, or None if the tokenizer may not preserve word boundaries."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    preserves_word_boundaries = (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    )
    if not preserves_word_boundaries:
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])


def _follows_visible_char(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of positions that follow printable ASCII or a two-byte character from U+00C0 up, never whitespace."""
    last_byte = data[positions - 1]
    lead_byte = data[np.maximum(positions - 2, 0)]
    return ((last_byte > 0x20) & (last_byte < 0x7F)) | (
        (last_byte >= 0x80) & (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )


def _split_before_spaces(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split before each space that follows a visible character. Return the pieces and each text's offset into them."""
    joined = b"".join(texts)
    data = np.frombuffer(joined, np.uint8)
    text_offsets = np.cumsum([0, *map(len, texts)])
    spaces = np.flatnonzero(data[1:] == ord(" ")) + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[_follows_visible_char(data, spaces)]] = True
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pieces = pa.Array.from_buffers(
        pa.large_binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(joined)],
    )
    return pieces, np.searchsorted(boundaries, text_offsets)
