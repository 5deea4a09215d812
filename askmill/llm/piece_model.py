"""Load a SentencePiece BPE model and encode text exactly with it by backtracking.

BPE repeatedly merges the highest-scoring adjacent pair. The result is the only segmentation of the text
in which every two adjacent pieces, re-encoded from their characters, yield the same two pieces. It can
therefore be built left to right: take the longest piece compatible with the previous one, and backtrack
when none is. A position that failed once would fail again, so memoizing failures gives linear time.
"""

import re
import struct
from collections import defaultdict
from collections.abc import Iterator
from enum import IntEnum

import ahocorasick

# Represents a space in pieces.
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Maximum size of a worker's pair compatibility cache (about 35 MB).
MAX_REMEMBERED_PAIRS = 1_000_000

# Protobuf field numbers in the model file, for the model, piece, trainer and normalizer messages.
_PIECES, _TRAINER, _NORMALIZER, _DENORMALIZER = 1, 2, 3, 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK, _UNKNOWN_TEXT = 3, 24, 35, 44
_BEGIN_PIECE, _END_PIECE = 46, 47
_CHARACTER_MAP, _ADDS_SPACE, _COLLAPSES_SPACES, _ESCAPES_SPACES = 2, 3, 4, 5
_BPE_MODEL_TYPE = 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class SentencePieceModel:
    """A parsed model file, with pieces indexed by id. Rejects models whose behavior cannot be reproduced exactly."""

    def __init__(self, content: bytes):
        fields = list(_iter_protobuf_fields(content))
        records = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer, normalizer, denormalizer = (
            dict(
                _iter_protobuf_fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        self.pieces = [record[_TEXT].decode() for record in records]
        self.scores = [
            struct.unpack("<f", record.get(_SCORE, bytes(4)))[0] for record in records
        ]
        self.kinds = [
            PieceType(record.get(_KIND, PieceType.NORMAL)) for record in records
        ]
        self.adds_space = bool(normalizer.get(_ADDS_SPACE, True))
        self.collapses_spaces = bool(normalizer.get(_COLLAPSES_SPACES, True))
        self.character_map = normalizer.get(_CHARACTER_MAP, b"")
        self.has_byte_fallback = bool(trainer.get(_BYTE_FALLBACK))
        self.unknown_text = trainer.get(
            _UNKNOWN_TEXT, " \N{DOUBLE QUESTION MARK} ".encode()
        )
        self.begin_piece = trainer.get(_BEGIN_PIECE, b"<s>").decode()
        self.end_piece = trainer.get(_END_PIECE, b"</s>").decode()

        checks = {
            "is not of the merging kind": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
            "has unused pieces": PieceType.UNUSED in self.kinds,
            "rewrites decoded text": denormalizer.get(_CHARACTER_MAP),
            "does not mark spaces in front": trainer.get(_SPACE_AS_SUFFIX)
            or not normalizer.get(_ESCAPES_SPACES, True),
        }
        if errors := [message for message, failed in checks.items() if failed]:
            raise ValueError(f"The model cannot be used, as it {' and '.join(errors)}.")

    def ids_of(self, kind: PieceType) -> dict[str, int]:
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == kind
        }

    def control_id(self, piece: str) -> int:
        """Return the id of a control piece, such as ``begin_piece``, which encoding text never produces."""
        if (piece_id := self.ids_of(PieceType.CONTROL).get(piece)) is None:
            raise ValueError(f"The model has no control piece {piece}.")
        return piece_id

    def byte_ids(self) -> list[int]:
        """Return each byte's fallback id for out-of-vocabulary characters, or an empty list without byte fallback."""
        ids = self.ids_of(PieceType.BYTE)
        return [ids[f"<0x{byte:02X}>"] for byte in range(256) if self.has_byte_fallback]

    def user_pattern(self) -> str:
        """Return a single-group regex matching the longest user-defined piece. These are never merged or split."""
        longest_first = sorted(
            self.ids_of(PieceType.USER_DEFINED), key=len, reverse=True
        )
        return f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"


class BacktrackingEncoder:
    """Segments text exactly as BPE would. Spaces must already be escaped; any single character counts as a piece."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.matcher = ahocorasick.Automaton()
        # Maps each multi-character piece to its longest proper prefix that is also a piece.
        self.shorter: dict[str, str] = {}
        for piece in scores:
            if len(piece) > 1:
                self.matcher.add_word(piece, piece)
                prefixes = (piece[:end] for end in range(len(piece) - 1, 1, -1))
                self.shorter[piece] = next(
                    (prefix for prefix in prefixes if prefix in scores), piece[0]
                )
        self.matcher.make_automaton()
        # Lazily filled compatibility cache: left piece -> right piece -> whether it may follow.
        self._followers: dict[str, dict[str, bool]] = defaultdict(dict)
        self._remembered_pairs = 0

    def divide(self, text: str) -> list[str]:
        longest_match = list(text)
        text_length = len(text)
        get_prefix = self.shorter.get
        pair_cache = self._followers
        for last_index, piece in self.matcher.iter(text) if self.shorter else ():
            longest_match[last_index + 1 - len(piece)] = piece
        # Bitset of positions from which the remaining text has no valid segmentation.
        failed = bytearray(text_length // 8 + 1)
        pieces, position = [""], 0
        while position < text_length:
            piece = longest_match[position]
            while True:
                end = position + len(piece)
                compatible = pair_cache[pieces[-1]].get(piece)
                if compatible is not False and not failed[end >> 3] >> (end & 7) & 1:
                    if compatible or self.is_compatible(pieces[-1], piece):
                        break
                while (piece := get_prefix(piece)) is None:
                    failed[position >> 3] |= 1 << (position & 7)
                    piece = pieces.pop()
                    position -= len(piece)
            pieces.append(piece)
            position = end
        return pieces[1:]

    def is_compatible(self, left: str, right: str) -> bool:
        """Return whether BPE encodes ``left + right`` as these two pieces. An empty ``left`` means start of text."""
        if self._remembered_pairs >= MAX_REMEMBERED_PAIRS:
            self._followers.clear()
            self._remembered_pairs = 0
        compatible = self._followers[left][right] = self.merge(left + right) == (
            [left, right] if left else [right]
        )
        self._remembered_pairs += 1
        return compatible

    def merge(self, text: str) -> list[str]:
        """Apply naive BPE, merging the highest-scoring pair first and the leftmost on ties. For short texts only."""
        symbols = list(text)
        get_score = self.scores.get
        neg_inf = float("-inf")
        scores = [
            get_score(left + right, neg_inf) for left, right in zip(text, text[1:])
        ]
        while scores and (best_score := max(scores)) > neg_inf:
            best_index = scores.index(best_score)
            symbols[best_index] += symbols.pop(best_index + 1)
            del scores[best_index]
            for i in range(max(best_index - 1, 0), min(best_index + 1, len(scores))):
                scores[i] = get_score(symbols[i] + symbols[i + 1], neg_inf)
        return symbols


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a protobuf message: varints as ints, everything else as bytes."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field_number, message[position - size : position]
