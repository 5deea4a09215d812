"""SentencePiece text normalization: character mapping and whitespace cleanup applied before tokenization."""

import re
from array import array
from collections.abc import Iterator

import numpy as np

from askmill.llm.piece_model import SPACE_MARKER, PieceType, SentencePieceModel

_SPACE_MARKER_BYTES = SPACE_MARKER.encode()
_REPEATED_SPACES_RE = re.compile(b"  +")


def byte_pairs(text: bytes) -> np.ndarray:
    """Return each pair of adjacent bytes as a 16-bit integer."""
    data = np.frombuffer(text, np.uint8)
    return data[:-1].astype(np.uint16) << 8 | data[1:]


class CharacterMap:
    """A model's normalization rules in their precompiled form: a double-array trie pointing into a replacement table."""

    def __init__(self, content: bytes):
        trie_end = 4 + int.from_bytes(content[:4], "little")
        units = np.frombuffer(content[4:trie_end], "<u4").astype(np.int64)
        self._replacements = content[trie_end:]
        # Each node packs its byte label, an end-of-rule flag and a scaled offset to its children. Leaves set bit 31.
        self._bytes = array("q", units & 0x800000FF)
        self._ends_rule = array("b", units >> 8 & 1)
        self._children = array(
            "q", np.arange(len(units)) ^ (units >> 10) * np.where(units & 0x200, 256, 1)
        )
        self._pointers = array("q", units & 0x7FFFFFFF)

    def longest_rule(self, text: bytes, start: int) -> tuple[bytes, int] | None:
        """Return the replacement and end offset of the longest rule matching at ``start``, or None."""
        matches = [
            (node, end)
            for end, node in enumerate(self._path(text, start), start + 1)
            if self._ends_rule[node]
        ]
        if not matches:
            return None
        node, end = matches[-1]
        offset = self._pointers[self._children[node]]
        return self._replacements[offset : self._replacements.index(0, offset)], end

    def may_apply(self, pair: bytes) -> bool:
        """Return whether any rule could match text starting with these two bytes."""
        nodes = list(self._path(pair, 0))
        return len(nodes) == 2 or any(self._ends_rule[node] for node in nodes)

    def _path(self, text: bytes, start: int) -> Iterator[int]:
        node = 0
        for position in range(start, len(text)):
            node = self._children[node] ^ text[position]
            if self._bytes[node] != text[position]:
                return
            yield node


class Normalizer:
    """Normalizes UTF-8 text for tokenization, using plain spaces for space markers. Preserves user-defined pieces."""

    def __init__(self, model: SentencePieceModel):
        self._prefix = b" " * model.adds_space
        self._collapses = model.collapses_spaces
        self._rules = CharacterMap(model.character_map) if model.character_map else None
        self._whole = re.compile(model.user_pattern().encode())
        # Lookup table of byte pairs that may start a rule or user-defined piece. Text between them is copied.
        self._begins_unit = np.zeros((256, 256), bool)
        if self._rules:
            self._begins_unit.flat = [
                self._rules.may_apply(pair.to_bytes(2)) for pair in range(2**16)
            ]
        if self._rules or self._collapses:
            for piece in model.ids_of(PieceType.USER_DEFINED):
                self._begins_unit[tuple(piece.encode()[:2])] = True
        self._has_units = self._begins_unit.any()

    def __call__(self, text: bytes) -> bytes:
        if not text:
            return text
        parts = [self._prefix]
        after_space = self._collapses
        for part in self._parts(text):
            if part := part.lstrip(b" ") if after_space else part:
                parts.append(part)
                after_space = self._collapses and part.endswith(b" ")
        normalized = b"".join(parts).replace(_SPACE_MARKER_BYTES, b" ")
        return normalized.rstrip(b" ") if self._collapses else normalized

    def _parts(self, text: bytes) -> Iterator[bytes]:
        """Yield unmatched spans alternating with units (a user-defined piece or a rule's replacement)."""
        consumed = 0
        starts = (
            np.flatnonzero(self._begins_unit.take(byte_pairs(text + b" ")))
            if self._has_units
            else ()
        )
        for start in map(int, starts):
            if start >= consumed and (unit := self._unit(text, start)):
                yield self._stretch(text[consumed:start])
                yield unit[0]
                consumed = unit[1]
        yield self._stretch(text[consumed:])

    def _unit(self, text: bytes, start: int) -> tuple[bytes, int] | None:
        if user_match := self._whole.match(text, start):
            return user_match[0], user_match.end()
        return self._rules and self._rules.longest_rule(text, start)

    def _stretch(self, text: bytes) -> bytes:
        return _REPEATED_SPACES_RE.sub(b" ", text) if self._collapses else text
