"""Find and redact credentials, using a single deterministic finite automaton (DFA) for all rules.

The DFA makes one reverse pass over each text and marks every byte offset at which a match of any rule
starts. Forward matching then runs only from those few offsets to find where each match ends.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from askmill.llm.automaton import SEPARATOR, compile_patterns
from askmill.llm.execution import make_text_udf, sanitize_text

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that matches the ``value`` pattern immediately after the ``context`` pattern.

    A rule's matches are leftmost-longest and non-overlapping. A match whose value is shorter than
    ``min_length`` bytes still consumes its input, but is not reported.
    """

    kind: str
    value: str
    context: str = ""
    min_length: int = 1


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        context=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Rules for the published formats of common tokens and keys.
FORMAT_RULES = (
    SecretRule("github", r"(gh[pousr]|github_pat)_[A-Za-z0-9_]+", min_length=40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_length=20),
    SecretRule("stripe", r"[rs]k_(live|test)_[A-Za-z0-9]+", min_length=24),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", min_length=39),
    SecretRule(
        "jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", min_length=30
    ),
    SecretRule(
        "bearer",
        r"[A-Za-z0-9+/_.=~-]+",
        context=r"(?i:authorization):\x20*(Bearer|Basic)\x20+",
        min_length=16,
    ),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
)

RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    with_context: bool = False,
) -> DataFrame:
    """Return one ``(doc_id, spans)`` row per input row, including duplicate rows and null ids.

    A span is ``(kind, start, end)`` in code points, with an exclusive end. Spans are sorted by start,
    then by rule order; spans of different kinds may overlap. Null or empty text has no spans.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.

    By default a span covers only the value. ``with_context`` extends it to the full match, such as a password and its key name.
    """
    find_spans = partial(_get_scanner(tuple(rules)).spans, with_context=with_context)
    scan_udf = make_text_udf(documents.sparkSession, find_spans, SPANS_SCHEMA)
    return documents.select("doc_id", scan_udf(sanitize_text()).alias("spans"))


def redact_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace the secrets in ``text`` with ``mask``, merging overlapping secrets into a single mask.

    Null text and text without secrets are unchanged. Duplicate rows and all other columns are preserved.
    """
    scanner = _get_scanner(tuple(rules))
    redact_udf = make_text_udf(
        documents.sparkSession, lambda texts: scanner.redacted(texts, mask), "string"
    )
    return documents.withColumn("text", coalesce(redact_udf(sanitize_text()), "text"))


class SecretScanner:
    """Scans batches of texts with a compiled set of rules."""

    def __init__(self, rules: Sequence[SecretRule]):
        self.rules = rules
        patterns = [f"(?:{rule.context})(?:{rule.value})" for rule in rules]
        self.starts = compile_patterns(patterns, search_backwards=True)
        if self.starts.accepts[self.starts.start]:
            raise ValueError("A rule must not match the empty text.")
        self.matchers = [compile_patterns([pattern]) for pattern in patterns]
        self.contexts = [compile_patterns([rule.context]) for rule in rules]

    def spans(self, texts: pa.Array, with_context: bool = False) -> pa.Array:
        """Return each text's spans in code points, covering the values or, if ``with_context``, the full matches."""
        encoded = texts.cast(pa.binary()).to_pylist()
        spans = []
        for text, text_spans in zip(encoded, self._byte_spans(encoded, with_context)):
            if text_spans and not text.isascii():
                is_char_start = np.frombuffer(text, np.uint8) & 0xC0 != 0x80
                char_offsets = np.concatenate([[0], np.cumsum(is_char_start)])
                text_spans = [
                    (char_offsets[start], rule_index, char_offsets[end])
                    for start, rule_index, end in text_spans
                ]
            spans.append(
                [
                    (self.rules[rule_index].kind, start, end)
                    for start, rule_index, end in text_spans
                ]
            )
        return pa.array(spans, _ARROW_SPANS_TYPE)

    def redacted(self, texts: pa.Array, mask: str) -> pa.Array:
        """Return each text with its secrets masked, or null if it has none."""
        encoded = texts.cast(pa.binary()).to_pylist()
        results = []
        for text, text_spans in zip(encoded, self._byte_spans(encoded)):
            segments, position = [], 0
            for start, _, end in text_spans:
                if start >= position:
                    segments.append(text[position:start])
                position = max(position, end)
            results.append(
                mask.encode()
                .join([*segments, text[position:]])
                .decode(errors="replace")
                if text_spans
                else None
            )
        return pa.array(results, pa.string())

    def _byte_spans(
        self, texts: list[bytes], with_context: bool = False
    ) -> list[list[tuple[int, int, int]]]:
        """Return each text's sorted ``(start, rule_index, end)`` spans, using byte offsets."""
        data = SEPARATOR.join(texts)
        text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        reverse_offsets, accept_masks = self.starts.scan(
            np.frombuffer(data, np.uint8)[::-1]
        )
        starts = (len(data) - 1 - reverse_offsets)[::-1]
        accept_masks = accept_masks[::-1]
        spans_by_text = [[] for _ in texts]
        for rule_index in range(len(self.rules)):
            for match_start, value_start, end in self._matches(
                data, rule_index, starts[accept_masks >> rule_index & 1 == 1]
            ):
                start = match_start if with_context else value_start
                text_index = np.searchsorted(text_offsets, start, "right") - 1
                spans_by_text[text_index].append(
                    (
                        int(start - text_offsets[text_index]),
                        rule_index,
                        int(end - text_offsets[text_index]),
                    )
                )
        return [sorted(spans) for spans in spans_by_text]

    def _matches(
        self, data: bytes, rule_index: int, starts: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield a rule's reportable matches as ``(start, value_start, end)``, given all its match start offsets."""
        end = 0
        while (next_index := np.searchsorted(starts, end)) < len(starts):
            start = int(starts[next_index])
            end = self.matchers[rule_index].longest_match(data, start, len(data))
            value_start = self.contexts[rule_index].longest_match(data, start, end - 1)
            if (
                value_start is not None
                and end - value_start >= self.rules[rule_index].min_length
            ):
                yield start, value_start, end


_get_scanner = cache(SecretScanner)
