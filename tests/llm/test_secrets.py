"""Test the secret-scanning automaton against Python's ``re`` module. All credentials are synthetic test data."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from askmill.llm import queries
from askmill.llm.automaton import LANE_BYTES, compile_patterns
from askmill.llm.secrets import (
    GENERIC_RULES,
    RULES,
    SecretRule,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpus import bag, documents, generate_long_text, edge_case_rows

GENERIC_SCANNER = SecretScanner(GENERIC_RULES)
ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)
FRAGMENTS = [
    "token",
    "PassWd",
    "api_key",
    "apikey",
    "=",
    ": ",
    '"',
    " ",
    "AKIA",
    "ABCD1234",
    "0123abcdef",
    "é",
    "🙂",
    "x",
]


def reference_generic_spans(
    text: str | None, group: int = 2
) -> list[tuple[str, int, int]]:
    spans = [
        (*match.span(group), 0)
        for match in ASSIGNMENT_PATTERN.finditer(text or "")
        if len(match[2]) >= 6
    ]
    spans += [
        (*match.span(), 1)
        for match in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(match[0]) >= 20
    ]
    spans += [
        (*match.span(), 2)
        for match in re.finditer("[0-9a-f]+", text or "")
        if len(match[0]) >= 24
    ]
    return [
        (GENERIC_RULES[rule_index].kind, start, end)
        for start, end, rule_index in sorted(spans, key=lambda span: span[::2])
    ]


def scan_texts(scanner: SecretScanner, texts: list[str]) -> list[list[tuple]]:
    return [
        [tuple(span.values()) for span in spans]
        for spans in scanner.spans(pa.array(texts, pa.string())).to_pylist()
    ]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=120).map("".join), max_size=6
    )
)
def test_spans_match_regex_reference(texts):
    assert scan_texts(GENERIC_SCANNER, texts) == [
        reference_generic_spans(text) for text in texts
    ]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=120).map("".join), max_size=6
    )
)
def test_spans_with_context_equal_full_regex_matches(texts):
    actual = GENERIC_SCANNER.spans(
        pa.array(texts, pa.string()), with_context=True
    ).to_pylist()
    assert [[tuple(span.values()) for span in spans] for spans in actual] == [
        reference_generic_spans(text, 0) for text in texts
    ]


def test_match_below_min_length_still_consumes_input():
    assert scan_texts(GENERIC_SCANNER, ["token: token: abcdefgh"]) == [[]]


def test_match_crosses_lane_boundaries_but_not_text_boundaries():
    long_text = "token =" + " " * (3 * LANE_BYTES) + "Z" * (4 * LANE_BYTES)
    assert scan_texts(
        GENERIC_SCANNER, [long_text, "0123456789abcdef", "0123456789abcdef"]
    ) == [reference_generic_spans(long_text), [], []]


def test_equivalent_patterns_minimise_to_same_state_count():
    state_counts = [
        len(compile_patterns([pattern]).transitions)
        for pattern in ("(a|b)*abb", "(a*b*)*a(bb|bb)")
    ]
    assert state_counts == [5, 5]


def test_reverse_scan_finds_match_start_positions():
    data = b"cab abab b"
    positions, accepted = compile_patterns(["ab", "b+ "], search_backwards=True).scan(
        np.frombuffer(data[::-1], np.uint8)
    )
    assert dict(zip(len(data) - 1 - positions, accepted)) == {
        1: 1,
        4: 1,
        6: 1,
        2: 2,
        7: 2,
    }


@pytest.mark.parametrize("pattern", [r"(a)\1", r"^a", r"a(?=b)", r"a*"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        SecretScanner([SecretRule("bad", pattern)])


def test_detects_known_token_formats():
    key = "-----BEGIN RSA PRIVATE KEY-----\nTUFERSBVUA==\n-----END RSA PRIVATE KEY-----"
    texts = [
        "use ghp_" + "Z" * 36,
        "xoxb-000-MADE-UP-FOR-TEST",
        f"a {key} b",
        "ghp_short, and plain words",
    ]
    assert scan_texts(SecretScanner(RULES), texts) == [
        [("github", 4, 44)],
        [("slack", 0, 25)],
        [("private_key", 2, 2 + len(key))],
        [],
    ]


def test_find_secrets_returns_spans_for_every_row(spark):
    rows = [
        (1, "é token = '" + "ab12" * 8 + "' AKIA" + "Z" * 16),
        (2, f"{generate_long_text()} token=made-up"),
        *edge_case_rows(),
    ]
    actual = find_secrets(documents(spark, rows)).collect()
    assert bag((row.doc_id, list(map(tuple, row.spans))) for row in actual) == bag(
        (doc_id, reference_generic_spans(text)) for doc_id, text in rows
    )


def test_redaction_masks_overlapping_secrets_once_and_preserves_other_text(spark):
    docs_df = documents(
        spark, [(1, "é token = '" + "ab12" * 8 + "' end"), *edge_case_rows()]
    )
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert bag(redacted_df.select("doc_id", "text").collect()) == bag(
        [(1, "é token = '[SECRET]' end"), *edge_case_rows()]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_secrets(documents(spark, [])).count()
        == redact_secrets(documents(spark, [])).count()
        == 0
    )


def test_report_span_includes_key_name_but_min_length_applies_to_value(spark, tmp_path):
    rows = [(1, "🙂 Token = '" + "ab12" * 6 + "' password=short")]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    [row] = queries.secret_scan(spark, str(tmp_path)).collect()
    serialised_spans = "assign:2:35,hex:11:35"
    assert tuple(row) == (
        1,
        1,
        0,
        1,
        hashlib.sha256(serialised_spans.encode()).hexdigest(),
        serialised_spans,
    )


def test_report_matches_regex_reference_on_sample_data(spark, sample_dir):
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    report = queries.secret_scan(spark, sample_dir).collect()
    assert len(report) == len(texts) and any(row.n_assign for row in report)
    for row in report:
        spans = reference_generic_spans(texts[row.doc_id], group=0)
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)


@settings(deadline=None, max_examples=50)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(FRAGMENTS),
            st.sampled_from([1, 1, LANE_BYTES - 1, 3 * LANE_BYTES]),
        )
    )
)
def test_scan_matches_sequential_reference_when_state_spans_many_lanes(runs):
    data = "".join(
        fragment * count
        for fragment, count in [("token", 1), (" ", 5000), ("=x", 1), *runs]
    ).encode()[::-1]
    automaton = GENERIC_SCANNER.starts
    state = GENERIC_SCANNER.starts.start
    expected = []
    for position, byte in enumerate(data):
        state = automaton.transitions.item(state, automaton.classes.item(byte))
        if accepted := automaton.accepts.item(state):
            expected.append((position, accepted))
    assert (
        expected
        and list(zip(*automaton.scan(np.frombuffer(data, np.uint8)))) == expected
    )
