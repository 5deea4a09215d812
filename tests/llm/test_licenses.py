import random
import re
from collections import defaultdict

from askmill.llm import queries
from askmill.llm.license_templates import COMMON_NAME_TEMPLATES, NOTICE_TEMPLATES
from askmill.llm.licenses import scan_licenses
from tests.llm.corpus import (
    bag,
    documents,
    generate_long_text,
    edge_case_rows,
    generate_text,
)

MIT_GRANT = NOTICE_TEMPLATES[0].text.split()


def split_words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def find_license_mentions(text: str | None) -> list[tuple[int, str]]:
    words = split_words(text)
    phrases = [
        (template.text.split(), template.label) for template in COMMON_NAME_TEMPLATES
    ]
    return [
        (pos, label)
        for pos in range(len(words))
        for phrase, label in phrases
        if words[pos : pos + len(phrase)] == phrase
    ]


def test_finds_all_license_name_mentions_in_every_row(spark):
    rows = [
        (1, "MIT license, mit LICENSE;mit_license apache\nlicense"),
        (1, "the GNU General-Public License"),
        (
            2,
            "submit license; MİT license; general public; apache licenses; émit license",
        ),
        (3, "mit license"),
        (3, "mit license"),
        (None, "apache license"),
        (4, f"{generate_long_text()} MIT license"),
        *edge_case_rows(),
    ]
    actual = scan_licenses(documents(spark, rows), COMMON_NAME_TEMPLATES).collect()
    assert bag(
        (row.doc_id, row.n_words, [(m.first_word, m.label) for m in row.matches])
        for row in actual
    ) == bag(
        (doc_id, len(split_words(text)), find_license_mentions(text))
        for doc_id, text in rows
    )


def test_edited_notice_matches_as_one_span_and_fragment_does_not_match(spark):
    # Two insertions and one deletion spread the k-gram matches over three diagonals, each below the threshold.
    edited_words = [*MIT_GRANT[:14], "exact", "new", *MIT_GRANT[14:30], *MIT_GRANT[31:]]
    rows = [
        (1, f"{generate_text(1, 10)} {' '.join(edited_words)} {generate_text(2, 10)}"),
        (2, " ".join(MIT_GRANT[:12])),
        (3, generate_text(3, 200)),
    ]
    matches_by_doc = {
        row.doc_id: row.matches
        for row in scan_licenses(documents(spark, rows)).collect()
    }
    [span] = matches_by_doc[1]
    assert (span.label, span.first_word, span.last_word) == (
        "mit",
        10,
        9 + len(split_words(" ".join(edited_words))),
    )
    assert 0.9 < span.score < 1
    assert matches_by_doc[2] == matches_by_doc[3] == []
    assert (
        not scan_licenses(documents(spark, rows), max_drift=0)
        .filter("size(matches) > 0")
        .count()
    )


def reference_notice_spans(
    text: str, notice: str, k: int = 3, max_drift: int = 4
) -> list[tuple[int, int, float]]:
    """Return ``(first_word, last_word, score)`` spans by comparing every text k-gram with every notice k-gram."""
    words = split_words(text)
    notice_words = split_words(notice)
    diagonals = defaultdict(set)
    bands = []
    for text_pos in range(len(words)):
        for notice_pos in range(len(notice_words) - k + 1):
            if (
                words[text_pos : text_pos + k]
                == notice_words[notice_pos : notice_pos + k]
            ):
                diagonals[text_pos - notice_pos] |= {
                    (text_pos + offset, notice_pos + offset) for offset in range(k)
                }
    for diagonal in sorted(diagonals):
        if not any(diagonal - drift in diagonals for drift in range(1, max_drift + 1)):
            bands.append(set())
        bands[-1] |= diagonals[diagonal]
    band_positions = [[set(positions) for positions in zip(*band)] for band in bands]
    spans = [
        (
            min(text_hits),
            max(text_hits),
            min(len(text_hits), len(notice_hits)) / len(notice_words),
        )
        for text_hits, notice_hits in band_positions
    ]
    return sorted(span for span in spans if span[2] >= 0.6)


def test_merged_spans_match_brute_force(spark):
    rng = random.Random(0)

    def make_edited_notice() -> str:
        words = MIT_GRANT[:]
        for seed in range(rng.randrange(9)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(4)] = generate_text(
                seed, rng.randrange(7)
            ).split()
        return " ".join(words)

    texts = [
        f"{make_edited_notice()} {generate_text(i, i % 5)} {make_edited_notice()}"
        for i in range(40)
    ]
    actual = sorted(
        scan_licenses(
            documents(spark, list(enumerate(texts))), NOTICE_TEMPLATES[:1]
        ).collect()
    )
    expected = [
        reference_notice_spans(text, NOTICE_TEMPLATES[0].text) for text in texts
    ]
    assert [
        [(span.first_word, span.last_word, span.score) for span in row.matches]
        for row in actual
    ] == expected
    assert 40 < sum(map(len, expected)) < 80


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).count() == 0


def test_report_matches_reference_and_uses_no_python_udfs(spark, sample_dir):
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    report_df = queries.license_scan(spark, sample_dir)
    rows = report_df.collect()
    assert len(rows) == len(texts) and any(row.n_base for row in rows)
    for row in rows:
        mentions = find_license_mentions(texts[row.doc_id])
        starts = [pos for pos, _ in mentions]
        labels = sorted({label for _, label in mentions})
        assert row[1:6] == (
            len(split_words(texts[row.doc_id])),
            len(mentions),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1
    assert not re.search(
        "Python|Arrow|ExistingRDD",
        report_df._jdf.queryExecution().executedPlan().toString(),
    )
