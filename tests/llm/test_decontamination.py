import random
import re

import numpy as np
import pyarrow as pa
import pytest

from askmill.llm import qgrams, queries
from askmill.llm.decontamination import (
    find_passages,
    flag_contaminated,
    remove_contaminated,
)
from askmill.llm.qgrams import ItemIndex, MatchTolerance
from tests.llm.corpus import (
    bag,
    documents,
    generate_long_text,
    edge_case_rows,
    generate_text,
)

BENCHMARK_ITEMS = [
    (1, generate_text(101, 40)),
    (2, generate_text(102, 40)),
    (3, generate_text(103, 7)),
    (4, "too short"),
    (5, None),
    (None, ""),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


def min_edit_distance(window: str, text: str) -> int:
    """Return the minimum edit distance between the window and any substring of the text, using the full DP matrix."""
    code_points = np.array(list(map(ord, text)), int)
    offsets = np.arange(len(text) + 1)
    dp_row = np.zeros(len(text) + 1, int)
    for char in window:
        dp_row = np.minimum(
            dp_row + 1, np.append(len(window), dp_row[:-1] + (code_points != ord(char)))
        )
        dp_row = np.minimum.accumulate(dp_row - offsets) + offsets
    return dp_row.min()


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "x", "y" + text[position]])
            + text[position + 1 :]
        )
    return text


def contains_fuzzy_match(text: str, item: str, tolerance: MatchTolerance) -> bool:
    windows = [
        item[start : start + tolerance.window]
        for start in range(max(len(item) - tolerance.window, 0) + 1)
    ]
    return any(
        min_edit_distance(window, text) <= len(window) * tolerance.error_rate
        for window in windows
    )


@pytest.mark.parametrize("max_hits", [50, qgrams.MAX_HITS])
def test_qgram_filter_has_no_false_negatives_within_edit_budget(monkeypatch, max_hits):
    monkeypatch.setattr(qgrams, "MAX_HITS", max_hits)
    rng = random.Random(max_hits)
    tolerance = MatchTolerance(window=40, error_rate=0.1, min_length=20, q=4)
    items = ["".join(rng.choices("abcd", k=length)) for length in (25, 40, 63)]
    noise = ["".join(rng.choices("abcd", k=rng.randrange(30))) for _ in range(300)]
    texts = [
        noise[n] + apply_random_edits(rng, items[n % 3], rng.randrange(12)) + noise[-n]
        for n in range(150)
    ]
    matches = ItemIndex(pa.array(items), tolerance).matches(pa.array(texts))
    expected = {
        (doc, item)
        for doc in range(150)
        for item in range(3)
        if contains_fuzzy_match(texts[doc], items[item], tolerance)
    }
    assert set(zip(*matches[:2].tolist())) == expected
    assert 40 < len(expected) < 140


def test_flags_exact_fuzzy_and_partial_matches_but_not_clean_rows(spark):
    first_item, second_item, short_item = (text for _, text in BENCHMARK_ITEMS[:3])
    contaminated_rows = [
        (1, f"Émile: {first_item}. More."),
        (2, second_item.upper().replace(" ", " | ")),
        (3, apply_random_edits(random.Random(0), first_item, 8)),
        (4, f"{generate_text(1, 20)} {second_item[70:190]} {generate_text(2, 20)}"),
        (5, short_item),
        (None, first_item),
        (6, first_item),
    ]
    clean_rows = [
        (6, generate_text(6, 50)),
        (7, "too short"),
        (8, first_item[:40]),
        (9, first_item[40:80]),
        *edge_case_rows(),
    ]
    docs_df = documents(spark, contaminated_rows + clean_rows)
    flagged = flag_contaminated(docs_df, benchmark(spark)).collect()
    assert bag((row.doc_id, row.contaminated) for row in flagged) == bag(
        [(doc_id, True) for doc_id, _ in contaminated_rows]
        + [(doc_id, False) for doc_id, _ in clean_rows]
    )
    assert [tuple(row.passages[0]) for row in flagged if row.doc_id == 1] == [
        (7, 7 + len(first_item), 1, 0)
    ]

    filtered_df = remove_contaminated(docs_df, benchmark(spark))
    assert filtered_df.columns == docs_df.columns and bag(
        filtered_df.select("doc_id", "text").collect()
    ) == bag(clean_rows)
    non_broadcast_df = find_passages(
        docs_df, benchmark(spark), broadcast_characters=200
    )
    assert bag(non_broadcast_df.collect()) == bag(
        find_passages(docs_df, benchmark(spark)).collect()
    )


def test_finds_verbatim_windows_at_every_offset():
    item = generate_text(1, 50)
    texts = [
        f"{generate_text(start, 9)}{item[start : start + 80]}{generate_text(-start, 9)}"
        for start in range(2, len(item) - 79)
    ]
    row_indices, _, _, _, edit_distances = ItemIndex(
        pa.array([item]), MatchTolerance()
    ).matches(pa.array(texts))
    assert row_indices.tolist() == list(range(len(texts))) and not edit_distances.any()


@pytest.mark.parametrize("broadcast_characters", [0, 10**6])
def test_single_scan_matches_brute_force_edit_distance_with_default_tolerance(
    spark, broadcast_characters
):
    rng = random.Random(1)
    rows_read = spark.sparkContext.accumulator(0)
    items = ["".join(rng.choices("abcd", k=length)) for length in (30, 50, 80, 81, 95)]
    noise = ["".join(rng.choices("abcd", k=rng.randrange(120))) for _ in range(100)]
    texts = [
        noise[n] + apply_random_edits(rng, items[n % 5], rng.randrange(13)) + noise[-n]
        for n in range(100)
    ]
    expected = [
        (doc, item)
        for doc in range(100)
        for item in range(5)
        if contains_fuzzy_match(texts[doc], items[item], MatchTolerance())
    ]

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = documents(
        spark, [*enumerate(texts), (100, f"{generate_long_text()} {items[2]}")]
    )
    docs_df = docs_df.mapInArrow(count_rows_read, docs_df.schema)
    passages_df = find_passages(
        docs_df,
        benchmark(spark, list(enumerate(items))),
        broadcast_characters=broadcast_characters,
    )
    assert sorted(map(tuple, passages_df.select("doc_id", "item_id").collect())) == [
        *expected,
        (100, 2),
    ]
    assert 30 < len(expected) < 80 and rows_read.value == 101


def test_short_items_match_exactly_as_whole_words(spark):
    items_df = benchmark(
        spark, [(1, "What is the capital of Peru?"), (2, "Lima"), (3, "LIMA!")]
    )
    texts = [
        "What is the capital of Peru?",
        "Somewhat is the capital of Peru",
        "Ah, Lima.",
        "sublimation",
        "lim a",
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    flagged = [
        (row.contaminated, *map(bag, row[2:]))
        for row in sorted(flag_contaminated(docs_df, items_df).collect())
    ]
    no_match = False, [], []
    assert flagged == [
        (True, [(0, 27, 1, 0)], []),
        no_match,
        (False, [], [(4, 8, 2, 0), (4, 8, 3, 0)]),
        no_match,
        no_match,
    ]
    non_broadcast_df = find_passages(docs_df, items_df, broadcast_characters=0)
    assert bag(non_broadcast_df.collect()) == bag(
        find_passages(docs_df, items_df).collect()
    )


def test_empty_tables(spark):
    assert flag_contaminated(documents(spark, []), benchmark(spark)).count() == 0
    assert remove_contaminated(
        documents(spark, edge_case_rows()), benchmark(spark, [])
    ).count() == len(edge_case_rows())


def test_rejects_error_rate_too_high_for_qgram_lemma():
    with pytest.raises(ValueError):
        MatchTolerance(error_rate=0.3)


def test_flags_exactly_the_sample_documents_that_quote_benchmark_items(
    spark, sample_dir
):
    def normalize_text(text: str) -> str:
        return re.sub(r"\W+", " ", text.upper()).strip()

    items = [
        normalize_text(row.text)
        for row in spark.read.parquet(f"{sample_dir}/benchmark.parquet").collect()
    ]
    item_substrings = {
        item[start : start + 60]
        for item in items
        for start in range(0, len(item) - 60, 10)
    }
    texts = {
        row.doc_id: normalize_text(row.text)
        for row in spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, sample_dir).collect()
        if row.contaminated
    }
    full_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    assert full_match_ids and full_match_ids <= flagged_ids
    assert all(
        any(substring in texts[doc_id] for substring in item_substrings)
        for doc_id in flagged_ids
    )
