import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from askmill.llm import queries
from askmill.llm.collocations import find_collocations, score_phrases
from askmill.llm.phrase_counts import PhraseCounts, count_phrases, compute_fingerprints
from askmill.llm.words import HASH_MULTIPLIER
from tests.llm.corpus import bag, edge_case_rows, with_conflicting_columns

COLUMNS = ("lang", "rank", "phrase", "count", "left", "right", "words", "score")


def documents(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "lang string, text string").coalesce(3)
    )


def count_all_phrases(rows: list[tuple], max_words: int = 4) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for length in range(1, max_words + 1):
                counts["und" if lang is None else lang].update(
                    zip(*(words[offset:] for offset in range(length)))
                )
    return counts


def reference_collocations(
    rows: list[tuple], min_count: int = 30, per_language: int = 2000
) -> list[tuple]:
    """Compute the expected collocations by counting every phrase, returning tuples in ``COLUMNS`` order."""
    results = []
    for lang, counts in count_all_phrases(rows).items():
        candidates = {
            phrase: count
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= min_count
        }
        subsumed = {
            phrase[start:end]
            for phrase, count in candidates.items()
            for start in range(len(phrase))
            for end in range(start + 2, len(phrase) + (start > 0))
            if 100 * count >= 80 * counts[phrase[start:end]]
        }
        scored = []
        for phrase in candidates.keys() - subsumed:
            split_counts = [
                (counts[phrase[:i]], counts[phrase[i:]]) for i in range(1, len(phrase))
            ]
            min_score_split = min(
                split_counts,
                key=lambda part_counts: 2_000_000 * counts[phrase] // sum(part_counts),
            )
            scored.append(
                (
                    " ".join(phrase),
                    counts[phrase],
                    *min_score_split,
                    2_000_000 * counts[phrase] // sum(min_score_split),
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        total_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        results += [
            (lang, rank, *row[:-1], total_words, row[-1])
            for rank, row in enumerate(scored[:per_language], 1)
        ]
    return results


def test_fingerprints_match_polynomial_rolling_hash():
    values = np.random.default_rng(0).integers(0, 2**64, 50, np.uint64)
    expected = [
        sum(
            int(values[start + offset]) * int(HASH_MULTIPLIER) ** offset
            for offset in range(3)
        )
        for start in range(48)
    ]
    assert compute_fingerprints(values, np.arange(48), 3).tolist() == [
        value % 2**64 for value in expected
    ]


@pytest.mark.parametrize("fingerprint_bits", [3, 46])
def test_counts_are_exact_across_batches_and_buckets_despite_fingerprint_collisions(
    spark, settings, fingerprint_bits
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 20})
    rng = random.Random(0)
    tokens = [*"aaabbcdeAÉé", "x\xa0y", "\0", ".", "\r", "\t", "b,"]
    rows = [
        (rng.choice(["en", "", None]), " ".join(rng.choices(tokens, k=num_tokens)))
        for num_tokens in range(90)
    ]
    actual = count_phrases(
        documents(spark, rows),
        4,
        3,
        25,
        bucket_entries=30,
        fingerprint_bits=fingerprint_bits,
    )
    assert bag(actual.phrases.collect()) == bag(
        (lang, " ".join(phrase), len(phrase), count)
        for lang, counts in count_all_phrases(rows, 3).items()
        for phrase, count in counts.items()
        if count >= 4
    )


def test_ties_subphrases_and_edge_case_rows_match_brute_force(spark):
    rows = [
        *[("en", "New York City. z é, z z; é z")] * 8,
        *[("en", "new york, york city! york city? york city")] * 2,
        # Exceeds the chunk size, and has enough occurrences in one batch to overflow a pointer's count field.
        ("en", "lalalalala " * 400_000),
        *[("und", "one two"), (None, "ONE\ttwo")] * 2,
        *[("de", text) for _, text in edge_case_rows()],
    ]
    actual = (
        find_collocations(documents(spark, rows), min_count=3, per_language=4)
        .select(*COLUMNS)
        .collect()
    )
    assert bag(actual) == bag(reference_collocations(rows, 3, 4))
    assert {"york city", "one two"} <= {
        row.phrase for row in actual
    } and "new york" not in {row.phrase for row in actual}


def test_score_is_exact_when_products_exceed_64_bits(spark):
    count = 2**62 - 1
    rows = [("en", "a", 1, 2**63 - 1), ("en", "b", 1, count), ("en", "a b", 2, count)]
    phrases_df = spark.createDataFrame(
        rows, "lang string, phrase string, length int, count long"
    )
    assert score_phrases(
        PhraseCounts(phrases_df, phrases_df)
    ).first().score == 2_000_000 * count // (2**63 - 1 + count)


def test_empty_input_returns_no_rows(spark):
    assert find_collocations(documents(spark, [])).count() == 0


def test_top_collocations_match_brute_force_on_sample_data(spark, sample_dir):
    expected = reference_collocations(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("lang", "text")
        .collect()
    )
    assert expected and bag(
        queries.top_collocations(spark, sample_dir).collect()
    ) == bag(expected)
