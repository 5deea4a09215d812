import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from askmill.llm import near_duplicates, queries
from askmill.llm.minhash import (
    SimilarityConfig,
    compute_shingle_sets,
    compute_signature,
)
from askmill.llm.near_duplicates import near_duplicate_groups, remove_near_duplicates
from askmill.llm.prefix_filter import split_candidate_groups
from tests.llm.corpus import (
    bag,
    documents,
    replace_words,
    generate_long_text,
    edge_case_rows,
    generate_text,
    measure_shuffle_bytes,
)


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1 if words else 0))
    }


def components(rows: list[tuple], shingle_size: int) -> list[tuple]:
    """Return ``(doc_id, n_shingles, component_id)`` for each row, using all-pairs Jaccard similarity."""
    sets, labels = [shingles(text, shingle_size) for _, text in rows], [
        doc_id for doc_id, _ in rows
    ]
    for i, j in combinations(
        [index for index, row in enumerate(rows) if row[0] is not None and sets[index]],
        2,
    ):
        min_size, max_size = sorted((len(sets[i]), len(sets[j])))
        overlap = len(sets[i] & sets[j]) if 5 * min_size >= 4 * max_size else 0
        if 100 * overlap >= 80 * (min_size + max_size - overlap):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingle_set), label)
        for (doc_id, _), shingle_set, label in zip(rows, sets, labels)
    ]


def assert_matches_reference(spark, rows: list[tuple], **kwargs) -> None:
    actual = (
        near_duplicate_groups(documents(spark, rows), **kwargs)
        .drop("text_key")
        .collect()
    )
    assert bag(actual) == bag(components(rows, 5))


def test_minhash_signatures_approximate_jaccard_similarity():
    words = generate_text(1, 1200).split()
    left, right = compute_shingle_sets(
        pa.array([" ".join(words[:900]), " ".join(words[300:])]), 1
    )
    estimate = np.mean(compute_signature(left, 2000) == compute_signature(right, 2000))
    assert estimate == pytest.approx(
        len(np.intersect1d(left, right)) / len(np.union1d(left, right)), abs=0.04
    )


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    words = generate_text(1, 200).split()
    rows = [
        # Sharing 40 of 50 shingles meets the threshold; 39 of 50 does not.
        (1, " ".join(words[:54])),
        (2, " ".join(words[:44])),
        (3, " ".join(words[100:154])),
        (4, " ".join(words[100:143])),
        # A chain of near-duplicates whose endpoints are not similar to each other.
        *[
            (
                20 - step,
                " ".join(generate_text(2, 200).split()[8 * step : 8 * step + 100]),
            )
            for step in range(8)
        ],
        (30, "Two  WORDS"),
        (31, "two\nwords"),
        (32, "words two"),
        (33, "ÉTÉ"),
        (34, "été"),
        (None, "two words"),
        (40, generate_long_text()),
        (41, f"{generate_long_text()} and more"),
        *edge_case_rows(),
    ]
    assert_matches_reference(spark, rows)


def test_large_candidate_groups_miss_no_matches(spark):
    rng = random.Random(0)
    original = generate_text(1, 150)
    passage = generate_text(2, 100)
    texts = [
        replace_words(original, rng.sample(range(150), rng.randrange(7)), seed)
        for seed in range(70)
    ]
    texts += [
        f"{passage} {generate_text(1000 + seed, rng.randrange(5, 60))}"
        for seed in range(60)
    ]
    texts += [replace_words(text, [120], 5) for text in texts[40:70]] + [original] * 50
    rng.shuffle(texts)
    assert_matches_reference(spark, list(enumerate(texts)), block_shingles=4000)


def test_split_colocates_similar_pairs_with_a_loose_member(spark):
    rng = random.Random(0)
    sets = [set(rng.sample(range(24), rng.randint(14, 20))) for _ in range(150)]
    rows = [
        (0, node, len(shingles), sorted(shingles), node % 3 > 0)
        for node, shingles in enumerate(sets)
    ]
    members_df = spark.createDataFrame(
        rows, "site long, node long, size long, shingles array<long>, loose boolean"
    )
    groups_by_node = [set() for _ in sets]
    for row in split_candidate_groups(members_df, 80).collect():
        groups_by_node[row.node].add(row.site)
    pairs = [pair for pair in combinations(range(150), 2) if pair[0] % 3 or pair[1] % 3]
    similar_pairs = [
        (i, j)
        for i, j in pairs
        if 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])
    ]
    assert len(similar_pairs) > 20 and all(
        groups_by_node[i] & groups_by_node[j] for i, j in similar_pairs
    )


def test_shuffle_size_scales_linearly_for_documents_just_below_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "SET_OVERHEAD", 0)
    template = generate_text(1, 150)

    def measure_shuffle(num_docs: int) -> int:
        # Pairwise similarity is about 0.75, except that every tenth document shares half its suffix with the next.
        suffixes = [
            f"{generate_text(2000 + doc_id + (doc_id % 10 == 0), 14)} {generate_text(1000 + doc_id, 10)}"
            for doc_id in range(num_docs)
        ]
        rows = [
            (doc_id, f"{template} {suffix}") for doc_id, suffix in enumerate(suffixes)
        ]
        return measure_shuffle_bytes(
            spark, lambda: assert_matches_reference(spark, rows, block_shingles=2000)
        )[0]

    assert measure_shuffle(400) < 2.3 * measure_shuffle(200)


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    original = generate_text(1, 100)
    docs_df = documents(
        spark,
        [
            (3, original),
            (2, replace_words(original, [99], 2)),
            (4, original),
            (4, generate_text(4, 9)),
            *edge_case_rows(),
        ],
    )
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert bag(deduplicated_df.select("doc_id", "text").collect()) == bag(
        {
            (2, replace_words(original, [99], 2)),
            (4, generate_text(4, 9)),
            *edge_case_rows(),
        }
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_near_duplicates(documents(spark, []), SimilarityConfig(words=4)).count()
        == 0
    )


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [(*row, row[0] == row[2]) for row in components(rows, 4)]
    assert bag(queries.near_duplicate_components(spark, sample_dir).collect()) == bag(
        expected
    )
