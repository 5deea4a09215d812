import hashlib
import random
import re
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from askmill.llm import queries, substrings
from askmill.llm.substrings import remove_repeats
from askmill.llm.suffix_groups import FrequentPrefixes, Suffixes, find_full_depth_nodes
from tests.llm.corpus import (
    bag,
    documents,
    generate_long_text,
    edge_case_rows,
    generate_text,
)


def reference_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    """Return ``(doc_id, n_words, n_removed, spans, text)`` rows, using a lookup of each n-gram's lowest ``doc_id``."""
    tokenized_docs = [
        (doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in rows
    ]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_by_ngram.setdefault(tuple(words[start : start + window]), doc_id)
    results = []
    for doc_id, words in tokenized_docs:
        removed_mask = [False] * len(words)
        for start in range(len(words) - window + 1 if doc_id is not None else 0):
            if first_doc_by_ngram[tuple(words[start : start + window])] < doc_id:
                removed_mask[start : start + window] = [True] * window
        removed_runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed_mask.__getitem__)
            if is_removed
        ]
        deduped_text = " ".join(
            word for word, is_removed in zip(words, removed_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(words),
                sum(removed_mask),
                [(run[0], run[-1] + 1) for run in removed_runs],
                deduped_text,
            )
        )
    return results


def assert_matches_reference(spark, rows: list[tuple], window: int, **options) -> None:
    actual = remove_repeats(documents(spark, rows), window, **options).collect()
    assert bag(
        (*row[:3], list(map(tuple, row.spans)), row.text) for row in actual
    ) == bag(reference_substring_dedup(rows, window))


def test_full_depth_nodes_group_identical_paths():
    paths = np.random.default_rng(0).integers(0, 2, (3000, 11), dtype=np.uint8)
    leaves, nodes = find_full_depth_nodes(paths)
    _, group_ids, counts = np.unique(
        paths, axis=0, return_inverse=True, return_counts=True
    )
    assert sorted(leaves) == np.flatnonzero(counts[group_ids] > 1).tolist()
    assert (
        len(set(zip(nodes, group_ids[leaves]))) == len(set(nodes)) == (counts > 1).sum()
    )


def test_prefix_is_extended_only_while_frequent():
    frequent_prefixes = FrequentPrefixes(
        Suffixes.of(pa.array(["a b c"]), 3).all_prefixes()
    )
    suffixes = Suffixes.of(
        pa.array(["x y z", "x b c", "a x y", "a x z", "a b x", "a b c"]), 3
    )
    prefixes, unsplittable = suffixes.shortest_rare_prefixes(frequent_prefixes)
    assert (
        prefixes[0] == prefixes[1]
        and prefixes[2] == prefixes[3]
        and len(set(prefixes)) == 4
    )
    assert unsplittable.tolist() == [5]


def test_suffix_sampling_uses_per_text_offsets():
    suffixes = Suffixes.of(pa.array(["a b c d e f g h", "a", "a b c", "a b c d e"]), 2)
    sample = suffixes.every(3, np.array([0, 0, 2, 1]))
    assert list(zip(sample.owners.tolist(), sample.positions().tolist())) == [
        (0, 0),
        (0, 3),
        (0, 6),
        (3, 1),
    ]


def test_path_depends_on_all_words_and_their_order():
    paths = Suffixes.of(
        pa.array(["a b c", "a c b", "c b a", "a a a", "b b b", "a b c"]), 3
    ).paths()
    checksums = [path[3:].tobytes() for path in paths]
    assert checksums[0] == checksums[5] and len(set(checksums)) == 5


def test_deduplicates_against_original_input_and_handles_edge_cases(spark):
    passage = generate_text(1, 20)
    other_passage = generate_text(2, 13)
    rows = [
        (-5, passage),
        (
            2,
            f"{generate_text(3, 5)}\t{passage}\n\n{other_passage} {generate_text(4, 3)}",
        ),
        (3, f"{other_passage} {' '.join(passage.split()[:12])} {passage.upper()}"),
        (3, f"{generate_text(5, 40)}"),
        (4, f"{generate_text(6, 15)} {generate_text(6, 15)}"),
        (None, passage),
        (5, f"{generate_long_text()} {passage}"),
        *edge_case_rows(),
    ]
    assert_matches_reference(spark, rows, 13)


def skewed_rows() -> list[tuple]:
    rng = random.Random(0)
    shared_passage = generate_text(7, 8)
    rows = [
        (i, " ".join(rng.choices("aaaabbcdefgh", k=rng.randrange(40))))
        for i in range(150)
    ]
    rows += [
        (200 + i, f"{generate_text(i, 3)} {shared_passage}") for i in range(100)
    ] + [(400, "a " * 500)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("group_suffixes", [10, 40, 1500])
def test_skewed_input_matches_reference_with_more_groups_than_partitions(
    spark, monkeypatch, group_suffixes
):
    partition_counts = []
    dataframe_cls = type(spark.range(0))

    def repartition_spy(
        df, num_partitions, column, repartition=dataframe_cls.repartitionById
    ):
        partition_counts.append(num_partitions)
        return repartition(df, num_partitions, column)

    monkeypatch.setattr(dataframe_cls, "repartitionById", repartition_spy)
    assert_matches_reference(
        spark, skewed_rows(), 4, group_suffixes=group_suffixes, waves=2
    )
    assert max(partition_counts) <= int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_oversized_groups_are_split_again(spark, monkeypatch, settings):
    # Disable prefix extension so that all suffixes starting with the most frequent word share one group.
    monkeypatch.setattr(substrings, "MAX_FREQUENT_PREFIXES", 1)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})
    deferred_counts = []

    def store_spy(df, store=substrings.store):
        stored_df = store(df)
        deferred_counts.append(
            "paths" in df.columns and stored_df.filter("paths IS NOT NULL").count()
        )
        return stored_df

    monkeypatch.setattr(substrings, "store", store_spy)
    assert_matches_reference(spark, skewed_rows(), 4, group_suffixes=20, waves=1)
    assert any(deferred_counts)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).count() == 0


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*row[:3], hashlib.sha256(row[4].encode()).hexdigest())
        for row in reference_substring_dedup(rows, 13)
    ]
    assert bag(queries.repeated_passages(spark, sample_dir).collect()) == bag(expected)
