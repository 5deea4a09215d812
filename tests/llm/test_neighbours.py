from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from askmill.llm import neighbours, queries
from askmill.llm.hilbert import hilbert_keys
from askmill.llm.neighbours import choose_search_params, find_nearest_neighbours
from askmill.operators.joins import find_hot_keys
from tests.llm.corpus import bag, measure_shuffle_bytes, with_conflicting_columns


def embeddings(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(3)
    )


def assert_recall(results: list, matrix: np.ndarray, query_ids: range) -> None:
    normalised = matrix / np.linalg.norm(matrix, axis=1)[:, None]
    ground_truth = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in np.argsort(-normalised @ normalised[query_id])[1:6]
    }
    assert sorted((row.query_id, row.rank) for row in results) == list(
        product(query_ids, range(1, 6))
    )
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in results}
    ) >= 0.9 * len(ground_truth)
    assert [row.score for row in results] == pytest.approx(
        [normalised[row.query_id] @ normalised[row.vec_id] for row in results],
        abs=1e-12,
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_finds_clustered_neighbours_beyond_probe_queries_regardless_of_partitioning(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(200, 24)).repeat(20, axis=0) + 0.1 * rng.normal(
        size=(4000, 24)
    )
    vectors_df = embeddings(spark, list(enumerate(matrix.tolist())))
    results = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 5 = 0"), min_reach=16
    ).collect()
    assert_recall(results, matrix, range(0, 4000, 5))

    # Force short sorted runs and treat each one as a hot key on the query side.
    monkeypatch.setattr(neighbours, "RUN_VALUES", 24 * 700)
    monkeypatch.setattr("askmill.operators.joins.shuffle_partitions", lambda spark: 40)
    monkeypatch.setattr(find_hot_keys, "__defaults__", (0,))
    assert bag(
        find_nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 5 = 0"), min_reach=16
        ).collect()
    ) == bag(results)


def test_shuffle_size_scales_linearly_with_wide_search_windows(spark):
    def measure_shuffle(num_vectors: int) -> int:
        matrix = np.random.default_rng(num_vectors).normal(size=(num_vectors, 64))
        vectors_df = spark.createDataFrame(
            pa.table({"vec_id": range(num_vectors), "embedding": list(matrix)})
        )
        queries_df = vectors_df.filter("vec_id % 10 = 0")
        shuffle_bytes, results = measure_shuffle_bytes(
            spark, lambda: find_nearest_neighbours(vectors_df, queries_df).collect()
        )
        assert_recall(results, matrix, range(0, num_vectors, 10))
        return shuffle_bytes

    assert measure_shuffle(10_000) < 5.5 * measure_shuffle(2_000)


def test_uses_more_curves_only_when_cost_is_lower():
    distances = np.array([[900_000, 800_000, 10, 5], [20, 30, 40, 5]])
    assert choose_search_params(distances, 10**6, 10**5, 8, 0.98) == (3, 20)
    assert choose_search_params(distances, 10**6, 1, 8, 0.98) == (2, 800_000)


def test_breaks_ties_by_smallest_id_among_many_duplicates(spark):
    vectors_df = embeddings(
        spark,
        [
            (vec_id, [1.0, 2.0, 3.0] if vec_id % 3 else [1.0, -1.0, float(vec_id)])
            for vec_id in range(600)
        ],
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IN (2, 599)"), min_reach=16
    ).orderBy("query_id", "rank")
    assert [row.vec_id for row in result_df.collect()] == [1, 4, 5, 7, 8, 1, 2, 4, 5, 7]


def test_ignores_invalid_vectors(spark):
    valid_rows = [(1, [1.0, 0.0]), (2, [0.0, 2.0]), (2, [0.0, 2.0]), (3, [-3.0, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
    )
    results = (
        find_nearest_neighbours(vectors_df, vectors_df)
        .orderBy("query_id", "rank")
        .collect()
    )
    assert list(map(tuple, results)) == [
        (1, 1, 2, 0),
        (1, 2, 3, -1),
        (2, 1, 1, 0),
        (2, 2, 3, 0),
        (3, 1, 2, 0),
        (3, 2, 1, -1),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1.0])])
    assert (
        find_nearest_neighbours(empty_df, single_row_df).count()
        == find_nearest_neighbours(single_row_df, empty_df).count()
        == 0
    )


def test_recall_on_sample_data(spark, large_sample_dir):
    rows = (
        spark.read.parquet(f"{large_sample_dir}/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    results = queries.nearest_vectors(spark, large_sample_dir).collect()
    assert_recall(
        results, np.array([row.embedding for row in rows]), range(0, len(rows), 50)
    )
