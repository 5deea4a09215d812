"""Approximate nearest neighbour search by cosine similarity, using shifted Hilbert curves.

Vectors are sorted along each of several curves, and each ordering is range-partitioned into long sorted
runs. A query's window contains the vectors within a search radius (``reach``) of its position. The query is
replicated to every run that its window overlaps, and each task scans its run with a sliding window.
Candidates from all windows are merged and ranked by exact cosine similarity.

Recall depends on the data, so the search is tuned automatically: a bounded sample of queries is searched
by brute force, and the cheapest curve count and radius that meet the target recall on that sample are
chosen. Clustered vectors need only narrow windows. Unstructured vectors need wide ones, which cost more
than a single brute-force search.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    dense_rank,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from askmill.llm.execution import (
    group_batches_by_key,
    prepare_workers,
    ranges,
    run_start_mask,
    store,
)
from askmill.llm.hilbert import HilbertCurves
from askmill.operators.joins import find_hot_keys, salt_lookup, salt_rows
from askmill.operators.windows import range_partitioned_window, sum_preceding
from askmill.session import shuffle_partitions

TARGET_RECALL = 0.98
MIN_CURVES = 2
MIN_SEARCH_RADIUS = 256

# Maximum number of float64 values per run (64 MB). A task holds one run in memory at a time.
RUN_VALUES = 2**23

# Approximate cost of shuffling one vector, measured in vector comparisons.
SHUFFLE_COST = 500

# Maximum number of queries searched by brute force to tune the search radius. They are broadcast.
NUM_PROBE_QUERIES = 256

_QUERIES_AT_ONCE, _VECTORS_AT_ONCE = 256, 4096
_MAX_PENDING = 500_000
_RESULT_SCHEMA = (
    "query_key long, query_id long, vec_key long, vec_id long, score double"
)

# Upper bound on the floating-point error of a matrix product of unit vectors.
_SCORE_TOLERANCE = 1e-9

_RowIndexer = np.ndarray | slice


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    curves: HilbertCurves = HilbertCurves(),
    min_reach: int = MIN_SEARCH_RADIUS,
    target_recall: float = TARGET_RECALL,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``(query_id, rank, vec_id, score)``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Ties go to the smaller id, and vectors with the
    query's own id are excluded. Rows are dropped if the id is null, or if the vector is null, is zero,
    contains a null or non-finite value, or does not have the most common dimension. Duplicate rows count
    once, and distinct queries that share an id are ranked separately. Other columns are ignored, and
    empty input produces empty output.
    """
    prepare_workers(vectors.sparkSession)
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    top_dims = (
        vectors.groupBy(size("vector").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
        .take(1)
    )
    has_expected_dim = size("vector") == (top_dims[0].length if top_dims else -1)
    combined = vectors.withColumn("indexed", lit(1)).union(
        queries.withColumn("indexed", lit(0))
    )
    points = store(combined.filter(has_expected_dim).distinct())

    positioned = store(
        points.join(_compute_curve_positions(points, curves), ["key", "indexed"])
    )
    index_points = positioned.filter("indexed = 1")
    query_points = positioned.filter("indexed = 0")
    num_vectors = index_points.count()
    distances = _probe_distances(index_points, query_points, k)
    num_curves, reach = choose_search_params(
        distances,
        num_vectors,
        query_points.count(),
        max(min_reach, k + 1),
        target_recall,
    )
    # Use one run per shuffle partition, unless runs that long would not fit in memory.
    max_run_length = RUN_VALUES // (top_dims[0].length if top_dims else 1)
    run_length = max(
        1,
        min(
            math.ceil(
                num_vectors * num_curves / shuffle_partitions(positioned.sparkSession)
            ),
            max_run_length,
        ),
    )

    def assign_runs(rows: DataFrame, radius: int) -> DataFrame:
        """Replicate each point to every run within ``radius`` positions of it, on each selected curve."""
        exploded = rows.select(
            "*",
            posexplode(F.slice("positions", 1, num_curves)).alias("curve", "position"),
        )
        first = greatest(col("position") - radius, lit(0))
        last = least(col("position") + radius, lit(num_vectors))
        runs = exploded.withColumn(
            "run",
            explode(sequence(floor(first / run_length), floor(last / run_length))),
        )
        return runs.withColumn("run", col("run") * num_curves + col("curve")).drop(
            "positions", "curve"
        )

    # Queries can be heavily skewed. Salt hot runs to spread their queries over tasks, each with a copy of the run.
    hot_keys = find_hot_keys(assign_runs(query_points, reach), ["run"])
    salted = salt_lookup(assign_runs(index_points, 0), ["run"], hot_keys).union(
        salt_rows(assign_runs(query_points, reach), ["run"], hot_keys)
    )
    candidates = (
        salted.withColumn("run", xxhash64(*hot_keys.with_salt(["run"])))
        .repartition("run")
        .sortWithinPartitions("run", desc("indexed"), "position")
        .mapInArrow(partial(_search_partitions, k=k, reach=reach), _RESULT_SCHEMA)
    )
    return _rank_neighbours(candidates, k).select("query_id", "rank", "vec_id", "score")


def choose_search_params(
    distances: np.ndarray,
    num_vectors: int,
    num_queries: int,
    min_reach: int,
    target_recall: float,
) -> tuple[int, int]:
    """Return the cheapest curve count and search radius, given the true neighbours' distances along each curve.

    Each additional curve shuffles all vectors again but allows a smaller radius.
    """
    if not len(distances):
        return MIN_CURVES, min_reach
    min_distances = np.minimum.accumulate(distances, axis=1)
    radii = np.maximum(
        np.quantile(min_distances, target_recall, axis=0, method="higher"), min_reach
    ).tolist()

    def estimate_cost(num_curves: int) -> int:
        return num_curves * (
            num_queries * min(2 * radii[num_curves - 1] + 1, num_vectors)
            + num_vectors * SHUFFLE_COST
        )

    best_num_curves = min(
        range(min(MIN_CURVES, len(radii)), len(radii) + 1), key=estimate_cost
    )
    return best_num_curves, radii[best_num_curves - 1]


@dataclass(frozen=True)
class _Points:
    """A batch of rows with ``key`` and ``vec_id``, along with their vector matrix and L2 norms."""

    rows: pa.RecordBatch
    matrix: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Points":
        matrix = _to_matrix(batch["vector"])
        return cls(batch, matrix, np.sqrt(_pairwise_dot(matrix, matrix)))

    def __getitem__(self, row_slice: slice) -> "_Points":
        return _Points(
            self.rows[row_slice], self.matrix[row_slice], self.norms[row_slice]
        )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    squared_norm = aggregate(vector, lit(0.0), lambda acc, x: acc + x * x)
    # The range check also rejects nulls and NaN: a null element makes the sum null, and Spark orders NaN above infinity.
    return rows.filter(
        col("vec_id").isNotNull()
        & squared_norm.between(np.finfo(float).tiny, np.finfo(float).max)
    ).select(
        xxhash64("vec_id", vector).alias("key"),
        col("vec_id").cast("long").alias("vec_id"),
        vector.alias("vector"),
    )


def _compute_curve_positions(points: DataFrame, curves: HilbertCurves) -> DataFrame:
    """Return ``(key, indexed, positions)``, where a position counts the indexed vectors before a point on a curve.

    Only the keys are sorted, not the vectors.
    """

    def compute_curve_keys(vectors: pa.Array) -> pa.Array:
        matrix = _to_matrix(vectors)
        keys = curves.keys(matrix / np.sqrt(_pairwise_dot(matrix, matrix))[:, None])
        return pa.FixedSizeListArray.from_arrays(keys.ravel(), curves.count).cast(
            pa.list_(pa.int64())
        )

    keys = arrow_udf(compute_curve_keys, "array<long>")("vector")
    keyed = store(points.select("key", "vec_id", "indexed", keys.alias("places")))
    keyed = keyed.select(
        "key", "vec_id", "indexed", posexplode("places").alias("curve", "place")
    )
    # Sort queries before vectors with the same Hilbert key, so that among duplicates the window covers the smallest ids.
    ordered = range_partitioned_window(
        keyed,
        ["curve"],
        ["place", "indexed", "vec_id", "key"],
        {"before": sum_preceding("indexed")},
    )
    by_curve = sort_array(collect_list(struct("curve", "before")))
    return ordered.groupBy("key", "indexed").agg(by_curve["before"].alias("positions"))


def _probe_distances(
    index_points: DataFrame, query_points: DataFrame, k: int
) -> np.ndarray:
    """Return one row per true neighbour of the probe queries, holding its distance from the query along each curve."""
    probes = query_points.orderBy("key").limit(NUM_PROBE_QUERIES)
    broadcast_probes = index_points.sparkSession.sparkContext.broadcast(
        probes.select("key", "vec_id", "vector").toArrow()
    )

    def search_brute_force(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        probe_batches = [
            _Points.of(queries)
            for queries in broadcast_probes.value.to_batches()
            if len(queries)
        ]
        return _merge_results(
            (
                _find_nearest_candidates(queries, _Points.of(batch), k)
                for batch in batches
                for queries in probe_batches
            ),
            k,
        )

    ground_truth = _rank_neighbours(
        index_points.select("key", "vec_id", "vector").mapInArrow(
            search_brute_force, _RESULT_SCHEMA
        ),
        k,
    )
    ground_truth = ground_truth.join(
        broadcast(
            probes.select(col("key").alias("query_key"), col("positions").alias("own"))
        ),
        "query_key",
    )
    distances = zip_with(
        "own",
        "positions",
        lambda query_pos, neighbour_pos: F.abs(query_pos - neighbour_pos),
    )
    # Safe to broadcast and collect: each probe query has at most k true neighbours.
    neighbours = index_points.join(
        broadcast(ground_truth), col("key") == col("vec_key")
    )
    return np.array([row[0] for row in neighbours.select(distances).collect()])


def _rank_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct candidates for each query, with a ``rank`` column."""
    window = Window.partitionBy("query_key").orderBy(desc("score"), "vec_id", "vec_key")
    # A pair scores identically in every search window, so dense_rank gives its duplicates the same rank.
    return (
        candidates.withColumn("rank", dense_rank().over(window))
        .filter(col("rank") <= k)
        .distinct()
    )


def _search_partitions(
    batches: Iterable[pa.RecordBatch], k: int, reach: int
) -> Iterator[pa.RecordBatch]:
    """Buffer one run's vectors at a time and stream its queries against them. Vectors must sort before queries."""

    def search_runs() -> Iterator[pa.RecordBatch]:
        for run_batches in group_batches_by_key(batches, "run"):
            vector_batches, run = [], None
            for batch in run_batches:
                num_indexed = int(batch["indexed"].to_numpy().sum())
                vector_batches += [batch[:num_indexed]] if num_indexed else []
                if vector_batches and num_indexed < len(batch):
                    vector_batches, run = [], _Points.of(
                        pa.concat_batches(vector_batches)
                    )
                if run is not None:
                    yield from _search_sliding_windows(
                        _Points.of(batch[num_indexed:]), run, k, reach
                    )

    return _merge_results(search_runs(), k)


def _search_sliding_windows(
    queries: _Points, run: _Points, k: int, reach: int
) -> Iterator[pa.RecordBatch]:
    """Batch nearby queries and compare each batch with the slice of the run that its windows cover."""
    query_pos = queries.rows["position"].to_numpy()
    vector_pos = run.rows["position"].to_numpy()
    is_batch_start = run_start_mask(query_pos // reach)
    is_batch_start[::_QUERIES_AT_ONCE] = True
    for first, end in pairwise(
        [*np.flatnonzero(is_batch_start).tolist(), len(query_pos)]
    ):
        low, high = np.searchsorted(
            vector_pos, [query_pos[first] - reach, query_pos[end - 1] + reach + 1]
        ).tolist()
        for start in range(low, high, _VECTORS_AT_ONCE):
            chunk = slice(start, min(start + _VECTORS_AT_ONCE, high))
            outside_window = (
                vector_pos[chunk] < query_pos[first:end, None] - reach
            ) | (vector_pos[chunk] > query_pos[first:end, None] + reach)
            yield _find_nearest_candidates(
                queries[first:end], run[chunk], k, outside_window
            )


def _find_nearest_candidates(
    queries: _Points, candidates: _Points, k: int, excluded: np.ndarray | bool = False
) -> pa.RecordBatch:
    """Return each query's ``k`` nearest candidates, shortlisted by matrix multiplication and then rescored exactly."""
    approx_scores = (queries.matrix / queries.norms[:, None]) @ (
        candidates.matrix / candidates.norms[:, None]
    ).T
    approx_scores[
        excluded
        | (
            queries.rows["vec_id"].to_numpy()[:, None]
            == candidates.rows["vec_id"].to_numpy()
        )
    ] = -np.inf
    kth = max(approx_scores.shape[1] - k, 0)
    rows, columns = np.nonzero(
        approx_scores
        >= np.maximum(np.partition(approx_scores, kth)[:, kth] - _SCORE_TOLERANCE, -2)[
            :, None
        ]
    )
    dot_products = _pairwise_dot(queries.matrix, candidates.matrix, rows, columns)
    scored_pairs = {
        "query_key": queries.rows["key"].take(rows),
        "query_id": queries.rows["vec_id"].take(rows),
        "vec_key": candidates.rows["key"].take(columns),
        "vec_id": candidates.rows["vec_id"].take(columns),
        "score": dot_products / (queries.norms[rows] * candidates.norms[columns]),
    }
    return _take_top_k(pa.record_batch(scored_pairs), k)


def _merge_results(
    results: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Apply a map-side top-k to a task's results before the shuffle, using bounded memory."""
    pending, num_pending = [], 0
    for batch in results:
        pending.append(batch)
        if (num_pending := num_pending + len(batch)) > _MAX_PENDING:
            yield _take_top_k(pa.concat_batches(pending), k)
            pending, num_pending = [], 0
    if pending:
        yield _take_top_k(pa.concat_batches(pending), k)


def _take_top_k(pairs: pa.RecordBatch, k: int) -> pa.RecordBatch:
    sort_keys = [
        ("query_key", "ascending"),
        ("score", "descending"),
        ("vec_id", "ascending"),
        ("vec_key", "ascending"),
    ]
    pairs = pairs.sort_by(sort_keys)
    pairs = pairs.filter(
        run_start_mask(pairs["query_key"].to_numpy())
        | run_start_mask(pairs["vec_key"].to_numpy())
    )
    query_starts = np.flatnonzero(run_start_mask(pairs["query_key"].to_numpy()))
    return pairs.take(
        ranges(query_starts, np.minimum(np.diff(query_starts, append=len(pairs)), k))
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _pairwise_dot(
    left: np.ndarray,
    right: np.ndarray,
    rows: _RowIndexer = slice(None),
    right_rows: _RowIndexer = slice(None),
) -> np.ndarray:
    """Compute row-wise dot products, summing in a fixed order so that results do not depend on memory layout."""
    return sum(
        left[rows, dimension] * right[right_rows, dimension]
        for dimension in range(left.shape[1])
    )
