"""PageRank and connected components, implemented as iterative joins.

Each iteration is materialized to the shared scratch folder. This truncates the lineage and limits
recomputation after an executor failure to part of one iteration.
"""

import math

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from askmill.functions.measures import row_count, total
from askmill.operators.joins import (
    HOT_KEY_ROWS,
    HotKeys,
    find_hot_keys,
    lookup_join,
    salt_lookup,
    salt_rows,
)
from askmill.scratch import cached, materialize, new_scratch_folder
from askmill.session import shuffle_partitions


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute weighted PageRank over ``edges(source, target, weight)``, returning ``(node, rank, in_weight)``.

    Dangling nodes (those without outgoing edges) distribute their rank over all nodes, so the ranks
    sum to 1. Every rank converges to within the relative ``tolerance`` of its limit.
    """
    edges = materialize(edges)
    nodes = materialize(_compute_node_weights(edges))
    num_nodes, num_dangling = nodes.agg(
        row_count(), count_if(col("out_weight") == 0)
    ).first()
    ranks = nodes.withColumn("rank", lit(1 / max(num_nodes, 1)))
    if num_nodes:
        folder = new_scratch_folder(edges.sparkSession, "pagerank")
        convergence_threshold = tolerance / _error_amplification_factor(
            num_nodes, damping
        )
        dangling_mass = num_dangling / num_nodes
        max_change = math.inf
        slot = 0
        hot = find_hot_keys(edges, ["source"])
        with cached(_partition_and_sort_edges(edges, hot)) as links:
            while max_change > convergence_threshold:
                base = (1 - damping + damping * dangling_mass) / num_nodes
                updated_ranks = _propagate_ranks(ranks, links, hot, base, damping)
                # Alternate between two checkpoint folders so that storage does not grow with each iteration.
                ranks, dangling_mass, max_change = _checkpoint_ranks(
                    updated_ranks, f"{folder}/{slot}"
                )
                slot = 1 - slot
    return ranks.select("node", "rank", "in_weight")


def _partition_and_sort_edges(edges: DataFrame, hot: HotKeys) -> DataFrame:
    """Partition and sort the edges by join key so that each iteration's join only shuffles the ranks."""
    join_keys = hot.with_salt(["source"])
    num_partitions = shuffle_partitions(edges.sparkSession)
    return (
        salt_rows(edges, ["source"], hot)
        .repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
    )


def _compute_node_weights(edges: DataFrame) -> DataFrame:
    outgoing = edges.select(
        col("source").alias("node"), col("weight").alias("out_weight")
    )
    incoming = edges.select(
        col("target").alias("node"), col("weight").alias("in_weight")
    )
    return (
        outgoing.unionByName(incoming, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            total("out_weight").alias("out_weight"),
            total("in_weight").alias("in_weight"),
        )
    )


def _error_amplification_factor(size: int, damping: float) -> float:
    """Bound the ratio of a rank's relative error to the last iteration's maximum relative change.

    The factor is the mean length of the walks that contribute to a node's rank. The total weight of walks
    longer than ``log(size) / log(1 / damping)`` is less than the smallest possible rank.
    """
    return math.log(size) / -math.log(damping) + 2 / (1 - damping)


def _propagate_ranks(
    ranks: DataFrame, links: DataFrame, hot: HotKeys, base: float, damping: float
) -> DataFrame:
    source_ranks = ranks.filter("out_weight > 0").selectExpr(
        "node AS source", "rank / out_weight AS per_weight"
    )
    contributions = links.join(
        salt_lookup(source_ranks, ["source"], hot), hot.with_salt(["source"])
    )
    return (
        contributions.selectExpr("target AS node", "per_weight * weight AS inflow")
        .unionByName(ranks, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            expr("max(out_weight) AS out_weight"),
            expr("max(in_weight) AS in_weight"),
            expr("max(rank) AS previous"),
            expr(f"{base!r}D + {damping!r}D * coalesce(sum(inflow), 0) AS rank"),
        )
    )


def _checkpoint_ranks(ranks: DataFrame, folder: str) -> tuple[DataFrame, float, float]:
    """Materialize the ranks and return them with the total rank of dangling nodes and the maximum relative change."""
    observation = Observation()
    observed_df = ranks.observe(
        observation,
        expr("sum(if(out_weight = 0, rank, 0)) AS stranded"),
        expr("max(abs(previous / rank - 1)) AS change"),
    )
    checkpointed_df = materialize(observed_df.drop("previous"), folder)
    metrics = observation.get
    return checkpointed_df, metrics["stranded"], metrics["change"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of undirected ``edges(source, target)``, returning ``(node, component)``.

    Each component is labelled with its smallest node. Nodes that have only self-loops are excluded.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node with
    the smallest hash among itself and its neighbours. The graph shrinks by a constant factor regardless
    of topology, so even a long chain takes a logarithmic number of progressively cheaper iterations.
    """
    graph = materialize(_to_simple_graph(edges))
    levels = []
    while edge_count := graph.count():
        symmetric_edges = graph.union(graph.select("target", "source"))
        leaders = materialize(_choose_leaders(symmetric_edges, seed=len(levels)))
        levels.append((leaders, edge_count))
        hot = _find_hot_nodes(symmetric_edges, "source", edge_count)
        graph = materialize(_to_simple_graph(_contract_edges(graph, leaders, hot)))
    if not levels:
        return graph.select(
            col("source").alias("node"), col("target").alias("component")
        )

    members = _resolve_final_leaders(levels)
    # Materialize so that AQE can split the skewed join for components that are large but below the salting threshold.
    component_labels = materialize(
        members.groupBy("leader").agg(F.min("node").alias("component"))
    )
    return lookup_join(members, component_labels, ["leader"]).select(
        "node", "component"
    )


def _to_simple_graph(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(col("source") != col("target"))
        .select(
            least("source", "target").alias("source"),
            greatest("source", "target").alias("target"),
        )
        .distinct()
    )


def _choose_leaders(symmetric_edges: DataFrame, seed: int) -> DataFrame:
    def hash_priority(column: str) -> Column:
        return xxhash64(column, lit(seed))

    best_neighbours = symmetric_edges.groupBy(col("source").alias("node")).agg(
        F.min(struct(hash_priority("target").alias("priority"), "target")).alias("best")
    )
    self_candidate = struct(
        hash_priority("node").alias("priority"), col("node").alias("target")
    )
    return best_neighbours.select(
        "node", least("best", self_candidate)["target"].alias("leader")
    )


def _contract_edges(graph: DataFrame, leaders: DataFrame, hot: HotKeys) -> DataFrame:
    for endpoint in ("source", "target"):
        graph = lookup_join(
            graph, leaders.withColumnRenamed("node", endpoint), [endpoint], hot=hot
        )
        graph = graph.drop(endpoint).withColumnRenamed("leader", endpoint)
    return graph


def _resolve_final_leaders(levels: list[tuple[DataFrame, int]]) -> DataFrame:
    """Map each node through the contraction levels to its component's leader, identified by ``(depth, node)``."""
    resolved = None
    for depth, (leaders, edge_count) in reversed(list(enumerate(levels))):
        leader = struct(lit(depth).alias("depth"), col("leader").alias("node"))
        if resolved is not None:
            parent_leaders = resolved.select(
                col("node").alias("leader"), col("leader").alias("above")
            )
            hot = _find_hot_nodes(leaders, "leader", edge_count)
            leaders = lookup_join(leaders, parent_leaders, ["leader"], "left", hot)
            leader = coalesce("above", leader)
        resolved = leaders.select("node", leader.alias("leader"))
    return materialize(resolved)


def _find_hot_nodes(rows: DataFrame, column: str, edge_count: int) -> HotKeys:
    return find_hot_keys(rows, [column]) if edge_count > HOT_KEY_ROWS else HotKeys()
