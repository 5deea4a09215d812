"""Cluster near-duplicate documents using circulant MinHash, LSH banding and exact Jaccard verification.

Candidate pairs are never materialized, and bucket sizes are not capped.

1. Documents with identical shingle sets are collapsed to a single representative.
2. Each LSH bucket is assigned to a *candidate group* (the ``site`` column), so that the buckets of similar
   texts mostly share a group. A set is shuffled once per group, not once per band or per candidate pair.
3. One task clusters each group exactly. Oversized groups are first pruned of sets with too little overlap,
   such as those that share only boilerplate. The rest is partitioned into blocks, with a few anchor sets
   replicated to every block. Sets left outside the largest cluster are *outliers* (the ``loose`` column).
4. If the outliers fit in one block, they are compared with every block of the group. Otherwise the group
   is split into smaller groups by each set's rarest shingles, and the process repeats.
5. Clusters from different tasks that share a set are merged using connected components.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from askmill.llm.execution import (
    SMALL_CHUNK_BYTES,
    group_batches_by_key,
    map_chunks,
    release_memory,
    row_key,
    store,
    sanitize_text,
)
from askmill.llm.minhash import (
    SimilarityConfig,
    compute_band_keys,
    cluster_similar_sets,
    compute_shingle_sets,
)
from askmill.llm.prefix_filter import split_candidate_groups
from askmill.llm.selection import (
    drop_listed_documents,
    join_listed_documents,
    split_by_bloom_filter,
)
from askmill.operators.graphs import connected_components
from askmill.operators.ranking import top_n_per_group

# Block size in shingles, counting each set as at least SET_OVERHEAD shingles. A task holds two blocks in memory.
SHINGLES_PER_BLOCK = 500_000
SET_OVERHEAD = 500

# A group's anchors are its N lowest-id sets and its N smallest sets, which add the least to any shared text.
NUM_ANCHORS = 4

# Groups still oversized after this many splits fall back to blockwise comparison, which is also exact.
SPLIT_ROUNDS = 2


def near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return ``(doc_id, text_key, n_shingles, component_id)`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, including its own. Text that is null
    or has no words has no shingles and matches nothing. Rows with a null id are not compared and get a null
    component. Rows that share an id are compared independently and distinguished by ``text_key``, but
    clusters with the same smallest id are treated as one. Long text is never truncated, other columns
    are ignored, and empty input produces empty output.
    """
    texts = documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        row_key().alias("text_key"),
        sanitize_text().alias("text"),
    )
    schema = "doc_id long, text_key long, n_shingles long, high long, low long, bands array<long>"
    sketches = store(
        map_chunks(
            texts,
            partial(_compute_sketches, similarity=similarity),
            schema,
            size=SMALL_CHUNK_BYTES,
        )
    )
    is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    distinct_sets = store(
        sketches.filter(is_eligible)
        .groupBy("high", "low")
        .agg(F.min("doc_id").alias("node"))
    )
    representatives = sketches.join(
        distinct_sets.withColumnRenamed("node", "doc_id"),
        ["high", "low", "doc_id"],
        "left_semi",
    ).select(col("doc_id").alias("node"), "bands")

    members = _build_group_members(
        texts, _assign_candidate_groups(representatives), similarity
    )
    components = _resolve_components(
        reduce(
            DataFrame.union,
            _generate_labels(members, similarity.percent, block_shingles),
        )
    )
    components_by_digest = store(
        distinct_sets.join(components, "node", "left").select(
            "high", "low", coalesce("component", "node").alias("least")
        )
    )
    component_id = when(is_eligible, col("least")).otherwise(col("doc_id"))
    return sketches.join(components_by_digest, ["high", "low"], "left").select(
        "doc_id", "text_key", "n_shingles", component_id.alias("component_id")
    )


def remove_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns.

    Rows with a null id or no words are kept. Rows with the same id and text are deduplicated.
    """
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    duplicate_keys = store(
        near_duplicate_groups(documents, similarity)
        .groupBy("doc_id", "text_key")
        .agg(count_if(is_canonical).alias("kept"))
        .filter("kept != 1")
    )
    unique_docs = drop_listed_documents(documents, duplicate_keys)
    repeated_keys = duplicate_keys.filter("kept > 1")
    if repeated_keys.isEmpty():
        return unique_docs
    prefiltered, _ = split_by_bloom_filter(
        documents, row_key(), repeated_keys, col("text_key")
    )
    return unique_docs.union(
        join_listed_documents(prefiltered, repeated_keys, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _compute_sketches(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    """Compute each text's shingle count, 128-bit shingle set digest and LSH band keys."""
    sets = compute_shingle_sets(batch["text"], similarity.words)
    digests = np.frombuffer(
        b"".join(xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in sets), np.int64
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text_key": batch["text_key"],
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "high": digests[0::2],
            "low": digests[1::2],
            "bands": pa.array(
                list(compute_band_keys(sets, similarity)), pa.list_(pa.int64())
            ),
        }
    )


def _assign_candidate_groups(representatives: DataFrame) -> DataFrame:
    """Return ``(node, sites)`` such that any two nodes sharing a bucket also share a candidate group.

    A bucket's pivot is its minimum node, and its group is the minimum pivot across that node's buckets.
    Both sides of each join are materialized so that Spark can split skewed partitions.
    """
    buckets = representatives.select("node", explode("bands").alias("bucket"))
    pivots = store(
        buckets.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), F.max("node").alias("last"))
        .filter("pivot < last")
        .drop("last")
    )
    node_pivots = store(
        buckets.join(pivots, "bucket")
        .groupBy("node")
        .agg(collect_set("pivot").alias("pivots"))
    )
    pivot_groups = node_pivots.select(
        col("node").alias("pivot"), array_min("pivots").alias("site")
    )
    assignments = node_pivots.select("node", explode("pivots").alias("pivot")).join(
        pivot_groups, "pivot"
    )
    return store(assignments.groupBy("node").agg(collect_set("site").alias("sites")))


def _build_group_members(
    texts: DataFrame, sites: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(site, node, size, shingles, bands)``. Shingle sets are recomputed because few documents need them."""

    def add_shingle_sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = compute_shingle_sets(batch["text"], similarity.words)
        return pa.record_batch(
            {
                "node": batch["node"],
                "sites": batch["sites"],
                "size": pa.array(map(len, sets), pa.int64()),
                "shingles": pa.array(
                    [hashes.view(np.int64) for hashes in sets], pa.list_(pa.int64())
                ),
                "bands": pa.array(
                    list(compute_band_keys(sets, similarity)), pa.list_(pa.int64())
                ),
            }
        )

    prefiltered, _ = split_by_bloom_filter(
        texts.select(col("doc_id").alias("node"), "text"),
        col("node"),
        sites,
        col("node"),
    )
    candidates = prefiltered.join(sites, "node")
    schema = "node long, sites array<long>, size long, shingles array<long>, bands array<long>"
    sets = store(
        map_chunks(candidates, add_shingle_sets, schema, size=SMALL_CHUNK_BYTES).filter(
            "size > 0"
        )
    )
    return sets.withColumn("site", explode("sites")).drop("sites")


def _generate_labels(
    members: DataFrame, percent: int, block_shingles: int
) -> Iterator[DataFrame]:
    """Yield ``(site, node, label)`` edge DataFrames with the same connected components as the verified matches."""
    for splits_left in reversed(range(SPLIT_ROUNDS + 1)):
        large_groups = store(
            _count_blocks(members, block_shingles).filter("blocks > 1").select("site")
        )
        yield store(
            _link_tiles(
                members.join(large_groups, "site", "left_anti").withColumn(
                    "tile", col("site")
                ),
                percent,
            )
        )
        if large_groups.isEmpty():
            return
        pruned = store(
            _prune_unlinkable_sets(
                members.join(large_groups, "site", "left_semi"), percent
            )
        )
        block_counts = store(_count_blocks(pruned, block_shingles))
        yield (block_labels := _link_within_blocks(pruned, block_counts, percent))

        flagged = _flag_outside_largest_cluster(pruned, block_labels)
        outlier_block_counts = _count_blocks(
            flagged.filter("loose"), block_shingles
        ).withColumnRenamed("blocks", "loose_blocks")
        block_counts = store(block_counts.join(outlier_block_counts, "site"))
        should_split = (col("loose_blocks") > 1) & lit(splits_left > 0)
        yield _link_across_blocks(
            flagged.join(block_counts.filter(~should_split), "site"), percent
        )
        if block_counts.filter(should_split).isEmpty():
            return
        members = store(
            split_candidate_groups(
                flagged.join(block_counts.filter(should_split), "site", "left_semi"),
                percent,
            )
        )


def _resolve_components(labels: DataFrame) -> DataFrame:
    """Return ``(node, component)``. Only the few labels that share a node need to be merged."""
    node_labels = store(
        labels.groupBy("node").agg(
            F.min("label").alias("least"), collect_set("label").alias("all")
        )
    )
    components = connected_components(
        node_labels.select(col("least").alias("source"), explode("all").alias("target"))
    )
    return node_labels.join(
        store(components.withColumnRenamed("node", "least")), "least", "left"
    ).select("node", coalesce("component", "least").alias("component"))


def _count_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    total_size = F.sum(greatest("size", lit(SET_OVERHEAD)))
    return members.groupBy("site").agg(
        ceil(total_size / block_shingles).alias("blocks")
    )


def _prune_unlinkable_sets(members: DataFrame, percent: int) -> DataFrame:
    """Drop sets that share too few shingles with their group to reach the threshold. No matches are lost."""
    doc_freqs = (
        members.select("site", "node", "size", explode("shingles").alias("shingle"))
        .groupBy("site", "shingle")
        .agg(
            F.count("*").alias("sets"),
            F.max("node").alias("node"),
            F.max("size").alias("size"),
        )
    )
    unshared_counts = (
        doc_freqs.filter("sets = 1")
        .groupBy("site", "node", "size")
        .agg(F.count("*").alias("private"))
    )
    unlinkable = unshared_counts.filter(
        100 * (col("size") - col("private")) < percent * col("size")
    )
    return members.join(unlinkable, ["site", "node", "size"], "left_anti")


def _link_within_blocks(
    members: DataFrame, block_counts: DataFrame, percent: int
) -> DataFrame:
    keys = members.select("site", "node", "size")
    with_counts = members.join(block_counts, "site")
    first_by_id, first_by_size = (
        top_n_per_group(keys, ["site"], order, NUM_ANCHORS)
        for order in (["node"], ["size", "node"])
    )
    anchors = with_counts.join(
        first_by_id.union(first_by_size), ["site", "node"], "left_semi"
    )
    tiles = with_counts.withColumn("block", _block_id("blocks")).union(
        anchors.withColumn("block", _explode_block_ids("blocks"))
    )
    return store(
        _link_tiles(tiles.withColumn("tile", xxhash64("site", "block")), percent)
    )


def _flag_outside_largest_cluster(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a ``loose`` column that flags sets outside the largest cluster of their candidate group."""
    cluster_sizes = labels.groupBy("site", "label").count()
    largest_clusters = cluster_sizes.groupBy("site").agg(
        F.max(struct("count", "label"))["label"].alias("label")
    )
    inliers = store(
        labels.join(largest_clusters, ["site", "label"], "left_semi").distinct()
    )
    return (
        members.join(inliers, ["site", "node"], "left")
        .withColumn("loose", isnull("label"))
        .drop("label")
    )


def _link_across_blocks(members: DataFrame, percent: int) -> DataFrame:
    """Compare each of a group's outlier blocks (``loose_blocks``) with each of its ``blocks``."""

    def assign_tiles(df: DataFrame, outlier_block: Column, block: Column) -> DataFrame:
        with_blocks = df.withColumn("loose_block", outlier_block).withColumn(
            "block", block
        )
        return with_blocks.withColumn("tile", xxhash64("site", "loose_block", "block"))

    outlier_tiles = assign_tiles(
        members.filter("loose"), _block_id("loose_blocks"), _explode_block_ids("blocks")
    )
    member_tiles = assign_tiles(
        members, _explode_block_ids("loose_blocks"), _block_id("blocks")
    )
    return store(_link_tiles(outlier_tiles.union(member_tiles), percent))


def _block_id(count: str) -> Column:
    return pmod(xxhash64("node"), col(count))


def _explode_block_ids(count: str) -> Column:
    return explode(sequence(lit(0).cast("long"), col(count) - 1))


def _link_tiles(members: DataFrame, percent: int) -> DataFrame:
    """Cluster the sets in each tile and return ``(site, node, label)``, where the label is the cluster's minimum node."""
    partitioned = members.select(
        "tile", "site", "node", "shingles", "bands"
    ).repartition("tile")
    return partitioned.sortWithinPartitions("tile", "node").mapInArrow(
        partial(_label_tiles, percent=percent), "site long, node long, label long"
    )


def _label_tiles(
    batches: Iterable[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    for tile_batches in group_batches_by_key(batches, "tile"):
        tile = pa.concat_batches(list(tile_batches))
        sets, band_keys = (
            list(tile[name].to_numpy(zero_copy_only=False))
            for name in ("shingles", "bands")
        )
        labels = tile["node"].take(
            cluster_similar_sets(sets, np.array(band_keys), percent)
        )
        yield pa.record_batch(
            {"site": tile["site"], "node": tile["node"], "label": labels}
        )
    release_memory()
