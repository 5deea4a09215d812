"""Site style trees (Yi, Liu and Li, 2003): measure how much each DOM node varies across a host's pages.

The DOM trees of a host's pages are merged into one tree, stored as rows. A node has three kinds of *features*:
the layout style of its children, the words in its own text, and its links. Links are identified by position
and target site rather than anchor text, so a menu still matches when its entries change.

A feature's surprisal is its normalized log inverse frequency among the node's pages, from 0 (on every page)
to 1. The mean surprisal of the styles is their entropy, the node's *presentation* importance. The mean
surprisal of the words and links is one minus the entropy of their distribution, its *content* importance.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exp,
    least,
    lit,
    log,
    try_divide,
    when,
    xxhash64,
)

from askmill.llm.dom import Page, fingerprint, parse_page
from askmill.llm.execution import (
    group_batches_by_key,
    map_chunks,
    pack_by_key,
    coalesce_batches,
    run_start_mask,
    store,
    unpack_blocks,
)
from askmill.llm.selection import split_by_bloom_filter
from askmill.llm.words import hash_words
from askmill.operators.joins import find_hot_keys

# Minimum number of pages a node must appear on to be scored.
MIN_PAGES = 4

# Anything on at most 1 in RARITY pages is not considered template. Such features get the maximum surprisal
# and such nodes are not scored, which caps a host's tree at RARITY times the size of its average page.
RARITY = 100

# A subtree's content is weighted against its presentation by ATTENUATION ** (number of styles).
ATTENUATION = 0.9

_CHUNK_BYTES = 8 * 2**20
_POSITION_COLUMNS = ("root", "node", "parent", "depth")
_SIZE_COLUMNS = ("pages", "own_words", "words")
_NODE_STATS_SCHEMA = (
    ", ".join(f"{name} long" for name in (*_POSITION_COLUMNS, *_SIZE_COLUMNS, "part"))
    + ", features binary, counts binary"
)


@dataclass(slots=True)
class _PageNode:
    """A node's data on a single page: child labels, its own texts and links, and its subtree's word count."""

    parent: int
    depth: int
    labels: set[str] = field(default_factory=set)
    texts: list[str] = field(default_factory=list)
    links: list[str] = field(default_factory=list)
    own_words: int = 0
    words: int = 0


def style_tree(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Build a style tree per host from ``pages(root, html)``, where ``root`` is a non-negative host id.

    Returns one row ``(root, node, pages, presentation, content, importance)`` per scored node with text in its
    subtree. ``content`` is averaged over the subtree's words, with words of unscored nodes counting as 1.
    ``importance`` is a weighted average of ``content`` and ``presentation``. Duplicate pages count once.
    """
    # Split the feature counting for hot hosts into several parts to mitigate skew.
    num_parts = find_hot_keys(pages, ["root"]).splits_of(["root"])
    node_stats = store(
        map_chunks(
            _deduplicate_pages(pages).withColumn("parts", num_parts),
            _collect_node_stats,
            _NODE_STATS_SCHEMA,
            text="html",
        )
    )
    nodes = store(
        node_stats.groupBy(*_POSITION_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in _SIZE_COLUMNS))
        .filter(col("pages") >= min_pages)
    )
    hosts = nodes.filter("depth = 0").select("root", col("pages").alias("host_pages"))
    eligible_nodes = store(
        nodes.join(hosts, "root")
        .filter(col("pages") * RARITY > col("host_pages"))
        .filter("words > 0")
    )

    feature_histogram = (
        node_stats.join(eligible_nodes, "node", "left_semi")
        .select("node", xxhash64("node", "part").alias("group"), "features", "counts")
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(
            _count_features, "node long, is_style boolean, holders long, features long"
        )
    )
    scale = log(least("pages", lit(RARITY)))
    surprisal = least(try_divide(log(col("pages") / col("holders")), scale), lit(1.0))

    def mean_surprisal(condition: Column) -> Column:
        occurrences = when(condition, col("holders") * col("features"))
        return F.sum(occurrences * surprisal) / F.sum(occurrences)

    node_scores = (
        feature_histogram.join(eligible_nodes, "node")
        .groupBy(*_POSITION_COLUMNS, *_SIZE_COLUMNS)
        .agg(
            mean_surprisal(col("is_style")).alias("presentation"),
            mean_surprisal(~col("is_style")).alias("own_content"),
        )
    )
    subtree_scores = (
        node_scores.repartition("root")
        .sortWithinPartitions("root", desc("depth"))
        .mapInArrow(
            _aggregate_subtrees,
            "root long, node long, pages long, presentation double, content double",
        )
    )
    # Derive the effective number of styles from their entropy, since rare styles would inflate a distinct count.
    weight = F.pow(lit(ATTENUATION), exp(col("presentation") * scale))
    return subtree_scores.withColumn(
        "importance", (1 - weight) * col("presentation") + weight * col("content")
    )


def _deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Drop duplicate pages within each host, shuffling only digests and candidate duplicates."""
    digest = xxhash64("root", "html")
    duplicate_digests = store(
        pages.groupBy(digest.alias("digest")).count().filter("count > 1")
    )
    candidates, unique_pages = split_by_bloom_filter(
        pages.select("root", "html"), digest, duplicate_digests, col("digest")
    )
    return (
        unique_pages
        if duplicate_digests.isEmpty()
        else unique_pages.union(candidates.distinct())
    )


def _collect_node_stats(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Compute each node's position, sizes and page count per distinct feature for a batch of pages.

    Features are 32-bit hashes whose lowest bit is set for styles.
    """
    node_to_index = {}
    positions = []
    sizes = []
    node_indices = []
    styles = []
    texts = []
    for root, html, num_parts in zip(
        *(batch[name].to_pylist() for name in ("root", "html", "parts"))
    ):
        for node, page_node in _merge_siblings(parse_page(html, root)).items():
            if node not in node_to_index:
                node_to_index[node] = len(positions)
                positions.append(
                    (root, node, page_node.parent, page_node.depth, num_parts)
                )
            node_indices.append(node_to_index[node])
            sizes.append((1, page_node.own_words, page_node.words))
            styles.append(fingerprint(",".join(sorted(page_node.labels))))
            texts.append(
                " ".join(
                    page_node.texts
                    + [
                        f"\0{index}/{site}"
                        for index, site in enumerate(page_node.links)
                    ]
                )
            )
    hashes, offsets = hash_words(pc.utf8_lower(pa.array(texts, pa.string())))
    node_indices = np.array(node_indices, np.int64)
    positions = np.array(positions, np.int64).reshape(-1, len(_POSITION_COLUMNS) + 1)
    totals = np.zeros((len(positions), len(_SIZE_COLUMNS)), np.int64)
    np.add.at(
        totals, node_indices, np.array(sizes, np.int64).reshape(-1, len(_SIZE_COLUMNS))
    )

    # Deduplicate each node's features within a page, then count the pages per feature.
    page_node_indices = np.arange(len(node_indices))
    features = np.append(
        hashes.astype(np.uint32) & ~np.uint32(1),
        np.array(styles, np.int64).astype(np.uint32) | 1,
    )
    keys = np.sort(
        np.append(np.repeat(page_node_indices, np.diff(offsets)), page_node_indices)
        << 32
        | features
    )
    keys = keys[run_start_mask(keys)]
    keys, counts = np.unique(
        node_indices[keys >> 32] << 32 | keys.astype(np.uint32), return_counts=True
    )

    nodes = keys >> 32
    features = keys.astype(np.uint32)
    group_keys, packed = pack_by_key(
        nodes << 32 | features * positions[nodes, -1] >> 32,
        features,
        counts.astype(np.uint32),
    )
    nodes = group_keys >> 32
    numeric_columns = [
        *positions[nodes, :-1].T,
        *(totals[nodes].T * run_start_mask(nodes)),
        group_keys % 2**32,
    ]
    return pa.record_batch(
        [*map(pa.array, numeric_columns), *packed],
        [*_POSITION_COLUMNS, *_SIZE_COLUMNS, "part", "features", "counts"],
    )


def _merge_siblings(page: Page) -> dict[int, _PageNode]:
    """Group a page's content by node, parents first. Siblings such as paragraphs share a node."""
    page_nodes: dict[int, _PageNode] = {}
    for element in page.elements:
        if element.node not in page_nodes:
            parent = element.parent
            page_nodes[element.node] = (
                _PageNode(parent.node, page_nodes[parent.node].depth + 1)
                if parent
                else _PageNode(-1, 0)
            )
        page_nodes[element.node].labels.update(element.children)
    for block in page.blocks:
        page_node = page_nodes[block.element.node]
        page_node.own_words += block.text.count(" ") + 1
        page_node.texts.append(block.unlinked)
        page_node.links += block.links
    for page_node in reversed(page_nodes.values()):
        page_node.words += page_node.own_words
        if page_node.depth:
            page_nodes[page_node.parent].words += page_node.words
    return page_nodes


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a histogram of features by page count (``holders``) for each part of a node."""
    for group_batches in group_batches_by_key(batches, "group"):
        features = np.zeros(0, np.uint32)
        counts = np.zeros(0)
        for chunk, _ in coalesce_batches(group_batches, _CHUNK_BYTES):
            chunk_features, chunk_counts = (
                unpack_blocks(chunk[name], np.uint32) for name in ("features", "counts")
            )
            features, codes = np.unique(
                np.append(features, chunk_features), return_inverse=True
            )
            counts = np.bincount(codes, np.append(counts, chunk_counts))
        bins, bin_counts = np.unique(
            counts.astype(np.int64) << 1 | features & 1, return_counts=True
        )
        node = pa.repeat(chunk["node"][0], len(bins))
        yield pa.record_batch(
            {
                "node": node,
                "is_style": bins % 2 == 1,
                "holders": bins >> 1,
                "features": bin_counts,
            }
        )


def _aggregate_subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute content scores by rolling up weighted template word counts. Children must precede their parents."""
    template_words_by_node = Counter()
    for batch in batches:
        content_scores = []
        for row in batch.to_pylist():
            template_words = template_words_by_node.pop(row["node"], 0) + row[
                "own_words"
            ] * (1 - (row["own_content"] or 0))
            template_words_by_node[row["parent"]] += template_words
            content_scores.append(1 - template_words / row["words"])
        yield batch.select(["root", "node", "pages", "presentation"]).append_column(
            "content", pa.array(content_scores)
        )
