"""Split large candidate groups by prefix filtering on their rarest shingles, without losing any similar pair.

Each set's shingles are sorted by frequency within its group (``site``), rarest first. The overlap of two sets
is bounded by the shingles remaining in either one from their first common shingle onward. That shingle must
therefore lie in a short prefix of each set, and each prefix position limits the partner's size. Pages built
from the same template differ in their rare shingles, so this step separates most of them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    dense_rank,
    desc,
    explode,
    lit,
    struct,
    when,
    xxhash64,
)

from askmill.llm.execution import store

_BUCKET_COLUMNS = ["site", "shingle"]


def split_candidate_groups(members: DataFrame, percent: int) -> DataFrame:
    """Reassign each set in ``members(site, node, size, shingles, loose, ...)`` to zero or more new groups.

    Two sets in the same group (``site``) with Jaccard similarity of at least ``percent`` share a new group,
    unless neither is ``loose``. Sets with a common prefix shingle form a bucket, and buckets with the same
    minimum node form one group. Both sides of each join are materialized so that Spark can split the skewed
    partition of a common shingle.
    """
    prefixes = store(_explode_prefixes(members, percent))
    size = col("size")
    largest_partner = col("largest_partner")
    loose = col("loose")

    def aggregate_bounds(condition: Column) -> Column:
        min_size = F.min(when(condition, size))
        max_partner_size = F.max(when(condition, largest_partner))
        return struct(min_size.alias("size"), max_partner_size.alias("partner"))

    buckets = prefixes.groupBy(*_BUCKET_COLUMNS).agg(
        aggregate_bounds(lit(True)).alias("of_all"),
        aggregate_bounds(loose).alias("of_loose"),
    )
    partner_bounds = when(loose, col("of_all")).otherwise(col("of_loose"))
    is_candidate = (partner_bounds["size"] <= largest_partner) & (
        size <= partner_bounds["partner"]
    )
    candidates = store(
        prefixes.join(store(buckets), _BUCKET_COLUMNS)
        .filter(is_candidate)
        .select(*_BUCKET_COLUMNS, "node")
    )

    pivots = candidates.groupBy(*_BUCKET_COLUMNS).agg(
        F.min("node").alias("pivot"), F.max("node").alias("last")
    )
    assignments = (
        candidates.join(store(pivots.filter("pivot < last")), _BUCKET_COLUMNS)
        .select("site", "node", "pivot")
        .distinct()
    )
    return (
        members.join(assignments, ["site", "node"])
        .withColumn("site", xxhash64("site", "pivot"))
        .drop("pivot", "loose")
    )


def _explode_prefixes(members: DataFrame, percent: int) -> DataFrame:
    """Return one row per shared shingle that could be a set's first common shingle with a partner."""
    # Rows with duplicate ids can give a node several sets; the digest distinguishes them.
    exploded = members.withColumn("digest", xxhash64("shingles")).select(
        "site", "node", "digest", "size", "loose", explode("shingles").alias("shingle")
    )
    shared_shingles = store(
        exploded.groupBy(*_BUCKET_COLUMNS).count().filter("count > 1")
    )
    frequency_window = Window.partitionBy("site", "node", "digest").orderBy(
        desc("count"), desc("shingle")
    )
    max_overlap = dense_rank().over(frequency_window).cast("long")
    # A similar pair must satisfy 100 * overlap >= percent * (size + partner - overlap).
    largest_partner = call_function(
        "div", max_overlap * (100 + percent), lit(percent)
    ) - col("size")
    ranked = exploded.join(shared_shingles, _BUCKET_COLUMNS).withColumn(
        "largest_partner", largest_partner
    )
    return ranked.filter(100 * col("largest_partner") >= percent * col("size")).drop(
        "digest", "count"
    )
