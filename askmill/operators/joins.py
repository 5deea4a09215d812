"""Many-to-one joins that handle key skew by salting.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle.
That does not hold when the lookup side was just deduplicated or aggregated on the join key, which is
the usual case here, so hot keys are detected up front and salted.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from askmill.functions.measures import row_count
from askmill.session import shuffle_partitions

HOT_KEY_ROWS = 20_000
PROBE_FRACTION = 0.01

# Target size of each salt bucket, as a fraction of a shuffle partition.
SALT_PARTITION_FRACTION = 1 / 8


@dataclass(frozen=True)
class HotKeys:
    """A mapping from the hash of each hot key to its number of salt buckets.

    Salting only affects partitioning: any mapping gives the same join result.
    """

    splits: Mapping[int, int] = field(default_factory=dict)

    def contains(self, keys: Sequence[str]) -> Column:
        return _key_hash_in(keys, self.splits)

    def splits_of(self, keys: Sequence[str]) -> Column:
        """Return the number of salt buckets for each row's key, or 1 if the key is not hot."""
        hashes_by_count = defaultdict(list)
        for key_hash, count in self.splits.items():
            hashes_by_count[count].append(key_hash)
        return coalesce(
            *[
                when(_key_hash_in(keys, hashes), count)
                for count, hashes in hashes_by_count.items()
            ],
            lit(1),
        )

    def with_salt(self, keys: Sequence[str]) -> list[str]:
        """Return the join keys to use after ``salt_rows`` and ``salt_lookup``."""
        return [*keys, "_salt"] if self.splits else list(keys)


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], min_rows: int = HOT_KEY_ROWS
) -> HotKeys:
    """Estimate which keys have more than ``min_rows`` rows and would fill over half a shuffle partition.

    Only the key columns are read. There are at most twice as many hot keys as partitions, and each is salted
    in proportion to its row count. Bucket counts are powers of two, which keeps the distinct counts few.
    """
    num_partitions = shuffle_partitions(rows.sparkSession)
    estimates = (
        rows.select(xxhash64(*keys).alias("hash"))
        .sample(PROBE_FRACTION, seed=0)
        .rollup("hash")
        .agg((row_count() / PROBE_FRACTION).alias("rows"))
        .filter(col("rows") > min_rows)
        .orderBy(desc("rows"), asc_nulls_first("hash"))
        .take(1 + 2 * num_partitions)
    )
    if not estimates:
        return HotKeys()
    grand_total, *top_keys = estimates
    partition_shares = {
        row.hash: row.rows * num_partitions / grand_total.rows for row in top_keys
    }
    return HotKeys(
        {
            key_hash: 2 ** math.ceil(math.log2(share / SALT_PARTITION_FRACTION))
            for key_hash, share in partition_shares.items()
            if share > 0.5
        }
    )


def salt_rows(rows: DataFrame, keys: Sequence[str], hot: HotKeys) -> DataFrame:
    """If any keys are hot, add a ``_salt`` column that spreads their rows across buckets and is 0 for other keys."""
    if not hot.splits:
        return rows
    # Hashing the input partition id spreads duplicate rows, and the salt stays deterministic across task retries.
    salt = pmod(xxhash64(*rows.columns, spark_partition_id()), hot.splits_of(keys))
    return rows.withColumn(
        "_salt", when(hot.contains(keys), salt.cast("int")).otherwise(0)
    )


def salt_lookup(lookup: DataFrame, keys: Sequence[str], hot: HotKeys) -> DataFrame:
    """If any keys are hot, add a ``_salt`` column, replicating each hot key's rows once per salt value."""
    if not hot.splits:
        return lookup
    return lookup.withColumn(
        "_salt", explode(sequence(lit(0), hot.splits_of(keys) - 1))
    )


def _key_hash_in(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    """Return whether the key's hash is in ``hashes``. Built as SQL because ``isin`` makes a JVM call per value."""
    hashes_sql = ", ".join(f"{value}L" for value in hashes)
    columns_sql = ", ".join(f"`{key}`" for key in keys)
    return (
        expr(f"xxhash64({columns_sql}) IN ({hashes_sql})") if hashes_sql else lit(False)
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with few rows per key, salting hot keys. ``how`` must be inner or left.

    Pass ``hot`` when ``rows`` is expensive to compute and a cheaper DataFrame has the same keys. No
    broadcast hint is applied: Spark chooses a broadcast join if the lookup is small enough.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A lookup join is inner or left, not {how!r}.")
    if any(rows.schema[key].dataType != lookup.schema[key].dataType for key in keys):
        raise TypeError(
            f"The keys {list(keys)} must have the same types on both sides."
        )
    hot = hot or find_hot_keys(rows, keys)
    salted_df = salt_rows(rows, keys, hot)
    return salted_df.join(
        salt_lookup(lookup, keys, hot), hot.with_salt(keys), how
    ).drop("_salt")
