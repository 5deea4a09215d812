"""Range partitioning that reads wide rows only once.

``repartitionByRange`` evaluates its entire input twice, once just to sample the boundaries. Here the
boundaries are sampled from the key columns alone, so Parquet column pruning skips the rest.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    collect_list,
    from_json,
    get,
    lit,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from askmill.operators.ranking import latest_per_key
from askmill.session import (
    INPUT_BYTES_PER_PARTITION,
    estimated_bytes,
    shuffle_partitions,
)

# With this many sampled keys per range, range sizes vary by about 10%.
SAMPLES_PER_RANGE = 100

# A single task sorts the sample, so cap it at the size that Spark itself would use.
MAX_SAMPLES = 1_000_000

_AQE_COALESCE_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)


def partition_by_key_ranges(
    df: DataFrame, keys: Sequence[str], reference_df: DataFrame | None = None
) -> DataFrame:
    """Repartition into evenly sized partitions that hold consecutive ranges of ``keys``, nulls first.

    Pass ``reference_df`` when even the keys of ``df`` are expensive to compute and a cheaper DataFrame has
    a similar key distribution. It only affects partition balance. A hot key can span several partitions.
    """
    # Break ties by input partition id. Unlike a random number, it is deterministic across task retries.
    tie_breaker = xxhash64(spark_partition_id()).alias("_origin")
    num_ranges, range_index = _plan_ranges(
        df if reference_df is None else reference_df, keys, tie_breaker
    )
    return (
        df.repartition(1)
        if num_ranges == 1
        else df.repartitionById(num_ranges, range_index)
    )


def deduplicate_and_range_partition(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    reference_df: DataFrame | None = None,
) -> DataFrame:
    """Apply ``latest_per_key`` and ``partition_by_key_ranges`` in a single shuffle.

    All rows for a key are shuffled to one task before deduplication, so reduce hot keys beforehand.
    """
    num_ranges, range_index = _plan_ranges(
        df if reference_df is None else reference_df, keys
    )
    if num_ranges == 1:
        return latest_per_key(df.repartition(1), keys, order_by)
    # Including the range in the window's partition keys avoids a second shuffle.
    partitioned_df = df.withColumn("_range", range_index).repartitionById(
        num_ranges, "_range"
    )
    return latest_per_key(partitioned_df, [*keys, "_range"], order_by).drop("_range")


def _plan_ranges(
    reference_df: DataFrame, keys: Sequence[str], *tie_breakers: Column
) -> tuple[int, Column]:
    """Return the number of ranges and an expression for each row's range index."""
    num_rows = reference_df.count()
    num_ranges = _choose_range_count(reference_df, num_rows)
    if num_ranges == 1:
        return num_ranges, lit(0)
    key = struct(*keys, *tie_breakers)
    fraction = min(num_ranges * SAMPLES_PER_RANGE, MAX_SAMPLES) / num_rows
    sample_df = (
        reference_df.select(*keys).sample(fraction, seed=0).select(key.alias("key"))
    )
    key_type = sample_df.schema["key"].dataType.toNullable()
    boundaries = from_json(
        lit(_compute_boundaries_json(sample_df, num_ranges)), ArrayType(key_type)
    )
    return num_ranges, _find_range_index(key.cast(key_type), boundaries, num_ranges)


def _choose_range_count(df: DataFrame, num_rows: int) -> int:
    """Use up to the shuffle partition count. With AQE coalescing, use just enough for the data size and cores."""
    spark = df.sparkSession
    num_ranges = min(shuffle_partitions(spark), num_rows // SAMPLES_PER_RANGE)
    if all(
        spark.conf.get(setting).lower() == "true" for setting in _AQE_COALESCE_SETTINGS
    ):
        required_partitions = math.ceil(estimated_bytes(df) / INPUT_BYTES_PER_PARTITION)
        num_ranges = min(
            num_ranges, max(required_partitions, spark.sparkContext.defaultParallelism)
        )
    return max(num_ranges, 1)


def _compute_boundaries_json(sample_df: DataFrame, num_ranges: int) -> str:
    """Return the lower bound of each range after the first, as JSON so that the literal takes a single JVM call."""
    sorted_keys_df = sample_df.agg(sort_array(collect_list("key")).alias("keys"))
    range_indices = sequence(lit(1), lit(num_ranges - 1))
    lower_bounds = transform(
        range_indices,
        lambda index: get("keys", (index / num_ranges * size("keys")).cast("int")),
    )
    return sorted_keys_df.select(to_json(lower_bounds)).first()[0]


def _find_range_index(key: Column, boundaries: Column, num_ranges: int) -> Column:
    """Count the boundaries less than or equal to the key, using binary search."""
    steps = lit(
        [1 << power for power in reversed(range((num_ranges - 1).bit_length()))]
    )

    def binary_search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return when(
                get(boundaries, index + step - 1) <= target, index + step
            ).otherwise(index)

        return aggregate(steps, lit(0), advance)

    # Wrap the key in a single-element array so that it is evaluated once rather than at every step.
    return transform(array(key), binary_search)[0]
