"""Running totals and exact medians for skewed groups that are too large for one task.

A standard window shuffles all rows of a key to one task. Large groups are instead range-partitioned
into ordered, evenly sized blocks. Running aggregates are computed per block, and a key that spans
several blocks is then adjusted with the totals from its other blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from askmill.functions.measures import null_to_zero, row_count
from askmill.operators.joins import HotKeys, find_hot_keys
from askmill.scratch import materialize


@dataclass(frozen=True)
class WindowMeasure:
    """A window aggregate of ``column``, with a function that combines two partial results."""

    column: str
    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]
    whole_group: bool = False

    def of_whole_groups(self, window: WindowSpec) -> Column:
        """Compute the measure over a window in which each partition holds a complete group."""
        return self.combine(lit(None), self.over(self.column, window))

    def over(self, column: str, window: WindowSpec) -> Column:
        frame_end = Window.unboundedFollowing if self.whole_group else -1
        return self.aggregate(column).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def sum_preceding(column: str) -> WindowMeasure:
    """Build a measure that sums the group's preceding rows, or is 0 if there are none."""
    return WindowMeasure(
        column,
        F.sum,
        lambda carryover, local: null_to_zero(carryover) + null_to_zero(local),
    )


def max_preceding(column: str) -> WindowMeasure:
    """Build a measure that takes the maximum of the group's preceding rows, or is null if there are none."""
    return WindowMeasure(column, F.max, greatest)


def sum_over_group(column: str) -> WindowMeasure:
    """Build a measure that sums the entire group."""
    return WindowMeasure(column, F.sum, coalesce, whole_group=True)


def salted_range_partition(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition by ``order_by`` plus a salt, so that identical rows can span several tasks."""
    # Salt with the input partition ID. Unlike a random salt, it is stable across task retries.
    salted_df = df.withColumn("_origin", spark_partition_id())
    return salted_df.repartitionByRange(*order_by, "_origin").drop("_origin")


def skew_aware_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, WindowMeasure],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Apply ``range_partitioned_window`` to hot keys and a standard single-shuffle window to the rest.

    Pass ``hot_keys`` when ``df`` is expensive to compute and a cheaper DataFrame has the same keys.
    """
    hot_keys = hot_keys or find_hot_keys(df, keys)
    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    measure_columns = {
        name: measure.of_whole_groups(group_window)
        for name, measure in measures.items()
    }
    if not hot_keys.splits:
        return df.withColumns(measure_columns)
    is_hot = hot_keys.contains(keys)
    hot_df = range_partitioned_window(df.filter(is_hot), keys, order_by, measures)
    return df.filter(~is_hot).withColumns(measure_columns).unionByName(hot_df)


def range_partitioned_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    """Add one column per measure, computed per key over rows sorted by ``order_by``.

    The order of rows that tie on ``order_by`` is unspecified.
    """
    # Materialize because range boundaries are sampled and both consumers must see the same blocks.
    blocks_df = materialize(
        salted_range_partition(df, [*keys, *order_by]).withColumn(
            "_block", spark_partition_id()
        )
    )
    carryover_df = _compute_block_carryover(blocks_df, keys, measures)
    block_window = Window.partitionBy("_block", *keys).orderBy(*order_by)
    join_condition = col("_carried_group") == struct("_block", *keys)
    return blocks_df.join(broadcast(carryover_df), join_condition, "left").select(
        *df.columns,
        *[
            measure.combine(
                col(f"_carried_{name}"), measure.over(measure.column, block_window)
            ).alias(name)
            for name, measure in measures.items()
        ],
    )


def _compute_block_carryover(
    blocks_df: DataFrame, keys: Sequence[str], measures: Mapping[str, WindowMeasure]
) -> DataFrame:
    """Compute the aggregates carried over from other blocks for each key that spans a block boundary.

    Only a block's first and last key can span a boundary, so the result has at most two rows per block.
    """
    block_totals_df = blocks_df.groupBy("_block", *keys).agg(
        *[
            measure.aggregate(measure.column).alias(name)
            for name, measure in measures.items()
        ]
    )
    key_window = Window.partitionBy(*keys)
    return (
        block_totals_df.select(
            struct("_block", *keys).alias("_carried_group"),
            row_count().over(key_window).alias("_blocks"),
            *[
                measure.over(name, key_window.orderBy("_block")).alias(
                    f"_carried_{name}"
                )
                for name, measure in measures.items()
            ],
        )
        .filter(col("_blocks") > 1)
        .drop("_blocks")
    )


def median_with_counts(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    median_column: str,
    count_conditions: Mapping[str, Column],
) -> DataFrame:
    """Compute the exact median per key, and the row count for each condition in ``count_conditions``.

    Spark's ``median`` holds a group's distinct values in one task's memory; this distributes them across
    tasks. Nulls are ignored, and the median of an even number of values is the mean of the middle two.
    """
    histogram_df = df.groupBy(*keys, value_column).agg(
        count(value_column).alias("_weight"),
        *[
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ],
    )
    cumulative_df = range_partitioned_window(
        histogram_df,
        keys,
        [value_column],
        {"_below": sum_preceding("_weight"), "_size": sum_over_group("_weight")},
    )

    def value_at(index: Column) -> Column:
        offset = index - col("_below")
        return F.max(when((offset >= 0) & (offset < col("_weight")), col(value_column)))

    lower_index = shiftright(col("_size") - 1, 1)
    upper_index = shiftright("_size", 1)
    return cumulative_df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in count_conditions],
        (value_at(lower_index) / 2 + value_at(upper_index) / 2).alias(median_column),
    )
