"""Ranking, top-N and deduplication within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lit

from askmill.operators.windows import skew_aware_window, sum_preceding, sum_over_group


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str = "list_position",
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_column``.

    Spark plans a filter on a row number as a window group limit on both sides of the shuffle, so
    each task shuffles at most ``n`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn(rank_column, row_number)
        .filter(col(rank_column) <= n)
        .withColumn(rank_column, col(rank_column).cast("long"))
    )


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by``, then ``tie_breakers``; nulls rank last."""
    newest_first = [desc_nulls_last(column) for column in (*order_by, *tie_breakers)]
    return top_n_per_group(df, keys, newest_first, 1, "_position").drop("_position")


def row_number_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    row_number_column: str,
    count_column: str,
) -> DataFrame:
    """Add a row number per key, by ``order_by`` descending, and the key's total row count.

    Nulls sort last, and ties get consecutive row numbers.
    """
    numbered_df = skew_aware_window(
        df.withColumn("_one", lit(1)),
        keys,
        [desc_nulls_last(column) for column in order_by],
        {
            row_number_column: sum_preceding("_one"),
            count_column: sum_over_group("_one"),
        },
    )
    return numbered_df.withColumn(row_number_column, col(row_number_column) + 1).drop(
        "_one"
    )
