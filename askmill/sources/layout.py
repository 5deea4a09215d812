"""Physical table layout: partitioned by month or year, and clustered by key within each partition."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import trunc
from pyspark.sql.types import DateType

from askmill.functions.time import utc_date
from askmill.operators.key_ranges import (
    deduplicate_and_range_partition,
    partition_by_key_ranges,
)
from askmill.scratch import materialize_shuffles


@dataclass(frozen=True)
class Table:
    """A warehouse table's layer, name and physical layout.

    ``time_column`` is a timestamp or date column whose UTC ``period`` determines the partition. ``cluster_by``
    lists the columns that rows are sorted by, both within and across the files of a partition.
    """

    layer: str
    name: str
    time_column: str | None = None
    cluster_by: tuple[str, ...] = ()
    period: Literal["month", "year"] = "month"

    @property
    def partition_columns(self) -> list[str]:
        """The derived partition column, such as ``creation_month``; empty for an unpartitioned table."""
        return (
            [f"{self.time_column.removesuffix('_date')}_{self.period}"]
            if self.time_column
            else []
        )

    def period_of(self, df: DataFrame) -> Column:
        """Return each row's partition value: the first day of its month or year."""
        is_date = isinstance(df.schema[self.time_column].dataType, DateType)
        return trunc(
            self.time_column if is_date else utc_date(self.time_column), self.period
        )

    def arrange(
        self,
        df: DataFrame,
        sample_df: DataFrame | None = None,
        reusable: bool = False,
        latest_by: Sequence[str] = (),
    ) -> DataFrame:
        """Add the partition column, then repartition and sort the rows for writing.

        Range partitioning on month and cluster keys gives each task a few adjacent months or part of a
        large month. This avoids both write skew on large months and a small file per task in every month,
        and lets key lookups skip most files using Parquet min/max statistics. Range boundaries come from
        the keys of ``sample_df``, if given. Years are few, so they need no shuffle unless there are cluster keys.
        With ``reusable``, the shuffle is materialized eagerly and reused by every write of the result.
        With ``latest_by``, rows are deduplicated by period and cluster keys, keeping the greatest in those columns.
        """
        if latest_by and not self.cluster_by:
            raise ValueError(
                f"{self.name} has no cluster keys to tell the versions of a row by."
            )
        df = self._with_partition(df)
        if not self.cluster_by and (not self.time_column or self.period == "year"):
            return df
        sort_columns = [*self.partition_columns, *self.cluster_by]
        sample_df = None if sample_df is None else self._with_partition(sample_df)
        if latest_by:
            partitioned_df = deduplicate_and_range_partition(
                df, sort_columns, latest_by, sample_df
            )
        else:
            partitioned_df = partition_by_key_ranges(df, sort_columns, sample_df)
        return (
            materialize_shuffles(partitioned_df) if reusable else partitioned_df
        ).sortWithinPartitions(*sort_columns)

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {column: self.period_of(df) for column in self.partition_columns}
        )
