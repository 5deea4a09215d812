"""Snapshot diffs and the type 2 slowly changing dimensions (SCD2) built from dated snapshots."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from askmill.plans.tables import TAG_HISTORY, USER_HISTORY
from askmill.sources.layout import Table
from askmill.sources.schemas import TAGS, USERS
from askmill.sources.warehouse import Warehouse


@dataclass(frozen=True)
class HistoryDimension:
    """An SCD2 dimension: its table, the key column that holds ``id``, and the columns tracked for changes."""

    table: Table
    key: str
    tracked: tuple[str, ...]


HISTORY_DIMENSIONS = {
    USERS: HistoryDimension(
        USER_HISTORY, "user_id", ("display_name", "location", "reputation")
    ),
    TAGS: HistoryDimension(TAG_HISTORY, "tag_id", ("tag_name",)),
}


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str], counter_column: str
) -> DataFrame:
    """Return the IDs added, removed or changed between two snapshots that each have one row per ``id``.

    The output has ``id``, ``change_type``, the ``changed_columns`` among ``columns``, and the ``change`` in
    ``counter_column``. Comparisons are exact and null-safe.
    """
    before_df = old_df.select("id", struct(*columns).alias("old"))
    after_df = new_df.select("id", struct(*columns).alias("new"))
    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    changed_columns = [
        when(~col("old")[name].eqNullSafe(col("new")[name]), name) for name in columns
    ]
    return (
        before_df.join(after_df, "id", "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select(
            "id",
            change_type.alias("change_type"),
            when(change_type == "changed", concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
            (col("new")[counter_column] - col("old")[counter_column]).alias("change"),
        )
    )


def merge_snapshot(
    warehouse: Warehouse, source_name: str, snapshot_df: DataFrame, snapshot_date: date
) -> None:
    """Merge a snapshot into the user or tag history. Snapshots must be merged in date order.

    A version is closed when its ID is missing from the snapshot or a tracked column changes. Merging
    the latest date again, with the same or corrected rows, replaces the previous merge for that date.
    """
    dimension = HISTORY_DIMENSIONS[source_name]
    table = dimension.table
    if not warehouse.exists(table):
        warehouse.write(
            table, _build_initial_versions(dimension, snapshot_df, snapshot_date)
        )
        return
    _check_date_order(warehouse.read(table), snapshot_date)

    months = {None, snapshot_date.replace(day=1)}
    recent_df = warehouse.read_periods(table, months)
    is_already_closed = (col("valid_to") < snapshot_date).eqNullSafe(True)
    open_versions_df = recent_df.filter(
        ~is_already_closed & (col("valid_from") < snapshot_date)
    )
    versions_df = _apply_scd2_changes(
        dimension, open_versions_df, snapshot_df, snapshot_date
    )
    warehouse.replace_periods(
        table, months, versions_df.union(recent_df.filter(is_already_closed))
    )


def _check_date_order(versions_df: DataFrame, snapshot_date: date) -> None:
    [latest_date] = versions_df.agg(F.max(coalesce("valid_to", "valid_from"))).first()
    if latest_date and latest_date > snapshot_date:
        raise ValueError(
            f"The history has reached {latest_date}, so {snapshot_date} cannot be merged."
        )


def _build_initial_versions(
    dimension: HistoryDimension, snapshot_df: DataFrame, snapshot_date: date
) -> DataFrame:
    return snapshot_df.select(
        col("id").alias(dimension.key),
        lit(snapshot_date).alias("valid_from"),
        lit(None).cast("date").alias("valid_to"),
        lit(True).alias("is_current"),
        *dimension.tracked,
    )


def _apply_scd2_changes(
    dimension: HistoryDimension,
    open_versions_df: DataFrame,
    snapshot_df: DataFrame,
    snapshot_date: date,
) -> DataFrame:
    """Keep or close each open version, and insert a new version for each new or changed ID."""
    key = dimension.key
    tracked_values = struct(*dimension.tracked)
    before_df = open_versions_df.select(key, "valid_from", tracked_values.alias("old"))
    after_df = snapshot_df.select(col("id").alias(key), tracked_values.alias("new"))
    is_changed = ~col("old").eqNullSafe(col("new"))
    effective_date = lit(snapshot_date)
    existing_version = struct(
        "valid_from",
        when(is_changed, effective_date).alias("valid_to"),
        col("old").alias("tracked"),
    )
    new_version = struct(
        effective_date.alias("valid_from"),
        lit(None).cast("date").alias("valid_to"),
        when(is_changed, col("new")).alias("tracked"),
    )
    return (
        before_df.join(after_df, key, "full")
        .select(key, inline(array(existing_version, new_version)))
        .filter(isnotnull("tracked"))
        .select(
            key,
            "valid_from",
            "valid_to",
            isnull("valid_to").alias("is_current"),
            "tracked.*",
        )
    )
