"""Incremental updates between full refreshes that rewrite only the affected monthly partitions.

Each update is idempotent, is safe to retry after an interruption, and gives the same result as a rebuild.
References to deleted accounts are scrubbed from each batch before it is written.
"""

from collections.abc import Set
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    raise_error,
    struct,
    when,
    xxhash64,
)

from askmill.functions.measures import row_count
from askmill.functions.time import month_bucket
from askmill.plans.deleted_accounts import scrub_posts
from askmill.plans.refresh import MART_MODELS, STAGED_VERSION_KEY
from askmill.plans.staging import TIE_BREAKERS, VERSION_ORDER, stage_questions
from askmill.plans.tables import STAGED
from askmill.scratch import materialize
from askmill.sources.layout import Table
from askmill.sources.schemas import QUESTIONS
from askmill.sources.warehouse import Warehouse

REPLACED_ROW_COLUMN = "_displaced"

# Table metadata key: the IDs of the batches that have already been appended.
BATCHES_KEY = "batches"


def merge_questions(
    warehouse: Warehouse, batch: DataFrame, replacing: Set[date] = frozenset()
) -> None:
    """Upsert exported question rows into the staging table, creating the table if needed.

    A row replaces the stored one only if it is newer, so batches can arrive out of order or be
    replayed. A question whose creation month changes is removed from its old partition.
    Existing rows in the ``replacing`` months are ignored and deleted in the same write.
    """
    table = STAGED[QUESTIONS]
    batch = batch.withColumn(
        "id", coalesce("id", raise_error("A question to merge has no id."))
    )
    incoming_df = stage_questions(scrub_posts(warehouse, batch))
    if not warehouse.exists(table):
        warehouse.write(table, incoming_df, like=batch)
        return

    upserts_df = materialize(
        select_rows_to_upsert(
            incoming_df, read_matching_questions(warehouse, batch, replacing)
        )
    )
    new_month = month_bucket("creation_date")
    old_month = when(
        isnotnull(REPLACED_ROW_COLUMN), col(REPLACED_ROW_COLUMN)["month"]
    ).otherwise(new_month)
    months = get_distinct_months(upserts_df, explode(array(new_month, old_month)))
    stored = warehouse.read_periods(table, months - replacing)
    new_rows_df = upserts_df.drop(REPLACED_ROW_COLUMN)
    merged_df = stored.join(upserts_df, "id", "left_anti").unionByName(new_rows_df)
    warehouse.replace_periods(
        table, months | replacing, merged_df, like=stored.unionByName(new_rows_df)
    )


def read_matching_questions(
    warehouse: Warehouse, batch: DataFrame, excluded_months: Set[date] = frozenset()
) -> DataFrame:
    """Read the staged questions whose ID appears in the batch, skipping ``excluded_months``.

    The matching months are found by scanning two narrow columns, and only those are read in full. For
    small batches, the semi joins filter the table before any shuffle.
    """
    table = STAGED[QUESTIONS]
    ids_df = batch.select("id").distinct()
    months = get_distinct_months(warehouse.read(table).join(ids_df, "id", "left_semi"))
    return warehouse.read_periods(table, months - excluded_months).join(
        ids_df, "id", "left_semi"
    )


def select_rows_to_upsert(incoming_df: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the incoming questions that are new or newer than the stored version.

    ``REPLACED_ROW_COLUMN`` holds the version and month of the replaced row, if any. To avoid reading stored
    bodies, ``body`` is not compared, so rows that differ only in that column count as the same version.
    """
    version = struct(*VERSION_ORDER, *(name for name in TIE_BREAKERS if name != "body"))
    summary = struct(
        version.alias("state"), month_bucket("creation_date").alias("month")
    )
    stored_versions_df = stored.select("id", summary.alias(REPLACED_ROW_COLUMN))
    is_newer = isnull(REPLACED_ROW_COLUMN) | (
        version > col(REPLACED_ROW_COLUMN)["state"]
    )
    return incoming_df.join(stored_versions_df, "id", "left").filter(is_newer)


def append_batch(
    warehouse: Warehouse, table: Table, rows: DataFrame, batch_id: str
) -> set[date]:
    """Append a batch to a table without a primary key, such as answers, and return the rewritten months.

    The batch ID is committed together with the rows, so a replayed batch is skipped. A full
    overwrite of the table clears the recorded IDs along with the rows.
    """
    committed_batch_ids = warehouse.state(table).notes.get(BATCHES_KEY, [])
    if batch_id in committed_batch_ids:
        return set()
    months = get_distinct_months(rows)
    combined_df = warehouse.read_periods(table, months).unionByName(
        scrub_posts(warehouse, rows)
    )
    warehouse.replace_periods(
        table, months, combined_df, {BATCHES_KEY: [*committed_batch_ids, batch_id]}
    )
    return months


def update_fact(warehouse: Warehouse, fact: Table, verify: bool = False) -> set[date]:
    """Rebuild and return the months of a fact table that have changed in staging since its last build.

    Changed months come from table metadata, so no other month is read. With ``verify``, or after a full
    overwrite of staging, every month is compared by fingerprint instead, which repairs any drift.
    """
    source_name, model = MART_MODELS[fact]
    staged_state = warehouse.state(STAGED[source_name])
    synced_version = warehouse.state(fact).notes.get(STAGED_VERSION_KEY, 0)
    months = None if verify else staged_state.periods_changed_since(synced_version)
    if months is None:
        by_month = month_bucket("creation_date")
        expected_fingerprints = compute_fingerprints(
            model(warehouse.read(STAGED[source_name])), by_month
        )
        months = {
            month
            for month, *_ in expected_fingerprints
            ^ compute_fingerprints(warehouse.read(fact), by_month)
        }
    fact_df = model(warehouse.read_periods(STAGED[source_name], months))
    warehouse.replace_periods(
        fact, months, fact_df, {STAGED_VERSION_KEY: staged_state.version}
    )
    return months


def compute_fingerprints(rows: DataFrame, period: Column) -> set[tuple]:
    """Return a (period, row count, checksum) tuple per period. The checksum is independent of row order."""
    # xxhash64 skips nulls, so hash null flags too; otherwise a value moving to an adjacent null column is missed.
    columns = [col("`" + name.replace("`", "``") + "`") for name in rows.columns]
    row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(28)")
    fingerprints_df = rows.groupBy(period).agg(
        row_count(), F.sum(row_hash).cast("string")
    )
    return {tuple(row) for row in fingerprints_df.collect()}


def get_distinct_months(rows: DataFrame, month: Column | None = None) -> set[date]:
    """Collect the distinct values of ``month``, which defaults to the month of ``creation_date``."""
    month = month_bucket("creation_date") if month is None else month
    return {row[0] for row in rows.select(month).distinct().collect()}
