"""Erase deleted accounts: delete their rows from every layer and null out references to them in posts.

The IDs are persisted before anything is erased, so a rerun after an interruption misses none and later loads
exclude them. Only partitions (folders, years or months) with affected rows are rewritten, never in place, and
the previous versions retained for readers are emptied. Streaming outputs are not covered.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from askmill.analytics.dashboard import delete_from_extract
from askmill.analytics.marts import USER_ENGAGEMENT
from askmill.parallel import run_concurrently
from askmill.plans.deleted_accounts import AFFECTED, DELETED_USERS, kept, remove, unlink
from askmill.plans.tables import (
    DIM_USERS,
    FACT_ANSWERS,
    FACT_QUESTIONS,
    RAW,
    STAGED,
    USER_HISTORY,
)
from askmill.quality.quarantine import CLEAN, QUARANTINE
from askmill.scratch import materialize
from askmill.sources.landing import SNAPSHOT_DATE, YEAR
from askmill.sources.layout import Table
from askmill.sources.schemas import POST_SOURCES, USERS
from askmill.sources.warehouse import Warehouse

LANDING, EXTRACTS = "landing", "extracts"

POST_TABLES = (
    *(
        layer[name]
        for layer in (RAW, STAGED, CLEAN, QUARANTINE)
        for name in POST_SOURCES
    ),
    FACT_QUESTIONS,
    FACT_ANSWERS,
)

# Account-level tables and extracts, mapped to their user ID column.
ACCOUNT_TABLES = {
    RAW[USERS]: "id",
    STAGED[USERS]: "id",
    DIM_USERS: "user_id",
    USER_HISTORY: "user_id",
    USER_ENGAGEMENT: "user_id",
}
ACCOUNT_EXTRACTS = {"top_contributors": "user_id"}

# A transformation that scrubs a DataFrame and adds the AFFECTED and KEPT flag columns.
EraseFn = Callable[[DataFrame], DataFrame]


def erase_deleted_users(warehouse: Warehouse) -> dict[tuple[str, str], int]:
    """Erase from every layer the accounts that appear in an earlier snapshot but not in the raw users table.

    Returns the number of rows deleted or updated, keyed by layer and table.
    """
    deleted_df = _record_deleted_users(warehouse)
    unlink_posts = partial(unlink, deleted=deleted_df)
    steps = {
        (LANDING, USERS): partial(
            _erase_landed,
            warehouse,
            USERS,
            SNAPSHOT_DATE,
            partial(remove, "id", deleted_df),
        ),
        **{
            (LANDING, name): partial(_erase_landed, warehouse, name, YEAR, unlink_posts)
            for name in POST_SOURCES
        },
    }
    account_erase_fns = {
        table: partial(remove, id_column, deleted_df)
        for table, id_column in ACCOUNT_TABLES.items()
    }
    for table, erase in (
        dict.fromkeys(POST_TABLES, unlink_posts) | account_erase_fns
    ).items():
        if warehouse.exists(table):
            steps[table.layer, table.name] = partial(
                _erase_stored, warehouse, table, erase
            )
    for name, id_column in ACCOUNT_EXTRACTS.items():
        steps[EXTRACTS, name] = partial(
            _erase_published, warehouse, name, partial(remove, id_column, deleted_df)
        )
    return dict(zip(steps, run_concurrently(warehouse.spark, steps.values())))


def _record_deleted_users(warehouse: Warehouse) -> DataFrame:
    snapshots_df = warehouse.landing.browse(USERS, merge_schemas=True)
    if loaded_date := warehouse.state(RAW[USERS]).notes.get(SNAPSHOT_DATE):
        # Skip snapshots that are landed but not yet loaded: their new accounts are also missing from raw.
        snapshots_df = snapshots_df.filter(
            col(SNAPSHOT_DATE) < date.fromisoformat(loaded_date)
        )
    deleted_df = snapshots_df.select("id").join(
        warehouse.read(RAW[USERS]).select("id"), "id", "left_anti"
    )
    if warehouse.exists(DELETED_USERS):
        deleted_df = deleted_df.union(warehouse.read(DELETED_USERS))
    warehouse.write(DELETED_USERS, materialize(deleted_df.dropna().distinct()))
    return warehouse.read(DELETED_USERS)


def _count_affected_rows(
    flagged_df: DataFrame, partition_key: Column
) -> dict[date | int | None, int]:
    return dict(
        flagged_df.filter(AFFECTED)
        .groupBy(partition_key.alias("part"))
        .count()
        .collect()
    )


def _erase_landed(
    warehouse: Warehouse, name: str, folder_column: str, erase: EraseFn
) -> int:
    landed_df = warehouse.landing.browse(name, merge_schemas=True)
    affected_counts = _count_affected_rows(erase(landed_df), col(folder_column))
    if affected_counts:
        scrubbed_df = kept(
            erase(landed_df.filter(col(folder_column).isin(list(affected_counts))))
        )
        warehouse.landing.replace_folders(
            name, scrubbed_df, folder_column, set(affected_counts)
        )
    warehouse.landing.empty_spare_copies(name)
    return sum(affected_counts.values())


def _erase_stored(warehouse: Warehouse, table: Table, erase: EraseFn) -> int:
    df = warehouse.read(table)
    affected_counts = _count_affected_rows(
        erase(df), table.period_of(df) if table.time_column else lit(None)
    )
    if affected_counts and table.time_column:
        warehouse.replace_periods(
            table,
            affected_counts,
            kept(erase(warehouse.read_periods(table, affected_counts))),
            like=df,
        )
    elif affected_counts:
        warehouse.write(table, kept(erase(df)), warehouse.state(table).notes, like=df)
    warehouse.empty_spare_copies(table)
    return sum(affected_counts.values())


def _erase_published(warehouse: Warehouse, name: str, erase: EraseFn) -> int:
    return delete_from_extract(warehouse, name, lambda df: kept(erase(df)))
