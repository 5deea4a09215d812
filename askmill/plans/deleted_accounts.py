"""The deleted users table, and the transformations that scrub those users from other data.

The sources leave a deleted account's posts unchanged, so every load would reintroduce its user ID and
display name. Each load therefore scrubs its rows against this table before writing them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, lit, when

from askmill.sources.folder import Sources
from askmill.sources.layout import Table
from askmill.sources.schemas import POST_SOURCES, USERS
from askmill.sources.warehouse import Warehouse

DELETED_USERS = Table("erasure", "deleted_users", cluster_by=("id",))

# Maps each user foreign key to its display name column.
USER_LINK_COLUMNS = {
    "owner_user_id": "owner_display_name",
    "last_editor_user_id": "last_editor_display_name",
}

# Flag columns: whether a row referenced a deleted account, and whether it is retained.
AFFECTED, KEPT = "_affected", "_kept"

# Broadcast up to this many IDs to avoid shuffling posts during a load. Larger tables use a shuffle join.
MAX_BROADCAST_IDS = 4_000_000


def scrub_sources(warehouse: Warehouse, sources: Sources) -> Sources:
    """Return the sources with deleted users removed and their posts unlinked. No posts are dropped."""
    if (deleted := _read_deleted_user_ids(warehouse)) is None:
        return sources
    scrubbed = {
        name: kept(unlink(sources[name], deleted))
        for name in POST_SOURCES
        if name in sources
    }
    if USERS in sources:
        scrubbed[USERS] = kept(remove("id", deleted, sources[USERS]))
    return {**sources, **scrubbed}


def scrub_posts(warehouse: Warehouse, posts: DataFrame) -> DataFrame:
    """Return all posts, with references to deleted users set to null."""
    deleted = _read_deleted_user_ids(warehouse)
    return posts if deleted is None else kept(unlink(posts, deleted))


def unlink(rows: DataFrame, deleted: DataFrame) -> DataFrame:
    """Null out the user IDs and display names of ``deleted`` users in posts, and add the flag columns."""
    columns, is_affected = {name: col(f"`{name}`") for name in rows.columns}, lit(False)
    for id_column, name_column in USER_LINK_COLUMNS.items():
        if id_column in columns:
            rows, is_deleted = _join_deleted_users(rows, id_column, deleted)
            is_affected |= is_deleted
            columns |= {
                name: when(~is_deleted, columns[name])
                for name in (id_column, name_column)
                if name in columns
            }
    flags = is_affected.alias(AFFECTED), lit(True).alias(KEPT)
    return rows.select(
        *(column.alias(name) for name, column in columns.items()), *flags
    )


def remove(column: str, deleted: DataFrame, rows: DataFrame) -> DataFrame:
    """Add the flag columns to account rows, marking for removal those whose ``column`` is a ``deleted`` ID."""
    joined_df, is_deleted = _join_deleted_users(rows, column, deleted)
    flags = is_deleted.alias(AFFECTED), (~is_deleted).alias(KEPT)
    return joined_df.select(*(f"`{name}`" for name in rows.columns), *flags)


def kept(flagged_df: DataFrame) -> DataFrame:
    """Filter to the retained rows and drop the flag columns."""
    return flagged_df.filter(KEPT).drop(AFFECTED, KEPT)


def _read_deleted_user_ids(warehouse: Warehouse) -> DataFrame | None:
    """Return the deleted user IDs, or None if there are none."""
    if not warehouse.exists(DELETED_USERS):
        return None
    deleted = warehouse.read(DELETED_USERS)
    if not (count := deleted.count()):
        return None
    return broadcast(deleted) if count <= MAX_BROADCAST_IDS else deleted


def _join_deleted_users(
    rows: DataFrame, column: str, deleted: DataFrame
) -> tuple[DataFrame, Column]:
    """Left-join the deleted IDs on ``column``; return the joined rows and an is-deleted condition.

    Both sides are read directly from files, so Spark broadcasts the IDs or splits a skewed partition.
    """
    join_key = f"_deleted_{column}"
    return rows.join(
        deleted.toDF(join_key), col(column) == col(join_key), "left"
    ), isnotnull(join_key)
