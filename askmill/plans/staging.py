"""Staging models: select the declared columns from raw tables and deduplicate questions.

No casting or cleaning is applied. Undeclared raw columns are dropped, and a missing declared column
raises an error.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count_if, isnull, struct

from askmill.functions.measures import row_count
from askmill.operators.joins import HOT_KEY_ROWS
from askmill.operators.ranking import latest_per_key, row_number_by_key
from askmill.scratch import materialize_shuffles
from askmill.sources.layout import Table
from askmill.sources.schemas import ANSWERS, QUESTIONS, SCHEMAS, TAGS, USERS

# Sort columns for the exported versions of a question; the greatest row is the latest version.
VERSION_ORDER = ("last_activity_date", "last_edit_date", "score", "view_count", "title")

# Any tied row is acceptable, but the choice must be deterministic across task retries.
TIE_BREAKERS = (
    *(
        name
        for name in SCHEMAS[QUESTIONS].names
        if name not in ("id", "body", *VERSION_ORDER)
    ),
    "body",
)

# Maximum number of questions whose partition and cluster keys are broadcast (tens of megabytes).
MAX_MOVED_QUESTIONS = 500_000


def latest_questions(
    raw: DataFrame, columns: Sequence[str], **derived_columns: Column
) -> DataFrame:
    """Return the given columns and derived columns for the latest version of each question.

    Only the required columns are read. Derived columns are computed before the shuffle, so a report
    on body length does not shuffle the body text.
    """
    tie_breakers = [
        *(name for name in TIE_BREAKERS if name in columns),
        *derived_columns,
    ]
    latest_df = latest_per_key(
        raw.withColumns(derived_columns), ["id"], VERSION_ORDER, tie_breakers
    )
    return latest_df.select(*columns, *derived_columns)


def stage_questions(raw: DataFrame) -> DataFrame:
    """Deduplicate questions by id, keeping all declared columns of the latest version."""
    return latest_questions(raw, SCHEMAS[QUESTIONS].names)


def colocate_versions(raw: DataFrame, table: Table) -> DataFrame:
    """Keep each question's latest version and any versions sharing its partition and cluster keys in ``table``.

    The write shuffle then co-locates each question's rows, avoiding a separate shuffle of the body text
    by id. A question has moved if these layout keys differ between versions, e.g. after its owner was
    deleted. Moved questions and their latest layout keys are found without reading the body column.

    Falls back to ``stage_questions`` if too many questions have moved to broadcast, if a hot key would
    skew a task, or if most rows are duplicates, which ``stage_questions`` drops before its shuffle.
    """
    raw = raw.select(*SCHEMAS[QUESTIONS].names)
    layout_key = struct(
        table.period_of(raw).alias("period"),
        *(key for key in table.cluster_by if key != "id"),
    )
    version_stats_df = materialize_shuffles(
        raw.groupBy(col("id").alias("_id")).agg(
            row_count().alias("versions"),
            (F.min(layout_key) != F.max(layout_key)).alias("has_moved"),
        )
    )
    moved_count, max_versions, avg_versions = version_stats_df.agg(
        count_if("has_moved"), F.max("versions"), avg("versions")
    ).first()
    if (
        max_versions is None
        or moved_count > MAX_MOVED_QUESTIONS
        or max_versions > HOT_KEY_ROWS
        or avg_versions > 2
    ):
        return stage_questions(raw)
    if not moved_count:
        return raw
    join_condition = col("id").eqNullSafe(col("_id"))
    moved_versions_df = raw.join(
        broadcast(version_stats_df.filter("has_moved")), join_condition, "left_semi"
    )
    # Omitting the body is safe: as the last tie breaker, it only orders rows with the same layout key.
    latest_df = latest_questions(
        moved_versions_df, [name for name in raw.columns if name != "body"]
    )
    latest_keys_df = latest_df.select(
        col("id").alias("_id"), layout_key.alias("_place")
    )
    joined_df = raw.join(broadcast(latest_keys_df), join_condition, "left")
    return joined_df.filter(isnull("_place") | (layout_key == col("_place"))).select(
        *raw.columns
    )


def stage_answers(raw: DataFrame) -> DataFrame:
    """Select the declared answer columns. Unlike questions, answers are not deduplicated."""
    return raw.select(*SCHEMAS[ANSWERS].names)


def stage_users(raw: DataFrame) -> DataFrame:
    """Select the declared user columns, keeping all rows."""
    return raw.select(*SCHEMAS[USERS].names)


def stage_tags(raw: DataFrame) -> DataFrame:
    """Select the declared tag columns, keeping all rows."""
    return raw.select(*SCHEMAS[TAGS].names)


STAGING_MODELS = {
    QUESTIONS: stage_questions,
    ANSWERS: stage_answers,
    USERS: stage_users,
    TAGS: stage_tags,
}


def rank_versions(raw: DataFrame) -> DataFrame:
    """Rank each question's versions from newest to oldest to show which rows deduplication keeps and drops."""
    ranked_df = row_number_by_key(
        raw.select("id", *VERSION_ORDER),
        ["id"],
        VERSION_ORDER,
        "version_rank",
        "version_count",
    )
    return ranked_df.select(
        ranked_df.id.alias("question_id"),
        "version_rank",
        "version_count",
        (ranked_df.version_rank == 1).alias("is_current"),
        *VERSION_ORDER,
    )
