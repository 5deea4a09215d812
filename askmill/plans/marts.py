"""Star schema models: two fact tables, two dimensions and the question-to-tag bridge.

Counters such as ``answer_count`` and ``tag_count`` come from the source and are never recomputed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from askmill.functions.text import split_and_trim_sql
from askmill.functions.time import elapsed_days
from askmill.operators.lists import explode_delimited

TAG_SEPARATOR = "|"

# Written in SQL because a catalog view requires query text. A tag listed twice, or a name shared by
# two tag ids, produces two rows. The join key is case-sensitive and trimmed only on the question side.
BRIDGE_QUERY = f"""
SELECT question.id AS question_id, tag.tag_id, tag.tag_name
FROM (
    SELECT id, explode({split_and_trim_sql("tags", TAG_SEPARATOR)}) AS piece
    FROM {{questions}}
    WHERE tags IS NOT NULL
) AS question
JOIN {{tags}} AS tag ON tag.tag_name = question.piece
"""


def days_active() -> Column:
    """Return the number of full 24-hour periods from post creation to last activity; may be negative."""
    return elapsed_days("last_activity_date", "creation_date").alias("days_active")


def fact_questions(staged_questions: DataFrame) -> DataFrame:
    """Build the question fact table: one row per question, excluding the body and tag list."""
    return staged_questions.select(
        col("id").alias("question_id"),
        "owner_user_id",
        "accepted_answer_id",
        "title",
        "score",
        "view_count",
        "answer_count",
        "comment_count",
        "favorite_count",
        "creation_date",
        "last_edit_date",
        "last_activity_date",
        "last_editor_user_id",
        isnotnull("accepted_answer_id").alias("has_accepted_answer"),
        days_active(),
    )


def fact_answers(staged_answers: DataFrame) -> DataFrame:
    """Build the answer fact table: one row per staged row, including answers with no matching question."""
    return staged_answers.select(
        col("id").alias("answer_id"),
        col("parent_id").alias("question_id"),
        "owner_user_id",
        "score",
        "comment_count",
        "creation_date",
        "last_edit_date",
        "last_activity_date",
        "last_editor_user_id",
        isnotnull("community_owned_date").alias("is_community_owned"),
    )


def dim_users(staged_users: DataFrame) -> DataFrame:
    """Build the user dimension: one row per user, excluding profile text and links."""
    return staged_users.select(
        col("id").alias("user_id"),
        "display_name",
        "creation_date",
        "last_access_date",
        "location",
        "reputation",
        "up_votes",
        "down_votes",
    )


def dim_tags(staged_tags: DataFrame) -> DataFrame:
    """Build the tag dimension: one row per tag, including unused tags."""
    return staged_tags.select(
        col("id").alias("tag_id"), "tag_name", col("count").alias("tag_count")
    )


def explode_question_tags(questions_df: DataFrame, tags_df: DataFrame) -> DataFrame:
    """Explode ``tags`` into one row per distinct ``tag_name`` that exists in the tag dimension.

    Used by reports that count questions. Equivalent to joining the deduplicated bridge back to the
    questions, but avoids a shuffle as long as the tag dimension is small enough for Spark to
    broadcast.
    """
    exploded_df = explode_delimited(
        questions_df, "tags", TAG_SEPARATOR, "tag_name", distinct=True
    )
    return exploded_df.join(tags_df.select("tag_name"), "tag_name", "left_semi")
