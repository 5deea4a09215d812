"""User engagement metrics: posting volume and outcomes.

Posts are aggregated by owner before the join to users. This avoids skew: a high-volume account
is partially aggregated in each task and reaches the join as a single row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    lower,
    median,
    when,
)

from askmill.analytics.threads import is_accepted, with_question
from askmill.functions.measures import null_to_zero, row_count, total
from askmill.functions.text import null_to_empty, trim_whitespace
from askmill.functions.time import elapsed_days, extract_year

UNKNOWN_LOCATION = "(unknown)"


def with_post_counts(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Add ``question_count`` and ``answer_count`` to each user, counting the posts they own."""
    post_counts = posts.groupBy(col("owner_user_id").alias("user_id")).agg(
        count_if("is_question").alias("question_count"),
        count_if(~col("is_question")).alias("answer_count"),
    )
    return users.join(post_counts, "user_id", "left").fillna(
        0, ["question_count", "answer_count"]
    )


def user_engagement(
    questions: DataFrame, answers: DataFrame, users: DataFrame
) -> DataFrame:
    """Return each user's question, answer and accepted answer counts, total score, and first and last post times."""
    common_columns = ["owner_user_id", "score", "creation_date"]
    joined_answers = with_question(
        answers.select("question_id", "answer_id", *common_columns),
        questions.select("question_id", "accepted_answer_id"),
        "left",
    )
    question_posts = questions.select(
        *common_columns, lit(True).alias("is_question"), lit(False).alias("accepted")
    )
    posts = question_posts.union(
        joined_answers.select(*common_columns, lit(False), is_accepted())
    )
    user_totals = posts.groupBy(col("owner_user_id").alias("user_id")).agg(
        count_if("is_question").alias("question_count"),
        count_if(~col("is_question")).alias("answer_count"),
        count_if("accepted").alias("accepted_count"),
        F.sum("score").alias("total_score"),
        F.min("creation_date").alias("first_post_at"),
        F.max("creation_date").alias("last_post_at"),
    )
    metric_columns = ("question_count", "answer_count", "accepted_count", "total_score")
    return users.join(user_totals, "user_id", "left").withColumns(
        {name: null_to_zero(name) for name in metric_columns}
    )


def build_contributor_funnel(
    questions: DataFrame, answers: DataFrame, users: DataFrame
) -> DataFrame:
    """Count the users per sign-up year who posted, answered and had an answer accepted."""
    signups = users.select("user_id", "creation_date").filter(
        isnotnull("creation_date")
    )
    # The exact median keeps one counter per distinct day count, so its memory use is bounded by the date range.
    median_delay = median(elapsed_days("first_post_at", "creation_date"))
    return (
        user_engagement(questions, answers, signups)
        .groupBy(extract_year("creation_date").alias("signup_year"))
        .agg(
            row_count().alias("user_count"),
            count("first_post_at").alias("posters"),
            count_if(col("answer_count") > 0).alias("answerers"),
            count_if(col("accepted_count") > 0).alias("accepted_answerers"),
            median_delay.alias("median_delay_days"),
        )
    )


def summarize_location_activity(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate users and their posts by profile location, trimmed and lowercased."""
    normalized_location = lower(trim_whitespace(null_to_empty("location")))
    location_key = when(normalized_location == "", UNKNOWN_LOCATION).otherwise(
        normalized_location
    )
    return (
        with_post_counts(users, posts)
        .groupBy(location_key.alias("place"))
        .agg(
            row_count().alias("user_count"),
            count_if(col("question_count") + col("answer_count") > 0).alias(
                "posting_users"
            ),
            total("question_count").alias("question_count"),
            total("answer_count").alias("answer_count"),
            avg("reputation").alias("mean_reputation"),
        )
    )


def summarize_editor_activity(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Count the posts each user edited last, split into their own and other users' posts."""
    owner_id = col("owner_user_id")
    editor_id = col("last_editor_user_id")
    is_self_edit = owner_id.eqNullSafe(editor_id)
    edit_stats = (
        posts.filter(editor_id.isNotNull())
        .groupBy(editor_id.alias("user_id"))
        .agg(
            count_if(is_self_edit).alias("own_edits"),
            count_if(~is_self_edit).alias("other_edits"),
            count_distinct(when(~is_self_edit, owner_id)).alias("authors_edited"),
            F.max("last_edit_date").alias("latest_edit_at"),
        )
    )
    return edit_stats.join(users, "user_id", "left").select(
        "user_id", "display_name", *edit_stats.columns[1:]
    )
