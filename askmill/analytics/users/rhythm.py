"""User activity over time: monthly active users, retention, sessions and streaks.

Posts are first aggregated to one row per user and month, day or half hour. Each user's window
partition is therefore bounded by the date range, regardless of how many posts the user has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    lag,
    min_by,
    row_number,
    struct,
    unix_date,
)

from askmill.functions.measures import row_count
from askmill.functions.time import (
    MINUTE,
    elapsed_micros,
    month_index,
    month_start,
    time_bucket,
    utc_date,
)


def _filter_owned_posts(posts: DataFrame) -> DataFrame:
    return posts.filter(isnotnull("owner_user_id")).withColumnRenamed(
        "owner_user_id", "user_id"
    )


def count_monthly_posts(posts: DataFrame) -> DataFrame:
    """Count ``questions`` and ``answers`` per ``user_id`` and ``month`` index, omitting months with no posts."""
    month = month_index(utc_date("creation_date")).alias("month")
    return (
        _filter_owned_posts(posts)
        .groupBy("user_id", month)
        .agg(
            count_if("is_question").alias("questions"),
            count_if(~col("is_question")).alias("answers"),
        )
    )


def count_monthly_active_users(posts: DataFrame) -> DataFrame:
    """Count the users who posted each month: new, retained from the previous month, or returning after a gap."""
    prev_active_month = lag("month").over(
        Window.partitionBy("user_id").orderBy("month")
    )
    months_since_active = col("pause")
    return (
        count_monthly_posts(posts)
        .withColumn("pause", col("month") - prev_active_month)
        .groupBy(month_start(col("month")).alias("activity_month"))
        .agg(
            row_count().alias("active_users"),
            count_if(col("questions") > 0).alias("askers"),
            count_if(col("answers") > 0).alias("answerers"),
            count_if(months_since_active.isNull()).alias("new_users"),
            count_if(months_since_active == 1).alias("retained_users"),
            count_if(months_since_active > 1).alias("returning_users"),
        )
    )


def compute_cohort_retention(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the share of each sign-up month cohort that posted, by months since sign-up."""
    cohorts = users.select(
        "user_id", month_index(utc_date("creation_date")).alias("cohort")
    )
    cohort_sizes = cohorts.groupBy("cohort").agg(row_count().alias("cohort_size"))
    active_counts = (
        count_monthly_posts(posts)
        .join(cohorts, "user_id")
        .filter(col("month") >= col("cohort"))
        .groupBy("cohort", (col("month") - col("cohort")).alias("months_since"))
        .agg(row_count().alias("active_users"))
    )
    return active_counts.join(cohort_sizes, "cohort").select(
        month_start(col("cohort")).alias("cohort_month"),
        "months_since",
        "cohort_size",
        "active_users",
        (col("active_users") / col("cohort_size")).alias("retention"),
    )


def sessionize_posts(posts: DataFrame, max_gap_micros: int = 30 * MINUTE) -> DataFrame:
    """Group each user's posts into sessions, starting a new one after a gap longer than ``max_gap_micros``."""
    # Posts in the same time bucket are less than ``max_gap_micros`` apart, so they share a session.
    time_buckets = (
        _filter_owned_posts(posts)
        .groupBy("user_id", time_bucket("creation_date", max_gap_micros).alias("slot"))
        .agg(
            F.min("creation_date").alias("first"),
            F.max("creation_date").alias("last"),
            count_if("is_question").alias("questions"),
            count_if(~col("is_question")).alias("answers"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    return (
        time_buckets.withColumn(
            "gap", elapsed_micros("first", lag("last").over(user_window))
        )
        .withColumn("session", count_if(col("gap") > max_gap_micros).over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("questions").alias("question_count"),
            F.sum("answers").alias("answer_count"),
        )
        .drop("session")
    )


def compute_posting_streaks(posts: DataFrame) -> DataFrame:
    """Return each user's active days, count of consecutive-day streaks, and longest streak (earliest on ties)."""
    active_days = (
        _filter_owned_posts(posts)
        .select("user_id", utc_date("creation_date").alias("day"))
        .distinct()
    )
    row_num = row_number().over(Window.partitionBy("user_id").orderBy("day"))
    streaks = (
        active_days.withColumn("streak", unix_date("day") - row_num)
        .groupBy("user_id", "streak")
        .agg(row_count().alias("length"), F.min("day").alias("start"))
    )
    return streaks.groupBy("user_id").agg(
        F.sum("length").alias("active_days"),
        row_count().alias("streak_count"),
        F.max("length").alias("longest_days"),
        min_by("start", struct(-col("length"), "start")).alias("longest_start"),
    )
