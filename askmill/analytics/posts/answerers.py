"""Distribution of answers across users, and point-in-time author history for each answer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    timestamp_micros,
    unix_micros,
    when,
)

from askmill.functions.measures import row_count
from askmill.functions.time import HOUR, extract_year
from askmill.operators.joins import find_hot_keys
from askmill.operators.windows import skew_aware_window, max_preceding, sum_preceding


def compute_answer_concentration(answers: DataFrame) -> DataFrame:
    """Compute each year's share of answers from the top user and top 1% of users, and the Gini index.

    Users with the same answer count are grouped into one histogram bin. A year with S answers has
    fewer than sqrt(2S) bins, so no window has to sort individual users.
    """
    histogram_df = (
        answers.filter(isnotnull("owner_user_id"))
        .groupBy(extract_year("creation_date").alias("creation_year"), "owner_user_id")
        .agg(row_count().alias("each"))
        .groupBy("creation_year", "each")
        .agg(row_count().alias("users"))
    )
    year_window = Window.partitionBy("creation_year")
    answers_per_user, user_count, users_below, total_users = map(
        col, ("each", "users", "below", "everyone")
    )
    cumulative_df = histogram_df.withColumns(
        {
            "below": F.sum(user_count).over(year_window.orderBy(answers_per_user))
            - user_count,
            "everyone": F.sum(user_count).over(year_window),
        }
    )
    users_above = total_users - users_below - user_count
    top_percent_users = least(
        user_count, greatest(ceil(total_users / 100) - users_above, lit(0))
    )
    answer_count = F.sum(answers_per_user * user_count)
    # Within a bin, the Gini weights 2i - n - 1 average to ``users_below - users_above``.
    gini_numerator = F.sum(
        (answers_per_user * user_count).cast("decimal(19)")
        * (users_below - users_above)
    ).cast("double")
    return cumulative_df.groupBy("creation_year").agg(
        F.sum(user_count).alias("answerers"),
        answer_count.alias("answer_count"),
        (F.max(answers_per_user) / answer_count).alias("top_user_share"),
        (F.sum(answers_per_user * top_percent_users) / answer_count).alias(
            "top_percent_share"
        ),
        (gini_numerator / (F.sum(user_count).cast("double") * answer_count)).alias(
            "gini"
        ),
    )


def with_author_history(
    answers: DataFrame, lookback_micros: int = 720 * HOUR
) -> DataFrame:
    """Return each answer with stats on its author's strictly earlier answers, all-time and recent.

    Each answer is exploded into three events on its author's timeline: a read of the running totals,
    an add to them, and an expiry from the recent count after ``lookback_micros``. Reads sort first on
    timestamp ties. Every measure is thus a running aggregate, with no sliding window or join.
    """
    authored_df = answers.filter(isnotnull("owner_user_id")).withColumnRenamed(
        "owner_user_id", "user_id"
    )
    expires_at = timestamp_micros(unix_micros("creation_date") + lookback_micros)
    is_read, is_add, is_expiry = (col("event") == event_type for event_type in range(3))
    events_df = authored_df.select(
        "user_id",
        "answer_id",
        "score",
        posexplode(array("creation_date", "creation_date", expires_at)).alias(
            "event", "at"
        ),
    ).select(
        "user_id",
        "at",
        "event",
        when(is_read, col("answer_id")).alias("answer_id"),
        when(is_add, 1).alias("given"),
        when(is_add, col("score")).alias("earned"),
        when(is_add, 1).when(is_expiry, -1).alias("recent_change"),
        when(is_add, col("at")).alias("given_at"),
    )
    measures = {
        "prior_answers": sum_preceding("given"),
        "prior_score": sum_preceding("earned"),
        "recent_answers": sum_preceding("recent_change"),
        "previous_answer_at": max_preceding("given_at"),
    }
    hot_keys = find_hot_keys(authored_df, ["user_id"])
    history_df = skew_aware_window(
        events_df, ["user_id"], ["at", "event"], measures, hot_keys
    ).filter(is_read)
    return history_df.select(
        "answer_id", "user_id", col("at").alias("creation_date"), *measures
    )
