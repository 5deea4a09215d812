"""Reports on question writing traits, timing and outcomes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    isnotnull,
    lit,
    median,
    pmod,
    posexplode,
    when,
)

from askmill.analytics.threads import with_first_answer, with_question
from askmill.functions.measures import null_to_zero, safe_divide, row_count
from askmill.functions.text import null_to_empty
from askmill.functions.time import (
    HOUR,
    elapsed_micros,
    month_bucket,
    month_index,
    month_index_range,
    month_start,
    time_bucket,
    utc_date,
)

SHORT_BODY_LENGTH = 200
MEDIUM_BODY_LENGTH = 500

_HOURS_PER_WEEK = 7 * 24
# The Unix epoch falls on a Thursday, three days into a week that starts on Monday.
_EPOCH_HOUR_OF_WEEK = 3 * 24


def _accepted_rate() -> Column:
    return (count("accepted_answer_id") / row_count()).alias("accepted_rate")


def compute_monthly_quality(questions: DataFrame) -> DataFrame:
    """Compute monthly question count, accepted and unanswered rates, mean score and median days active."""
    return questions.groupBy(month_bucket("creation_date").alias("creation_month")).agg(
        row_count().alias("question_count"),
        _accepted_rate(),
        (count_if(col("answer_count") == 0) / row_count()).alias("unanswered_rate"),
        avg("score").alias("mean_score"),
        # The exact median keeps one counter per distinct day count, so the date range bounds its memory.
        median("days_active").alias("median_days_active"),
    )


def writing_trait_columns() -> dict[str, Column]:
    """Return expressions for code in the body, a trailing question mark in the title, and length bucket."""
    body = null_to_empty("body")
    length = F.length(body)
    return {
        "has_code": body.contains("<code>"),
        "ends_with_mark": null_to_empty("title").endswith("?"),
        "length_band": (
            when(length < SHORT_BODY_LENGTH, "short")
            .when(length < MEDIUM_BODY_LENGTH, "medium")
            .otherwise("long")
        ),
    }


def summarize_outcomes_by_traits(questions: DataFrame) -> DataFrame:
    """Aggregate acceptance rate, score and views for each combination of ``writing_trait_columns``."""
    return questions.groupBy(*writing_trait_columns()).agg(
        row_count().alias("question_count"),
        _accepted_rate(),
        avg("score").alias("mean_score"),
        avg("view_count").alias("mean_views"),
    )


def compute_unanswered_backlog(
    questions: DataFrame, answers: DataFrame, years: range
) -> DataFrame:
    """Count each month's questions asked, first answered, and still unanswered at month end."""
    resolved_at = when(
        isnotnull("first_answer_at"), greatest("first_answer_at", "creation_date")
    )
    events_df = with_first_answer(questions, answers).select(
        posexplode(array("creation_date", resolved_at)).alias("is_resolution", "at")
    )
    monthly_counts_df = events_df.groupBy(
        month_index(utc_date("at")).alias("month")
    ).agg(
        count_if(col("is_resolution") == 0).alias("asked"),
        count_if(col("is_resolution") == 1).alias("resolved"),
    )
    months = month_index_range(years)
    calendar_df = questions.sparkSession.range(
        months.start, months.stop, numPartitions=1
    ).toDF("month")
    asked_count = null_to_zero("asked")
    resolved_count = null_to_zero("resolved")
    return calendar_df.join(monthly_counts_df, "month", "left").select(
        month_start(col("month")).alias("calendar_month"),
        asked_count.alias("asked_count"),
        resolved_count.alias("resolved_count"),
        # An unpartitioned window is safe here because there is only one row per calendar month.
        F.sum(asked_count - resolved_count)
        .over(Window.orderBy("month"))
        .alias("backlog"),
    )


def build_question_heatmap(
    questions: DataFrame, answers: DataFrame, max_wait_micros: int = HOUR
) -> DataFrame:
    """Count questions asked, and those answered within ``max_wait_micros``, by UTC weekday and hour."""

    def hour_of_week(timestamp_col: str) -> Column:
        hour = time_bucket(timestamp_col, HOUR) + _EPOCH_HOUR_OF_WEEK
        return pmod(hour, lit(_HOURS_PER_WEEK)).alias("cell")

    question_counts_df = questions.groupBy(hour_of_week("creation_date")).agg(
        row_count().alias("asked")
    )
    fast_counts_df = (
        with_question(answers.select("question_id", "creation_date"), questions)
        .filter(elapsed_micros("creation_date", "asked_at").between(0, max_wait_micros))
        .groupBy(hour_of_week("asked_at"))
        .agg(count_distinct("question_id").alias("fast"))
    )
    week_hours_df = questions.sparkSession.range(_HOURS_PER_WEEK, numPartitions=1).toDF(
        "cell"
    )
    return (
        week_hours_df.join(question_counts_df, "cell", "left")
        .join(fast_counts_df, "cell", "left")
        .select(
            (floor(col("cell") / 24) + 1).alias("weekday_number"),
            (col("cell") % 24).alias("hour_of_day"),
            null_to_zero("asked").alias("question_count"),
            null_to_zero("fast").alias("fast_count"),
            safe_divide(null_to_zero("fast"), "asked").alias("fast_rate"),
        )
    )
