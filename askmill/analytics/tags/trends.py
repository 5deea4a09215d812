"""Trends in question volume per technology tag.

Each report aggregates by tag and period first, so window partitions hold one row per tag or per period.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    lead,
    lit,
    max_by,
    posexplode,
    rank,
    sequence,
    struct,
    when,
)

from askmill.functions.measures import null_to_zero, row_count, total
from askmill.functions.time import (
    extract_year,
    in_years,
    month_index,
    month_index_range,
    month_start,
    utc_date,
)
from askmill.operators.ranking import top_n_per_group


def technology_trends(
    questions: DataFrame, question_tags: DataFrame, years: range
) -> DataFrame:
    """Return the question count, share of all questions, rank and year-over-year change per tag and year."""
    year = col("creation_year")
    year_key = extract_year("creation_date").alias("creation_year")
    tag_counts = question_tags.groupBy("tag_name", year_key).agg(
        row_count().alias("question_count")
    )
    year_totals = questions.groupBy(year_key).agg(row_count().alias("year_total"))
    rank_window = Window.partitionBy(year).orderBy(desc("question_count"))
    prev_year_window = Window.partitionBy("tag_name").orderBy(year).rangeBetween(-1, -1)
    yearly_change = col("question_count") - null_to_zero(
        F.max("question_count").over(prev_year_window)
    )
    return tag_counts.join(year_totals, "creation_year").select(
        "tag_name",
        year,
        "question_count",
        (col("question_count") / col("year_total")).alias("share"),
        rank().over(rank_window).cast("long").alias("tag_rank"),
        when(year > years[0], yearly_change).alias("yearly_change"),
    )


def count_monthly_questions(question_tags: DataFrame) -> DataFrame:
    """Return ``question_count`` per ``tag_name`` and ``month`` index, omitting months with no questions."""
    month = month_index(utc_date("creation_date")).alias("month")
    return question_tags.groupBy("tag_name", month).agg(
        row_count().alias("question_count")
    )


def compute_monthly_trends(question_tags: DataFrame, years: range) -> DataFrame:
    """Return a zero-filled monthly series from each tag's first month, with trailing 12-month and running totals."""
    tag_window = Window.partitionBy("tag_name").orderBy("month")
    gap_end = coalesce(
        lead("month").over(tag_window) - 1, lit(month_index_range(years)[-1])
    )
    monthly_series = (
        count_monthly_questions(question_tags)
        .withColumn("gap_end", gap_end)
        .select(
            "tag_name",
            "question_count",
            posexplode(sequence("month", "gap_end")).alias("months_on", "month"),
        )
        .withColumn(
            "question_count",
            when(col("months_on") == 0, col("question_count")).otherwise(0),
        )
    )
    return monthly_series.select(
        "tag_name",
        month_start(col("month")).alias("creation_month"),
        "question_count",
        F.sum("question_count")
        .over(tag_window.rowsBetween(-11, 0))
        .alias("trailing_year_count"),
        F.sum("question_count").over(tag_window).alias("running_count"),
    )


def find_rising_and_falling_tags(
    questions: DataFrame,
    question_tags: DataFrame,
    early_years: range,
    late_years: range,
    top_n: int = 25,
) -> DataFrame:
    """Return the ``top_n`` rising and ``top_n`` falling tags by change in question share between two periods."""

    def count_in_years(years: range) -> Column:
        return count_if(in_years("creation_date", years))

    in_either_period = in_years("creation_date", [*early_years, *late_years])
    questions = questions.filter(in_either_period)
    question_tags = question_tags.filter(in_either_period)
    # Avoid division by zero: an empty period has no tagged questions either, so dividing by 1 gives a share of 0.
    period_totals = questions.agg(
        array(*[greatest(count_in_years(p), lit(1)) for p in (early_years, late_years)])
    )
    counts = (
        question_tags.groupBy("tag_name")
        .agg(
            count_in_years(early_years).alias("early_count"),
            count_in_years(late_years).alias("late_count"),
        )
        .withColumn("totals", period_totals.scalar())
    )
    early_total = counts.totals[0]
    late_total = counts.totals[1]
    # Cross-multiply instead of dividing, so equal share changes tie exactly.
    scaled_change = (
        counts.late_count.cast("decimal(19)") * early_total
        - counts.early_count.cast("decimal(19)") * late_total
    )
    changed_tags = counts.filter(scaled_change != 0).withColumns(
        {
            "direction": when(scaled_change > 0, "rising").otherwise("falling"),
            "distance": F.abs(scaled_change),
        }
    )
    return top_n_per_group(
        changed_tags, ["direction"], [desc("distance"), "tag_name"], top_n
    ).select(
        "direction",
        "list_position",
        "tag_name",
        "early_count",
        "late_count",
        (counts.late_count / late_total - counts.early_count / early_total).alias(
            "share_change"
        ),
    )


def summarize_tag_lifecycle(question_tags: DataFrame, final_year: int) -> DataFrame:
    """Return each tag's first and last question times, peak year, and ratio of final-year to peak volume."""
    yearly_stats = question_tags.groupBy(
        "tag_name", extract_year("creation_date").alias("year")
    ).agg(
        row_count().alias("asked"),
        F.min("creation_date").alias("first"),
        F.max("creation_date").alias("last"),
    )
    final_year_count = total(when(col("year") == final_year, col("asked")))
    return yearly_stats.groupBy("tag_name").agg(
        F.sum("asked").alias("question_count"),
        F.min("first").alias("first_asked_at"),
        F.max("last").alias("last_asked_at"),
        max_by("year", struct("asked", -col("year"))).alias("peak_year"),
        F.max("asked").alias("peak_count"),
        (final_year_count / F.max("asked")).alias("final_to_peak"),
    )
