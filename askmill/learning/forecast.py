"""Twelve-month forecast of question volume per tag.

The model is exponential smoothing with a damped trend and site-wide seasonality. Noise scales with
the square root of the count, so high-volume tags are forecast from the last few months and
low-volume tags from several years. Smoothing is a weighted sum, so all tags are fitted in one aggregation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
)

from askmill.analytics.tags.trends import count_monthly_questions
from askmill.functions.measures import null_to_zero, total
from askmill.functions.time import month_start
from askmill.scratch import materialize

# The smoothing factor (the latest month's weight) is DRIFT * sqrt(tag's monthly count), clamped to these bounds.
DRIFT = 0.04
MIN_WEIGHT, MAX_WEIGHT = 0.04, 0.4

# Pseudocounts added to a ratio's numerator and denominator, shrinking it toward 1 when data is sparse.
TREND_SMOOTHING = 100
SEASONAL_SMOOTHING = 5_000

TREND_DAMPING = 0.6

# All years contribute to seasonality, each weighted by this factor relative to the following year.
SEASONAL_DECAY = 0.7


def forecast_volume(tagged_questions: DataFrame, year: int) -> DataFrame:
    """Return monthly forecast and actual question counts in ``year`` for each tag used before that year."""
    monthly_counts = materialize(count_monthly_questions(tagged_questions))
    first_month = year * 12
    history = monthly_counts.filter(col("month") < first_month).withColumn(
        "age", first_month - 1 - col("month")
    )
    seasonality = _seasonal_factor(history)
    count = col("question_count")
    age = col("age")
    weight = col("weight")

    last_year_count = total(when(age < 12, count))
    prior_year_count = total(when(age.between(12, 23), count))
    monthly_rate = (
        null_to_zero(F.sum(when(age < 12, count)).over(Window.partitionBy("tag_name")))
        / 12
    )
    clamped_weight = least(
        greatest(DRIFT * sqrt(monthly_rate), lit(MIN_WEIGHT)), lit(MAX_WEIGHT)
    )
    fitted = (
        history.withColumn("weight", clamped_weight)
        .groupBy("tag_name", "weight")
        .agg(
            F.sum(weight * F.pow(1 - weight, age) * count / seasonality).alias("level"),
            (
                (last_year_count + TREND_SMOOTHING)
                / (prior_year_count + TREND_SMOOTHING)
            ).alias("growth"),
        )
    )

    forecast_months = explode(
        sequence(lit(first_month), lit(first_month + 11)).cast("array<long>")
    )
    # The smoothed level lags by the weighted mean age of the history, which is 1 / weight - 1 months.
    years_ahead = (col("month") - first_month + least(1 / weight, lit(12))) / 12
    forecast = col("level") * F.pow("growth", TREND_DAMPING * years_ahead) * seasonality
    return (
        fitted.withColumn("month", forecast_months)
        .join(monthly_counts, ["tag_name", "month"], "left")
        .select(
            "tag_name",
            month_start(col("month")).alias("forecast_month"),
            null_to_zero(count).alias("actual_count"),
            forecast.alias("forecast_count"),
        )
    )


def _seasonal_factor(history: DataFrame) -> Column:
    """Return the site-wide seasonal index for a row's calendar month, where 1 is average."""
    month_of_year = pmod("month", lit(12))
    weighted_count = col("question_count") * F.pow(
        lit(SEASONAL_DECAY), floor(col("age") / 12)
    )
    totals = history.agg(
        *[
            null_to_zero(F.sum(when(month_of_year == month, weighted_count)))
            for month in range(12)
        ]
    ).first()
    average = sum(totals) / 12
    return lit(
        [
            (count + SEASONAL_SMOOTHING) / (average + SEASONAL_SMOOTHING)
            for count in totals
        ]
    )[month_of_year]
