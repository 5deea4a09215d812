"""Reports on combined question and answer activity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    explode,
    format_string,
    lit,
    quarter,
    when,
)

from askmill.functions.measures import row_count, total
from askmill.functions.text import parse_count
from askmill.functions.time import month_index, month_start, utc_date

ALL = "all"

# Rollup grains, keyed by length in months.
GRAINS = {1: "month", 3: "quarter", 12: "year"}


def union_posts(questions: DataFrame, staged_answers: DataFrame) -> DataFrame:
    """Union questions and answers. Answer view counts are parsed from strings; null if not a plain number."""
    common_columns = ("owner_user_id", "creation_date", "score")
    question_posts_df = questions.select(
        lit("question").alias("post_type"),
        col("question_id").alias("post_id"),
        "question_id",
        *common_columns,
        "view_count",
    )
    answer_posts_df = staged_answers.select(
        lit("answer").alias("post_type"),
        col("id").alias("post_id"),
        col("parent_id").alias("question_id"),
        *common_columns,
        parse_count(col("view_count")).alias("view_count"),
    )
    return question_posts_df.unionByName(answer_posts_df)


def build_activity_rollup(posts: DataFrame) -> DataFrame:
    """Roll up posts, distinct authors and score by month, quarter, year and overall, per type and combined.

    Posts are pre-aggregated to one row per author, type and month, then repartitioned by author.
    The 8x explode and the distinct counts then need no further large shuffle.
    """
    month = month_index(utc_date("creation_date")).alias("month")
    monthly_df = posts.groupBy("is_question", month, "owner_user_id").agg(
        row_count().alias("posts"), F.sum("score").alias("score")
    )
    post_type_groups = array("is_question", lit(None))
    totals_df = (
        monthly_df.repartition("owner_user_id")
        .withColumn("is_question", explode(post_type_groups))
        .withColumn("months", explode(lit([*GRAINS, None])))
        .groupBy(
            "is_question",
            "months",
            (col("month") - col("month") % col("months")).alias("start"),
        )
        .agg(
            F.sum("posts").alias("post_count"),
            count_distinct("owner_user_id").alias("author_count"),
            total("score").alias("total_score"),
        )
    )
    post_type = when(totals_df.is_question, "question").when(
        ~totals_df.is_question, "answer"
    )
    grain = coalesce(
        *[when(totals_df.months == months, name) for months, name in GRAINS.items()]
    )
    return totals_df.select(
        coalesce(post_type, lit(ALL)).alias("post_type"),
        coalesce(_period_label(month_start(totals_df.start), grain), lit(ALL)).alias(
            "period"
        ),
        coalesce(grain, lit(ALL)).alias("grain"),
        "post_count",
        "author_count",
        "total_score",
    )


def _period_label(period_start: Column, grain: Column) -> Column:
    year = F.year(period_start)
    return (
        when(grain == "month", format_string("%04d-%02d", year, F.month(period_start)))
        .when(
            grain == "quarter", format_string("%04d-Q%d", year, quarter(period_start))
        )
        .when(grain == "year", format_string("%04d", year))
    )
