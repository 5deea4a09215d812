"""Jobs that write analytic marts to a scratch warehouse and read the results back."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from askmill.analytics import dashboard, marts
from askmill.analytics.posts import answers, questions
from askmill.analytics.tags import trends
from askmill.analytics.users import engagement
from askmill.functions.measures import row_count, total
from askmill.operators.frames import labelled, union_by_name
from askmill.operators.joins import find_hot_keys
from askmill.plans import refresh
from askmill.plans.marts import days_active, explode_question_tags
from askmill.plans.queries import build_staged_warehouse
from askmill.plans.star import DataOrigin, StarSchema
from askmill.scratch import materialize
from askmill.sources.queries import RUN_DATE
from askmill.sources.schemas import QUESTIONS, YEARS
from askmill.sources.warehouse import Warehouse, round_trip_table


def technology_trends(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Build the mart of yearly question volume, share, rank and change per tag."""
    star = StarSchema(spark, origin)
    questions_df = star.questions("tags", "creation_date")
    tagged_df = star.tagged_questions("creation_date")
    return round_trip_table(
        marts.TECHNOLOGY_TRENDS,
        trends.technology_trends(questions_df, tagged_df, star.years),
    )


def user_engagement(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Build the mart of questions, answers, accepted answers, score and active period per user."""
    star = StarSchema(spark, origin)
    questions_df = star.questions(
        "owner_user_id", "creation_date", "score", "accepted_answer_id"
    )
    mart_df = engagement.user_engagement(
        questions_df, star.answers, star.users.select(*marts.USER_ATTRIBUTE_COLUMNS)
    )
    return round_trip_table(marts.USER_ENGAGEMENT, mart_df)


def question_quality_monthly(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Build the mart of acceptance rate, unanswered rate, score and days active per month."""
    questions_df = StarSchema(spark, origin).questions(
        "creation_date",
        "accepted_answer_id",
        "answer_count",
        "score",
        days_active=days_active(),
    )
    return round_trip_table(
        marts.QUESTION_QUALITY, questions.compute_monthly_quality(questions_df)
    )


def answer_performance(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Build the mart of answer count, best score and time to answer per question."""
    star = StarSchema(spark, origin)
    questions_df = star.questions("creation_date", "accepted_answer_id")
    return round_trip_table(
        marts.ANSWER_PERFORMANCE, answers.answer_performance(questions_df, star.answers)
    )


def answers_wide_table(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Build a denormalized table of answers with their question, author and asker, for reporting tools."""
    star = StarSchema(spark, origin)
    questions_df = star.questions(
        "owner_user_id", "creation_date", "title", "accepted_answer_id"
    )
    hot_asker_keys = find_hot_keys(star.raw(QUESTIONS), ["owner_user_id"])
    return round_trip_table(
        marts.WIDE_ANSWERS,
        answers.build_wide_answers(
            questions_df, star.answers, star.users, hot_asker_keys
        ),
    )


def build_analytics_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the four marts from a stored star schema and return their row counts and control totals."""
    warehouse = build_staged_warehouse(spark, source_dir)
    refresh.build_marts(warehouse)
    marts.build_analytics_marts(warehouse, YEARS)
    control_columns = {
        marts.TECHNOLOGY_TRENDS: col("question_count"),
        marts.USER_ENGAGEMENT: col("question_count") + col("answer_count"),
        marts.QUESTION_QUALITY: col("question_count"),
        marts.ANSWER_PERFORMANCE: col("answer_rows"),
    }
    return union_by_name(
        labelled(
            warehouse.read(table).agg(
                row_count().alias("row_count"), total(column).alias("total")
            ),
            table_name=table.name,
        )
        for table, column in control_columns.items()
    )


def publish_dashboard_extracts(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the marts and publish their extracts.

    Returns one row per extract with its source mart, column names, row count and total question count.
    """
    star = StarSchema(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    columns = (
        "owner_user_id",
        "creation_date",
        "accepted_answer_id",
        "answer_count",
        "score",
        "tags",
    )
    # Materialize once so the four marts do not each deduplicate the questions again.
    questions_df = materialize(star.questions(*columns, days_active=days_active()))
    tagged_df = explode_question_tags(questions_df, star.tags)
    warehouse.write_all(
        marts.build_marts(questions_df, tagged_df, star.answers, star.users, star.years)
    )
    return union_by_name(
        labelled(
            extract_df.agg(
                row_count().alias("row_count"),
                total("question_count").alias("question_count"),
            ),
            extract=name,
            mart=dashboard.EXTRACTS[name][0].name,
            column_names=",".join(extract_df.columns),
        )
        for name, extract_df in dashboard.publish_extracts(warehouse, run_date).items()
    )
