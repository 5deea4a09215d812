"""Queries that apply the column functions to full source tables, to inspect their output on real data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, isnotnull, lit, try_element_at

from askmill.functions.text import split_literal, trim_whitespace
from askmill.functions.time import elapsed_days, extract_year, month_bucket
from askmill.sources.folder import read_source
from askmill.sources.schemas import ANSWERS, QUESTIONS, USERS


def answer_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each answer row with the UTC year that determines its landing partition."""
    answers = read_source(spark, source_dir, ANSWERS)
    return answers.select(
        "id", "creation_date", extract_year("creation_date").alias("creation_year")
    )


def signup_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each user with the UTC month that determines their staging partition."""
    users = read_source(spark, source_dir, USERS)
    return users.select(
        "id", "creation_date", month_bucket("creation_date").alias("signup_month")
    )


def answer_days_active(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of full 24-hour periods between creation and last activity for each answer row."""
    days_active = elapsed_days("last_activity_date", "creation_date")
    return read_source(spark, source_dir, ANSWERS).select(
        "id", days_active.alias("days_active")
    )


def tag_list_shapes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split each question row's tags on ``|`` and return the token count and the first and last tokens."""
    tokens = split_literal("tags", "|")
    return read_source(spark, source_dir, QUESTIONS).select(
        "id",
        array_size(tokens).cast("long").alias("piece_count"),
        try_element_at(tokens, lit(1)).alias("first_piece"),
        try_element_at(tokens, lit(-1)).alias("last_piece"),
    )


def trimmed_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each user's display name and location with leading and trailing whitespace removed."""
    trimmed_columns = [
        trim_whitespace(name).alias(name) for name in ("display_name", "location")
    ]
    return read_source(spark, source_dir, USERS).select("id", *trimmed_columns)


def question_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return non-null flags indicating which optional fields are set on each question row."""
    return read_source(spark, source_dir, QUESTIONS).select(
        "id",
        isnotnull("accepted_answer_id").alias("has_accepted_answer"),
        isnotnull("community_owned_date").alias("is_community_owned"),
        isnotnull("last_edit_date").alias("was_edited"),
    )
