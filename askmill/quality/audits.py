"""Audits that reconcile the fact tables with source row counts and the site's own counters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    when,
)

from askmill.functions.measures import null_to_zero, row_count
from askmill.functions.text import ascii_lower
from askmill.functions.time import extract_year, in_years
from askmill.operators.lists import explode_delimited
from askmill.plans.marts import TAG_SEPARATOR


def reconcile_layers(source: DataFrame, fact: DataFrame, years: range) -> DataFrame:
    """Count source rows per creation year as not landed, superseded, or loaded into the fact table."""
    period = coalesce(extract_year("creation_date").cast("string"), lit("none")).alias(
        "period"
    )
    source_counts = source.groupBy(period).agg(
        row_count().alias("source_rows"),
        count_if(in_years("creation_date", years)).alias("landed"),
    )
    fact_counts = fact.groupBy(period).agg(row_count().alias("kept"))
    return source_counts.join(fact_counts, "period", "left").select(
        "period",
        "source_rows",
        (col("source_rows") - col("landed")).alias("unlanded_rows"),
        (col("landed") - null_to_zero("kept")).alias("superseded_rows"),
        null_to_zero("kept").alias("fact_rows"),
    )


def answer_count_drift(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Return questions whose stated ``answer_count`` differs from their number of distinct answers."""
    answer_counts = answers.groupBy("question_id").agg(
        count_distinct("answer_id").alias("found")
    )
    stated_count = col("answer_count")
    actual_count = null_to_zero("found")
    return (
        questions.join(answer_counts, "question_id", "left")
        .filter(~stated_count.eqNullSafe(actual_count))
        .select(
            "question_id",
            *_drift_columns(stated_count, actual_count.alias("actual_count"))
        )
    )


def tag_count_drift(tagged_questions: DataFrame, tags: DataFrame) -> DataFrame:
    """Compare each tag's stated usage count with the number of questions that have the tag."""
    question_counts = tagged_questions.groupBy("tag_name").agg(
        row_count().alias("found")
    )
    drift_columns = _drift_columns(
        col("tag_count"), null_to_zero("found").alias("question_count")
    )
    return tags.join(question_counts, "tag_name", "left").select(
        "tag_id", "tag_name", *drift_columns
    )


def _drift_columns(stated_count: Column, actual_count: Column) -> list[Column]:
    return [
        stated_count.alias("stated_count"),
        actual_count,
        (stated_count - actual_count).alias("difference"),
    ]


def unmatched_tag_tokens(questions: DataFrame, tags: DataFrame) -> DataFrame:
    """Return tokens that match no tag and are therefore dropped from the bridge table, with a likely cause."""
    tokens = explode_delimited(
        questions.select("question_id", "tags"), "tags", TAG_SEPARATOR, "token"
    )
    unmatched = (
        tokens.groupBy("token")
        .agg(
            row_count().alias("occurrences"),
            count_distinct("question_id").alias("question_count"),
        )
        .join(tags, col("token") == col("tag_name"), "left_anti")
    )
    lowercase_tags = tags.select(ascii_lower("tag_name").alias("lowered")).distinct()
    cause = (
        when(col("token") == "", "empty")
        .when(isnotnull("lowered"), "case")
        .otherwise("unknown")
    )
    return unmatched.join(
        lowercase_tags, ascii_lower("token") == col("lowered"), "left"
    ).select(*unmatched.columns, cause.alias("cause"))
