"""Sketch-based approximate queries that run against a source directory or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from askmill.plans.star import DataOrigin, StarSchema
from askmill.sketches import audiences, distributions
from askmill.sources.warehouse import round_trip_table


def approx_tag_contributors(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Estimate each tag's distinct contributors, per year and overall, from persisted yearly sketches."""
    star = StarSchema(spark, origin)
    questions = star.questions("tags", "owner_user_id", "creation_date")
    sketches = audiences.build_contributor_sketches(questions, star.answers, star.tags)
    return audiences.estimate_contributors(
        round_trip_table(audiences.CONTRIBUTOR_SKETCHES, sketches)
    )


def approx_tag_audience_overlap(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Estimate the number of askers shared by each pair of the 50 largest tags."""
    return audiences.estimate_audience_overlap(
        StarSchema(spark, origin).tagged_questions("owner_user_id")
    )


def approx_answer_time_quantiles(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Estimate the p50, p90 and p99 answer latency per year."""
    star = StarSchema(spark, origin)
    return distributions.answer_time_quantiles(
        star.questions("creation_date"), star.answers
    )


def approx_frequent_title_terms(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Estimate the most frequent title terms per year, to surface topics that no tag covers."""
    return distributions.frequent_title_terms(
        StarSchema(spark, origin).questions("title", "creation_date")
    )
