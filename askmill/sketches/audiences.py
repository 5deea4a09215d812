"""Approximate distinct user counts per tag, and audience overlap between pairs of tags."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    row_number,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from askmill.analytics.tags.standings import join_answers_to_tags
from askmill.functions.measures import row_count
from askmill.functions.time import extract_year
from askmill.plans.marts import explode_question_tags
from askmill.scratch import materialize
from askmill.sources.layout import Table

CONTRIBUTOR_SKETCHES = Table("marts", "tag_contributor_sketches")

# Both the HyperLogLog and Theta sketches keep 2**14 entries, for a standard error of about 0.8%.
LOG_SKETCH_SIZE = 14


def build_contributor_sketches(
    questions: DataFrame, answers: DataFrame, tags: DataFrame
) -> DataFrame:
    """Count the posts that have an owner and build a HyperLogLog sketch of those owners, per tag and year."""
    columns = ("tag_name", "owner_user_id", "creation_date")
    tagged_questions = explode_question_tags(
        questions.filter(isnotnull("owner_user_id")), tags
    )
    tagged_answers = join_answers_to_tags(
        questions, answers.select("question_id", *columns[1:]), tags
    )
    return (
        tagged_questions.select(*columns)
        .union(tagged_answers.select(*columns))
        .groupBy("tag_name", extract_year("creation_date").alias("creation_year"))
        .agg(
            row_count().alias("post_count"),
            hll_sketch_agg("owner_user_id", LOG_SKETCH_SIZE).alias("owners"),
        )
    )


def estimate_contributors(sketches: DataFrame) -> DataFrame:
    """Return each tag's post count and estimated contributors per year, and for ``all`` years by merging sketches."""
    period = explode(array(col("creation_year").cast("string"), lit("all")))
    return (
        sketches.withColumn("period", period)
        .groupBy("tag_name", "period")
        .agg(
            F.sum("post_count").alias("post_count"),
            hll_sketch_estimate(hll_union_agg("owners")).alias("contributors"),
        )
    )


def estimate_audience_overlap(
    tagged_questions: DataFrame, top_n: int = 50
) -> DataFrame:
    """Estimate the intersection and union of askers for each pair of the ``top_n`` most used tags.

    Theta sketches support intersection, so only ``top_n`` sketches are paired, which avoids a
    self-join on each user's tags.
    """
    tag_sketches = tagged_questions.groupBy("tag_name").agg(
        row_count().alias("question_count"),
        theta_sketch_agg("owner_user_id", LOG_SKETCH_SIZE).alias("askers"),
    )
    top_tags = tag_sketches.orderBy(desc("question_count"), "tag_name").limit(top_n)
    tag_index = row_number().over(Window.orderBy("tag_name"))
    indexed_tags = materialize(
        top_tags.select(tag_index.alias("place"), "tag_name", "askers")
    )
    preceding_index = explode(sequence(lit(0), col("place") - 1))
    tag_b_df = (
        indexed_tags.repartition(top_n)
        .withColumn("place", preceding_index)
        .toDF("place", "tag_b", "askers_b")
    )
    pairs = tag_b_df.join(
        broadcast(indexed_tags.toDF("place", "tag_a", "askers_a")), "place"
    )
    estimates = pairs.select(
        "tag_a",
        "tag_b",
        theta_sketch_estimate(theta_intersection("askers_a", "askers_b")).alias(
            "shared_users"
        ),
        theta_sketch_estimate(
            theta_union("askers_a", "askers_b", LOG_SKETCH_SIZE)
        ).alias("either_users"),
    )
    return estimates.withColumn("shared_users", least("shared_users", "either_users"))
