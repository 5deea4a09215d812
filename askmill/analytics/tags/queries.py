"""Entry points that run the tag reports against a source folder or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from askmill.analytics.tags import relations, standings, trends
from askmill.plans.star import DataOrigin, StarSchema


def tag_monthly_momentum(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Return a gap-filled monthly time series per tag, with trailing-year and running totals."""
    star = StarSchema(spark, origin)
    return trends.compute_monthly_trends(
        star.tagged_questions("creation_date"), star.years
    )


def rising_and_falling_tags(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Return the top 25 tags by share gained and by share lost, last three years versus the prior three."""
    star = StarSchema(spark, origin)
    questions_df = star.questions("tags", "creation_date")
    tagged_df = star.tagged_questions("creation_date")
    end_year = star.years.stop
    return trends.find_rising_and_falling_tags(
        questions_df,
        tagged_df,
        range(end_year - 6, end_year - 3),
        range(end_year - 3, end_year),
    )


def tag_lifecycle(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Summarize each tag's first and last question, peak year, and latest volume relative to the peak."""
    star = StarSchema(spark, origin)
    return trends.summarize_tag_lifecycle(
        star.tagged_questions("creation_date"), star.years[-1]
    )


def tag_cooccurrence(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Return co-occurring tag pairs with their counts, Jaccard similarity and lift."""
    return relations.compute_cooccurrence(StarSchema(spark, origin).tagged_questions())


def tag_ecosystems(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Cluster tags that are connected, directly or transitively, by frequent co-occurrence."""
    return relations.find_tag_clusters(StarSchema(spark, origin).tagged_questions())


def tag_migration(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Count year-over-year transitions between askers' primary tags."""
    return relations.count_tag_transitions(
        StarSchema(spark, origin).tagged_questions("owner_user_id", "creation_date")
    )


def top_questions_per_tag(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Return the top ten questions by score for each tag."""
    return standings.rank_top_questions(
        StarSchema(spark, origin).tagged_questions("title", "score", "view_count")
    )


def top_answerers_per_tag(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Return the top ten users by total answer score for each tag."""
    star = StarSchema(spark, origin)
    return standings.rank_top_answerers(
        star.questions("tags"), star.answers, star.tags, star.users
    )


def tag_answer_health(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Measure how often and how quickly each tag's questions are answered."""
    star = StarSchema(spark, origin)
    questions_df = star.questions("tags", "creation_date", "accepted_answer_id")
    return standings.compute_answer_metrics(questions_df, star.answers, star.tags)
