"""Entry points for running the user reports against a source folder or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from askmill.analytics.users import engagement, network, newcomers, rhythm
from askmill.plans.star import DataOrigin, StarSchema

_OWNER_AND_DATE_COLUMNS = ("owner_user_id", "creation_date")


def contributor_funnel(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Count the users per sign-up year who posted, answered and had an answer accepted."""
    star = StarSchema(spark, origin)
    questions = star.questions(*_OWNER_AND_DATE_COLUMNS, "score", "accepted_answer_id")
    return engagement.build_contributor_funnel(questions, star.answers, star.users)


def location_activity(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Aggregate users and their posts by normalized profile location."""
    star = StarSchema(spark, origin)
    return engagement.summarize_location_activity(
        star.posts("owner_user_id"), star.users
    )


def editor_activity(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Count the posts each user edited last, split into their own and other users' posts."""
    star = StarSchema(spark, origin)
    posts = star.posts("owner_user_id", "last_editor_user_id", "last_edit_date")
    return engagement.summarize_editor_activity(posts, star.users)


def monthly_active_users(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Count the users who posted each month, split into new, retained and returning."""
    return rhythm.count_monthly_active_users(
        StarSchema(spark, origin).posts(*_OWNER_AND_DATE_COLUMNS)
    )


def signup_cohort_retention(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Compute monthly posting retention for each sign-up month cohort."""
    star = StarSchema(spark, origin)
    return rhythm.compute_cohort_retention(
        star.posts(*_OWNER_AND_DATE_COLUMNS), star.users
    )


def posting_sessions(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Group each user's posts into sessions that end after more than 30 minutes of inactivity."""
    return rhythm.sessionize_posts(
        StarSchema(spark, origin).posts(*_OWNER_AND_DATE_COLUMNS)
    )


def posting_streaks(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Find each user's longest streak of consecutive posting days."""
    return rhythm.compute_posting_streaks(
        StarSchema(spark, origin).posts(*_OWNER_AND_DATE_COLUMNS)
    )


def user_expertise_rank(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Score user expertise with PageRank, so that answering a highly ranked user carries more weight."""
    star = StarSchema(spark, origin)
    return network.compute_user_pagerank(star.questions("owner_user_id"), star.answers)


def help_network_components(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Find the connected components of users linked by accepted answers."""
    star = StarSchema(spark, origin)
    return network.find_user_components(
        star.questions("owner_user_id", "accepted_answer_id"), star.answers
    )


def newcomer_return(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Compute the one-year return rate of first-time askers, by time to the first answer from another user."""
    star = StarSchema(spark, origin)
    return newcomers.compute_newcomer_retention(
        star.questions("owner_user_id", "creation_date"), star.answers, star.years[-1]
    )
