"""Queries that run the models against a source folder or a warehouse.

The predictive models hold out the warehouse's most recent years so that predictions can be compared
with actual outcomes.
"""

from pyspark.sql import DataFrame, SparkSession

from askmill.learning import classifiers, forecast, segments, suggestions, topics
from askmill.learning.text import question_words
from askmill.plans.star import DataOrigin, StarSchema


def predict_accepted_answer(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Predict the probability of an accepted answer from writing features for the last three years' questions."""
    star = StarSchema(spark, origin)
    questions = star.questions(
        "creation_date", "accepted_answer_id", **classifiers.writing_feature_columns()
    )
    return classifiers.predict_acceptance(questions, first_year=star.years.stop - 3)


def predict_user_return(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Predict the probability that each user who posted in the second-to-last year posts again in the last."""
    star = StarSchema(spark, origin)
    posts = star.posts("owner_user_id", "creation_date")
    return classifiers.predict_user_retention(posts, year=star.years.stop - 2)


def suggest_question_tags(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Suggest three tags for each question in the last year, using only its title and body."""
    star = StarSchema(spark, origin)
    questions = star.questions("creation_date", "tags", words=question_words())
    return suggestions.suggest_tags(questions, star.tags, year=star.years[-1])


def recommend_tags_to_answerers(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Recommend five new tags per answerer for question routing, holding out the last three years."""
    star = StarSchema(spark, origin)
    questions = star.questions("creation_date", "tags")
    return suggestions.recommend_tags(
        questions, star.answers, star.tags, star.years.stop - 3
    )


def segment_users(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Assign each user to one of five engagement segments."""
    star = StarSchema(spark, origin)
    return segments.segment_users(star.posts("owner_user_id"), star.users)


def forecast_tag_volume(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Backtest the forecast on the last year, returning forecast and actual monthly question counts per tag."""
    star = StarSchema(spark, origin)
    return forecast.forecast_volume(
        star.tagged_questions("creation_date"), star.years[-1]
    )


def discover_question_topics(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Cluster titles and bodies into topics, returning each topic's top words and yearly share of questions."""
    questions = StarSchema(spark, origin).questions(
        "creation_date", words=question_words()
    )
    return topics.compute_topic_shares(topics.assign_topics(questions))
