"""Entry points that run the question and answer reports against a source folder or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from askmill.analytics.posts import activity, answerers, answers, questions
from askmill.plans.star import DataOrigin, StarSchema


def question_traits_outcomes(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Summarize question outcomes by presence of code, body length and a question mark in the title."""
    outcome_columns = ("accepted_answer_id", "score", "view_count")
    return questions.summarize_outcomes_by_traits(
        StarSchema(spark, origin).questions(
            *outcome_columns, **questions.writing_trait_columns()
        )
    )


def unanswered_backlog(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Count the questions still unanswered at the end of each month."""
    star = StarSchema(spark, origin)
    return questions.compute_unanswered_backlog(
        star.questions("creation_date"), star.answers, star.years
    )


def asking_time_heatmap(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Count questions asked, and those answered within an hour, by weekday and hour."""
    star = StarSchema(spark, origin)
    return questions.build_question_heatmap(
        star.questions("creation_date"), star.answers
    )


def answer_order_effect(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Summarize score and acceptance rate by an answer's chronological position in its thread."""
    star = StarSchema(spark, origin)
    return answers.summarize_by_answer_position(
        star.questions("accepted_answer_id"), star.answers
    )


def outscored_accepted_answers(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Return the questions where another answer outscores the accepted one."""
    star = StarSchema(spark, origin)
    return answers.find_outscored_accepted_answers(
        star.questions("accepted_answer_id"), star.answers
    )


def answer_concentration(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Measure how concentrated each year's answers are among the most active users."""
    return answerers.compute_answer_concentration(StarSchema(spark, origin).answers)


def answerer_track_record(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Return each answer with its author's point-in-time history, without leaking later data."""
    return answerers.with_author_history(StarSchema(spark, origin).answers)


def all_posts_union(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Union questions and answers into a single posts table."""
    star = StarSchema(spark, origin)
    questions_df = star.questions(
        "owner_user_id", "creation_date", "score", "view_count"
    )
    return activity.union_posts(questions_df, star.staged_answers)


def activity_rollup(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Roll up posts, authors and score at four time grains, per post type and combined."""
    return activity.build_activity_rollup(
        StarSchema(spark, origin).posts("owner_user_id", "creation_date", "score")
    )
