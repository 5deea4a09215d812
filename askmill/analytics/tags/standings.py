"""Top questions, top answerers and answer metrics per tag."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last, isnotnull, lit

from askmill.analytics.threads import with_first_answer, with_question
from askmill.functions.measures import row_count, total
from askmill.functions.time import elapsed_seconds
from askmill.operators.ranking import top_n_per_group
from askmill.operators.windows import median_with_counts
from askmill.plans.marts import explode_question_tags


def rank_top_questions(tagged_questions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each tag's top questions by score, breaking ties by most views, then lowest ID."""
    order_by = [desc_nulls_last("score"), desc_nulls_last("view_count"), "question_id"]
    return top_n_per_group(tagged_questions, ["tag_name"], order_by, top_n).select(
        "tag_name", "list_position", "question_id", "title", "score", "view_count"
    )


def join_answers_to_tags(
    questions: DataFrame, answers: DataFrame, tags: DataFrame
) -> DataFrame:
    """Return one row per answer and tag of its question, excluding answers with no owner.

    Tags are exploded after the join, so each answer is shuffled only once.
    """
    authored_df = answers.filter(isnotnull("owner_user_id"))
    return explode_question_tags(
        with_question(authored_df, questions.select("question_id", "tags")), tags
    )


def rank_top_answerers(
    questions: DataFrame,
    answers: DataFrame,
    tags: DataFrame,
    users: DataFrame,
    top_n: int = 10,
) -> DataFrame:
    """Return each tag's top users by total answer score, breaking ties by most answers, then lowest ID."""
    answers_df = answers.select("question_id", "owner_user_id", "score")
    user_totals_df = (
        join_answers_to_tags(questions, answers_df, tags)
        .groupBy("tag_name", col("owner_user_id").alias("user_id"))
        .agg(row_count().alias("answer_count"), total("score").alias("total_score"))
    )
    order_by = [desc("total_score"), desc("answer_count"), "user_id"]
    return (
        top_n_per_group(user_totals_df, ["tag_name"], order_by, top_n)
        .join(users.select("user_id", "display_name"), "user_id", "left")
        .select(
            "tag_name",
            "list_position",
            "user_id",
            "display_name",
            "answer_count",
            "total_score",
        )
    )


def compute_answer_metrics(
    questions: DataFrame, answers: DataFrame, tags: DataFrame
) -> DataFrame:
    """Compute each tag's answered and accepted question counts and exact median time to first answer."""
    wait_times_df = with_first_answer(questions, answers).withColumn(
        "wait", elapsed_seconds("first_answer_at", "creation_date")
    )
    count_conditions = {
        "question_count": lit(True),
        "answered_count": isnotnull("wait"),
        "accepted_count": isnotnull("accepted_answer_id"),
    }
    metrics_df = median_with_counts(
        explode_question_tags(wait_times_df, tags),
        ["tag_name"],
        "wait",
        "median_wait_seconds",
        count_conditions,
    )
    unanswered_rate = (
        metrics_df.question_count - metrics_df.answered_count
    ) / metrics_df.question_count
    return metrics_df.select(
        "tag_name",
        *count_conditions,
        unanswered_rate.alias("unanswered_rate"),
        "median_wait_seconds"
    )
