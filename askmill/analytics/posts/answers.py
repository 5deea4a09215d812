"""Answer performance metrics within question threads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from askmill.analytics.threads import is_accepted, with_question
from askmill.functions.measures import null_to_zero, safe_divide, row_count
from askmill.functions.time import elapsed_seconds
from askmill.operators.joins import HotKeys, find_hot_keys, lookup_join
from askmill.operators.windows import skew_aware_window, sum_preceding


def answer_performance(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Compute each question's answer and answerer counts, best score, and time to first and accepted answer."""
    answers_df = answers.select(
        "question_id", "answer_id", "owner_user_id", "score", "creation_date"
    )
    thread_stats_df = (
        with_question(answers_df, questions.select("question_id", "accepted_answer_id"))
        .groupBy("question_id")
        .agg(
            row_count().alias("answer_rows"),
            count_distinct("owner_user_id").alias("answerers"),
            F.max("score").alias("best_score"),
            F.min("creation_date").alias("first_at"),
            F.min(when(is_accepted(), col("creation_date"))).alias("accepted_at"),
        )
    )
    questions_df = questions.select("question_id", "creation_date")
    return questions_df.join(thread_stats_df, "question_id", "left").select(
        "question_id",
        null_to_zero("answer_rows").alias("answer_rows"),
        null_to_zero("answerers").alias("answerers"),
        "best_score",
        elapsed_seconds("first_at", "creation_date").alias("first_answer_seconds"),
        elapsed_seconds("accepted_at", "creation_date").alias(
            "accepted_answer_seconds"
        ),
    )


def summarize_by_answer_position(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Compute acceptance rate and mean score by position in the thread. Duplicate rows share a position."""
    order_by = ["creation_date", "answer_id"]
    hot_keys = find_hot_keys(answers, ["question_id"])
    answer_stats_df = (
        with_question(
            answers.select("question_id", "score", *order_by), questions, hot=hot_keys
        )
        .groupBy("question_id", *order_by)
        .agg(
            lit(1).alias("one"),
            row_count().alias("rows"),
            count_if(is_accepted()).alias("accepted"),
            count("score").alias("scored"),
            F.sum("score").alias("score"),
        )
    )
    ranked_df = skew_aware_window(
        answer_stats_df,
        ["question_id"],
        order_by,
        {"earlier": sum_preceding("one")},
        hot_keys,
    )
    return ranked_df.groupBy((col("earlier") + 1).alias("answer_position")).agg(
        F.sum("rows").alias("answer_rows"),
        row_count().alias("question_count"),
        F.sum("accepted").alias("accepted_rows"),
        (F.sum("accepted") / F.sum("rows")).alias("accepted_rate"),
        safe_divide(F.sum("score"), F.sum("scored")).alias("mean_score"),
    )


def find_outscored_accepted_answers(
    questions: DataFrame, answers: DataFrame
) -> DataFrame:
    """Find questions where another answer outscores the accepted one. Duplicate IDs use their max score."""
    scored_df = answers.select("question_id", "answer_id", "score").dropna()
    hot_keys = find_hot_keys(scored_df, ["question_id"])
    accepted_df = (
        with_question(scored_df, questions, hot=hot_keys)
        .filter(is_accepted())
        .groupBy("question_id", "accepted_answer_id")
        .agg(F.max("score").alias("accepted_score"))
    )
    # Break ties by lowest ID. Bitwise NOT reverses the order without negation's risk of overflow.
    sort_key = struct("score", bitwise_not("answer_id"))
    return (
        lookup_join(scored_df, accepted_df, ["question_id"], hot=hot_keys)
        .filter(col("score") > col("accepted_score"))
        .groupBy(*accepted_df.columns)
        .agg(
            max_by("answer_id", sort_key).alias("best_answer_id"),
            F.max("score").alias("best_score"),
            count_distinct("answer_id").alias("better_answers"),
        )
    )


def build_wide_answers(
    questions: DataFrame,
    answers: DataFrame,
    users: DataFrame,
    hot_asker_keys: HotKeys | None = None,
) -> DataFrame:
    """Left join each answer row to its question, author and asker; unmatched attributes are null.

    Pass ``hot_asker_keys`` when ``questions`` is expensive to compute and a cheaper DataFrame has the same owners.
    """
    authors_df = users.select(
        col("user_id").alias("owner_user_id"), "display_name", "reputation"
    )
    askers_df = authors_df.select(
        "owner_user_id", col("display_name").alias("asker_name")
    )
    questions_df = questions.select(
        "question_id", "owner_user_id", "creation_date", "title", "accepted_answer_id"
    )
    answers_df = answers.select(
        "answer_id", "question_id", "owner_user_id", "creation_date", "score"
    )
    wide_df = with_question(
        lookup_join(answers_df, authors_df, ["owner_user_id"], "left"),
        lookup_join(questions_df, askers_df, ["owner_user_id"], "left", hot_asker_keys),
        "left",
        hot=find_hot_keys(answers_df, ["question_id"]),
    )
    return wide_df.select(
        "answer_id",
        "question_id",
        col("creation_date").alias("answered_at"),
        col("score").alias("answer_score"),
        col("owner_user_id").alias("answerer_id"),
        col("display_name").alias("answerer_name"),
        col("reputation").alias("answerer_reputation"),
        col("title").alias("question_title"),
        "asked_at",
        "asker_id",
        "asker_name",
        is_accepted().alias("is_accepted"),
        (col("owner_user_id") == col("asker_id"))
        .eqNullSafe(True)
        .alias("is_self_answer"),
    )
