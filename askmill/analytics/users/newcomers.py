"""Retention of first-time askers, by how quickly their first question was answered."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, isnotnull, lit, struct, when

from askmill.functions.measures import row_count
from askmill.functions.time import DAY, elapsed_micros, extract_year
from askmill.operators.joins import lookup_join
from askmill.scratch import materialize

FAST_ANSWER_THRESHOLD = DAY

# A later post counts as a return if the time since the first question is in (RETURN_AFTER, RETURN_WITHIN].
RETURN_AFTER, RETURN_WITHIN = DAY, 365 * DAY


def compute_newcomer_retention(
    questions: DataFrame, answers: DataFrame, before_year: int
) -> DataFrame:
    """Count newcomers and how many posted again, by year of first question and ``reception``.

    A newcomer is a user who asked their first question before ``before_year`` and had no earlier answers.
    ``reception`` is ``day``, ``later`` or ``none``, based on the time to the first answer from another user.
    Answering one's own first question does not count as a return.
    """
    owned_questions = materialize(questions.filter(isnotnull("owner_user_id")))
    first_questions = materialize(
        owned_questions.groupBy("owner_user_id")
        .agg(F.min(struct("creation_date", "question_id")).alias("first"))
        .select(
            "owner_user_id",
            col("first.question_id").alias("first_id"),
            col("first.creation_date").alias("asked_at"),
        )
        .filter(extract_year("asked_at") < before_year)
    )
    columns = ("owner_user_id", "question_id", "creation_date")
    posts = owned_questions.select(*columns, lit(False).alias("is_answer")).union(
        answers.select(*columns, lit(True))
    )
    elapsed = elapsed_micros("creation_date", "asked_at")
    is_return = (
        (elapsed > RETURN_AFTER)
        & (elapsed <= RETURN_WITHIN)
        & ~col("question_id").eqNullSafe(col("first_id"))
    )
    newcomers = (
        lookup_join(
            posts.filter(isnotnull("owner_user_id")), first_questions, ["owner_user_id"]
        )
        .groupBy("first_id", "asked_at")
        .agg(
            bool_or(is_return).alias("returned"),
            bool_or(col("is_answer") & (elapsed < 0)).alias("answered_before"),
        )
        .filter(~col("answered_before"))
    )
    return (
        newcomers.join(
            _compute_first_answer_waits(answers, first_questions), "first_id", "left"
        )
        .groupBy(
            extract_year("asked_at").alias("first_year"),
            _reception_bucket(col("wait")).alias("reception"),
        )
        .agg(
            row_count().alias("newcomer_count"),
            count_if("returned").alias("returned_count"),
        )
        .withColumn("return_rate", col("returned_count") / col("newcomer_count"))
    )


def _compute_first_answer_waits(
    answers: DataFrame, first_questions: DataFrame
) -> DataFrame:
    renamed_answers = answers.select(
        col("question_id").alias("first_id"),
        col("owner_user_id").alias("answerer"),
        "creation_date",
    )
    return (
        lookup_join(renamed_answers, first_questions, ["first_id"])
        .filter(~col("answerer").eqNullSafe(col("owner_user_id")))
        .groupBy("first_id")
        .agg(F.min(elapsed_micros("creation_date", "asked_at")).alias("wait"))
    )


def _reception_bucket(wait_micros: Column) -> Column:
    return (
        when(wait_micros.isNull(), "none")
        .when(wait_micros <= FAST_ANSWER_THRESHOLD, "day")
        .otherwise("later")
    )
