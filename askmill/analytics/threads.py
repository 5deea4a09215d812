"""Helpers for joining questions and answers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from askmill.operators.joins import HotKeys, lookup_join

# Question columns are renamed before the join to avoid collisions with answer columns.
QUESTION_COLUMN_RENAMES = {"owner_user_id": "asker_id", "creation_date": "asked_at"}


def with_question(
    answers: DataFrame,
    questions: DataFrame,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join each answer to its question, renaming question columns per ``QUESTION_COLUMN_RENAMES``.

    To handle skew, a question with a large share of all answers is spread across multiple tasks.
    """
    renamed_questions = questions.withColumnsRenamed(QUESTION_COLUMN_RENAMES)
    return lookup_join(answers, renamed_questions, ["question_id"], how, hot)


def is_accepted() -> Column:
    """Return whether the answer is its question's accepted answer. Never null; use after ``with_question``."""
    return (col("answer_id") == col("accepted_answer_id")).eqNullSafe(True)


def with_first_answer(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Add ``first_answer_at`` to each question, or null if it is unanswered."""
    first_answers = answers.groupBy("question_id").agg(
        F.min("creation_date").alias("first_answer_at")
    )
    return questions.join(first_answers, "question_id", "left")
