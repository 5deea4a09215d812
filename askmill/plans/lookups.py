"""Lookups that use table clustering for data skipping."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc_nulls_last


def equals_any(column: str, values: Sequence) -> Column:
    """Build an ``IN`` predicate as ORed equalities, so that Parquet can skip the data between the values.

    Parquet pushdown reduces a long ``IN`` list to its min and max, but evaluates equalities individually.
    """
    if len(values) <= 1:
        return col(column).isin(list(values))
    middle = len(values) // 2
    return equals_any(column, values[:middle]) | equals_any(column, values[middle:])


def most_viewed_threads(
    questions_df: DataFrame, staged_answers_df: DataFrame, n: int = 100
) -> DataFrame:
    """Return the answers to the ``n`` most viewed questions.

    The question IDs are collected first and pushed down to the scan as a filter. A join alone would read
    every answer; with the filter, files clustered by question are skipped based on their statistics.
    """
    view_counts_df = questions_df.select("question_id", "view_count")
    top_rows = view_counts_df.orderBy(
        desc_nulls_last("view_count"), "question_id"
    ).take(n)
    answers_df = staged_answers_df.filter(
        equals_any("parent_id", [row.question_id for row in top_rows])
    ).select(
        col("parent_id").alias("question_id"),
        col("id").alias("answer_id"),
        "owner_user_id",
        "score",
        "creation_date",
    )
    top_questions_df = broadcast(
        questions_df.sparkSession.createDataFrame(top_rows, view_counts_df.schema)
    )
    return answers_df.join(top_questions_df, "question_id").select(
        *view_counts_df.columns, *answers_df.columns[1:]
    )
