"""Streaming metrics: daily tag counts, fast answers, and alerts for unanswered questions."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from askmill.functions.measures import null_to_zero, row_count
from askmill.functions.time import (
    DAY,
    HOUR,
    elapsed_micros,
    elapsed_seconds,
    in_years,
    timestamp_literal,
    time_bucket,
    utc_date,
)
from askmill.plans.marts import explode_question_tags
from askmill.scratch import cached
from askmill.sources.warehouse import Warehouse
from askmill.streaming.arrivals import deduplicate_stream, output_folder, start
from askmill.streaming.changelog import ChangeLog

FAST_ANSWER_THRESHOLD = HOUR
ANSWER_DEADLINE = DAY

# Number of salt buckets for the answers to one question in one hour. The question is replicated to each bucket.
ANSWER_SALT_BUCKETS = 4

# Number of question IDs per alert partition, which amounts to a few megabytes.
ALERT_RANGE_WIDTH = 1_000_000

_MATCHES = "fast_answers"


def get_tag_count_changelog(warehouse: Warehouse) -> ChangeLog:
    """Return the changelog written by ``count_daily_tags``; ``current()`` gives the latest counts."""
    return ChangeLog(
        warehouse.spark,
        output_folder(warehouse, "daily_tag_counts"),
        keys=["creation_day", "tag_name"],
        schema="creation_day date, tag_name string, question_count bigint",
    )


def count_daily_tags(
    questions: DataFrame,
    tags: DataFrame,
    warehouse: Warehouse,
    years: Iterable[int],
    every: str | None = None,
) -> StreamingQuery:
    """Count distinct questions per UTC day and known tag, across all received versions of each question."""
    questions_df = questions.filter(in_years("creation_date", years)).select(
        "id", utc_date("creation_date").alias("creation_day"), "tags"
    )
    counts_df = (
        deduplicate_stream(explode_question_tags(questions_df, tags))
        .groupBy("creation_day", "tag_name")
        .agg(row_count().alias("question_count"))
    )
    writer = counts_df.writeStream.outputMode("update").foreachBatch(
        get_tag_count_changelog(warehouse).append
    )
    return start(writer, warehouse, "daily_tag_counts", every)


def match_fast_answers(
    questions: DataFrame,
    answers: DataFrame,
    warehouse: Warehouse,
    years: Iterable[int],
    every: str | None = None,
    salt_buckets: int = ANSWER_SALT_BUCKETS,
) -> StreamingQuery:
    """Emit each answer posted within an hour of its question, regardless of arrival order.

    The join key is the question ID, hour bucket and salt, and each question is replicated to its own
    hour and the next. This spreads the state of a skewed question over time and then over
    ``salt_buckets`` tasks. Do not change that number for the lifetime of the stream. Answers are
    stored once per arrival, since ``fast_answers`` deduplicates the matches on read.
    """
    year_filter = in_years("creation_date", years)
    questions_df = questions.filter(year_filter).select(
        col("id").alias("question_id"), col("creation_date").alias("asked_at")
    )
    answers_df = answers.filter(year_filter & isnotnull("parent_id")).select(
        col("parent_id").alias("question_id"),
        col("id").alias("answer_id"),
        "creation_date",
    )
    question_hour = time_bucket("asked_at", FAST_ANSWER_THRESHOLD)
    matches_df = (
        deduplicate_stream(questions_df)
        .withColumn("hour", explode(array(question_hour, question_hour + 1)))
        .withColumn("salt", explode(sequence(lit(0), lit(salt_buckets - 1))))
        .join(
            add_answer_join_keys(answers_df, salt_buckets),
            ["question_id", "hour", "salt"],
        )
        .filter(
            elapsed_micros("creation_date", "asked_at").between(
                0, FAST_ANSWER_THRESHOLD
            )
        )
        .select(
            "question_id",
            "answer_id",
            elapsed_seconds("creation_date", "asked_at").alias("wait_seconds"),
        )
    )
    writer = matches_df.writeStream.format("parquet").option(
        "path", output_folder(warehouse, _MATCHES)
    )
    return start(writer, warehouse, _MATCHES, every)


def add_answer_join_keys(answers: DataFrame, salt_buckets: int) -> DataFrame:
    """Add the ``hour`` and ``salt`` join keys to each answer."""
    # Hash the partition ID to spread duplicate answers. Any salt matches, as questions are replicated to all buckets.
    salt = pmod(xxhash64("answer_id", spark_partition_id()), lit(salt_buckets)).cast(
        "int"
    )
    # Spark rejects state whose nullability changes between batches, so make both keys non-nullable.
    return answers.withColumns(
        {
            "hour": null_to_zero(time_bucket("creation_date", FAST_ANSWER_THRESHOLD)),
            "salt": null_to_zero(salt),
        }
    )


def fast_answers(warehouse: Warehouse) -> DataFrame:
    """Read the deduplicated matches, keeping the shortest wait if a post arrived with several creation times."""
    reader = warehouse.spark.read.schema(
        "question_id bigint, answer_id bigint, wait_seconds bigint"
    )
    matches_df = reader.parquet(output_folder(warehouse, _MATCHES))
    return matches_df.groupBy("question_id", "answer_id").agg(
        F.min("wait_seconds").alias("wait_seconds")
    )


def get_alert_changelog(warehouse: Warehouse) -> ChangeLog:
    """Return the changelog written by ``monitor_unanswered_questions``.

    In ``changes()``, the ``action`` column indicates whether an alert was raised, updated or withdrawn.
    """
    return ChangeLog(
        warehouse.spark,
        output_folder(warehouse, "unanswered_alerts"),
        keys=["question_id"],
        schema="question_id bigint, asked_at timestamp, first_answer_at timestamp, action string",
        range_width=ALERT_RANGE_WIDTH,
    )


def monitor_unanswered_questions(
    questions: DataFrame,
    answers: DataFrame,
    warehouse: Warehouse,
    years: Iterable[int],
    every: str | None = None,
) -> StreamingQuery:
    """Raise, update and withdraw alerts for questions that have no answer within a day.

    The streams are unioned and aggregated instead of joined, so the state is two timestamps per
    question regardless of row count, and partial aggregation runs before the shuffle. Previous alerts
    are read only from the ID ranges present in the batch.
    """
    questions_df = questions.filter(in_years("creation_date", years)).select(
        col("id").alias("question_id"), col("creation_date").alias("asked_at")
    )
    answers_df = answers.select(
        col("parent_id").alias("question_id"),
        col("creation_date").alias("first_answer_at"),
    )
    threads_df = (
        questions_df.unionByName(answers_df.dropna(), allowMissingColumns=True)
        .groupBy("question_id")
        .agg(
            F.min("asked_at").alias("asked_at"),
            F.min("first_answer_at").alias("first_answer_at"),
        )
    )
    changelog = get_alert_changelog(warehouse)

    def write_alert_changes(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as updates_df:
            changelog.append(
                _compute_alert_changes(
                    updates_df, changelog.current(before=batch_id, of=updates_df)
                ),
                batch_id,
            )

    writer = threads_df.writeStream.outputMode("update").foreachBatch(
        write_alert_changes
    )
    return start(writer, warehouse, "unanswered_alerts", every)


def get_active_alerts(warehouse: Warehouse, now: datetime | None = None) -> DataFrame:
    """Return the alerts that have not been withdrawn, limited to those past their deadline at ``now`` if given."""
    alerts_df = (
        get_alert_changelog(warehouse).current().filter(_is_active()).drop("action")
    )
    if now is None:
        return alerts_df
    return alerts_df.filter(
        elapsed_micros(timestamp_literal(now), "asked_at") > ANSWER_DEADLINE
    )


def _is_active() -> Column:
    return col("action") != "withdrawn"


def _compute_alert_changes(
    threads_df: DataFrame, previous_alerts_df: DataFrame
) -> DataFrame:
    timestamps = struct("asked_at", "first_answer_at")
    active_alerts_df = previous_alerts_df.filter(_is_active()).select(
        "question_id", timestamps.alias("standing")
    )
    answered_in_time = elapsed_micros("first_answer_at", "asked_at") <= ANSWER_DEADLINE
    is_overdue = isnotnull("asked_at") & ~answered_in_time.eqNullSafe(True)
    action = (
        when(isnull("standing"), when(is_overdue, "raised"))
        .when(~is_overdue, "withdrawn")
        .when(timestamps != col("standing"), "updated")
    )
    return (
        threads_df.join(active_alerts_df, "question_id", "left")
        .select(*threads_df.columns, action.alias("action"))
        .filter(isnotnull("action"))
    )
