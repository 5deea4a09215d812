"""Standalone queries over full source tables, one for each relational operation that the models use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from askmill.functions.time import in_years
from askmill.operators.joins import lookup_join
from askmill.operators.lists import explode_delimited
from askmill.operators.ranking import latest_per_key, row_number_by_key
from askmill.sources.folder import read_archive, read_source
from askmill.sources.schemas import ANSWERS, QUESTIONS, TAGS, USERS, YEARS

_TAG_LIST_USE_SQL = """
WITH listed AS (SELECT id, tags FROM {questions} WHERE tags IS NOT NULL),
pieces AS (SELECT id, explode(split(tags, '[|]')) AS piece FROM listed),
listings AS (SELECT DISTINCT id, piece FROM pieces)
SELECT piece, count(*) AS question_count FROM listings GROUP BY piece
"""


def answer_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Select the id, question and author of each answer row. The scan is pruned to these columns."""
    return read_source(spark, source_dir, ANSWERS).select(
        "id", "parent_id", "owner_user_id"
    )


def answer_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Select the key columns of each answer row, renamed to match the warehouse schema."""
    column_mapping = {
        "id": "answer_id",
        "parent_id": "question_id",
        "owner_user_id": "user_id",
    }
    return (
        read_source(spark, source_dir, ANSWERS)
        .select(*column_mapping)
        .withColumnsRenamed(column_mapping)
    )


def questions_in_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the question rows created in the warehouse's year range. The filter is pushed down to the scan."""
    questions = read_source(spark, source_dir, QUESTIONS)
    return questions.filter(in_years("creation_date", YEARS)).select(
        "id", "creation_date"
    )


def questions_with_tag_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the question rows with a non-null tag list, including empty lists."""
    return (
        read_source(spark, source_dir, QUESTIONS)
        .filter(isnotnull("tags"))
        .select("id", "tags")
    )


def well_typed_answers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the answer rows whose ``post_type_id`` is the answer type."""
    answers = read_source(spark, source_dir, ANSWERS)
    return answers.filter(col("post_type_id") == 2).select("id", "parent_id", "score")


def tag_list_use(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the distinct question ids for each untrimmed tag list element, using a chain of CTEs."""
    return spark.sql(
        _TAG_LIST_USE_SQL, questions=read_source(spark, source_dir, QUESTIONS)
    )


def listed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Explode each question row's tag list into one row per trimmed tag name."""
    questions = read_source(spark, source_dir, QUESTIONS).select("id", "tags")
    return explode_delimited(questions, "tags", "|", "tag_name")


def listed_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join the exploded tag names to the tags table, dropping unmatched names."""
    tags = read_source(spark, source_dir, TAGS).select(
        "tag_name", col("id").alias("tag_id")
    )
    matched_df = lookup_join(listed_pieces(spark, source_dir), tags, ["tag_name"])
    return matched_df.select(col("id").alias("question_id"), "tag_id", "tag_name")


def answer_version_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank the versions of each answer id, most recently active first."""
    order_by = ["last_activity_date", "score"]
    answers = read_source(spark, source_dir, ANSWERS).select("id", *order_by)
    return row_number_by_key(answers, ["id"], order_by, "version_rank", "version_count")


def last_archived_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest snapshot row for each user, including users who have since been deleted."""
    latest_df = latest_per_key(
        read_archive(spark, source_dir, USERS), ["id"], ["snapshot_date"]
    )
    return latest_df.select(
        "id", "snapshot_date", "display_name", "location", "reputation"
    )
