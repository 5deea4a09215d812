"""Graph analytics on the asker-answerer network."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, greatest, least

from askmill.analytics.threads import is_accepted, with_question
from askmill.functions.measures import row_count
from askmill.operators.graphs import connected_components, pagerank
from askmill.operators.joins import lookup_join
from askmill.scratch import materialize


def _build_answer_edges(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Build one edge per answer from asker (``source``) to answerer (``target``), dropping self-loops and null IDs."""
    joined_answers = with_question(
        answers.select("question_id", "answer_id", "owner_user_id"), questions
    )
    return joined_answers.withColumnsRenamed(
        {"asker_id": "source", "owner_user_id": "target"}
    ).filter(col("source") != col("target"))


def compute_user_pagerank(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Compute each user's PageRank over asker-to-answerer edges weighted by answer count."""
    edges = (
        _build_answer_edges(questions, answers)
        .groupBy("source", "target")
        .agg(row_count().alias("weight"))
    )
    return pagerank(edges).toDF("user_id", "expertise", "answers_given")


def find_user_components(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Return each user's connected component, its size, and the user's degree in the accepted-answer graph."""
    accepted_edges = _build_answer_edges(questions, answers).filter(is_accepted())
    endpoints = least("source", "target").alias("source"), greatest(
        "source", "target"
    ).alias("target")
    undirected_edges = materialize(accepted_edges.select(*endpoints).distinct())
    degrees = (
        undirected_edges.select(explode(array("source", "target")).alias("user_id"))
        .groupBy("user_id")
        .agg(row_count().alias("partner_count"))
    )
    user_components = materialize(
        connected_components(undirected_edges).toDF("user_id", "component_id")
    )
    component_sizes = user_components.groupBy("component_id").agg(
        row_count().alias("component_size")
    )
    return degrees.join(
        lookup_join(user_components, component_sizes, ["component_id"]), "user_id"
    )
