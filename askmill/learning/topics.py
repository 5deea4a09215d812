"""Unsupervised topic discovery from question text, without using tags.

Questions are short and usually cover one subject, so each is assigned a single topic by spherical
k-means on TF-IDF vectors. Words are hashed into a fixed number of features, with no frequency
filtering. Only the IDF weights and the topic centroids are collected to the driver.
"""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    explode,
    lit,
    log,
    struct,
    unwrap_udt,
)

from askmill.functions.measures import row_count
from askmill.functions.time import extract_year
from askmill.operators.ranking import top_n_per_group
from askmill.scratch import materialize

NUM_FEATURES = 2**16

# Maximum number of words in a topic label, and their minimum weight relative to the top word.
NUM_LABEL_WORDS = 8
MIN_LABEL_WEIGHT = 0.05

# K-means can split one topic across clusters. Centroids with at least this cosine similarity are merged.
TOPIC_MERGE_THRESHOLD = 0.8

# Sentinel topic for questions with no words, or only words that appear in every question.
NO_TOPIC = -1


def compute_topic_shares(assignments: DataFrame) -> DataFrame:
    """Return the question count per topic and year, and its share of that year's total."""
    year = extract_year("creation_date").alias("creation_year")
    counts = assignments.groupBy("topic", "top_words", year).agg(
        row_count().alias("question_count")
    )
    year_total = F.sum("question_count").over(Window.partitionBy("creation_year"))
    return counts.withColumn("share", counts.question_count / year_total)


def assign_topics(
    questions: DataFrame,
    topics: int = 20,
    seed: int = 0,
    num_features: int = NUM_FEATURES,
) -> DataFrame:
    """Replace each question's distinct ``words`` with its ``topic`` and that topic's ``top_words``."""
    questions = materialize(questions)
    passthrough_cols = [column for column in questions.columns if column != "words"]
    num_questions = questions.count()
    assignments = questions.withColumn("topic", lit(NO_TOPIC).cast("long"))
    if num_questions:
        assignments = materialize(
            _cluster_questions(questions, topics, seed, num_features)
        )
    # The labels are safe to broadcast because there is only one row per topic.
    labelled = assignments.join(
        broadcast(_extract_top_words(assignments, num_questions)), "topic", "left"
    )
    return labelled.select(
        *passthrough_cols, "topic", coalesce("top_words", lit("")).alias("top_words")
    )


def _cluster_questions(
    questions: DataFrame, topics: int, seed: int, num_features: int
) -> DataFrame:
    binary_tf = HashingTF(
        numFeatures=num_features, binary=True, inputCol="words", outputCol="present"
    ).transform(questions)
    tfidf = (
        IDF(inputCol="present", outputCol="weighted")
        .fit(binary_tf)
        .transform(binary_tf)
    )
    vectors = Normalizer(inputCol="weighted", outputCol="features").transform(tfidf)
    is_nonzero = exists(unwrap_udt("weighted")["values"], lambda weight: weight > 0)
    unassigned = vectors.filter(~is_nonzero).select(
        *questions.columns, lit(NO_TOPIC).cast("long").alias("topic")
    )
    if vectors.filter(is_nonzero).isEmpty():
        return unassigned
    estimator = KMeans(
        k=topics, distanceMeasure="cosine", maxIter=15, tol=0.02, seed=seed
    )
    model = estimator.fit(vectors.filter(is_nonzero).select("features"))
    topic = lit(merge_similar_centroids(np.array(model.clusterCenters())))[
        col("prediction")
    ].cast("long")
    return (
        model.transform(vectors.filter(is_nonzero))
        .select(*questions.columns, topic.alias("topic"))
        .union(unassigned)
    )


def merge_similar_centroids(centroids: np.ndarray) -> list[int]:
    """Return a topic ID for each unit-length centroid, one per connected component of the similarity graph."""
    connected = centroids @ centroids.T >= TOPIC_MERGE_THRESHOLD
    for _ in range(len(centroids).bit_length()):
        connected = connected @ connected
    return np.unique(connected.argmax(axis=1), return_inverse=True)[1].tolist()


def _extract_top_words(assignments: DataFrame, num_questions: int) -> DataFrame:
    """Return each topic's top words: those frequent within the topic and rare outside it."""
    counts = (
        assignments.select("topic", explode("words").alias("word"))
        .groupBy("topic", "word")
        .count()
    )
    # Each window partition is small, since a word has at most one row per topic.
    doc_freq = F.sum("count").over(Window.partitionBy("word"))
    weighted = counts.withColumn(
        "weight", col("count") * col("count") / doc_freq * log(num_questions / doc_freq)
    )
    candidates = weighted.filter((col("weight") > 0) & (col("topic") != NO_TOPIC))
    top_words = top_n_per_group(
        candidates, ["topic"], [desc("weight"), "word"], NUM_LABEL_WORDS
    )
    sorted_words = array_sort(collect_list(struct("list_position", "word", "weight")))
    label_words = F.filter(
        sorted_words,
        lambda entry: entry["weight"] >= MIN_LABEL_WEIGHT * sorted_words[0]["weight"],
    )
    return top_words.groupBy("topic").agg(
        array_join(label_words["word"], " ").alias("top_words")
    )
