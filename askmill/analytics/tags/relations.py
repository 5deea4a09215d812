"""Tag co-occurrence, tag clusters, and askers' transitions between tags."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
)

from askmill.functions.measures import row_count
from askmill.functions.time import extract_year
from askmill.operators.graphs import connected_components
from askmill.scratch import materialize


def count_tag_sets(tagged_questions: DataFrame) -> DataFrame:
    """Return each distinct tag combination as a sorted array, with its count in ``questions``.

    Array length is bounded by the size of the tag dimension, and is usually one to five.
    """
    tag_names = sort_array(collect_list("tag_name")).alias("names")
    return (
        tagged_questions.groupBy("question_id")
        .agg(tag_names)
        .groupBy("names")
        .agg(row_count().alias("questions"))
    )


def count_questions_by_tag(tag_sets: DataFrame) -> DataFrame:
    """Compute ``question_count`` per ``tag_name`` from the output of ``count_tag_sets``."""
    exploded_df = tag_sets.select(explode("names").alias("tag_name"), "questions")
    return exploded_df.groupBy("tag_name").agg(
        F.sum("questions").alias("question_count")
    )


def count_tag_pairs(tag_sets: DataFrame) -> DataFrame:
    """Return co-occurring tag pairs with ``pair_count`` and each tag's own question count.

    The input is pre-aggregated by tag combination, and each combination generates only pairs that
    appear in the result, so a popular tag costs no more than a rare one.
    """
    remaining_tags = F.slice("names", col("place") + 2, size("names"))
    pairs_df = (
        tag_sets.select("*", posexplode("names").alias("place", "tag_a"))
        .select("tag_a", explode(remaining_tags).alias("tag_b"), "questions")
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("questions").alias("pair_count"))
    )
    tag_counts_df = count_questions_by_tag(tag_sets)
    return (
        pairs_df.join(tag_counts_df.toDF("tag_a", "count_a"), "tag_a")
        .join(tag_counts_df.toDF("tag_b", "count_b"), "tag_b")
        .select("tag_a", "tag_b", "pair_count", "count_a", "count_b")
    )


def compute_cooccurrence(tagged_questions: DataFrame) -> DataFrame:
    """Compute counts, Jaccard similarity and lift for each pair of co-occurring tags."""
    tag_sets_df = count_tag_sets(tagged_questions)
    total_questions = tag_sets_df.agg(F.sum("questions")).scalar()
    pair_count = col("pair_count")
    count_a = col("count_a")
    count_b = col("count_b")
    return count_tag_pairs(tag_sets_df).withColumns(
        {
            "jaccard": pair_count / (count_a + count_b - pair_count),
            "lift": pair_count.cast("double")
            * total_questions
            / (count_a.cast("double") * count_b),
        }
    )


def find_tag_clusters(
    tagged_questions: DataFrame, min_pair_count: int = 2, min_jaccard_pct: int = 2
) -> DataFrame:
    """Cluster tags into connected components, naming each cluster after its most used tag.

    Two tags share an edge if they co-occur on at least ``min_pair_count`` questions and their
    Jaccard similarity is at least ``min_jaccard_pct`` percent.
    """
    tag_sets_df = materialize(count_tag_sets(tagged_questions))
    pair_count = col("pair_count")
    union_count = col("count_a") + col("count_b") - pair_count
    edges_df = count_tag_pairs(tag_sets_df).filter(
        (pair_count >= min_pair_count)
        & (pair_count * 100 >= union_count * min_jaccard_pct)
    )
    components_df = connected_components(
        edges_df.select("tag_a", "tag_b").toDF("source", "target")
    )
    members_df = (
        count_questions_by_tag(tag_sets_df)
        .join(components_df.withColumnRenamed("node", "tag_name"), "tag_name", "left")
        .withColumn("component", coalesce("component", "tag_name"))
    )
    clusters_df = members_df.groupBy("component").agg(
        min_by("tag_name", struct(-col("question_count"), "tag_name")).alias(
            "ecosystem"
        ),
        row_count().alias("ecosystem_size"),
    )
    return members_df.join(clusters_df, "component").drop("component")


def count_tag_transitions(tagged_questions: DataFrame) -> DataFrame:
    """Count askers by their primary (most used) tag in one year and their primary tag in the next."""
    primary_tags_df = (
        tagged_questions.filter(isnotnull("owner_user_id"))
        .groupBy(
            "owner_user_id",
            extract_year("creation_date").alias("from_year"),
            "tag_name",
        )
        .count()
        .groupBy("owner_user_id", "from_year")
        .agg(min_by("tag_name", struct(-col("count"), "tag_name")).alias("from_tag"))
    )
    next_year_window = (
        Window.partitionBy("owner_user_id").orderBy("from_year").rangeBetween(1, 1)
    )
    transitions_df = (
        primary_tags_df.withColumn("to_tag", F.max("from_tag").over(next_year_window))
        .filter(isnotnull("to_tag"))
        .groupBy("from_year", "from_tag", "to_tag")
        .agg(row_count().alias("user_count"))
    )
    from_tag_total = F.sum("user_count").over(
        Window.partitionBy("from_year", "from_tag")
    )
    return transitions_df.withColumn(
        "share", transitions_df.user_count / from_tag_total
    )
