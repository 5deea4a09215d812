"""Training data for the classifiers: a deterministic held-out split and a bounded training sample."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    crc32,
    lit,
    xxhash64,
)

from askmill.llm.execution import store, sanitize_text

# Maximum number of labelled documents used to fit a classifier. Scoring still covers every document.
MAX_EXAMPLES = 30_000

HELD_OUT_MODULUS = 5


def is_held_out(column: str = "doc_id") -> Column:
    """Return whether an id is in the 20% held out for evaluation. Null ids are never held out."""
    return coalesce(
        crc32(col(column).cast("string")) % HELD_OUT_MODULUS == 0, lit(False)
    )


def sample_training_examples(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Materialize ``(text, label, text_key)`` for a deterministic sample of at most ``max_examples`` labelled ids.

    Labels that are null, held out or missing an id are ignored. A document is positive if any of its
    labels is. Texts are deduplicated so that a large group of duplicates cannot dominate training.
    """
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col(label_col).isNotNull() & ~is_held_out()
    )
    sample_df = (
        valid_labels.groupBy("doc_id")
        .agg(F.max((col(label_col).cast("int") != 0).cast("double")).alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled_df = documents.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sample_df), "doc_id"
    )
    deduplicated_df = labelled_df.groupBy("text").agg(F.max("label").alias("label"))
    return store(deduplicated_df.withColumn("text_key", xxhash64("text")))


def sort_into_single_partition(examples: DataFrame) -> DataFrame:
    """Sort a bounded sample into a single partition so that fitting is fast and reproducible."""
    return examples.repartition(1).sortWithinPartitions("text_key")


def count_labels(examples: DataFrame) -> tuple[int, int]:
    """Return the number of positive (label 1) and negative (label 0) examples."""
    return tuple(
        examples.agg(count_if(col("label") == 1), count_if(col("label") == 0)).first()
    )
