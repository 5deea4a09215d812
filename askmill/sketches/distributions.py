"""Approximate yearly answer latencies and title term counts, partially aggregated before the shuffle."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from askmill.analytics.threads import with_question
from askmill.functions.measures import row_count
from askmill.functions.text import words
from askmill.functions.time import elapsed_seconds, extract_year

QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 2_000

# Term sketches are merged in two stages: in parallel within this many groups of partitions, then across groups.
_MERGE_GROUPS = 64


def answer_time_quantiles(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Return the answer count and approximate median and tail answer latencies per question year."""
    joined_df = with_question(answers.select("question_id", "creation_date"), questions)
    percentiles = percentile_approx(
        elapsed_seconds("creation_date", "asked_at"),
        list(QUANTILES.values()),
        QUANTILE_ACCURACY,
    )
    return joined_df.groupBy(extract_year("asked_at").alias("question_year")).agg(
        row_count().alias("answer_rows"),
        *[percentiles[index].alias(name) for index, name in enumerate(QUANTILES)],
    )


def frequent_title_terms(questions: DataFrame, support: float = 0.002) -> DataFrame:
    """Return the title terms whose relative frequency within a year is at least ``support``.

    Frequencies come from a frequent-items sketch, with an error below ``support / 4``. Every
    term at or above ``support`` is returned, and none below ``support / 2``.
    """
    # The sketch's maximum error is 3.5 * total count / capacity.
    capacity = lit(math.ceil(16 / support))
    top_k = lit(math.ceil(2 / support))
    terms_df = questions.select(
        extract_year("creation_date").alias("creation_year"),
        (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
        explode(words("title")).alias("term"),
    )
    partial_sketches_df = terms_df.groupBy("creation_year", "merge_group").agg(
        row_count().alias("terms"),
        call_function("approx_top_k_accumulate", col("term"), capacity).alias("sketch"),
    )
    yearly_sketches_df = partial_sketches_df.groupBy("creation_year").agg(
        F.sum("terms").alias("term_total"),
        call_function("approx_top_k_combine", col("sketch"), capacity).alias("sketch"),
    )
    top_terms = call_function("approx_top_k_estimate", col("sketch"), top_k)
    return yearly_sketches_df.select(
        "creation_year",
        inline(top_terms).alias("term", "estimated_count"),
        "term_total",
    ).filter(col("estimated_count") >= 0.75 * support * col("term_total"))
