"""Mine collocations: frequent phrases whose parts rarely occur separately."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    split,
    struct,
    xxhash64,
)

from askmill.llm.execution import store
from askmill.llm.phrase_counts import PhraseCounts, count_phrases
from askmill.operators.joins import lookup_join
from askmill.operators.ranking import top_n_per_group
from askmill.session import shuffle_partitions

MIN_PHRASE_COUNT = 30
MAX_PHRASE_WORDS = 4
MAX_PHRASES_PER_LANGUAGE = 2000

# Maximum score, reached when a phrase's two parts only ever occur together.
SCORE_SCALE = 1_000_000

# A phrase is subsumed when one longer phrase accounts for at least this percentage of its occurrences.
SUBSUMED_PERCENT = 80


def find_collocations(
    documents: DataFrame,
    min_count: int = MIN_PHRASE_COUNT,
    max_words: int = MAX_PHRASE_WORDS,
    per_language: int = MAX_PHRASES_PER_LANGUAGE,
) -> DataFrame:
    """Return each language's top phrases of 2 to ``max_words`` words that occur at least ``min_count`` times.

    The output has the ``score_phrases`` columns, a 1-based ``rank`` and the language's total ``words``.
    Score ties are broken by higher count, then by phrase in UTF-8 byte order.

    Only ``lang`` and ``text`` are read. Texts are never truncated, and duplicate rows are counted each
    time. A null text has no words, a null ``lang`` is treated as ``und``, and empty input produces
    empty output.
    """
    counts = count_phrases(documents, min_count, max_words)
    return _select_top_phrases(score_phrases(counts), per_language).join(
        counts.languages, "lang"
    )


def score_phrases(counts: PhraseCounts) -> DataFrame:
    """Return ``(lang, phrase, count, left, right, score)`` for each counted multi-word phrase.

    ``score`` is the minimum Dice coefficient over all two-way splits of the phrase, in millionths and rounded
    down. ``left`` and ``right`` are the counts of that split's parts, with ties going to the earliest split.
    Phrases that mostly occur within a single longer phrase are excluded.
    """
    phrases = counts.phrases
    words = split("phrase", " ")
    length = col("length")
    candidates = phrases.filter(length > 1)

    def slice_phrase(start: Column, num_words: Column) -> Column:
        return array_join(F.slice(words, start, num_words), " ")

    def join_part_count(df: DataFrame, count_column: str, part: Column) -> DataFrame:
        """Look up a part's count. Every part of a frequent phrase is also frequent; skewed keys are salted."""
        lookup = phrases.select(
            "lang", col("phrase").alias("part"), col("count").alias(count_column)
        )
        return store(
            lookup_join(df.withColumn("part", part), lookup, ["lang", "part"]).drop(
                "part"
            )
        )

    splits = candidates.withColumn("cut", explode(sequence(lit(1), length - 1)))
    split_pos = col("cut")
    splits = join_part_count(
        join_part_count(splits, "left", slice_phrase(lit(1), split_pos)),
        "right",
        slice_phrase(split_pos + 1, length - split_pos),
    )
    score = call_function(
        "div",
        _to_decimal("count") * (2 * SCORE_SCALE),
        _to_decimal("left") + _to_decimal("right"),
    )
    scored = splits.select(
        "lang",
        "phrase",
        struct(score.alias("score"), "cut", "count", "left", "right").alias("cut"),
    )

    subphrases = (
        candidates.filter(length > 2)
        .withColumn("size", explode(sequence(lit(2), length - 1)))
        .withColumn("first", explode(sequence(lit(1), length - col("size") + 1)))
        .select(
            "lang",
            slice_phrase(col("first"), col("size")).alias("phrase"),
            col("count").alias("around"),
        )
    )
    return (
        scored.unionByName(subphrases, allowMissingColumns=True)
        .groupBy("lang", "phrase")
        .agg(
            F.min("cut").alias("cut"), coalesce(F.max("around"), lit(0)).alias("around")
        )
        .filter(
            _to_decimal("around") * 100 < _to_decimal("cut.count") * SUBSUMED_PERCENT
        )
        .select("lang", "phrase", "cut.count", "cut.left", "cut.right", "cut.score")
    )


def _select_top_phrases(scored: DataFrame, top_n: int) -> DataFrame:
    """Select the top N per language, pruning in progressively fewer hash buckets first to handle language skew."""
    order_by = [desc("score"), desc("count"), "phrase"]
    num_partitions = shuffle_partitions(scored.sparkSession)
    for num_buckets in (num_partitions, math.isqrt(num_partitions)):
        bucketed = scored.withColumn("part", pmod(xxhash64("phrase"), lit(num_buckets)))
        scored = top_n_per_group(
            bucketed, ["lang", "part"], order_by, top_n, "rank"
        ).drop("part", "rank")
    return top_n_per_group(scored, ["lang"], order_by, top_n, "rank")


def _to_decimal(column: str) -> Column:
    """Cast a count column to decimal, since products of counts can overflow 64 bits."""
    return col(column).cast("decimal(19)")
