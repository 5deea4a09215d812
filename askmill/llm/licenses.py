"""Detect license names and notices by diagonal voting, using only built-in Spark functions.

Each word n-gram of length k in a document is hashed and joined to the template n-grams. Every match
votes for a diagonal: the word offset at which the template would start in the document.
An insertion or deletion shifts later matches to a nearby diagonal, so nearby diagonals are merged.
A merged span is reported if its verified words cover enough of the template.

Only n-gram matches are shuffled, never text, and each window partition holds one document-template pair.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode_outer,
    flatten,
    get,
    inline,
    lag,
    least,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from askmill.llm.execution import row_key, sanitize_text
from askmill.llm.license_templates import TEMPLATES, LicenseTemplate

# A word is a sequence of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
WORD_PATTERN = "[a-zA-Z0-9\u0080-\U0010ffff]+"

# Template n-grams are broadcast. This limit keeps them to a few dozen megabytes.
MAX_TEMPLATE_WORDS = 200_000

_MATCHES_TYPE = "array<struct<first_word: long, last_word: long, template: string, label: string, score: double>>"


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    k: int = 3,
    max_drift: int = 4,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Return ``(doc_id, n_words, matches)`` for each input row, including duplicate rows and null ids.

    Each match is ``(first_word, last_word, template, label, score)``, with zero-based word offsets.
    Matches are sorted by position. The score is the fraction of template words matched in the span:
    at least ``min_coverage``, and always 1 for exact templates, whose every occurrence is reported.
    Diagonals at most ``max_drift`` words apart are merged. Null or empty text has no words, and long
    text is never truncated. Other columns are ignored, and empty input produces empty output.
    """
    spans = _verify_spans(
        _match_ngrams(documents, templates, k), max_drift, min_coverage
    )
    match = struct("first_word", "last_word", "template", "label", "score")
    doc_matches = spans.groupBy("key", "id").agg(
        array_sort(collect_list(match)).alias("matches")
    )
    n_words = regexp_count(sanitize_text(), lit(WORD_PATTERN)).cast("long")
    word_counts = documents.select(
        "doc_id", row_key().alias("row"), n_words.alias("n_words")
    )
    return word_counts.join(
        doc_matches,
        (col("row") == col("key")) & col("doc_id").eqNullSafe(col("id")),
        "left",
    ).select(
        "doc_id",
        "n_words",
        coalesce("matches", array().cast(_MATCHES_TYPE)).alias("matches"),
    )


def _words(text: Column) -> Column:
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def _word_at(step: int) -> Column:
    return get("words", col("position") + step)


def _ngram_hash(length: int) -> Column:
    """Hash the n-gram starting at ``position``, including ``length`` so that different lengths hash differently."""
    return xxhash64(lit(length), *map(_word_at, range(length)))


def _explode_words(df: DataFrame) -> DataFrame:
    # With a non-outer explode, Spark adds a filter for empty arrays that tokenizes each text a second time.
    return df.select("*", posexplode_outer("words").alias("position", "word"))


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], k: int
) -> DataFrame:
    """Return every ``k``-word n-gram of each template. A shorter template yields a single n-gram."""
    fields = ("name", "label", "text", "exact")
    structs = [
        struct(*(lit(getattr(template, name)).alias(name) for name in fields))
        for template in templates
    ]
    templates_df = (
        spark.range(0, 1, 1, 1)
        .select(inline(array(*structs)))
        .withColumn("words", _words(col("text")))
    )
    length = least(F.size("words"), lit(k))
    return (
        _explode_words(templates_df)
        .filter(col("position") + length <= F.size("words"))
        .select(
            coalesce(
                *(when(length == size, _ngram_hash(size)) for size in range(1, k + 1))
            ).alias("hash"),
            F.slice("words", col("position") + 1, length).alias("run"),
            col("position").alias("template_position"),
            F.size("words").alias("template_words"),
            col("name").alias("template"),
            "label",
            "exact",
        )
    )


def _match_ngrams(
    documents: DataFrame, templates: Sequence[LicenseTemplate], k: int
) -> DataFrame:
    """Join document and template n-grams on their hash, then compare the words to rule out collisions."""
    template_sizes = [
        len(re.findall(WORD_PATTERN, template.text)) for template in templates
    ]
    if (
        not template_sizes
        or min(template_sizes) == 0
        or sum(template_sizes) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"Give templates that each have words, and at most {MAX_TEMPLATE_WORDS} in all."
        )
    tokenized = documents.select(
        row_key().alias("key"),
        col("doc_id").alias("id"),
        _words(sanitize_text()).alias("words"),
    )
    hashes = array(*map(_ngram_hash, sorted({min(size, k) for size in template_sizes})))
    ngrams = _explode_words(tokenized).withColumn("hash", explode_outer(hashes))
    return (
        ngrams.join(
            broadcast(_build_template_ngrams(documents.sparkSession, templates, k)),
            "hash",
        )
        .filter(F.slice("words", col("position") + 1, F.size("run")) == col("run"))
        .select(
            *(
                "key",
                "id",
                "template",
                "label",
                "exact",
                "template_words",
                "template_position",
            ),
            (col("position") - col("template_position")).alias("diagonal"),
            F.size("run").alias("run_words"),
        )
    )


def _verify_spans(
    ngram_matches: DataFrame, max_drift: int, min_coverage: float
) -> DataFrame:
    group_cols = ["key", "id", "template", "label", "exact", "template_words"]
    ngram_end = col("template_position") + col("run_words") - 1
    diagonals = ngram_matches.groupBy(*group_cols, "diagonal").agg(
        flatten(collect_set(sequence("template_position", ngram_end))).alias("covered")
    )

    window = Window.partitionBy(*group_cols).orderBy("diagonal")
    drift = col("diagonal") - lag("diagonal").over(window)
    is_band_start = col("exact") | coalesce(drift > max_drift, lit(True))
    bands = diagonals.withColumn("begins", is_band_start.cast("int")).withColumn(
        "band", F.sum("begins").over(window)
    )

    doc_positions = transform("covered", lambda position: position + col("diagonal"))
    spans = bands.groupBy(*group_cols, "band").agg(
        array_distinct(flatten(collect_list("covered"))).alias("of_template"),
        array_distinct(flatten(collect_list(doc_positions))).alias("of_document"),
    )
    # Use the smaller count so that one document word cannot count for two template words, or vice versa.
    score = least(F.size("of_template"), F.size("of_document")) / col("template_words")
    return spans.withColumns(
        {
            "first_word": array_min("of_document").cast("long"),
            "last_word": array_max("of_document").cast("long"),
            "score": score,
        }
    ).filter(col("score") >= when(col("exact"), 1.0).otherwise(min_coverage))
