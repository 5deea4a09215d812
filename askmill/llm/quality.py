"""Score document quality with hierarchical empirical Bayes at the document, path and host levels.

A logistic regression on text features, fitted on a bounded labelled sample, gives each document a
probability of being high quality. These probabilities are aggregated by path and by host. Each host's
rate is shrunk toward the corpus rate, and each path's rate toward its host's, with prior strengths
estimated from the between-group variance. The path posterior then replaces the corpus rate as the
prior for the document's text-based evidence.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    struct,
    try_divide,
    try_parse_url,
    when,
)

from askmill.llm.execution import run_start_mask, store, make_text_udf, sanitize_text
from askmill.llm.training import (
    MAX_EXAMPLES,
    sort_into_single_partition,
    count_labels,
    sample_training_examples,
)
from askmill.llm.words import matrix_to_list_array, count_matches, matches, split_words

QUALITY_THRESHOLD = 0.5

# Bounds on the prior strength, as a document pseudo-count. The maximum represents zero between-group variance.
MIN_STRENGTH, MAX_STRENGTH = 1.0, 1e9

# Common function words in English, German, French and Spanish.
FUNCTION_WORDS = """
    the of and to a in is that for it with as was on be by this are from or at
    der die das und zu den von mit ist nicht ein eine im sich für dem
    le la les de des et un une du en que est pour dans qui sur par pas au
    el los las y del se con por no su para al lo
""".split()

RATIO_FEATURES = (
    "function_words",
    "short_words",
    "words_without_letters",
    "words_with_digits",
    "shouted_words",
    "sentence_ends",
    "immediate_repeats",
    "repeated_words",
    "repeated_trigrams",
    "symbols",
    "line_breaks",
)

_EPSILON = 1e-6


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression over ``compute_text_features``. Predicts the base rate when it has no weights."""

    intercept: float
    weights: tuple[float, ...] = ()

    def probabilities(self, texts: pa.Array) -> pa.Array:
        margins = self.intercept + (
            compute_text_features(texts) @ self.weights
            if self.weights
            else np.zeros(len(texts))
        )
        return pa.array(np.clip((1 + np.tanh(margins / 2)) / 2, _EPSILON, 1 - _EPSILON))


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Fit on up to ``max_examples`` documents from ``labels(doc_id, quality)``, excluding the held-out set."""
    examples = sample_training_examples(documents, labels, "quality", max_examples)
    n_positive, n_negative = count_labels(examples)
    if not n_positive or not n_negative:
        return QualityModel(float(np.log((n_positive + 1) / (n_negative + 1))))
    features_udf = make_text_udf(
        documents.sparkSession,
        lambda texts: matrix_to_list_array(compute_text_features(texts)),
        "array<double>",
    )
    train_df = sort_into_single_partition(
        examples.select(
            "text_key", "label", array_to_vector(features_udf("text")).alias("features")
        )
    )
    lr_model = LogisticRegression(
        regParam=1 / (n_positive + n_negative), maxIter=50, tol=1e-4
    ).fit(train_df)
    return QualityModel(
        lr_model.intercept, tuple(lr_model.coefficients.toArray().tolist())
    )


def score_quality(
    documents: DataFrame, model: QualityModel, host: Column, path: Column
) -> DataFrame:
    """Return ``(doc_id, host, path, evidence, host_posterior, path_posterior, score)`` for each input row.

    The last four columns are probabilities of high quality: ``evidence`` uses only the text, the posteriors
    use the site's other documents, and ``score`` combines both. Null text is treated as empty. The prior falls
    back to the corpus rate if the host is null, and to the host posterior if the path is null. Duplicate rows
    are counted separately. Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    evidence = make_text_udf(documents.sparkSession, model.probabilities, "double")(
        sanitize_text()
    )
    return with_site_priors(
        store(
            documents.select(
                "doc_id",
                host.alias("host"),
                path.alias("path"),
                evidence.alias("evidence"),
            )
        )
    )


def with_site_priors(scored_df: DataFrame) -> DataFrame:
    """Add the host and path posteriors and the final ``score`` to rows of ``(host, path, evidence)``."""
    sum_exprs = [F.sum(name).alias(name) for name in ("n", "total", "squares")]
    doc_stats = scored_df.select(
        "host",
        "path",
        lit(1).alias("n"),
        col("evidence").alias("total"),
        F.pow("evidence", 2).alias("squares"),
    )
    path_stats = store(doc_stats.groupBy("host", "path").agg(*sum_exprs))
    corpus_rate = (
        path_stats.agg(try_divide(F.sum("total"), F.sum("n"))).first()[0] or 0.5
    )
    host_stats = store(
        path_stats.filter(col("host").isNotNull()).groupBy("host").agg(*sum_exprs)
    )
    host_strength = _estimate_prior_strength(
        host_stats.withColumn("parent", lit(corpus_rate)), corpus_rate
    )

    host_totals = host_stats.select(
        "host", col("n").alias("host_n"), col("total").alias("host_total")
    )
    site_stats = path_stats.join(host_totals, "host")
    host_rate = (col("host_total") + host_strength * corpus_rate) / (
        col("host_n") + host_strength
    )
    path_strength = _estimate_prior_strength(
        site_stats.filter(col("path").isNotNull()).withColumn("parent", host_rate),
        corpus_rate,
    )

    # Materialize so that Spark can broadcast the site stats if they are small, or split skewed partitions otherwise.
    site_stats = store(
        site_stats.select(
            struct("host", "path").alias("site"), "n", "total", "host_n", "host_total"
        )
    )

    def compute_posterior(
        total_col: str, count_col: str, prior: Column, strength: float
    ) -> Column:
        """Return the group's leave-one-out posterior, which avoids counting a document's evidence twice."""
        return coalesce(
            (col(total_col) - col("evidence") + strength * prior)
            / (col(count_col) - 1 + strength),
            prior,
        )

    path_posterior = compute_posterior(
        "total", "n", col("host_posterior"), path_strength
    )
    log_odds = (
        _logit(col("evidence"))
        - _logit(lit(corpus_rate))
        + _logit(col("path_posterior"))
    )
    return (
        scored_df.join(site_stats, struct("host", "path") == col("site"), "left")
        .withColumn(
            "host_posterior",
            compute_posterior("host_total", "host_n", lit(corpus_rate), host_strength),
        )
        .withColumn(
            "path_posterior",
            when(col("path").isNull(), col("host_posterior")).otherwise(path_posterior),
        )
        .withColumn("score", 1 / (1 + exp(-log_odds)))
        .select(*scored_df.columns, "host_posterior", "path_posterior", "score")
    )


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return the URL's lowercased host and top-level path directory, each null if missing."""
    top_level_dir = regexp_extract(try_parse_url(url, lit("PATH")), r"^/([^/]+)/", 1)
    return lower(try_parse_url(url, lit("HOST"))), nullif(top_level_dir, lit(""))


def compute_text_features(texts: pa.Array) -> np.ndarray:
    """Return each text's ``RATIO_FEATURES``, their square roots, log mean word length and word count features."""
    words = split_words(texts)
    vocabulary = words.vocabulary
    word_counts = np.maximum(words.counts, 1)
    text_indices = words.owners()
    word_lengths = pc.utf8_length(vocabulary).to_numpy()
    char_counts = np.maximum(words.sum_by_text(word_lengths), 1)
    is_function_word = pc.is_in(
        pc.utf8_lower(vocabulary), pa.array(FUNCTION_WORDS, vocabulary.type)
    )

    def count_duplicates(keys: np.ndarray) -> np.ndarray:
        """Count the keys in each text that duplicate an earlier one. Keys must fit in 40 bits."""
        sorted_keys = np.sort(text_indices[: len(keys)] << 40 | keys)
        return np.bincount(
            sorted_keys[~run_start_mask(sorted_keys)] >> 40, minlength=len(texts)
        )

    codes = words.codes.astype(np.int64)
    trigram_hashes = (
        (codes[:-2] * 1_000_003 + codes[1:-1]) * 1_000_003 + codes[2:]
    ) % (2**40 - 87)
    trigram_keys = np.where(
        text_indices[:-2] == text_indices[2:],
        trigram_hashes,
        2**40 - 1 - np.arange(len(trigram_hashes)) % 2,
    )
    word_feature_counts = [
        words.sum_by_text(is_function_word.to_numpy(zero_copy_only=False)),
        words.sum_by_text(word_lengths <= 3),
        words.sum_by_text(~matches(vocabulary, r"\pL")),
        words.sum_by_text(matches(vocabulary, "[0-9]")),
        words.sum_by_text(matches(vocabulary, r"^\P{Ll}*\p{Lu}\p{Lu}\P{Ll}*$")),
        words.sum_by_text(matches(vocabulary, r"[.?]$")),
        np.bincount(
            text_indices[~(run_start_mask(codes) | run_start_mask(text_indices))],
            minlength=len(texts),
        ),
        count_duplicates(codes),
        count_duplicates(trigram_keys),
    ]
    symbol_counts = words.sum_by_text(count_matches(vocabulary, r"[^\pL\pN.,']"))
    line_breaks = np.minimum(pc.count_substring(texts, "\n").to_numpy(), word_counts)
    ratios = np.column_stack(
        [
            *(counts / word_counts for counts in word_feature_counts),
            symbol_counts / char_counts,
            line_breaks / word_counts,
        ]
    )
    length_features = [
        np.log(char_counts / word_counts),
        np.log(word_counts),
        1 / np.sqrt(word_counts),
        word_counts < 20,
    ]
    return np.column_stack([ratios, np.sqrt(ratios), *length_features])


def _estimate_prior_strength(groups: DataFrame, corpus_rate: float) -> float:
    """Estimate the ratio of within-group to between-group variance (around ``parent``) by the method of moments."""
    n, total = col("n"), col("total")
    n_groups, n_docs, ss_within, ss_between = groups.agg(
        count("*"),
        F.sum(n),
        F.sum(col("squares") - total * total / n),
        F.sum(n * F.pow(total / n - col("parent"), 2)),
    ).first()
    if not n_groups:
        return MAX_STRENGTH
    within_var = (
        max(ss_within, 0) / (n_docs - n_groups)
        if n_docs > n_groups
        else corpus_rate * (1 - corpus_rate)
    )
    between_var = (ss_between - n_groups * within_var) / n_docs
    return (
        float(np.clip(within_var / between_var, MIN_STRENGTH, MAX_STRENGTH))
        if between_var > 0
        else MAX_STRENGTH
    )


def _logit(probability: Column) -> Column:
    clipped = least(greatest(probability, lit(_EPSILON)), lit(1 - _EPSILON))
    return log(clipped / (1 - clipped))
