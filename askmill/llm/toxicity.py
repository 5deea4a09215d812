"""Score toxicity with gradient-boosted trees over dense features, calibrated by isotonic regression.

Training takes a bounded sample of the labelled documents and splits it into stratified folds. Each example's
features use an out-of-fold lexicon, so the lexicon is as noisy during training as it will be on unseen
text. One fold is held out from the trees and used to calibrate their output. The lexicon is broadcast,
and its size is bounded by the vocabulary of the sample's toxic texts.
"""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, exp, lit, log, when

from askmill.llm.execution import (
    map_chunks,
    make_text_udf,
    unique_column_name,
    sanitize_text,
)
from askmill.llm.toxic_features import (
    FEATURE_NAMES,
    count_document_frequencies,
    extract_text_features,
)
from askmill.llm.training import (
    MAX_EXAMPLES,
    sort_into_single_partition,
    count_labels,
    sample_training_examples,
)
from askmill.llm.words import matrix_to_list_array
from askmill.scratch import cached

logger = logging.getLogger(__name__)

NUM_FOLDS = 5
TREES = 20
TREE_DEPTH = 3
TOXICITY_THRESHOLD = 0.5

# Additive smoothing: shrink each term's toxic rate towards the base rate with this many pseudo-observations.
PRIOR_PSEUDOCOUNT = 3
MIN_TOXIC_TEXTS = 2
MIN_TERM_WEIGHT = 1.5

# Isotonic calibration has long flat regions. Blend in this fraction of the raw probability to preserve ranking there.
UNCALIBRATED_INSULT_RATIO = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """Calibrated trees and their lexicon. Without trees, scoring falls back to word-list insult density."""

    lexicon: dict[str, float]
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    @property
    def scorer(self) -> str:
        return "word_list" if self.trees is None else "trees"

    def score(self, documents: DataFrame, column: str = "score") -> DataFrame:
        """Add a toxicity score between 0 and 1 as ``column``, which must not already exist.

        All rows and columns are preserved. The score depends only on the full, untruncated text, so duplicate
        rows get the same score. Null text is treated as empty, and empty input gives empty output.
        """
        if unique_column_name(documents, column.lower()) != column.lower():
            raise ValueError(
                f"The documents already have a column {column}; choose another name for the score."
            )
        features_col, raw_col, calibrated_col = (
            unique_column_name(documents, f"{column}_{step}") for step in range(3)
        )
        df = documents.withColumn(
            features_col,
            _build_feature_column(documents.sparkSession, [self.lexicon], lit(0)),
        )
        if self.trees is None:
            density = col(features_col)[FEATURE_NAMES.index("insult_density")]
            return df.withColumn(column, density / (density + 0.005)).drop(features_col)
        param_map = {
            self.calibration.featuresCol: raw_col,
            self.calibration.predictionCol: calibrated_col,
        }
        df = self.calibration.transform(
            _add_tree_probability(self.trees, df, features_col, raw_col), param_map
        )
        score = (1 - UNCALIBRATED_INSULT_RATIO) * col(
            calibrated_col
        ) + UNCALIBRATED_INSULT_RATIO * col(raw_col)
        return df.withColumn(column, score).drop(features_col, raw_col, calibrated_col)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` documents from ``labels(doc_id, toxic)``, excluding held-out ids.

    Each fold needs at least one toxic and one clean text. Otherwise, log a warning and return a fallback
    model whose ``scorer`` is ``"word_list"``.
    """
    examples = sample_training_examples(documents, labels, "toxic", max_examples)
    num_toxic, num_clean = count_labels(examples)
    if min(num_toxic, num_clean) < NUM_FOLDS:
        logger.warning(
            "%d toxic and %d clean texts are too few to learn from; using the word list.",
            num_toxic,
            num_clean,
        )
        return ToxicityModel({})
    examples = assign_stratified_folds(examples)
    *fold_lexicons, lexicon = _learn_lexicons(
        examples, num_toxic / (num_toxic + num_clean)
    )
    features = _build_feature_column(documents.sparkSession, fold_lexicons, col("fold"))
    with cached(
        sort_into_single_partition(
            examples.select("text_key", "label", "fold", features.alias("features"))
        )
    ) as features_df:
        trees = _fit_trees(features_df.filter("fold > 0"))
        calibration_df = _add_tree_probability(
            trees, features_df.filter("fold = 0"), "features", "raw"
        )
        return ToxicityModel(
            lexicon, trees, IsotonicRegression(featuresCol="raw").fit(calibration_df)
        )


def remove_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows scoring below the threshold, preserving duplicates and all input columns regardless of name."""
    score_col = unique_column_name(documents, "toxicity")
    return (
        model.score(documents, score_col)
        .filter(col(score_col) < threshold)
        .drop(score_col)
    )


def assign_stratified_folds(examples: DataFrame) -> DataFrame:
    """Add a ``fold`` column to a bounded sample, splitting each label's examples evenly by text hash."""
    keys, labels = (
        column.to_numpy()
        for column in examples.select("text_key", "label").toArrow().columns
    )
    fold = lit(0)
    for label in np.unique(labels).tolist():
        for fold_keys in np.array_split(np.sort(keys[labels == label]), NUM_FOLDS)[1:]:
            fold += (
                (col("label") == label) & (col("text_key") >= int(fold_keys[0]))
            ).cast("int")
    return examples.withColumn("fold", fold)


def _learn_lexicons(examples: DataFrame, base_rate: float) -> list[dict[str, float]]:
    """Return an out-of-fold lexicon for each fold, followed by one learned from all examples."""
    clean_cols, toxic_cols = (
        [f"{label}_{fold}" for fold in range(NUM_FOLDS)] for label in ("clean", "toxic")
    )

    def count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
        terms, counts = count_document_frequencies(
            batch["text"], batch["group"].to_numpy(), 2 * NUM_FOLDS
        )
        return pa.record_batch(
            [terms.cast(pa.string()), *map(pa.array, counts.T)],
            ["term", *clean_cols, *toxic_cols],
        )

    def compute_term_weight(folds: list[int]) -> Column:
        toxic_count, clean_count = (
            sum(col(cols[fold]) for fold in folds) for cols in (toxic_cols, clean_cols)
        )
        odds = (toxic_count + PRIOR_PSEUDOCOUNT * base_rate) / (
            clean_count + PRIOR_PSEUDOCOUNT * (1 - base_rate)
        )
        log_odds_ratio = log(odds) - float(np.log(base_rate / (1 - base_rate)))
        return when(
            (toxic_count >= MIN_TOXIC_TEXTS) & (log_odds_ratio >= MIN_TERM_WEIGHT),
            log_odds_ratio,
        ).otherwise(0.0)

    grouped_df = examples.select(
        "text", (col("label") * NUM_FOLDS + col("fold")).cast("long").alias("group")
    )
    weights = [
        compute_term_weight([fold for fold in range(NUM_FOLDS) if fold != held_out])
        for held_out in range(NUM_FOLDS + 1)
    ]
    term_weights = (
        map_chunks(
            grouped_df,
            count_terms,
            ", ".join(
                ["term string", *(f"{name} long" for name in clean_cols + toxic_cols)]
            ),
        )
        .groupBy("term")
        .agg(*[F.sum(name).alias(name) for name in clean_cols + toxic_cols])
        .select("term", array(*weights).alias("weights"))
        .filter(array_max("weights") > 0)
        .collect()
    )
    return [
        {term: weights[index] for term, weights in term_weights if weights[index]}
        for index in range(NUM_FOLDS + 1)
    ]


def _build_feature_column(
    spark: SparkSession, lexicons: list[dict[str, float]], choice: Column
) -> Column:
    """Build the feature array for ``text``, using the lexicon at index ``choice`` for each row."""
    broadcast_lexicons = spark.sparkContext.broadcast(lexicons)

    def compute_features(texts: pa.Array, lexicon_indices: pa.Array) -> pa.Array:
        features = np.zeros((len(texts), len(FEATURE_NAMES)))
        for index, lexicon in enumerate(broadcast_lexicons.value):
            mask = lexicon_indices.to_numpy() == index
            features[mask] = extract_text_features(
                texts.filter(pa.array(mask)), lexicon
            )
        return matrix_to_list_array(features)

    return make_text_udf(spark, compute_features, "array<double>")(
        sanitize_text(), choice
    )


def _fit_trees(train_df: DataFrame) -> GBTClassificationModel:
    gbt = GBTClassifier(
        maxIter=TREES,
        maxDepth=TREE_DEPTH,
        stepSize=0.2,
        maxBins=64,
        minInstancesPerNode=3,
        seed=0,
    )
    return gbt.setCheckpointInterval(-1).fit(
        train_df.select("label", array_to_vector("features").alias("features"))
    )


def _add_tree_probability(
    trees: GBTClassificationModel, rows: DataFrame, features: str, output: str
) -> DataFrame:
    """Add the predicted probability of label 1 as ``output``, dropping all intermediate columns."""
    vector_col = unique_column_name(rows, "vector")
    margins_col = unique_column_name(rows, "margins")
    param_map = {
        trees.featuresCol: vector_col,
        trees.rawPredictionCol: margins_col,
        trees.probabilityCol: "",
        trees.predictionCol: "",
    }
    scored_df = trees.transform(
        rows.withColumn(vector_col, array_to_vector(features)), param_map
    )
    return scored_df.withColumn(
        output, 1 / (1 + exp(-2 * vector_to_array(margins_col)[1]))
    ).drop(vector_col, margins_col)
