"""Binary classifiers for answer acceptance and user retention."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    exp,
    explode,
    isnotnull,
    length,
    lit,
    log1p,
    regexp_count,
    sequence,
    when,
)

from askmill.analytics.users.rhythm import count_monthly_posts
from askmill.functions.measures import row_count, total
from askmill.functions.text import null_to_empty
from askmill.functions.time import year_start
from askmill.scratch import materialize

REGULARIZATION = 0.01

# Default number of most recent complete years used as training data for the retention model.
TRAINING_YEARS = 3


def fit_logistic_regression(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    Falls back to the Laplace-smoothed positive rate if the training set is empty or has only one class.
    """
    num_rows, num_positives = train_df.agg(row_count(), count_if(label_col)).first()
    if num_positives in (0, num_rows):
        return lit((num_positives + 1) / (num_rows + 2))
    vectors = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df)
    estimator = LogisticRegression(regParam=REGULARIZATION, maxIter=30, tol=1e-4)
    model = estimator.fit(
        vectors.select("features", col(label_col).cast("double").alias("label"))
    )
    terms = [
        col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def writing_feature_columns() -> dict[str, Column]:
    """Return numeric question features based only on information available at posting time."""
    title = null_to_empty("title")
    body = null_to_empty("body")
    features = {
        "has_code": body.contains("<code>"),
        "has_link": body.contains("<a "),
        "ends_with_mark": title.endswith("?"),
        "has_owner": isnotnull("owner_user_id"),
        "title_size": log1p(length(title)),
        "body_size": log1p(length(body)),
        "tag_list_size": log1p(regexp_count(null_to_empty("tags"), lit("[^|]+"))),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def predict_acceptance(questions: DataFrame, first_year: int) -> DataFrame:
    """Predict the probability of an accepted answer for each question from ``first_year`` onward.

    ``questions`` must include the ``writing_feature_columns``. The model is trained on earlier questions.
    """
    feature_cols = list(writing_feature_columns())
    labelled = materialize(
        questions.select(
            "question_id",
            isnotnull("accepted_answer_id").alias("has_accepted_answer"),
            (col("creation_date") < year_start(first_year)).alias("is_history"),
            *feature_cols,
        )
    )
    probability = fit_logistic_regression(
        labelled.filter("is_history"), feature_cols, "has_accepted_answer"
    )
    return labelled.filter(~labelled.is_history).select(
        "question_id", "has_accepted_answer", probability.alias("probability")
    )


def predict_user_retention(
    posts: DataFrame, year: int, training_years: int = TRAINING_YEARS
) -> DataFrame:
    """Return the probability and actual outcome of posting the next year for each user who posted in ``year``.

    The model is trained on the preceding ``training_years`` years, whose labels are known by the end
    of ``year``. This window limits the labelled rows only; the features cover all earlier posts.
    Posts after ``year`` are used only to populate ``posted_again``.
    """
    features = _activity_features()
    as_of_years = sequence(lit(year - training_years), lit(year))
    snapshots = materialize(
        count_monthly_posts(posts)
        .withColumn("as_of", explode(as_of_years))
        .withColumn("age", col("as_of") * 12 + 11 - col("month"))
        .groupBy("user_id", "as_of")
        .agg(
            bool_or(col("age").between(-12, -1)).alias("posted_again"),
            *[feature.alias(name) for name, feature in features.items()],
        )
        .filter(col("months_this_year") > 0)
    )
    probability = fit_logistic_regression(
        snapshots.filter(snapshots.as_of < year), list(features), "posted_again"
    )
    return snapshots.filter(snapshots.as_of == year).select(
        "user_id", "posted_again", probability.alias("probability")
    )


def _activity_features() -> dict[str, Column]:
    """Return aggregates of a user's monthly activity. ``age`` is months before December of the as-of year."""
    age = col("age")
    post_count = col("questions") + col("answers")
    this_year = age.between(0, 11)
    last_year = age.between(12, 23)
    up_to_cutoff = age >= 0
    counts = {
        "months_this_year": count_if(this_year),
        "months_last_year": count_if(last_year),
        "months_ever": count_if(up_to_cutoff),
        "questions_this_year": total(when(this_year, col("questions"))),
        "answers_this_year": total(when(this_year, col("answers"))),
        "posts_ever": total(when(up_to_cutoff, post_count)),
        "months_since_last": F.min(when(up_to_cutoff, age)),
        "months_since_first": F.max(when(up_to_cutoff, age)),
    }
    return {name: log1p(count) for name, count in counts.items()}
