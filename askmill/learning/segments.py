"""User engagement segmentation using k-means on question count, answer count and reputation."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, array_position, greatest, lit, log1p

from askmill.analytics.users.engagement import with_post_counts
from askmill.scratch import materialize

_FEATURE_COLUMNS = ("question_count", "answer_count", "reputation")


def segment_users(
    posts: DataFrame, users: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each user's post counts and segment. Segments are numbered from 0, the least engaged.

    The features are ``ln(1 + x)`` of the question count, answer count and reputation. Null or
    negative reputation is treated as 0.
    """
    user_stats = materialize(
        with_post_counts(users.select("user_id", "reputation"), posts)
    )
    features = [log1p(greatest(name, lit(0))) for name in _FEATURE_COLUMNS]
    centroids = _fit_centroids(
        user_stats.select(*features).toDF(*_FEATURE_COLUMNS), num_segments, seed
    )
    return user_stats.select(
        "user_id",
        "question_count",
        "answer_count",
        _nearest_centroid(features, centroids).alias("segment"),
    )


def _fit_centroids(
    points: DataFrame, num_clusters: int, seed: int
) -> list[list[float]]:
    if points.isEmpty():
        return [[0.0] * len(_FEATURE_COLUMNS)]
    # Most feature vectors are duplicates, so cluster the distinct points weighted by frequency.
    weighted_points = points.groupBy(*_FEATURE_COLUMNS).count()
    vectors = VectorAssembler(
        inputCols=list(_FEATURE_COLUMNS), outputCol="features"
    ).transform(weighted_points)
    # Unlike the block solver, the row solver handles having fewer distinct points than clusters.
    model = KMeans(
        k=num_clusters, weightCol="count", seed=seed, tol=0.01, solver="row"
    ).fit(vectors)
    return sorted((centroid.tolist() for centroid in model.clusterCenters()), key=sum)


def _nearest_centroid(features: list[Column], centroids: list[list[float]]) -> Column:
    distances = array(
        *[
            sum((value - mean) ** 2 for value, mean in zip(features, centroid))
            for centroid in centroids
        ]
    )
    return array_position(distances, array_min(distances)) - 1
