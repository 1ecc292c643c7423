"""User segmentation: k-means over users' mean-centred ratings of the most-rated items, the *landmarks*."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearshelf.functions.arrays import array_sum, build_vector
from nearshelf.functions.numbers import require_positive
from nearshelf.operators.skew import repartition_for_fanout
from nearshelf.sources.scratch import materialize

LANDMARKS = 20


def select_landmarks(ratings: DataFrame, count: int = LANDMARKS) -> list[int]:
    """Return the ids of the most-rated items, breaking ties by lowest id."""
    require_positive(count=count)
    return [
        row.item_id
        for row in ratings.groupBy("item_id")
        .count()
        .orderBy(F.desc("count"), "item_id")
        .take(count)
    ]


def build_preference_vectors(ratings: DataFrame, landmarks: list[int]) -> DataFrame:
    """Build a ``point`` vector of mean-centred landmark ratings (0 if unrated) for each user who rated a landmark."""
    centred_ratings = (
        F.max(F.when(F.col("item_id") == item_id, F.col("rating"))) - F.avg("rating")
        for item_id in landmarks
    )
    points = ratings.groupBy("user_id").agg(
        F.count_if(F.col("item_id").isin(landmarks)).alias("landmarks_rated"),
        F.array(*map(F.zeroifnull, centred_ratings))
        .cast("array<double>")
        .alias("point"),
    )
    return points.filter(F.col("landmarks_rated") > 0)


def assign_segments(
    points: DataFrame, num_segments: int = 8, seed: int = 7
) -> DataFrame:
    """Cluster the points with k-means and add a zero-based ``segment`` column."""
    vectors = materialize(
        repartition_for_fanout(points, "user_id").sortWithinPartitions("user_id")
    ).withColumn("features", array_to_vector("point"))
    if vectors.isEmpty():
        return points.withColumn("segment", F.lit(0).cast("long"))
    model = KMeans(k=num_segments, seed=seed, maxIter=40, tol=2e-3).fit(vectors)
    return materialize(
        model.transform(vectors).select(
            *points.columns, F.col("prediction").cast("long").alias("segment")
        )
    )


def segment_means(assignments: DataFrame, landmarks: list[int]) -> DataFrame:
    """Return each segment's user count and centroid (``mean_point``), whose coordinates follow ``landmark_ids``."""
    centroid = build_vector("avg(point[{axis}])", len(landmarks)).cast("array<double>")
    centroids = assignments.groupBy("segment").agg(
        F.count("*").alias("users"), centroid.alias("mean_point")
    )
    return centroids.withColumn("landmark_ids", F.lit(landmarks).cast("array<bigint>"))


def with_distance(assignments: DataFrame, centroids: DataFrame) -> DataFrame:
    """Replace each user's point with its squared ``distance`` from the segment centroid."""
    squared_diffs = F.zip_with(
        "point", "mean_point", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = array_sum(squared_diffs)
    # Safe to broadcast: there is one centroid per segment, and the number of segments is a parameter.
    return assignments.join(F.broadcast(centroids), "segment").select(
        "user_id", "landmarks_rated", "segment", distance.alias("distance")
    )
