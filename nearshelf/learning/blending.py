"""Linear blend of the neighbourhood score, the user mean and the item mean, with learned weights.

predicted = mean + sum of weight * (feature - mean), where missing features are imputed with the mean
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearshelf.functions.numbers import sum_columns
from nearshelf.operators.ratings import (
    USER_ITEM_KEYS,
    global_mean,
    compute_item_means,
    compute_user_means,
)
from nearshelf.operators.scoring import NEIGHBORHOOD_SIZE, predict
from nearshelf.operators.skew import lookup
from nearshelf.sources.parameters import number_row

FEATURES = ["user_mean", "item_mean", "score"]


def with_features(
    pairs: DataFrame,
    history: DataFrame,
    neighbors: DataFrame,
    k: int = NEIGHBORHOOD_SIZE,
) -> DataFrame:
    """Add the global ``mean`` of ``history`` and the mean-centred features. Returns no rows if ``history`` is empty."""
    scores = predict(pairs.select(*USER_ITEM_KEYS), neighbors, history, k)
    joined = lookup(
        pairs.join(scores, USER_ITEM_KEYS, "left"),
        compute_user_means(history),
        "user_id",
        "left",
    )
    joined = lookup(joined, compute_item_means(history), "item_id", "left").withColumn(
        "mean", global_mean(history)
    )
    centered_features = (
        F.zeroifnull(F.col(name) - F.col("mean")).alias(name) for name in FEATURES
    )
    return joined.filter(F.col("mean").isNotNull()).select(
        *pairs.columns, "mean", *centered_features
    )


def fit_blend(examples: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Fit ridge weights on rated pairs from ``with_features``. Returns one row with a column per feature."""
    features = [F.col(name) for name in FEATURES]
    features_and_target = [*features, F.col("rating") - F.col("mean")]
    sums = examples.agg(
        *(F.zeroifnull(F.sum(a * b)) for a in features for b in features_and_target)
    ).first()
    normal_equations = np.array(sums).reshape(len(features), len(features_and_target))
    weights = np.linalg.solve(
        normal_equations[:, :-1] + penalty * np.eye(len(features)),
        normal_equations[:, -1],
    )
    return number_row(examples.sparkSession, dict(zip(FEATURES, weights)))


def apply_blend(examples: DataFrame, weights: DataFrame) -> DataFrame:
    """Replace the feature columns with the unclipped ``predicted`` rating."""
    weight_row = weights.first()
    predicted = F.col("mean") + sum_columns(
        F.col(name) * weight_row[name] for name in FEATURES
    )
    return examples.withColumn("predicted", predicted).drop("mean", *FEATURES)
