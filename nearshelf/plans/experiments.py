"""Training and evaluation jobs that use time-based train/test splits.

Each job writes its model artifacts and metrics as tables in its ``output_folder``. Predictions
are always made from the persisted model.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearshelf.learning import blending, cart_ranker, embedding, factors, segments
from nearshelf.operators import audiences, cart_trials, evaluation
from nearshelf.operators.ratings import USER_ITEM_KEYS, split_by_time
from nearshelf.operators.skew import lookup
from nearshelf.sources.scratch import materialize
from nearshelf.sources.tables import overwrite_table

_log = logging.getLogger(__name__)


def split_train_test(
    dated_ratings: DataFrame, test_from: datetime
) -> tuple[DataFrame, DataFrame]:
    """Materialize the ratings once and split them into training and test sets at ``test_from``."""
    training, test = split_by_time(materialize(dated_ratings), test_from)
    return training.drop("rated_at"), test.drop("rated_at")


def _write_summary(summary: DataFrame, output_folder: str) -> None:
    _log.info(
        "%s/summary: %s",
        output_folder,
        overwrite_table(summary, f"{output_folder}/summary").first().asDict(),
    )


def evaluate_holdout(
    dated_ratings: DataFrame, test_from: datetime, output_folder: str
) -> DataFrame:
    """Predict the test ratings from the training ratings. Writes ``predictions`` and their ``summary``."""
    predictions = evaluation.holdout_predictions(
        *split_train_test(dated_ratings, test_from)
    )
    predictions = overwrite_table(predictions, f"{output_folder}/predictions")
    _write_summary(evaluation.accuracy(predictions), output_folder)
    return predictions


def evaluate_cart_completion(
    cart_lines: DataFrame, lists: DataFrame, output_folder: str
) -> DataFrame:
    """Rank each cart's held-out last item. Writes ``trials`` and their ``summary``."""
    trials = overwrite_table(
        cart_trials.rank_held_out_items(cart_lines, lists), f"{output_folder}/trials"
    )
    _write_summary(cart_trials.summarize_completion(trials), output_folder)
    return trials


def predict_with_factors(
    dated_ratings: DataFrame, test_from: datetime, output_folder: str
) -> DataFrame:
    """Fit latent factors on the training ratings and predict the test ratings. Writes ``factors``."""
    training, test = split_train_test(dated_ratings, test_from)
    table = factors.factor_table(dated_ratings.sparkSession, f"{output_folder}/factors")
    table.replace(factors.fit(training))
    return factors.predict(test, table.read())


def recommend_with_embedding(
    dated_ratings: DataFrame, test_from: datetime, output_folder: str, size: int = 10
) -> DataFrame:
    """Recommend unseen items from user-item interactions before ``test_from``. Writes ``vectors`` and ``lists``."""
    interactions = split_train_test(dated_ratings, test_from)[0].select(*USER_ITEM_KEYS)
    vectors = embedding.Embedding.from_rows(
        overwrite_table(
            embedding.embed(interactions).as_rows(), f"{output_folder}/vectors"
        )
    )
    lists = audiences.as_serving_lists(
        embedding.recommend_unseen(vectors, interactions, size)
    )
    return audiences.from_serving_lists(
        overwrite_table(lists, f"{output_folder}/lists")
    )


def predict_with_blend(
    dated_ratings: DataFrame,
    lists: DataFrame,
    fit_from: datetime,
    test_from: datetime,
    output_folder: str,
) -> DataFrame:
    """Fit a blend on ratings between ``fit_from`` and ``test_from``, then predict the test ratings.

    Features are computed from ratings before ``fit_from``. Writes ``weights``.
    """
    history, later_ratings = split_by_time(materialize(dated_ratings), fit_from)
    training, test = split_by_time(
        materialize(blending.with_features(later_ratings, history, lists)), test_from
    )
    weights = overwrite_table(blending.fit_blend(training), f"{output_folder}/weights")
    return blending.apply_blend(test, weights).drop("rated_at")


def rerank_later_carts(
    cart_lines: DataFrame,
    lists: DataFrame,
    test_from: datetime,
    output_folder: str,
    size: int = 10,
) -> DataFrame:
    """Train a ranker on carts started before ``test_from`` and apply it to the remaining carts.

    Writes ``weights``, ``item_records``, the reranked ``lists`` and a ``summary`` of hit rates.
    """
    cart_splits = cart_lines.groupBy("cart_id").agg(
        (F.min("added_at") < F.lit(test_from)).alias("is_past")
    )
    trials, remaining_items = (
        materialize(lookup(df, cart_splits, "cart_id"))
        for df in cart_trials.hold_out_last_item(cart_lines)
    )
    lists = materialize(lists)
    is_training = F.col("is_past")

    training_candidates = cart_ranker.build_candidates(
        remaining_items.filter(is_training), lists, trials.filter(is_training)
    )
    fitted = cart_ranker.fit(
        materialize(training_candidates, release_shuffles=True),
        remaining_items.filter(is_training),
    )
    ranker = cart_ranker.CartRanker(
        overwrite_table(fitted.weights, f"{output_folder}/weights"),
        overwrite_table(fitted.item_records, f"{output_folder}/item_records"),
    )
    test_candidates = materialize(
        cart_ranker.build_candidates(remaining_items.filter(~is_training), lists),
        release_shuffles=True,
    )
    reranked = overwrite_table(
        cart_ranker.rerank(test_candidates, ranker, size), f"{output_folder}/lists"
    )
    _write_summary(
        cart_ranker.hit_rates(
            reranked, test_candidates, trials.filter(~is_training), size
        ),
        output_folder,
    )
    return reranked


def segment_users(
    ratings: DataFrame, output_folder: str, segment_count: int = 8
) -> DataFrame:
    """Assign a preference segment to each user who rated a landmark item. Writes ``segment_means``."""
    ratings = materialize(ratings)
    landmarks = segments.select_landmarks(ratings)
    assignments = segments.assign_segments(
        segments.build_preference_vectors(ratings, landmarks), segment_count
    )
    means = overwrite_table(
        segments.segment_means(assignments, landmarks), f"{output_folder}/segment_means"
    )
    return segments.with_distance(assignments, means)
