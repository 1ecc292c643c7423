"""Validate a candidate model against the serving model, promote it if it passes, and roll back releases."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearshelf.functions.numbers import as_long, round_half_up
from nearshelf.operators import model, ratings, scoring, similarity
from nearshelf.operators.ratings import USER_ITEM_KEYS
from nearshelf.plans.experiments import split_train_test
from nearshelf.sources.dataset import model_table
from nearshelf.sources.tables import Table, load

# Minimum number of ratings a candidate must score, as a percentage of the serving model's count.
MIN_COVERAGE_PERCENT = 90

DECISION_SCHEMA = (
    "model string, edges bigint, scored bigint, shared_rmse double, in_service boolean"
)

_log = logging.getLogger(__name__)


def release_model(
    spark: SparkSession,
    log_path: str,
    model_path: str,
    trial_folder: str,
    test_from: datetime,
    model_size: int = model.MODEL_SIZE,
    k: int = scoring.NEIGHBORHOOD_SIZE,
) -> DataFrame:
    """Train a candidate on ratings before ``test_from`` and promote it if it passes validation on the rest.

    It passes if its RMSE on the ratings both models score is no worse than the serving model's and it meets
    ``MIN_COVERAGE_PERCENT``. The ``candidate`` and ``decisions`` tables in ``trial_folder`` are written first; on
    promotion, the model table is then replaced atomically. Returns the decision.
    """
    training, test = split_train_test(
        ratings.get_latest_ratings(load(spark, log_path)), test_from
    )
    serving_table = model_table(spark, model_path)
    candidate_table = model_table(spark, f"{trial_folder}/candidate")
    candidate_table.replace(
        model.collect_neighbor_lists(similarity.train(training, model_size))
    )

    models = {
        "stored": model.clean_lists(serving_table.read()),
        "candidate": candidate_table.read(),
    }
    decisions = Table(spark, f"{trial_folder}/decisions", DECISION_SCHEMA)
    decisions.append(_compare_models(models, training, test, k))
    decision = decisions.written_since(decisions.versions()[-1].number)
    winner = decision.filter("in_service").first().model
    if winner == "candidate":
        serving_table.replace(candidate_table.read())
    _log.info("the %s model is in service; see %s", winner, decisions.path)
    return decision


def roll_back(spark: SparkSession, model_path: str) -> None:
    """Restore the previous version of the serving model. Nothing is deleted, so the rollback can be undone."""
    table = model_table(spark, model_path)
    versions = table.versions()
    if len(versions) < 2:
        raise ValueError(f"{model_path} holds no earlier model")
    table.replace(table.read_as_of(versions[-2].number))


def _compare_models(
    models: dict[str, DataFrame], training: DataFrame, test: DataFrame, k: int
) -> DataFrame:
    scored = test
    for name, lists in models.items():
        scores = scoring.predict(test.select(*USER_ITEM_KEYS), lists, training, k)
        scored = scored.join(
            scores.select(*USER_ITEM_KEYS, F.col("score").alias(name)),
            USER_ITEM_KEYS,
            "left",
        )

    scored_by_both = F.isnotnull("stored") & F.isnotnull("candidate")
    metrics = []
    for name, lists in models.items():
        rmse = round_half_up(
            F.sqrt(F.avg(F.when(scored_by_both, (F.col(name) - F.col("rating")) ** 2)))
        )
        edge_count = as_long(model.explode_edges(lists).count())
        row = {
            "model": F.lit(name),
            "edges": edge_count,
            "scored": F.count(name),
            "shared_rmse": rmse,
        }
        metrics.append(
            F.struct(*(value.alias(field) for field, value in row.items())).alias(name)
        )
    meets_coverage = 100 * F.col("candidate.scored") >= MIN_COVERAGE_PERCENT * F.col(
        "stored.scored"
    )
    should_promote = meets_coverage & (
        F.col("candidate.shared_rmse") <= F.col("stored.shared_rmse")
    )
    winner = F.when(should_promote, "candidate").otherwise("stored").alias("winner")
    comparison = scored.agg(*metrics).select(F.inline(F.array(*models)), winner)
    return comparison.withColumn("in_service", F.col("model") == F.col("winner"))
