"""Tests for sharded computation of the full similarity matrix."""

from unittest import mock

from pyspark.sql import functions as F

from nearshelf import settings
from nearshelf.operators import parcels, similarity
from nearshelf.queries import training
from tests.comparison import assert_matches_sql


def test_sharded_similarity_matrix_matches_sql(sharded, skewed_dir):
    assert_matches_sql(
        training.similarity_matrix(sharded, skewed_dir),
        training.SIMILARITY_MATRIX_SQL,
        skewed_dir,
    )


def test_profiles_are_not_shuffled_once_per_rating(spark):
    session = spark.newSession()
    num_users = 20
    num_items = 800
    session.conf.set(settings.BROADCAST_BYTES.key, 20_000)
    columns = [
        f"id % {num_users} AS user_id",
        f"id DIV {num_users} AS item_id",
        "pmod(hash(id), 11) / 2 AS rating",
    ]
    with mock.patch.object(parcels, "deliver", wraps=parcels.deliver) as deliver_spy:
        assert (
            similarity.compute_similarity_matrix(
                session.range(num_users * num_items).selectExpr(*columns)
            ).count()
            == num_items * (num_items - 1) // 2
        )
    assert (
        deliver_spy.call_args.args[0].agg(F.sum(F.length("parcel"))).first()[0]
        < num_users * num_items**2
    )
