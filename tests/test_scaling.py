"""Tests for the query plan properties needed to scale on a cluster."""

import re
from itertools import accumulate
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearshelf import settings
from nearshelf.operators import carts, similarity, walks
from nearshelf.operators.ordering import (
    top_per_group,
    with_row_number,
    with_row_number_many_groups,
    with_running_sum,
)
from nearshelf.operators.ratings import filter_by_users
from nearshelf.operators.skew import lookup
from nearshelf.queries.carts import ALL_CARTS_REPORT_SQL, recommend_all_carts
from nearshelf.queries.ratings import ratings_of_user
from nearshelf.sources.dataset import Dataset
from nearshelf.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_dir,
)
from tests.rows import make_neighbor_lists_df, collect_sorted

TWELVE_FIXED_PARTITIONS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": 12,
}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def make_session(spark, options: dict):
    session = spark.newSession()
    for key, value in options.items():
        session.conf.set(key, value)
    return session


def make_skewed_df(spark, num_rows: int) -> DataFrame:
    return spark.range(num_rows, numPartitions=12).select(
        "id", F.expr("if(id % 3 = 0, 0, id)").alias("key")
    )


def test_join_to_own_aggregate_uses_skew_join(spark):
    session = make_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 40,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        },
    )
    df = make_skewed_df(session, 60_000)
    summary = (
        lookup(df, df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.max(F.col("id") + F.col("count")))
    )
    summary.collect()
    assert "skew=true" in get_executed_plan(summary)


def test_hot_cart_aggregation_is_distributed_across_tasks(spark):
    session = make_session(
        spark, {settings.TASK_ROWS.key: 200, **TWELVE_FIXED_PARTITIONS}
    )
    cart_items = make_skewed_df(session, 3000).toDF("item_id", "cart_id")
    neighbor_lists = make_neighbor_lists_df(
        session, {item: [(item + 10_000, 0.5), (-1, 0.25)] for item in range(3000)}
    )
    candidates = (
        carts.score_candidates(cart_items, neighbor_lists)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    hot_cart_rows = candidates[candidates.cart_id == 0]
    assert len(hot_cart_rows) == 1001 and hot_cart_rows.score.max() == 250
    assert hot_cart_rows.task.value_counts().max() < 150


def test_pair_aggregation_and_top_k_need_no_shuffle(spark, small_dir):
    plan = get_executed_plan(similarity.train(Dataset(spark, small_dir).ratings()))
    post_explode_plan = plan[: plan.index("Generate posexplode")]
    assert (
        "WindowGroupLimit" in post_explode_plan and "Exchange" not in post_explode_plan
    )
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_neighbor_lists_are_broadcast_only_within_threshold(spark, cramped, small_dir):
    within_threshold, over_threshold = (
        Dataset(session, small_dir) for session in (spark, cramped)
    )
    assert "Broadcast" in get_executed_plan(
        carts.score_candidates(within_threshold.carts(), within_threshold.lists())
    )
    assert "Broadcast" not in get_executed_plan(
        carts.score_candidates(over_threshold.carts(), over_threshold.lists())
    )


def test_user_filter_is_applied_before_rating_log_shuffle(spark, small_dir):
    dataset = Dataset(
        make_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), small_dir
    )
    plan = get_executed_plan(
        filter_by_users(dataset.ratings(), dataset.requested_pairs())
    )
    assert plan.index("partial_max") < plan.index("BroadcastHashJoin")


def test_id_filters_are_pushed_down_to_scan(spark, small_dir):
    session = make_session(spark, {"spark.sql.maxMetadataStringLength": 1000})
    assert "EqualTo(user_id,1024)" in get_executed_plan(
        ratings_of_user(session, small_dir)
    )
    assert "In(item_id, [1,7,77])" in get_executed_plan(
        carts.score_single_cart([1, 7, 77], Dataset(session, small_dir).lists())
    )
    assert "received_at" not in get_executed_plan(Dataset(session, small_dir).ratings())


@pytest.mark.parametrize(
    ("limit", "sign_of_an_early_cut"), [(5, "Partial"), (1100, "xxhash64")]
)
def test_top_per_group_applies_partial_limit_before_final_shuffle(
    spark, limit, sign_of_an_early_cut
):
    top_rows = top_per_group(
        make_skewed_df(spark, 9000), ["key"], [F.desc("id")], limit
    )
    assert sign_of_an_early_cut in get_executed_plan(top_rows)
    assert collect_sorted(top_rows.where("key = 0"), "rank", "id") == [
        (rank, 9000 - 3 * rank) for rank in range(1, limit + 1)
    ]


def test_row_numbers_continue_across_partitions(spark):
    df = make_skewed_df(make_session(spark, TWELVE_FIXED_PARTITIONS), 900)
    expected = [
        (row_id, (900 - row_id) // 3 if row_id % 3 == 0 else 1) for row_id in range(900)
    ]
    assert (
        collect_sorted(with_row_number(df, ["key"], [F.desc("id")]), "id", "position")
        == expected
    )
    df.sparkSession.conf.set(settings.TASK_ROWS.key, 100)
    assert (
        collect_sorted(
            with_row_number_many_groups(df, "key", [F.desc("id")]), "id", "position"
        )
        == expected
    )


def test_restart_mass_is_distributed_across_tasks(spark):
    limits = {
        settings.BROADCAST_BYTES.key: -1,
        settings.BLOCK_ROWS.key: 50,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    session = make_session(spark, limits | TWELVE_FIXED_PARTITIONS)
    restart_distribution = session.range(3000).selectExpr(
        "false AS is_returning", "id AS item_id", "1 / 3000 AS mass"
    )
    restart_mass = session.range(1).selectExpr(
        "true AS is_returning", "id AS item_id", "1D AS mass", "1L AS hops"
    )
    flows = walks._compute_flows(
        restart_mass,
        walks._build_restart_transitions(restart_distribution, 3000),
        0,
        3000,
    )
    rows_per_task = (
        flows.select(F.spark_partition_id().alias("task"))
        .toPandas()
        .task.value_counts()
    )
    assert rows_per_task.sum() == 3000 and rows_per_task.max() < 750


def test_running_sums_continue_across_buckets(spark):
    df = spark.range(1, 150_000).selectExpr(
        "id AS position", "id % 7 AS amount", "id > 0 AS key"
    )
    running_sums = with_running_sum(df, ["key"], "position", "amount", "so_far")
    assert [
        total for _, total in collect_sorted(running_sums, "position", "so_far")
    ] == list(accumulate(n % 7 for n in range(1, 150_000)))


def test_scratch_folders_are_created_under_checkpoint_dir(spark, tmp_path):
    create_scratch_folder(spark, "first")
    session = make_session(
        spark,
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(tmp_path),
        },
    )
    (tmp_path / "not ours").touch()
    with scratch_scope(session):
        folder = create_scratch_folder(session, "step")
        assert folder.startswith(f"{tmp_path}/") and len(list(tmp_path.iterdir())) == 2
    assert [path.name for path in tmp_path.iterdir()] == ["not ours"]


def test_materialize_uses_reliable_checkpoint(spark):
    lineage = (
        materialize(spark.range(10).distinct())
        ._jdf.queryExecution()
        .toRdd()
        .toDebugString()
    )
    assert "ReliableCheckpointRDD" in lineage and "Shuffled" not in lineage


def test_cluster_requires_checkpoint_dir():
    cluster_session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
