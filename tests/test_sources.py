"""Tests for stored tables, CSV input and CSV reports."""

import csv
import gzip
import io
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from nearshelf.operators.ratings import USER_ITEM_KEYS
from nearshelf.sources import schemas
from nearshelf.sources.dataset import titles_table
from nearshelf.sources.tables import MAX_PENDING_UPSERTS, Batch, Table, load
from tests.odd_tables import TITLES
from tests.rows import at, make_df, collect_sorted


@pytest.fixture
def table(spark, tmp_path):
    return titles_table(spark, str(tmp_path / "odd [name] *"))


def make_titles_df(spark, titles: dict[int, str]):
    return make_df(spark, titles.items(), schemas.TITLES)


def test_last_write_wins_and_earlier_snapshots_stay_readable(spark, table):
    assert not table.exists() and collect_sorted(table.read()) == []
    table.replace(make_titles_df(spark, {1: "a", 2: "b"}))
    snapshot_df = table.read()
    table.upsert(make_titles_df(spark, {2: "c", 3: "d"}))
    table.upsert(make_titles_df(spark, {3: "e"}))
    assert (
        collect_sorted(table.read())
        == collect_sorted(load(spark, table.path, ["item_id"]))
        == [(1, "a"), (2, "c"), (3, "e")]
    )
    assert collect_sorted(snapshot_df) == [(1, "a"), (2, "b")]


def test_failed_write_commits_no_rows_or_side_tables(spark, table):
    table.replace(make_titles_df(spark, {1: "a"}))
    failing_df = spark.range(4).select(
        F.col("id").alias("item_id"),
        F.expr("if(id = 3, raise_error('stop'), 'x')").alias("title"),
    )
    with pytest.raises(Exception, match="stop"):
        table.upsert(failing_df, notes=make_titles_df(spark, {9: "lost"}))
    assert collect_sorted(table.read()) == [(1, "a")]
    table.upsert(
        make_titles_df(spark, {2: "b"}), notes=make_titles_df(spark, {9: "kept"})
    )
    assert collect_sorted(table.read()) == [(1, "a"), (2, "b")]
    assert collect_sorted(table.side_table("notes", schemas.TITLES)) == [(9, "kept")]


def test_batch_writes_are_idempotent_per_stream(spark, tmp_path):
    table = Table(spark, str(tmp_path), schemas.TITLES)
    table.append(make_titles_df(spark, {0: "by hand"}))
    for stream, batch_id in [
        ("a", 0),
        ("a", 1),
        ("a", 1),
        ("a", 0),
        ("b", 0),
        ("b", 0),
    ]:
        table.append(make_titles_df(spark, {batch_id: stream}), Batch(stream, batch_id))
    assert collect_sorted(table.read()) == [
        (0, "a"),
        (0, "b"),
        (0, "by hand"),
        (1, "a"),
    ]


@pytest.mark.parametrize(
    "layout",
    [
        ("item_id bigint", ["item_id"]),
        (schemas.TITLES, ["title"]),
        (schemas.TITLES, ["item_id"], "item_id % 2"),
    ],
)
def test_upsert_rejects_mismatched_layout(spark, table, layout):
    table.replace(make_titles_df(spark, {1: "a"}))
    with pytest.raises(ValueError, match="another layout"):
        Table(spark, table.path, *layout).upsert(make_titles_df(spark, {2: "b"}))
    assert collect_sorted(table.read()) == [(1, "a")]


def test_read_around_prunes_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), schemas.TITLES, ["item_id"], "item_id % 3")
    table.replace(make_titles_df(spark, dict.fromkeys(range(6), "old")))
    table.upsert(make_titles_df(spark, {1: "new", 2: "new"}))
    pruned_df = table.read_around(make_titles_df(spark, {7: ""}))
    assert collect_sorted(pruned_df) == [(1, "new"), (4, "old")]
    assert all("/partition=1/" in path for path in pruned_df.inputFiles())
    assert (
        collect_sorted(load(spark, table.path, ["item_id"]))
        == collect_sorted(table.read())
        and table.read().count() == 6
    )


@pytest.mark.parametrize(("stored_rows", "kind"), [(10, "replace"), (50_000, "fold")])
def test_upserts_are_compacted_without_rewriting_large_tables(
    spark, table, stored_rows, kind
):
    expected = {item: f"title {item}" for item in range(stored_rows)}
    table.replace(
        make_titles_df(spark, expected), notes=make_titles_df(spark, {9: "kept"})
    )
    for i in range(MAX_PENDING_UPSERTS + 2):
        changes = {i: "changed", -1: str(i)}
        table.upsert(make_titles_df(spark, changes))
        expected |= changes
    assert table.versions()[-2].kind == kind

    assert len(table.superseded()) == MAX_PENDING_UPSERTS + (kind == "replace")
    superseded_files = spark.read.parquet(*table.superseded()).inputFiles()
    assert set(superseded_files).isdisjoint(table.read().inputFiles())
    assert collect_sorted(table.read()) == sorted(expected.items())
    assert collect_sorted(table.side_table("notes", schemas.TITLES)) == [(9, "kept")]


def test_table_rejects_directory_with_unrelated_data(spark, tmp_path):
    (tmp_path / "precious.parquet").touch()
    with pytest.raises(ValueError, match="holds other data"):
        titles_table(spark, str(tmp_path)).replace(make_titles_df(spark, {1: "a"}))
    assert [path.name for path in tmp_path.iterdir()] == ["precious.parquet"]
