"""Tests for user erasure on a store small enough to verify the model by hand."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from nearshelf.operators import model
from nearshelf.plans.erasure import ErasableStore
from nearshelf.sources import schemas
from tests.faults import SimulatedCrash, crash_before_write
from tests.rows import at, make_df, collect_sorted

# Each user's mean-centered ratings are 1, 1 and -2. Only user 1 rates both 10 and 11; user 3 shares no items.
PROFILES = {1: (10, 11, 20), 2: (10, 12, 21), 3: (30, 31, 22)}
RATINGS = [
    (user, item, rating)
    for user, items in PROFILES.items()
    for item, rating in zip(items, (4.0, 4.0, 1.0))
]
INVALID_RATINGS = [(1, None, 3.0), (1, 40, None), (None, 10, 5.0)]

MODEL_WITHOUT_USER_1 = [
    (10, 12, 1.0, 1),
    (12, 10, 1.0, 1),
    (30, 31, 1.0, 1),
    (31, 30, 1.0, 1),
]


@pytest.fixture
def store(spark, tmp_path):
    log_rows = [
        (event_id, *row, at(days=1), at(days=1))
        for event_id, row in enumerate(RATINGS + INVALID_RATINGS)
    ]
    cell_rows = [(user, [("10", 2.0, at(days=1))]) for user in (1, 2, 4, None)]
    store = ErasableStore(spark, str(tmp_path))
    store.create(
        make_df(spark, log_rows, schemas.RATING_LOG),
        make_df(spark, cell_rows, schemas.RATING_CELLS),
    )
    return store


@pytest.fixture
def requests(spark):
    return make_df(spark, [(1,), (1,), (4,), (404,), (None,)], "user_id bigint")


def test_erased_users_remain_only_in_expired_folders(store, requests, tmp_path):
    expired_folders = store.erase(requests)
    assert collect_sorted(store.log.read(), "user_id") == [(2,)] * 3 + [(3,)] * 3 + [
        (None,)
    ]
    assert collect_sorted(store.cells.read(), "user_id") == [(2,), (None,)]
    assert (
        collect_sorted(model.explode_ranked_edges(store.lists.read()))
        == MODEL_WITHOUT_USER_1
    )
    assert collect_sorted(store.lists.written_since(1), "item_id") == [
        (10,),
        (11,),
        (12,),
    ]

    files = set(tmp_path.rglob("*.parquet"))
    folders_with_erased_users = {
        file.parents[1]
        for file in files
        if {1, 4} & set(pq.read_table(file).to_pydict().get("user_id", []))
    }
    assert folders_with_erased_users == {
        Path(folder.removeprefix("file:")) for folder in expired_folders
    }
    assert (
        store.erase(requests) == expired_folders
        and set(tmp_path.rglob("*.parquet")) == files
    )


def test_interrupted_erasure_completes_on_retry(store, requests):
    for table in ("rating_log", "user_ratings"):
        with pytest.raises(SimulatedCrash), crash_before_write(table):
            store.erase(requests)
    store.erase(requests)
    assert (
        collect_sorted(model.explode_ranked_edges(store.lists.read()))
        == MODEL_WITHOUT_USER_1
    )
    assert {
        user
        for table in (store.log, store.cells)
        for (user,) in collect_sorted(table.read(), "user_id")
    } == {2, 3, None}
