"""End-to-end tests for the batch jobs, covering side outputs, interruptions and restarts.

All file contents, including the malformed ones, are synthetic.
"""

from pathlib import Path

import pytest

from nearshelf import cli
from nearshelf.operators import model, ratings, similarity
from nearshelf.plans import release
from nearshelf.plans.backlog import RatingsBacklog
from nearshelf.sources import schemas
from nearshelf.sources.dataset import model_table, read_ratings
from nearshelf.sources.tables import load
from tests.faults import SimulatedCrash, crash_before_write
from tests.rows import at, make_df, make_neighbor_lists_df, collect_sorted

RATINGS_CSV = "100,10,5.0\n100,11,5.0\n100,20,0.0\n101,10,5.0\n101,11,5.0\n101,21,0.0\n"
TITLES_CSV = '10,Movie 10\n11,"A ""B"", C"\n20,Movie 20\n21,Movie 21\n'


def write_files(folder: Path, **contents: str) -> str:
    folder.mkdir(exist_ok=True)
    for name, text in contents.items():
        (folder / f"{name}.csv").write_text(text)
    return str(folder)


def read_report_text(folder: Path | str) -> str:
    return "".join(
        part_file.read_text() for part_file in sorted(Path(folder).glob("part-*"))
    )


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI job with each named table located under ``tmp_path``."""

    def run_job(job: str, *tables: str, **options: object) -> int:
        arguments = {name: tmp_path / name for name in tables} | options
        return cli.main(
            [
                job,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in arguments.items()
                ),
            ],
            spark,
        )

    return run_job


def test_cli_jobs_run_end_to_end(run, tmp_path):
    ratings_file = write_files(tmp_path / "in", ratings=RATINGS_CSV) + "/ratings.csv"
    titles_folder = write_files(
        tmp_path / "names", a=TITLES_CSV, b="item,title\n10,No\n"
    )
    pairs = "100:10,100:20,+100:010,"
    assert run("import-ratings", "ratings", ratings_csv=ratings_file) == 0
    assert run("import-titles", "titles", titles_csv=titles_folder) == 1
    assert run("train", "ratings", "model", model_size=10) == 0
    assert (
        run(
            "score",
            "ratings",
            "model",
            "titles",
            pairs=pairs,
            k=30,
            output=tmp_path / "score",
        )
        == 0
    )
    assert (
        run(
            "recommend",
            "model",
            "titles",
            items="10,11,99",
            output=tmp_path / "recommendation",
        )
        == 0
    )
    assert read_report_text(tmp_path / "score") == "100,10,5.0000,Movie 10\n"
    assert (
        read_report_text(tmp_path / "recommendation")
        == '10,1.0000,Movie 10\n11,1.0000,"A ""B"", C"\n'
    )


def test_refresh_and_run_all_fail_after_rejected_file(spark, run, tmp_path):
    make_df(
        spark, [(100, 10, 1)], "user_id bigint, item_id bigint, cart_id bigint"
    ).write.parquet(f"{tmp_path}/requests")
    assert (
        run(
            "refresh",
            "ratings",
            "model",
            ratings_csv=write_files(tmp_path / "in", a=RATINGS_CSV),
        )
        == 0
    )
    folder = write_files(tmp_path / "in", b="\N{BYTE ORDER MARK}100,10,1\n")
    assert run("refresh", "ratings", "model", ratings_csv=folder) == 1
    inputs = {
        "ratings_csv": folder,
        "titles_csv": write_files(tmp_path / "t", a=TITLES_CSV),
        "carts": tmp_path / "requests",
    }
    assert [run("run-all", "requests", "output", **inputs) for _ in range(2)] == [1, 1]


@pytest.mark.parametrize(
    ("neighbor", "stored_error", "passes"),
    [(20, 1.0, False), (21, 4.0, True), (11, 1.0, True)],
)
def test_candidate_is_promoted_if_no_worse_and_can_be_rolled_back(
    spark, tmp_path, neighbor, stored_error, passes
):
    """The candidate predicts item 10 from item 11 with an error of 1. Only the first stored model also scores item 30."""
    training_rows = [
        (1, 10, 5.0, 1),
        (1, 11, 5.0, 1),
        (1, 20, 1.0, 1),
        (2, 11, 3.0, 1),
        (2, 20, 3.0, 1),
        (2, 21, 0.0, 1),
    ]
    log_rows = [
        (0, *row, at(days=day), at(days=day))
        for *row, day in [*training_rows, (2, 10, 4.0, 9), (2, 30, 1.0, 9)]
    ]
    make_df(spark, log_rows, schemas.RATING_LOG).write.parquet(f"{tmp_path}/log")
    table = model_table(spark, f"{tmp_path}/model")
    table.replace(
        make_neighbor_lists_df(
            spark, {10: [(neighbor, 0.5)], 30: [] if passes else [(20, 0.5)]}
        )
    )
    original_rows = collect_sorted(table.read())
    decision = release.release_model(
        spark, f"{tmp_path}/log", table.path, str(tmp_path), at(days=5)
    )
    assert collect_sorted(decision, "model", "scored", "shared_rmse", "in_service") == [
        ("candidate", 1, 1.0, passes),
        ("stored", 2 - passes, stored_error, not passes),
    ]
    if passes:
        assert collect_sorted(table.read()) == collect_sorted(
            load(spark, f"{tmp_path}/candidate")
        )
        release.roll_back(spark, table.path)
    assert collect_sorted(table.read()) == original_rows


def test_backlog_is_imported_exactly_once(spark, tmp_path):
    folder = write_files(
        tmp_path / "in", a="1,10,3\n", b="1,10,4\n1,11,2\n", c="oops\n", d="1,11,2\n"
    )
    table_path = f"{tmp_path}/ratings"
    backlog = RatingsBacklog(spark, folder, table_path, files_per_step=2)
    assert backlog.run(max_steps=1) == 2
    with pytest.raises(SimulatedCrash), crash_before_write("ratings"):
        backlog.run()
    assert collect_sorted(backlog.ledger(), "file_name") == [("a.csv",), ("b.csv",)]

    assert [backlog.run(), backlog.run()] == [2, 0]
    assert len(backlog.table.versions()) == 2
    assert collect_sorted(read_ratings(spark, table_path)) == [
        (1, 10, 4.0),
        (1, 11, 2.0),
    ]
    assert collect_sorted(backlog.ledger()) == [
        ("a.csv", "applied", 1, 0, 1, 0, 0),
        ("b.csv", "applied", 2, 0, 1, 1, 0),
        ("c.csv", "failed", 1, 1, 0, 0, 0),
        ("d.csv", "applied", 1, 0, 0, 0, 1),
    ]
