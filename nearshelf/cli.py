"""Command-line interface for the batch jobs: ``python -m nearshelf <job> --help``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from nearshelf.functions.times import utc
from nearshelf.operators.model import MODEL_SIZE
from nearshelf.operators.scoring import NEIGHBORHOOD_SIZE
from nearshelf.plans import backfill, imports, release, reports, snapshots, training
from nearshelf.plans.end_to_end import FilesToReports
from nearshelf.session import build_session
from nearshelf.sources import schemas
from nearshelf.sources.feeds import stream_rows
from nearshelf.sources.rating_table import RatingTable
from nearshelf.sources.tables import load
from nearshelf.streaming.imports import RatingFeedJob

OPTIONS = {
    "ratings-csv": "a headerless CSV file of user,item,rating, or a folder of them",
    "titles-csv": "a headerless CSV file of item,title, or a folder of them",
    "export": "a Parquet table with one wide row of rating cells per user",
    "feed": "a folder in which Parquet files of the rating log arrive",
    "log": "the rating log, as a Parquet table",
    "test-from": "the first day, like 2025-11-01, of the ratings that are kept for testing",
    "ratings": "the ratings table",
    "titles": "the titles table",
    "model": "the model table",
    "requests": "a Parquet table with user_id and item_id",
    "pairs": "the pairs to score, like 1024:77,1024:12",
    "carts": "a Parquet table with cart_id and item_id",
    "items": "the items of one cart, like 1,7,77",
    "output": "the folder to write to",
    "model-size": "the neighbours to keep per item (default: %(default)s)",
    "k": "the rated neighbours that a score may use (default: %(default)s)",
}

DEFAULTS = {"model-size": MODEL_SIZE, "k": NEIGHBORHOOD_SIZE}


def _import_ratings(spark: SparkSession, args: argparse.Namespace) -> int:
    """Import ratings files. The exit status is 1 if any file was rejected."""
    return min(
        imports.import_ratings(spark, args.ratings_csv, args.ratings).failed_files, 1
    )


def _import_titles(spark: SparkSession, args: argparse.Namespace) -> int:
    """Import title files. The exit status is 1 if any file was rejected."""
    return min(
        imports.import_titles(spark, args.titles_csv, args.titles).failed_files, 1
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a model on the ratings, replacing the existing model."""
    training.train_model(spark, args.ratings, args.model, args.model_size)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    """Backfill the ratings table from an export, files and the feed. The exit status is 1 if any file was rejected."""
    import_result = backfill.backfill_ratings(
        spark, args.export, args.ratings_csv, args.ratings
    )
    RatingFeedJob(spark, args.output, args.ratings).catch_up(
        stream_rows(spark, args.feed, schemas.RATING_LOG)
    )
    return min(import_result.failed_files, 1)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Import ratings files, retrain, and upsert the new lists. The exit status is 1 if any file was rejected."""
    training.refresh_model(
        spark, args.ratings_csv, args.ratings, args.model, args.model_size
    )
    return min(imports.failed_files(RatingTable(spark, args.ratings).table), 1)


def _release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a candidate model and promote it if it predicts later, held-out ratings as well as the serving model."""
    release.release_model(
        spark,
        args.log,
        args.model,
        args.output,
        utc(args.test_from),
        args.model_size,
        args.k,
    )


def _roll_back(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back to the previous model."""
    release.roll_back(spark, args.model)


def _merge_duplicates(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge items with the same title under one id and write the resulting titles and ratings."""
    snapshots.merge_duplicate_items(spark, args.log, args.titles, args.output)


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a CSV report of predicted ratings."""
    requests = load(spark, args.requests) if args.pairs is None else args.pairs
    reports.score(
        spark, args.ratings, args.model, args.titles, requests, args.output, args.k
    )


def _recommend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a CSV report of recommendations for one cart or for a table of carts."""
    if args.items is None:
        reports.recommend_carts(spark, args.carts, args.model, args.titles, args.output)
    else:
        reports.recommend_cart(spark, args.model, args.titles, args.items, args.output)


def _run_all(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run or resume the import, train, score and recommend steps. The exit status is 1 if any file was rejected."""
    inputs = args.ratings_csv, args.titles_csv, args.requests, args.carts
    job = FilesToReports(spark, *inputs, args.output, args.model_size, args.k)
    job.run()
    return min(job.failed_files(), 1)


# Maps each job name to its handler and options; "a|b" requires exactly one of the two.
JOBS = {
    "import-ratings": (_import_ratings, ["ratings-csv", "ratings"]),
    "import-titles": (_import_titles, ["titles-csv", "titles"]),
    "backfill": (_backfill, ["export", "ratings-csv", "feed", "ratings", "output"]),
    "merge-duplicates": (_merge_duplicates, ["log", "titles", "output"]),
    "train": (_train, ["ratings", "model", "model-size"]),
    "refresh": (_refresh, ["ratings-csv", "ratings", "model", "model-size"]),
    "release": (_release, ["log", "model", "output", "test-from", "model-size", "k"]),
    "roll-back": (_roll_back, ["model"]),
    "score": (_score, ["ratings", "model", "titles", "requests|pairs", "output", "k"]),
    "recommend": (_recommend, ["model", "titles", "carts|items", "output"]),
    "run-all": (
        _run_all,
        ["ratings-csv", "titles-csv", "requests", "carts", "output", "model-size", "k"],
    ),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="nearshelf", description="Item-based collaborative filtering on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    for name, (job, options) in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__, allow_abbrev=False
        )
        subparser.set_defaults(job=job)
        for option in options:
            if option in DEFAULTS:
                subparser.add_argument(
                    f"--{option}",
                    type=int,
                    default=DEFAULTS[option],
                    help=OPTIONS[option],
                )
            elif "|" in option:
                group = subparser.add_mutually_exclusive_group(required=True)
                for alternative in option.split("|"):
                    group.add_argument(f"--{alternative}", help=OPTIONS[alternative])
            else:
                subparser.add_argument(
                    f"--{option}", required=True, help=OPTIONS[option]
                )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return the exit status."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("nearshelf").setLevel(logging.INFO)
    return args.job(spark or build_session(), args) or 0
