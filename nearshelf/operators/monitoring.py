"""Health checks for a production recommender: neighbour list quality, catalogue coverage and request outcomes."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearshelf.functions.numbers import is_finite
from nearshelf.functions.times import utc_date
from nearshelf.operators.carts import rank_top_candidates, filter_titled_neighbors
from nearshelf.operators.model import MODEL_SIZE, explode_edges, compare_edges
from nearshelf.operators.ordering import with_row_number, with_running_sum
from nearshelf.operators.ratings import USER_ITEM_KEYS, has_both_ids
from nearshelf.operators.scoring import (
    REQUEST_KEYS,
    join_rated_neighbors,
    requested_pairs,
)
from nearshelf.operators.skew import lookup
from nearshelf.sources.scratch import materialize


def audit_lists(stored_lists: DataFrame, model_size: int = MODEL_SIZE) -> DataFrame:
    """Validate each stored list against the invariants that training guarantees. A null list counts as empty."""

    def count_entries(predicate) -> Column:
        return F.array_size(F.filter("neighbors", predicate)).cast("long")

    lists = stored_lists.select(
        "item_id", F.coalesce("neighbors", F.array()).alias("neighbors")
    ).withColumns(
        {
            "ids": F.array_compact("neighbors.neighbor_id"),
            "finite": F.filter("neighbors.similarity", lambda s: is_finite(s)),
        }
    )
    violations = {
        "null_ids": count_entries(lambda e: e.neighbor_id.isNull()),
        "self_entries": count_entries(lambda e: e.neighbor_id == F.col("item_id")),
        "repeats": (F.array_size("ids") - F.array_size(F.array_distinct("ids"))).cast(
            "long"
        ),
        "bad_similarities": count_entries(
            lambda e: e.similarity.isNull() | (e.similarity <= 0) | (e.similarity > 1)
        ),
    }
    out_of_order = F.filter(
        "finite", lambda similarity, i: similarity > F.get("finite", i - 1)
    )
    audited = lists.select(
        "item_id",
        F.array_size("neighbors").cast("long").alias("entries"),
        *(count.alias(name) for name, count in violations.items()),
        (F.array_size(out_of_order) == 0).alias("is_sorted"),
    )
    is_valid = (
        F.col("entries").between(1, model_size)
        & F.col("is_sorted")
        & (F.greatest(*violations) == 0)
    )
    return audited.withColumn("is_valid", is_valid)


def compute_drift(stored_edges: DataFrame, fresh_edges: DataFrame) -> DataFrame:
    """Compute per-item drift between the production list and a freshly trained one."""
    stored = F.col("old_similarity")
    fresh = F.col("new_similarity")
    is_shared = stored.isNotNull() & fresh.isNotNull()

    def top_neighbor_id(similarity: Column) -> Column:
        return F.min(
            F.when(similarity.isNotNull(), F.struct(-similarity, "neighbor_id"))
        ).neighbor_id

    return (
        compare_edges(stored_edges, fresh_edges)
        .groupBy("item_id")
        .agg(
            F.count(stored).alias("stored_count"),
            F.count(fresh).alias("fresh_count"),
            F.count_if(is_shared).alias("shared_count"),
            (F.count_if(is_shared) / F.count("*")).alias("overlap"),
            top_neighbor_id(stored).alias("stored_best"),
            top_neighbor_id(fresh).alias("fresh_best"),
            F.avg(F.abs(stored - fresh)).alias("mean_shift"),
        )
    )


def _count_per_item(**sources: DataFrame) -> DataFrame:
    """Count each source's rows per item, using one shuffle rather than a chain of joins."""
    tagged = (
        df.select("item_id", F.lit(name).alias("source"))
        for name, df in sources.items()
    )
    occurrences = reduce(DataFrame.union, tagged).filter(F.col("item_id").isNotNull())
    return occurrences.groupBy("item_id").agg(
        *(F.count_if(F.col("source") == name).alias(name) for name in sources)
    )


def _get_neighbor_occurrences(lists: DataFrame) -> DataFrame:
    return explode_edges(lists).select(F.col("neighbor_id").alias("item_id"))


def find_catalog_gaps(
    ratings: DataFrame,
    requests: DataFrame,
    carts: DataFrame,
    lists: DataFrame,
    titles: DataFrame,
) -> DataFrame:
    """Find referenced items with no title (dropped from reports) or no neighbour list (cannot be served)."""
    references = {
        "raters": ratings,
        "requests": requests.select("request_id", "item_id").distinct(),
        "carts": carts,
        "listed_by": _get_neighbor_occurrences(lists),
    }
    items = _count_per_item(**references, titles=titles, lists=lists).select(
        "item_id",
        (F.col("titles") > 0).alias("has_title"),
        (F.col("lists") > 0).alias("has_list"),
        *references,
    )
    return items.filter(
        (F.greatest(*references) > 0) & ~(F.col("has_title") & F.col("has_list"))
    )


def compute_exposure(
    carts: DataFrame, lists: DataFrame, titles: DataFrame, size: int = 10
) -> DataFrame:
    """Compute the distribution of cart recommendation impressions over titled items, ranked by most shown."""
    impressions = rank_top_candidates(
        carts, filter_titled_neighbors(lists, titles), size, outside=False
    )
    items = _count_per_item(
        listed_by=_get_neighbor_occurrences(lists), shown=impressions, titles=titles
    ).filter(F.col("titles") > 0)
    ranked = materialize(with_row_number(items, [], [F.desc("shown"), "item_id"]))
    cumulative = with_running_sum(
        ranked.withColumn("is_shown", F.col("shown") > 0),
        ["is_shown"],
        "position",
        "shown",
        "so_far",
    )
    total = F.lit(ranked.agg(F.zeroifnull(F.sum("shown"))).first()[0])
    share = F.try_divide(
        F.when(F.col("is_shown"), F.col("so_far")).otherwise(total), total
    )
    return cumulative.select(
        "item_id", "listed_by", "shown", "position", share.alias("cumulative_share")
    )


def summarize_request_outcomes(
    requests: DataFrame, lists: DataFrame, ratings: DataFrame, titles: DataFrame
) -> DataFrame:
    """Count score requests by UTC day and outcome: either ``reported`` or the first failure reason."""
    ratings = materialize(ratings)
    dated_requests = materialize(
        requests.select(
            *REQUEST_KEYS, utc_date("requested_at").alias("request_day")
        ).distinct()
    )
    checks = {
        "unknown_user": ratings.select("user_id").distinct(),
        "no_list": lists.select("item_id"),
        "no_rated_neighbor": join_rated_neighbors(
            requested_pairs(dated_requests), lists, ratings
        )
        .select(*USER_ITEM_KEYS)
        .distinct(),
        "no_title": titles.select("item_id"),
    }
    outcome = F.when(~has_both_ids(), "missing_id")
    for reason, valid_keys in checks.items():
        dated_requests = lookup(
            dated_requests,
            valid_keys.withColumn(reason, F.lit(False)),
            valid_keys.columns,
            "left",
        )
        outcome = outcome.when(F.col(reason).isNull(), reason)
    counts = dated_requests.groupBy(
        "request_day", outcome.otherwise("reported").alias("outcome")
    ).agg(F.count("*").alias("requests"))
    return counts.withColumn(
        "share",
        F.col("requests") / F.sum("requests").over(Window.partitionBy("request_day")),
    )
