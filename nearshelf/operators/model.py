"""The item similarity model: each item's nearest neighbours, stored as one list per item or exploded into edges."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearshelf.functions.arrays import neighbor_entry, let, evaluate_once
from nearshelf.functions.numbers import (
    as_long,
    is_finite,
    require_positive,
    round_half_up,
)
from nearshelf.operators.edge_kernels import top_k_by_path_strength
from nearshelf.operators.fanout import aggregate_neighbors
from nearshelf.operators.ordering import top_per_group
from nearshelf.operators.titles import attach_titles

MODEL_SIZE = 50

EDGE_KEYS = ["item_id", "neighbor_id"]


def clean_lists(stored: DataFrame) -> DataFrame:
    """Remove invalid and duplicate entries from stored lists without a shuffle. Lists left empty are dropped.

    An entry is valid if it references another item and has a finite, positive similarity. Duplicate
    neighbours keep their highest similarity.
    """

    def is_valid_entry(entry: Column) -> Column:
        return (
            (entry.neighbor_id != F.col("item_id"))
            & (entry.similarity > 0)
            & is_finite(entry.similarity)
        )

    def deduplicate_sorted(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda e, i: ~e.neighbor_id.eqNullSafe(F.get(entries, i - 1).neighbor_id),
        )

    # Lambdas are interpreted, so use codegen checks as a fast path for the many lists that are already valid.
    # array_contains returns null for an absent value if the array contains a null, which also fails the check.
    ids = F.col("neighbors.neighbor_id")
    similarities = F.col("neighbors.similarity")
    is_valid_list = (
        ~F.array_contains(ids, F.col("item_id"))
        & ~F.array_contains(similarities, 0.0)
        & (F.array_min(similarities) > 0)
        & is_finite(F.array_max(similarities))
        & (F.array_size(F.array_distinct(ids)) == F.array_size("neighbors"))
    )
    cleaned = let(
        F.sort_array(F.filter("neighbors", is_valid_entry), asc=False),
        deduplicate_sorted,
    )
    lists = stored.select(
        "item_id",
        evaluate_once(
            F.when(is_valid_list, F.col("neighbors")).otherwise(cleaned)
        ).alias("neighbors"),
    )
    return lists.filter(F.array_size("neighbors") > 0)


def explode_edges(lists: DataFrame) -> DataFrame:
    """Explode neighbour lists into one row per edge."""
    return lists.select("item_id", F.inline("neighbors"))


def get_nodes(lists: DataFrame) -> DataFrame:
    """Return the distinct items at either end of an edge."""
    node_ids = F.array_append("neighbors.neighbor_id", F.col("item_id"))
    return lists.select(F.explode(node_ids).alias("item_id")).distinct()


def explode_ranked_edges(lists: DataFrame) -> DataFrame:
    """Explode neighbour lists into one row per edge, with the 1-based list position as ``rank``."""
    passthrough_cols = [name for name in lists.columns if name != "neighbors"]
    entries = lists.select(
        *passthrough_cols, F.posexplode("neighbors").alias("place", "entry")
    )
    return entries.select(
        *passthrough_cols, "entry.*", as_long(F.col("place") + 1).alias("rank")
    )


def _neighbor_sort_struct(neighbor_id: Column, similarity: Column) -> Column:
    return F.struct(
        -similarity, neighbor_id.alias("neighbor_id"), similarity.alias("similarity")
    )


def _build_sorted_lists(unsorted_lists: DataFrame) -> DataFrame:
    sorted_lists = unsorted_lists.select(
        "item_id", F.sort_array("entries").alias("entries")
    )
    fields = sorted_lists.select("item_id", "entries.neighbor_id", "entries.similarity")
    return fields.select(
        "item_id",
        evaluate_once(F.arrays_zip("neighbor_id", "similarity")).alias("neighbors"),
    )


def collect_neighbor_lists(edges: DataFrame) -> DataFrame:
    """Collect edges into one list per item, sorted by descending similarity, then ascending neighbour id.

    The edges should already be truncated to the model size.
    """
    entries = F.collect_list(
        _neighbor_sort_struct(F.col("neighbor_id"), F.col("similarity"))
    )
    return _build_sorted_lists(
        edges.repartition("item_id").groupBy("item_id").agg(entries.alias("entries"))
    )


def sort_neighbor_lists(lists: DataFrame) -> DataFrame:
    """Sort each list in the same order as ``collect_neighbor_lists``."""
    entries = F.transform(
        "neighbors", lambda e: _neighbor_sort_struct(e.neighbor_id, e.similarity)
    )
    return _build_sorted_lists(lists.select("item_id", entries.alias("entries")))


def top_neighbors(similarities: DataFrame, model_size: int = MODEL_SIZE) -> DataFrame:
    """Return each item's top ``model_size`` neighbours with positive similarity, ranked from 1.

    Ties go to the smaller id.
    """
    require_positive(model_size=model_size)
    positive = similarities.filter((F.col("similarity") > 0) & is_finite("similarity"))
    return top_per_group(
        positive, ["item_id"], [F.desc("similarity"), "neighbor_id"], model_size
    )


def get_titled_edges(lists: DataFrame, titles: DataFrame) -> DataFrame:
    """Return ranked edges where both items have a title. Ranks count untitled neighbours, so they can have gaps."""
    ranked = explode_ranked_edges(attach_titles(sort_neighbor_lists(lists), titles))
    titled = attach_titles(ranked, titles, on="neighbor_id", name="neighbor_title")
    return titled.select(*EDGE_KEYS, "rank", "similarity", "title", "neighbor_title")


def find_two_hop_neighbors(lists: DataFrame, model_size: int = MODEL_SIZE) -> DataFrame:
    """Find two-hop neighbours to backfill each short list up to ``model_size``.

    Path strength is the product of the two edge similarities. Each candidate takes its similarity and
    intermediate item ``via_id`` from its strongest path, and is ranked after the existing entries.
    """
    require_positive(model_size=model_size)
    short_lists = lists.withColumn("listed", F.array_size("neighbors")).filter(
        F.col("listed") < model_size
    )
    self_entry = F.array(neighbor_entry(F.col("item_id"), F.lit(None).cast("double")))
    first_hops = short_lists.select(
        F.col("item_id").alias("origin_id"),
        "listed",
        F.inline(F.concat("neighbors", self_entry)).alias("item_id", "first_step"),
    )
    strength = round_half_up(F.col("first_step") * F.col("similarity"), 12)
    # Bitwise NOT reverses the sort order of ids and, unlike negation, cannot overflow.
    best_path = F.max(
        F.struct(
            strength.alias("strength"), F.bitwise_not("item_id").alias("inverted_via")
        )
    )
    reachable = aggregate_neighbors(
        first_hops,
        lists,
        "origin_id",
        {
            "strength": best_path.strength,
            "via_id": F.bitwise_not(best_path.inverted_via),
            "listed": F.max("listed"),
        },
        exclude_own=True,
        follow=F.col("first_step").isNotNull(),
        leaders=top_k_by_path_strength(model_size),
    )
    candidates = reachable.select(
        F.col("origin_id").alias("item_id"),
        F.col("item_id").alias("neighbor_id"),
        F.col("strength").alias("similarity"),
        "via_id",
        "listed",
    )
    top_candidates = top_per_group(
        candidates, ["item_id"], [F.desc("similarity"), "neighbor_id"], model_size
    )
    backfill = top_candidates.withColumn(
        "rank", F.col("rank") + F.col("listed")
    ).filter(F.col("rank") <= model_size)
    return backfill.select(*EDGE_KEYS, "similarity", "rank", "via_id")


def find_changed_lists(old_lists: DataFrame, new_lists: DataFrame) -> DataFrame:
    """Return the items whose new ``neighbors`` differ from their ``old`` ones. A missing list counts as empty."""
    joined = old_lists.withColumnRenamed("neighbors", "old").join(
        new_lists, "item_id", "full"
    )
    joined = joined.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("old", "neighbors")}
    )
    return joined.filter(F.col("old") != F.col("neighbors"))


def compare_edges(old_edges: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Return every edge of either model with its ``old_similarity`` and ``new_similarity``, null where absent.

    The new edges must be distinct. The result is partitioned by item, so per-item aggregations need no further shuffle.
    """
    old = old_edges.select(*EDGE_KEYS, F.col("similarity").alias("old_similarity"))
    new = new_edges.select(*EDGE_KEYS, F.col("similarity").alias("new_similarity"))
    combined = old.unionByName(new, allowMissingColumns=True)
    # A new edge sorts just before any matching old edges. Forward-fill its similarity into them, then drop it.
    item_window = Window.partitionBy("item_id").orderBy(
        "neighbor_id", F.desc_nulls_last("new_similarity")
    )
    running_window = item_window.rowsBetween(Window.unboundedPreceding, 0)
    is_new = F.isnotnull("new_similarity")
    has_new = F.last(F.when(is_new, F.col("neighbor_id")), ignorenulls=True).over(
        running_window
    ) == F.col("neighbor_id")
    merge_cols = {
        "new_similarity": F.when(
            has_new, F.last("new_similarity", ignorenulls=True).over(running_window)
        ),
        "replaced": is_new
        & F.lead("neighbor_id").over(item_window).eqNullSafe(F.col("neighbor_id")),
    }
    return combined.withColumns(merge_cols).filter("NOT replaced").drop("replaced")


def _compare_list_entries(lists: DataFrame) -> DataFrame:
    """Return one row per neighbour in ``old`` or ``neighbors``, with both similarities. Requires no shuffle."""
    similarity_map = F.map_zip_with(
        F.map_from_entries("old"),
        F.map_from_entries("neighbors"),
        lambda _, old, new: F.struct(
            old.alias("old_similarity"), new.alias("new_similarity")
        ),
    )
    return lists.select(
        "item_id", F.explode(similarity_map).alias("neighbor_id", "both")
    ).select(*EDGE_KEYS, "both.*")


def find_changed_edges(changed_lists: DataFrame) -> DataFrame:
    """Return the edges from ``find_changed_lists`` that were ``added``, ``removed`` or ``changed`` in similarity."""
    old = F.col("old_similarity")
    new = F.col("new_similarity")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        _compare_list_entries(changed_lists)
        .filter(~old.eqNullSafe(new))
        .select(*EDGE_KEYS, change_type.alias("change"), old, new)
    )
