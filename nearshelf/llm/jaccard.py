"""Exact Jaccard similarity self-join on word shingles, using a grouped prefix join (Bouros et al., 2012).

Under a global shingle ordering, two sets that meet the threshold must share a shingle in their prefixes. Documents
are grouped by set size and prefix. The prefix, length and positional filters are applied to pairs of groups, and only
the remaining candidate groups are expanded and their members verified.

Shingles unique to one document sort first and cannot match, so only their count matters. Documents that differ only
in those shingles, including exact duplicates, are collapsed into one *variant* and verified once.

In a very large family of near-duplicates, almost every pair passes the filters. Such families are pre-clustered in
linear time, and the join skips pairs within the same *cluster*. When counting links, a cluster is a clique: members
so close to the family's consensus that every pair must match. Otherwise it is a connected component of the matches
found within blocks.
"""

from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearshelf.functions.arrays import let
from nearshelf.functions.numbers import as_long
from nearshelf.llm import linking
from nearshelf.llm.batches import unique_column_name
from nearshelf.llm.linking import NO_CLUSTER, Rows
from nearshelf.llm.ragged import distinct, parent_indices
from nearshelf.llm.shingles import HASH_BITS, shared_shingles
from nearshelf.operators.ordering import top_per_group
from nearshelf.operators.skew import NARROW_ROW_BYTES, block_count, get_block_id, lookup
from nearshelf.sources.scratch import materialize, materialize_as_table

# Each variant adds 1 to a tile's load, plus 1 per this many shared shingles.
_SHINGLES_PER_LOAD = 1024

# Large groups are split into units, sized so that this many fit in a block.
_UNITS_PER_BLOCK = 8

# Number of hubs: the most representative members of a large family, replicated to each of its blocks.
_HUBS = 8

# Maximum number of shingles per matrix multiplication.
_STRIP_WIDTH = 8192

_MEMBER_COLUMNS = ["node", "weight", "cluster", "unit", "block", "n_shingles", "shared"]


def near_copies(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    tile_rows: int = 256,
) -> DataFrame:
    """Find near-duplicate documents by exact Jaccard similarity.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id``, and ``is_linked`` or ``n_links``.

    Each document is a set of distinct ``width``-word shingles, or a single shingle if it has fewer words. Words are
    split on ASCII whitespace, and A-Z is lowercased. Two rows are linked if their intersection is at least
    ``threshold`` times their union, in integer arithmetic. ``component_id`` is the smallest id in the connected
    component. With ``count_links``, each family member too far from the consensus is compared with all the others.
    ``tile_rows`` sets the tile size and does not affect the result.

    Rows with a null, empty or blank text or a null id are never linked. Duplicate rows link to each other like any
    other exact duplicates. Other columns are ignored.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    least = Fraction(threshold).limit_denominator(10**6)
    shingle_sets = materialize(
        _with_variant(shared_shingles(docs, width), least), release_shuffles=True
    )
    variants = materialize_as_table(_build_variants(shingle_sets, least))
    if (members := _large_families(variants, tile_rows)) is None:
        matches = _grouped_join(
            variants.withColumn("cluster", F.lit(NO_CLUSTER)), least, tile_rows
        )
    else:
        family_matches = (
            _find_cliques(variants, members, least)
            if count_links
            else _connect_families(members, least, tile_rows)
        )
        clusters = (
            family_matches.select("node", "root")
            if count_links
            else linking.find_component_roots(family_matches)
        )
        clustered = lookup(variants, clusters.toDF("node", "cluster"), "node", "left")
        matches = _grouped_join(
            clustered.fillna({"cluster": NO_CLUSTER}), least, tile_rows
        ).union(family_matches)

    doc_rows = shingle_sets.select("doc_id", "n_shingles", "variant")
    with_node_ids = lookup(
        doc_rows.filter(F.isnotnull("variant")),
        variants.select("variant", "node"),
        "variant",
    )
    doc_rows = with_node_ids.unionByName(
        doc_rows.filter(F.isnull("variant")), allowMissingColumns=True
    )
    labelled = linking.assign_components(
        doc_rows.drop("variant"), "doc_id", variants, matches
    )
    link_col = (
        F.col("n_links") if count_links else (F.col("n_links") > 0).alias("is_linked")
    )
    return labelled.select("doc_id", "n_shingles", "component_id", link_col)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep unlinked documents and the document with the smallest id in each component, preserving all columns.

    Filtering is by id: an id is kept if any of its rows is, and its rows are then deduplicated by text. Rows with a
    null id are always kept.
    """
    canonical_col = unique_column_name(docs, "leads")
    by_id = (
        near_copies(docs, width, threshold)
        .filter(F.isnotnull("doc_id"))
        .groupBy("doc_id")
    )
    is_canonical = F.bool_or(F.col("doc_id") == F.col("component_id")).alias(
        canonical_col
    )
    linked = materialize(
        by_id.agg(is_canonical, F.bool_or("is_linked").alias("linked"))
        .filter("linked")
        .drop("linked")
    )
    flagged = lookup(
        docs, linked, "doc_id", "left", other_bytes=linked.count() * NARROW_ROW_BYTES
    )
    canonical_docs = flagged.filter(F.col(canonical_col)).dropDuplicates(
        ["doc_id", "text"]
    )
    return docs.limit(0).unionByName(
        flagged.filter(F.isnull(canonical_col))
        .union(canonical_docs)
        .drop(canonical_col)
    )


def _prefix_length(least: Fraction) -> Column:
    """Return the number of shared shingles in a set's prefix: shared count - minimum overlap + 1."""
    min_overlap = F.expr(
        f"(n_shingles * {least.numerator} + {least.denominator - 1}) div {least.denominator}"
    )
    return (F.size("shared") - min_overlap + 1).cast("int")


def _digest(tokens_col: str) -> Column:
    """Return a 128-bit hash of the set size and a token array."""
    return F.struct(
        *(
            F.xxhash64(F.lit(half), "n_shingles", tokens_col).alias(half)
            for half in ("head", "tail")
        )
    )


def _with_variant(shingle_sets: DataFrame, least: Fraction) -> DataFrame:
    """Add the ``variant`` key. Documents with no shared shingle in their prefix cannot match and get null."""
    is_candidate = (
        F.isnotnull("doc_id") & (F.col("n_shingles") > 0) & (_prefix_length(least) > 0)
    )
    return shingle_sets.withColumns(
        {
            "variant": F.when(is_candidate, _digest("shared")),
            "shared": F.when(is_candidate, F.col("shared")),
        }
    )


def _build_variants(shingle_sets: DataFrame, least: Fraction) -> DataFrame:
    """Aggregate documents into one row per variant.

    A variant's family keys are its minimum and maximum hash after the prefix, which most near-duplicates share.
    """
    variants = (
        shingle_sets.filter(F.isnotnull("variant"))
        .groupBy("variant", "n_shingles")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("weight"),
            F.first("shared").alias("shared"),
        )
    )
    overlap = F.size("shared").cast("long")
    prefix_len = _prefix_length(least)
    hashes = F.transform(
        F.slice("shared", prefix_len, F.size("shared")),
        lambda token: F.shiftleft(token, 64 - HASH_BITS),
    )
    total_frequency = F.aggregate(
        "shared", as_long(0), lambda acc, token: acc + F.shiftright(token, HASH_BITS)
    )
    columns = {
        "node": F.monotonically_increasing_id(),
        "inner_links": F.when(
            _meets_threshold(least, overlap, 2 * F.col("n_shingles")),
            F.col("weight") - 1,
        ).otherwise(0),
        "prefix": F.slice("shared", 1, prefix_len),
        "n_shared": overlap,
        "families": let(
            hashes,
            lambda values: F.array_distinct(
                F.array(F.array_min(values), F.array_max(values))
            ),
        ),
        "typicality": total_frequency / F.col("n_shingles"),
    }
    return variants.withColumns(columns).withColumn("group", _digest("prefix"))


def _estimate_load() -> Column:
    return 1 + F.col("n_shared") / _SHINGLES_PER_LOAD


def _large_families(variants: DataFrame, tile_rows: int) -> DataFrame | None:
    """Return one row per variant and ``family`` for families spanning multiple blocks, or None if there are none."""
    members = variants.withColumns(
        {"family": F.explode("families"), "unit": F.col("node")}
    )
    loads = members.groupBy("family").agg(
        F.sum(_estimate_load()).alias("family_load"), F.count("*").alias("family_size")
    )
    large_families = materialize(loads.filter(F.col("family_load") > tile_rows))
    if not (n_families := large_families.count()):
        return None
    return lookup(
        members, large_families, "family", other_bytes=n_families * NARROW_ROW_BYTES
    )


def _find_cliques(
    variants: DataFrame, members: DataFrame, least: Fraction
) -> DataFrame:
    """Return match results for family members guaranteed to match each other, without pairwise comparison.

    The consensus is the set of shingles present in a majority of members, so it is at most twice their mean size.
    Two members containing ``a`` and ``b`` of its ``c`` shingles share at least ``a + b - c``. This lower bound meets
    the threshold for a pair if it does so for each member paired with itself.
    """
    votes = members.select(
        "family", "family_size", F.explode("shared").alias("shingle")
    )
    majority = (
        votes.groupBy(votes.columns)
        .count()
        .filter(2 * F.col("count") > F.col("family_size"))
    )
    consensus = majority.groupBy("family").agg(
        F.collect_list("shingle").alias("consensus")
    )
    min_overlap = 2 * as_long(
        F.size(F.array_intersect("shared", "consensus"))
    ) - F.size("consensus")
    candidates = lookup(
        _related_families(members).join(variants, "node"), consensus, "family"
    )
    clique_members = candidates.filter(
        _meets_threshold(least, min_overlap, 2 * F.col("n_shingles"))
    )

    largest_family = F.max_by("family", F.struct("family_size", "family")).alias(
        "family"
    )
    cliques = materialize(
        clique_members.groupBy("node", "weight").agg(largest_family),
        release_shuffles=True,
    )
    totals = cliques.groupBy("family").agg(
        F.min("node").alias("root"), F.sum("weight").alias("total")
    )
    links = (F.col("total") - F.col("weight")).alias("links")
    return materialize_as_table(
        lookup(cliques, totals, "family").select("node", "root", links)
    )


def _related_families(members: DataFrame) -> DataFrame:
    """Map each ``node`` to its own families and the largest family each reaches in two hops via shared members.

    Near-duplicates missing the original's minimum or maximum hash form secondary families. The first hop goes from
    those to one of the original's two families, and the second to the larger of the two.
    """
    memberships = materialize(
        members.select("node", F.struct("family_size", "family").alias("own"))
    )
    by_node = memberships.groupBy("node").agg(
        F.collect_list("own").alias("both"), F.max("own").alias("via")
    )
    hops = (
        by_node.select(F.explode("both").alias("own"), "via")
        .groupBy("own")
        .agg(F.max("via").alias("via"))
    )
    two_hop_families = lookup(
        memberships, lookup(hops, hops.toDF("via", "leader"), "via"), "own"
    )
    return (
        memberships.union(two_hop_families.select("node", "leader"))
        .distinct()
        .select("node", "own.*")
    )


def _connect_families(members: DataFrame, least: Fraction, tile_rows: int) -> DataFrame:
    """Find matches within each block of a family, replicating the family's hubs to every block."""
    hubs = top_per_group(
        members, ["family"], [F.desc("typicality"), "node"], _HUBS
    ).drop("rank")
    replicated_hubs = hubs.withColumn(
        "part",
        F.explode(F.sequence(F.lit(0), block_count("family_load", tile_rows) - 1)),
    )
    salt = get_block_id("node", "family_load", tile_rows)
    salted = members.withColumn("part", salt).unionByName(
        replicated_hubs.filter(F.col("part") != salt)
    )
    blocks = salted.withColumns(
        {"block": F.xxhash64("family", "part"), "cluster": F.lit(NO_CLUSTER)}
    )
    return linking.verify(blocks.select(*_MEMBER_COLUMNS), None, partial(_links, least))


def _grouped_join(variants: DataFrame, least: Fraction, tile_rows: int) -> DataFrame:
    """Find matches among all pairs of variants, skipping pairs in the same ``cluster``."""
    unit_load = max(tile_rows // _UNITS_PER_BLOCK, 1)
    group_keys = ["group", "cluster"]

    def with_unit_and_block(df: DataFrame, part: Column) -> DataFrame:
        units = df.withColumn("part", part).withColumn(
            "unit", F.xxhash64(*group_keys, "part")
        )
        return units.withColumn(
            "block", linking.assign_family_block("family", "family_load", tile_rows)
        )

    groups = materialize_as_table(_assign_blocks(variants))
    units = with_unit_and_block(
        groups,
        F.explode(F.sequence(F.lit(0), block_count("group_load", unit_load) - 1)),
    )
    unclustered = units.filter(
        (F.col("variants") > 1) & (F.col("cluster") == NO_CLUSTER)
    )
    self_routes = unclustered.select("unit", F.col("block").alias("partner_block"))
    routes = linking.screen_candidate_pairs(
        _prefix_entries(units, least), partial(_may_link, least), tile_rows
    ).union(self_routes)

    members = lookup(
        variants,
        groups.select(*group_keys, "group_load", "family", "family_load"),
        group_keys,
    )
    members = with_unit_and_block(
        members, get_block_id("node", "group_load", unit_load)
    )
    return linking.verify(
        members.select(*_MEMBER_COLUMNS), routes, partial(_links, least)
    )


def _assign_blocks(variants: DataFrame) -> DataFrame:
    """Aggregate variants into groups, with the family key and load used for block assignment.

    Each cluster gets its own blocks, so that the few unclustered members of its family are co-located.
    """
    groups = variants.groupBy("group", "cluster", "n_shingles", "n_shared").agg(
        F.first("prefix").alias("prefix"),
        F.xxhash64(F.min(F.col("families")[0]), "cluster").alias("family"),
        F.count("*").alias("variants"),
        F.sum(_estimate_load()).alias("group_load"),
    )
    return lookup(
        groups,
        groups.groupBy("family").agg(F.sum("group_load").alias("family_load")),
        "family",
    )


def _prefix_entries(units: DataFrame, least: Fraction) -> DataFrame:
    """Build the prefix index: one entry per unit and prefix shingle, with the previous shingle and remaining count.

    A pair only needs screening at its first common shingle. If all entries for a shingle have the same previous
    shingle, every pair has already been screened and the bucket is pruned. Entries with too few remaining shingles
    to match even the smallest set in their bucket are also pruned.
    """
    exploded = units.select("*", F.posexplode("prefix").alias("place", "bucket"))
    previous = F.coalesce(F.get("prefix", F.col("place") - 1), "unit").alias("previous")
    remaining = (F.col("n_shared") - F.col("place")).alias("remaining")
    entries = exploded.select(
        "bucket", "unit", "block", "cluster", "n_shingles", previous, remaining
    )

    buckets = linking.bucket_sizes(
        entries,
        smallest="n_shingles",
        least="previous",
        inverted=F.bitwise_not("previous"),
    )
    candidate_buckets = buckets.filter(
        F.col("least") != F.bitwise_not("inverted")
    ).drop("least", "inverted")
    is_candidate = _meets_threshold(
        least, F.col("remaining"), F.col("n_shingles") + F.col("smallest")
    )
    return (
        lookup(entries, candidate_buckets, "bucket")
        .filter(is_candidate)
        .drop("smallest")
    )


def _meets_threshold(least: Fraction, overlap, total_size):
    return overlap * least.denominator >= (total_size - overlap) * least.numerator


def _may_link(least: Fraction, left: Rows, right: Rows) -> np.ndarray:
    """Apply the positional filter: overlap is bounded by the shorter suffix from the first common shingle."""
    max_overlap = np.minimum.outer(left["remaining"], right["remaining"])
    is_first_common = np.not_equal.outer(left["previous"], right["previous"])
    return is_first_common & _meets_threshold(
        least, max_overlap, np.add.outer(left["n_shingles"], right["n_shingles"])
    )


def _links(least: Fraction, left: Rows, right: Rows) -> np.ndarray:
    overlaps = _intersection_sizes(left["shared"], right["shared"])
    return _meets_threshold(
        least, overlaps, np.add.outer(left["n_shingles"], right["n_shingles"])
    )


def _intersection_sizes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices over the common tokens, in chunks."""
    tokens = [np.concatenate(side) for side in (left, right)]
    common = np.intersect1d(*map(distinct, tokens), assume_unique=True)
    sparse_matrices = []
    for side, flat_tokens in zip((left, right), tokens):
        columns = np.searchsorted(common, flat_tokens)
        is_common = np.append(common, -1)[columns] == flat_tokens
        sparse_matrices.append(
            (
                len(side),
                parent_indices(np.fromiter(map(len, side), int))[is_common],
                columns[is_common],
            )
        )

    def densify_chunk(
        start: int, n_rows: int, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        matrix = np.zeros((n_rows, min(_STRIP_WIDTH, len(common) - start)), np.float32)
        in_chunk = (columns >= start) & (columns < start + _STRIP_WIDTH)
        matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        return matrix

    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _STRIP_WIDTH):
        sizes += (
            densify_chunk(start, *sparse_matrices[0])
            @ densify_chunk(start, *sparse_matrices[1]).T
        ).astype(np.int64)
    return sizes
