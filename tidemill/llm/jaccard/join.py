"""Groups documents whose shingle sets are similar, directly or transitively.

Pairs are found with one R-tree per *tile*, a size-bounded partition of the documents. This module
decides, without losing a pair, which documents need a tile and which tiles each has to probe:

1. Documents with identical sets are deduplicated, keeping the lowest id.
2. A document with too many unique shingles cannot be similar to any other, and is pruned.
3. Similar documents share one of their rarest few shingles, their *prefix*. Each document is
   assigned to a *leader*, the most typical document that shares a prefix shingle with it. Each
   leader's group is partitioned into tiles, each probed by its members and by the leader.
4. Where a prefix shingle still occurs in several clusters, all but the largest of them probe the
   other tiles that contain it. Probes are sent as count vectors first, and their shingles follow
   only where the tile's tree returns a candidate pair to verify.

The cost of a large group of near-duplicates is therefore linear in its size. Comparing count
vectors remains quadratic for documents that all share rare shingles but miss the threshold.
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.corpus import semi_join, row_key, anti_join
from tidemill.llm.jaccard.count_tree import meets_threshold
from tidemill.llm.jaccard.shingles import with_shingles
from tidemill.llm.jaccard.tiles import link_clusters, list_pairs, promising_visitors
from tidemill.operators.aggregates import count_by_key
from tidemill.operators.components import connected_components
from tidemill.operators.joins import lookup, lookup_size_aware
from tidemill.workspace import materialize, stash, working_folder

TILE_SHINGLES = 2**20

# Fixed cost added to each document's shingle count, which also bounds tiles of short documents.
_DOCUMENT_OVERHEAD = 3072

# Step 2 samples this multiple of the fraction of a set that a similar set may lack.
_PREFILTER_MARGIN = 1.4


class SimilarPairs(NamedTuple):
    """``pairs`` link representatives: ``doc_id_a`` < ``doc_id_b``, ``intersection``, ``union``.

    ``membership`` maps each ``doc_id`` to its ``representative_id``, the lowest id with its set.
    """

    pairs: DataFrame
    membership: DataFrame

    def link_counts(self) -> DataFrame:
        """Return ``membership`` with ``n_links``, the number of other documents similar to each.

        Exact duplicates count as links, computed from group sizes without enumerating their pairs.
        """
        key = "representative_id"
        group_sizes = materialize(count_by_key(self.membership, [key], "copies"))
        edges = self.pairs.select("doc_id_a", "doc_id_b")
        symmetric_edges = edges.union(edges.select("doc_id_b", "doc_id_a")).toDF(
            "neighbour", key
        )
        neighbour_sizes = lookup(symmetric_edges, group_sizes, key, "inner").select(
            "neighbour", "copies"
        )
        totals = (
            group_sizes.union(neighbour_sizes)
            .groupBy(key)
            .agg((F.sum("copies") - 1).alias("n_links"))
        )
        return lookup(self.membership, totals, key, "inner").select(
            "doc_id", key, "n_links"
        )


def near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, its component's lowest id.

    Two documents are linked when their sets of ``width``-word shingles have a Jaccard similarity of
    at least ``threshold``. The result is exact, barring collisions among 64-bit shingle hashes.

    A null or blank text has an empty set and matches nothing. Rows with a null id are excluded.
    The ``n_rows`` rows that share an id are deduplicated to the one with the highest ``key``. Texts
    are never truncated, an empty table yields no rows, and extra columns are ignored.
    """
    min_similarity = _to_fraction(threshold)
    with working_folder(docs.sparkSession) as work_dir:
        documents, sets, assignments = _prepare_join_inputs(
            docs, width, min_similarity, tile_shingles, work_dir
        )
        components = connected_components(
            _links(sets, assignments, min_similarity, tile_shingles, work_dir)
        )
        grouped = lookup(
            documents, components.toDF("original", "component"), "original"
        )
        component = F.coalesce("component", "original").alias("component_id")
        return materialize(
            grouped.select(
                "doc_id", F.col("size").alias("n_shingles"), component, "n_rows", "key"
            )
        )


def similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> SimilarPairs:
    """Return all similar pairs of distinct shingle sets, and each document's representative.

    Edge cases are handled as in :func:`near_duplicate_groups`. The number of pairs is quadratic in
    the size of a near-duplicate group, so prefer the groups unless you need the pairs.
    """
    min_similarity = _to_fraction(threshold)
    with working_folder(docs.sparkSession) as work_dir:
        documents, sets, assignments = _prepare_join_inputs(
            docs, width, min_similarity, tile_shingles, work_dir
        )
        singletons = assignments.select(
            "doc_id", "tile", F.col("doc_id").alias("cluster")
        )
        members = lookup_size_aware(sets, singletons, "doc_id", "inner")
        intra_tile_pairs = list_pairs(members, members.filter("false"), min_similarity)
        cross_tile_pairs = list_pairs(
            *_plan_tile_probes(members, min_similarity, tile_shingles, work_dir),
            min_similarity,
        )
        membership = documents.select(
            "doc_id", F.col("original").alias("representative_id")
        )
        return SimilarPairs(
            materialize(intra_tile_pairs.union(cross_tile_pairs).distinct()),
            materialize(membership),
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the lowest id in each group, with all columns. Null-id rows are kept."""
    groups = near_duplicate_groups(docs, width, threshold)
    is_representative = F.col("doc_id") == F.col("component_id")
    has_duplicate_id = F.col("n_rows") > 1
    excluded_ids = groups.filter(~is_representative | has_duplicate_id).select("doc_id")
    unique_docs = anti_join(docs, F.col("doc_id").cast("long"), excluded_ids)
    return _union_deduplicated(
        unique_docs, docs, groups.filter(is_representative & has_duplicate_id)
    )


def _union_deduplicated(
    unique_docs: DataFrame, docs: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Append one row of ``docs`` per document in ``duplicates``. Only those rows are shuffled."""
    if duplicates.isEmpty():
        return unique_docs
    duplicate_rows = semi_join(docs, row_key("text"), duplicates.select("key"))
    return unique_docs.union(duplicate_rows.dropDuplicates(["doc_id"]))


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    return Fraction(threshold).limit_denominator(10**6)


def _prepare_join_inputs(
    docs: DataFrame, width: int, threshold: Fraction, tile_shingles: int, work_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all documents, the candidates' shingle sets and the candidates' tile assignments."""
    if width < 1:
        raise ValueError("A shingle needs at least one word.")
    rows = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), row_key("text").alias("key"), "text"
    )
    documents = _prefilter_documents(rows, width, threshold, work_dir)
    candidates = semi_join(
        rows, F.col("key"), documents.filter("is_open AND n_rows = 1").select("key")
    )
    candidates = _union_deduplicated(
        candidates, rows, documents.filter("is_open AND n_rows > 1")
    )
    sets = _shared_shingles(candidates.drop("key"), width, threshold, work_dir)
    return (
        documents,
        sets,
        materialize(_assign_tiles(_explode_prefixes(sets, threshold), tile_shingles)),
    )


def _prefilter_documents(
    rows: DataFrame, width: int, threshold: Fraction, work_dir: str
) -> DataFrame:
    """Return each document with its representative (``original``) and candidate flag (``is_open``).

    The same fixed range of hash values is sampled in every document. A sampled shingle that occurs
    only once is certainly unique, so the filter allows false positives but no false negatives.
    """
    with working_folder(rows.sparkSession) as temp_dir:
        sample_fraction = float(1 - threshold) * _PREFILTER_MARGIN
        sampled_sets = stash(with_shingles(rows, width, sample_fraction), temp_dir)
        doc_frequencies = (
            sampled_sets.select("doc_id", F.explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
        )
        unique_counts = count_by_key(
            doc_frequencies.filter("holders = 1"), ["doc_id"], "own"
        )
        max_key_row = F.max(F.struct("key", "size", "digest")).alias("row")
        documents = sampled_sets.groupBy("doc_id").agg(
            max_key_row, F.count("*").alias("n_rows")
        )
        documents = stash(
            documents.join(unique_counts, "doc_id", "left")
            .select("*", "row.*")
            .drop("row"),
            temp_dir,
        )

        size = F.col("size")
        representatives = (
            documents.filter(size > 0)
            .groupBy("digest")
            .agg(F.min("doc_id").alias("first"))
        )
        max_overlap = size - F.when(
            F.col("n_rows") == 1, F.zeroifnull("own")
        ).otherwise(0)
        is_candidate = F.expr("doc_id <=> first") & meets_threshold(
            max_overlap, size + max_overlap, threshold
        )
        flagged = lookup(documents, representatives, "digest").withColumns(
            {"original": F.coalesce("first", "doc_id"), "is_open": is_candidate}
        )
        return stash(flagged.drop("digest", "own", "first"), work_dir)


def _shared_shingles(
    rows: DataFrame, width: int, threshold: Fraction, work_dir: str
) -> DataFrame:
    """Return each document's shared ``shingles``, rarest first, dropping documents with too few."""
    with working_folder(rows.sparkSession) as temp_dir:
        sets = stash(with_shingles(rows, width).drop("digest"), temp_dir)
        postings = sets.select("doc_id", "size", F.explode("shingles").alias("shingle"))
        doc_frequencies = count_by_key(postings, ["shingle"], "holders").filter(
            "holders > 1"
        )
        by_frequency = F.sort_array(F.collect_list(F.struct("holders", "shingle")))
        shared_sets = (
            lookup(postings, doc_frequencies, "shingle", "inner")
            .groupBy("doc_id", "size")
            .agg(
                F.array_distinct(by_frequency["shingle"]).alias("shingles"),
                (F.sum("holders") / F.col("size")).alias("typicality"),
            )
        )
        n_shared = F.size("shingles").cast("long")
        return stash(
            shared_sets.filter(
                meets_threshold(n_shared, n_shared + F.col("size"), threshold)
            ),
            work_dir,
        )


def _explode_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per prefix ``shingle``; ``left`` counts the shingles from that position on."""
    n_shared = F.size("shingles").cast("long")
    min_overlap = F.expr(
        f"(size * {threshold.numerator} - 1) div {threshold.denominator} + 1"
    )
    prefix = F.slice("shingles", 1, (n_shared - min_overlap + 1).cast("int"))
    exploded = sets.select(
        "*", n_shared.alias("count"), F.posexplode(prefix).alias("rank", "shingle")
    )
    return exploded.withColumn("left", F.col("count") - F.col("rank")).drop(
        "shingles", "rank"
    )


def _links(
    sets: DataFrame,
    assignments: DataFrame,
    threshold: Fraction,
    tile_shingles: int,
    work_dir: str,
) -> DataFrame:
    """Return edges that yield the same connected components as the full set of similar pairs."""
    singletons = sets.withColumn("cluster", F.col("doc_id"))
    members = lookup_size_aware(
        singletons, assignments.drop("leader"), "doc_id", "inner"
    )
    leaders = assignments.select(F.col("leader").alias("doc_id"), "tile").distinct()
    local_edges = stash(
        link_clusters(members, leaders.join(singletons, "doc_id"), threshold), work_dir
    )

    cluster_labels = assignments.join(
        local_edges.toDF("doc_id", "cluster"), "doc_id", "left"
    )
    cluster_labels = materialize(
        cluster_labels.select(
            "doc_id", "tile", F.coalesce("cluster", "doc_id").alias("cluster")
        )
    )
    clustered = lookup_size_aware(sets, cluster_labels, "doc_id", "inner")
    build_side, probe_side = _plan_tile_probes(
        clustered, threshold, tile_shingles, work_dir
    )
    return local_edges.union(link_clusters(build_side, probe_side, threshold))


def _plan_tile_probes(
    members: DataFrame, threshold: Fraction, tile_shingles: int, work_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the build and probe sides of the cross-tile join, pruned by count vectors."""
    probes = materialize(
        _find_probe_tiles(_explode_prefixes(members, threshold), threshold, work_dir)
    )
    build_side, probe_side, salted_probes = _replicate_hot_tiles(
        members, probes, tile_shingles
    )
    candidates = salted_probes.join(
        promising_visitors(build_side, probe_side, threshold), ["tile", "doc_id"]
    )
    probes = materialize(
        candidates.select("doc_id", "count", F.col("original").alias("tile"))
    )
    return _replicate_hot_tiles(members, probes, tile_shingles)[:2]


def _replicate_hot_tiles(
    members: DataFrame, probes: DataFrame, tile_shingles: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Replicate heavily probed tiles and salt their probes across the replicas to reduce skew.

    Returns the build side, the probe side and the salted probes.
    """
    tile_sizes = members.groupBy("tile").agg(F.sum("size"), F.count("*"))
    tile_sizes = tile_sizes.toDF("tile", "tile_size", "tile_members")
    replica_counts = probes.groupBy("tile").agg(_tiles_needed(tile_shingles))
    replica_counts = materialize(replica_counts.join(tile_sizes, "tile"))
    replica_id = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    build_side = lookup_size_aware(members, replica_counts, "tile", "inner").withColumn(
        "copy", replica_id
    )
    salted_probes = lookup(probes, replica_counts, "tile", "inner").withColumn(
        "original", F.col("tile")
    )
    salted_probes = materialize(
        salted_probes.withColumn("tile", _salted_tile_id("tile")).drop("tiles")
    )
    probe_side = lookup_size_aware(
        members.drop("tile"), salted_probes, "doc_id", "inner"
    )
    return (
        build_side.withColumn("tile", F.xxhash64("tile", "copy")),
        probe_side,
        salted_probes,
    )


def _tiles_needed(tile_shingles: int) -> Column:
    return F.ceil(F.sum(F.col("count") + _DOCUMENT_OVERHEAD) / tile_shingles).alias(
        "tiles"
    )


def _salted_tile_id(group_col: str) -> Column:
    return F.xxhash64(group_col, F.pmod(F.xxhash64("doc_id"), "tiles")).alias("tile")


def _assign_tiles(prefixes: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign each document a ``leader`` and a ``tile``."""
    leaders = prefixes.groupBy("shingle").agg(
        F.max(F.struct("typicality", "doc_id")).alias("best")
    )
    doc_leaders = materialize(
        lookup(prefixes, leaders, "shingle", "inner")
        .groupBy("doc_id", "count")
        .agg(F.max("best")["doc_id"].alias("leader"))
    )
    tile_counts = doc_leaders.groupBy("leader").agg(_tiles_needed(tile_shingles))
    return lookup(doc_leaders, tile_counts, "leader", "inner").select(
        "doc_id", "leader", _salted_tile_id("leader")
    )


def _find_probe_tiles(
    prefixes: DataFrame, threshold: Fraction, work_dir: str
) -> DataFrame:
    """Find every ``tile``, other than its own, that each ``doc_id`` has to probe.

    The first shingle that a similar pair shares is in both prefixes, with enough shingles remaining
    in both for the required overlap. At most one of the two is in that shingle's largest cluster.
    """
    largest_clusters = (
        count_by_key(prefixes, ["shingle", "cluster"], "holders")
        .groupBy("shingle")
        .agg(
            F.max(F.struct("holders", "cluster"))["cluster"].alias("largest"),
            F.count("*").alias("n"),
        )
    )
    cross_cluster_prefixes = stash(
        lookup(prefixes, largest_clusters.filter("n > 1"), "shingle", "inner"), work_dir
    )
    tile_stats = cross_cluster_prefixes.groupBy("shingle", "tile").agg(
        F.when(F.min("cluster") == F.max("cluster"), F.min("cluster")).alias(
            "only_cluster"
        ),
        F.max("left").alias("most_left"),
        F.min("size").alias("least_size"),
    )
    probe_prefixes = cross_cluster_prefixes.filter(
        "cluster != largest"
    ).withColumnRenamed("tile", "home")
    is_candidate = meets_threshold(
        F.least("left", "most_left"), F.col("size") + F.col("least_size"), threshold
    )
    return (
        lookup(probe_prefixes, tile_stats, "shingle", "inner")
        .filter(F.expr("tile != home AND NOT cluster <=> only_cluster") & is_candidate)
        .select("doc_id", "count", "tile")
        .distinct()
    )
