"""Self-join texts on the Jaccard similarity of their word shingles.

1. Exact duplicates collapse into one node, so any number of copies costs the same as one text.
2. Nodes that share a MinHash band share a bucket. A hot bucket is split into blocks, and each
   pair of blocks forms a tile: a bounded unit of work that can run in any task.
3. A tile tests only pairs that share no earlier band, so every pair is tested exactly once. It
   reads only signatures, and the Bayesian test prunes nearly all false positives in its first step.
4. Only nodes with a remaining candidate pair are joined to their texts for exact verification.
5. Tiles return link counts and a spanning forest, whose connected components are the duplicate
   classes.

Pairs are never materialized as rows, and no bucket is capped. Nodes that share hot buckets across
many bands form a dense cluster (``crowd``), whose pairs are excluded from those buckets and handled
in one dedicated bucket. Jaccard distance is a metric, so all members within half the maximum
distance of the cluster's pivot are linked to each other. Links within this core are counted without
any pairwise comparison.
"""

from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotgrid.llm.jaccard_tiles import (
    TILE_KEY,
    TILE_SORT_KEY,
    compute_match_matrix,
    prune,
    sign,
    verify,
)
from slotgrid.llm.minhash import SimilarityConfig
from slotgrid.llm.salting import join_group_aggregates
from slotgrid.llm.words import content_digest
from slotgrid.operators.components import connected_components
from slotgrid.operators.joins import broadcast_if_small, lookup_join
from slotgrid.storage.scratch import materialize

# Target number of texts per block; a block holds fewer if they would exceed ``BLOCK_WORDS``.
BLOCK_TEXTS = 512
BLOCK_WORDS = 1_000_000

# A dense cluster's id must be the smallest node in at least this many of each member's hot buckets.
_MIN_HOT_BUCKETS = 3

_CANDIDATES_SCHEMA = (
    "bucket long, low_block int, high_block int, block int, node long, partners binary"
)


@dataclass(frozen=True)
class JaccardJoinResult:
    """The result of ``jaccard_join``."""

    _docs: DataFrame
    _rows: DataFrame
    _texts: DataFrame

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``class_id`` and ``n_links`` for each input row.

        A class is a connected component of links, identified by its smallest ``doc_id``.
        ``n_links`` counts the other rows linked to this one, including its exact duplicates.
        """
        text_classes = self._texts.select("digest", "class_id", "n_links")
        rows = join_group_aggregates(
            self._rows,
            "digest",
            spread_by="doc_id",
            refine=lambda keys: keys.join(text_classes, "digest"),
        )
        return rows.select("doc_id", "class_id", "n_links")

    def representatives(self) -> DataFrame:
        """Return the row with the smallest ``doc_id`` in each class, with all its columns."""
        rows = self._docs.select(
            content_digest().alias("digest"), F.struct("*").alias("doc")
        )
        first_doc = F.min_by("doc", F.struct(F.isnull("doc.doc_id"), "doc.doc_id"))
        deduplicated = rows.groupBy("digest").agg(first_doc.alias("doc"))
        return deduplicated.join(
            self._texts.where("NOT leads"), "digest", "anti"
        ).select("doc.*")


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = BLOCK_TEXTS,
) -> JaccardJoinResult:
    """Link the rows of ``docs`` whose full texts meet the ``similarity`` threshold.

    Every link is exact. The false negative rate is at most ``similarity.miss_probability()``.

    Words are compared exactly. A text shorter than a shingle becomes one shingle of all its words,
    so null, empty and blank texts match only each other. The threshold is inclusive. Repeated rows
    count as exact duplicates. Rows with a null ``doc_id`` are included, but a ``class_id`` is null
    only if every id in the class is null. Other columns are ignored, and empty input produces no
    rows.
    """
    rows = docs.select(
        F.col("doc_id").cast("long"), content_digest().alias("digest"), "text"
    )
    signatures = rows.mapInArrow(
        partial(sign, similarity=similarity),
        "doc_id long, digest binary, n_words long, signature binary",
    )
    signatures = materialize(
        signatures.withColumn("node", F.monotonically_increasing_id())
    )
    nodes = materialize(
        signatures.groupBy("digest", "n_words", "signature").agg(
            F.min("node").alias("node"),
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
        )
    )
    texts = rows.drop("doc_id").dropDuplicates(["digest"])
    entries = materialize(_find_shared_buckets(nodes, similarity, block_texts))
    clusters = _find_dense_clusters(entries, nodes, texts, similarity)
    tiles = _tiles(entries, clusters, nodes, block_texts)
    candidates = _partition_by_tile(tiles).mapInArrow(
        partial(prune, similarity=similarity), _CANDIDATES_SCHEMA
    )
    candidates = lookup_join(
        candidates, nodes.select("node", "digest", "copies"), "node"
    )
    verified = _partition_by_tile(
        candidates.join(texts, "digest", "left").drop("digest")
    ).mapInArrow(partial(verify, similarity=similarity), "a long, b long, n_links long")
    links = materialize(verified.union(_count_core_links(clusters)))
    return JaccardJoinResult(
        docs,
        signatures.select("doc_id", "digest"),
        _assign_duplicate_classes(nodes, links),
    )


def _find_shared_buckets(
    nodes: DataFrame, similarity: SimilarityConfig, block_texts: int
) -> DataFrame:
    """Return one row per ``node`` and shared ``bucket``.

    For hot buckets, ``crowd`` holds the smallest node as a candidate cluster id.
    """
    width, band = similarity.band_rows, F.col("band")
    bands = nodes.withColumn("band", F.explode(F.lit(list(range(similarity.bands)))))
    band_values = F.conv(
        F.hex(F.substring("signature", band * width + 1, width)), 16, 10
    ).cast("long")
    # A long text counts as several ordinary texts toward the block size.
    weight = F.greatest(F.ceil(F.col("n_words") * block_texts / BLOCK_WORDS), F.lit(1))
    entries = bands.select(
        (F.shiftleft(band.cast("long"), 8 * width) + band_values).alias("bucket"),
        "node",
        F.least(weight, F.lit(block_texts)).alias("weight"),
    )
    # Spark's size estimate ignores the explode into bands, so prevent a broadcast join.
    return join_group_aggregates(
        entries.hint("merge"),
        "bucket",
        F.count("*").alias("size"),
        F.when(F.sum("weight") > block_texts, F.min("node")).alias("crowd"),
        spread_by="node",
        refine=lambda buckets: buckets.where("size > 1").drop("size"),
    )


def _find_dense_clusters(
    entries: DataFrame, nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each clustered ``node``, its ``pivot``, and whether it is verified as ``in_core``.

    The pivot is the most representative member: the one in the most hot buckets. Cluster assignment
    affects only performance, never the result.
    """
    votes = (
        entries.dropna()
        .groupBy("node", "weight", "crowd")
        .agg(F.count("*").alias("votes"))
    )
    assignments = votes.groupBy("node", "weight").agg(
        F.max(F.struct("votes", "crowd")).alias("favourite"),
        F.sum("votes").alias("buckets"),
    )
    assignments = assignments.where(F.col("favourite.votes") >= _MIN_HOT_BUCKETS).join(
        nodes, "node"
    )
    members = materialize(
        assignments.select(
            "node", "weight", "favourite.crowd", "buckets", "digest", "copies"
        )
    )
    if members.isEmpty():
        return members.selectExpr("*", "node AS pivot", "false AS in_core").where(
            "false"
        )
    member_texts = texts.join(
        broadcast_if_small(members.select("digest")), "digest", "semi"
    )
    members_with_text = materialize(members.join(member_texts, "digest"))
    pivots = members_with_text.selectExpr("node AS pivot", "text AS pivot_text")
    members_with_pivot = join_group_aggregates(
        members_with_text,
        "crowd",
        F.max(F.struct("buckets", "copies", "node"))["node"].alias("pivot"),
        spread_by="node",
        refine=lambda crowds: crowds.join(pivots, "pivot"),
    )
    core_similarity = replace(similarity, threshold=(1 + similarity.threshold) / 2)

    @F.arrow_udf("boolean")
    def in_core(pairs: pa.Array) -> pa.Array:
        return pa.array(
            [
                bool(compute_match_matrix(pair.values, core_similarity)[0, 1])
                for pair in pairs
            ],
            pa.bool_(),
        )

    is_core = in_core(F.array("text", "pivot_text")).alias("in_core")
    return materialize(
        members_with_pivot.select("node", "weight", "pivot", "copies", is_core)
    )


def _count_core_links(crowds: DataFrame) -> DataFrame:
    core_size = F.sum("copies").alias("size")
    cores = join_group_aggregates(
        crowds.where("in_core"), "pivot", core_size, spread_by="node"
    )
    return cores.select("node", "pivot", F.col("size") - F.col("copies"))


def _tiles(
    entries: DataFrame, crowds: DataFrame, nodes: DataFrame, block_texts: int
) -> DataFrame:
    """Replicate each node and its signature to every tile in which it has pairs to test.

    A ``party`` is a group whose internal pairs are handled elsewhere: a dense cluster in a band
    bucket, or the cluster's core in its dedicated bucket. The largest such group in a bucket gets
    separate blocks that are not paired with each other.
    """

    def count_blocks(weight: Column) -> Column:
        return F.ceil(weight / block_texts).cast("int")

    pivot = F.col("pivot")
    node_clusters = crowds.select("node", pivot.alias("party"))
    band_entries = lookup_join(entries.drop("crowd"), node_clusters, "node", "left")
    core_group = F.when(F.col("in_core"), pivot).alias("party")
    cluster_entries = crowds.select(
        (-1 - pivot).alias("bucket"), "node", "weight", core_group
    )
    members = materialize(band_entries.unionByName(cluster_entries))
    group_weights = members.groupBy("bucket", "party").agg(
        F.sum("weight").alias("weight")
    )
    largest_group = F.max(F.when(F.isnotnull("party"), F.struct("weight", "party")))
    layouts = group_weights.groupBy("bucket").agg(
        largest_group["party"].alias("largest"),
        count_blocks(F.sum("weight") - F.zeroifnull(largest_group["weight"])).alias(
            "outer"
        ),
        count_blocks(F.zeroifnull(largest_group["weight"])).alias("inner"),
    )
    layouts, outer, inner = (
        layouts.where(F.col("outer") > 0),
        F.col("outer"),
        F.col("inner"),
    )
    members_with_layout = join_group_aggregates(
        members,
        "bucket",
        spread_by="node",
        refine=lambda keys: keys.join(layouts, "bucket"),
    )
    is_inner = F.col("party") == F.col("largest")
    salt = F.hash("node", "bucket")
    paired_blocks = F.when(is_inner, outer).otherwise(outer + inner)
    replicated = lookup_join(
        members_with_layout, nodes.select("node", "signature"), "node"
    ).select(
        "*",
        F.when(is_inner, outer + F.pmod(salt, inner))
        .otherwise(F.pmod(salt, outer))
        .alias("block"),
        F.explode(F.sequence(F.lit(0), paired_blocks - 1)).alias("other"),
    )
    tile_columns = {
        "low_block": F.least("block", "other"),
        "high_block": F.greatest("block", "other"),
    }
    return replicated.withColumns(tile_columns).select(
        *TILE_KEY, *TILE_SORT_KEY, "party", "signature"
    )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition(*TILE_KEY).sortWithinPartitions(*TILE_KEY, *TILE_SORT_KEY)


def _assign_duplicate_classes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``class_id`` and ``n_links`` per ``digest``; ``leads`` flags class representatives."""
    degrees = links.groupBy(F.col("a").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    components = connected_components(degrees.select("node"), links.select("a", "b"))
    linked_nodes = degrees.join(components, "node")
    texts = nodes.join(linked_nodes, "node", "left").select(
        "digest",
        F.coalesce("component", "node").alias("component"),
        (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
        F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "digest").alias(
            "rank"
        ),
    )
    with_representative = join_group_aggregates(
        materialize(texts),
        "component",
        F.min("rank").alias("leader"),
        spread_by="digest",
    )
    is_representative = (F.col("digest") == F.col("leader.digest")).alias("leads")
    return with_representative.select(
        "digest", F.col("leader.doc_id").alias("class_id"), "n_links", is_representative
    )
