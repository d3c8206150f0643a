"""Connected components by iterative graph contraction.

In each step, every task collapses its local edges into stars, each node picks the star centre with
the lowest random priority as its leader, and the graph is contracted to the edges between leaders.
The expected number of steps is logarithmic in the node count, even for long chains (Bögeholz,
Brand and Todor, "In-database connected component analysis", 2020). No step collects a node's
adjacency list, so high-degree nodes do not become a bottleneck.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotgrid.operators.batches import iter_chunks
from slotgrid.operators.joins import lookup_join, skew_split_join
from slotgrid.storage.scratch import materialize

_STARS_SCHEMA = "node bigint, centre bigint, priority bigint"
_EDGES_PER_TASK = 1_000_000


def build_star_edges(memberships: DataFrame, node_col: str, key_col: str) -> DataFrame:
    """Build edges ``a``-``b`` that connect all nodes with the same ``key_col`` value.

    Linking each node only to the smallest in its group gives the same connectivity as all pairs.
    """
    hubs = memberships.groupBy(key_col).agg(
        F.min(node_col).alias("a"), F.max(node_col).alias("_largest")
    )
    hubs = materialize(hubs.where("a < _largest"))
    return skew_split_join(memberships, hubs, key_col).select(
        "a", F.col(node_col).alias("b")
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (the smallest node id in it) and that ``size``.

    ``nodes`` has one column of distinct integers. ``edges`` has integer columns ``a`` and ``b``.
    """
    labelled = nodes.toDF("node").withColumn("leader", F.col("node"))
    leaders = None
    for step in reversed([labelled, *_contraction_steps(edges)]):
        leaders = (
            step
            if leaders is None
            else materialize(_map_to_leaders(step, "leader", leaders))
        )
    components = leaders.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_split_join(leaders, components, "leader").select(
        "node", "component", "size"
    )


def _contraction_steps(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield a ``node``-to-``leader`` mapping for each contraction step until no edges remain."""
    num_partitions = None
    for step in count():
        distinct = (
            edges.where("a != b")
            .selectExpr("least(a, b) a", "greatest(a, b) b")
            .distinct()
        )
        coalesced = distinct.coalesce(num_partitions) if num_partitions else distinct
        stars = materialize(
            coalesced.mapInArrow(partial(_collapse_to_stars, step=step), _STARS_SCHEMA)
        )
        # Larger partitions contract more, so reduce the partition count as the graph shrinks.
        if not (num_partitions := -(-stars.count() // _EDGES_PER_TASK)):
            return
        leaders = stars.groupBy("node").agg(
            F.min_by("centre", "priority").alias("leader")
        )
        yield leaders
        star_edges = stars.selectExpr("node AS a", "centre AS b").where("a != b")
        edges = _map_to_leaders(_map_to_leaders(star_edges, "a", leaders), "b", leaders)


def _map_to_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmatched nodes unchanged."""
    mapping = leaders.select(F.col("node").alias(column), F.col("leader").alias("_to"))
    joined = lookup_join(df, mapping, column, "left")
    return joined.withColumn(column, F.coalesce("_to", column)).drop("_to")


def _collapse_to_stars(
    batches: Iterator[pa.RecordBatch], step: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        endpoints = np.concatenate(
            [chunk["a"].to_numpy(), chunk["b"].to_numpy()]
        ).astype(np.int64)
        priority, first_indices, inverse = np.unique(
            _hash_priority(endpoints, step), return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        centre = label_components(*np.split(inverse, 2), len(nodes))
        stars = {"node": nodes, "centre": nodes[centre], "priority": priority[centre]}
        yield pa.record_batch(stars)


def _hash_priority(nodes: np.ndarray, step: int) -> np.ndarray:
    """Map node ids to pseudorandom priorities with a bijective hash seeded by ``step``."""
    hashes = nodes.view(np.uint64)
    for factor in np.random.SeedSequence(step).generate_state(2, np.uint64):
        hashes = (hashes ^ (hashes >> np.uint64(32))) * (factor | np.uint64(1))
    return hashes.view(np.int64)


def label_components(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each index below ``num_nodes`` with the smallest index in its connected component."""
    parent = np.arange(num_nodes)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        unmerged = parent[a] != parent[b]
        a, b = parent[a[unmerged]], parent[b[unmerged]]
    return parent
