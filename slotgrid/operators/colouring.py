"""Heuristic graph colouring that minimises the total edge weight between same-coloured nodes.

Each sweep randomly partitions the colours into small palettes. Nodes in different palettes cannot
get the same colour, so palettes are recoloured independently in parallel tasks and a sweep never
increases the total cost. A task only sees the edges within its palette. If a palette has more nodes
than fit in a block, one block is updated at a time, and Spark aggregates the cost of each colour
against the nodes that are held fixed.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotgrid.operators.joins import lookup_join
from slotgrid.operators.ordering import NumberedRows
from slotgrid.storage.scratch import materialize

# Each task holds a weight matrix of roughly BLOCK_SIZE x BLOCK_SIZE in memory.
BLOCK_SIZE = 2048

PALETTE_COLOURS = 10
SWEEPS = 6


def colour_nodes(
    nodes: NumberedRows,
    edges: DataFrame,
    colours: int,
    sweeps: int = SWEEPS,
    block_size: int = BLOCK_SIZE,
    palette_colours: int = PALETTE_COLOURS,
) -> DataFrame:
    """Assign each ``node`` a ``colour`` from 1 to ``colours``.

    ``nodes`` has columns ``node`` and ``turn``, the 1-based processing order with the hardest nodes
    first. ``edges`` has one row per node pair, with ``a``, ``b`` and an integer ``weight``.
    """
    num_palettes = math.ceil(colours / palette_colours)
    num_blocks = math.ceil(nodes.size / num_palettes / block_size)
    directed_edges = edges.selectExpr("a AS node", "b AS other", "weight")
    symmetric_edges = directed_edges.union(
        directed_edges.select("other", "node", "weight")
    )
    state = nodes.rows.selectExpr(
        "node", "turn", f"(turn - 1) % {colours} + 1 AS colour"
    )
    for step in range(num_blocks * (sweeps if num_palettes * num_blocks > 1 else 1)):
        dealt = [
            index % num_palettes
            for index in Random(step).sample(range(colours), colours)
        ]
        palette = F.element_at(F.lit(dealt), F.col("colour").cast("int")).alias(
            "palette"
        )
        is_active = (F.pmod(F.hash("node"), num_blocks) == step % num_blocks).alias(
            "moves"
        )
        flagged = state.select("*", palette, is_active)
        work = flagged.where("moves").unionByName(
            _build_cost_terms(symmetric_edges, flagged), allowMissingColumns=True
        )
        ordered = work.repartition("palette").sortWithinPartitions(
            "palette", F.isnotnull("weight")
        )
        recoloured = ordered.mapInArrow(
            partial(_recolour, dealt), state.schema.toNullable()
        )
        state = materialize(
            flagged.where("NOT moves").select(*state.columns).union(recoloured)
        )
    return state.select("node", "colour")


def _build_cost_terms(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Sum each active node's same-palette edge weights by active neighbour or fixed-node colour."""
    joined = lookup_join(
        edges, nodes.where("moves").select("node", "turn", "palette"), "node"
    )
    partner = F.when(F.col("moves"), F.col("turn")).otherwise(F.col("colour"))
    neighbours = nodes.select("node", "palette", "moves", partner)
    joined = lookup_join(
        joined,
        neighbours.toDF("other", "palette", "moves", "partner"),
        ["other", "palette"],
    )
    return joined.groupBy("palette", "turn", "moves", "partner").agg(
        F.sum("weight").alias("weight")
    )


def _recolour(
    dealt: list[int], work: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Recolour each palette in sequence. A palette's node rows must precede its cost terms."""
    palette_batches = (
        batch.filter(pc.equal(batch["palette"], palette_id))
        for batch in work
        for palette_id in batch["palette"].unique()
    )
    for palette_id, group in groupby(
        palette_batches, lambda batch: batch["palette"][0].as_py()
    ):
        palette = np.flatnonzero(np.array(dealt) == palette_id) + 1
        nodes, terms = _split_off_members(group)
        current = palette.searchsorted(nodes["colour"])
        colouring = _optimise_colours(
            *_build_weight_matrices(nodes, terms, palette), current
        )
        colour = pa.array(palette[colouring], nodes["colour"].type)
        yield from nodes.select(["node", "turn"]).append_column(
            "colour", colour
        ).to_batches()


def _split_off_members(
    batches: Iterator[pa.RecordBatch],
) -> tuple[pa.Table, Iterator[pa.RecordBatch]]:
    """Return the leading node rows (null weight), sorted by ``turn``, and a lazy term iterator."""
    node_batches = []
    for batch in batches:
        num_nodes = batch["weight"].null_count
        node_batches.append(batch[:num_nodes])
        if num_nodes < len(batch):
            break
    return pa.Table.from_batches(node_batches).sort_by("turn"), chain(
        [batch[num_nodes:]], batches
    )


def _build_weight_matrices(
    nodes: pa.Table, terms: Iterator[pa.RecordBatch], palette: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build node-to-node weights and per-colour fixed costs, streaming the terms batch by batch."""
    index_of = nodes["turn"].to_numpy().searchsorted
    weights = np.zeros((len(nodes), len(nodes)), np.int64)
    fixed_cost = np.zeros((len(palette), len(nodes)), np.int64)
    for batch in terms:
        active = batch.filter(batch["moves"])
        fixed = batch.filter(pc.invert(batch["moves"]))
        weights[index_of(active["turn"]), index_of(active["partner"])] = active[
            "weight"
        ]
        fixed_cost[palette.searchsorted(fixed["partner"]), index_of(fixed["turn"])] = (
            fixed["weight"]
        )
    return weights, fixed_cost


def _optimise_colours(
    weights: np.ndarray, fixed_cost: np.ndarray, current: np.ndarray
) -> np.ndarray:
    """Return the best colouring from a warm start, a greedy hardest-first restart and annealing."""
    starts = current, np.full(len(current), -1)
    best = min(
        (_local_search(weights, fixed_cost, start) for start in starts),
        key=itemgetter(0),
    )
    annealed = _local_search(
        weights, fixed_cost, _anneal(weights, fixed_cost, best[1].copy())
    )
    return min(best, annealed, key=itemgetter(0))[1]


def _anneal(
    weights: np.ndarray, fixed_cost: np.ndarray, colouring: np.ndarray
) -> np.ndarray:
    """Resample each node's colour at decreasing temperatures to escape shallow local optima."""
    cost = fixed_cost.copy()
    rng = np.random.default_rng(0)
    np.add.at(cost, colouring, weights)
    mean_second_best = np.sort(cost, axis=0)[:2].max(axis=0).mean()
    for temperature in mean_second_best / 4 * 0.85 ** np.arange(20):
        noise = rng.gumbel(size=cost.shape) * temperature
        for node, old in enumerate(colouring):
            new = colouring[node] = (cost[:, node] - noise[:, node]).argmin()
            cost[old] -= weights[node]
            cost[new] += weights[node]
    return colouring


def _local_search(
    weights: np.ndarray, fixed_cost: np.ndarray, colouring: np.ndarray
) -> tuple[int, np.ndarray]:
    """Greedily move each node to its lowest-cost colour until no move reduces the cost."""
    cost = fixed_cost.copy()
    np.add.at(cost, colouring[colouring >= 0], weights[colouring >= 0])
    changed = True
    while changed:
        changed = False
        for node, old in enumerate(colouring):
            best = cost[:, node].argmin()
            if old < 0 or cost[best, node] < cost[old, node]:
                if old >= 0:
                    cost[old] -= weights[node]
                cost[best] += weights[node]
                colouring[node], changed = best, True
    return (cost + fixed_cost)[colouring, np.arange(len(colouring))].sum(), colouring
