"""Item-to-item collaborative filtering based on co-occurrence.

A candidate's score for a member is its popularity prior plus, for each item in the member's basket,
the fraction of that item's members who also chose the candidate. Every catalogue item is scored for
every member.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotgrid.operators.joins import lookup_join
from slotgrid.operators.ordering import NumberedRows
from slotgrid.storage.scratch import materialize

# Cells per column block of the item-item matrix (8 MB). Tasks hold one block at a time.
BLOCK_CELLS = 2 * 1024 * 1024

# Added to each item's member count to shrink the weights of items with little support.
SHRINKAGE = 20

# Fixed-point scale. Scores are summed as integers, so results do not depend on summation order.
_SCORE_SCALE = 1_000_000

# Number of matrix rows gathered per step, chosen to fit in the CPU cache.
_MATRIX_ROWS_PER_STEP = 256


def recommend_items(
    member_baskets: DataFrame,
    cooccurrences: DataFrame,
    ranking: NumberedRows,
    places: int,
    block_cells: int = BLOCK_CELLS,
) -> DataFrame:
    """Return each member's top ``places`` items, excluding those already in their basket.

    The result has ``member``, ``place``, ``item`` and ``score``. ``cooccurrences`` comes from
    ``count_cooccurrences`` and ``ranking`` from ``rank_by_popularity``, for the same baskets.
    Candidates are scored one block at a time, keeping a running top-k per member without a shuffle.
    """
    total_count = ranking.rows.agg(F.sum("size")).first()[0] or 1
    ranked = ranking.rows.withColumn(
        "prior", F.floor(F.col("size") / total_count * _SCORE_SCALE)
    )
    pairs = cooccurrences.where("a < b").toDF("item", "other", "shared")
    symmetric_pairs = pairs.union(pairs.select("other", "item", "shared"))
    weight = F.floor(F.col("shared") / (F.col("size") + SHRINKAGE) * _SCORE_SCALE)
    affinities = lookup_join(symmetric_pairs, ranked, "item").select(
        "rank", "other", weight.alias("weight")
    )
    affinities = lookup_join(
        affinities, ranked.selectExpr("item AS other", "rank AS column"), "other"
    )
    catalogue = (
        ranked.select("rank", F.col("item").cast("long"), "prior")
        .toArrow()
        .sort_by("rank")
    )
    items = catalogue["item"].combine_chunks()
    prior = catalogue["prior"].to_numpy()

    empty_top_k = {
        "best": F.array().cast("array<long>"),
        "points": F.array().cast("array<long>"),
    }
    scored = member_baskets.toDF("member", "items").withColumns(empty_top_k)
    width = max(block_cells // max(ranking.size, 1), 1)
    for start in range(0, ranking.size, width):
        entries = affinities.where(
            F.col("column").between(start + 1, start + width)
        ).toArrow()
        block = np.zeros((ranking.size, min(width, ranking.size - start)), np.int32)
        rows = entries["rank"].to_numpy() - 1
        columns = entries["column"].to_numpy() - 1 - start
        block[rows, columns] = entries["weight"]
        model = cooccurrences.sparkSession.sparkContext.broadcast(
            (items, start, prior, block)
        )
        previous = materialize(scored) if start else scored
        schema = ", ".join(f"{name} {dtype}" for name, dtype in scored.dtypes)
        scored = previous.mapInArrow(
            partial(_merge_top_items, model=model, places=places), schema
        )
    exploded = scored.select("member", F.posexplode(F.arrays_zip("best", "points")))
    return exploded.where("col.points >= 0").selectExpr(
        "member",
        "pos + 1 AS place",
        "col.best AS item",
        f"col.points / {_SCORE_SCALE} AS score",
    )


def _merge_top_items(
    batches: Iterator[pa.RecordBatch], model: Broadcast, places: int
) -> Iterator[pa.RecordBatch]:
    """Merge this block's top items into each member's running top-k, breaking ties by popularity."""
    items, start, prior, block = model.value
    for batch in filter(len, batches):
        item_indices = pc.index_in(batch["items"].flatten(), items).to_numpy()
        sizes = batch["items"].value_lengths().to_numpy()
        basket_offsets = np.cumsum(sizes) - sizes
        top_indices, top_scores = np.empty((2, len(batch), places), np.int64)
        for members in _batch_by_basket_size(sizes):
            baskets = item_indices[
                basket_offsets[members] + np.arange(sizes[members[0]])[:, None]
            ]
            scores = block[baskets].sum(axis=0) + prior[start : start + block.shape[1]]
            in_block = (baskets >= start) & (baskets < start + block.shape[1])
            scores[np.nonzero(in_block)[1], baskets[in_block] - start] = -1
            rows = np.arange(len(members))
            for rank in range(places):
                best_cols = top_indices[members, rank] = scores.argmax(axis=1)
                top_scores[members, rank] = scores[rows, best_cols]
                scores[rows, best_cols] = -1
        candidates = {
            "best": items.to_numpy()[start + top_indices],
            "points": top_scores,
        }
        for name, new_values in candidates.items():
            candidates[name] = np.hstack(
                [batch[name].flatten().to_numpy().reshape(len(batch), -1), new_values]
            )
        order = np.argsort(-candidates["points"], axis=1, kind="stable")[:, :places]
        offsets = np.arange(len(batch) + 1) * places
        merged = batch.select(["member", "items"])
        for name, values in candidates.items():
            top_values = np.take_along_axis(values, order, axis=1).ravel()
            merged = merged.append_column(
                name, pa.ListArray.from_arrays(offsets, top_values)
            )
        yield merged


def _batch_by_basket_size(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield small batches of member indices with equal basket sizes, so baskets stack as arrays."""
    for size in np.unique(sizes):
        members = np.flatnonzero(sizes == size)
        batch_size = max(1, _MATRIX_ROWS_PER_STEP // max(size, 1))
        yield from np.split(members, range(batch_size, len(members), batch_size))
