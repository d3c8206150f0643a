"""Pairwise item co-occurrence counts, computed without a self-join."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotgrid.operators.batches import iter_chunks
from slotgrid.operators.joins import lookup_join
from slotgrid.operators.ordering import NumberedRows, number_rows
from slotgrid.storage.scratch import materialize

# Bytes of basket data a task multiplies at a time. Its working arrays use ten times as much memory.
_STEP_BYTES = 2 * 1024 * 1024


def build_baskets(memberships: DataFrame, member_col: str, item_col: str) -> DataFrame:
    """Collect each member's distinct ``items``, ascending. Catalogue size bounds basket size."""
    return memberships.groupBy(member_col).agg(
        F.sort_array(F.collect_set(item_col)).alias("items")
    )


def count_cooccurrences(baskets: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Count the baskets ``shared`` by each item pair ``a`` <= ``b``, omitting zero counts.

    This is the matrix product XᵀX of the member-by-item matrix. Each task multiplies its own
    partition and emits only partial sums, so shuffle size scales with the result rather than the
    number of pairs per basket. Rows where ``a`` equals ``b`` hold the per-item counts. Each basket
    contributes its integer ``weight`` to the counts.
    """
    weighted = baskets.select("items", F.lit(weight).cast("long").alias("weight"))
    partial_counts = weighted.mapInArrow(
        _compute_partial_products, "a long, b long, shared long"
    )
    return materialize(
        partial_counts.groupBy("a", "b").agg(F.sum("shared").alias("shared"))
    )


def get_item_sizes(counts: DataFrame) -> DataFrame:
    """Extract each ``item`` and its member count (``size``) from ``count_cooccurrences`` output."""
    return counts.where("a = b").selectExpr("a AS item", "shared AS size")


def rank_by_popularity(items: DataFrame, counts: DataFrame) -> NumberedRows:
    """Assign each ``item`` a ``rank`` by descending ``size``, breaking ties by ascending item."""
    sizes = items.toDF("item").join(get_item_sizes(counts), "item", "left").fillna(0)
    return number_rows(sizes, [F.desc("size"), "item"], "rank")


def compute_overlaps(counts: DataFrame) -> DataFrame:
    """Return member intersection (``shared``) and union (``either``) sizes for ``a`` < ``b``."""
    sizes = get_item_sizes(counts)
    pairs = lookup_join(counts.where("a < b"), sizes.toDF("a", "size_a"), "a")
    pairs = lookup_join(pairs, sizes.toDF("b", "size_b"), "b")
    return pairs.selectExpr("a", "b", "shared", "size_a + size_b - shared AS either")


def _compute_partial_products(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial products for each chunk of baskets, which Spark sums before the shuffle."""
    for chunk in iter_chunks(_split_large_batches(batches), _STEP_BYTES):
        yield from _upper_triangle(chunk)


def _split_large_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches that hold more than ``_STEP_BYTES`` of basket data."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(batch["items"].value_lengths().to_numpy()) * 8 // _STEP_BYTES
        )
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(batch)]
        ):
            yield batch.slice(start, stop - start)


def _upper_triangle(chunk: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield the upper triangle of XᵀX row by row (Gustavson's sparse product, 1978)."""
    items = pc.list_flatten(chunk["items"]).to_numpy().astype(np.int64)
    lengths = pc.list_value_length(chunk["items"]).to_numpy()
    suffix_lengths = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(items))
    weights = np.repeat(chunk["weight"].to_numpy(), lengths)
    sort_order = np.argsort(items, kind="stable")
    unique_items, starts = np.unique(items[sort_order], return_index=True)
    item_codes = np.searchsorted(unique_items, items)
    for item, positions in zip(unique_items, np.split(sort_order, starts[1:])):
        pair_indices = _concat_ranges(positions, suffix_lengths[positions])
        sums = np.bincount(item_codes[pair_indices], weights[pair_indices]).astype(
            np.int64
        )
        items_b = unique_items[np.flatnonzero(sums)]
        counts = sums[sums > 0]
        yield pa.record_batch(
            {"a": np.full(len(items_b), item), "b": items_b, "shared": counts}
        )


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
