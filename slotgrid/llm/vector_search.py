"""Exact batch k-nearest-neighbour search using vector-approximation files (VA-files).

The index is a table of blocks, each holding the quantized and exact vectors of a few thousand rows.
A tile searches one query block against a stripe (a group of index blocks), maintaining a running
top k. Tile results are then merged per query, so vector pairs are never materialized as rows. Every
query still scans every quantized vector, so the cost is O(queries * vectors).
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from slotgrid.llm.approximation_file import (
    EUCLIDEAN,
    INNER_PRODUCT,
    QuantizedVectors,
    KnnSearch,
    serialize_arrays,
    deserialize_arrays,
)
from slotgrid.storage.scratch import materialize

# Vector components per index block and per query block, and index blocks per stripe.
BLOCK_VALUES = 512 * 1024
QUERY_BLOCK_VALUES = 2 * 1024 * 1024
STRIPE_BLOCKS = 16

# Per-row overhead, measured in components. Limits the rows per block for low-dimensional vectors.
_ROW_VALUES = 8


@dataclass(frozen=True)
class VectorIndex:
    """An index over a table with ``vec_id`` and ``embedding`` columns. ``blocks`` can be persisted.

    Indexed rows and queries are skipped if the id or vector is null, or if any component is null or
    non-finite. Shorter vectors, including empty ones, are zero-padded. Integer vectors are scored
    with exact 64-bit arithmetic. Duplicate rows are preserved, and other columns are ignored.
    """

    blocks: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, bits: int = 5, block_values: int = BLOCK_VALUES
    ) -> Self:
        """Build an index, quantizing each component to ``bits`` bits.

        More bits reduce the number of exact vector reads but don't change the results.
        """
        if not 1 <= bits <= 8:
            raise ValueError("bits must lie between 1 and 8")
        vectors_df, _ = _assign_blocks(vectors, block_values)
        blocks = vectors_df.groupBy("block").applyInArrow(
            lambda block: _index_block(block, bits),
            "block long, approximations binary, exact binary",
        )
        return cls(
            materialize(
                blocks.withColumn("is_whole", F.lit(_has_integer_embeddings(vectors)))
            )
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        metric: str = INNER_PRODUCT,
        skip_own_id: bool = False,
        block_values: int = QUERY_BLOCK_VALUES,
    ) -> DataFrame:
        """Return the top ``k`` per query row as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        The score is the inner product (descending) or the squared Euclidean distance (ascending).
        Ties are broken by ascending ``vec_id``. ``skip_own_id`` excludes candidates with the query's
        id. A query returns fewer than ``k`` rows if there are too few candidates, and none if the
        index is empty.
        """
        if k < 1 or metric not in (INNER_PRODUCT, EUCLIDEAN):
            raise ValueError(
                f"k must be positive, and metric {INNER_PRODUCT!r} or {EUCLIDEAN!r}"
            )
        max_block, is_integer = self.blocks.agg(
            F.max("block"), F.bool_and("is_whole")
        ).first()
        dtype = (
            "long"
            if is_integer is not False and _has_integer_embeddings(queries)
            else "double"
        )
        num_stripes = (max_block or 0) // STRIPE_BLOCKS + 1
        # The index is replicated per query block, so keep blocks large unless cores would be idle.
        min_blocks = queries.sparkSession.sparkContext.defaultParallelism // num_stripes
        queries_df, num_query_blocks = _assign_blocks(queries, block_values, min_blocks)
        queries_df = queries_df.withColumnRenamed("block", "asking")
        queries_df = queries_df.withColumn("stripe", _explode_range(num_stripes))
        index_df = self.blocks.withColumn("stripe", F.pmod("block", num_stripes))
        index_df = index_df.withColumn("asking", _explode_range(num_query_blocks))
        make_search = partial(KnnSearch, k=k, metric=metric, skip_own_id=skip_own_id)
        candidates = (
            queries_df.groupBy("asking", "stripe")
            .cogroup(index_df.groupBy("asking", "stripe"))
            .applyInArrow(
                lambda batch, blocks: _search_tile(
                    batch, blocks, make_search, np.dtype(dtype)
                ),
                f"query_id long, query_no long, vec_id long, distance {dtype}",
            )
        )
        window = Window.partitionBy("query_id", "query_no").orderBy(
            "distance", "vec_id"
        )
        score = F.col("distance") if metric == EUCLIDEAN else 0 - F.col("distance")
        top_k = candidates.withColumn("rank", F.row_number().over(window)).where(
            F.col("rank") <= k
        )
        return top_k.select("query_id", "rank", "vec_id", score.alias("score"))


def _has_integer_embeddings(vectors: DataFrame) -> bool:
    return isinstance(vectors.schema["embedding"].dataType.elementType, IntegralType)


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def _assign_blocks(
    vectors: DataFrame, block_values: int, least: int = 1
) -> tuple[DataFrame, int]:
    """Return the valid rows with a ``block`` column, and the number of blocks.

    Rows are hash-partitioned by id so that identical vectors are spread across blocks.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    non_null_df = vectors.select(F.col("vec_id").cast("long"), "embedding").dropna()
    total_values = (
        non_null_df.agg(F.sum(F.size("embedding") + _ROW_VALUES)).first()[0] or 0
    )
    num_blocks = max(total_values // block_values + 1, least)
    block_id = F.pmod(F.xxhash64("vec_id"), num_blocks).cast("long")
    return non_null_df.where(is_finite).withColumn("block", block_id), num_blocks


def _to_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and zero-padded vectors, sorted to be independent of input row order."""
    lengths = pc.list_value_length(rows["embedding"]).to_numpy()
    values = pc.list_flatten(rows["embedding"]).to_numpy()
    ids = rows["vec_id"].to_numpy()
    vectors = np.zeros((len(rows), max(lengths.max(), 1)), values.dtype)
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = values
    order = np.lexsort((*vectors.T, ids))
    return ids[order], vectors[order]


def _index_block(rows: pa.Table, bits: int) -> pa.Table:
    ids, vectors = _to_matrix(rows)
    if vectors.dtype.kind == "i":
        vectors = vectors.astype(np.min_scalar_type(min(vectors.min(), ~vectors.max())))
    return pa.table(
        {
            "block": rows["block"][:1],
            "approximations": [
                serialize_arrays(**vars(QuantizedVectors.of(vectors, bits)))
            ],
            "exact": [serialize_arrays(ids=ids, vectors=vectors)],
        }
    )


def _search_tile(
    queries: pa.Table, blocks: pa.Table, begin: partial, dtype: np.dtype
) -> pa.Table:
    query_ids, vectors = (
        _to_matrix(queries) if len(queries) else (np.empty(0, int), np.empty((0, 1)))
    )
    search = begin(query_ids, vectors.astype(dtype))
    for approximations, exact in zip(blocks["approximations"], blocks["exact"]):
        quantized = QuantizedVectors(**deserialize_arrays(approximations.as_py()))
        search.scan(quantized, **deserialize_arrays(exact.as_py()))
    query_idx, _ = np.nonzero(search.found)
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "query_no": query_idx,
            "vec_id": search.ids[search.found],
            "distance": search.distances[search.found],
        }
    )
