"""One block of a vector-approximation file, and the exact search within it.

Each component is replaced by the few bits of its cell, and a vector's cells bound its distance to
any query. Exact vectors are then read in the order of those bounds, until the next bound cannot
reach the k-th result (Weber, Schek and Blott, "A quantitative analysis and performance study for
similarity-search methods in high-dimensional spaces", 1998).
"""

from dataclasses import dataclass
from io import BytesIO
from typing import Self

import numpy as np

INNER_PRODUCT = "inner_product"
EUCLIDEAN = "euclidean"

_BOUNDS_BATCH_SIZE = 1_000_000
_READ_BATCH_SIZE = 32


def serialize_arrays(**arrays: np.ndarray) -> bytes:
    """Named arrays as the value of one binary column."""
    np.savez(buffer := BytesIO(), **arrays)
    return buffer.getvalue()


def deserialize_arrays(packed: bytes) -> dict[str, np.ndarray]:
    """The arrays that ``pack_arrays`` was given."""
    return dict(np.load(BytesIO(packed)))


@dataclass(frozen=True)
class QuantizedVectors:
    """The packed ``cells`` of some vectors, and the least and greatest value in every cell."""

    cells: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    squared_norms: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, bits: int) -> Self:
        """Cut each dimension into ``2 ** bits`` cells that hold about equally many vectors."""
        values = vectors.astype(np.float64)
        cells = np.empty(vectors.shape, np.uint8)
        lows, highs = np.empty((2, vectors.shape[1], 1 << bits))
        for dimension, own in enumerate(values.T):
            ordered = np.sort(own)
            lows[dimension] = ordered[np.arange(1 << bits) * len(own) >> bits]
            ends = np.append(np.searchsorted(ordered, lows[dimension, 1:]), len(own))
            highs[dimension] = ordered[ends - 1]
            cells[:, dimension] = np.searchsorted(lows[dimension, 1:], own, "right")
        packed = np.packbits(
            np.unpackbits(cells[..., None], -1, count=bits, bitorder="little")
        )
        return cls(packed, lows, highs, (values**2).sum(axis=1))

    def corners(self) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and the highest corner of the box in which each vector lies."""
        dimensions = len(self.lows)
        bits = self.lows.shape[1].bit_length() - 1
        shape = len(self.squared_norms), dimensions, bits
        digits = np.unpackbits(self.cells, count=np.prod(shape)).reshape(shape)
        cells = digits @ 2 ** np.arange(bits)
        return (
            self.lows[np.arange(dimensions), cells],
            self.highs[np.arange(dimensions), cells],
        )


class KnnSearch:
    """The ``k`` nearest vectors so far for each of some queries, refined block after block.

    A distance is the negated inner product, or the squared Euclidean distance. ``found`` tells the
    filled places of ``ids`` and ``distances``, and ``reads`` counts the exact distances taken.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        metric: str,
        skip_own_id: bool,
    ):
        self._query_ids = query_ids
        self._queries = queries
        self._metric = metric
        self._skip_own_id = skip_own_id
        self.ids = np.zeros((len(queries), k), np.int64)
        self.distances = np.zeros((len(queries), k), queries.dtype)
        self.found = np.zeros((len(queries), k), bool)
        self.reads = 0

    def scan(
        self, approximations: QuantizedVectors, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Take in one block. Components that either side lacks count as 0."""
        width = max(self._queries.shape[1], vectors.shape[1])
        self._queries, vectors, *corners = (
            np.pad(matrix, [(0, 0), (0, width - matrix.shape[1])])
            for matrix in (self._queries, vectors, *approximations.corners())
        )
        corners = np.hstack(corners)
        step = max(_BOUNDS_BATCH_SIZE // len(ids), 1)
        for first in range(0, len(self._queries), step):
            asking = np.arange(first, min(first + step, len(self._queries)))
            bounds = self._lower_bounds(asking, corners, approximations.squared_norms)
            if self._skip_own_id:
                bounds[self._query_ids[asking, None] == ids] = np.inf
            self._refine(asking, bounds, ids, vectors)

    def _lower_bounds(
        self, asking: np.ndarray, corners: np.ndarray, squared_norms: np.ndarray
    ) -> np.ndarray:
        """A product is greatest at the corner that is low where the query is negative."""
        queries = self._queries[asking].astype(np.float64)
        bounds = (
            -np.hstack([np.minimum(queries, 0), np.maximum(queries, 0)]) @ corners.T
        )
        own_norms = (queries**2).sum(axis=1, keepdims=True)
        if self._metric == EUCLIDEAN:
            bounds = own_norms + squared_norms + 2 * bounds
        # Rounding must never lift a bound above the distance.
        bounds -= 1e-9 * (own_norms + squared_norms.max())
        return bounds

    def _refine(
        self,
        asking: np.ndarray,
        bounds: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
    ) -> None:
        order = np.argsort(bounds, axis=1)
        unsure = np.arange(len(asking))
        for first in range(0, len(ids), _READ_BATCH_SIZE):
            # A vector whose bound equals the k-th distance could still win the tie.
            reaches = (
                bounds[unsure, order[unsure, first]]
                <= self.distances[asking[unsure], -1]
            )
            unsure = unsure[reaches | ~self.found[asking[unsure], -1]]
            if not len(unsure):
                return
            own = asking[unsure]
            read = order[unsure, first : first + _READ_BATCH_SIZE]
            allowed = bounds[unsure[:, None], read] < np.inf
            self._keep_best(
                own, ids[read], self._exact(own, vectors[read], allowed), allowed
            )
            self.reads += read.size

    def _exact(
        self, own: np.ndarray, vectors: np.ndarray, allowed: np.ndarray
    ) -> np.ndarray:
        def distances(queries: np.ndarray) -> np.ndarray:
            if self._metric == EUCLIDEAN:
                return ((vectors - queries) ** 2).sum(axis=2)
            return -(vectors * queries).sum(axis=2)

        queries = self._queries[own, None]
        is_large = vectors.itemsize > 2 or np.abs(queries).max() >= 2**16
        if queries.dtype.kind == "i" and is_large:
            if (
                np.abs(distances(queries.astype(np.float64)))[allowed] >= 2.0**63
            ).any():
                raise OverflowError(
                    "the score of two whole-number vectors exceeds 64 bits"
                )
        return distances(queries)

    def _keep_best(
        self,
        own: np.ndarray,
        ids: np.ndarray,
        distances: np.ndarray,
        allowed: np.ndarray,
    ) -> None:
        held = self.ids, self.distances, self.found
        merged = [
            np.hstack([old[own], new])
            for old, new in zip(held, (ids, distances, allowed))
        ]
        best = np.lexsort((*merged[:2], ~merged[2]))[:, : self.ids.shape[1]]
        for old, both in zip(held, merged):
            old[own] = np.take_along_axis(both, best, axis=1)
