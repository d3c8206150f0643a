"""Executor-side steps of the Jaccard join: compute signatures, prune and verify candidate pairs.

A tile holds the rows of one or two blocks of a bucket, sorted by ``TILE_KEY`` and
``TILE_SORT_KEY``.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from slotgrid.llm.minhash import SimilarityConfig
from slotgrid.llm.words import (
    TokenisedTexts,
    split_batches,
    concat_ranges,
    slice_by_weight,
    start_offsets,
)
from slotgrid.operators.components import label_components

TILE_KEY = ["bucket", "low_block", "high_block"]
TILE_SORT_KEY = ["block", "node"]

_PAIR_BATCH_SIZE = 250_000
_SHINGLE_BATCH_SIZE = 4096


def sign(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Replace the ``text`` column with ``n_words`` and a MinHash ``signature``."""
    for batch in split_batches(batches):
        words = TokenisedTexts.of(batch["text"])
        signatures = [row.tobytes() for row in similarity.signatures(words)]
        with_counts = batch.drop_columns("text").append_column(
            "n_words", pa.array(words.counts)
        )
        yield with_counts.append_column("signature", pa.array(signatures, pa.binary()))


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign sorted batches to tile boundaries, yielding each batch with its tile sizes."""
    pending = None
    for batch in filter(len, batches):
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        keys = np.stack([batch[name].to_numpy() for name in TILE_KEY])
        boundaries = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        last_start = boundaries.max(initial=0)
        if last_start:
            yield batch[:last_start], np.diff(boundaries, prepend=0)
        pending = batch[last_start:]
    if pending is not None:
        yield pending, np.array([len(pending)])


def prune(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Prune candidate pairs and yield the nodes that still belong to one.

    Each node's ``partners`` bitmap marks its later partners among the tile's remaining nodes.
    """
    for batch, sizes in _rebatch_by_tile(batches):
        starts = start_offsets(sizes)
        for tiles in slice_by_weight(sizes * sizes // 2, _PAIR_BATCH_SIZE):
            rows = batch.slice(starts[tiles.start], sizes[tiles].sum())
            pairs = _filter_candidate_pairs(rows, sizes[tiles], similarity)
            if pairs.size:
                row_ids, bitmaps = _encode_pair_bitmaps(
                    pairs, np.repeat(start_offsets(sizes[tiles]), sizes[tiles])
                )
                yield rows.select([*TILE_KEY, *TILE_SORT_KEY]).take(
                    row_ids
                ).append_column("partners", bitmaps)


def _filter_candidate_pairs(
    rows: pa.RecordBatch, sizes: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Apply the Bayesian test to pairs that share neither a ``party`` nor an earlier band."""
    bucket, low, high, block = (rows[name].to_numpy() for name in [*TILE_KEY, "block"])
    signatures = b"".join(rows["signature"].to_numpy(zero_copy_only=False))
    signatures = np.frombuffer(signatures, np.uint8).reshape(len(rows), -1)
    row_ids = np.arange(len(rows))
    starts = start_offsets(sizes)
    high_start = np.repeat(starts + np.add.reduceat(block == low, starts), sizes)
    first_partner = np.where(low == high, row_ids + 1, high_start)
    n_partners = np.where(
        block == low, np.repeat(starts + sizes, sizes) - first_partner, 0
    )
    left = np.repeat(row_ids, n_partners)
    right = concat_ranges(first_partner, n_partners)
    group_ids = rows["party"].fill_null(pa.array(-1 - row_ids)).to_numpy()
    is_cross_group = group_ids[left] != group_ids[right]
    left = left[is_cross_group]
    right = right[is_cross_group]
    # Dense cluster buckets have negative ids and no earlier bands.
    band = np.maximum(similarity.band_of(bucket), 0)
    for earlier_band, keys in enumerate(similarity.buckets(signatures).T[: band.max()]):
        # From the tile's own band onward, use a unique sentinel key per row so nothing matches.
        keys = np.where(earlier_band < band, keys, -1 - row_ids)
        is_new = keys[left] != keys[right]
        left, right = left[is_new], right[is_new]
    return similarity.survivors(signatures, np.stack([left, right]))


def _encode_pair_bitmaps(
    pairs: np.ndarray, tile_by_row: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    row_ids = np.flatnonzero(np.bincount(pairs.ravel()))
    left, right = np.searchsorted(row_ids, pairs)
    tiles = tile_by_row[row_ids]
    tile_starts = np.searchsorted(tiles, tiles)
    tile_ends = np.searchsorted(tiles, tiles, "right")
    byte_widths = (tile_ends - tile_starts + 7) // 8
    bits = np.zeros(8 * byte_widths.sum(), bool)
    bits[8 * start_offsets(byte_widths)[left] + right - tile_starts[right]] = True
    packed = np.packbits(bits).tobytes()
    bounds = zip(start_offsets(byte_widths).tolist(), np.cumsum(byte_widths).tolist())
    return row_ids, pa.array(
        [packed[start:stop] for start, stop in bounds], pa.binary()
    )


def verify(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Verify each tile's candidate pairs using exact Jaccard similarity.

    Yield each linked node ``a`` with its component root ``b`` and its link count in that tile.
    """
    for batch, sizes in _rebatch_by_tile(batches):
        texts = batch["text"]
        bitmaps = batch["partners"].to_numpy(zero_copy_only=False)
        copies = batch["copies"].to_numpy()
        node_ids = batch["node"].to_numpy()
        roots = np.arange(len(batch))
        n_links = np.zeros(len(batch), np.int64)
        for start, size in zip(start_offsets(sizes).tolist(), sizes.tolist()):
            tile = slice(start, start + size)
            packed = np.frombuffer(b"".join(bitmaps[tile]), np.uint8).reshape(size, -1)
            is_candidate = np.unpackbits(packed, axis=1, count=size).view(bool)
            is_linked = is_candidate & compute_match_matrix(texts[tile], similarity)
            n_links[tile] = (is_linked | is_linked.T) @ copies[tile]
            roots[tile] = start + label_components(*np.nonzero(is_linked), size)
        links = pa.record_batch(
            {"a": node_ids, "b": node_ids[roots], "n_links": n_links}
        )
        yield links.filter(n_links > 0)


def compute_match_matrix(texts: pa.Array, similarity: SimilarityConfig) -> np.ndarray:
    """Return a boolean matrix marking the pairs of texts that meet the threshold.

    Intersections come from a binary shingle matrix product. Only off-diagonal entries are valid.
    """
    shingle_ids, text_ids = similarity.shingle_sets(TokenisedTexts.of(texts))
    sizes = np.bincount(text_ids)
    is_shared = np.bincount(shingle_ids) > 1
    row_ids = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    text_ids = text_ids[is_shared[shingle_ids]]
    intersection = np.zeros((len(texts), len(texts)), np.int64)
    for start in range(0, np.count_nonzero(is_shared), _SHINGLE_BATCH_SIZE):
        chunk = slice(*np.searchsorted(row_ids, [start, start + _SHINGLE_BATCH_SIZE]))
        incidence = np.zeros((row_ids[chunk][-1] - start + 1, len(texts)), np.float32)
        incidence[row_ids[chunk] - start, text_ids[chunk]] = 1
        intersection += (incidence.T @ incidence).astype(np.int64)
    threshold = Fraction(similarity.threshold).limit_denominator(10**6)
    return (
        intersection * threshold.denominator
        >= (sizes[:, None] + sizes - intersection) * threshold.numerator
    )
