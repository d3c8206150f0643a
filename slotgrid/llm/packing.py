"""Pack tokenised documents into training sequences using first-fit decreasing.

Documents are hash-partitioned into groups of a few megabytes, so neither source nor storage order
determines which documents share a sequence. Each group is packed independently. A document is
split only if it exceeds the sequence length.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotgrid.llm.sharing import broadcast_model
from slotgrid.llm.tokens import Encoder
from slotgrid.llm.words import to_binary_array, split_batches, concat_ranges
from slotgrid.operators.batches import iter_chunks

GROUP_BYTES = 4 * 1024 * 1024

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)

# Low bits of a sequence id that hold its index within the group. The high bits hold the group id.
_SEQUENCE_BITS = 32


class BinCapacityTree:
    """Tournament tree that tracks the remaining capacity of equal-sized bins.

    Each internal node stores the maximum remaining capacity in its subtree, so first-fit lookups
    and updates take logarithmic time (Johnson, "Fast algorithms for bin packing", 1974).
    """

    def __init__(self, count: int, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << max(count - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits; return the bin index and the item's offset."""
        remaining, node = self._room, 1
        if size > remaining[node]:
            raise ValueError(f"no bin has room for an item of size {size}")
        while node < self._leaves:
            node = 2 * node if remaining[2 * node] >= size else 2 * node + 1
        placement = node - self._leaves, self._capacity - remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def first_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin index and offset. Items of equal size are placed in input order."""
    bins = BinCapacityTree(len(sizes), capacity)
    order = np.argsort(-sizes, kind="stable")
    placements = np.empty((len(sizes), 2), np.int64)
    placements[order] = np.reshape(
        [bins.place(size) for size in sizes[order].tolist()], (-1, 2)
    )
    return placements[:, 0], placements[:, 1]


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    end_id: int,
    sequence_length: int = 2048,
    group_bytes: int = GROUP_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Pack each document's token ids, followed by ``end_id``, and return one row per piece.

    Each row has ``doc_id``, the piece's ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its ``sequence_id``, its ``offset`` in that sequence (pieces are
    contiguous), and its ``ids`` as little-endian 32-bit integers. The result depends on ``seed``
    but not on how ``docs`` is partitioned.

    Null or empty text yields only ``end_id``. Long text fills whole sequences, and the remainder is
    packed normally. Every row is packed, including duplicates and rows with null ids. Pieces of
    equal length are placed in ``doc_id`` order. Other columns are ignored, and empty input returns
    no rows.
    """
    if sequence_length < 1 or group_bytes < 1:
        raise ValueError("sequence_length and group_bytes must be positive")
    input_df = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    total_bytes = (
        input_df.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 1)).first()[0] or 0
    )
    group_id = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id", "text"), total_bytes // group_bytes + 1
    )
    # Use the smallest dtype that fits the token ids to reduce shuffle size.
    id_type = np.min_scalar_type(max(encoder.vocabulary_size - 1, end_id))
    encoder_bc = broadcast_model(docs.sparkSession, encoder)
    encoded_df = input_df.withColumn("group", group_id).mapInArrow(
        partial(_encode, encoder=encoder_bc, end_id=end_id, id_type=id_type),
        "doc_id long, group long, ids binary",
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_group(batches, id_type, sequence_length, 16 * group_bytes)

    return encoded_df.groupBy("group").applyInArrow(pack, _PIECES_SCHEMA)


def padding_length(length: Column, sequence_length: int) -> Column:
    """Return the padding needed to reach ``sequence_length``, or 0 for a power-of-two length."""
    return F.when(F.bit_count(length) == 1, 0).otherwise(sequence_length - length)


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Assemble pieces into one row per ``sequence_id``.

    Each row has ``doc_ids``, ``piece_lengths``, ``padding`` and the padded ``ids``.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    padding = padding_length(F.sum("length"), sequence_length).cast("int")
    pad_tokens = F.array_repeat(F.lit(pad_id.to_bytes(4, "little")), "padding")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), padding.alias("padding"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("piece_lengths"),
            "padding",
            F.aggregate(
                F.concat("pieces.ids", pad_tokens), F.lit(b""), _concat_pair
            ).alias("ids"),
        )
    )


def _concat_pair(head: Column, tail: Column) -> Column:
    return F.concat(head, tail)


def _encode(
    batches: Iterator[pa.RecordBatch],
    encoder: Broadcast,
    end_id: int,
    id_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        ids, counts = encoder.value.encode(batch["text"])
        terminated_ids = np.insert(ids.astype(id_type), np.cumsum(counts), end_id)
        yield batch.drop_columns("text").append_column(
            "ids", to_binary_array(terminated_ids, counts + 1)
        )


def _pack_group(
    batches: Iterator[pa.RecordBatch], id_type: np.dtype, capacity: int, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Pack one group, in chunks if it exceeds ``max_bytes`` (only duplicate rows cause this)."""
    num_sequences = 0
    for chunk in iter_chunks(batches, max_bytes):
        docs = chunk.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
        ids = np.frombuffer(b"".join(docs["ids"].to_numpy()), id_type)
        doc_tokens = (
            pc.binary_length(docs["ids"]).to_numpy().astype(np.int64)
            // id_type.itemsize
        )
        piece_counts = -(-doc_tokens // capacity)
        doc_indices = np.repeat(np.arange(len(docs)), piece_counts)
        starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
        lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
        bins, offsets = first_fit_decreasing(lengths, capacity)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_indices).combine_chunks(),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[doc_indices],
                "sequence_id": (docs["group"][0].as_py() << _SEQUENCE_BITS)
                + num_sequences
                + bins,
                "offset": offsets,
                "ids": to_binary_array(ids.astype("<u4"), lengths),
            }
        )
        num_sequences += bins.max() + 1
