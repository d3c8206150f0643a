"""Tokenisation shared by all text operators. Words are delimited by ASCII whitespace."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bytes of text a task processes at a time. This bounds the size of its per-word arrays.
SLICE_BYTES = 2 * 1024 * 1024


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text, replacing null with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str = "text") -> Column:
    """Split text into words, preserving order. Null yields an empty array."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD_PATTERN), 0)


def count_words(text: Column | str = "text") -> Column:
    """Return the word count, or 0 for null."""
    return F.size(split_words(text)).cast("long")


def content_digest(text: Column | str = "text") -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 text. Null is hashed as an empty string."""
    return F.unhex(F.sha2(text_or_empty(text), 256))


@dataclass(frozen=True)
class TokenisedTexts:
    """A batch of tokenised texts, flattened into one array of vocabulary indices."""

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> Self:
        """Tokenise texts in a Python worker, using the same rules as ``split_words``."""
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        trimmed = pc.ascii_trim_whitespace(texts)
        words = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = words.flatten().dictionary_encode()
        counts = pc.list_value_length(words).fill_null(0).to_numpy().astype(np.int64)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    @property
    def owners(self) -> np.ndarray:
        """The index of the source text for each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments (the exclusive prefix sum of lengths)."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` into one array."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def to_binary_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack consecutive segments of ``values``, with lengths ``counts``, into a binary array."""
    offsets = np.append(start_offsets(counts), len(values)) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), buffers).cast(
        pa.binary()
    )


def slice_by_weight(weights: np.ndarray, size: int) -> list[slice]:
    """Split items into slices whose total weight, excluding the last item, is at most ``size``."""
    starts = np.flatnonzero(np.diff(start_offsets(weights) // size, prepend=-1))
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(weights)])]


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Group texts into slices of about ``size`` bytes without splitting any individual text."""
    return slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64), size
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split a task's input into non-empty batches with about ``SLICE_BYTES`` in ``column``."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch[column]):
            yield batch[row_slice]
    # Workers are reused across tasks and would otherwise hold freed Arrow buffers in later stages.
    pa.default_memory_pool().release_unused()
