"""Corpus tokenization, with token ids cached per word when the tokenizer allows it."""

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from slotgrid.llm.words import TokenisedTexts, to_binary_array, hash_strings

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"

# Approximate size limit of each Python worker's word cache, enough for over a million words.
_REMEMBERED_BYTES = 40 * 1024 * 1024
_MAX_CACHED_WORD_LENGTH = 64

_ENTRY_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer JSON file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return str(Path(folder or os.environ[TOKENIZER_FOLDER_VARIABLE], name))


class _WordTable:
    """A cache of packed token ids by word, in flat arrays that use far less memory than a dict.

    Lookups binary search the sorted hashes and then compare the word, so a hash collision only
    causes a cache miss.
    """

    def __init__(self):
        self._entries = pa.RecordBatch.from_pylist([], _ENTRY_SCHEMA)
        self._hashes = np.empty(0, np.uint32)
        self._rows = np.empty(0, np.int32)

    def get(self, words: pa.Array, hashes: np.ndarray) -> pa.Array:
        """Return the packed token ids of each word, or null on a cache miss."""
        if not len(self._entries):
            return pa.nulls(len(words), pa.binary())
        row_idx = self._rows.take(np.searchsorted(self._hashes, hashes), mode="clip")
        candidates = self._entries.take(row_idx)
        return pc.if_else(pc.equal(candidates["word"], words), candidates["ids"], None)

    def add(self, words: pa.Array, hashes: np.ndarray, ids: pa.Array) -> None:
        """Add words to the cache, skipping long ones that are unlikely to recur."""
        if self._entries.nbytes > _REMEMBERED_BYTES:
            # Evict the newest entries, since frequent words tend to be cached first.
            self._entries = self._entries[: len(self._entries) * 3 // 4]
            keep_mask = self._rows < len(self._entries)
            self._hashes, self._rows = self._hashes[keep_mask], self._rows[keep_mask]
        idx = np.flatnonzero(
            pc.utf8_length(words).to_numpy() <= _MAX_CACHED_WORD_LENGTH
        )
        idx = idx[np.argsort(hashes[idx])]
        insert_at = np.searchsorted(self._hashes, hashes[idx])
        self._hashes = np.insert(self._hashes, insert_at, hashes[idx])
        self._rows = np.insert(
            self._rows, insert_at, len(self._entries) + np.arange(len(idx))
        )
        added = (
            pa.record_batch([words, ids], _ENTRY_SCHEMA.names)
            .take(idx)
            .cast(_ENTRY_SCHEMA)
        )
        self._entries = pa.concat_batches([self._entries, added])


class Encoder:
    """A serializable wrapper around a tokenizer in the ``tokenizers`` library's JSON format.

    Set ``by_word`` only if the tokenizer discards whitespace and encodes each word independently.
    It then produces the same ids several times faster. A broadcast encoder reuses its cache across
    tasks.
    """

    def __init__(self, path: str, by_word: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_word = by_word
        self._tokenizer: Tokenizer | None = None
        self._remembered = _WordTable()
        tokenizer = self._load()
        self.vocabulary_size: int = tokenizer.get_vocab_size()
        sample = "It's  two\twords,\n or 3 more. "
        if by_word and _ids(tokenizer, [sample])[0] != [
            *chain(*_ids(tokenizer, sample.split()))
        ]:
            raise ValueError(
                f"the ids of {path} depend on white space; it cannot work by word"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text (zero for nulls)."""
        if self._tokenizer is None:
            # Spark already runs one task per core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            self._tokenizer = self._load()
        if not self._by_word:
            return _flatten_ids(_ids(self._tokenizer, texts.fill_null("").to_pylist()))
        words = TokenisedTexts.of(texts)
        ids_per_word = self._packed_ids(words.vocabulary).take(words.ids)
        _, byte_offsets, data = ids_per_word.buffers()
        token_offsets = (
            np.frombuffer(byte_offsets, np.int64, len(ids_per_word) + 1) // 4
        )
        ids = np.frombuffer(data, "<u4", token_offsets[-1])
        return ids, np.diff(token_offsets[np.cumsum(words.counts)], prepend=0)

    def _packed_ids(self, words: pa.Array) -> pa.LargeBinaryArray:
        hashes = hash_strings(words).astype(np.uint32)
        cached = self._remembered.get(words, hashes).cast(pa.large_binary())
        is_miss = cached.is_null().to_numpy(zero_copy_only=False)
        misses = words.filter(is_miss)
        packed = to_binary_array(
            *_flatten_ids(_ids(self._tokenizer, misses.to_pylist()))
        ).cast(cached.type)
        self._remembered.add(misses, hashes[is_miss], packed)
        return pc.replace_with_mask(cached, is_miss, packed)

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _ids(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    # Encode in small batches to limit memory, since an encoding holds much more than its ids.
    return [
        encoding.ids
        for i in range(0, len(texts), 256)
        for encoding in tokenizer.encode_batch_fast(
            texts[i : i + 256], add_special_tokens=False
        )
    ]


def _flatten_ids(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(ids), "<u4"), np.fromiter(
        map(len, ids), np.int64
    )
