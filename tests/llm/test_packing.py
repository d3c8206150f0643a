"""Check that sequence packing preserves all tokens and matches naive first-fit decreasing."""

import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from slotgrid.llm import recipe, tokens
from slotgrid.llm.packing import (
    assemble_sequences,
    first_fit_decreasing,
    pack_documents,
)
from slotgrid.llm.queries import packed_pieces
from slotgrid.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    sort_rows,
    prose,
)
from tests.support import read_rows, rows_of


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(recipe.TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def by_word():
    return Encoder(resolve_tokenizer_path(recipe.TOKENIZER), by_word=True)


@settings(max_examples=100)
@given(st.lists(st.integers(1, 20), max_size=40))
def test_first_fit_decreasing_matches_linear_search(sizes):
    bin_loads, expected = [0] * len(sizes), {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        bin_index = next(
            i for i, load in enumerate(bin_loads) if load + sizes[item] <= 20
        )
        expected[item] = (bin_index, bin_loads[bin_index])
        bin_loads[bin_index] += sizes[item]
    assert (
        dict(enumerate(zip(*first_fit_decreasing(np.array(sizes, int), 20))))
        == expected
    )


@settings(max_examples=200)
@given(st.lists(st.none() | st.text() | st.text("aİΣ's1. \n\x1c\x85 ́"), min_size=1))
def test_encoding_by_word_matches_tokenizer(by_word, ids_of, texts):
    ids, counts = by_word.encode(pa.array(texts, pa.string()))
    assert [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
    ] == [*map(ids_of, texts)]


@pytest.mark.parametrize(
    "name, value",
    [
        ("_REMEMBERED_BYTES", 2_000),
        ("hash_strings", lambda words: np.zeros(len(words), np.uint64)),
    ],
    ids=["words are forgotten", "all hashes collide"],
)
def test_token_ids_do_not_depend_on_cache_state(monkeypatch, ids_of, name, value):
    monkeypatch.setattr(tokens, name, value)
    encoder = Encoder(resolve_tokenizer_path(recipe.TOKENIZER), by_word=True)
    for seed in [0, 1, 0, 2, 3, 1, 3, 0]:
        text = f"{prose(Random(seed), 100)} {'long' * 20}"
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_cached_words_are_encoded_only_once(monkeypatch):
    encoder = Encoder(resolve_tokenizer_path(recipe.TOKENIZER), True)
    original_encode = tokens._ids
    encoded_words = []

    def spy_encode(tokenizer, words):
        encoded_words.extend(words)
        return original_encode(tokenizer, words)

    monkeypatch.setattr(tokens, "_ids", spy_encode)
    texts = [prose(Random(seed), 100) for seed in [0, 1, 0, 2, 1]]
    for text in texts:
        encoder.encode(pa.array([text]))
    assert sorted(encoded_words) == sorted(
        {word for text in texts for word in text.split()}
    )


def test_encoding_by_word_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        Encoder(resolve_tokenizer_path("byte_bpe_50k.json"), by_word=True)


def test_chunks_cover_every_document_and_fill_sequences(
    spark, store, sample_dir, ids_of
):
    rows = read_rows(sample_dir, "documents") + make_edge_case_documents()
    actual = rows_of(
        packed_pieces(spark, store(documents=make_documents_df(spark, rows)))
    )
    expected = []
    for doc_id, text, *_ in rows:
        ids = np.array([*ids_of(text), 1], "<u4")
        chunks = [
            (start, ids[start : start + 2048]) for start in range(0, len(ids), 2048)
        ]
        expected += [
            (doc_id, start, len(chunk), zlib.crc32(chunk), len(ids))
            for start, chunk in chunks
        ]
    assert [row[:5] for row in actual] == sort_rows(expected)
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted((*row[5:], row[2]) for row in actual):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) == 2048 and sum(
        sequence_lengths.values()
    ) > 0.98 * 2048 * len(sequence_lengths)


def test_groups_depend_on_seed_but_not_partitioning(spark):
    docs_df = make_documents_df(
        spark, [(n, prose(Random(n), n)) for n in range(60)] + [(7, "same")] * 3000
    )
    encoder = Encoder(resolve_tokenizer_path("byte_bpe_50k.json"))
    baseline, repartitioned, reseeded = (
        rows_of(pack_documents(df, encoder, 50256, 64, group_bytes=300, seed=seed))
        for df, seed in [(docs_df, 0), (docs_df.repartition(3), 0), (docs_df, 1)]
    )
    assert baseline == repartitioned != reseeded
    assert len({row[4] >> 32 for row in baseline}) > 10
    assert len({row[4:6] for row in baseline}) == len(baseline)


def test_pads_sequence_unless_length_is_power_of_two(spark, ids_of):
    docs_df, (token_id,) = make_documents_df(
        spark, [(1, "a " * 12), (2, "a " * 7), (3, None)]
    ), ids_of("a")
    packed_df = pack_documents(
        docs_df, Encoder(resolve_tokenizer_path(recipe.TOKENIZER)), 1, 16
    )
    sequences = rows_of(assemble_sequences(packed_df, 16, pad_id=9))
    assert [
        (*row[1:4], np.frombuffer(row[4], "<u4").tolist()) for row in sequences
    ] == [
        ([1, 3], [13, 1], 2, [token_id] * 12 + [1, 1, 9, 9]),
        ([2], [8], 0, [token_id] * 7 + [1]),
    ]
