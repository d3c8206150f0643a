"""Tests that k-NN search over quantized vectors exactly matches brute-force search."""

import numpy as np
import pytest

from slotgrid.llm import vector_search
from slotgrid.llm.approximation_file import (
    EUCLIDEAN,
    INNER_PRODUCT,
    QuantizedVectors,
    KnnSearch,
)
from slotgrid.llm.queries import nearest_vectors
from slotgrid.llm.sql import NEAREST_VECTORS_SQL
from slotgrid.llm.vector_search import VectorIndex
from tests.llm.corpus import assert_equals_corpus_sql, sort_rows, make_df
from tests.support import read_rows, rows_of


def test_nearest_vectors_matches_reference_sql(spark, store, sample_dir):
    rows = [row[:2] for row in read_rows(sample_dir, "embeddings")]
    invalid_vectors = [
        None,
        *[[value] + [0.5] * 63 for value in (None, np.nan, np.inf, -np.inf)],
    ]
    rows += [(1000 + 20 * n, vector) for n, vector in enumerate(invalid_vectors)] + [
        (None, rows[0][1])
    ]
    rows += [(-n, rows[0][1]) for n in range(1, 45)] + [
        (2000, [0.0] * 64),
        (2020, [1e4] * 64),
    ]
    data_dir = store(
        embeddings=make_df(spark, "vec_id long, embedding array<float>", rows)
    )
    neighbors_df = nearest_vectors(spark, data_dir)
    assert_equals_corpus_sql(neighbors_df, NEAREST_VECTORS_SQL, data_dir, "embeddings")


@pytest.mark.parametrize(("metric", "k"), [(INNER_PRODUCT, 7), (EUCLIDEAN, 500)])
def test_search_across_blocks_and_stripes_matches_brute_force(
    spark, monkeypatch, metric, k
):
    monkeypatch.setattr(vector_search, "STRIPE_BLOCKS", 3)
    rng = np.random.default_rng(0)
    rows = [(n % 150, (rng.integers(-4, 5, n % 5) / 4).tolist()) for n in range(160)]
    vectors_df = make_df(spark, "vec_id long, embedding array<double>", rows)
    index = VectorIndex.build(vectors_df, bits=2, block_values=200)
    neighbors_df = index.search(
        vectors_df.where("vec_id < 12"), k, metric, block_values=20
    )

    padded = [(vec_id, np.pad(vector, (0, 4 - len(vector)))) for vec_id, vector in rows]
    expected = []
    sign = 1 if metric == EUCLIDEAN else -1
    for query_id, query in (row for row in padded if row[0] < 12):
        scores = [
            (((query - x) ** 2).sum() if sign > 0 else query @ x, vec_id)
            for vec_id, x in padded
        ]
        top_k = sorted(scores, key=lambda pair: (sign * pair[0], pair[1]))[:k]
        expected += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        ]
    assert rows_of(neighbors_df) == sort_rows(expected)


@pytest.mark.parametrize(("bits", "most_read"), [(1, 1), (5, 0.05), (8, 0.02)])
def test_quantization_cells_bound_vectors_and_prune_reads(bits, most_read):
    vectors = np.random.default_rng(1).normal(size=(4000, 32))
    ids = np.arange(4000)
    quantized = QuantizedVectors.of(vectors, bits)
    lower_bounds, upper_bounds = quantized.corners()
    assert (lower_bounds <= vectors).all() and (vectors <= upper_bounds).all()
    assert quantized.cells.nbytes == vectors.size * bits // 8
    search = KnnSearch(ids[:50], vectors[:50], 10, INNER_PRODUCT, skip_own_id=False)
    search.scan(quantized, ids, vectors)
    assert (search.ids == np.argsort(-vectors[:50] @ vectors.T)[:, :10]).all()
    assert search.reads <= most_read * 50 * 4000


def test_integer_scores_are_exact_within_int64_and_raise_on_overflow():
    def find_nearest(vectors):
        search = KnnSearch(
            np.array([0]), vectors[:1], 1, INNER_PRODUCT, skip_own_id=True
        )
        search.scan(QuantizedVectors.of(vectors, 4), np.arange(len(vectors)), vectors)
        return search.ids.item(), -search.distances.item()

    assert find_nearest(np.array([[2**31, 1], [2**31, 0], [2**31, 1]])) == (
        2,
        2**62 + 1,
    )
    with pytest.raises(OverflowError):
        find_nearest(np.array([[2**32], [2**32]]))
