"""Check the Jaccard join against brute force, and its Bayesian pruning against theory."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from slotgrid.llm import jaccard_join as join_module
from slotgrid.llm.jaccard_join import jaccard_join
from slotgrid.llm.minhash import SimilarityConfig
from slotgrid.llm.queries import near_duplicate_classes
from slotgrid.llm.words import TokenisedTexts
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    sort_rows,
    prose,
    words,
)
from tests.support import read_rows, rows_of, session_settings


def brute_force_jaccard_join(rows):
    tokenised = [words(row[1]) for row in rows]
    shingles = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        for tokens in tokenised
    ]
    clusters = [{n} for n in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if 9 * len(shingles[a] & shingles[b]) >= 4 * (
            len(shingles[a]) + len(shingles[b])
        ):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                clusters[a] | clusters[b],
            )
            for member in merged:
                clusters[member] = merged
    cluster_ids = [
        min({rows[n][0] for n in members} - {None}, default=None)
        for members in clusters
    ]
    return sort_rows(
        (row[0], cluster_id, degree)
        for row, cluster_id, degree in zip(rows, cluster_ids, degrees)
    )


def make_numbered_text(start, num_words):
    return " ".join(f"w{n}" for n in range(start, start + num_words))


def make_near_duplicate_corpus():
    """Build a large near-duplicate cluster, a chain, pairs at the threshold, and a shared passage."""
    rng = Random(3)
    base_words = words(prose(rng, 110))
    passage = prose(rng, 60)
    edits = [rng.sample(range(110), rng.randint(0, 2)) for _ in range(90)]
    texts = [
        " ".join("x" if i in positions else word for i, word in enumerate(base_words))
        for positions in edits
    ]
    texts += [make_numbered_text(1000 + 8 * step, 104) for step in range(25)]
    texts += [
        make_numbered_text(0, 104),
        make_numbered_text(0, 84),
        make_numbered_text(200, 104),
        make_numbered_text(200, 83),
    ]
    texts += [f"{passage} {prose(rng, 12)}" for _ in range(40)]
    texts += ["two words", "two\nwords", "Two words"]
    return list(enumerate(texts)) + make_edge_case_documents()


def test_sample_corpus_clusters_match_brute_force(spark, sample_dir):
    actual = rows_of(near_duplicate_classes(spark, sample_dir))
    assert actual == brute_force_jaccard_join(read_rows(sample_dir, "documents"))


def test_tiling_buckets_does_not_drop_or_duplicate_pairs(spark, spread_out):
    rows = make_near_duplicate_corpus()
    expected = brute_force_jaccard_join(make_near_duplicate_corpus())
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}
    ):
        result = jaccard_join(make_documents_df(spark, rows), block_texts=12)
    assert rows_of(result.classes()) == expected
    deduplicated_df = result.representatives()
    assert deduplicated_df.columns == make_documents_df(spark, rows).columns
    assert rows_of(deduplicated_df.select("doc_id")) == sort_rows(
        [*{row[1:2] for row in expected}, (-7,)]
    )


def test_counts_large_cluster_without_enumerating_pairs(spark, monkeypatch):
    tile_row_counts = []
    original_tiles = join_module._tiles

    def spy_tiles(*args):
        tile_row_counts.append((tiles_df := original_tiles(*args)).count())
        return tiles_df

    monkeypatch.setattr(join_module, "_tiles", spy_tiles)
    rows = [(n, f"{make_numbered_text(0, 60)} own{n}") for n in range(6000)] + [
        (6000, make_numbered_text(0, 53))
    ]
    actual = rows_of(jaccard_join(make_documents_df(spark, rows)).classes())
    assert actual == [(n, 0, 6000) for n in range(6001)]
    assert tile_row_counts[0] < 2 * len(rows)


def test_posterior_matches_beta_tail_probability():
    rates = np.linspace(0, 1, 400_001)
    for num_matches in (10, 30, 40):
        density = rates**num_matches * (1 - rates) ** (40 - num_matches)
        tail = density[rates >= 0.8 + 0.2 / 256].sum() / density.sum()
        assert SimilarityConfig().posteriors(40)[num_matches] == pytest.approx(
            tail, rel=1e-3
        )
    assert SimilarityConfig().miss_probability() < 1e-6


@pytest.mark.parametrize(
    ("shift", "jaccard", "kept"), [(10, 0.8, 1), (30, 0.5, 0), (60, 0.2, 0)]
)
def test_signatures_estimate_jaccard_and_prune_only_dissimilar_pairs(
    shift, jaccard, kept
):
    texts = [
        make_numbered_text(200 * pair + offset, 94)
        for offset in (0, shift)
        for pair in range(500)
    ]
    signatures = SimilarityConfig().signatures(TokenisedTexts.of(pa.array(texts)))
    match_rates = (signatures[:500] == signatures[500:]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(jaccard + (1 - jaccard) / 256, abs=0.005)
    assert match_rates.var() == pytest.approx(jaccard * (1 - jaccard) / 200, rel=0.2)
    candidate_pairs = SimilarityConfig().survivors(
        signatures, np.arange(1000).reshape(2, 500)
    )
    assert candidate_pairs.shape[1] == 500 * kept
