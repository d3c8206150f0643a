"""Tests for source mixing: targets, quota allocation against brute force, and document selection."""

from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slotgrid.llm.min_cost_flow import allocate_quotas
from slotgrid.llm.mixing import Mixer, compute_capped_targets, assign_cyclic_weights
from slotgrid.llm.queries import source_mix
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    sort_rows,
    words,
)
from tests.support import read_rows, rows_of

POOLS = st.tuples(st.sampled_from([0, 2, 4]), st.lists(st.integers(0, 1), unique=True))


def test_weights_cycle_in_code_point_order_with_null_last():
    weights = assign_cyclic_weights([None, "b", "\U0001f600", "￮", "B"], (5, 2, 1))
    assert weights == {"B": 5, "b": 2, "￮": 1, "\U0001f600": 5, None: 2}


def test_redistributes_excess_from_capped_sources():
    weights = {"a": 5, "b": 2, "c": 1, "d": 1}
    sizes = {"a": 10, "b": 55, "c": 80, "d": 55}
    assert compute_capped_targets(weights, sizes, 300, 2) == {
        "a": 20,
        "b": 110,
        "c": 85,
        "d": 85,
    }


@settings(max_examples=60)
@given(
    st.lists(POOLS, min_size=1, max_size=3),
    st.tuples(st.integers(0, 7), st.integers(0, 5)),
)
def test_quota_allocation_is_min_cost_max_flow(pools, quotas):
    sizes, memberships = zip(*pools)

    def score_usage(usage):
        costs = [
            unit // (size // 2) + 1
            for size, amount in zip(sizes, usage)
            for unit in range(amount)
        ]
        return sum(usage), -sum(costs)

    def list_allocations(quota_id):
        allocations = product(
            *[
                range(quotas[quota_id] * (quota_id in membership) + 1)
                for membership in memberships
            ]
        )
        return [
            allocation
            for allocation in allocations
            if sum(allocation) <= quotas[quota_id]
        ]

    candidates = {
        tuple(map(sum, zip(*allocations)))
        for allocations in product(list_allocations(0), list_allocations(1))
    }
    feasible = [
        usage
        for usage in candidates
        if all(n <= 2 * size for n, size in zip(usage, sizes))
    ]
    flows = allocate_quotas(
        sizes, memberships, quotas, max_repeats=2, steps_per_repeat=2
    )
    assert all(
        tuple(flow.get(quota_id, 0) for flow in flows) in list_allocations(quota_id)
        for quota_id in (0, 1)
    )
    usage = tuple(sum(flow.values()) for flow in flows)
    assert usage in feasible and score_usage(usage) == max(map(score_usage, feasible))


def test_each_source_is_within_one_document_of_target(spark, store, medium_dir):
    rows = read_rows(medium_dir, "documents") + make_edge_case_documents()
    actual = rows_of(source_mix(spark, store(documents=make_documents_df(spark, rows))))
    assert actual == rows_of(
        source_mix(spark, store(documents=make_documents_df(spark, rows[::-1])))
    )
    assert [row[:2] for row in actual] == sort_rows(
        (row[0], len(words(row[1]))) for row in rows
    )
    targets = {row[5]: row[3] for row in actual}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row[1] for row in actual))
    for source, target in targets.items():
        _, sizes, totals, _, sampled_sizes, _, copies = zip(
            *[row for row in actual if row[5] == source]
        )
        assert (
            set(totals) == {sum(sizes)}
            and abs(sum(sampled_sizes) - target) <= max(sizes) / 2 + 1
        )
        nonempty_copies = [count for count, size in zip(copies, sizes) if size]
        assert max(nonempty_copies) <= min(min(nonempty_copies) + 1, 2)


def test_allocates_shared_documents_to_minimise_repeats(spark, spread_out):
    source_tags = ["news", "news,german", "german,news,news", "german", None]
    docs_df = make_documents_df(
        spark, [(n, "word " * 10, "en", source_tags[n % 5]) for n in range(500)]
    )
    mixer = Mixer(docs_df, sources=F.split("source", ","))
    targets = {"news": 1200, "german": 2800}
    assert mixer.source_sizes() == {"news": 3000, "german": 3000}
    uses_df = mixer.select(targets, 3, "doc_id").select(F.inline("uses"))
    assert rows_of(uses_df.groupBy("source").sum("copies")) == [
        ("german", 280),
        ("news", 120),
    ]
    mixed_df = mixer.mix(targets, 3)
    assert mixed_df.columns == docs_df.columns and rows_of(mixed_df) == rows_of(
        docs_df.dropna(subset="source")
    )
    capped_counts = Counter(row[3] for row in rows_of(mixer.mix({"news": 10**6}, 3)))
    assert capped_counts == dict.fromkeys(source_tags[:3], 300)
