"""Check connected components, co-occurrence, matching and colouring against brute force."""

import tracemalloc
from collections import Counter, defaultdict
from itertools import combinations, combinations_with_replacement
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from slotgrid.operators.colouring import _recolour, colour_nodes
from slotgrid.operators.components import connected_components, build_star_edges
from slotgrid.operators.cooccurrence import (
    _compute_partial_products,
    build_baskets,
    count_cooccurrences,
)
from slotgrid.operators.matching import assign_slots
from slotgrid.operators.ordering import number_rows
from tests.support import (
    assert_valid_maximal_assignment,
    create_dataframe,
    rows_of,
    session_settings,
)

pytestmark = pytest.mark.usefixtures("spread_out")


def brute_force_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(members), len(members)) for node, members in components.items()
    )


def test_connected_components_match_brute_force_on_chain_hub_and_random_edges(
    spark, monkeypatch
):
    monkeypatch.setattr("slotgrid.operators.components._EDGES_PER_TASK", 200)
    rng = Random(0)
    chain_edges = [(node, node + 1) for node in range(400)]
    hub_edges = [(2**63 - 1, node) for node in [-(2**63), *range(500, 700)]]
    random_edges = [
        (rng.randrange(700, 900), rng.randrange(700, 900)) for _ in range(110)
    ]
    edges = [*chain_edges, *hub_edges, *random_edges, (450, 450), *hub_edges[:5]]
    nodes = [-(2**63), *range(900), 2**63 - 1]
    components_df = connected_components(
        create_dataframe(spark, "id long", zip(nodes)),
        create_dataframe(spark, "a long, b long", edges),
    )
    assert rows_of(components_df) == brute_force_components(nodes, edges)


def test_build_star_edges_emits_one_edge_per_member(spark):
    members_df = spark.range(100).selectExpr("id AS node", "'same' AS shared")
    assert rows_of(build_star_edges(members_df, "node", "shared")) == [
        (0, node) for node in range(100)
    ]


def test_cooccurrence_counts_match_brute_force(spark):
    rng = Random(0)
    pairs = [(rng.randrange(60), rng.randrange(-5, 25)) for _ in range(400)]
    pairs += [(7, item) for item in [*range(-5, 25), 2**62]] * 7
    items_by_member = defaultdict(set)
    for member, item in pairs:
        items_by_member[member].add(item)
    expected = Counter(
        pair
        for items in items_by_member.values()
        for pair in combinations_with_replacement(sorted(items), 2)
    )
    memberships_df = create_dataframe(spark, "member long, item long", pairs)
    counts_df = count_cooccurrences(build_baskets(memberships_df, "member", "item"))
    assert rows_of(counts_df) == sorted(
        (*pair, count) for pair, count in expected.items()
    )


@pytest.mark.parametrize(("batches", "size"), [(60, 5), (1, 150)], ids=["many", "full"])
def test_partial_products_use_bounded_memory(batches, size):
    num_baskets, weight = 10_000, 3
    offsets = np.arange(num_baskets + 1) * size
    items = np.tile(np.arange(size), num_baskets)
    batch = pa.record_batch(
        {
            "items": pa.ListArray.from_arrays(offsets, items),
            "weight": np.full(num_baskets, weight),
        }
    )
    sums = np.zeros((size, size), np.int64)
    tracemalloc.start()
    try:
        for partial in _compute_partial_products(iter([batch] * batches)):
            np.add.at(
                sums,
                (partial["a"].to_numpy(), partial["b"].to_numpy()),
                partial["shared"].to_numpy(),
            )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(
        sums, np.triu(np.full_like(sums, batches * num_baskets * weight))
    )
    assert peak_bytes < 24 * 1024 * 1024


@pytest.mark.parametrize("stripe_size", [3, 32], ids=["many stripes", "one stripe"])
def test_slot_assignment_is_valid_and_maximal(spark, stripe_size):
    rng = Random(stripe_size)

    def sample_skewed_key(num_keys):
        return rng.choice([0, rng.randrange(num_keys)])

    requests = [
        (request_id, sample_skewed_key(12), sample_skewed_key(8))
        for request_id in range(70)
    ]
    free_slots = {(sample_skewed_key(7), rng.randrange(12)) for _ in range(90)}
    busy_slots = [(sample_skewed_key(12), rng.randrange(12)) for _ in range(30)]
    assignments = rows_of(
        assign_slots(
            create_dataframe(spark, "request long, person long, pool long", requests),
            create_dataframe(spark, "pool long, time long", free_slots),
            create_dataframe(spark, "person long, time long", busy_slots),
            stripe_size,
        )
    )
    assert [row[:3] for row in assignments] == requests
    assert_valid_maximal_assignment(
        [row[1:] for row in assignments], free_slots, set(busy_slots)
    )


@pytest.mark.parametrize("block_size", [100, 7], ids=["one block", "three blocks"])
def test_adjacent_nodes_get_distinct_colours_in_colourable_graph(spark, block_size):
    triangles = [(node, node + 6, node + 12) for node in range(6)]
    edges = [
        (a, b, 1 + a) for triangle in triangles for a, b in combinations(triangle, 2)
    ]
    nodes = number_rows(spark.range(20).toDF("node"), ["node"], "turn")
    edges_df = create_dataframe(spark, "a long, b long, weight long", edges)
    colours = dict(
        rows_of(colour_nodes(nodes, edges_df, colours=3, block_size=block_size))
    )
    assert sorted(colours) == list(range(20)) and set(colours.values()) == {1, 2, 3}
    assert all(colours[a] != colours[b] for a, b, _ in edges)


def test_recolouring_complete_graph_uses_bounded_memory():
    num_nodes, num_colours, arrow_bytes = 1000, 10, []
    node_ids = np.arange(1, num_nodes + 1)
    int_columns = ["node", "turn", "colour", "palette", "partner", "weight"]
    schema = pa.schema({**dict.fromkeys(int_columns, pa.int64()), "moves": pa.bool_()})

    def make_batch(num_rows, **values):
        arrow_bytes.append(pa.total_allocated_bytes())
        arrays = {name: np.full(num_rows, value) for name, value in values.items()}
        columns = [
            arrays.get(field.name, pa.nulls(num_rows, field.type)) for field in schema
        ]
        return pa.record_batch(columns, schema=schema)

    def generate_batches():
        yield make_batch(
            num_nodes, palette=0, moves=True, node=node_ids, turn=node_ids, colour=1
        )
        for node_id in node_ids:
            neighbours = node_ids[node_ids != node_id]
            yield make_batch(
                num_nodes - 1,
                palette=0,
                moves=True,
                turn=node_id,
                partner=neighbours,
                weight=1,
            )

    tracemalloc.start()
    try:
        result = pa.Table.from_batches(_recolour([0] * num_colours, generate_batches()))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert result["node"].to_pylist() == list(node_ids)
    assert (
        list(Counter(result["colour"].to_pylist()).values())
        == [num_nodes // num_colours] * num_colours
    )
    assert peak_bytes + max(arrow_bytes) - arrow_bytes[0] < 24 * 1024 * 1024


def test_colouring_is_independent_of_partition_count_and_batch_size(spark):
    rng = Random(0)
    node_ids = range(2**62, 2**62 + 24)
    edges = [(a, b, rng.randrange(1, 9)) for a, b in combinations(node_ids[:20], 2)]
    nodes = number_rows(
        create_dataframe(spark, "node long", zip(node_ids)), ["node"], "turn"
    )
    edges_df = create_dataframe(spark, "a long, b long, weight long", edges)

    def run_colouring(num_partitions, batch_size):
        conf = {
            "spark.sql.shuffle.partitions": str(num_partitions),
            "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_size),
        }
        with session_settings(spark, conf):
            return rows_of(
                colour_nodes(nodes, edges_df, 6, 1, block_size=5, palette_colours=2)
            )

    expected = run_colouring(num_partitions=8, batch_size=10_000)
    assert [node for node, _ in expected] == list(node_ids)
    assert (
        run_colouring(num_partitions=1, batch_size=3)
        == run_colouring(num_partitions=1, batch_size=10_000)
        == expected
    )
