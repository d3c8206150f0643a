"""Check range-partitioned ordering against the single-task window functions it replaces."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from slotgrid.operators import joins
from slotgrid.operators.ordering import SortedGroups, number_rows, rank_rows
from tests.support import get_physical_plan, rows_of

pytestmark = pytest.mark.usefixtures("spread_out")


def owner_window():
    return Window.partitionBy("owner").orderBy("step")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have owner 5 and a third have a null owner."""
    return spark.range(0, 3_000, numPartitions=6).selectExpr(
        "CASE id % 3 WHEN 0 THEN 5 WHEN 1 THEN id % 200 END AS owner",
        "xxhash64(id) AS step",
        "nullif(pmod(hash(id), 4), 0) AS state",
    )


@pytest.fixture
def groups(skewed, request, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", getattr(request, "param", 300))
    return SortedGroups.of(skewed, ["step"], joins.find_hot_keys(skewed, "owner"))


def test_rows_are_numbered_in_order_without_gaps(skewed):
    numbered_df, row_count = number_rows(skewed, [F.desc("step")], "number")
    steps = [step for _, step in rows_of(numbered_df.select("number", "step"))]
    assert rows_of(numbered_df.select("number")) == [
        (number + 1,) for number in range(row_count)
    ]
    assert row_count == 3_000 and steps == sorted(steps, reverse=True)
    assert "SinglePartition" not in get_physical_plan(numbered_df)


def test_number_rows_handles_empty_input(skewed):
    numbered_df, row_count = number_rows(skewed.where("step = 0"), ["step"], "number")
    assert (numbered_df.collect(), row_count) == ([], 0)


def test_ties_share_rank_across_range_partitions(skewed):
    rank = F.rank().over(Window.orderBy(F.asc_nulls_last("owner")))
    assert rows_of(rank_rows(skewed, ["owner"], "rank")) == rows_of(
        skewed.select("*", rank)
    )


@pytest.mark.parametrize(
    "groups", [1, 300, 1_000_000], ids=["all cut", "hot cut", "none cut"], indirect=True
)
def test_sorted_groups_match_window_functions(skewed, groups):
    actual_df = (
        groups.with_row_number("number").with_previous("before", F.col("state")).rows()
    )
    expected_df = skewed.select(
        "*", F.row_number().over(owner_window()), F.lag("state").over(owner_window())
    )
    assert rows_of(actual_df) == rows_of(expected_df)


def test_with_next_skips_ranges_emptied_by_filter(skewed, groups):
    is_extreme_step = F.abs(F.col("step") / 2.0**63) > 0.9
    actual_df = groups.where(is_extreme_step).with_next("after", F.col("step")).rows()
    expected_df = skewed.where(is_extreme_step).select(
        "*", F.lead("step").over(owner_window())
    )
    assert rows_of(actual_df) == rows_of(expected_df)


def test_suffix_minimum_propagates_across_all_null_ranges(skewed, groups):
    sparse_step = F.when(F.col("step") % 400 == 0, F.col("step"))
    suffix_window = owner_window().rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    expected_df = skewed.select("*", F.min(sparse_step).over(suffix_window))
    assert rows_of(groups.with_least_from_here("next", sparse_step).rows()) == rows_of(
        expected_df
    )


def test_hot_key_rows_are_numbered_across_multiple_partitions(groups):
    numbered_df = (
        groups.with_row_number("number")
        .rows()
        .withColumn("task", F.spark_partition_id())
    )
    assert len({row.task for row in numbered_df.collect() if row.owner == 5}) > 1


@pytest.mark.parametrize("limit, is_broadcast", [(0, False), (1_000_000, True)])
def test_boundary_values_are_broadcast_only_within_limit(
    groups, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    plan = get_physical_plan(groups.with_previous("before", F.col("state")).rows())
    assert bool(re.search("BroadcastHashJoin.*LeftOuter", plan)) == is_broadcast
