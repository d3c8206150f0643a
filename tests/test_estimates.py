"""Tests that approximate aggregations stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from slotgrid.operators.sketches import find_heavy_hitters
from slotgrid.plans.enrollment.queries import approx_attendee_reach, approx_heavy_users
from slotgrid.plans.reminders.queries import approx_send_latency
from slotgrid.sources.schemas import SIGNUPS
from tests.support import read_rows, rows_of


@pytest.fixture(params=["large", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return str(data_root / "sf0.1") if request.param == "large" else awkward_dir


def assert_heavy_hitters(estimates, exact_counts, min_support):
    threshold = min_support * sum(exact_counts.values())
    assert {
        value for value, count in exact_counts.items() if count >= threshold
    } <= estimates.keys()
    assert all(exact_counts[value] >= threshold / 2 for value in estimates)
    assert all(
        abs(exact_counts[value] - estimate) <= threshold / 4
        for value, estimate in estimates.items()
    )


def test_heavy_users_includes_frequent_and_excludes_infrequent_users(spark, data_dir):
    exact_counts = Counter(
        user_id for user_id, *_ in read_rows(data_dir, SIGNUPS) if user_id is not None
    )
    assert_heavy_hitters(
        dict(rows_of(approx_heavy_users(spark, data_dir))), exact_counts, 0.001
    )


def test_heavy_hitter_error_bounds_hold_when_sketch_capacity_is_exceeded(spark):
    values_df = spark.range(0, 100_000, numPartitions=5).selectExpr(
        "if(id % 2 = 0, -id, floor(sqrt(pmod(hash(id), 3600)))) AS value"
    )
    exact_counts = Counter(value for (value,) in rows_of(values_df))
    estimates = dict(rows_of(find_heavy_hitters(values_df, "value", 0.01)))
    assert len(estimates) > 10
    assert_heavy_hitters(estimates, exact_counts, 0.01)


def test_distinct_attendee_estimates_are_within_five_percent(spark, data_dir):
    users_by_group = defaultdict(list)
    for user_id, seminar, slot, timestamp in read_rows(data_dir, SIGNUPS):
        labels = {
            "seminar": seminar,
            "slot": slot,
            "day": timestamp and timestamp.date(),
            "all": "all",
        }
        for scope, label in labels.items():
            if user_id is not None and label is not None:
                users_by_group[scope, str(label)].append(user_id)
    actual = rows_of(approx_attendee_reach(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(user_ids)) for key, user_ids in users_by_group.items()
    )
    for scope, label, _, attendees in actual:
        assert attendees == pytest.approx(
            len(set(users_by_group[scope, label])), rel=0.05, abs=2
        )


def test_latency_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    latencies = defaultdict(list)
    for _, campaign, _, _, outcome, latency in set(read_rows(data_dir, "send_log")):
        if outcome is not None and latency is not None:
            latencies[campaign, outcome].append(latency)
    actual = rows_of(approx_send_latency(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(values)) for key, values in latencies.items()
    )
    for campaign, outcome, count, *estimates in actual:
        sorted_latencies = sorted(latencies[campaign, outcome])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert (
                sorted_latencies[min_rank - 1]
                <= estimate
                <= sorted_latencies[max_rank - 1]
            )
