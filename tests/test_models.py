"""Check models for holdout performance against baselines, accurate metrics and data leakage."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from slotgrid.operators.cooccurrence import (
    build_baskets,
    rank_by_popularity,
    count_cooccurrences,
)
from slotgrid.operators.suggestions import recommend_items
from slotgrid.plans.enrollment.report import select_seminars
from slotgrid.plans.models import queries
from slotgrid.plans.planning.audiences import choices
from slotgrid.sources.schemas import SIGNUPS
from slotgrid.sources.tables import ParquetSources
from tests.support import read_rows, rows_of

WEEK = timedelta(days=7)


def get_reported_metrics(df, column):
    metrics = df.schema[column].metadata
    return metrics["achieved"], metrics["baseline"]


def load_usable_signups(data_dir):
    seminar_ids = {row[0] for row in read_rows(data_dir, "seminars")}
    rows = read_rows(data_dir, SIGNUPS)
    valid_signups = [
        (user, seminar, ts)
        for user, seminar, _, ts in rows
        if user is not None and seminar in seminar_ids
    ]
    return seminar_ids, valid_signups


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir):
    seminar_ids, signups = load_usable_signups(medium_dir)
    daily_counts = Counter((seminar, ts.date()) for _, seminar, ts in signups if ts)
    holdout_days = [
        max(day for _, day in daily_counts) - timedelta(days=offset)
        for offset in range(7)
    ]
    result_df = queries.enrollment_forecast(spark, medium_dir)
    rows = rows_of(result_df)
    expected = sorted(
        (seminar, day, daily_counts[seminar, day])
        for seminar in seminar_ids
        for day in holdout_days
    )
    assert [row[:3] for row in rows] == expected
    model_sse = sum((predicted - actual) ** 2 for _, _, actual, predicted in rows)
    baseline_sse = sum(
        (daily_counts[seminar, day - WEEK] - actual) ** 2
        for seminar, day, actual, _ in rows
    )
    assert get_reported_metrics(result_df, "predicted") == pytest.approx(
        (model_sse, baseline_sse)
    )
    assert model_sse < 0.7 * baseline_sse


def test_forecast_extrapolates_trend_regardless_of_holdout_data(spark, make_sources):
    start = datetime(2025, 3, 3)
    days = [*range(7)] * 4 + [*range(7, 14)] * 6
    history = [(1, 1, 1, start + timedelta(days=day)) for day in days]
    holdout_spike = [(1, 2, 1, start + timedelta(days=20))] * 500
    sources = make_sources(
        seminars=[(1,), (2,)], seminar_enrollement=history + holdout_spike
    )
    predicted = [
        row[3] for row in rows_of(queries.enrollment_forecast(spark, sources.folder))
    ]
    assert predicted == pytest.approx([9] * 7 + [0] * 7)


def test_forecast_extrapolates_steep_trend_without_clipping(spark, make_sources):
    days = [day for day in range(21) for _ in range(8 ** (day // 7))] + [27]
    signups = [(1, 1, 1, datetime(2025, 3, 3) + timedelta(days=day)) for day in days]
    sources = make_sources(seminars=[(1,)], seminar_enrollement=signups)
    predicted = [
        row[3] for row in rows_of(queries.enrollment_forecast(spark, sources.folder))
    ]
    assert predicted == pytest.approx([512] * 7)


def test_forecast_is_robust_to_historical_spike_of_duplicates(
    spark, medium_dir, make_sources
):
    seminars = read_rows(medium_dir, "seminars")
    signups = read_rows(medium_dir, SIGNUPS)
    duplicates = [(1, seminars[0][0], 1, datetime(2025, 3, 14))] * (len(signups) // 2)
    sources = make_sources(seminars=seminars, seminar_enrollement=signups + duplicates)
    model_sse, baseline_sse = get_reported_metrics(
        queries.enrollment_forecast(spark, sources.folder), "predicted"
    )
    assert model_sse < 0.7 * baseline_sse


@pytest.mark.parametrize(
    "earlier", [[], [datetime(1970, 1, 1)], [datetime(2025, 2, 22)]]
)
def test_forecast_is_finite_with_sparse_history(spark, make_sources, earlier):
    signups = [(1, 1, None, ts) for ts in [*earlier, datetime(2025, 3, 1), None]]
    sources = make_sources(seminars=[(1,), (2,)], seminar_enrollement=signups)
    predicted = [
        row[3] for row in rows_of(queries.enrollment_forecast(spark, sources.folder))
    ]
    assert len(predicted) == 14 and all(0 <= value < math.inf for value in predicted)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_recommendations_exclude_seen_items_and_beat_popularity_baseline(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    seminar_ids, signups = load_usable_signups(data_dir)
    cutoff = max(ts for *_, ts in read_rows(data_dir, SIGNUPS) if ts) - WEEK
    train_pairs = {
        (user, seminar) for user, seminar, ts in signups if ts is None or ts <= cutoff
    }
    holdout_pairs = {(user, seminar) for user, seminar, _ in signups} - train_pairs
    user_counts = Counter(seminar for _, seminar in train_pairs)
    by_popularity = sorted(
        seminar_ids, key=lambda seminar: (-user_counts[seminar], seminar)
    )

    result_df = queries.seminar_recommendations(spark, data_dir)
    recommendations_by_user = defaultdict(list)
    for user, *recommendation in rows_of(result_df):
        recommendations_by_user[user].append(recommendation)
    assert recommendations_by_user.keys() == {user for user, _ in train_pairs}
    model_hits = baseline_hits = 0
    for user, recommendations in recommendations_by_user.items():
        ranks, seminars, scores = zip(*recommendations)
        candidates = [
            seminar for seminar in by_popularity if (user, seminar) not in train_pairs
        ]
        assert list(ranks) == list(range(1, min(5, len(candidates)) + 1))
        assert len(set(seminars) & set(candidates)) == len(ranks)
        assert list(scores) == sorted(scores, reverse=True)
        model_hits += sum((user, seminar) in holdout_pairs for seminar in seminars)
        baseline_hits += sum(
            (user, seminar) in holdout_pairs for seminar in candidates[:5]
        )
    assert get_reported_metrics(result_df, "score") == (model_hits, baseline_hits)
    assert tables == "awkward_dir" or model_hits > 2 * baseline_hits


def test_holdout_signups_do_not_leak_into_recommendations(spark, make_sources):
    early_ts = datetime(2025, 3, 1)
    late_ts = datetime(2025, 3, 30)
    base_signups = [
        (1, 1, 1, early_ts),
        (2, 1, 1, early_ts),
        (2, 2, 1, early_ts),
        (None, 1, 1, late_ts),
    ]

    def get_recommendations(signups):
        sources = make_sources(seminars=[(1,), (2,), (3,)], seminar_enrollement=signups)
        return rows_of(queries.seminar_recommendations(spark, sources.folder))

    expected = get_recommendations(base_signups)
    assert [row[:3] for row in expected] == [(1, 1, 2), (1, 2, 3), (2, 1, 3)]
    assert (
        get_recommendations(
            base_signups + [(user, 3, 1, late_ts) for user in range(50)]
        )
        == expected
    )


def test_recommendations_are_independent_of_block_size(spark, awkward_dir):
    sources = ParquetSources(spark, awkward_dir)
    choices_df = choices(sources.signups, sources.seminars, "seminar_number")
    small_basket_choices_df = choices_df.withColumn(
        "user_id", F.xxhash64("user_id", "seminar_number")
    )
    baskets = build_baskets(
        choices_df.union(small_basket_choices_df), "user_id", "seminar_id"
    )
    counts_df = count_cooccurrences(baskets)
    ranking = rank_by_popularity(select_seminars(sources.seminars), counts_df)
    one_block_df, four_blocks_df = (
        recommend_items(baskets, counts_df, ranking, 8, block_cells)
        for block_cells in (1000, 90)
    )
    assert rows_of(one_block_df) == rows_of(four_blocks_df) != []


def area_under_roc(labels, scores):
    positives = sum(labels)
    rank_sum = sum(
        rank for rank, label in zip(pd.Series(scores).rank(), labels) if label
    )
    return (
        (rank_sum - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def test_response_model_beats_conversion_count_baseline_without_leakage(
    spark, medium_dir, make_sources
):
    send_log = read_rows(medium_dir, "send_log")
    signups = read_rows(medium_dir, SIGNUPS)
    deliveries, signup_times = {}, defaultdict(list)
    for _, campaign, user, ts, outcome, _ in sorted(send_log, key=lambda row: row[3]):
        if outcome == "sent":
            deliveries.setdefault((campaign, user), ts)
    for user, _, _, ts in signups:
        signup_times[user] += [ts] if ts else []
    converted = {
        key: any(
            ts <= signup_ts < ts + timedelta(minutes=15)
            for signup_ts in signup_times[key[1]]
        )
        for key, ts in deliveries.items()
    }
    _, latest_campaign = max((ts, campaign) for (campaign, _), ts in deliveries.items())
    cutoff = min(
        ts for (campaign, _), ts in deliveries.items() if campaign == latest_campaign
    )
    prior_conversions = Counter(
        key[1] for key, ts in deliveries.items() if ts < cutoff and converted[key]
    )

    result_df = queries.reminder_response_model(spark, medium_dir)
    users, campaigns, labels, probabilities = zip(*rows_of(result_df))
    expected = [
        (user, campaign, label)
        for (campaign, user), label in converted.items()
        if campaign == latest_campaign
    ]
    assert list(zip(users, campaigns, labels)) == sorted(expected)
    model_auc = area_under_roc(labels, probabilities)
    baseline_auc = area_under_roc(labels, [prior_conversions[user] for user in users])
    assert get_reported_metrics(result_df, "probability") == pytest.approx(
        (model_auc, baseline_auc)
    )
    assert model_auc > baseline_auc + 0.05

    pre_cutoff_signups = [row for row in signups if row[3] and row[3] < cutoff]
    pre_cutoff_dir = make_sources(
        send_log=send_log, seminar_enrollement=pre_cutoff_signups
    ).folder
    pre_cutoff_probabilities = [
        row[3]
        for row in rows_of(queries.reminder_response_model(spark, pre_cutoff_dir))
    ]
    assert pre_cutoff_probabilities == pytest.approx(probabilities, abs=1e-6)


def test_response_model_predicts_fifty_percent_for_first_campaign(spark, make_sources):
    ts = datetime(2025, 3, 9, 2, 30)
    sources = make_sources(
        send_log=[
            (1, "first", 1, ts, "sent"),
            (2, "first", 2, ts, "sent"),
            (3, "first", 3, ts),
        ],
        seminar_enrollement=[
            (1, None, None, ts),
            (2, 1, 1, ts + timedelta(minutes=15)),
        ],
    )
    actual = rows_of(queries.reminder_response_model(spark, sources.folder))
    assert actual == [(1, "first", True, 0.5), (2, "first", False, 0.5)]
