"""Assign each seminar one start time, minimizing the number of users with scheduling conflicts.

This is weighted graph colouring: seminars are nodes, shared users give edge weights, and start
times are colours. It is NP-hard, so this finds a local optimum, largest seminars first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotgrid.operators.colouring import colour_nodes
from slotgrid.operators.cooccurrence import (
    build_baskets,
    rank_by_popularity,
    count_cooccurrences,
)
from slotgrid.operators.joins import lookup_join, skew_split_join
from slotgrid.operators.ordering import NumberedRows, number_rows
from slotgrid.plans.enrollment.report import (
    select_seminars,
    count_signups,
    totals_by_start,
)
from slotgrid.plans.evaluation import EvaluationResult
from slotgrid.plans.planning.audiences import choices
from slotgrid.storage.scratch import materialize

_FULL_WEIGHT = 1000


def plan_timetable(
    signups: DataFrame, seminars: DataFrame, slots: DataFrame
) -> EvaluationResult:
    """Assign each seminar a slot and report its ``audience`` and remaining ``clashing_users``.

    The slot is null only if no slot has both a number and a time. The baseline schedules each
    seminar at the start time for which it currently has the most sign-ups.
    """
    valid_slots = slots.select("seminar_number", "starts_at").dropna()
    first_slots = valid_slots.groupBy("starts_at").agg(
        F.min("seminar_number").alias("seminar_number")
    )
    start_times = number_rows(first_slots, ["starts_at"], "colour")
    baskets = materialize(
        build_baskets(choices(signups, seminars), "user_id", "seminar_id")
    )

    # Down-weight users with many seminars: separating one pair is less likely to avoid a conflict.
    basket_penalty = (F.size("items") / max(start_times.size, 1)) ** 2
    pair_counts = count_cooccurrences(
        baskets, weight=F.ceil(_FULL_WEIGHT / (1 + basket_penalty))
    )
    ranking, num_seminars = rank_by_popularity(select_seminars(seminars), pair_counts)
    nodes = NumberedRows(
        ranking.selectExpr("item AS node", "rank AS turn"), num_seminars
    )
    edges = pair_counts.where("a < b").withColumnRenamed("shared", "weight")
    colours = colour_nodes(nodes, edges, max(start_times.size, 1)).toDF(
        "seminar_id", "colour"
    )
    timetable = materialize(
        lookup_join(colours, start_times.rows, "colour", "left").drop("colour")
    )

    user_slots = materialize(_count_concurrent_seminars(baskets, timetable))
    audience_counts = (
        baskets.select(F.explode("items").alias("seminar_id"))
        .groupBy("seminar_id")
        .count()
    )
    conflict_free_counts = user_slots.where("at_once = 1").groupBy("seminar_id").count()
    result = (
        select_seminars(seminars, "title")
        .join(timetable, "seminar_id")
        .join(audience_counts.toDF("seminar_id", "audience"), "seminar_id", "left")
        .join(conflict_free_counts, "seminar_id", "left")
        .fillna(0, ["audience", "count"])
        .selectExpr("* EXCEPT (count)", "audience - count AS clashing_users")
    )
    baseline = _count_concurrent_seminars(
        baskets, materialize(_most_chosen_times(signups, valid_slots))
    )
    return EvaluationResult(
        result,
        "users with a clash",
        _count_users_with_conflicts(user_slots),
        _count_users_with_conflicts(baseline),
    )


def _most_chosen_times(signups: DataFrame, slots: DataFrame) -> DataFrame:
    most_popular_time = F.max_by("starts_at", F.struct("total", "starts_at")).alias(
        "starts_at"
    )
    return (
        totals_by_start(count_signups(signups), slots)
        .groupBy("seminar_id")
        .agg(most_popular_time)
    )


def _count_concurrent_seminars(baskets: DataFrame, timetable: DataFrame) -> DataFrame:
    """Return the seminar count (``at_once``) and minimum seminar ID per user and start time."""
    enrollments = baskets.select("user_id", F.explode("items").alias("seminar_id"))
    by_user_slot = skew_split_join(enrollments, timetable, "seminar_id").groupBy(
        "user_id", "starts_at"
    )
    return by_user_slot.agg(
        F.count("*").alias("at_once"), F.min("seminar_id").alias("seminar_id")
    )


def _count_users_with_conflicts(user_slots: DataFrame) -> int:
    return user_slots.where("at_once > 1").select("user_id").distinct().count()
