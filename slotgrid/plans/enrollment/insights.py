"""Metrics for organisers that supplement the enrollment report."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotgrid.functions.clock import refresh_window
from slotgrid.operators.joins import broadcast_if_small, lookup_join, skew_split_join
from slotgrid.plans.enrollment.report import (
    select_seminars,
    count_signups,
    count_slot_listings,
    totals_by_start,
)
from slotgrid.storage.scratch import materialize

# 2**13 registers give distinct counts a standard error of about 1.2%.
_SKETCH_BITS = 13


def _explode_scopes(**labels: Column) -> Column:
    """Explode each row into one row per scope, with ``scope`` and ``label`` columns."""
    scopes = [
        F.struct(F.lit(scope).alias("scope"), label.cast("string").alias("label"))
        for scope, label in labels.items()
    ]
    return F.inline(F.array(*scopes))


def compute_marginal_totals(
    seminars: DataFrame, slots: DataFrame, signups: DataFrame
) -> DataFrame:
    """Count sign-ups and distinct attendees per seminar, per start time and overall, zero-filled.

    Attendees are counted by flagging each user's first row in each scope. A distinct count over the
    three scopes would make each task hold three copies of its sign-ups.
    """
    seminar_ids = select_seminars(seminars)
    slot_counts = count_slot_listings(slots).where("starts_at IS NOT NULL")
    valid_signups = skew_split_join(
        signups.where("user_id IS NOT NULL"), seminar_ids, "seminar_id", "semi"
    )
    seminar = F.col("seminar_id")
    start = F.col("starts_at")
    overall = F.lit("all")
    scope = (
        F.when(seminar.isNotNull(), "seminar")
        .when(start.isNotNull(), "start")
        .otherwise("all")
    )
    label = F.coalesce(seminar.cast("string"), start, overall)
    attendees = (
        F.when(seminar.isNotNull(), F.count_if("first_in_seminar"))
        .when(start.isNotNull(), F.count_if("first_at_start"))
        .otherwise(F.count_if("first_of_all"))
    )
    totals = (
        _aggregate_user_signups(
            lookup_join(
                valid_signups, broadcast_if_small(slot_counts), "seminar_number"
            )
        )
        .groupingSets([[seminar], [start], []], seminar, start)
        .agg(F.sum("signups").alias("signups"), attendees.alias("attendees"))
        .select(scope.alias("scope"), label.alias("label"), "signups", "attendees")
    )
    all_labels = (
        seminar_ids.select(_explode_scopes(seminar=seminar))
        .union(slot_counts.select(_explode_scopes(start=start)).distinct())
        .union(
            signups.sparkSession.range(0, 1, numPartitions=1).select(
                _explode_scopes(all=overall)
            )
        )
    )
    return all_labels.join(totals, ["scope", "label"], "left").fillna(0)


def _aggregate_user_signups(matches: DataFrame) -> DataFrame:
    """Count ``signups`` per user, seminar and start time, flagging each user's first row per scope.

    Duplicates are aggregated first, so the catalogue size bounds the window partition of even the
    most active account.
    """
    seminar = F.col("seminar_id")
    start = F.col("starts_at")
    user_window = Window.partitionBy("user_id")
    return (
        matches.groupBy("user_id", seminar, start)
        .agg(F.sum("listings").alias("signups"))
        .withColumn("seminar_before", F.lag(seminar).over(user_window.orderBy(seminar)))
        .withColumn("start_before", F.lag(start).over(user_window.orderBy(start)))
        .selectExpr(
            "seminar_id",
            "starts_at",
            "signups",
            "seminar_id IS DISTINCT FROM seminar_before AS first_in_seminar",
            "starts_at IS DISTINCT FROM start_before AS first_at_start",
            "seminar_before IS NULL AS first_of_all",
        )
    )


def top_seminars_by_start_time(
    seminars: DataFrame, slots: DataFrame, signups: DataFrame, places: int = 3
) -> DataFrame:
    """Return the top seminars by sign-ups per start time, with their ``share`` of that time's total.

    Sums are computed outside the window so that Spark can apply the top-N limit within each task.
    """
    totals = totals_by_start(
        count_signups(signups), slots.where("starts_at IS NOT NULL")
    )
    totals = materialize(
        lookup_join(totals, select_seminars(seminars, "title"), "seminar_id")
    )
    rank_window = Window.partitionBy("starts_at").orderBy(F.desc("total"), "seminar_id")
    ranked = totals.withColumn("place", F.row_number().over(rank_window))
    start_totals = totals.groupBy("starts_at").agg(F.sum("total").alias("everyone"))
    return lookup_join(
        ranked.where(F.col("place") <= places), start_totals, "starts_at"
    ).selectExpr(
        "starts_at",
        "place",
        "seminar_id",
        "title",
        "total",
        "total / everyone AS share",
    )


def find_room_conflicts(
    seminars: DataFrame, slots: DataFrame, signups: DataFrame
) -> DataFrame:
    """Find seminars that share a room and have sign-ups at the same start time."""
    totals = totals_by_start(
        count_signups(signups), slots.where("starts_at IS NOT NULL")
    )
    seminar_rooms = select_seminars(seminars, "title", "room").where("room != ''")
    sessions = materialize(lookup_join(totals, seminar_rooms, "seminar_id"))
    room_counts = sessions.groupBy("room", "starts_at").agg(
        F.count("*").alias("seminars_in_room")
    )
    return lookup_join(
        sessions, room_counts.where("seminars_in_room > 1"), ["room", "starts_at"]
    ).select("room", "starts_at", "seminar_id", "title", "total", "seminars_in_room")


def cumulative_signups_by_refresh(
    seminars: DataFrame, slots: DataFrame, signups: DataFrame
) -> DataFrame:
    """Return the sign-ups ``added`` and the running ``total`` per seminar and report refresh.

    The running sum reads one row per five-minute interval, so the window partition stays small even
    for the most popular seminar.
    """
    timestamped = signups.where("user_id IS NOT NULL AND enrolled_at IS NOT NULL")
    valid_signups = skew_split_join(
        timestamped, select_seminars(seminars), "seminar_id", "semi"
    )
    valid_signups = lookup_join(
        valid_signups, broadcast_if_small(slots), "seminar_number", "semi"
    )
    cumulative_window = Window.partitionBy("seminar_id").orderBy("refresh_at")
    return (
        valid_signups.select(
            "seminar_id", refresh_window("enrolled_at")["end"].alias("refresh_at")
        )
        .groupBy("seminar_id", "refresh_at")
        .agg(F.count("*").alias("added"))
        .withColumn("total", F.sum("added").over(cumulative_window))
    )


def estimate_reach(signups: DataFrame) -> DataFrame:
    """Count sign-ups and estimate distinct attendees per seminar, slot and day, and overall.

    Only HyperLogLog sketches are shuffled. The slot, day and overall sketches are merged from one
    sketch per (slot, day) pair, so each row is sketched twice instead of four times.
    """
    user_signups = signups.where("user_id IS NOT NULL").withColumn(
        "day", F.to_date("enrolled_at")
    )
    agg_exprs = [
        F.count("*").alias("n"),
        F.hll_sketch_agg("user_id", _SKETCH_BITS).alias("users"),
    ]
    by_seminar = user_signups.groupBy("seminar_id").agg(*agg_exprs)
    by_time = user_signups.groupBy("seminar_number", "day").agg(*agg_exprs)
    time_scopes = _explode_scopes(
        slot=F.col("seminar_number"), day=F.col("day"), all=F.lit("all")
    )
    return (
        by_seminar.select(_explode_scopes(seminar=F.col("seminar_id")), "n", "users")
        .union(by_time.select(time_scopes, "n", "users"))
        .where("label IS NOT NULL")
        .groupBy("scope", "label")
        .agg(
            F.sum("n").alias("signups"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("attendees"),
        )
    )
