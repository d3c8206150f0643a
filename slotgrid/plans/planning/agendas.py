"""Build user agendas, detect booking conflicts and rebook conflicting appointments.

Times are compared as strings, so only identical start times conflict. See ``overlaps`` for
duration-based conflict detection.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotgrid.operators.joins import (
    broadcast_if_small,
    find_hot_keys,
    lookup_join,
    skew_split_join,
)
from slotgrid.operators.matching import assign_slots
from slotgrid.operators.ordering import SortedGroups
from slotgrid.sources.tables import Sources
from slotgrid.storage.scratch import materialize

SEMINAR, COUNSELING = "seminar", "counseling"


def select_seminar_bookings(
    signups: DataFrame, slots: DataFrame, *columns: str
) -> DataFrame:
    """Select ``user_id``, ``seminar_id`` and ``starts_at`` for sign-ups with a user and a time."""
    start_times = (
        slots.where("starts_at IS NOT NULL")
        .select("seminar_number", "starts_at")
        .distinct()
    )
    bookings = lookup_join(signups, broadcast_if_small(start_times), "seminar_number")
    return bookings.where("user_id IS NOT NULL").select(
        "user_id", "seminar_id", "starts_at", *columns
    )


def select_appointments(counseling: DataFrame) -> DataFrame:
    """Select ``user_id``, ``counselor_id`` and ``slot_time``, dropping rows where any is null."""
    return counseling.select("user_id", "counselor_id", "slot_time").dropna()


def union_bookings(sources: Sources) -> DataFrame:
    """Union the seminar and counseling bookings with a known ``ref_id``, keeping duplicates."""

    def normalize(kind: str, bookings: DataFrame, dimension: DataFrame) -> DataFrame:
        bookings = bookings.toDF("user_id", "ref_id", "start_time").withColumn(
            "kind", F.lit(kind)
        )
        return skew_split_join(
            bookings, dimension.selectExpr("id AS ref_id"), "ref_id", "semi"
        )

    seminars = normalize(
        SEMINAR,
        select_seminar_bookings(sources.signups, sources.slots),
        sources.seminars,
    )
    return seminars.union(
        normalize(
            COUNSELING, select_appointments(sources.counseling), sources.counselors
        )
    )


def find_double_bookings(sources: Sources) -> DataFrame:
    """Find (user, start time) pairs with multiple distinct bookings and list the booked ids."""

    def sorted_ref_ids(kind: str) -> Column:
        return F.sort_array(
            F.filter("booked", lambda booking: booking["kind"] == kind)["ref_id"]
        )

    return (
        union_bookings(sources)
        .groupBy("user_id", "start_time")
        .agg(F.collect_set(F.struct("kind", "ref_id")).alias("booked"))
        .where(F.size("booked") > 1)
        .withColumns(
            {
                "seminar_ids": sorted_ref_ids(SEMINAR),
                "counselor_ids": sorted_ref_ids(COUNSELING),
            }
        )
        .drop("booked")
    )


def build_agendas(sources: Sources) -> DataFrame:
    """Number each user's bookings by start time, then kind (counseling first), then id.

    Shared accounts can cause severe skew, so hot users are split across tasks.
    Labels are joined after the sort.
    """
    order_by = ["start_time", "kind", "ref_id"]
    bookings = materialize(union_bookings(sources).distinct())
    by_user = SortedGroups.of(bookings, order_by, find_hot_keys(bookings, "user_id"))
    numbered = by_user.with_row_number("item_no").rows()
    titles = sources.seminars.select(F.lit(SEMINAR), "id", "title")
    names = sources.counselors.select(F.lit(COUNSELING), "id", "full_name")
    labels = titles.union(names).toDF("kind", "ref_id", "label")
    labelled = skew_split_join(
        numbered, labels, ["kind", "ref_id"], sample_from=bookings
    )
    return labelled.select("user_id", F.col("item_no").cast("int"), *order_by, "label")


def rebook_conflicting_appointments(
    counseling: DataFrame, signups: DataFrame, slots: DataFrame
) -> DataFrame:
    """Propose a ``new_time`` for each appointment that conflicts with one of its user's seminars.

    The new time is a free slot with the same counselor when the user has no other booking. Each
    slot is assigned at most once, and ``new_time`` is null only if no eligible slot remains.
    """
    join_keys = ["person", "time"]
    appointments = select_appointments(counseling).toDF("person", "pool", "time")
    counseling_times = appointments.select(*join_keys)
    seminar_times = (
        select_seminar_bookings(signups, slots).drop("seminar_id").toDF(*join_keys)
    )
    conflict_times = counseling_times.distinct().join(
        seminar_times.distinct(), join_keys
    )
    conflicts = lookup_join(appointments.distinct(), conflict_times, join_keys)
    free_slots = (
        counseling.groupBy(
            F.col("counselor_id").alias("pool"), F.col("slot_time").alias("time")
        )
        .agg(F.count("user_id").alias("holders"))
        .where("holders = 0 AND pool IS NOT NULL AND time IS NOT NULL")
        .drop("holders")
    )
    busy_times = seminar_times.union(counseling_times)
    assignments = assign_slots(
        conflicts.withColumnRenamed("time", "request"), free_slots, busy_times
    )
    return assignments.selectExpr(
        "person AS user_id",
        "pool AS counselor_id",
        "request AS slot_time",
        "time AS new_time",
    )
