"""Detect overlapping bookings using seminar and counseling durations.

A sweep line sorts each user's start and end events once and keeps running counts, so a user with
n bookings costs O(n log n) rather than O(n^2). Hot keys (shared accounts) are split across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotgrid.functions.clock import MINUTE_MICROSECONDS, microseconds_of_day
from slotgrid.operators.joins import find_hot_keys, lookup_join, skew_split_join
from slotgrid.operators.ordering import SortedGroups
from slotgrid.plans.planning.agendas import COUNSELING, SEMINAR, union_bookings
from slotgrid.sources.tables import Sources
from slotgrid.storage.scratch import materialize

DEFAULT_MINUTES = 30
MAX_MINUTES = 24 * 60

_BOOKING_KEY = ["user_id", "kind", "ref_id", "start_time"]


def with_time_interval(df: DataFrame, time_col: str) -> DataFrame:
    """Add ``begins`` and ``ends`` in microseconds since midnight, dropping rows with invalid times.

    The duration is ``minutes`` if it is between one minute and one day, else ``DEFAULT_MINUTES``.
    """
    valid_minutes = F.when(F.col("minutes").between(1, MAX_MINUTES), F.col("minutes"))
    duration = F.coalesce(valid_minutes, F.lit(DEFAULT_MINUTES)) * MINUTE_MICROSECONDS
    valid_rows = df.withColumn("begins", microseconds_of_day(F.col(time_col))).where(
        "begins IS NOT NULL"
    )
    return valid_rows.withColumn("ends", F.col("begins") + duration).drop("minutes")


def find_overlapping_bookings(sources: Sources) -> DataFrame:
    """Return each user's overlapping bookings with their overlap count and conflict group.

    A conflict group is a set of transitively overlapping bookings; ``clash_start`` is its minimum
    start time and ``clash_size`` its booking count. Back-to-back bookings do not overlap.
    """
    durations = (
        sources.seminar_durations.select(F.lit(SEMINAR), "seminar_id", "minutes")
        .union(
            sources.counseling_durations.select(
                F.lit(COUNSELING), "counselor_id", "minutes"
            )
        )
        .toDF("kind", "ref_id", "minutes")
    )
    bookings = materialize(union_bookings(sources).distinct())
    intervals = with_time_interval(
        skew_split_join(bookings, durations, ["kind", "ref_id"], "left"), "start_time"
    )
    # End events sort before start events at the same time.
    events = intervals.select(
        *_BOOKING_KEY, F.posexplode(F.array("ends", "begins")).alias("is_start", "at")
    )
    hot_keys = find_hot_keys(bookings, "user_id")
    is_start = F.col("is_start") == 1
    running_counts = (
        SortedGroups.of(events, ["at", "is_start", *_BOOKING_KEY[1:]], hot_keys)
        .with_running_count("started", is_start)
        .with_running_count("ended", ~is_start)
        .with_running_count(
            "clash_no", is_start & (F.col("started") - F.col("ended") == 1)
        )
        .rows()
    )
    # Count bookings that start before this one ends, excluding itself and those ended by its start.
    n_overlaps = F.max("started") - F.min("ended") - 1
    overlap_counts = running_counts.groupBy(*_BOOKING_KEY, "clash_no").agg(
        n_overlaps.alias("n_overlaps")
    )
    overlapping = materialize(overlap_counts.where("n_overlaps > 0"))
    conflict_groups = overlapping.groupBy("user_id", "clash_no").agg(
        F.min("start_time").alias("clash_start"), F.count("*").alias("clash_size")
    )
    enriched = lookup_join(overlapping, conflict_groups, ["user_id", "clash_no"])
    return enriched.select(*_BOOKING_KEY, "n_overlaps", "clash_start", "clash_size")
