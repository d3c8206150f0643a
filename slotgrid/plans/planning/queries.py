"""Planning queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from slotgrid.plans.planning import agendas, audiences, overlaps, seating
from slotgrid.plans.planning.timetable import plan_timetable
from slotgrid.sources.tables import ParquetSources


def user_agenda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's ordered agenda from their sign-ups and counseling bookings."""
    return agendas.build_agendas(ParquetSources(spark, data_dir))


def double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with multiple bookings that start at the same time."""
    return agendas.find_double_bookings(ParquetSources(spark, data_dir))


def booking_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's bookings whose time intervals overlap."""
    return overlaps.find_overlapping_bookings(ParquetSources(spark, data_dir))


def seminar_waitlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admit sign-ups in order up to the room's capacity, and waitlist the rest."""
    return seating.build_waitlists(ParquetSources(spark, data_dir))


def room_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the largest free rooms to the largest sessions, and count unseated attendees."""
    return seating.assign_rooms(ParquetSources(spark, data_dir))


def counseling_rebooking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose free slots with the same counselor for appointments that conflict with seminars."""
    sources = ParquetSources(spark, data_dir)
    return agendas.rebook_conflicting_appointments(
        sources.counseling, sources.signups, sources.slots
    )


def seminar_co_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared attendees per seminar pair, to show which should not run at the same time."""
    sources = ParquetSources(spark, data_dir)
    return audiences.audience_overlaps(sources.signups, sources.seminars).selectExpr(
        "a AS seminar_a",
        "b AS seminar_b",
        "shared AS shared_users",
        "shared / either AS overlap",
    )


def seminar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group seminars into tracks by shared audiences, so that a wide report can be split."""
    sources = ParquetSources(spark, data_dir)
    return audiences.cluster_seminars_into_tracks(sources.signups, sources.seminars)


def counselor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split counselors into groups that share no attendees and can be rescheduled independently."""
    sources = ParquetSources(spark, data_dir)
    return audiences.independent_counselor_groups(
        sources.counseling, sources.counselors
    )


def seminar_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign seminars to time slots to reduce the number of users with schedule conflicts."""
    sources = ParquetSources(spark, data_dir)
    return plan_timetable(sources.signups, sources.seminars, sources.slots).report(
        "clashing_users"
    )
