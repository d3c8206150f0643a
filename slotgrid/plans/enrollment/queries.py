"""Enrollment queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotgrid.functions.cells import format_boolean, plain_text, time_of_day_text
from slotgrid.operators.joins import lookup_join, skew_split_join
from slotgrid.operators.sketches import find_heavy_hitters
from slotgrid.plans.enrollment import insights, report, upkeep
from slotgrid.sinks.worksheet import overlay_worksheet
from slotgrid.sources.schemas import SIGNUPS
from slotgrid.sources.tables import ParquetSources
from slotgrid.storage.scratch import scratch_path
from slotgrid.storage.table import Table

# Heavy-hitter threshold: an account with this share of all sign-ups distorts the report.
HEAVY_USER_SHARE = 0.001


def enrollment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the worksheet with sign-up counts per start time and seminar."""
    sources = ParquetSources(spark, data_dir)
    worksheet = sources.working_copy("sheet_cells")
    excluded_labels = Table.scratch(spark, "set-aside")
    return report.publish_enrollment(sources, worksheet, excluded_labels)


def enrollment_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlay the enrollment matrix on the existing worksheet, preserving cells outside the matrix."""
    sources = ParquetSources(spark, data_dir)
    grid = report.enrollment_crosstab(sources).to_grid()
    return overlay_worksheet(grid, sources.working_copy("sheet_cells"))


def pivot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the counts pivoted by title, and return aligned title and total arrays per start time."""
    matrix = report.enrollment_crosstab(ParquetSources(spark, data_dir)).materialized()
    matrix.store_bands(scratch_path(spark, "counts-by-title"))
    return matrix.to_labelled_arrays("titles").withColumnRenamed("total", "totals")


def zero_filled_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sign-ups for every seminar and start time, including zero counts."""
    sources = ParquetSources(spark, data_dir)
    return report.zero_filled_totals(sources.seminars, sources.slots, sources.signups)


def totals_in_seminar_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zero-filled totals by title in seminar id order, omitting the id column."""
    totals = zero_filled_count(spark, data_dir).orderBy("seminar_order")
    return totals.select("seminar_order", "title", "starts_at", "total")


def session_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sign-ups for every seminar and slot, with one null-user row per empty session."""
    sources = ParquetSources(spark, data_dir)
    join_keys = report.SESSION_KEY
    sessions = report.build_seminar_sessions(sources.seminars, sources.slots)
    signups = sources.signups.select(*join_keys, "user_id")
    # Spark cannot split a skewed key on the right of a left join, so union an inner and an anti join.
    empty_sessions = lookup_join(
        sessions, signups.select(*join_keys).distinct(), join_keys, "anti"
    )
    return skew_split_join(signups, sessions, join_keys).unionByName(
        empty_sessions, allowMissingColumns=True
    )


def stringify_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every sign-up as worksheet text."""
    user_id = F.col("user_id")
    enrolled_at = F.col("enrolled_at")
    return ParquetSources(spark, data_dir).signups.select(
        plain_text(user_id).alias("user_text"),
        plain_text(F.col("seminar_id")).alias("seminar_text"),
        plain_text(F.col("seminar_number")).alias("slot_text"),
        format_boolean(user_id.isNotNull()).alias("has_user"),
        time_of_day_text(enrolled_at).alias("time_text"),
        plain_text(enrolled_at).alias("moment_text"),
    )


def enrollment_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the sign-ups excluded from the counts, with a reason for each."""
    clean = Table.scratch(spark, "clean")
    quarantine = Table.scratch(spark, "quarantine")
    return upkeep.quarantine_signups(ParquetSources(spark, data_dir), clean, quarantine)


def enrollment_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per sign-up key, removing exact duplicates and repeat submissions."""
    deduplicated = Table.scratch(spark, "distinct-signups")
    deduplicated.replace(
        upkeep.deduplicate_signups(ParquetSources(spark, data_dir).signups)
    )
    return deduplicated.read()


def enrollment_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new sign-ups and cancellations into the sign-up table."""
    sources = ParquetSources(spark, data_dir)
    signups = sources.working_copy(SIGNUPS)
    quarantine = Table.scratch(spark, "quarantine")
    return upkeep.merge_signup_changes(signups, sources.signup_changes, quarantine)


def enrollment_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report's marginal totals per seminar, per start time and overall."""
    sources = ParquetSources(spark, data_dir)
    return insights.compute_marginal_totals(
        sources.seminars, sources.slots, sources.signups
    )


def top_seminars_per_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top three seminars by sign-ups at each start time, which need the largest rooms."""
    sources = ParquetSources(spark, data_dir)
    return insights.top_seminars_by_start_time(
        sources.seminars, sources.slots, sources.signups
    )


def room_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find seminars whose reminders would send attendees to a double-booked room."""
    sources = ParquetSources(spark, data_dir)
    return insights.find_room_conflicts(
        sources.seminars, sources.slots, sources.signups
    )


def enrollment_refresh_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each seminar's cumulative sign-up count by report refresh."""
    sources = ParquetSources(spark, data_dir)
    return insights.cumulative_signups_by_refresh(
        sources.seminars, sources.slots, sources.signups
    )


def approx_attendee_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct attendees per seminar, slot and day, and overall."""
    return insights.estimate_reach(ParquetSources(spark, data_dir).signups)


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: shared or anomalous accounts with enough sign-ups to distort the report."""
    heavy_hitters = find_heavy_hitters(
        ParquetSources(spark, data_dir).signups, "user_id", HEAVY_USER_SHARE
    )
    return heavy_hitters.withColumnRenamed("estimate", "signups")
