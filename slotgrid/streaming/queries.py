"""Queries that replay Parquet tables through the streaming jobs, restarting after every batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from slotgrid.plans.enrollment.report import EnrollmentLayout
from slotgrid.sinks.worksheet import read_last_published
from slotgrid.sources.schemas import SIGNUPS
from slotgrid.sources.tables import ParquetSources
from slotgrid.storage.table import Table
from slotgrid.streaming import enrollment, occupancy, reminders
from slotgrid.streaming.replay import replay


def stream_enrollment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the enrollment matrix, in long format, from a stream of sign-ups."""
    sources = ParquetSources(spark, data_dir)
    matrix = Table.scratch(spark, "matrix")
    layout = EnrollmentLayout.of(sources.seminars, sources.slots)
    job = partial(enrollment.follow_enrollment_matrix, layout=layout, published=matrix)
    replay(sources, [SIGNUPS], job)
    return matrix.read()


def stream_enrollment_worksheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the enrollment worksheet cells, reloading the catalogue for each batch."""
    sources = ParquetSources(spark, data_dir)
    worksheet = Table.scratch(spark, "worksheet")
    job = partial(
        enrollment.refresh_enrollment_worksheet, catalogue=sources, worksheet=worksheet
    )
    replay(sources, [SIGNUPS], job)
    return worksheet.read()


def stream_signup_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sign-ups per time slot in each five-minute window between report refreshes."""
    sources = ParquetSources(spark, data_dir)
    rates = Table.scratch(spark, "rates")
    job = partial(enrollment.follow_signup_rates, slots=sources.slots, rates=rates)
    replay(sources, [SIGNUPS], job)
    return rates.read()


def stream_enrollment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain sign-up counts from a CDC stream of sign-ups and cancellations."""
    sources = ParquetSources(spark, data_dir)
    totals = Table.scratch(spark, "totals")
    job = partial(enrollment.follow_signup_changes, sources=sources, totals=totals)
    replay(sources, ["enrollment_changes"], job)
    return totals.read()


def stream_occupancy_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each slot's occupancy from a stream of bookings, releases and slot deletions."""
    sources = ParquetSources(spark, data_dir)
    slots = Table.scratch(spark, "occupancy")
    job = partial(occupancy.follow_occupancy, sources=sources, slots=slots)
    replay(sources, ["counseling_changes"], job)
    return slots.read()


def stream_occupancy_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlay the occupancy matrix on the existing worksheet after each batch of slot changes."""
    sources = ParquetSources(spark, data_dir)
    worksheet = sources.working_copy("sheet_cells")
    job = partial(
        occupancy.refresh_occupancy_worksheet, sources=sources, worksheet=worksheet
    )
    replay(sources, ["counseling_changes"], job)
    return read_last_published(worksheet)


def stream_reminder_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue reminders from a stream of users, deduplicated by user and seminar."""
    sources = ParquetSources(spark, data_dir)
    outbox = Table.scratch(spark, "outbox")
    replay(sources, ["bot_users"], partial(reminders.queue_reminders, outbox=outbox))
    return outbox.read().select("user_id", "message", "callbacks")


def stream_delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each recipient's delivery status from the stream of send attempts."""
    sources = ParquetSources(spark, data_dir)
    status = Table.scratch(spark, "status")
    replay(
        sources, ["send_log"], partial(reminders.follow_delivery_status, status=status)
    )
    columns = [
        "campaign",
        "user_id",
        "attempts",
        "delivered_at",
        "last_outcome",
        "last_attempt_at",
    ]
    return status.read().select(*columns)


def stream_reminder_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stream of delivered messages to the stream of subsequent sign-ups."""
    sources = ParquetSources(spark, data_dir)
    matches = Table.scratch(spark, "responses")
    replay(
        sources,
        ["send_log", SIGNUPS],
        partial(reminders.match_responses, matches=matches),
    )
    return matches.read()
