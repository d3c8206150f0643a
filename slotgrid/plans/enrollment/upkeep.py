"""Sign-up table maintenance: validation, deduplication and change merging."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotgrid.operators.changes import apply_changes, rejected_changes
from slotgrid.operators.joins import all_present, broadcast_if_small
from slotgrid.operators.keys import flag_unknown
from slotgrid.sources.tables import Sources
from slotgrid.storage.table import Table

SIGNUP_KEY = ["user_id", "seminar_id", "seminar_number"]


def with_ignore_reason(
    signups: DataFrame, seminars: DataFrame, slots: DataFrame
) -> DataFrame:
    """Add the first ``reason`` each sign-up is excluded from the counts, or null if it is valid."""
    reference_keys = {
        "seminar_id": broadcast_if_small(seminars.select("id")),
        "seminar_number": broadcast_if_small(slots.select("seminar_number")),
    }
    reason = (
        F.when(F.isnull("user_id"), "null_user")
        .when(F.isnull("seminar_id"), "null_seminar")
        .when(F.col("unknown_seminar_id"), "unknown_seminar")
        .when(F.isnull("seminar_number"), "null_slot")
        .when(F.col("unknown_seminar_number"), "unknown_slot")
    )
    return flag_unknown(signups, reference_keys).select(
        *signups.columns, reason.alias("reason")
    )


def quarantine_signups(sources: Sources, clean: Table, quarantine: Table) -> DataFrame:
    """Write valid sign-ups to ``clean`` and all others to ``quarantine``, and return the latter."""
    validated = with_ignore_reason(sources.signups, sources.seminars, sources.slots)
    quarantine.replace(validated.where("reason IS NOT NULL"))
    clean.replace(validated.where("reason IS NULL").drop("reason"))
    return quarantine.read()


def deduplicate_signups(signups: DataFrame) -> DataFrame:
    """Return one row per sign-up key, with its earliest timestamp and number of ``copies``.

    Rows with a null key column are dropped.
    """
    grouped = signups.where(all_present(SIGNUP_KEY)).groupBy(*SIGNUP_KEY)
    return grouped.agg(
        F.min("enrolled_at").alias("enrolled_at"), F.count("*").alias("copies")
    )


def merge_signup_changes(
    signups: Table, changes: DataFrame, quarantine: Table
) -> DataFrame:
    """Atomically merge sign-ups and cancellations into the table and return its contents.

    Invalid changes are written to ``quarantine``. The merge is idempotent.
    """
    quarantine.replace(rejected_changes(changes, SIGNUP_KEY))
    column_mapping = {"changed_at": "enrolled_at"}
    signups.update(
        lambda current: apply_changes(current, changes, SIGNUP_KEY, column_mapping)
    )
    return signups.read()
