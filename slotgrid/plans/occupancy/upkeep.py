"""Merge changes into the counseling table and track the history that those updates overwrite."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotgrid.operators.changes import (
    UPSERT,
    accepted_changes,
    apply_changes,
    rejected_changes,
    state_periods,
)
from slotgrid.plans.occupancy.report import SLOT_KEY
from slotgrid.storage.table import Table


def merge_slot_changes(
    counseling: Table, changes: DataFrame, quarantine: Table
) -> DataFrame:
    """Atomically merge bookings, releases and withdrawals into the table and return its contents.

    ``changed_at`` is set for changed slots and null for slots that never changed. Invalid
    changes are written to ``quarantine``. The merge is idempotent.
    """

    def merge(current: DataFrame) -> DataFrame:
        if "changed_at" not in current.columns:
            current = current.withColumn(
                "changed_at", F.lit(None).cast("timestamp_ntz")
            )
        return apply_changes(current, changes, SLOT_KEY)

    quarantine.replace(rejected_changes(changes, SLOT_KEY))
    counseling.update(merge)
    return counseling.read()


def build_slot_history(changes: DataFrame) -> DataFrame:
    """Build each slot's SCD Type 2 history of ``booked``, ``free`` and ``withdrawn`` periods."""
    is_upsert = F.col("op") == UPSERT
    state = (
        F.when(~is_upsert, "withdrawn")
        .when(F.isnull("user_id"), "free")
        .otherwise("booked")
    )
    states = accepted_changes(changes, SLOT_KEY).withColumns(
        {"state": state, "user_id": F.when(is_upsert, F.col("user_id"))}
    )
    return state_periods(states, SLOT_KEY, ["state", "user_id"])
