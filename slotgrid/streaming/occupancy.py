"""Streaming jobs that maintain slot occupancy and its worksheet from a CDC stream."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotgrid.operators.changes import (
    UPSERT,
    accepted_changes,
    apply_changes,
    latest_changes,
)
from slotgrid.operators.joins import lookup_join
from slotgrid.plans.occupancy.insights import distinct_slots
from slotgrid.plans.occupancy.report import (
    SLOT_KEY,
    OccupancyReport,
    select_counselors,
    with_occupied,
)
from slotgrid.sinks.worksheet import overlay_worksheet
from slotgrid.sources.tables import Sources
from slotgrid.storage.table import Table
from slotgrid.streaming.runner import Batch, Runner, empty_batch_like
from slotgrid.streaming.state import KEY_PARTITIONS, KeyedTable


def _latest_slot_table(table: Table, parts: int) -> KeyedTable:
    """Return a hash-partitioned table of the latest change per slot.

    Deletes are kept as tombstones so that an older, out-of-order change cannot override them.
    """
    partition_expr = F.pmod(F.hash(*SLOT_KEY), parts)
    return KeyedTable(table, partial(latest_changes, key=SLOT_KEY), partition_expr)


def follow_occupancy(
    changes: DataFrame,
    sources: Sources,
    slots: Table,
    runner: Runner,
    parts: int = KEY_PARTITIONS,
) -> StreamingQuery:
    """Maintain one row per active slot in ``slots``, with ``full_name`` and ``occupied``.

    A new table is initialized from the snapshot in ``sources``.
    """

    def with_counselor_name(df: DataFrame) -> DataFrame:
        return lookup_join(
            df, select_counselors(sources.counselors, "full_name"), "counselor_id"
        )

    def select_active(df: DataFrame) -> DataFrame:
        return df.where(F.col("op") == UPSERT).select(
            *SLOT_KEY, "full_name", "occupied"
        )

    updates = with_occupied(accepted_changes(changes, SLOT_KEY)).drop("user_id")
    state = _latest_slot_table(runner.state_table(slots.spark, "latest"), parts)
    if not slots.exists():
        snapshot = distinct_slots(sources.counseling).select(
            *SLOT_KEY, F.lit(UPSERT).alias("op"), F.col("is_booked").alias("occupied")
        )
        snapshot = with_counselor_name(
            empty_batch_like(updates).unionByName(snapshot, allowMissingColumns=True)
        )
        state.table.replace_parts(snapshot, state.part, range(parts))
        slots.replace_parts(select_active(state.table.read()), state.part, range(parts))

    def upsert_batch(batch: Batch) -> None:
        partitions = state.upsert(with_counselor_name(batch.rows), batch)
        slots.replace_parts(
            select_active(state.table.read_parts(partitions)), state.part, partitions
        )

    return runner.start(updates, upsert_batch)


def refresh_occupancy_worksheet(
    changes: DataFrame,
    sources: Sources,
    worksheet: Table,
    runner: Runner,
    parts: int = KEY_PARTITIONS,
) -> StreamingQuery:
    """Write the occupancy matrix to ``worksheet`` on every trigger, preserving cells outside it.

    Slots are computed by applying all changes so far to ``sources``. Counselors are reloaded on
    every trigger, even without new changes.
    """
    updates = accepted_changes(changes, SLOT_KEY)
    state = _latest_slot_table(runner.state_table(worksheet.spark, "latest"), parts)
    if not state.table.exists():
        state.table.replace(empty_batch_like(updates))

    def publish_worksheet(batch: Batch) -> None:
        state.upsert(batch.rows, batch)
        slots = apply_changes(sources.counseling, state.table.read(), SLOT_KEY)
        overlay_worksheet(
            OccupancyReport.of(slots, sources.counselors).matrix().to_grid(), worksheet
        )

    return runner.start(updates, publish_worksheet, even_if_idle=True)
