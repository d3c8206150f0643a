"""The occupancy report: which slots are booked or free, per counselor name and time."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotgrid.operators.crosstab import (
    Axis,
    Crosstab,
    count_rows_per_cell,
    require_unique_cells,
)
from slotgrid.operators.joins import all_present, skew_split_join
from slotgrid.sinks.worksheet import overlay_worksheet
from slotgrid.sources.tables import Sources
from slotgrid.storage.scratch import materialize
from slotgrid.storage.table import Table

SLOT_KEY = ["counselor_id", "slot_time"]
CELL_LABELS = ["full_name", "slot_time"]


def select_counselors(counselors: DataFrame, *columns: str) -> DataFrame:
    """Select ``id`` as ``counselor_id``, the join key used by other tables, plus ``columns``."""
    return counselors.select(F.col("id").alias("counselor_id"), *columns)


def with_occupied(counseling: DataFrame) -> DataFrame:
    """Add a non-null ``occupied`` flag that is true when the slot has a user."""
    return counseling.withColumn("occupied", F.isnotnull("user_id"))


def join_counselor_names(counseling: DataFrame, counselors: DataFrame) -> DataFrame:
    """Inner join slots to counselors, adding ``full_name`` and the ``occupied`` flag."""
    return skew_split_join(
        with_occupied(counseling),
        select_counselors(counselors, "full_name"),
        "counselor_id",
    )


def cell_claims(slots: DataFrame) -> DataFrame:
    """Count rows per non-null (name, time) pair in the output of ``join_counselor_names``."""
    return count_rows_per_cell(
        slots.where(all_present(CELL_LABELS)), CELL_LABELS, "occupied"
    )


@dataclass(frozen=True)
class OccupancyReport:
    """Slots split into those that map uniquely to a matrix cell and those that are excluded."""

    slots: DataFrame
    claims: DataFrame

    @classmethod
    def of(
        cls, counseling: DataFrame, counselors: DataFrame, *, strict: bool = False
    ) -> Self:
        """Build the report. If ``strict``, raise ``CellConflictError`` when rows share a cell."""
        slots = join_counselor_names(counseling, counselors)
        cell_counts = materialize(cell_claims(slots))
        if strict:
            require_unique_cells(cell_counts, CELL_LABELS)
        return cls(slots, cell_counts)

    def matrix(self, times: Sequence[str] | None = None) -> Crosstab:
        """Build a crosstab of names by ``times`` (default: all). Slots not offered are null."""
        entries = self.claims.where("claims = 1").drop("claims")
        names = Axis.distributed(entries, "full_name")
        return Crosstab(
            names, Axis.of(entries, "slot_time", times), entries, "occupied"
        )

    def left_off(self) -> DataFrame:
        """Return the slots excluded from the matrix, each with a ``reason``."""
        conflicts = self.claims.where("claims > 1").select(*CELL_LABELS, "claims")
        reason = (
            F.when(F.isnull("full_name"), "null_name")
            .when(F.isnull("slot_time"), "null_time")
            .when(F.isnotnull("claims"), "repeated_name_and_time")
        )
        return (
            skew_split_join(self.slots, conflicts, CELL_LABELS, "left")
            .select("counselor_id", *CELL_LABELS, "user_id", reason.alias("reason"))
            .where("reason IS NOT NULL")
        )


def publish_occupancy(
    sources: Sources, worksheet: Table, set_aside: Table, *, strict: bool = False
) -> DataFrame:
    """Overlay the current report on ``worksheet`` and return its cells.

    Cells outside the matrix are preserved because organisers keep notes there. Slots excluded
    from the report are written to ``set_aside``. Publishing is idempotent.
    """
    report = OccupancyReport.of(sources.counseling, sources.counselors, strict=strict)
    set_aside.replace(report.left_off())
    return overlay_worksheet(report.matrix().to_grid(), worksheet)
