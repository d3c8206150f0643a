"""The enrollment report: zero-filled sign-up counts per start time and seminar.

Sign-ups are aggregated by seminar and slot before any join, so the large table is scanned once and
the shuffle is proportional to the size of the report.
"""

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
from slotgrid.operators.joins import lookup_join
from slotgrid.operators.ordering import number_rows
from slotgrid.plans.worksheets.remote import SheetClient, rewrite_worksheet
from slotgrid.sinks.delivery import Quota
from slotgrid.sinks.worksheet import replace_worksheet
from slotgrid.sources.tables import Sources
from slotgrid.storage.table import Table

SESSION_KEY = ["seminar_id", "seminar_number"]


def select_seminars(seminars: DataFrame, *columns: str) -> DataFrame:
    """Select ``id`` as ``seminar_id``, the join key used by other tables, along with ``columns``."""
    return seminars.select(F.col("id").alias("seminar_id"), *columns)


def build_seminar_sessions(seminars: DataFrame, slots: DataFrame) -> DataFrame:
    """Return every combination of seminar and non-null slot number."""
    slot_axis = Axis.of(slots.where("seminar_number IS NOT NULL"), "seminar_number")
    return slot_axis.repeat_for_each_label(select_seminars(seminars))


def count_signups(signups: DataFrame) -> DataFrame:
    """Count ``signups`` with a non-null user per seminar and slot, including duplicates.

    Also supports streaming DataFrames.
    """
    user_signups = signups.where("user_id IS NOT NULL")
    return user_signups.groupBy(*SESSION_KEY).agg(F.count("*").alias("signups"))


def count_slot_listings(slots: DataFrame) -> DataFrame:
    """Count the rows per slot number and start time as ``listings``."""
    return slots.groupBy("seminar_number", "starts_at").agg(
        F.count("*").alias("listings")
    )


def totals_by_start(counts: DataFrame, slots: DataFrame) -> DataFrame:
    """Return the non-zero ``total`` per seminar and start time. A slot listed twice counts twice."""
    joined = lookup_join(counts, count_slot_listings(slots), "seminar_number")
    return joined.groupBy("seminar_id", "starts_at").agg(
        F.expr("sum(signups * listings) AS total")
    )


def zero_filled_totals(
    seminars: DataFrame, slots: DataFrame, signups: DataFrame
) -> DataFrame:
    """Return zero-filled totals for every seminar and start time, with the seminar's rank by id."""
    ordered = number_rows(
        select_seminars(seminars, "title"), ["seminar_id"], "seminar_order"
    ).rows
    pairs = Axis.of(slots, "starts_at").repeat_for_each_label(ordered)
    totals = totals_by_start(count_signups(signups), slots)
    joined = lookup_join(
        pairs, totals, ["seminar_id", "starts_at"], "left", match_nulls=True
    )
    total = F.zeroifnull("total").alias("total")
    return joined.select("seminar_id", "starts_at", "title", total, "seminar_order")


def count_seminars_per_title(seminars: DataFrame) -> DataFrame:
    """Count the seminars per non-null title."""
    seminar_titles = select_seminars(seminars, "title").where("title IS NOT NULL")
    return count_rows_per_cell(seminar_titles, ["title"], "seminar_id")


@dataclass(frozen=True)
class EnrollmentLayout:
    """The report's row and column axes, which depend only on the seminars and slots."""

    times: Axis
    titles: Axis
    owners: DataFrame
    slots: DataFrame

    @classmethod
    def of(
        cls,
        seminars: DataFrame,
        slots: DataFrame,
        *,
        strict: bool = False,
        titles: Sequence[str] | None = None,
    ) -> Self:
        """Build a layout with start times as rows and all titles, or the given ``titles``, as columns.

        Seminars with duplicate titles would be indistinguishable in the report, so they are
        excluded. If ``strict`` is set, they raise ``CellConflictError`` instead.
        """
        title_counts = count_seminars_per_title(seminars)
        if strict:
            require_unique_cells(title_counts, ["title"])
        unique_titles = title_counts.where("claims = 1").select("seminar_id", "title")
        times = Axis.of(slots.where("starts_at IS NOT NULL"), "starts_at")
        return cls(times, Axis.of(unique_titles, "title", titles), unique_titles, slots)

    def fill(self, counts: DataFrame) -> Crosstab:
        """Build the crosstab from the output of ``count_signups``."""
        entries = lookup_join(
            totals_by_start(counts, self.slots), self.owners, "seminar_id"
        )
        return Crosstab(self.times, self.titles, entries, "total", fill=0)


def enrollment_crosstab(
    sources: Sources, *, strict: bool = False, titles: Sequence[str] | None = None
) -> Crosstab:
    """Build the report as a crosstab of start times by titles."""
    layout = EnrollmentLayout.of(
        sources.seminars, sources.slots, strict=strict, titles=titles
    )
    return layout.fill(count_signups(sources.signups))


def find_excluded_labels(seminars: DataFrame, slots: DataFrame) -> DataFrame:
    """Return the seminars and slots that have no valid label, each with a ``reason``."""
    excluded_seminars = (
        lookup_join(
            seminars,
            count_seminars_per_title(seminars).where("claims = 1"),
            "title",
            "anti",
        )
        .withColumn(
            "reason", F.when(F.isnull("title"), "null_title").otherwise("shared_title")
        )
        .selectExpr("'seminars' AS source", "id", "title AS label", "reason")
    )
    excluded_slots = slots.where("starts_at IS NULL").selectExpr(
        "'seminar_numbers'", "seminar_number", "starts_at", "'null_start_time'"
    )
    return excluded_seminars.union(excluded_slots)


def publish_enrollment(
    sources: Sources, worksheet: Table, set_aside: Table, *, strict: bool = False
) -> DataFrame:
    """Overwrite ``worksheet`` with the current report and return its cells.

    Excluded seminars and slots are written to ``set_aside``. Each run is a full refresh, so a single
    run brings the worksheet up to date after a pause or a failure.
    """
    grid = enrollment_crosstab(sources, strict=strict).to_grid()
    set_aside.replace(find_excluded_labels(sources.seminars, sources.slots))
    return replace_worksheet(grid, worksheet)


def publish_enrollment_remotely(
    sources: Sources, worksheet_id: int, client: SheetClient, quota: Quota | None = None
) -> None:
    """Clear a worksheet in a remote spreadsheet service and write the current report to it."""
    rewrite_worksheet(
        enrollment_crosstab(sources).to_grid().cells, worksheet_id, client, quota
    )
