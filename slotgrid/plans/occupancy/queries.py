"""Occupancy queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotgrid.functions.cells import time_of_day_text
from slotgrid.operators.crosstab import POSITION, Crosstab
from slotgrid.operators.grid import diff_cells
from slotgrid.operators.ordering import rank_rows
from slotgrid.plans.occupancy import insights, report, upkeep
from slotgrid.plans.occupancy.report import SLOT_KEY
from slotgrid.sinks.worksheet import replace_worksheet
from slotgrid.sources.tables import ParquetSources
from slotgrid.storage.scratch import scratch_path
from slotgrid.storage.table import Table


def _load_named_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    sources = ParquetSources(spark, data_dir)
    return report.join_counselor_names(sources.counseling, sources.counselors)


def _build_matrix(spark: SparkSession, data_dir: str) -> Crosstab:
    sources = ParquetSources(spark, data_dir)
    return report.OccupancyReport.of(sources.counseling, sources.counselors).matrix()


def occupancy_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlay the occupancy matrix on the existing worksheet, preserving cells outside it."""
    sources = ParquetSources(spark, data_dir)
    worksheet = sources.working_copy("sheet_cells")
    quarantine = Table.scratch(spark, "set-aside")
    return report.publish_occupancy(sources, worksheet, quarantine)


def occupancy_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the existing worksheet with the occupancy matrix, clearing stale cells."""
    worksheet = ParquetSources(spark, data_dir).working_copy("sheet_cells")
    return replace_worksheet(_build_matrix(spark, data_dir).to_grid(), worksheet)


def pivot_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the matrix with one column per time, and return an array of flags per name."""
    matrix = _build_matrix(spark, data_dir)
    matrix.store_bands(scratch_path(spark, "flags-by-time"))
    return matrix.to_arrays().withColumnRenamed(POSITION, "sort_no")


def occupancy_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the matrix's row and column labels with their display positions."""
    matrix = _build_matrix(spark, data_dir)
    rows, columns = (
        axis.labels.select(
            F.lit(axis_type).alias("axis"), POSITION, F.col(axis.name).alias("label")
        )
        for axis_type, axis in (("row", matrix.rows), ("column", matrix.columns))
    )
    return rows.union(columns)


def occupancy_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each matrix row into text cells, starting with the counselor name."""
    return _build_matrix(spark, data_dir).to_records()


def occupancy_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the worksheet rows: the header, then one row per counselor name."""
    return _build_matrix(spark, data_dir).to_rows()


def occupancy_slot_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every slot with its counselor's name and booked flag, ranked by counselor and time."""
    ranked = rank_rows(_load_named_slots(spark, data_dir), SLOT_KEY, "sort_no")
    return ranked.select(
        "sort_no", "counselor_id", "full_name", "slot_time", "occupied"
    )


def slots_in_counselor_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the slots by counselor id and time, nulls last, then drop the id from the output."""
    return occupancy_slot_list(spark, data_dir).orderBy("sort_no").drop("counselor_id")


def slots_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join slots to counselors, dropping unknown counselors and counselors without slots."""
    return _load_named_slots(spark, data_dir).select(
        "counselor_id", "full_name", "slot_time", "user_id"
    )


def slot_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every slot with an ``occupied`` flag in place of its ``user_id``."""
    return report.with_occupied(ParquetSources(spark, data_dir).counseling).drop(
        "user_id"
    )


def slots_under_report_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matrix's input with the column names that organisers use."""
    slots = _load_named_slots(spark, data_dir).select(*report.CELL_LABELS, "occupied")
    return slots.toDF("counselor", "time", "occupied")


def counselor_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every (counselor, slot time) pair with a flag for whether the slot is offered."""
    sources = ParquetSources(spark, data_dir)
    return insights.availability_by_counselor(sources.counseling, sources.counselors)


def change_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each slot change's time of day to match the time labels in the reports."""
    changes = ParquetSources(spark, data_dir).counseling_changes
    return changes.select(
        "change_id", time_of_day_text(F.col("changed_at")).alias("time_text")
    )


def counseling_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply bookings, releases and withdrawals to the counseling table."""
    sources = ParquetSources(spark, data_dir)
    counseling = sources.working_copy("counseling")
    quarantine = Table.scratch(spark, "quarantine")
    return upkeep.merge_slot_changes(counseling, sources.counseling_changes, quarantine)


def counseling_slot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each slot's state and user."""
    history = Table.scratch(spark, "slot-history")
    history.replace(
        upkeep.build_slot_history(ParquetSources(spark, data_dir).counseling_changes)
    )
    return history.read()


def counselor_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each counselor's utilization and remaining free times."""
    sources = ParquetSources(spark, data_dir)
    return insights.utilization_by_counselor(sources.counseling, sources.counselors)


def occupancy_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counseling utilization and overbooked slot counts by time of day."""
    sources = ParquetSources(spark, data_dir)
    return insights.utilization_by_time(sources.counseling, sources.counselors)


def occupancy_sheet_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the slots whose state differs between the published worksheet and the table."""
    sources = ParquetSources(spark, data_dir)
    return insights.detect_sheet_drift(
        sources.sheet_cells, sources.counseling, sources.counselors
    )


def report_cell_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimal set of cell writes needed to update the published worksheet."""
    published = ParquetSources(spark, data_dir).sheet_cells
    return diff_cells(published, _build_matrix(spark, data_dir).to_grid())
