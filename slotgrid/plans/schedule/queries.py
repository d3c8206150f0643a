"""Schedule queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from slotgrid.operators.grid import to_cells
from slotgrid.plans.schedule import typed
from slotgrid.sources.tables import ParquetSources
from slotgrid.storage.table import Table


def schedule_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the schedule with a numeric day and a canonical time, quarantining invalid rows."""
    sheets = ParquetSources(spark, data_dir).schedule_sheets
    target = Table.scratch(spark, "typed-schedule")
    quarantine = Table.scratch(spark, "quarantine")
    return typed.load_typed_schedule(sheets, target, quarantine)


def programme_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each programme slot's duration and event count, to reveal scheduling conflicts."""
    return typed.programme_slots(
        typed.parse_schedule_rows(ParquetSources(spark, data_dir).schedule_sheets)
    )


def coerce_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse numeric worksheet cells as integers or floats, and leave the rest as text."""
    sheets = ParquetSources(spark, data_dir).schedule_sheets
    return typed.infer_cell_types(to_cells(sheets.where("row_no > 1")))
