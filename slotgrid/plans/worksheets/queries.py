"""Worksheet queries over a directory of Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotgrid.functions.cells import parse_flag
from slotgrid.operators.grid import split_into_quadrants, slice_cells, unpivot
from slotgrid.plans.reminders.outbox import render_outbox
from slotgrid.plans.worksheets.remote import Service, push_to_services
from slotgrid.sinks.delivery import Quota, contact_nobody
from slotgrid.sinks.worksheet import export_rows, write_tiles
from slotgrid.sources.tables import ParquetSources
from slotgrid.storage.table import Table

# The occupancy sheet's header row, a small block, its name column and its body.
REPORT_RANGES = ("A1:BF1", "C2:D3", "A2:A", "B2:BC")

# A dry run sends nothing but is still rate limited, so its quotas are set high.
DRY_RUN_CHAT = Quota(requests=10_000, seconds=0.1, lanes=8)
DRY_RUN_SHEETS = Quota(requests=80, seconds=0.1, lanes=8)


def grid_slice(
    spark: SparkSession, data_dir: str, ranges: Sequence[str] = REPORT_RANGES
) -> DataFrame:
    """Select cells from the published worksheet by ranges in A1 notation."""
    return slice_cells(ParquetSources(spark, data_dir).sheet_cells, ranges)


def sheet_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the manually edited occupancy worksheet to long format with boolean flags."""
    unpivoted = unpivot(ParquetSources(spark, data_dir).sheet_cells)
    return unpivoted.withColumn("occupied", parse_flag(F.col("cell_text")))


def a1_range_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the A1 range of each quadrant for a tiled write of each schedule worksheet."""
    per_sheet = ParquetSources(spark, data_dir).schedule_sheets.groupBy("sheet_id")
    extents = per_sheet.agg(
        F.max("row_no").alias("height"), F.max(F.size("cells")).alias("width")
    )
    return split_into_quadrants(extents).select(
        "sheet_id", "tile", "tile_range", "n_cells"
    )


def report_tiled_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the worksheet in quadrants, two per run, resuming from the last commit each time."""
    cells = ParquetSources(spark, data_dir).sheet_cells
    tiles = Table.scratch(spark, "tiles")
    while write_tiles(cells, tiles, edition="current", max_writes=2):
        continue
    return tiles.read()


def report_row_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the worksheet as complete, ordered rows to an empty destination."""
    return export_rows(
        ParquetSources(spark, data_dir).sheet_cells, Table.scratch(spark, "rows")
    )


def paced_remote_delivery(
    spark: SparkSession,
    data_dir: str,
    chat_quota: Quota = DRY_RUN_CHAT,
    sheets_quota: Quota = DRY_RUN_SHEETS,
) -> DataFrame:
    """Dry-run the delivery of reminders and report cells, and return each request's outcome."""
    sources = ParquetSources(spark, data_dir)
    receipts = Table.scratch(spark, "receipts")
    chat = Service(contact_nobody, chat_quota)
    sheets = Service(contact_nobody, sheets_quota)
    messages = render_outbox(sources.users)
    results = push_to_services(messages, sources.sheet_cells, chat, sheets, receipts)
    return results.select("service", "address", "items", "outcome")
