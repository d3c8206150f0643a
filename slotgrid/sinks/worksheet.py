"""Write modes for publishing a grid to a stored worksheet. None of them alters cell text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotgrid.functions.a1 import CellRange
from slotgrid.operators.grid import (
    Grid,
    get_extent,
    overlay,
    split_into_quadrants,
    to_rows,
)
from slotgrid.operators.ordering import number_rows
from slotgrid.storage.table import Table

# Spark pads part file numbers to five digits, so at most this many sort correctly by name.
_MAX_ORDERED_FILES = 100_000


def replace_worksheet(grid: Grid, destination: Table) -> DataFrame:
    """Overwrite the entire worksheet with ``grid`` and return the result."""
    destination.replace(grid.cells, height=grid.height, width=grid.width)
    return destination.read()


def overlay_worksheet(grid: Grid, destination: Table) -> DataFrame:
    """Write ``grid`` at A1, preserving cells outside its bounds, and return the worksheet."""
    if not destination.exists():
        return replace_worksheet(grid, destination)
    destination.update(
        lambda current: overlay(current, grid), height=grid.height, width=grid.width
    )
    return destination.read()


def read_last_published(destination: Table) -> DataFrame:
    """Return the worksheet cells within the bounds of the most recently published grid."""
    grid = Grid(destination.read(), **destination.latest().notes)
    return grid.cells.where(grid.covers())


def export_rows(cells: DataFrame, destination: Table) -> DataFrame:
    """Overwrite ``destination`` with complete rows, numbered by ``line_no``, and return them.

    Files are written in parallel, but reading them in name order preserves the row order.
    """
    _, width = get_extent(cells)
    line_numbers = number_rows(
        cells.select("row_no").distinct(), ["row_no"], "line_no"
    ).rows
    lines = (
        to_rows(cells, width)
        .join(line_numbers, "row_no")
        .select("line_no", "row_no", "cells")
    )
    if (
        int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        > _MAX_ORDERED_FILES
    ):
        partitioned = lines.repartitionByRange(_MAX_ORDERED_FILES, "line_no")
    else:
        partitioned = lines.repartitionByRange("line_no")
    destination.replace(partitioned.sortWithinPartitions("line_no"))
    return destination.read()


def write_tiles(
    cells: DataFrame, destination: Table, edition: str, max_writes: int | None = None
) -> list[int]:
    """Publish cells as up to four quadrant tiles, one commit each, and return the pending tiles.

    Each tile is an independently readable Parquet directory; see ``tile_folders``. A run with the
    same ``edition`` resumes from the last commit, and a new edition starts over.
    ``max_writes`` limits the tiles written in this run, to spread the writes over time.
    """
    progress = destination.latest().notes
    if progress.get("edition") != edition:
        progress = {
            "edition": edition,
            "written": [],
            "pending": _non_empty_tiles(cells),
        }
        if not progress["pending"]:
            destination.replace(_as_tile(cells, 0, "A1:A1"), **progress)
    for tile, a1_range in progress["pending"][:max_writes]:
        commit = destination.append if progress["written"] else destination.replace
        progress |= {
            "written": [*progress["written"], tile],
            "pending": progress["pending"][1:],
        }
        commit(_as_tile(cells, tile, a1_range), **progress)
    return [tile for tile, _ in progress["pending"]]


def tile_folders(destination: Table) -> dict[int, str]:
    """Return the directory of each tile that ``write_tiles`` has committed so far."""
    return dict(
        zip(destination.latest().notes.get("written", []), destination.folders())
    )


def _non_empty_tiles(cells: DataFrame) -> list[tuple[int, str]]:
    """Return the tile number and A1 range of each quadrant that contains at least one cell."""
    extent = cells.agg(F.max("row_no").alias("height"), F.max("col_no").alias("width"))
    tiles = sorted(split_into_quadrants(extent).select("tile", "tile_range").collect())
    if not tiles:
        return []
    non_empty = cells.agg(
        *[F.bool_or(_in_cell_range(a1_range)) for _, a1_range in tiles]
    ).first()
    return [tuple(tile) for tile, has_cells in zip(tiles, non_empty) if has_cells]


def _in_cell_range(a1_range: str) -> Column:
    return CellRange.parse(a1_range).contains(F.col("row_no"), F.col("col_no"))


def _as_tile(cells: DataFrame, tile: int, a1_range: str) -> DataFrame:
    tile_cols = [F.lit(tile).alias("tile"), F.lit(a1_range).alias("tile_range")]
    return cells.where(_in_cell_range(a1_range)).select(
        "row_no", "col_no", *tile_cols, "cell_text"
    )
