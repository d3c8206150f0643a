"""Operations on worksheets stored as cells: 1-based ``row_no`` and ``col_no``, and ``cell_text``."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotgrid.functions.a1 import CellRange, cell_address, range_label
from slotgrid.functions.arrays import densify_entries, sorted_entries
from slotgrid.functions.cells import null_to_empty
from slotgrid.operators.joins import any_of, broadcast_if_small, lookup_join

CELL_KEY = ["row_no", "col_no"]


@dataclass(frozen=True)
class Grid:
    """A dense rectangle of cells anchored at A1. Blank cells are stored as empty strings."""

    cells: DataFrame
    height: int
    width: int

    @classmethod
    def single_cell(cls, spark: SparkSession, text: str) -> Self:
        """Create a 1x1 grid with ``text`` in A1."""
        origin = spark.range(1, 2, numPartitions=1).selectExpr(
            "id AS row_no", "id AS col_no"
        )
        return cls(origin.withColumn("cell_text", F.lit(text)), 1, 1)

    def covers(self) -> Column:
        """Return a predicate that is true for cells within this grid's bounds."""
        return (F.col("row_no") <= self.height) & (F.col("col_no") <= self.width)


def get_extent(cells: DataFrame) -> tuple[int, int]:
    """Return the maximum row and column numbers, or ``(0, 0)`` if there are no cells."""
    height, width = cells.agg(F.max("row_no"), F.max("col_no")).first()
    return height or 0, width or 0


def overlay(old_cells: DataFrame, grid: Grid) -> DataFrame:
    """Overwrite a worksheet's cells with ``grid``, preserving those outside its bounds.

    The grid is dense, so a filter selects the preserved cells without a join.
    """
    return old_cells.where(~grid.covers()).unionByName(grid.cells)


def diff_cells(old_cells: DataFrame, grid: Grid) -> DataFrame:
    """Return changed cells with an ``action``: ``write`` inside the grid, ``clear`` outside it."""

    def select_non_blank(cells: DataFrame, text_col: str) -> DataFrame:
        return cells.where(F.col("cell_text") != "").withColumnRenamed(
            "cell_text", text_col
        )

    return (
        select_non_blank(old_cells, "old_text")
        .join(select_non_blank(grid.cells, "new_text"), CELL_KEY, "full")
        .fillna("", ["old_text", "new_text"])
        .where(F.col("old_text") != F.col("new_text"))
        .withColumn("action", F.when(grid.covers(), "write").otherwise("clear"))
    )


def slice_cells(cells: DataFrame, range_labels: Sequence[str]) -> DataFrame:
    """Extract A1 ranges such as ``C2:D3`` in one scan, with each cell's position in its range."""
    blocks = [CellRange.parse(label) for label in dict.fromkeys(range_labels)]
    if not blocks:
        raise ValueError("name at least one range")
    row_no, col_no = F.col("row_no"), F.col("col_no")
    predicates = [block.contains(row_no, col_no) for block in blocks]
    positions = [
        F.struct(
            F.lit(block.label).alias("range_label"),
            (row_no - (block.top - 1)).alias("block_row"),
            (col_no - (block.left - 1)).alias("block_col"),
            is_inside.alias("inside"),
        )
        for block, is_inside in zip(blocks, predicates)
    ]
    address = cell_address(row_no, col_no).alias("address")
    return (
        cells.where(any_of(predicates))
        .select("*", F.inline(F.array(*positions)))
        .where("inside")
        .select("range_label", address, "block_row", "block_col", "cell_text")
    )


def unpivot(cells: DataFrame) -> DataFrame:
    """Return body cells with their ``row_label`` from column 1 and ``col_label`` from row 1.

    Blank cells and cells missing either label are dropped.
    """
    non_blank = cells.where(F.col("cell_text") != "")
    row_labels = non_blank.where("col_no = 1").selectExpr(
        "row_no", "cell_text AS row_label"
    )
    col_labels = non_blank.where("row_no = 1").selectExpr(
        "col_no", "cell_text AS col_label"
    )
    body = non_blank.where("row_no > 1 AND col_no > 1")
    labelled = lookup_join(
        lookup_join(body, broadcast_if_small(col_labels), "col_no"),
        row_labels,
        "row_no",
    )
    return labelled.select(*CELL_KEY, "row_label", "col_label", "cell_text")


def to_rows(cells: DataFrame, width: int) -> DataFrame:
    """Group cells by ``row_no`` into ``cells`` arrays of exactly ``width`` strings."""
    entries = sorted_entries(F.col("col_no") - 1, F.col("cell_text"))
    rows = (
        cells.where(F.col("col_no") <= width)
        .groupBy("row_no")
        .agg(entries.alias("cells"))
    )
    return rows.withColumn(
        "cells", densify_entries(F.col("cells"), F.lit(width), F.lit(""))
    )


def to_cells(rows: DataFrame) -> DataFrame:
    """Explode the ``cells`` array into one row per element, with ``col_no`` and ``cell_text``."""
    other_cols = [name for name in rows.columns if name != "cells"]
    return rows.select(
        *other_cols, F.posexplode("cells").alias("_offset", "_text")
    ).select(
        *other_cols,
        (F.col("_offset").cast("long") + 1).alias("col_no"),
        null_to_empty(F.col("_text")).alias("cell_text"),
    )


def to_blocks(cells: DataFrame, height: int, width: int) -> DataFrame:
    """Batch cells into blocks of at most ``height`` by ``width``, one block per request.

    ``values`` holds the rows of ``block_range``. Missing cells are null, meaning "leave unchanged".
    """
    row_no, col_no = F.col("row_no"), F.col("col_no")
    row_offset = (row_no - 1) % height
    col_offset = (col_no - 1) % width
    blocks = cells.groupBy(
        (row_no - row_offset).alias("top"), (col_no - col_offset).alias("left")
    ).agg(
        F.max(row_no).alias("bottom"),
        F.max(col_no).alias("right"),
        sorted_entries(row_offset * width + col_offset, F.col("cell_text")).alias(
            "entries"
        ),
    )
    top, left, bottom, right = (
        F.col(side) for side in ("top", "left", "bottom", "right")
    )
    flat = densify_entries(
        F.col("entries"), F.lit(height * width), F.lit(None).cast("string")
    )
    values = F.transform(
        F.sequence(F.lit(0), (bottom - top).cast("int")),
        lambda row_index: F.slice(
            "flat", row_index * width + 1, (right - left + 1).cast("int")
        ),
    )
    # Explode a single-element array so Spark does not recompute the block for each of its rows.
    return blocks.withColumn("flat", F.explode(F.array(flat))).select(
        range_label(top, left, bottom, right).alias("block_range"),
        F.size("entries").cast("long").alias("n_cells"),
        values.alias("values"),
    )


def split_into_quadrants(extents: DataFrame) -> DataFrame:
    """Split each ``height`` by ``width`` rectangle into one row per non-empty quadrant.

    ``tile`` ranges from 0 (top left) to 3 (bottom right). For odd sizes, the second half is larger.
    Each tile has ``top``, ``left``, ``bottom``, ``right``, ``tile_range`` and ``n_cells``.
    """

    def get_half_bounds(size_col: str, is_second_half: Column) -> tuple[Column, Column]:
        midpoint = F.shiftright(F.col(size_col).cast("long"), 1)
        start = F.when(is_second_half, midpoint + 1).otherwise(1)
        return start, F.when(is_second_half, F.col(size_col)).otherwise(midpoint)

    top, bottom = get_half_bounds("height", F.col("tile").isin(2, 3))
    left, right = get_half_bounds("width", F.col("tile").isin(1, 3))
    bounds = {"top": top, "left": left, "bottom": bottom, "right": right}
    return (
        extents.withColumn("tile", F.explode(F.lit([0, 1, 2, 3])))
        .withColumns({**bounds, "n_cells": (bottom - top + 1) * (right - left + 1)})
        .where("n_cells > 0")
        .withColumn("tile_range", range_label(*[F.col(side) for side in bounds]))
        .drop("height", "width")
    )
