"""Test writing worksheets as tiles, ordered rows and blocks."""

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from slotgrid.operators.grid import slice_cells, to_blocks
from slotgrid.sinks.worksheet import export_rows, tile_folders, write_tiles
from tests.support import get_physical_plan, rows_of


def build_filled_sheet(height, width, text="x"):
    return [(row + 1, col + 1, text) for row in range(height) for col in range(width)]


def test_each_tile_is_independently_readable(spark, make_sources, new_table):
    tiles = new_table()
    assert (
        write_tiles(
            make_sources(sheet_cells=build_filled_sheet(3, 4)).sheet_cells, tiles, "one"
        )
        == []
    )
    cell_counts = {
        tile: rows_of(spark.read.parquet(folder).groupBy("tile_range").count())
        for tile, folder in tile_folders(tiles).items()
    }
    assert cell_counts == {
        0: [("A1:B1", 2)],
        1: [("C1:D1", 2)],
        2: [("A2:B3", 4)],
        3: [("C2:D3", 4)],
    }


def test_restart_writes_only_missing_tiles(make_sources, new_table):
    cells_df = make_sources(sheet_cells=build_filled_sheet(2, 2)).sheet_cells
    tiles = new_table()
    assert write_tiles(cells_df, tiles, "one", max_writes=1) == [1, 2, 3]
    first_folder = tile_folders(tiles)[0]
    for _ in range(2):
        assert write_tiles(cells_df, tiles, "one") == []
    assert (tile_folders(tiles)[0], tiles.latest().version) == (first_folder, 4)
    assert rows_of(tiles.read().drop("tile", "tile_range")) == build_filled_sheet(2, 2)


def test_new_version_replaces_previous_and_skips_empty_tiles(make_sources, new_table):
    tiles = new_table()
    write_tiles(
        make_sources(sheet_cells=build_filled_sheet(2, 2)).sheet_cells, tiles, "one"
    )
    write_tiles(
        make_sources(sheet_cells=[(1, 60, "a"), (5, 1, "b")]).sheet_cells, tiles, "two"
    )
    assert list(tile_folders(tiles)) == [1, 2]
    assert rows_of(tiles.read()) == [
        (1, 60, 1, "AE1:BH2", "a"),
        (5, 1, 2, "A3:AD5", "b"),
    ]


def test_exported_rows_are_sorted_across_files(spread_out, make_sources, new_table):
    destination = new_table()
    export_rows(
        make_sources(sheet_cells=build_filled_sheet(2, 5, "old")).sheet_cells,
        destination,
    )
    cells = [(3 * line, 1 + line % 2, str(line)) for line in range(300, 0, -1)]
    exported_df = export_rows(make_sources(sheet_cells=cells).sheet_cells, destination)
    files = sorted(exported_df.inputFiles())
    stored_rows = [
        row for file in files for row in pq.read_table(urlparse(file).path).to_pylist()
    ]
    assert len(files) > 1
    assert stored_rows == [
        {
            "line_no": n,
            "row_no": 3 * n,
            "cells": ["", str(n)] if n % 2 else [str(n), ""],
        }
        for n in range(1, 301)
    ]


def test_blocks_contain_each_cell_once_and_fill_gaps_with_null(make_sources):
    sources = make_sources(
        sheet_cells=[(1, 1, "a"), (2, 3, ""), (2, 4, "b"), (5, 2, "c")]
    )
    assert rows_of(to_blocks(sources.sheet_cells, height=2, width=3)) == [
        ("A1:C2", 2, [["a", None, None], [None, None, ""]]),
        ("A5:B5", 1, [[None, "c"]]),
        ("D1:D2", 1, [[None], ["b"]]),
    ]


def test_slice_cells_pushes_down_filters_and_validates_ranges(make_sources):
    cells_df = make_sources(sheet_cells=build_filled_sheet(3, 3)).sheet_cells
    sliced_df = slice_cells(cells_df, ["C3:D", "C3:D"])
    assert rows_of(sliced_df) == [("C3:D", "C3", 1, 1, "x")]
    assert "GreaterThanOrEqual(row_no,3)" in get_physical_plan(sliced_df)
    with pytest.raises(ValueError, match="3C"):
        slice_cells(cells_df, ["A1:B2", "3C:D4"])
