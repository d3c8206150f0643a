"""DuckDB reference SQL that the tests use to verify the worksheet queries."""

# Maps each column number to its A1 column letters.
_LETTERS = """alphabet AS (SELECT chr(64 + n::INT) AS letter FROM range(1, 27) t(n)),
letters AS (
    -- The columns from A to ZZZ, which is as wide as spreadsheets get.
    SELECT label, row_number() OVER (ORDER BY len(label), label) AS col_no
    FROM (
        SELECT letter AS label FROM alphabet
        UNION ALL SELECT a.letter || b.letter FROM alphabet a, alphabet b
        UNION ALL SELECT a.letter || b.letter || c.letter FROM alphabet a, alphabet b, alphabet c
    )
)"""

# The non-empty quadrants for each height and width in ``extents``.
_TILES = """corners AS (
    SELECT *,
           if(tile < 2, 1, height // 2 + 1) AS first_row,
           if(tile < 2, height // 2, height) AS last_row,
           if(tile IN (0, 2), 1, width // 2 + 1) AS first_col,
           if(tile IN (0, 2), width // 2, width) AS last_col
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS tile FROM extents)
),
tiles AS (
    SELECT corners.*, a.label || first_row || ':' || z.label || last_row AS tile_range
    FROM corners
    JOIN letters a ON a.col_no = first_col
    JOIN letters z ON z.col_no = last_col
    WHERE first_row <= last_row AND first_col <= last_col
)"""

# The non-empty quadrants of each schedule worksheet.
A1_RANGE_LABEL_SQL = f"""
WITH {_LETTERS},
extents AS (
    SELECT sheet_id, max(row_no) AS height, max(len(cells)) AS width
    FROM schedule_sheets
    GROUP BY sheet_id
),
{_TILES}
SELECT sheet_id, tile, tile_range,
       (last_row - first_row + 1) * (last_col - first_col + 1) AS n_cells
FROM tiles
"""

# Every worksheet cell with the quadrant that contains it.
REPORT_TILED_WRITE_SQL = f"""
WITH {_LETTERS},
extents AS (SELECT max(row_no) AS height, max(col_no) AS width FROM sheet_cells),
{_TILES}
SELECT row_no, col_no, tile, tile_range, cell_text
FROM sheet_cells
JOIN tiles ON row_no BETWEEN first_row AND last_row AND col_no BETWEEN first_col AND last_col
"""

# The cells of four ranges, with positions relative to each range.
GRID_SLICE_SQL = f"""
WITH {_LETTERS},
blocks (range_label, first_row, first_col, last_row, last_col) AS (
    VALUES ('A1:BF1', 1, 1, 1, 58), ('C2:D3', 2, 3, 3, 4),
           ('A2:A', 2, 1, NULL, 1), ('B2:BC', 2, 2, NULL, 55)
)
SELECT range_label, label || row_no AS address,
       row_no - first_row + 1 AS block_row, col_no - first_col + 1 AS block_col, cell_text
FROM sheet_cells
JOIN letters USING (col_no)
JOIN blocks ON row_no BETWEEN first_row AND coalesce(last_row, row_no)
           AND col_no BETWEEN first_col AND last_col
"""

# The worksheet's body cells with their row and column labels and boolean flags.
SHEET_UNPIVOT_SQL = """
SELECT body.row_no, body.col_no, names.cell_text AS row_label, times.cell_text AS col_label,
       body.cell_text,
       CASE lower(trim(body.cell_text, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END
           AS occupied
FROM sheet_cells body
JOIN sheet_cells names ON names.row_no = body.row_no AND names.col_no = 1
JOIN sheet_cells times ON times.col_no = body.col_no AND times.row_no = 1
WHERE body.row_no > 1 AND body.col_no > 1
  AND '' NOT IN (body.cell_text, names.cell_text, times.cell_text)
"""

# The worksheet as numbered rows of equal width.
REPORT_ROW_APPEND_SQL = """
WITH positions AS (
    SELECT row_no, unnest(generate_series(1, (SELECT max(col_no) FROM sheet_cells))) AS col_no
    FROM (SELECT DISTINCT row_no FROM sheet_cells)
)
SELECT row_number() OVER (ORDER BY row_no) AS line_no, row_no,
       list(coalesce(cell_text, '') ORDER BY col_no) AS cells
FROM positions
LEFT JOIN sheet_cells USING (row_no, col_no)
GROUP BY row_no
"""
