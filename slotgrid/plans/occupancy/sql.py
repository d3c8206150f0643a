"""DuckDB reference SQL for the occupancy queries. Tests use it to compute expected results."""

# Slots with a unique (name, time) pair, plus the numbered name and time axes.
_AXES = """shown AS (
    SELECT full_name, slot_time, bool_or(user_id IS NOT NULL) AS occupied
    FROM counseling
    JOIN counselors ON id = counselor_id
    WHERE full_name IS NOT NULL AND slot_time IS NOT NULL
    GROUP BY full_name, slot_time
    HAVING count(*) = 1
),
names AS (
    SELECT DISTINCT full_name, dense_rank() OVER (ORDER BY full_name) AS name_no FROM shown
),
times AS (
    SELECT DISTINCT slot_time, dense_rank() OVER (ORDER BY slot_time) AS time_no FROM shown
)"""

# Cross join of names and times, with the occupied flag formatted as text.
_BODY = f"""{_AXES},
body AS (
    SELECT *, CASE occupied WHEN true THEN 'True' WHEN false THEN 'False' ELSE '' END AS cell_text
    FROM names
    JOIN times ON true
    LEFT JOIN shown USING (full_name, slot_time)
)"""

# The matrix as worksheet cells, including row and column labels.
_GRID = f"""{_BODY},
grid AS (
    SELECT name_no + 1 AS row_no, time_no + 1 AS col_no, cell_text FROM body
    UNION ALL SELECT name_no + 1, 1, full_name FROM names
    UNION ALL SELECT 1, time_no + 1, slot_time FROM times
    UNION ALL SELECT 1, 1, '✝️'
)"""

# One row per slot with its distinct user count.
_SLOTS = """slots AS (
    SELECT counselor_id, slot_time, count(DISTINCT user_id) AS holders
    FROM counseling
    WHERE slot_time IS NOT NULL
    GROUP BY counselor_id, slot_time
)"""

# The latest valid change for each slot.
LATEST_SLOT_CHANGES = """latest AS (
    SELECT *
    FROM counseling_changes
    WHERE op IN ('upsert', 'delete') AND counselor_id IS NOT NULL AND slot_time IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY counselor_id, slot_time ORDER BY changed_at DESC, change_id DESC
    )
)"""

# The occupancy matrix overlaid on the existing worksheet.
OCCUPANCY_MATRIX_SQL = f"""
WITH {_GRID}
SELECT * FROM grid
UNION ALL
SELECT * FROM sheet_cells ANTI JOIN grid USING (row_no, col_no)
"""

# The occupancy worksheet after a full overwrite, one row per cell.
OCCUPANCY_REPLACEMENT_SQL = f"""
WITH {_GRID}
SELECT * FROM grid
"""

# The occupancy worksheet as one array of cells per row, header first.
OCCUPANCY_ROWS_SQL = f"""
WITH {_GRID}
SELECT row_no, list(cell_text ORDER BY col_no) AS cells FROM grid GROUP BY row_no
"""

# Each occupancy matrix row as text cells, starting with the counselor name.
OCCUPANCY_RECORDS_SQL = f"""
WITH {_BODY}
SELECT name_no AS row_no, list_prepend(full_name, list(cell_text ORDER BY time_no)) AS cells
FROM body
GROUP BY name_no, full_name
"""

# Per name, one flag for each time: booked, free, or null if not offered.
PIVOT_FLAGS_SQL = f"""
WITH {_BODY}
SELECT full_name, name_no AS sort_no, list(occupied ORDER BY time_no) AS occupied
FROM body
GROUP BY full_name, name_no
"""

# The row and column labels of the occupancy matrix, with their display positions.
OCCUPANCY_AXES_SQL = f"""
WITH {_AXES}
SELECT 'row' AS axis, name_no AS position, full_name AS label FROM names
UNION ALL
SELECT 'column', time_no, slot_time FROM times
"""

# Cell-level diff between the published worksheet and the current matrix.
REPORT_CELL_DELTA_SQL = f"""
WITH {_GRID}
SELECT row_no, col_no,
       coalesce(sheet_cells.cell_text, '') AS old_text,
       coalesce(grid.cell_text, '') AS new_text,
       if(grid.cell_text IS NULL, 'clear', 'write') AS action
FROM sheet_cells
FULL JOIN grid USING (row_no, col_no)
WHERE old_text <> new_text
"""

# Every slot of a known counselor, ranked by counselor and time.
OCCUPANCY_SLOT_LIST_SQL = """
SELECT rank() OVER (ORDER BY counselor_id, slot_time NULLS LAST) AS sort_no,
       counselor_id, full_name, slot_time, user_id IS NOT NULL AS occupied
FROM counseling
JOIN counselors ON id = counselor_id
"""

# The slots, sorted by counselor id and then time.
SLOTS_IN_COUNSELOR_ORDER_SQL = """
SELECT rank() OVER (ORDER BY counselor_id, slot_time NULLS LAST) AS sort_no,
       full_name, slot_time, user_id IS NOT NULL AS occupied
FROM counseling
JOIN counselors ON id = counselor_id
ORDER BY sort_no
"""

# The slots of known counselors, with their names.
SLOTS_WITH_NAMES_SQL = """
SELECT counselor_id, full_name, slot_time, user_id
FROM counseling
JOIN counselors ON id = counselor_id
"""

# Whether each slot is booked.
SLOT_FLAGS_SQL = """
SELECT counselor_id, slot_time, user_id IS NOT NULL AS occupied
FROM counseling
"""

# The occupancy matrix input, aliased to the report's column names.
SLOTS_UNDER_REPORT_NAMES_SQL = """
SELECT full_name AS counselor, slot_time AS time, user_id IS NOT NULL AS occupied
FROM counseling
JOIN counselors ON id = counselor_id
"""

# Every (counselor, slot time) pair, with a flag for whether the slot is offered.
COUNSELOR_AVAILABILITY_SQL = """
SELECT id AS counselor_id, t.slot_time,
       EXISTS (FROM counseling c WHERE c.counselor_id = id AND c.slot_time = t.slot_time) AS offered
FROM counselors
JOIN (SELECT DISTINCT slot_time FROM counseling) t ON t.slot_time IS NOT NULL
"""

# The time of day of every slot change, as text.
CHANGE_TIMES_SQL = """
SELECT change_id, changed_at::TIME::VARCHAR AS time_text
FROM counseling_changes
"""

# The counseling table after merging each slot's latest change.
COUNSELING_MERGE_SQL = f"""
WITH {LATEST_SLOT_CHANGES}
SELECT counselor_id, slot_time, user_id, changed_at FROM latest WHERE op = 'upsert'
UNION ALL
SELECT *, NULL FROM counseling ANTI JOIN latest USING (counselor_id, slot_time)
"""

# SCD Type 2 history of each slot's state and user.
COUNSELING_SLOT_HISTORY_SQL = """
WITH instants AS (
    SELECT counselor_id, slot_time, changed_at,
           if(op = 'delete', 'withdrawn', if(user_id IS NULL, 'free', 'booked')) AS state,
           if(op = 'delete', NULL, user_id) AS holder
    FROM counseling_changes
    WHERE op IN ('upsert', 'delete') AND counselor_id IS NOT NULL AND slot_time IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY counselor_id, slot_time, changed_at ORDER BY change_id DESC
    )
),
openers AS (
    SELECT *
    FROM instants
    WINDOW slot AS (PARTITION BY counselor_id, slot_time ORDER BY changed_at)
    QUALIFY state IS DISTINCT FROM lag(state) OVER slot
         OR holder IS DISTINCT FROM lag(holder) OVER slot
)
SELECT counselor_id, slot_time, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY counselor_id, slot_time ORDER BY changed_at) AS valid_to,
       state, holder AS user_id
FROM openers
"""

# Every counselor's offered, booked and free slots.
COUNSELOR_UTILIZATION_SQL = f"""
WITH {_SLOTS}
SELECT id AS counselor_id, full_name,
       count(slot_time) AS offered,
       count(*) FILTER (holders > 0) AS booked,
       booked / nullif(offered, 0) AS utilization,
       coalesce(list(slot_time ORDER BY slot_time) FILTER (holders = 0), []) AS free_times
FROM counselors
LEFT JOIN slots ON id = slots.counselor_id
GROUP BY id, full_name
"""

# Offered, booked and overbooked slots per time of day.
OCCUPANCY_BY_TIME_SQL = f"""
WITH {_SLOTS}
SELECT slot_time,
       count(*) AS offered,
       count(*) FILTER (holders > 0) AS booked,
       count(*) FILTER (holders > 1) AS overbooked,
       booked / offered AS utilization
FROM slots
JOIN counselors ON id = counselor_id
GROUP BY slot_time
"""

# The (name, time) pairs whose state differs between the worksheet and the table.
OCCUPANCY_SHEET_DRIFT_SQL = """
WITH on_sheet AS (
    SELECT names.cell_text AS full_name, times.cell_text AS slot_time,
           if(bool_or(body.cell_text = 'True'), 'booked', 'free') AS state
    FROM sheet_cells body
    JOIN sheet_cells names ON names.row_no = body.row_no AND names.col_no = 1
    JOIN sheet_cells times ON times.col_no = body.col_no AND times.row_no = 1
    WHERE body.row_no > 1 AND body.col_no > 1 AND body.cell_text IN ('True', 'False')
    GROUP BY names.cell_text, times.cell_text
),
in_table AS (
    SELECT full_name, slot_time, if(count(user_id) > 0, 'booked', 'free') AS state
    FROM counseling
    JOIN counselors ON id = counselor_id
    GROUP BY full_name, slot_time
)
SELECT full_name, slot_time,
       coalesce(on_sheet.state, 'absent') AS sheet_state,
       coalesce(in_table.state, 'absent') AS table_state
FROM on_sheet
FULL JOIN in_table USING (full_name, slot_time)
WHERE full_name <> '' AND slot_time <> '' AND sheet_state <> table_state
"""
