"""DuckDB reference SQL for the schedule queries. Tests compare the Spark results against it."""

# Headers and data rows of the valid worksheets.
LOADED_ROWS = """headers AS (
    SELECT sheet_id, cells AS header
    FROM schedule_sheets
    WHERE row_no = 1
      AND len([text FOR text IN cells IF text = 'День']) = 1
      AND len([text FOR text IN cells IF text = 'Время']) = 1
      AND len([text FOR text IN cells IF text = 'Ивент']) = 1
),
loaded AS (
    SELECT sheet_id, row_no,
           coalesce(cells[list_position(header, 'День')], '') AS event_day,
           coalesce(cells[list_position(header, 'Время')], '') AS event_time,
           coalesce(cells[list_position(header, 'Ивент')], '') AS event_name
    FROM schedule_sheets
    JOIN headers USING (sheet_id)
    WHERE row_no > 1
)"""

# Full refresh of the schedule from the valid worksheets.
SCHEDULE_REFRESH_SQL = f"""
WITH {LOADED_ROWS}
SELECT * EXCLUDE (row_no) FROM loaded
"""

# Day, time and event for each data row of a valid worksheet.
PROGRAMME_ROWS_SQL = f"""
WITH {LOADED_ROWS}
SELECT * FROM loaded
"""

# Per-sheet refresh: new rows for valid worksheets, existing rows for all others.
SCHEDULE_REFRESH_BY_SHEET_SQL = f"""
WITH {LOADED_ROWS}
SELECT * EXCLUDE (row_no), true AS refreshed FROM loaded
UNION ALL
SELECT *, false FROM schedule_live ANTI JOIN headers USING (sheet_id)
"""

# Schedule rows whose occurrence count would change after a refresh.
SCHEDULE_DIFF_SQL = f"""
WITH {LOADED_ROWS},
sides AS (
    SELECT *, false AS is_new FROM schedule_live
    UNION ALL
    SELECT * EXCLUDE (row_no), true FROM loaded
)
SELECT sheet_id, event_day, event_time, event_name,
       count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows
FROM sides
GROUP BY sheet_id, event_day, event_time, event_name
HAVING old_rows <> new_rows
"""

# Schedule rows with a numeric day, a canonical time and a validation status.
SCHEDULE_TYPED_LOAD_SQL = f"""
WITH {LOADED_ROWS},
typed AS (
    SELECT *,
           trim(event_day, ' ') AS day_text,
           trim(event_time, ' ') AS time_text,
           CASE WHEN day_text SIMILAR TO '[0-9]{{1,9}}' THEN day_text::INT END AS day_no,
           CASE WHEN time_text SIMILAR TO '([01]?[0-9]|2[0-3])(:[0-5][0-9]){{1,2}}'
                THEN time_text::TIME::VARCHAR END AS start_time
    FROM loaded
)
SELECT sheet_id, row_no, day_no, start_time, event_name,
       CASE
           WHEN day_no IS NULL AND day_text <> '' THEN 'bad_day'
           WHEN start_time IS NULL AND time_text <> '' THEN 'bad_time'
           ELSE 'ok'
       END AS status
FROM typed
"""

# Header validation per worksheet: missing, duplicate and extra columns.
SHEET_HEADER_AUDIT_SQL = """
WITH worksheets AS (
    SELECT sheet_id,
           ['День', 'Время', 'Ивент'] AS required,
           coalesce(any_value([coalesce(c, '') FOR c IN cells]) FILTER (row_no = 1), []) AS header
    FROM schedule_sheets
    GROUP BY sheet_id
),
checked AS (
    SELECT sheet_id, header,
           [text FOR text IN required IF NOT list_contains(header, text)] AS missing,
           [text FOR text IN required IF len([h FOR h IN header IF h = text]) > 1] AS doubled,
           [text FOR text IN header IF NOT list_contains(required, text)] AS extra
    FROM worksheets
)
SELECT sheet_id, len(missing) + len(doubled) = 0 AS valid, missing, doubled, extra,
       count(*) FILTER (row_no > 1) AS data_rows,
       count(*) FILTER (len([c FOR c IN cells[len(header) + 1:] IF c <> '']) > 0) AS overflow_rows
FROM checked
JOIN schedule_sheets USING (sheet_id)
GROUP BY sheet_id, missing, doubled, extra
"""

# Every data cell with its inferred type.
COERCE_CELLS_SQL = r"""
WITH texts AS (
    SELECT sheet_id, row_no, generate_subscripts(cells, 1) AS col_no,
           unnest([coalesce(c, '') FOR c IN cells]) AS cell_text
    FROM schedule_sheets
    WHERE row_no > 1
),
trimmed AS (SELECT *, trim(cell_text, ' ') AS bare FROM texts)
SELECT sheet_id, row_no, col_no, cell_text,
       CASE
           WHEN bare = '' THEN 'blank'
           WHEN bare SIMILAR TO '[+-]?[0-9]+' AND try_cast(bare AS BIGINT) IS NOT NULL THEN 'int'
           WHEN bare SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'
                AND isfinite(try_cast(bare AS DOUBLE)) THEN 'float'
           ELSE 'text'
       END AS kind,
       CASE kind WHEN 'int' THEN try_cast(bare AS BIGINT) END AS int_value,
       CASE kind WHEN 'float' THEN try_cast(bare AS DOUBLE) END AS float_value
FROM trimmed
"""

# Start times per worksheet and day, with the event count and the gap to the next start time.
PROGRAMME_TIMELINE_SQL = f"""
SELECT sheet_id, day_no, start_time, count(DISTINCT event_name) AS n_events,
       lead(start_time) OVER (PARTITION BY sheet_id, day_no ORDER BY start_time) AS next_start,
       date_diff('second', start_time::TIME, next_start::TIME) AS seconds_to_next
FROM ({SCHEDULE_TYPED_LOAD_SQL})
WHERE day_no IS NOT NULL AND start_time IS NOT NULL
GROUP BY sheet_id, day_no, start_time
"""
