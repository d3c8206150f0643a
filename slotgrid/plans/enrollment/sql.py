"""DuckDB reference SQL that tests use to verify the enrollment queries."""

# Sign-up counts for every combination of seminar and start time.
_TOTALS = """timed_signups AS (
    SELECT seminar_id AS chosen_id, starts_at AS chosen_time
    FROM seminar_enrollement
    JOIN seminar_numbers USING (seminar_number)
    WHERE user_id IS NOT NULL
),
totals AS (
    SELECT id AS seminar_id, title, starts_at,
           (SELECT count(*) FROM timed_signups
            WHERE chosen_id = id AND chosen_time IS NOT DISTINCT FROM starts_at) AS total
    FROM seminars, (SELECT DISTINCT starts_at FROM seminar_numbers)
)"""

# Totals with a non-null start time and a unique title.
REPORT_TOTALS = f"""{_TOTALS},
shown AS (
    SELECT starts_at, title, total
    FROM totals
    WHERE starts_at IS NOT NULL
      AND title IN (SELECT title FROM seminars GROUP BY title HAVING count(*) = 1)
)"""

# The report totals as worksheet cells.
ENROLLMENT_GRID = f"""{REPORT_TOTALS},
placed AS (
    SELECT *,
           1 + dense_rank() OVER (ORDER BY starts_at) AS row_no,
           1 + dense_rank() OVER (ORDER BY title) AS col_no
    FROM shown
),
grid AS (
    SELECT row_no, col_no, total::VARCHAR AS cell_text FROM placed
    UNION SELECT row_no, 1, starts_at FROM placed
    UNION SELECT 1, col_no, title FROM placed
    UNION SELECT 1, 1, '✝️'
)"""

# The latest valid change per sign-up key.
LATEST_SIGNUP_CHANGES = """latest AS (
    SELECT *
    FROM enrollment_changes
    WHERE op IN ('upsert', 'delete')
      AND user_id IS NOT NULL AND seminar_id IS NOT NULL AND seminar_number IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id, seminar_id, seminar_number ORDER BY changed_at DESC, change_id DESC
    )
)"""

# The enrollment worksheet, one row per cell.
ENROLLMENT_MATRIX_SQL = f"""
WITH {ENROLLMENT_GRID}
SELECT * FROM grid
"""

# The existing worksheet overlaid with the enrollment matrix.
ENROLLMENT_OVERLAY_SQL = f"""
WITH {ENROLLMENT_GRID}
SELECT * FROM grid
UNION ALL
SELECT * FROM sheet_cells ANTI JOIN grid USING (row_no, col_no)
"""

# Aligned arrays of titles and totals per start time.
PIVOT_COUNTS_SQL = f"""
WITH {REPORT_TOTALS}
SELECT starts_at, list(title ORDER BY title) AS titles, list(total ORDER BY title) AS totals
FROM shown
GROUP BY starts_at
"""

# Zero-filled totals for every seminar and start time.
ZERO_FILLED_COUNT_SQL = f"""
WITH {_TOTALS}
SELECT seminar_id, starts_at, title, total, dense_rank() OVER (ORDER BY seminar_id) AS seminar_order
FROM totals
"""

# The zero-filled totals, sorted by seminar id.
TOTALS_IN_SEMINAR_ORDER_SQL = f"""
WITH {_TOTALS}
SELECT dense_rank() OVER (ORDER BY seminar_id) AS seminar_order, title, starts_at, total
FROM totals
ORDER BY seminar_id
"""

# Sign-ups for every seminar and slot, including empty sessions.
SESSION_ROSTERS_SQL = """
SELECT s.id AS seminar_id, n.seminar_number, e.user_id
FROM seminars s
JOIN (SELECT DISTINCT seminar_number FROM seminar_numbers) n ON n.seminar_number IS NOT NULL
LEFT JOIN seminar_enrollement e ON e.seminar_id = s.id AND e.seminar_number = n.seminar_number
"""

# Every sign-up formatted as worksheet text.
STRINGIFY_CELLS_SQL = """
SELECT coalesce(user_id::VARCHAR, '') AS user_text,
       coalesce(seminar_id::VARCHAR, '') AS seminar_text,
       coalesce(seminar_number::VARCHAR, '') AS slot_text,
       if(user_id IS NULL, 'False', 'True') AS has_user,
       coalesce(enrolled_at::TIME::VARCHAR, '') AS time_text,
       coalesce(enrolled_at::VARCHAR, '') AS moment_text
FROM seminar_enrollement
"""

# Sign-ups excluded from the counts, with the first failed check as the reason.
ENROLLMENT_QUARANTINE_SQL = """
WITH checked AS (
    SELECT *,
           CASE
               WHEN user_id IS NULL THEN 'null_user'
               WHEN seminar_id IS NULL THEN 'null_seminar'
               WHEN seminar_id NOT IN (SELECT id FROM seminars) THEN 'unknown_seminar'
               WHEN seminar_number IS NULL THEN 'null_slot'
               WHEN NOT EXISTS (FROM seminar_numbers n WHERE n.seminar_number = e.seminar_number)
                   THEN 'unknown_slot'
           END AS reason
    FROM seminar_enrollement e
)
SELECT * FROM checked WHERE reason IS NOT NULL
"""

# One row per sign-up key, excluding rows with a null key column.
ENROLLMENT_DEDUP_SQL = """
SELECT user_id, seminar_id, seminar_number, min(enrolled_at) AS enrolled_at, count(*) AS copies
FROM seminar_enrollement
WHERE user_id IS NOT NULL AND seminar_id IS NOT NULL AND seminar_number IS NOT NULL
GROUP BY user_id, seminar_id, seminar_number
"""

# The sign-up table after applying the latest change per key.
ENROLLMENT_MERGE_SQL = f"""
WITH {LATEST_SIGNUP_CHANGES}
SELECT * FROM seminar_enrollement ANTI JOIN latest USING (user_id, seminar_id, seminar_number)
UNION ALL
SELECT user_id, seminar_id, seminar_number, changed_at FROM latest WHERE op = 'upsert'
"""

# Sign-ups and distinct attendees per seminar, per start time and overall.
ENROLLMENT_MARGINS_SQL = """
WITH matches AS (
    SELECT user_id, seminar_id, starts_at
    FROM seminar_enrollement
    JOIN seminars ON id = seminar_id
    JOIN seminar_numbers USING (seminar_number)
    WHERE user_id IS NOT NULL AND starts_at IS NOT NULL
)
SELECT 'seminar' AS scope, id::VARCHAR AS label,
       count(user_id) AS signups, count(DISTINCT user_id) AS attendees
FROM seminars
LEFT JOIN matches ON id = seminar_id
GROUP BY id
UNION ALL
SELECT 'start', starts_at, count(user_id), count(DISTINCT user_id)
FROM (SELECT DISTINCT starts_at FROM seminar_numbers WHERE starts_at IS NOT NULL)
LEFT JOIN matches USING (starts_at)
GROUP BY starts_at
UNION ALL
SELECT 'all', 'all', count(*), count(DISTINCT user_id) FROM matches
"""

# The top three seminars by sign-ups at each start time.
TOP_SEMINARS_PER_START_SQL = f"""
WITH {_TOTALS}
SELECT starts_at,
       (row_number() OVER (PARTITION BY starts_at ORDER BY total DESC, seminar_id))::INT AS place,
       seminar_id, title, total,
       total / sum(total) OVER (PARTITION BY starts_at) AS share
FROM totals
WHERE total > 0 AND starts_at IS NOT NULL
QUALIFY place <= 3
"""

# Each seminar's running total at every five-minute refresh with new sign-ups.
ENROLLMENT_REFRESH_HISTORY_SQL = """
WITH periods AS (
    SELECT seminar_id,
           time_bucket(INTERVAL 5 MINUTE, enrolled_at, INTERVAL 2 MINUTE) AS period_start,
           count(*) AS added
    FROM seminar_enrollement
    WHERE user_id IS NOT NULL AND enrolled_at IS NOT NULL
      AND seminar_id IN (SELECT id FROM seminars)
      AND seminar_number IN (SELECT seminar_number FROM seminar_numbers)
    GROUP BY seminar_id, period_start
)
SELECT seminar_id, period_start + INTERVAL 5 MINUTE AS refresh_at, added,
       (sum(added) OVER (PARTITION BY seminar_id ORDER BY period_start))::BIGINT AS total
FROM periods
"""

# Seminars that share a room and have sign-ups at the same start time.
ROOM_CLASHES_SQL = f"""
WITH {_TOTALS}
SELECT room, starts_at, seminar_id, totals.title, total,
       count(*) OVER (PARTITION BY room, starts_at) AS seminars_in_room
FROM totals
JOIN seminars ON id = seminar_id
WHERE total > 0 AND starts_at IS NOT NULL AND room <> ''
QUALIFY seminars_in_room > 1
"""
