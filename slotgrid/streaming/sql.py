"""DuckDB reference queries that tests use to verify the results of the streaming queries."""

from slotgrid.plans.enrollment.sql import (
    ENROLLMENT_GRID,
    LATEST_SIGNUP_CHANGES,
    REPORT_TOTALS,
)
from slotgrid.plans.occupancy.sql import (
    COUNSELING_MERGE_SQL,
    LATEST_SLOT_CHANGES,
    OCCUPANCY_REPLACEMENT_SQL,
)
from slotgrid.plans.reminders.sql import CALLBACKS_COLUMN, MESSAGE_COLUMN

# The enrollment matrix in long format, after all sign-ups are processed.
STREAM_ENROLLMENT_MATRIX_SQL = f"""
WITH {REPORT_TOTALS}
SELECT * FROM shown
"""

# The enrollment worksheet, after all sign-ups are processed.
STREAM_ENROLLMENT_WORKSHEET_SQL = f"""
WITH {ENROLLMENT_GRID}
SELECT * FROM grid
"""

# Sign-up counts per slot and five-minute refresh window.
STREAM_SIGNUP_WINDOWS_SQL = """
SELECT time_bucket(INTERVAL 5 MINUTE, enrolled_at, INTERVAL 2 MINUTE) AS window_start,
       seminar_number,
       window_start + INTERVAL 5 MINUTE AS window_end,
       count(*) AS signups
FROM seminar_enrollement
WHERE user_id IS NOT NULL AND enrolled_at IS NOT NULL
  AND seminar_number IN (SELECT seminar_number FROM seminar_numbers)
GROUP BY window_start, seminar_number
"""

# Sign-up counts per seminar and slot, after all changes are applied.
STREAM_ENROLLMENT_CHANGES_SQL = f"""
WITH {LATEST_SIGNUP_CHANGES},
merged AS (
    SELECT * FROM seminar_enrollement ANTI JOIN latest USING (user_id, seminar_id, seminar_number)
    UNION ALL
    SELECT user_id, seminar_id, seminar_number, changed_at FROM latest WHERE op = 'upsert'
)
SELECT s.id AS seminar_id, n.seminar_number, count(m.user_id) AS total
FROM seminars s
JOIN (SELECT DISTINCT seminar_number FROM seminar_numbers) n ON n.seminar_number IS NOT NULL
LEFT JOIN merged m ON m.seminar_id = s.id AND m.seminar_number = n.seminar_number
GROUP BY s.id, n.seminar_number
"""

# Active slots of known counselors, after all changes are applied.
STREAM_OCCUPANCY_STATE_SQL = f"""
WITH {LATEST_SLOT_CHANGES},
merged AS (
    SELECT * FROM counseling ANTI JOIN latest USING (counselor_id, slot_time)
    UNION ALL
    SELECT counselor_id, slot_time, user_id FROM latest WHERE op = 'upsert'
)
SELECT counselor_id, slot_time, full_name, count(user_id) > 0 AS occupied
FROM merged
JOIN counselors ON id = counselor_id
WHERE slot_time IS NOT NULL
GROUP BY counselor_id, slot_time, full_name
"""

# The occupancy worksheet, after all slot changes are applied.
STREAM_OCCUPANCY_MATRIX_SQL = f"""
WITH changed AS ({COUNSELING_MERGE_SQL})
SELECT * FROM (WITH counseling AS (FROM changed) SELECT * FROM ({OCCUPANCY_REPLACEMENT_SQL}))
"""

# One message per distinct user and seminar.
STREAM_REMINDER_OUTBOX_SQL = f"""
SELECT user_id,
       {MESSAGE_COLUMN},
       {CALLBACKS_COLUMN}
FROM (SELECT DISTINCT user_id, seminar FROM bot_users)
"""

# Attempt count, first delivery time and latest outcome per campaign and user.
STREAM_DELIVERY_STATUS_SQL = """
SELECT campaign, user_id,
       count(DISTINCT attempt_id) AS attempts,
       min(attempted_at) FILTER (outcome = 'sent') AS delivered_at,
       last(outcome ORDER BY attempted_at, attempt_id) AS last_outcome,
       max(attempted_at) AS last_attempt_at
FROM send_log
GROUP BY campaign, user_id
"""

# Delivered messages joined to the same user's sign-ups in the following 15 minutes.
STREAM_REMINDER_RESPONSES_SQL = """
SELECT attempt_id, seminar_id, enrolled_at, campaign, user_id,
       epoch_us(enrolled_at) - epoch_us(attempted_at) AS delay_us
FROM (SELECT DISTINCT * FROM send_log WHERE outcome = 'sent')
JOIN (SELECT DISTINCT user_id, seminar_id, enrolled_at FROM seminar_enrollement) USING (user_id)
WHERE seminar_id IS NOT NULL
  AND enrolled_at >= attempted_at AND enrolled_at < attempted_at + INTERVAL 15 MINUTE
"""
