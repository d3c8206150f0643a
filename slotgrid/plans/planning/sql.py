"""DuckDB SQL that states what the planning queries return. Tests compare them with it."""

# The distinct bookings of either kind.
_BOOKINGS = """bookings AS (
    SELECT user_id, starts_at AS start_time, 'seminar' AS kind, id AS ref_id, title AS label
    FROM seminar_enrollement
    JOIN seminars ON id = seminar_id
    JOIN seminar_numbers USING (seminar_number)
    UNION
    SELECT user_id, slot_time, 'counseling', id, full_name
    FROM counseling
    JOIN counselors ON id = counselor_id
)"""

# Each user's distinct seminars, and the audiences of every two seminars.
_PAIRS = """choices AS (
    SELECT user_id, seminar_id, count(*) OVER (PARTITION BY seminar_id) AS audience
    FROM seminar_enrollement
    WHERE user_id IS NOT NULL AND seminar_id IN (SELECT id FROM seminars)
    GROUP BY user_id, seminar_id
),
pairs AS (
    SELECT a.seminar_id AS seminar_a, b.seminar_id AS seminar_b, count(*) AS shared_users,
           a.audience + b.audience - count(*) AS either_users
    FROM choices a
    JOIN choices b USING (user_id)
    GROUP BY a.seminar_id, a.audience, b.seminar_id, b.audience
)"""

# Each user's distinct bookings in order.
USER_AGENDA_SQL = f"""
WITH {_BOOKINGS}
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY start_time, kind, ref_id))::INT AS item_no,
       start_time, kind, ref_id, label
FROM bookings
WHERE user_id IS NOT NULL AND start_time IS NOT NULL
"""

# The users and times with two or more distinct bookings.
DOUBLE_BOOKINGS_SQL = f"""
WITH {_BOOKINGS}
SELECT user_id, start_time,
       coalesce(list(ref_id ORDER BY ref_id) FILTER (kind = 'seminar'), []) AS seminar_ids,
       coalesce(list(ref_id ORDER BY ref_id) FILTER (kind = 'counseling'), []) AS counselor_ids
FROM bookings
WHERE user_id IS NOT NULL AND start_time IS NOT NULL
GROUP BY user_id, start_time
HAVING count(*) > 1
"""

# The users that every two seminars share.
SEMINAR_CO_ENROLLMENT_SQL = f"""
WITH {_PAIRS}
SELECT seminar_a, seminar_b, shared_users, shared_users / either_users AS overlap
FROM pairs
WHERE seminar_a < seminar_b
"""

# The seminars that chains of well-shared audiences connect.
SEMINAR_TRACKS_SQL = f"""
WITH RECURSIVE {_PAIRS},
reachable (seminar_id, origin) AS (
    SELECT id, id FROM seminars
    UNION
    SELECT seminar_b, origin
    FROM reachable
    JOIN pairs ON seminar_a = seminar_id
    WHERE shared_users >= 3 AND 20 * shared_users >= either_users AND origin < seminar_b
),
members AS (SELECT seminar_id, min(origin) AS track_id FROM reachable GROUP BY seminar_id),
tracks AS (
    SELECT track_id, count(DISTINCT seminar_id) AS track_size,
           count(DISTINCT user_id) AS track_users
    FROM members
    LEFT JOIN choices USING (seminar_id)
    GROUP BY track_id
)
SELECT seminar_id, track_id, track_size, track_users FROM members JOIN tracks USING (track_id)
"""

# The counselors that chains of shared users connect.
COUNSELOR_GROUPS_SQL = """
WITH RECURSIVE visits AS (
    SELECT DISTINCT user_id, counselor_id FROM counseling JOIN counselors ON id = counselor_id
),
links AS (
    SELECT DISTINCT a.counselor_id AS one, b.counselor_id AS other
    FROM visits a
    JOIN visits b USING (user_id)
),
reachable (counselor_id, origin) AS (
    SELECT id, id FROM counselors
    UNION
    SELECT other, origin FROM reachable JOIN links ON one = counselor_id WHERE origin < other
)
SELECT counselor_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reachable
GROUP BY counselor_id
"""

_IS_TIME = r"SIMILAR TO '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?'"
_DURATION_MICROS = "60000000 * if(minutes BETWEEN 1 AND 1440, minutes, 30)"

# The rooms that have seats.
_ROOMS = """rooms AS (
    SELECT room, sum(seats)::BIGINT AS capacity
    FROM room_seats
    WHERE seats > 0 AND room IS NOT NULL
    GROUP BY room
)"""

# The bookings that overlap others, found by comparing each user's bookings pair by pair.
BOOKING_OVERLAPS_SQL = f"""
WITH {_BOOKINGS},
durations AS (
    SELECT 'seminar' AS kind, seminar_id AS ref_id, minutes FROM seminar_durations
    UNION ALL SELECT 'counseling', * FROM counseling_durations
),
spans AS (
    SELECT user_id, kind, ref_id, start_time,
           epoch_us(TRY_CAST('1970-01-01 ' || start_time AS TIMESTAMP)) AS begins,
           begins + {_DURATION_MICROS} AS ends
    FROM bookings LEFT JOIN durations USING (kind, ref_id)
    WHERE start_time {_IS_TIME}
),
counted AS (
    SELECT a.*, count(*) - 1 AS n_overlaps, min(b.begins) = a.begins AS opens
    FROM spans a
    JOIN spans b ON a.user_id = b.user_id AND a.begins < b.ends AND b.begins < a.ends
    GROUP BY a.user_id, a.kind, a.ref_id, a.start_time, a.begins, a.ends
),
grouped AS (
    SELECT *, max(begins) FILTER (opens) OVER (PARTITION BY user_id ORDER BY begins) AS opened
    FROM counted
    WHERE n_overlaps > 0
)
SELECT user_id, kind, ref_id, start_time, n_overlaps,
       min(start_time) OVER clash AS clash_start, count(*) OVER clash AS clash_size
FROM grouped
WINDOW clash AS (PARTITION BY user_id, opened)
"""

# Each request's place in its session's queue, set against the seats of the seminar's room.
SEMINAR_WAITLIST_SQL = f"""
WITH {_ROOMS}
SELECT seminar_id, starts_at, user_id, min(enrolled_at) AS requested_at,
       row_number() OVER (
           PARTITION BY seminar_id, starts_at ORDER BY requested_at NULLS LAST, user_id
       ) AS queue_no,
       CASE WHEN capacity IS NULL THEN 'unknown_capacity'
            WHEN queue_no <= capacity THEN 'admitted' ELSE 'waiting' END AS status,
       if(queue_no > capacity, queue_no - capacity, NULL) AS wait_no
FROM seminar_enrollement
JOIN seminars ON id = seminar_id
JOIN seminar_numbers USING (seminar_number)
LEFT JOIN rooms USING (room)
WHERE user_id IS NOT NULL AND starts_at IS NOT NULL
GROUP BY seminar_id, starts_at, user_id, capacity
"""
