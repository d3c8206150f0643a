"""DuckDB reference SQL that tests use to verify the audit queries."""

# Cells in either report that multiple source rows map to.
PIVOT_CONFLICTS_SQL = """
SELECT 'enrollment' AS report, starts_at AS row_label, title AS col_label,
       count(*) AS claims, list(id ORDER BY id) AS owner_ids
FROM seminars
JOIN (SELECT DISTINCT starts_at FROM seminar_numbers) ON starts_at IS NOT NULL
WHERE title IS NOT NULL
GROUP BY starts_at, title
HAVING count(*) > 1
UNION ALL
SELECT 'occupancy', full_name, slot_time, count(*), list_sort(list(DISTINCT id))
FROM counseling
JOIN counselors ON id = counselor_id
WHERE full_name IS NOT NULL AND slot_time IS NOT NULL
GROUP BY full_name, slot_time
HAVING count(*) > 1
"""

# Primary key and foreign key violation counts for four source tables.
SOURCE_KEY_AUDIT_SQL = """
WITH audited (table_name) AS (
    VALUES ('seminar_numbers'), ('seminar_enrollement'), ('counseling'), ('bot_users')
),
keyed (table_name, key_text, is_orphan) AS (
    SELECT 'seminar_numbers', seminar_number::VARCHAR, false FROM seminar_numbers
    UNION ALL
    SELECT 'bot_users', user_id::VARCHAR, false FROM bot_users
    UNION ALL
    SELECT 'counseling', counselor_id || '/' || slot_time,
           counselor_id IS NOT NULL AND counselor_id NOT IN (SELECT id FROM counselors)
           OR user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM bot_users)
    FROM counseling
    UNION ALL
    SELECT 'seminar_enrollement', user_id || '/' || seminar_id || '/' || seminar_number,
           seminar_id IS NOT NULL AND seminar_id NOT IN (SELECT id FROM seminars)
           OR user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM bot_users)
           OR seminar_number IS NOT NULL
              AND NOT EXISTS (FROM seminar_numbers n WHERE n.seminar_number = e.seminar_number)
    FROM seminar_enrollement e
),
per_key AS (
    SELECT table_name, key_text, count(*) AS copies, count(*) FILTER (is_orphan) AS orphans
    FROM keyed
    GROUP BY table_name, key_text
)
SELECT table_name,
       coalesce(sum(copies), 0)::BIGINT AS n_rows,
       coalesce(sum(copies) FILTER (key_text IS NULL), 0)::BIGINT AS null_key_rows,
       count(key_text) FILTER (copies > 1) AS repeated_keys,
       coalesce(sum(copies - 1) FILTER (key_text IS NOT NULL), 0)::BIGINT AS surplus_rows,
       coalesce(sum(orphans), 0)::BIGINT AS orphan_rows
FROM audited
LEFT JOIN per_key USING (table_name)
GROUP BY table_name
"""

# Each user's stored seminar, reconciled with their sign-ups.
USER_SEMINAR_RECONCILE_SQL = """
WITH chosen AS (SELECT user_id, id, title FROM seminar_enrollement JOIN seminars ON id = seminar_id)
SELECT user_id, seminar, count(DISTINCT id) AS n_seminars,
       CASE
           WHEN seminar IS NULL THEN if(n_seminars = 0, 'not_signed_up', 'prompted_but_signed_up')
           WHEN n_seminars = 0 THEN 'reminded_but_not_signed_up'
           WHEN bool_or(title = seminar) THEN 'match'
           ELSE 'other_seminar'
       END AS status
FROM (SELECT DISTINCT * FROM bot_users)
LEFT JOIN chosen USING (user_id)
GROUP BY user_id, seminar
"""
