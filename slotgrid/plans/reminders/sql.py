"""DuckDB reference SQL for the reminder queries. Tests compare the Spark results against it."""

# Message text, reply markup and button callbacks derived from each row's seminar.
MESSAGE_COLUMN = """coalesce(
           'Семинар "' || seminar || '" начнётся в аудитории None уже менее чем через 15 минут!',
           'До семинаров осталось меньше 15 минут. Самое время записаться!'
       ) AS message"""

_MARKUP_COLUMN = """'{"inline_keyboard":['
           || if(seminar IS NULL, '',
                 '[{"text":"Семинары","callback_data":"seminar_registration"}],')
           || '[{"text":"В меню","callback_data":"menu"}]]}' AS reply_markup"""

CALLBACKS_COLUMN = (
    "if(seminar IS NULL, ['menu'], ['seminar_registration', 'menu']) AS callbacks"
)

# One message with buttons per row of bot_users.
REMINDER_OUTBOX_SQL = f"""
SELECT user_id,
       {MESSAGE_COLUMN},
       {_MARKUP_COLUMN}
FROM bot_users
"""

# Bot user columns needed to render reminders.
RECIPIENTS_SQL = """
SELECT user_id, seminar FROM bot_users
"""

# Each bot user's message template.
RECIPIENT_ROUTES_SQL = """
SELECT user_id, seminar, if(seminar IS NULL, 'prompt', 'reminder') AS template FROM bot_users
"""

# Each bot user's message text.
REMINDER_TEXTS_SQL = f"""
SELECT user_id,
       {MESSAGE_COLUMN}
FROM bot_users
"""

# Each bot user's buttons.
REMINDER_KEYBOARDS_SQL = f"""
SELECT user_id,
       {CALLBACKS_COLUMN},
       {_MARKUP_COLUMN}
FROM bot_users
"""

# Pending messages for users with no successful delivery in the latest campaign.
REMINDER_RESUME_SQL = f"""
WITH stopped AS (SELECT campaign FROM send_log ORDER BY attempted_at DESC, attempt_id DESC LIMIT 1),
recipients AS (SELECT user_id, min(seminar) AS seminar FROM bot_users GROUP BY user_id)
SELECT user_id, campaign, count(DISTINCT attempt_id) AS attempts,
       {MESSAGE_COLUMN}
FROM recipients
JOIN stopped ON true
LEFT JOIN send_log USING (campaign, user_id)
GROUP BY user_id, campaign, seminar
HAVING count(*) FILTER (outcome = 'sent') = 0
"""

# One reminder per bot user, booked seminar and start time.
SLOT_REMINDERS_SQL = """
SELECT DISTINCT user_id, seminar_id, starts_at,
       'Семинар "' || title || '" начнётся в аудитории ' || coalesce(room, 'None')
           || ' уже менее чем через 15 минут!' AS message
FROM seminar_enrollement
JOIN seminars ON id = seminar_id
JOIN seminar_numbers USING (seminar_number)
WHERE title IS NOT NULL AND starts_at IS NOT NULL AND user_id IN (SELECT user_id FROM bot_users)
"""

# Attempt counts and reach per campaign.
CAMPAIGN_DELIVERY_SUMMARY_SQL = """
WITH logged AS (
    SELECT *, count(*) FILTER (outcome = 'sent') OVER (PARTITION BY campaign, user_id) AS successes
    FROM (SELECT DISTINCT * FROM send_log)
)
SELECT campaign,
       count(*) AS attempts,
       count(*) FILTER (outcome IS DISTINCT FROM 'sent') AS failed_attempts,
       count(DISTINCT user_id) AS recipients,
       count(DISTINCT user_id) FILTER (successes > 0) AS reached,
       count(DISTINCT user_id) FILTER (successes > 1) AS reached_twice,
       reached / recipients AS reach_rate,
       min(attempted_at) AS started_at,
       max(attempted_at) AS ended_at
FROM logged
GROUP BY campaign
"""

# Bot users with blocked attempts and no subsequent successful delivery.
UNREACHABLE_RECIPIENTS_SQL = """
SELECT user_id, count(*) AS refusals, min(attempted_at) AS blocked_since,
       last(campaign ORDER BY attempted_at, attempt_id) AS last_campaign
FROM (SELECT DISTINCT * FROM send_log WHERE outcome = 'blocked') refusal
WHERE user_id IN (SELECT user_id FROM bot_users)
  AND NOT EXISTS (
      FROM send_log later
      WHERE later.user_id = refusal.user_id AND later.outcome = 'sent'
        AND (later.attempted_at, later.attempt_id) > (refusal.attempted_at, refusal.attempt_id)
  )
GROUP BY user_id
"""

# Conversion per campaign: recipients who signed up within 15 minutes of delivery.
REMINDER_CONVERSION_SQL = """
WITH deliveries AS (
    SELECT campaign, user_id, min(attempted_at) AS delivered_at
    FROM send_log
    WHERE outcome = 'sent'
    GROUP BY campaign, user_id
),
delays AS (
    SELECT campaign, min(epoch_us(enrolled_at) - epoch_us(delivered_at)) AS delay_us
    FROM deliveries d
    LEFT JOIN seminar_enrollement e
        ON e.user_id = d.user_id
       AND enrolled_at >= delivered_at AND enrolled_at < delivered_at + INTERVAL 15 MINUTE
    GROUP BY campaign, d.user_id
)
SELECT campaign, count(*) AS delivered, count(delay_us) AS converted,
       converted / delivered AS conversion_rate, avg(delay_us) / 1e6 AS mean_delay_s
FROM delays
GROUP BY campaign
"""

# Total, peak per-second and rate-limited attempts per campaign and minute.
CAMPAIGN_SEND_PACE_SQL = """
WITH attempts AS (
    SELECT *, count(*) OVER (PARTITION BY campaign, date_trunc('second', attempted_at)) AS at_once
    FROM (SELECT DISTINCT * FROM send_log)
)
SELECT campaign, date_trunc('minute', attempted_at) AS minute_start,
       count(*) AS attempts, max(at_once) AS peak_per_second,
       count(*) FILTER (outcome = 'rate_limited') AS rate_limited
FROM attempts
GROUP BY campaign, minute_start
"""

# Retry success rates by preceding failure and retry delay.
RETRY_SUCCESS_BY_WAIT_SQL = """
WITH attempts AS (
    SELECT outcome, lead(outcome) OVER recipient AS next_outcome,
           (epoch_us(lead(attempted_at) OVER recipient) - epoch_us(attempted_at)) // 1000000 AS wait
    FROM (SELECT DISTINCT * FROM send_log)
    WINDOW recipient AS (PARTITION BY campaign, user_id ORDER BY attempted_at, attempt_id)
)
SELECT outcome AS failure, if(wait = 0, 0, 2 ** floor(log2(wait)))::BIGINT AS waited_s,
       count(*) AS retries, count(*) FILTER (next_outcome = 'sent') AS sent,
       sent / retries AS success_rate
FROM attempts
WHERE outcome IS DISTINCT FROM 'sent' AND wait IS NOT NULL
GROUP BY failure, waited_s
"""
