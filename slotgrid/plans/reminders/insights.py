"""Campaign and recipient metrics computed from the send log.

The log may contain duplicate rows, so attempts are deduplicated by ID before counting.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotgrid.functions.clock import microseconds_between
from slotgrid.operators.joins import find_hot_keys, lookup_join
from slotgrid.operators.ordering import SortedGroups
from slotgrid.operators.time_joins import ForwardJoinSpec
from slotgrid.sinks.delivery import BLOCKED, RATE_LIMITED, SENT
from slotgrid.storage.scratch import materialize

# Attribution window, matching the lead time announced in the reminders.
RESPONSE_WINDOW = timedelta(minutes=15)

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def _was_sent() -> Column:
    return F.col("outcome").eqNullSafe(SENT)


def distinct_attempts(send_log: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate attempts, pruning unused columns before the shuffle."""
    return send_log.select("attempt_id", *columns).distinct()


def delivery_summary(send_log: DataFrame) -> DataFrame:
    """Summarize attempts, failures, reach and duplicate deliveries per campaign."""
    per_recipient = (
        distinct_attempts(send_log, "campaign", "user_id", "attempted_at", "outcome")
        .groupBy("campaign", "user_id")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(_was_sent()).alias("successes"),
            F.min("attempted_at").alias("started_at"),
            F.max("attempted_at").alias("ended_at"),
        )
    )
    successes = F.col("successes")
    return per_recipient.groupBy("campaign").agg(
        F.sum("attempts").alias("attempts"),
        F.sum(F.col("attempts") - successes).alias("failed_attempts"),
        F.count("*").alias("recipients"),
        F.count_if(successes > 0).alias("reached"),
        F.count_if(successes > 1).alias("reached_twice"),
        (F.count_if(successes > 0) / F.count("*")).alias("reach_rate"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    )


def latency_quantiles(send_log: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 latency per campaign and outcome."""
    valid_attempts = send_log.where("outcome IS NOT NULL AND latency_ms IS NOT NULL")
    quantiles = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        distinct_attempts(valid_attempts, "campaign", "outcome", "latency_ms")
        .groupBy("campaign", "outcome")
        .agg(F.count("*").alias("attempts"), quantiles.alias("ms"))
        .selectExpr(
            "* EXCEPT (ms)", "ms[0] AS p50_ms", "ms[1] AS p90_ms", "ms[2] AS p99_ms"
        )
    )


def send_rate_by_minute(send_log: DataFrame) -> DataFrame:
    """Count total, peak per-second and rate-limited attempts per campaign and minute."""
    attempts = distinct_attempts(send_log, "campaign", "attempted_at", "outcome")
    per_second = attempts.groupBy("campaign", F.window("attempted_at", "1 second")).agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("outcome") == RATE_LIMITED).alias("rate_limited"),
    )
    minute_start = F.window("second", "1 minute")["start"].alias("minute_start")
    return (
        per_second.selectExpr("* EXCEPT (window)", "window.start AS second")
        .groupBy("campaign", minute_start)
        .agg(
            F.sum("attempts").alias("attempts"),
            F.max("attempts").alias("peak_per_second"),
            F.sum("rate_limited").alias("rate_limited"),
        )
    )


def retry_success_rates(send_log: DataFrame) -> DataFrame:
    """Compute the retry success rate by preceding ``failure`` and retry delay.

    ``waited_s`` is the lower bound of the delay bucket: 0 for under a second, then 1, 2, 4, etc.
    """
    recipient_keys = ["campaign", "user_id"]
    order_by = ["attempted_at", "attempt_id"]
    attempts = distinct_attempts(send_log, *recipient_keys, "attempted_at", "outcome")
    retried_failures = (
        SortedGroups.of(attempts, order_by, find_hot_keys(send_log, recipient_keys))
        .with_next("retry", F.struct("attempted_at", "outcome"))
        .rows()
        .where(F.isnotnull("retry") & ~_was_sent())
    )
    delay_us = microseconds_between(F.col("attempted_at"), F.col("retry.attempted_at"))
    delay_s = F.floor(delay_us / 1e6)
    succeeded = F.col("retry.outcome") == SENT
    delay_bucket = F.least(delay_s, F.pow(2, F.length(F.bin(delay_s)) - 1).cast("long"))
    return (
        retried_failures.groupBy(
            F.col("outcome").alias("failure"), delay_bucket.alias("waited_s")
        )
        .agg(F.count("*").alias("retries"), F.count_if(succeeded).alias("sent"))
        .withColumn("success_rate", F.col("sent") / F.col("retries"))
    )


def find_unreachable_users(send_log: DataFrame, users: DataFrame) -> DataFrame:
    """Return users who blocked the bot and have had no successful delivery since."""
    sort_key = F.struct("attempted_at", "attempt_id")
    last_success = (
        send_log.where(_was_sent())
        .groupBy("user_id")
        .agg(F.max(sort_key).alias("reached"))
    )
    blocked_rows = send_log.where(F.col("outcome") == BLOCKED)
    blocked_attempts = distinct_attempts(
        blocked_rows, "user_id", "attempted_at", "campaign"
    )
    unreachable = (
        lookup_join(blocked_attempts, last_success, "user_id", "left")
        .where(F.isnull("reached") | (sort_key > F.col("reached")))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("refusals"),
            F.min("attempted_at").alias("blocked_since"),
            F.max_by("campaign", sort_key).alias("last_campaign"),
        )
    )
    return unreachable.join(users.select("user_id").distinct(), "user_id")


def deliveries_with_responses(
    send_log: DataFrame,
    signups: DataFrame,
    response_window: timedelta = RESPONSE_WINDOW,
) -> DataFrame:
    """Return delivery and response timestamps for each campaign and user reached.

    ``delivered_at`` is the first successful delivery. ``responded_at`` is the user's first sign-up
    at or after that time, or null if there is none within ``response_window``.
    """
    sent_by_recipient = send_log.where(_was_sent()).groupBy("campaign", "user_id")
    deliveries = materialize(
        sent_by_recipient.agg(F.min("attempted_at").alias("delivered_at"))
    )
    signup_events = signups.selectExpr("user_id", "enrolled_at AS responded_at")
    join_spec = ForwardJoinSpec(
        "user_id", "delivered_at", "responded_at", response_window
    )
    return join_spec.first_effect(deliveries, signup_events)


def conversion_by_campaign(
    send_log: DataFrame,
    signups: DataFrame,
    response_window: timedelta = RESPONSE_WINDOW,
) -> DataFrame:
    """Compute each campaign's sign-up conversion rate and mean time to convert, in seconds."""
    delivered = F.count("*")
    converted = F.count("responded_at")
    delay_us = microseconds_between(F.col("delivered_at"), F.col("responded_at"))
    per_campaign = deliveries_with_responses(
        send_log, signups, response_window
    ).groupBy("campaign")
    return per_campaign.agg(
        delivered.alias("delivered"),
        converted.alias("converted"),
        (converted / delivered).alias("conversion_rate"),
        (F.avg(delay_us) / 1e6).alias("mean_delay_s"),
    )
