"""Streaming jobs that queue reminders, track their delivery and match them to responses."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotgrid.functions.clock import microseconds_between
from slotgrid.operators.time_joins import ForwardJoinSpec
from slotgrid.plans.reminders.insights import RESPONSE_WINDOW
from slotgrid.plans.reminders.outbox import (
    DEFAULT_TEMPLATES,
    ReminderTemplates,
    with_reminders,
)
from slotgrid.sinks.delivery import SENT
from slotgrid.storage.scratch import materialize
from slotgrid.storage.table import Table
from slotgrid.streaming.runner import (
    ROCKSDB_STATE_STORE,
    Batch,
    Runner,
    empty_batch_like,
)
from slotgrid.streaming.state import (
    KEY_PARTITIONS,
    HistoryStore,
    KeyedTable,
    append_idempotent,
)


def queue_reminders(
    users: DataFrame,
    outbox: Table,
    runner: Runner,
    templates: ReminderTemplates = DEFAULT_TEMPLATES,
) -> StreamingQuery:
    """Append one message to ``outbox`` per distinct user and seminar.

    Deduplication state is kept in RocksDB, so a batch needs one lookup per row and no table scan.
    """
    recipients = users.select("user_id", "seminar")
    render = partial(with_reminders, templates=templates)
    if not outbox.exists():
        outbox.replace(render(empty_batch_like(recipients)))

    def enqueue(batch: Batch) -> None:
        append_idempotent(outbox, render(batch.rows), batch)

    return runner.start(
        recipients,
        enqueue,
        stateful=lambda rows: rows.dropDuplicates(),
        store=ROCKSDB_STATE_STORE,
    )


def follow_delivery_status(
    send_log: DataFrame, status: Table, runner: Runner, parts: int = KEY_PARTITIONS
) -> StreamingQuery:
    """Maintain the attempt count, first delivery time and latest outcome per campaign and user.

    Each campaign is split into ``parts`` partitions, and a batch rewrites only the affected ones.
    """
    attempts = send_log.select(
        "attempt_id", "campaign", "user_id", "attempted_at", "outcome"
    )
    history = HistoryStore.by_time(
        runner.state_table(status.spark, "attempts"), "attempted_at"
    )
    partition_expr = F.hash("campaign").cast("long") * parts + F.pmod(
        F.hash("user_id"), parts
    )
    status_by_recipient = KeyedTable(status, _merge_statuses, partition_expr)
    if not status.exists():
        status.replace(_attempts_to_statuses(empty_batch_like(attempts)))

    def upsert_batch(batch: Batch) -> None:
        # There are no partitions to look up until the first status is written.
        extent = (
            history.extent_of(batch.rows, partition_expr)
            if status.has_parts()
            else None
        )
        new_attempts = history.append_unseen(batch.rows, batch, extent)
        status_by_recipient.upsert(
            _attempts_to_statuses(new_attempts), batch, extent.parts if extent else []
        )

    return runner.start(attempts, upsert_batch)


def _merge_statuses(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("campaign", "user_id")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.min("delivered_at").alias("delivered_at"),
            F.max(F.struct("last_attempt_at", "last_attempt_id", "last_outcome")).alias(
                "last"
            ),
        )
        .select("campaign", "user_id", "attempts", "delivered_at", "last.*")
    )


def _attempts_to_statuses(attempts: DataFrame) -> DataFrame:
    """Convert each send attempt to a single-attempt status row for its recipient."""
    return attempts.selectExpr(
        "campaign",
        "user_id",
        "1L AS attempts",
        f"CASE WHEN outcome = '{SENT}' THEN attempted_at END AS delivered_at",
        "attempted_at AS last_attempt_at",
        "attempt_id AS last_attempt_id",
        "outcome AS last_outcome",
    )


def match_responses(
    send_log: DataFrame,
    signups: DataFrame,
    matches: Table,
    runner: Runner,
    within: timedelta = RESPONSE_WINDOW,
) -> StreamingQuery:
    """Join delivered messages to the same user's sign-ups in the following ``within`` interval.

    Either side may arrive first and the other may be arbitrarily late, so both are stored in one
    event table. A pair is appended to ``matches`` when its second event arrives. Each batch searches
    the history only for its own users and time ranges, skipping ranges too far from any message to
    contain a match.
    """
    message_events = send_log.where(F.col("outcome") == SENT)
    message_events = message_events.selectExpr(
        "user_id", "attempted_at AS moment", "attempt_id", "campaign"
    )
    signup_events = signups.selectExpr(
        "user_id", "enrolled_at AS moment", "seminar_id"
    ).dropna()
    events = message_events.unionByName(signup_events, allowMissingColumns=True)
    history = HistoryStore.by_time(
        runner.state_table(matches.spark, "events"), "moment"
    )
    join_spec = ForwardJoinSpec("user_id", "attempted_at", "enrolled_at", within)
    if not matches.exists():
        matches.replace(
            _match_responses(
                empty_batch_like(events).selectExpr("*", "0L batch_no"), join_spec
            )
        )

    def process_batch(batch: Batch) -> None:
        extent = history.extent_of(batch.rows)
        history.append_unseen(batch.rows, batch, extent)
        send_times = materialize(
            join_spec.outline(_select_message_events(history.around(extent, within)))
        )
        search_extent = extent.close_to(
            history.extent_of(send_times.toDF("moment")), within
        )
        new_events = history.around(search_extent).where(
            F.col("batch_no") == batch.number
        )
        candidates = history.near(
            new_events, ["user_id"], margin=within, extent=search_extent
        )
        append_idempotent(
            matches,
            _match_responses(candidates, join_spec, send_times, since=batch.number),
            batch,
        )

    return runner.start(events, process_batch)


def _select_message_events(events: DataFrame) -> DataFrame:
    return events.where("attempt_id IS NOT NULL").selectExpr(
        "user_id",
        "moment AS attempted_at",
        "attempt_id",
        "campaign",
        "batch_no AS sent_in",
    )


def _match_responses(
    events: DataFrame,
    join_spec: ForwardJoinSpec,
    send_times: DataFrame | None = None,
    since: int = 0,
) -> DataFrame:
    """Return message and sign-up pairs whose second event arrived in batch ``since`` or later."""
    signup_events = events.where("seminar_id IS NOT NULL").selectExpr(
        "user_id", "moment AS enrolled_at", "seminar_id", "batch_no AS signed_in"
    )
    delay = microseconds_between(F.col("attempted_at"), F.col("enrolled_at")).alias(
        "delay_us"
    )
    return (
        join_spec.all_effects(_select_message_events(events), signup_events, send_times)
        .where(F.greatest("sent_in", "signed_in") >= since)
        .select("attempt_id", "seminar_id", "enrolled_at", "campaign", "user_id", delay)
    )
