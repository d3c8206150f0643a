"""Send reminders and resume campaigns from the send log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotgrid.plans.reminders.outbox import (
    DEFAULT_TEMPLATES,
    ReminderTemplates,
    deduplicate_users,
    render_outbox,
)
from slotgrid.sinks.delivery import (
    MAX_RETRIES,
    SENT,
    Quota,
    Sender,
    contact_nobody,
    deliver_in_batches,
)
from slotgrid.storage.table import Table

# The send log schema, plus two columns that only this package populates.
LOG_COLUMNS = {
    "attempt_id": "bigint",
    "campaign": "string",
    "user_id": "bigint",
    "attempted_at": "timestamp_ntz",
    "outcome": "string",
    "latency_ms": "bigint",
    "run_no": "int",
    "error": "string",
}


def send_reminders(
    users: DataFrame,
    outbox: Table,
    receipts: Table,
    templates: ReminderTemplates = DEFAULT_TEMPLATES,
    sender: Sender = contact_nobody,
    quota: Quota | None = None,
) -> DataFrame:
    """Store one message per row of ``users``, send each via ``sender``, and return the outbox.

    Outcomes are appended to ``receipts``. Every run messages all users; use ``run_campaign`` to
    skip users who have already received the message.
    """
    outbox.replace(render_outbox(users, templates))
    messages = outbox.read()
    receipts.append_as_computed(
        deliver_in_batches(messages, sender, ["user_id"], quota)
    )
    return messages


def run_campaign(
    messages: DataFrame,
    campaign: str,
    outbox: Table,
    send_log: Table,
    sender: Sender = contact_nobody,
    quota: Quota | None = None,
) -> DataFrame:
    """Send the ``messages`` (one per user) not yet logged as sent for ``campaign``.

    Overwrite ``outbox`` with the pending messages and their prior ``attempts``, and return them.
    The sender receives ``campaign`` and ``user_id`` as each message's idempotency key. Attempts
    are logged batch by batch, so the next run after a crash resends at most one batch.
    """
    log_df = _read_log(send_log)
    in_campaign = F.col("campaign") == campaign
    history = (
        log_df.where(in_campaign)
        .groupBy("user_id")
        .agg(
            F.count_distinct("attempt_id").alias("attempts"),
            F.bool_or(F.col("outcome") == SENT).alias("done"),
        )
    )
    unsent = (
        messages.join(history, "user_id", "left").where("done IS NOT TRUE").drop("done")
    )
    tracking_columns = {
        "campaign": F.lit(campaign),
        "line": F.monotonically_increasing_id(),
    }
    outbox.replace(unsent.fillna(0, ["attempts"]).withColumns(tracking_columns))

    pending = outbox.read()
    runs = log_df.where(in_campaign).select(F.lit(0).alias("line"), "run_no")
    max_line, last_run_no = (
        runs.union(pending.select("line", F.lit(0))).groupBy().max().first()
    )
    # The commit reserves IDs for all possible attempts before anything is sent.
    first_id = _last_attempt_id(send_log) + 1
    max_attempts = MAX_RETRIES + 1
    id_columns = {
        "attempt_id": first_id + F.col("line") * max_attempts + F.col("call_no"),
        "run_no": F.lit((last_run_no or 0) + 1),
    }
    batches = deliver_in_batches(
        pending, sender, ["campaign", "user_id", "line"], quota
    )
    send_log.append_as_computed(
        (batch.withColumns(id_columns).select(*LOG_COLUMNS) for batch in batches),
        last_attempt_id=first_id + ((max_line or 0) + 1) * max_attempts,
    )
    return pending.drop("line")


def resume_last_campaign(
    users: DataFrame,
    outbox: Table,
    send_log: Table,
    templates: ReminderTemplates = DEFAULT_TEMPLATES,
    sender: Sender = contact_nobody,
    quota: Quota | None = None,
) -> DataFrame:
    """Resume the most recently attempted campaign and return the messages that were pending.

    If the log is empty, there is no campaign to resume and nothing is sent.
    """
    latest = (
        _read_log(send_log)
        .orderBy(F.desc("attempted_at"), F.desc("attempt_id"))
        .first()
    )
    messages = render_outbox(deduplicate_users(users), templates).where(
        F.lit(latest is not None)
    )
    return run_campaign(
        messages, latest.campaign if latest else "", outbox, send_log, sender, quota
    )


def _last_attempt_id(send_log: Table) -> int:
    """Return the attempt ID high-water mark, scanning only if another writer committed last."""
    last_reserved_id = send_log.latest().notes.get("last_attempt_id")
    return (
        last_reserved_id or _read_log(send_log).agg(F.max("attempt_id")).first()[0] or 0
    )


def _read_log(send_log: Table) -> DataFrame:
    """Read the log with all ``LOG_COLUMNS``, even if it is new or another writer created it."""
    null_columns = [
        F.lit(None).cast(data_type).alias(name)
        for name, data_type in LOG_COLUMNS.items()
    ]
    empty_df = send_log.spark.range(0).select(*null_columns).where("false")
    return (
        empty_df.unionByName(send_log.read(), allowMissingColumns=True)
        if send_log.exists()
        else empty_df
    )
