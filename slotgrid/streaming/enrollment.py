"""Streaming jobs that maintain enrollment metrics from sign-ups and cancellations."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotgrid.functions.clock import refresh_window, time_bucket
from slotgrid.operators.changes import UPSERT, accepted_changes, latest_changes
from slotgrid.operators.joins import all_present, lookup_join
from slotgrid.plans.enrollment.report import (
    SESSION_KEY,
    EnrollmentLayout,
    count_signups,
    build_seminar_sessions,
)
from slotgrid.plans.enrollment.upkeep import SIGNUP_KEY
from slotgrid.sinks.worksheet import replace_worksheet
from slotgrid.sources.tables import Sources
from slotgrid.storage.table import Table
from slotgrid.streaming.runner import Batch, Runner, empty_batch_like
from slotgrid.streaming.state import HistoryStore, KeyedTable


def follow_enrollment_matrix(
    signups: DataFrame, layout: EnrollmentLayout, published: Table, runner: Runner
) -> StreamingQuery:
    """Overwrite ``published`` with the full matrix, in long format, after each batch of sign-ups.

    The streaming state holds one count per seminar and slot.
    """
    if not published.exists():
        published.replace(
            layout.fill(count_signups(empty_batch_like(signups))).to_long()
        )

    def publish_matrix(batch: Batch) -> None:
        published.replace(layout.fill(batch.rows).to_long())

    return runner.start(
        signups, publish_matrix, stateful=count_signups, output_mode="complete"
    )


def refresh_enrollment_worksheet(
    signups: DataFrame, catalogue: Sources, worksheet: Table, runner: Runner
) -> StreamingQuery:
    """Overwrite ``worksheet`` with the report on every trigger, even without new sign-ups.

    Seminars and slots are reloaded for each batch. Sign-ups for unknown seminars or slots are still
    counted, so a seminar added later includes its earlier sign-ups.
    """

    def publish_worksheet(batch: Batch) -> None:
        layout = EnrollmentLayout.of(catalogue.seminars, catalogue.slots)
        replace_worksheet(layout.fill(batch.rows).to_grid(), worksheet)

    return runner.start(
        signups,
        publish_worksheet,
        stateful=count_signups,
        output_mode="complete",
        even_if_idle=True,
    )


def follow_signup_rates(
    signups: DataFrame, slots: DataFrame, rates: Table, runner: Runner
) -> StreamingQuery:
    """Count sign-ups per slot and refresh window, updating past windows when late data arrives."""

    def get_max_counts(counts: DataFrame) -> DataFrame:
        grouped = counts.groupBy("window_start", "seminar_number", "window_end")
        return grouped.agg(F.max("signups").alias("signups"))

    # Counts only increase, so the max is the latest. A batch rewrites only affected day partitions.
    by_day = KeyedTable(
        rates, get_max_counts, time_bucket(F.col("window_start"), timedelta(days=1))
    )
    if not rates.exists():
        rates.replace(_count_per_period(empty_batch_like(signups)))

    def upsert_batch(batch: Batch) -> None:
        by_day.upsert(lookup_join(batch.rows, slots, "seminar_number", "semi"), batch)

    return runner.start(
        signups, upsert_batch, stateful=_count_per_period, output_mode="update"
    )


def _count_per_period(signups: DataFrame) -> DataFrame:
    return (
        signups.where("user_id IS NOT NULL AND enrolled_at IS NOT NULL")
        .groupBy(refresh_window("enrolled_at").alias("period"), "seminar_number")
        .agg(F.count("*").alias("signups"))
        .select("period.start", "seminar_number", "period.end", "signups")
        .withColumnsRenamed({"start": "window_start", "end": "window_end"})
    )


def follow_signup_changes(
    changes: DataFrame, sources: Sources, totals: Table, runner: Runner
) -> StreamingQuery:
    """Maintain the ``total`` per seminar and slot from a CDC stream of sign-ups and cancellations.

    ``sources`` is the initial snapshot and is read only on the first start. The latest change per
    key is stored so that an older, out-of-order change cannot override it. Each batch looks up only
    its own keys and applies their net delta to the totals.
    """
    weight = (F.col("op") == UPSERT).cast("long").alias("weight")
    updates = accepted_changes(changes, SIGNUP_KEY)
    updates = updates.select(*SIGNUP_KEY, weight, "changed_at", "change_id")
    get_latest = partial(latest_changes, key=SIGNUP_KEY)
    history = HistoryStore.by_key(
        runner.state_table(totals.spark, "decided"), SIGNUP_KEY, get_latest
    )
    if not totals.exists():
        # Snapshot weights have a null timestamp, so they sort before every change.
        grouped = sources.signups.where(all_present(SIGNUP_KEY)).groupBy(*SIGNUP_KEY)
        snapshot = grouped.agg(F.count("*").alias("weight"))
        snapshot = empty_batch_like(updates).unionByName(
            snapshot, allowMissingColumns=True
        )
        # The snapshot already has one row per key, so skip deduplication.
        HistoryStore.by_key(history.table, SIGNUP_KEY).begin_with(snapshot)
        zero_totals = build_seminar_sessions(
            sources.seminars, sources.slots
        ).withColumn("total", F.lit(0))
        totals.replace(
            _add_counts_to_totals(zero_totals, count_signups(sources.signups))
        )

    def process_batch(batch: Batch) -> None:
        # Update totals first: deltas must be computed against the history before this batch.
        if not batch.is_in(totals):
            deltas = _compute_signup_deltas(
                batch.rows, history.near(batch.rows, SIGNUP_KEY)
            )
            totals.update(lambda df: _add_counts_to_totals(df, deltas), **batch.notes)
        history.append(batch.rows, batch)

    return runner.start(updates, process_batch)


def _compute_signup_deltas(updates: DataFrame, history: DataFrame) -> DataFrame:
    """Return the net change in ``signups`` per seminar and slot caused by ``updates``."""
    change = F.struct("changed_at", "change_id", "weight")
    old_weight = F.max(F.when(~F.col("is_new"), change))["weight"]
    new_weight = F.max(change)["weight"]
    # Comparing changes is expensive, so first filter the history to the keys in this batch.
    matched_history = history.join(
        updates.select(*SIGNUP_KEY).distinct(), SIGNUP_KEY, "semi"
    )
    return (
        matched_history.withColumn("is_new", F.lit(False))
        .unionByName(updates.withColumn("is_new", F.lit(True)))
        .groupBy(*SIGNUP_KEY)
        .agg((new_weight - F.zeroifnull(old_weight)).alias("signups"))
        .groupBy(*SESSION_KEY)
        .agg(F.sum("signups").alias("signups"))
    )


def _add_counts_to_totals(totals: DataFrame, counts: DataFrame) -> DataFrame:
    total = (F.col("total") + F.zeroifnull("signups")).alias("total")
    return totals.join(counts, SESSION_KEY, "left").select(*SESSION_KEY, total)
