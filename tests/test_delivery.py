"""Tests for delivery outcomes, rate limiting and resuming campaigns from the send log.

All users, messages and services are fake; no sender makes external calls.
"""

import json
import time
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from slotgrid.errors import DeliveryError
from slotgrid.functions.messages import MessageTemplate
from slotgrid.plans.enrollment.report import publish_enrollment_remotely
from slotgrid.plans.reminders.campaigns import (
    resume_last_campaign,
    run_campaign,
    send_reminders,
)
from slotgrid.plans.reminders.insights import retry_success_rates
from slotgrid.plans.reminders.outbox import (
    PROMPT_TEXT,
    ReminderTemplates,
    read_by_start_time,
    render_outbox,
    render_slot_reminders,
    store_by_start_time,
)
from slotgrid.plans.worksheets.remote import (
    Service,
    mirror_worksheet,
    push_to_services,
    read_worksheet,
)
from slotgrid.sinks.delivery import (
    MAX_RETRIES,
    RecipientBlockedError,
    Quota,
    RateLimitError,
    deliver,
)
from tests.support import get_physical_plan, rows_of


@dataclass(frozen=True)
class RecordingSender:
    """A test sender that records each call to disk, because it runs in worker processes."""

    folder: Path

    def __call__(self, row):
        (self.folder / uuid4().hex).write_text(
            json.dumps({**row, "at": time.monotonic()})
        )

    def calls(self, *fields):
        rows = [json.loads(file.read_text()) for file in self.folder.iterdir()]
        return sorted(tuple(row[field] for field in fields) for row in rows)


@pytest.fixture
def new_recorder(tmp_path_factory):
    return lambda: RecordingSender(tmp_path_factory.mktemp("calls"))


def assert_within_rate_limit(quota, recorder):
    timestamps = [timestamp for (timestamp,) in recorder.calls("at")]
    intervals = [
        end - start for start, end in zip(timestamps, timestamps[quota.requests :])
    ]
    assert intervals and min(intervals) >= quota.seconds


def test_sender_errors_are_isolated_per_row(spark):
    def sender(row):
        errors = {
            1: RecipientBlockedError(),
            2: RateLimitError(),
            3: TimeoutError(),
            4: KeyError("odd"),
        }
        if row["id"] in errors:
            raise errors[row["id"]]

    results = rows_of(deliver(spark.range(0, 6, numPartitions=1), sender, ["id"]))
    outcomes = [outcome for *_, outcome, _, _ in results]
    assert outcomes == ["sent", "blocked", "rate_limited", "timeout", "failed", "sent"]
    assert [error for *_, error in results[4:]] == ["KeyError('odd')", None]


def test_rate_limit_retries_respect_retry_after(spark, new_recorder):
    recorder = new_recorder()

    def sender(row):
        recorder(row)
        if row["id"] == 1 or len(recorder.calls()) == 1:
            raise RateLimitError(retry_after=0.05)

    results_df = deliver(spark.range(0, 2, numPartitions=1), sender, ["id"])
    assert rows_of(results_df.select("id", "call_no", "outcome")) == [
        *[(0, 0, "rate_limited"), (0, 1, "sent")],
        *[(1, call_no, "rate_limited") for call_no in range(MAX_RETRIES + 1)],
    ]
    assert recorder.calls("id") == [(0,)] * 2 + [(1,)] * (MAX_RETRIES + 1)
    (first_call_at,), (retry_at,), *_ = recorder.calls("at")
    assert retry_at - first_call_at >= 0.05


@pytest.mark.parametrize("arguments", [(0, 1), (2, 1, 3), (1, 0)])
def test_rejects_invalid_quota(arguments):
    with pytest.raises(ValueError):
        Quota(*arguments)


def test_concurrent_workers_respect_per_service_rate_limits(
    make_sources, new_table, new_recorder
):
    sources = make_sources(
        bot_users=[(user_id, None) for user_id in range(40)],
        sheet_cells=[(row, 1, "x") for row in range(1, 601)],
    )
    chat = Service(new_recorder(), Quota(requests=8, seconds=0.2, lanes=4))
    sheets = Service(new_recorder(), Quota(requests=2, seconds=0.3, lanes=2))
    messages_df = render_outbox(sources.users)
    receipts_df = push_to_services(
        messages_df, sources.sheet_cells, chat, sheets, new_table()
    )
    totals_df = receipts_df.groupBy("service", "outcome").agg(
        F.count("*"), F.sum("items")
    )
    assert rows_of(totals_df) == [("chat", "sent", 40, 40), ("sheets", "sent", 6, 600)]
    assert chat.sender.calls("user_id") == [(user_id,) for user_id in range(40)]
    assert ("A101:A200", [["x"]] * 100) in sheets.sender.calls("address", "values")
    assert_within_rate_limit(chat.quota, chat.sender)
    assert_within_rate_limit(sheets.quota, sheets.sender)


def test_mirror_sends_only_changed_or_unconfirmed_cells(
    make_sources, new_table, new_recorder
):
    state_table = new_table()

    def sync_cells(cells, sender):
        sheets = Service(sender, Quota(requests=100, seconds=1))
        mirror_worksheet(
            make_sources(sheet_cells=cells).sheet_cells, sheets, state_table
        )
        return sender

    def raise_timeout(request):
        raise TimeoutError

    initial = [(1, 1, "a"), (1, 2, "b"), (1, 3, "c")]
    updated = [(1, 1, "a"), (1, 2, "B")]
    assert sync_cells(initial, new_recorder()).calls("values") == [([["a", "b", "c"]],)]
    assert sync_cells(updated, new_recorder()).calls("values") == [([[None, "B", ""]],)]
    with pytest.raises(DeliveryError, match="A1:A1"):
        sync_cells([(1, 1, "maybe"), (1, 2, "B")], raise_timeout)
    assert sync_cells(updated, new_recorder()).calls("values") == [([["a"]],)]
    assert sync_cells(updated, new_recorder()).calls() == []


def test_sends_each_outbox_row_once(make_sources, new_table, new_recorder):
    users_df = make_sources(
        bot_users=[(1, None), (2, "Art"), (2, "Art"), (5_000_000_000, "")]
    ).users
    templates = ReminderTemplates(
        MessageTemplate("Join!"), MessageTemplate("Go to <{seminar}>")
    )
    recorder, receipts = new_recorder(), new_table()
    outbox_df = send_reminders(users_df, new_table(), receipts, templates, recorder)
    expected = [
        (1, "Join!"),
        (2, "Go to <Art>"),
        (2, "Go to <Art>"),
        (5_000_000_000, "Go to <>"),
    ]
    assert rows_of(outbox_df.select("user_id", "message")) == expected
    assert receipts.read().where("outcome = 'sent'").count() == 4
    assert recorder.calls("user_id", "message") == expected


def test_rendering_avoids_python_udfs_and_shuffles(make_sources):
    plan = get_physical_plan(render_outbox(make_sources().users))
    assert "Python" not in plan and "Exchange" not in plan


def test_rerun_retries_only_failed_messages(make_sources, new_table, new_recorder):
    messages_df = render_outbox(
        make_sources(bot_users=[(1, None), (2, None), (3, None)]).users
    )
    outbox = new_table()
    log = new_table()
    recorder = new_recorder()

    def flaky_sender(message):
        if message["user_id"] == 2:
            raise TimeoutError

    run_campaign(messages_df, "spring", outbox, log, flaky_sender)
    run_campaign(messages_df, "spring", outbox, log, recorder)
    assert recorder.calls("campaign", "user_id", "attempts") == [("spring", 2, 1)]
    assert rows_of(log.read().select("run_no", "user_id", "outcome")) == [
        *[(1, 1, "sent"), (1, 2, "timeout"), (1, 3, "sent")],
        (2, 2, "sent"),
    ]
    assert log.read().select("attempt_id").distinct().count() == 4


def test_completed_task_outcomes_persist_after_job_failure(spark, new_table):
    log = new_table()
    log_dir = Path(log.path.removeprefix("file:"))

    def crash_after_first_write(row):
        deadline = time.monotonic() + 60
        while (
            row["id"]
            and not list(log_dir.glob("data/*/part-*"))
            and time.monotonic() < deadline
        ):
            time.sleep(0.05)
        if row["id"]:
            raise SystemExit("worker lost")

    with pytest.raises(Exception, match="worker"):
        log.append_as_computed(
            [
                deliver(
                    spark.range(0, 2, numPartitions=2), crash_after_first_write, ["id"]
                )
            ]
        )
    assert rows_of(log.read().select("id", "outcome")) == [(0, "sent")]


def test_rate_limited_campaign_resends_at_most_one_batch_after_crash(
    make_sources, new_table, new_recorder, monkeypatch
):
    monkeypatch.setattr("slotgrid.sinks.delivery.WAVE_SECONDS", 0.01)
    messages_df = render_outbox(
        make_sources(bot_users=[(user_id, None) for user_id in range(100)]).users
    )
    outbox = new_table()
    log = new_table()
    recorder = new_recorder()
    quota = Quota(20, 0.01)

    def crash_after_90_sends(message):
        if len(recorder.calls()) == 90:
            raise SystemExit("worker lost")
        recorder(message)

    with pytest.raises(Exception, match="worker"):
        run_campaign(messages_df, "spring", outbox, log, crash_after_90_sends, quota)
    assert log.read().count() == 80
    run_campaign(messages_df, "spring", outbox, log, recorder, quota)
    assert len(recorder.calls()) == 110 and len(set(recorder.calls("user_id"))) == 100
    assert rows_of(log.read().agg(F.count("*"), F.count_distinct("attempt_id"))) == [
        (100, 100)
    ]


def test_null_outcome_counts_as_retried_failure(make_sources):
    timestamps = [datetime(2025, 3, 1, 9, 0, second) for second in (0, 5, 6)]
    sources = make_sources(
        send_log=list(
            zip([1, 2, 3], "aaa", [7] * 3, timestamps, [None, "sent", "sent"])
        )
    )
    assert rows_of(retry_success_rates(sources.send_log)) == [(None, 4, 1, 1, 1.0)]


def test_each_run_clears_remote_worksheet_before_writing(
    spark, make_sources, new_recorder
):
    recorder = new_recorder()

    class Client:
        def clear(self, worksheet_id):
            recorder({"call": ["clear", worksheet_id]})

        def write(self, worksheet_id, address, values):
            recorder({"call": [address, values[1]]})
            if len(recorder.calls()) == 2:
                raise RateLimitError(retry_after=0)

        def size(self, worksheet_id):
            return 101, 2

        def read(self, worksheet_id, address):
            return [[None, address], [""]] if address.startswith("A1:") else [[address]]

    sources = make_sources(seminars=[(1, "Art")], seminar_numbers=[(1, "09:30")])
    for _ in range(2):
        publish_enrollment_remotely(sources, 7, Client())
    clear = ["clear", 7]
    write = ["A1:B2", ["09:30", "0"]]
    assert [call for _, call in recorder.calls("at", "call")] == [
        clear,
        write,
        write,
        clear,
        write,
    ]
    expected = [(1, 2, "A1:B100"), (2, 1, ""), (101, 1, "A101:B101")]
    assert (
        rows_of(read_worksheet(spark, 7, Client(), Quota(2, 0.01, lanes=2))) == expected
    )


def test_resumed_campaign_skips_delivered_messages(
    make_sources, new_table, new_recorder
):
    earlier = datetime(2025, 3, 1)
    later = datetime(2025, 3, 2)
    null_outcome_row = (2, "new", 2, later, None)
    sources = make_sources(
        bot_users=[(1, "Art"), (2, None), (3, None), (3, None)],
        send_log=[
            (9, "old", 3, earlier, "sent"),
            (1, "new", 1, later, "sent"),
            null_outcome_row,
            null_outcome_row,
        ],
    )
    outbox = new_table()
    log = sources.working_copy("send_log")
    recorder = new_recorder()
    for expected in ([(2, 1, PROMPT_TEXT), (3, 0, PROMPT_TEXT)], []):
        pending_df = resume_last_campaign(sources.users, outbox, log, sender=recorder)
        assert rows_of(pending_df.select("user_id", "attempts", "message")) == expected
    assert recorder.calls("campaign", "user_id") == [("new", 2), ("new", 3)]
    assert (log.read().count(), log.read().where("attempt_id > 9").count()) == (6, 2)


@pytest.mark.parametrize("starts_at", ["09:30:00", "", "\U0001f552"])
def test_read_by_start_time_prunes_partitions(make_sources, new_table, starts_at):
    sources = make_sources(
        bot_users=[(1, None)],
        seminars=[(1, "Art", "B-2")],
        seminar_numbers=[(1, starts_at), (2, "09-30-00")],
        seminar_enrollement=[(1, 1, 1), (1, 1, 2)],
    )
    template = MessageTemplate("{code} in {room} at {starts_at}")
    outbox = new_table()
    messages_df = render_slot_reminders(sources, template, {"code": F.upper("title")})
    assert store_by_start_time(messages_df, outbox).count() == 2
    partition_df = read_by_start_time(outbox, starts_at)
    assert rows_of(partition_df) == [(1, 1, starts_at, f"ART in B-2 at {starts_at}")]
    assert "PartitionFilters: [isnotnull(start_folder" in get_physical_plan(
        partition_df
    )


@pytest.mark.parametrize("users", [500, 2000])
def test_skewed_start_time_is_split_across_write_tasks(
    make_sources, new_table, monkeypatch, users
):
    monkeypatch.setattr(
        "slotgrid.plans.reminders.outbox.MESSAGES_PER_TASK", 100, raising=False
    )
    sources = make_sources(
        bot_users=[(user_id, None) for user_id in range(users)],
        seminars=[(1, "Art", "B-2")],
        seminar_numbers=[(1, "09:30:00")],
        seminar_enrollement=[(user_id, 1, 1) for user_id in range(users)],
    )
    outbox_df = store_by_start_time(render_slot_reminders(sources), new_table())
    assert rows_of(outbox_df.select("user_id")) == list(zip(range(users)))
    rows_per_file_df = (
        outbox_df.select(F.input_file_name().alias("file")).groupBy("file").count()
    )
    assert max(row_count for _, row_count in rows_of(rows_per_file_df)) <= 150
