"""Test that streams publish after every micro-batch and apply each exactly once across restarts."""

import time
from datetime import datetime, timedelta
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from slotgrid.errors import ConfigurationError
from slotgrid.plans.enrollment.report import EnrollmentLayout
from slotgrid.sources.schemas import SIGNUPS
from slotgrid.sources.tables import StoredSources
from slotgrid.storage.table import Table
from slotgrid.streaming import enrollment, occupancy, queries, reminders, sql, state
from slotgrid.streaming.replay import replay
from slotgrid.streaming.runner import Batch, Runner, read_parquet_stream
from slotgrid.streaming.state import HistoryStore, KeyedTable
from tests.support import (
    assert_equals_sql,
    create_dataframe,
    cells_to_grid,
    get_physical_plan,
    rows_of,
    session_settings,
    stages_run,
    write_rows,
)


def test_running_stream_republishes_matrix_after_each_batch(
    spark, make_sources, new_table, tmp_path
):
    sources = make_sources(
        seminars=[(1, "Art"), (2, "Drama")], seminar_numbers=[(1, "09:30")]
    )
    layout = EnrollmentLayout.of(sources.seminars, sources.slots)
    target = new_table()
    (input_dir := tmp_path / "inbox").mkdir()
    runner = Runner(str(tmp_path / "checkpoint"), "100 milliseconds")
    signups_df = read_parquet_stream(spark, input_dir, SIGNUPS)
    stream = enrollment.follow_enrollment_matrix(signups_df, layout, target, runner)
    try:
        for total in (0, 1, 2):
            assert rows_of(target.read()) == [
                ("09:30", "Art", total),
                ("09:30", "Drama", 0),
            ]
            write_rows(tmp_path / "next.parquet", SIGNUPS, [(5, 1, 1), (None, 2, 1)])
            (tmp_path / "next.parquet").rename(input_dir / f"{total}.parquet")
            stream.processAllAvailable()
    finally:
        stream.stop()


def test_new_seminar_appears_without_restart_or_new_signup(
    spark, make_sources, new_table, tmp_path
):
    sources = make_sources(seminars=[(1, "Art")], seminar_numbers=[(1, "09:30")])
    seminars = sources.working_copy("seminars")
    worksheet = new_table()
    dimensions = StoredSources(
        seminars=seminars, seminar_numbers=sources.working_copy("seminar_numbers")
    )
    write_rows(tmp_path / "inbox/0.parquet", SIGNUPS, [(5, 2, 1)])
    runner = Runner(
        str(tmp_path / "checkpoint"), "100 milliseconds", state_partitions=3
    )

    def wait_for(totals):
        deadline = time.monotonic() + 120
        while not (
            worksheet.exists()
            and cells_to_grid(worksheet.read())[1] == ["09:30", *totals]
        ):
            assert not stream.awaitTermination(0.2) and time.monotonic() < deadline

    signups_df = read_parquet_stream(spark, tmp_path / "inbox", SIGNUPS)
    stream = enrollment.refresh_enrollment_worksheet(
        signups_df, dimensions, worksheet, runner
    )
    try:
        wait_for(["0"])
        seminars.append(make_sources(seminars=[(2, "Drama")]).seminars)
        wait_for(["0", "1"])
    finally:
        stream.stop()
    assert len(list(tmp_path.glob("checkpoint/progress/state/0/[0-9]*"))) == 3


def test_default_trigger_interval_is_five_minutes():
    assert Runner("checkpoint").interval == "5 minutes"


def test_late_signup_updates_stored_window(spark, make_sources, new_table, tmp_path):
    slots_df = make_sources(seminar_numbers=[(1, None)]).slots
    rates = new_table()
    runner = Runner(str(tmp_path / "checkpoint"), None)
    start = datetime(2025, 3, 3, 9, 2)
    for batch_id, times in enumerate(
        [[start, datetime(2026, 1, 1)], [start.replace(minute=6)]]
    ):
        write_rows(
            tmp_path / f"inbox/{batch_id}.parquet",
            SIGNUPS,
            [(5, 1, 1, ts) for ts in times],
        )
        signups_df = read_parquet_stream(spark, tmp_path / "inbox", SIGNUPS)
        enrollment.follow_signup_rates(
            signups_df, slots_df, rates, runner
        ).awaitTermination()
        first_window, _ = rows_of(rates.read())
        assert first_window == (start, 1, start.replace(minute=7), batch_id + 1)


def test_late_upsert_does_not_restore_deleted_slot(
    spark, make_sources, new_table, tmp_path
):
    sources = make_sources(
        counselors=[(1, "Vera")], counseling=[(1, "a", 5), (1, "b", None)]
    )
    table = new_table()
    runner = Runner(str(tmp_path / "checkpoint"), None)
    for change_id, (op, day) in enumerate([("delete", 2), ("upsert", 1)]):
        change = (change_id, op, 1, "a", 6, datetime(2025, 4, day))
        write_rows(
            tmp_path / f"inbox/{change_id}.parquet", "counseling_changes", [change]
        )
        changes_df = read_parquet_stream(
            spark, tmp_path / "inbox", "counseling_changes"
        )
        occupancy.follow_occupancy(
            changes_df, sources, table, runner
        ).awaitTermination()
        assert rows_of(table.read()) == [(1, "b", "Vera", False)]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that runs a streaming job on one new micro-batch.

    The function takes rows keyed by table name and returns the number of records read.
    """
    runner = Runner(str(tmp_path / "checkpoint"), None)
    file_ids = count()

    def run_batch(job, **rows_by_table):
        for table, rows in rows_by_table.items():
            write_rows(tmp_path / f"{table}/{next(file_ids)}.parquet", table, rows)
        streams = [
            read_parquet_stream(spark, tmp_path / table, table)
            for table in rows_by_table
        ]
        with stages_run(spark) as stages:
            job(*streams, runner=runner).awaitTermination()
        return sum(stage.inputRecords() for stage in stages)

    return run_batch


def test_late_signup_has_bounded_message_history_reads(deliver, new_table):
    job = partial(reminders.match_responses, matches=(matches := new_table()))
    noon, num_rows = datetime(2025, 3, 3, 12), 1000
    sent = [(user, "spring", user, noon, "sent") for user in range(num_rows)]
    deliver(job, send_log=sent, seminar_enrollement=[])
    rows_read = deliver(
        job, send_log=[], seminar_enrollement=[(5, 1, 1, noon.replace(minute=1))]
    )
    assert rows_of(matches.read()) == [
        (5, 1, noon.replace(minute=1), "spring", 5, 60_000_000)
    ]
    assert num_rows <= rows_read < 3 * num_rows


def test_signups_outside_response_windows_are_pruned(deliver, new_table):
    job = partial(reminders.match_responses, matches=new_table())
    noon, num_rows = datetime(2025, 3, 3, 12), 1000
    deliver(job, send_log=[(1, "spring", 5, noon, "sent")], seminar_enrollement=[])
    signups = [(user, 1, 1, noon.replace(hour=18)) for user in range(num_rows)]
    assert (
        num_rows
        <= deliver(job, send_log=[], seminar_enrollement=signups)
        < 4 * num_rows
    )


@pytest.mark.parametrize(
    "sieve_words", [1, 2**20], ids=["large batches", "small batches"]
)
@pytest.mark.parametrize(
    "start", [datetime(2025, 3, 8, 23, 52), datetime(1969, 12, 31, 23, 46)]
)
def test_responses_match_sql_for_late_duplicate_and_incomplete_rows(
    deliver, make_sources, new_table, monkeypatch, start, sieve_words
):
    monkeypatch.setattr(state, "_SIEVE_WORDS", sieve_words)
    window = timedelta(minutes=15)
    epsilon = timedelta(microseconds=1)
    times = [
        start + timedelta(minutes=minutes) for minutes in (0, 3.01, 7, 14, 28, 600)
    ]
    delays = [-epsilon, timedelta(), window - epsilon, window]
    # The rows with null fields are synthetic cases for this test.
    sent = [
        (attempt_id, "spring", 5, ts, "sent") for attempt_id, ts in enumerate(times)
    ]
    sent += [(10, None, 5, start, "sent"), (11, "", None, start, "sent")]
    sent += [(12, "spring", 5, None, "sent"), (13, "spring", 5, start, None)]
    signups = [(5, 1, 1, ts + delay) for ts in times for delay in delays]
    signups += [
        (None, 1, 1, start),
        (5, None, 1, start),
        (5, 1, 1, None),
        (5, 1, None, start),
    ]
    job = partial(reminders.match_responses, matches=(matches := new_table()))
    for messages, new_signups in [
        (sent[::2], signups[::3]),
        ([], []),
        ([], signups),
        (sent * 2, []),
    ]:
        deliver(job, send_log=messages, seminar_enrollement=new_signups)
    full_sources = make_sources(send_log=sent, seminar_enrollement=signups)
    assert_equals_sql(
        matches.read(), sql.STREAM_REMINDER_RESPONSES_SQL, full_sources.folder
    )


def test_attempts_are_not_rescanned_to_find_affected_partitions(deliver, new_table):
    job = partial(reminders.follow_delivery_status, status=(status := new_table()))
    num_rows, folders = 1000, set()
    for day, max_scans in [(1, 2), (2, 4)]:
        ts = datetime(2025, 3, day)
        attempts = [
            (day * num_rows + user, f"day {day}", user, ts, "sent")
            for user in range(num_rows)
        ]
        assert num_rows <= deliver(job, send_log=attempts) <= max_scans * num_rows
        assert folders < (folders := set(status.folders()))
    assert status.read().count() == 2 * num_rows


def test_delivery_status_handles_late_duplicate_and_incomplete_attempts(
    deliver, new_table
):
    early = datetime(2025, 3, 3)
    late = datetime(2025, 3, 20)
    # The rows with null or empty fields are synthetic cases for this test.
    first = [
        (1, "spring", 5, late, None),
        (2, None, None, early, "sent"),
        (3, "", 5, early, ""),
    ]
    second = [
        (4, "spring", 5, early, "sent"),
        (5, None, None, late, ""),
        (6, "", 5, None, "sent"),
    ]
    job = partial(reminders.follow_delivery_status, status=(status := new_table()))
    for attempts in ([], first * 2, [], second, first):
        deliver(job, send_log=attempts)
    assert rows_of(status.read()) == [
        (None, None, 2, early, late, 5, ""),
        ("", 5, 2, None, early, 3, ""),
        ("spring", 5, 2, early, late, 1, None),
    ]


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.stream_enrollment_matrix, sql.STREAM_ENROLLMENT_MATRIX_SQL),
        (queries.stream_enrollment_worksheet, sql.STREAM_ENROLLMENT_WORKSHEET_SQL),
        (queries.stream_occupancy_state, sql.STREAM_OCCUPANCY_STATE_SQL),
        (queries.stream_occupancy_matrix, sql.STREAM_OCCUPANCY_MATRIX_SQL),
        (queries.stream_enrollment_changes, sql.STREAM_ENROLLMENT_CHANGES_SQL),
        (queries.stream_signup_windows, sql.STREAM_SIGNUP_WINDOWS_SQL),
        (queries.stream_reminder_outbox, sql.STREAM_REMINDER_OUTBOX_SQL),
        (queries.stream_delivery_status, sql.STREAM_DELIVERY_STATUS_SQL),
        (queries.stream_reminder_responses, sql.STREAM_REMINDER_RESPONSES_SQL),
    ],
)
def test_batches_apply_exactly_once_despite_crash_after_any_commit(
    spark, awkward_dir, monkeypatch, query, expected
):
    original_commit = Table._commit
    crashes = []
    batch_ids = []
    crashed_paths = set()

    def record_batch(rows, stream_id, batch_id):
        batch_ids.append(batch_id)
        return Batch(rows, stream_id, batch_id)

    def commit_and_crash(table, base, schema, folders, metadata):
        original_commit(table, base, schema, folders, metadata)
        if batch_ids[-1:] == [1] and table.path not in crashed_paths:
            crashed_paths.add(table.path)
            raise RuntimeError("power cut")

    def run_with_restarts(start_query, *streams, runner):
        while True:
            try:
                (stream := start_query(*streams, runner=runner)).awaitTermination()
                return stream
            except StreamingQueryException as error:
                crashes.append(error)
                assert "power cut" in str(error) and len(crashes) <= 3

    def replay_with_restarts(sources, tables, start_query):
        replay(sources, tables, partial(run_with_restarts, start_query))

    monkeypatch.setattr(Table, "_commit", commit_and_crash)
    monkeypatch.setattr("slotgrid.streaming.runner.Batch", record_batch)
    monkeypatch.setattr(queries, "replay", replay_with_restarts)
    assert_equals_sql(query(spark, awkward_dir), expected, awkward_dir)
    assert crashes


def summed(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def test_accumulated_appends_are_compacted(spark, new_table, monkeypatch):
    monkeypatch.setattr(state, "FOLDERS_PER_MERGE", 2)
    table = new_table()
    df = spark.range(2).selectExpr("id", "1L AS n")
    for batch_id, expected_folder_count in [
        (0, 1),
        (1, 1),
        (1, 1),
        (2, 2),
        (3, 1),
        (4, 2),
    ]:
        state.append_idempotent(table, df, Batch(df, "stream", batch_id), summed)
        assert len(table.folders()) == expected_folder_count
    assert rows_of(summed(table.read())) == [(0, 5), (1, 5)]


def test_upsert_keeps_one_row_per_key_and_rewrites_only_affected_partitions(
    spark, new_table
):
    totals = KeyedTable(new_table(), summed, F.col("id") - 1)
    df = spark.range(3).selectExpr("id", "1L AS n")
    totals.table.replace_parts(df, totals.part, [])
    initial_folders = set(totals.table.folders())
    for batch_id in (0, 0, 1):
        totals.upsert(df.where("id = 0"), Batch(df, "stream", batch_id))
    assert rows_of(totals.table.read()) == [(0, 3), (1, 1), (2, 1)]
    assert len(initial_folders & set(totals.table.folders())) == 2


def count_scanned_rows(df):
    """Execute the DataFrame and return the output row count of the first scan in its plan."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("by_time", [True, False], ids=["by time", "by key"])
def test_scan_for_small_batch_with_late_row_stays_bounded_as_history_grows(
    spark, new_table, by_time
):
    scanned_row_counts = []
    for num_rows in (200_000, 2_000_000):
        timestamp_expr = "timestampadd(SECOND, id, TIMESTAMP_NTZ '2025-01-01') AS at"
        df = spark.range(num_rows).selectExpr("id", timestamp_expr)
        table = new_table()
        history = (
            HistoryStore.by_time(table, "at")
            if by_time
            else HistoryStore.by_key(table, ["id"])
        )
        history.begin_with(df)
        with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            candidates_df = history.near(
                df.where(F.col("id").isin(5, num_rows - 90_000)), ["id"]
            )
            scanned_row_counts.append(count_scanned_rows(candidates_df))
        assert {5, num_rows - 90_000} <= {row.id for row in candidates_df.collect()}
    assert 0 < min(scanned_row_counts) and max(scanned_row_counts) <= 2 * 20_000


def test_batch_spanning_full_history_uses_single_range_scan(spark, new_table):
    history = HistoryStore.by_key(new_table(), ["id"])
    df = spark.range(100_000)
    history.begin_with(df)
    candidates_df = history.near(df.where("id % 2 = 0"), ["id"])
    assert " OR " not in get_physical_plan(candidates_df)
    assert rows_of(candidates_df) == list(zip(range(0, 100_000, 2)))


def test_non_broadcast_batch_filters_unrelated_keys_before_shuffle(
    spark, spread_out, new_table
):
    history = HistoryStore.by_key(new_table(), ["id"])
    df = spark.range(100_000)
    history.begin_with(df)
    candidate_keys = {
        key for (key,) in rows_of(history.near(df.where("id % 10 = 0"), ["id"]))
    }
    assert candidate_keys >= set(range(0, 100_000, 10)) and len(candidate_keys) < 10_100


def test_large_batch_is_not_rescanned_for_size_check(
    spark, spread_out, new_table, monkeypatch
):
    monkeypatch.setattr(state, "_SIEVE_WORDS", 100)
    history = HistoryStore.by_key(new_table(), ["id"])
    df = spark.range(1000)
    history.begin_with(df)
    with stages_run(spark) as stages:
        history.near(df, ["id"])
    assert sum(stage.inputRecords() for stage in stages) == 1000


def test_non_broadcast_batch_computes_deltas_only_for_incoming_keys(spark, spread_out):
    columns = [
        "id AS user_id",
        "id AS seminar_id",
        "1L AS seminar_number",
        "id AS change_id",
    ]
    state_df = spark.range(100).selectExpr(
        *columns, "2L weight", "TIMESTAMP_NTZ '2025' changed_at"
    )
    batch_df = spark.range(99, 101).selectExpr(
        *columns, "1L weight", "TIMESTAMP_NTZ '2026' changed_at"
    )
    assert rows_of(enrollment._compute_signup_deltas(batch_df, state_df)) == [
        (99, 1, -1),
        (100, 1, 1),
    ]


def test_append_rejects_stream_with_different_checkpoint(spark, new_table):
    table, df = new_table(), spark.range(1)
    state.append_idempotent(table, df, Batch(df, "first", 0))
    with pytest.raises(ConfigurationError, match="another checkpoint"):
        state.append_idempotent(table, df, Batch(df, "second", 0))


@pytest.mark.parametrize("is_small", [True, False])
def test_append_unseen_deduplicates_rows(spark, new_table, monkeypatch, is_small):
    monkeypatch.setattr(state, "fits_broadcast", lambda rows: is_small)
    history = HistoryStore.by_key(new_table(), ["id"])
    for batch_id, ids, new_ids in [
        (0, [1, 1, None], [None, 1]),
        (1, [None, 2, 1, 2], [2]),
    ]:
        df = create_dataframe(spark, "id long", zip(ids))
        assert rows_of(
            history.append_unseen(df, Batch(df, "stream", batch_id))
        ) == list(zip(new_ids))
