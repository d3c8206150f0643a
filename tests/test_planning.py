"""Check the invariants of rebooking, timetable planning and room assignment."""

import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from slotgrid.plans.planning.queries import counseling_rebooking, room_assignment
from slotgrid.plans.planning.timetable import plan_timetable
from slotgrid.sources.schemas import SIGNUPS
from slotgrid.sources.tables import ParquetSources
from tests.support import (
    assert_valid_maximal_assignment,
    read_rows,
    rows_of,
    session_settings,
)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_conflicting_appointments_are_rebooked_when_possible(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    slots = [
        slot for slot in read_rows(data_dir, "seminar_numbers") if None not in slot
    ]
    user_seminar_times = {
        (user, time)
        for user, _, seminar_number, _ in read_rows(data_dir, SIGNUPS)
        for slot, time in slots
        if slot == seminar_number
    }
    counseling_slots = {
        row for row in read_rows(data_dir, "counseling") if None not in row[:2]
    }
    bookings = {
        (user, counselor, time)
        for counselor, time, user in counseling_slots
        if user is not None
    }
    free_slots = {row[:2] for row in counseling_slots} - {row[1:] for row in bookings}
    busy_slots = user_seminar_times | {(user, time) for user, _, time in bookings}

    rebookings = rows_of(counseling_rebooking(spark, data_dir))
    assert [row[:3] for row in rebookings] == sorted(
        row for row in bookings if row[::2] in user_seminar_times
    )
    assert any(new_time is not None for *_, new_time in rebookings)
    assert_valid_maximal_assignment(
        [(user, counselor, new_time) for user, counselor, _, new_time in rebookings],
        free_slots,
        busy_slots,
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_timetable_conflict_counts_are_accurate_and_do_not_exceed_baseline(
    spark, request, tables
):
    sources = ParquetSources(spark, request.getfixturevalue(tables))
    timetable = plan_timetable(sources.signups, sources.seminars, sources.slots)
    rows_by_seminar = {row.seminar_id: row for row in timetable.rows.collect()}
    assert sorted(rows_by_seminar) == sorted(
        row[0] for row in read_rows(sources.folder, "seminars")
    )
    slots = {
        slot
        for slot in read_rows(sources.folder, "seminar_numbers")
        if None not in slot
    }
    assert {
        (row.seminar_number, row.starts_at) for row in rows_by_seminar.values()
    } <= slots

    seminars_by_user_time = defaultdict(set)
    for user, seminar, *_ in read_rows(sources.folder, SIGNUPS):
        if user is not None and seminar in rows_by_seminar:
            seminars_by_user_time[user, rows_by_seminar[seminar].starts_at].add(seminar)
    attendee_counts = Counter(
        seminar for seminars in seminars_by_user_time.values() for seminar in seminars
    )
    conflict_counts = Counter(
        s
        for seminars in seminars_by_user_time.values()
        if len(seminars) > 1
        for s in seminars
    )
    assert all(
        row[-2:] == (attendee_counts[key], conflict_counts[key])
        for key, row in rows_by_seminar.items()
    )
    assert timetable.achieved == len(
        {
            user
            for (user, _), seminars in seminars_by_user_time.items()
            if len(seminars) > 1
        }
    )
    assert timetable.achieved <= timetable.baseline * (
        0.1 if tables == "medium_dir" else 1
    )


def test_seminars_are_unscheduled_without_valid_slots(make_sources):
    sources = make_sources(
        seminars=[(1, "Art")], seminar_numbers=[(1, None), (None, "09:00")]
    )
    timetable = plan_timetable(sources.signups, sources.seminars, sources.slots)
    assert rows_of(timetable.rows) == [(1, "Art", None, None, 0, 0)]


def test_timetable_balances_seminars_for_user_with_more_signups_than_slots(
    make_sources,
):
    sources = make_sources(
        seminars=[(seminar,) for seminar in range(8)],
        seminar_numbers=[(1, "09:00"), (2, "10:00")],
        seminar_enrollement=[(7, seminar, 1) for seminar in (0, 2, 4, 6)],
    )
    timetable_df = plan_timetable(sources.signups, sources.seminars, sources.slots).rows
    slot_counts_df = timetable_df.where("audience = 1").groupBy("starts_at").count()
    assert rows_of(slot_counts_df) == [("09:00", 2), ("10:00", 2)]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_room_assignment_matches_sequential_greedy_allocation(
    spark, spread_out, request, tables
):
    data_dir = request.getfixturevalue(tables)
    seminar_ids, capacities = {
        row[0] for row in read_rows(data_dir, "seminars")
    }, Counter()
    for _, room, count in read_rows(data_dir, "room_seats"):
        capacities += {room: max(count or 0, 0) * (room is not None)}
    attendees = defaultdict(set)
    slots = read_rows(data_dir, "seminar_numbers")
    valid_slots = [
        slot for slot in slots if re.fullmatch(r"\d\d:\d\d:\d\d(\.\d+)?", slot[1] or "")
    ]
    for user, seminar, seminar_number, _ in read_rows(data_dir, SIGNUPS):
        for slot, time in valid_slots:
            if (
                None not in (user, seminar_number)
                and slot == seminar_number
                and seminar in seminar_ids
            ):
                attendees[time, seminar].add(user)
    durations = dict(read_rows(data_dir, "seminar_durations"))
    busy_until = {}
    expected = []
    rooms_largest_first = sorted(capacities, key=lambda room: (-capacities[room], room))
    for time, neg_attendance, seminar in sorted(
        (t, -len(users), s) for (t, s), users in attendees.items()
    ):
        start, duration = (
            datetime.fromisoformat(f"2025-01-01 {time}"),
            durations.get(seminar) or 0,
        )
        room = next(
            (
                room
                for room in rooms_largest_first
                if busy_until.get(room, start) <= start
            ),
            None,
        )
        busy_until[room] = start + timedelta(
            minutes=duration if 1 <= duration <= 1440 else 30
        )
        expected.append(
            (
                seminar,
                time,
                -neg_attendance,
                room,
                capacities.get(room),
                max(-neg_attendance - capacities[room], 0),
            )
        )
    assert rows_of(room_assignment(spark, data_dir)) == sorted(expected) != []


def test_room_assignment_uses_multiple_tasks_for_schedule_without_gaps(
    spark, make_sources
):
    sources = make_sources(
        seminars=[(seminar,) for seminar in range(6)],
        seminar_numbers=[(0, "09:00:00"), (1, "09:30:00"), (2, "10:00:00")],
        seminar_durations=[(0, 300), (1, 60)],
        seminar_enrollement=[(7, seminar, seminar // 2) for seminar in range(6)],
        room_seats=[(1, "Hall", 9), (2, "Attic", 4)],
    )
    assignments_df = room_assignment(spark, sources.folder)
    assert [row[3] for row in rows_of(assignments_df)] == [
        "Hall",
        "Attic",
        None,
        None,
        "Attic",
        None,
    ]
    # Each file is written by one task; this setting keeps the files in separate read partitions.
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        assert (
            max(
                n
                for _, n in rows_of(
                    assignments_df.groupBy(F.spark_partition_id()).count()
                )
            )
            <= 2
        )
