"""Schema definitions for the source tables.

Timestamps are in local time with no time zone. Times of day are ``HH:MM:SS`` strings.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_NUMBER = LongType()
_TEXT = StringType()
_MOMENT = TimestampNTZType()


def _columns(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# The misspelling matches the table name in the bot's database.
SIGNUPS = "seminar_enrollement"

SCHEMAS = {
    "seminars": _columns(id=_NUMBER, title=_TEXT, room=_TEXT),
    "seminar_numbers": _columns(seminar_number=_NUMBER, starts_at=_TEXT),
    SIGNUPS: _columns(
        user_id=_NUMBER, seminar_id=_NUMBER, seminar_number=_NUMBER, enrolled_at=_MOMENT
    ),
    "enrollment_changes": _columns(
        change_id=_NUMBER,
        op=_TEXT,
        user_id=_NUMBER,
        seminar_id=_NUMBER,
        seminar_number=_NUMBER,
        changed_at=_MOMENT,
    ),
    "bot_users": _columns(user_id=_NUMBER, seminar=_TEXT),
    "send_log": _columns(
        attempt_id=_NUMBER,
        campaign=_TEXT,
        user_id=_NUMBER,
        attempted_at=_MOMENT,
        outcome=_TEXT,
        latency_ms=_NUMBER,
    ),
    "counselors": _columns(id=_NUMBER, full_name=_TEXT),
    "counseling": _columns(counselor_id=_NUMBER, slot_time=_TEXT, user_id=_NUMBER),
    "counseling_changes": _columns(
        change_id=_NUMBER,
        op=_TEXT,
        counselor_id=_NUMBER,
        slot_time=_TEXT,
        user_id=_NUMBER,
        changed_at=_MOMENT,
    ),
    "sheet_cells": _columns(row_no=_NUMBER, col_no=_NUMBER, cell_text=_TEXT),
    "schedule_sheets": _columns(
        sheet_id=_NUMBER, row_no=_NUMBER, cells=ArrayType(_TEXT)
    ),
    "schedule_live": _columns(
        sheet_id=_NUMBER, event_day=_TEXT, event_time=_TEXT, event_name=_TEXT
    ),
    "room_seats": _columns(bench_id=_NUMBER, room=_TEXT, seats=_NUMBER),
    "seminar_durations": _columns(seminar_id=_NUMBER, minutes=_NUMBER),
    "counseling_durations": _columns(counselor_id=_NUMBER, minutes=_NUMBER),
}
