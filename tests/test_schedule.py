"""Test loading worksheets into the schedule table."""

import pytest

from slotgrid.errors import InvalidWorksheetError
from slotgrid.plans.schedule.typed import (
    load_typed_schedule,
    programme_slots,
    parse_schedule_rows,
)
from tests.support import rows_of

SCHEDULE_ROWS = [
    (1, 1, ["Ивент", "Note", "День", "Время"]),
    (1, 2, ["Opening", "x", "007", "09:00"]),
    (1, 3, ["Lunch", "", "1", "13:00"]),
    (1, 4, ["Lunch", None, "1", "13:00"]),
    (1, 5, [None, "y", "2"]),
]
EXPECTED_ROWS = [
    (1, "007", "09:00", "Opening"),
    *[(1, "1", "13:00", "Lunch")] * 2,
    (1, "2", "", ""),
]
MALFORMED_ROWS = [
    (2, 1, ["День", "День", "Ивент"]),
    (3, 2, ["1", "10:00", "No header"]),
]
EXISTING_ROWS = [
    (1, "0", "08:00", "Old"),
    (2, None, None, "Kept"),
    (4, "0", "", "Gone"),
]


@pytest.fixture
def setup(make_sources, new_table):
    """Return a factory for the worksheet DataFrame, target table and quarantine table.

    The target table is seeded with ``EXISTING_ROWS``.
    """

    def build(sheet_rows):
        sources = make_sources(schedule_sheets=sheet_rows, schedule_live=EXISTING_ROWS)
        return (
            sources.schedule_sheets,
            sources.working_copy("schedule_live"),
            new_table(),
        )

    return build


def test_typed_load_quarantines_invalid_rows_with_raw_values(setup):
    invalid_rows = [
        (1, 6, ["Late", "", "1d", "25:10"]),
        (1, 7, ["Early", "", "3", "9.30"]),
    ]
    sheets_df, target, quarantine = setup(
        [*SCHEDULE_ROWS[:2], SCHEDULE_ROWS[4], *invalid_rows]
    )
    with pytest.raises(InvalidWorksheetError, match="row 6: bad_day"):
        load_typed_schedule(sheets_df, target, quarantine, strict=True)
    assert rows_of(target.read()) == EXISTING_ROWS

    assert load_typed_schedule(sheets_df, target, quarantine).count() == 4
    assert rows_of(target.read()) == [
        (1, 2, 7, "09:00:00", "Opening"),
        (1, 5, 2, None, ""),
    ]
    assert rows_of(quarantine.read()) == [
        (1, 6, "1d", "25:10", "Late", "bad_day"),
        (1, 7, "3", "9.30", "Early", "bad_time"),
    ]


def test_programme_slot_ends_at_next_start_on_same_day(setup):
    items = [("1", "13:00", "Lunch"), ("01", "9:30", "Talk"), ("1", "09:30:00", "Walk")]
    items += [
        ("1", "13:00", "Lunch"),
        ("2", "23:59:59", "Bed"),
        ("1", "noon", "Unclear"),
    ]
    rows = enumerate([("День", "Время", "Ивент"), *items], start=1)
    sheets_df, _, _ = setup([(1, row_no, list(cells)) for row_no, cells in rows])
    assert rows_of(programme_slots(parse_schedule_rows(sheets_df))) == [
        (1, 1, "09:30:00", 2, "13:00:00", 12_600),
        (1, 1, "13:00:00", 1, None, None),
        (1, 2, "23:59:59", 1, None, None),
    ]
