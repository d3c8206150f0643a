"""Test the enrollment and occupancy reports against small, hand-computed examples."""

import pytest

from slotgrid.errors import CellConflictError
from slotgrid.operators.crosstab import CORNER_MARKER
from slotgrid.plans.audits.labels import require_no_cell_conflicts
from slotgrid.plans.enrollment.insights import compute_marginal_totals
from slotgrid.plans.enrollment.report import enrollment_crosstab, publish_enrollment
from slotgrid.plans.occupancy.report import OccupancyReport, publish_occupancy
from tests.support import cells_to_grid, get_physical_plan, rows_of, stages_run

TABLES = {
    "seminars": [(1, "Music"), (2, "Art"), (3, "Drama")],
    "seminar_numbers": [(1, "14:00:00"), (2, "09:30:00")],
    "seminar_enrollement": [
        *[(10, 1, 1), (11, 1, 1), (11, 1, 1), (12, 2, 2)],
        *[(None, 2, 1), (13, 9, 1), (14, 1, None)],
    ],
    "counselors": [(1, "Vera"), (2, "Anna"), (3, "Oleg")],
    "counseling": [
        (1, "10:00", 501),
        (1, "11:00", None),
        (2, "10:00", None),
        (9, "12:00", 502),
    ],
    "sheet_cells": [(row, col, "old") for row in range(1, 5) for col in range(1, 6)],
}
OLD_SHEET = [["old"] * 5] * 4


@pytest.fixture
def sources_with(make_sources):
    """Return a factory that builds sources from ``TABLES`` plus extra rows per table."""
    return lambda **extra: make_sources(
        **{n: rows + extra.get(n, []) for n, rows in TABLES.items()}
    )


def test_corner_marker_has_expected_code_points():
    assert [ord(char) for char in CORNER_MARKER] == [0x271D, 0xFE0F]


def test_enrollment_report_overwrites_worksheet(sources_with, new_table):
    sources = sources_with()
    worksheet = sources.working_copy("sheet_cells")
    for _ in range(2):
        assert cells_to_grid(
            publish_enrollment(sources, worksheet, new_table(), strict=True)
        ) == [
            [CORNER_MARKER, "Art", "Drama", "Music"],
            ["09:30:00", "1", "0", "0"],
            ["14:00:00", "0", "0", "3"],
        ]


@pytest.mark.parametrize(
    ("more", "music_at_two"),
    [
        (
            {"seminar_numbers": [(3, "14:00:00")], "seminar_enrollement": [(15, 1, 3)]},
            4,
        ),
        ({"seminar_numbers": [(1, "14:00:00")]}, 6),
    ],
    ids=["slots with one start merge", "a repeated slot counts twice"],
)
def test_counts_include_every_matching_slot_row(sources_with, more, music_at_two):
    wide_df = enrollment_crosstab(sources_with(**more)).to_wide()
    assert wide_df.dtypes[1:] == [
        ("Art", "bigint"),
        ("Drama", "bigint"),
        ("Music", "bigint"),
    ]
    assert rows_of(wide_df) == [("09:30:00", 1, 0, 0), ("14:00:00", 0, 0, music_at_two)]


def test_counts_are_zero_without_signups(make_sources):
    matrix = enrollment_crosstab(make_sources(**{**TABLES, "seminar_enrollement": []}))
    assert rows_of(matrix.to_wide()) == [("09:30:00", 0, 0, 0), ("14:00:00", 0, 0, 0)]


@pytest.mark.parametrize("emptied", ["seminars", "seminar_numbers"])
def test_empty_axis_yields_only_corner_marker(make_sources, emptied):
    grid = enrollment_crosstab(make_sources(**{**TABLES, emptied: []})).to_grid()
    assert cells_to_grid(grid.cells) == [[CORNER_MARKER]]


def test_crosstab_accepts_explicit_titles(sources_with):
    wide_df = enrollment_crosstab(sources_with(), titles=["Music", "Chess"]).to_wide()
    assert rows_of(wide_df) == [("09:30:00", 0, 0), ("14:00:00", 3, 0)]


def test_invalid_seminars_and_slots_are_quarantined(sources_with, new_table):
    sources = sources_with(
        seminars=[(4, "Art"), (5, None)], seminar_numbers=[(3, None)]
    )
    quarantine = new_table()
    assert cells_to_grid(publish_enrollment(sources, new_table(), quarantine))[0][
        1:
    ] == ["Drama", "Music"]
    assert rows_of(quarantine.read()) == [
        ("seminar_numbers", 3, None, "null_start_time"),
        ("seminars", 2, "Art", "shared_title"),
        ("seminars", 4, "Art", "shared_title"),
        ("seminars", 5, None, "null_title"),
    ]


def test_signups_are_scanned_once_and_aggregated_in_jvm(sources_with):
    plan = get_physical_plan(enrollment_crosstab(sources_with()).to_grid().cells)
    assert (
        plan.count("struct<user_id:bigint,seminar_id:bigint,seminar_number:bigint>")
        == 1
    )
    assert "IsNotNull(user_id)" in plan
    for forbidden in ("Python", "Cartesian", "NestedLoop", "SinglePartition"):
        assert forbidden not in plan


def test_occupancy_report_preserves_surrounding_cells(sources_with, new_table):
    sources = sources_with()
    worksheet = sources.working_copy("sheet_cells")
    for _ in range(2):
        assert cells_to_grid(
            publish_occupancy(sources, worksheet, new_table(), strict=True)
        ) == [
            [CORNER_MARKER, "10:00", "11:00", "old", "old"],
            ["Anna", "False", "", "old", "old"],
            ["Vera", "True", "False", "old", "old"],
            ["old"] * 5,
        ]


def test_flags_distinguish_booked_free_and_not_offered(sources_with):
    sources = sources_with()
    report = OccupancyReport.of(sources.counseling, sources.counselors)
    assert rows_of(report.matrix().to_wide()) == [
        ("Anna", False, None),
        ("Vera", True, False),
    ]
    explicit_times_df = report.matrix(times=["11:00", "18:00"]).to_wide()
    assert rows_of(explicit_times_df) == [("Anna", None, None), ("Vera", False, None)]


def test_slots_with_null_or_duplicate_pivot_keys_are_quarantined(
    sources_with, new_table
):
    sources = sources_with(
        counselors=[(4, None), (5, "Anna")],
        counseling=[
            (1, "10:00", 503),
            (4, "10:00", None),
            (2, None, 7),
            (5, "11:00", 8),
        ],
    )
    quarantine = new_table()
    assert cells_to_grid(publish_occupancy(sources, new_table(), quarantine))[1:] == [
        ["Anna", "False", "True"],
        ["Vera", "", "False"],
    ]
    assert rows_of(quarantine.read()) == [
        (1, "Vera", "10:00", 501, "repeated_name_and_time"),
        (1, "Vera", "10:00", 503, "repeated_name_and_time"),
        (2, "Anna", None, 7, "null_time"),
        (4, None, "10:00", None, "null_name"),
    ]


@pytest.mark.parametrize(
    ("publish", "more", "named"),
    [
        (publish_enrollment, {"seminars": [(4, "Art")]}, "'Art'"),
        (publish_occupancy, {"counseling": [(1, "10:00", 503)]}, "'Vera'.*'10:00'"),
    ],
)
def test_strict_mode_reports_cell_conflict_without_publishing(
    sources_with, new_table, publish, more, named
):
    sources = sources_with(**more)
    worksheet = sources.working_copy("sheet_cells")
    with pytest.raises(CellConflictError, match=named):
        publish(sources, worksheet, new_table(), strict=True)
    with pytest.raises(CellConflictError, match=named):
        require_no_cell_conflicts(sources)
    assert cells_to_grid(worksheet.read()) == OLD_SHEET


def test_strict_mode_detects_conflict_on_count_action(sources_with):
    require_no_cell_conflicts(sources_with())
    with pytest.raises(CellConflictError):
        enrollment_crosstab(
            sources_with(seminars=[(4, "Art")]), strict=True
        ).to_wide().count()


def test_marginal_totals_count_all_matches_and_distinct_attendees(sources_with):
    sources = sources_with(
        seminar_numbers=[
            (2, "09:30:00"),
            (2, ""),
            (3, "14:00:00"),
            (4, None),
            (None, "18:00:00"),
        ],
        seminar_enrollement=[
            (10, 1, 3),
            (10, 2, 1),
            (10, 2, 2),
            (15, 1, 4),
            (16, None, 1),
        ],
    )
    assert rows_of(
        compute_marginal_totals(sources.seminars, sources.slots, sources.signups)
    ) == [
        ("all", "all", 11, 3),
        ("seminar", "1", 4, 2),
        ("seminar", "2", 7, 2),
        ("seminar", "3", 0, 0),
        ("start", "", 2, 2),
        ("start", "09:30:00", 4, 2),
        ("start", "14:00:00", 5, 2),
        ("start", "18:00:00", 0, 0),
    ]


@pytest.mark.parametrize("users", [1000, 1], ids=["many users", "one shared account"])
def test_marginal_totals_shuffle_each_signup_at_most_once_per_stage(
    spark, sources_with, users
):
    sources = sources_with(seminar_enrollement=[(i % users, 1, 1) for i in range(1000)])
    with stages_run(spark) as stages:
        compute_marginal_totals(
            sources.seminars, sources.slots, sources.signups
        ).collect()
    assert users <= max(stage.shuffleWriteRecords() for stage in stages) < users + 100
