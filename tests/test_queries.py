"""Compare catalog queries with their reference SQL on dirty and empty tables."""

import pytest
from pyspark.sql import DataFrameWriter

from slotgrid.catalog import QUERIES
from slotgrid.plans.audits import sql as audits_sql
from slotgrid.plans.enrollment import sql as enrollment_sql
from slotgrid.plans.occupancy import sql as occupancy_sql
from slotgrid.plans.planning import sql as planning_sql
from slotgrid.plans.reminders import sql as reminders_sql
from slotgrid.plans.schedule import sql as schedule_sql
from slotgrid.plans.worksheets import sql as worksheets_sql
from slotgrid.streaming import sql as streams_sql
from tests.support import assert_equals_sql

SQL_BY_QUERY = {
    "enrollment_matrix": enrollment_sql.ENROLLMENT_MATRIX_SQL,
    "enrollment_overlay": enrollment_sql.ENROLLMENT_OVERLAY_SQL,
    "pivot_counts": enrollment_sql.PIVOT_COUNTS_SQL,
    "zero_filled_count": enrollment_sql.ZERO_FILLED_COUNT_SQL,
    "totals_in_seminar_order": enrollment_sql.TOTALS_IN_SEMINAR_ORDER_SQL,
    "session_rosters": enrollment_sql.SESSION_ROSTERS_SQL,
    "stringify_cells": enrollment_sql.STRINGIFY_CELLS_SQL,
    "enrollment_quarantine": enrollment_sql.ENROLLMENT_QUARANTINE_SQL,
    "enrollment_dedup": enrollment_sql.ENROLLMENT_DEDUP_SQL,
    "enrollment_merge": enrollment_sql.ENROLLMENT_MERGE_SQL,
    "enrollment_margins": enrollment_sql.ENROLLMENT_MARGINS_SQL,
    "top_seminars_per_start": enrollment_sql.TOP_SEMINARS_PER_START_SQL,
    "room_clashes": enrollment_sql.ROOM_CLASHES_SQL,
    "enrollment_refresh_history": enrollment_sql.ENROLLMENT_REFRESH_HISTORY_SQL,
    "occupancy_matrix": occupancy_sql.OCCUPANCY_MATRIX_SQL,
    "occupancy_replacement": occupancy_sql.OCCUPANCY_REPLACEMENT_SQL,
    "pivot_flags": occupancy_sql.PIVOT_FLAGS_SQL,
    "occupancy_axes": occupancy_sql.OCCUPANCY_AXES_SQL,
    "occupancy_records": occupancy_sql.OCCUPANCY_RECORDS_SQL,
    "occupancy_rows": occupancy_sql.OCCUPANCY_ROWS_SQL,
    "occupancy_slot_list": occupancy_sql.OCCUPANCY_SLOT_LIST_SQL,
    "slots_in_counselor_order": occupancy_sql.SLOTS_IN_COUNSELOR_ORDER_SQL,
    "slots_with_names": occupancy_sql.SLOTS_WITH_NAMES_SQL,
    "slot_flags": occupancy_sql.SLOT_FLAGS_SQL,
    "slots_under_report_names": occupancy_sql.SLOTS_UNDER_REPORT_NAMES_SQL,
    "counselor_availability": occupancy_sql.COUNSELOR_AVAILABILITY_SQL,
    "change_times": occupancy_sql.CHANGE_TIMES_SQL,
    "counseling_merge": occupancy_sql.COUNSELING_MERGE_SQL,
    "counseling_slot_history": occupancy_sql.COUNSELING_SLOT_HISTORY_SQL,
    "counselor_utilization": occupancy_sql.COUNSELOR_UTILIZATION_SQL,
    "occupancy_by_time": occupancy_sql.OCCUPANCY_BY_TIME_SQL,
    "occupancy_sheet_drift": occupancy_sql.OCCUPANCY_SHEET_DRIFT_SQL,
    "report_cell_delta": occupancy_sql.REPORT_CELL_DELTA_SQL,
    "schedule_typed_load": schedule_sql.SCHEDULE_TYPED_LOAD_SQL,
    "programme_timeline": schedule_sql.PROGRAMME_TIMELINE_SQL,
    "programme_rows": schedule_sql.PROGRAMME_ROWS_SQL,
    "coerce_cells": schedule_sql.COERCE_CELLS_SQL,
    "reminder_outbox": reminders_sql.REMINDER_OUTBOX_SQL,
    "recipients": reminders_sql.RECIPIENTS_SQL,
    "recipient_routes": reminders_sql.RECIPIENT_ROUTES_SQL,
    "reminder_texts": reminders_sql.REMINDER_TEXTS_SQL,
    "reminder_keyboards": reminders_sql.REMINDER_KEYBOARDS_SQL,
    "reminder_resume": reminders_sql.REMINDER_RESUME_SQL,
    "slot_reminders": reminders_sql.SLOT_REMINDERS_SQL,
    "campaign_delivery_summary": reminders_sql.CAMPAIGN_DELIVERY_SUMMARY_SQL,
    "campaign_send_pace": reminders_sql.CAMPAIGN_SEND_PACE_SQL,
    "retry_success_by_wait": reminders_sql.RETRY_SUCCESS_BY_WAIT_SQL,
    "unreachable_recipients": reminders_sql.UNREACHABLE_RECIPIENTS_SQL,
    "reminder_conversion": reminders_sql.REMINDER_CONVERSION_SQL,
    "grid_slice": worksheets_sql.GRID_SLICE_SQL,
    "sheet_unpivot": worksheets_sql.SHEET_UNPIVOT_SQL,
    "a1_range_label": worksheets_sql.A1_RANGE_LABEL_SQL,
    "report_tiled_write": worksheets_sql.REPORT_TILED_WRITE_SQL,
    "report_row_append": worksheets_sql.REPORT_ROW_APPEND_SQL,
    "pivot_conflicts": audits_sql.PIVOT_CONFLICTS_SQL,
    "source_key_audit": audits_sql.SOURCE_KEY_AUDIT_SQL,
    "user_seminar_reconcile": audits_sql.USER_SEMINAR_RECONCILE_SQL,
    "user_agenda": planning_sql.USER_AGENDA_SQL,
    "double_bookings": planning_sql.DOUBLE_BOOKINGS_SQL,
    "seminar_co_enrollment": planning_sql.SEMINAR_CO_ENROLLMENT_SQL,
    "seminar_tracks": planning_sql.SEMINAR_TRACKS_SQL,
    "counselor_groups": planning_sql.COUNSELOR_GROUPS_SQL,
    "booking_overlaps": planning_sql.BOOKING_OVERLAPS_SQL,
    "seminar_waitlist": planning_sql.SEMINAR_WAITLIST_SQL,
    "stream_occupancy_matrix": streams_sql.STREAM_OCCUPANCY_MATRIX_SQL,
    "stream_enrollment_matrix": streams_sql.STREAM_ENROLLMENT_MATRIX_SQL,
    "stream_enrollment_worksheet": streams_sql.STREAM_ENROLLMENT_WORKSHEET_SQL,
    "stream_signup_windows": streams_sql.STREAM_SIGNUP_WINDOWS_SQL,
    "stream_enrollment_changes": streams_sql.STREAM_ENROLLMENT_CHANGES_SQL,
    "stream_occupancy_state": streams_sql.STREAM_OCCUPANCY_STATE_SQL,
    "stream_reminder_outbox": streams_sql.STREAM_REMINDER_OUTBOX_SQL,
    "stream_delivery_status": streams_sql.STREAM_DELIVERY_STATUS_SQL,
    "stream_reminder_responses": streams_sql.STREAM_REMINDER_RESPONSES_SQL,
}


def assert_only_equi_joins(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


@pytest.fixture(scope="module")
def checked_writes():
    """Assert that the plan of every Parquet write uses only equi-joins.

    Most queries return a stored table, so their joins appear only in the write plans.
    """
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        assert_only_equi_joins(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


def test_checked_writes_detects_cross_join(spark, checked_writes, new_table):
    with pytest.raises(AssertionError):
        new_table().replace(spark.range(2).crossJoin(spark.range(2).toDF("other")))


@pytest.mark.parametrize(
    "name", ["enrollment_matrix", "occupancy_matrix", "reminder_outbox"]
)
def test_job_matches_sql_with_large_table_plan(spark, spread_out, medium_dir, name):
    assert_equals_sql(QUERIES[name](spark, medium_dir), SQL_BY_QUERY[name], medium_dir)


@pytest.mark.parametrize(
    "name",
    [
        *[
            "counseling_merge",
            "counseling_slot_history",
            "reminder_conversion",
            "user_agenda",
        ],
        *["booking_overlaps", "seminar_waitlist"],
    ],
)
def test_query_matches_sql_with_skewed_keys(
    spark, spread_out, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr("slotgrid.operators.joins.HOT_KEY_ROWS", 5)
    assert_equals_sql(
        QUERIES[name](spark, awkward_dir), SQL_BY_QUERY[name], awkward_dir
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in SQL_BY_QUERY])
def test_query_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
