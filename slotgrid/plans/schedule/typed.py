"""Parse manually entered worksheet cells into typed columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotgrid.errors import InvalidWorksheetError
from slotgrid.functions import cells
from slotgrid.operators.headers import select_by_header
from slotgrid.plans.schedule.load import SCHEDULE_HEADERS
from slotgrid.storage.scratch import materialize
from slotgrid.storage.table import Table

_TYPED_COLUMNS = ["sheet_id", "row_no", "day_no", "start_time", "event_name"]


def infer_cell_types(df: DataFrame) -> DataFrame:
    """Add the inferred ``kind`` of each ``cell_text``, and its ``int_value`` or ``float_value``."""
    text = F.col("cell_text")
    int_value = F.col("int_value")
    float_value = F.col("float_value")
    inferred_type = (
        F.when(cells.is_blank(text), "blank")
        .when(int_value.isNotNull(), "int")
        .when(float_value.isNotNull(), "float")
        .otherwise("text")
    )
    return (
        df.withColumn("int_value", cells.parse_integer(text))
        .withColumn("float_value", F.when(int_value.isNull(), cells.parse_float(text)))
        .select(*df.columns, inferred_type.alias("kind"), int_value, float_value)
    )


def parse_schedule_rows(sheets: DataFrame) -> DataFrame:
    """Return schedule rows with raw cells, parsed ``day_no`` and ``start_time``, and a ``status``.

    Blank cells parse to null and are not treated as errors.
    """

    def is_invalid(raw_col: str, parsed_col: str) -> Column:
        return F.isnull(parsed_col) & ~cells.is_blank(F.col(raw_col))

    status = (
        F.when(is_invalid("event_day", "day_no"), "bad_day")
        .when(is_invalid("event_time", "start_time"), "bad_time")
        .otherwise("ok")
    )
    return (
        select_by_header(sheets, SCHEDULE_HEADERS)
        .withColumn("day_no", cells.parse_day_number(F.col("event_day")))
        .withColumn("start_time", cells.parse_time_of_day(F.col("event_time")))
        .withColumn("status", status)
    )


def load_typed_schedule(
    sheets: DataFrame, target: Table, quarantine: Table, *, strict: bool = False
) -> DataFrame:
    """Overwrite ``target`` with the valid rows, and return all rows with their validation status.

    Invalid rows are written to ``quarantine`` with their raw cells. With ``strict``, any invalid
    row raises ``InvalidWorksheetError`` and leaves ``target`` unchanged.
    """
    parsed_df = materialize(parse_schedule_rows(sheets))
    invalid_df = parsed_df.where("status != 'ok'").drop("day_no", "start_time")
    quarantine.replace(invalid_df)
    if strict and (first_invalid := invalid_df.orderBy("sheet_id", "row_no").first()):
        raise InvalidWorksheetError(
            f"worksheet {first_invalid.sheet_id}, row {first_invalid.row_no}: {first_invalid.status} "
            f"(day {first_invalid.event_day!r}, time {first_invalid.event_time!r})"
        )
    target.replace(parsed_df.where("status = 'ok'").select(*_TYPED_COLUMNS))
    return parsed_df.select(*_TYPED_COLUMNS, "status")


def programme_slots(parsed_df: DataFrame) -> DataFrame:
    """Return start times per worksheet and day, with the gap to the next start time.

    Takes ``parse_schedule_rows`` output. ``n_events`` > 1 means distinct events share a start time.
    Aggregating by start time first limits each window partition to one row per second of the day.
    """
    scheduled_df = parsed_df.where("day_no IS NOT NULL AND start_time IS NOT NULL")
    slots = scheduled_df.groupBy("sheet_id", "day_no", "start_time").agg(
        F.count_distinct("event_name").alias("n_events")
    )
    day_window = Window.partitionBy("sheet_id", "day_no").orderBy("start_time")
    interval_type = "INTERVAL HOUR TO SECOND"
    gap = F.col("next_start").cast(interval_type) - F.col("start_time").cast(
        interval_type
    )
    with_next_start = slots.withColumn(
        "next_start", F.lead("start_time").over(day_window)
    )
    return with_next_start.withColumn("seconds_to_next", gap.cast("long"))
