"""Utilization, availability and drift metrics that supplement the occupancy report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotgrid.functions.cells import FALSE_TEXT, TRUE_TEXT
from slotgrid.operators.crosstab import Axis
from slotgrid.operators.grid import unpivot
from slotgrid.operators.joins import all_present, lookup_join
from slotgrid.plans.occupancy.report import (
    CELL_LABELS,
    SLOT_KEY,
    join_counselor_names,
    select_counselors,
)


def distinct_slots(counseling: DataFrame) -> DataFrame:
    """Return one row per slot with ``is_booked`` and ``is_overbooked`` (multiple users) flags."""
    return (
        counseling.where(all_present(SLOT_KEY))
        .groupBy(*SLOT_KEY)
        .agg(
            F.isnotnull(F.min("user_id")).alias("is_booked"),
            (~F.min("user_id").eqNullSafe(F.max("user_id"))).alias("is_overbooked"),
        )
    )


def utilization_by_counselor(counseling: DataFrame, counselors: DataFrame) -> DataFrame:
    """Return each counselor's offered and booked slot counts, utilization and free times."""
    free_time = F.when(~F.col("is_booked"), F.col("slot_time"))
    per_counselor = (
        distinct_slots(counseling)
        .groupBy("counselor_id")
        .agg(
            F.count("*").alias("offered"),
            F.count_if("is_booked").alias("booked"),
            F.sort_array(F.collect_list(free_time)).alias("free_times"),
        )
    )
    all_counselors = select_counselors(counselors, "full_name").join(
        per_counselor, "counselor_id", "left"
    )
    return all_counselors.fillna(0, ["offered", "booked"]).select(
        "counselor_id",
        "full_name",
        "offered",
        "booked",
        F.try_divide("booked", "offered").alias("utilization"),
        F.coalesce("free_times", F.array()).alias("free_times"),
    )


def utilization_by_time(counseling: DataFrame, counselors: DataFrame) -> DataFrame:
    """Count the offered, booked and overbooked slots of known counselors by time of day."""
    return (
        lookup_join(
            distinct_slots(counseling),
            select_counselors(counselors),
            "counselor_id",
            "semi",
        )
        .groupBy("slot_time")
        .agg(
            F.count("*").alias("offered"),
            F.count_if("is_booked").alias("booked"),
            F.count_if("is_overbooked").alias("overbooked"),
        )
        .withColumn("utilization", F.col("booked") / F.col("offered"))
    )


def availability_by_counselor(
    counseling: DataFrame, counselors: DataFrame
) -> DataFrame:
    """Return every (counselor, slot time) pair with a flag for whether the slot is ``offered``."""
    times = Axis.of(counseling.where("slot_time IS NOT NULL"), "slot_time")
    offered_times = counseling.groupBy("counselor_id").agg(
        F.collect_set("slot_time").alias("own")
    )
    # Expand to pairs after the join, so only one row per counselor is shuffled.
    pairs = times.repeat_for_each_label(
        select_counselors(counselors).join(offered_times, "counselor_id", "left")
    )
    offered = F.array_contains("own", F.col("slot_time")).eqNullSafe(True)
    return pairs.select(*SLOT_KEY, offered.alias("offered"))


def detect_sheet_drift(
    sheet_cells: DataFrame, counseling: DataFrame, counselors: DataFrame
) -> DataFrame:
    """Return the (name, time) pairs whose state differs between the worksheet and the table.

    Cells are matched by label, so manually reordered rows or columns do not count as drift.
    """

    def aggregate_state(flag_col: str) -> Column:
        any_booked = F.bool_or(flag_col)
        return (
            F.when(any_booked, "booked").when(~any_booked, "free").otherwise("absent")
        )

    text = F.col("cell_text")
    sheet_slots = (
        unpivot(sheet_cells)
        .where(text.isin(TRUE_TEXT, FALSE_TEXT))
        .select("row_label", "col_label", text == TRUE_TEXT)
        .toDF(*CELL_LABELS, "shown")
    )
    table_slots = join_counselor_names(counseling, counselors).select(
        *CELL_LABELS, "occupied"
    )
    return (
        sheet_slots.unionByName(table_slots, allowMissingColumns=True)
        .where("full_name != '' AND slot_time != ''")
        .groupBy(*CELL_LABELS)
        .agg(
            aggregate_state("shown").alias("sheet_state"),
            aggregate_state("occupied").alias("table_state"),
        )
        .where("sheet_state != table_state")
    )
