"""Test that quarantining preserves every input row and that merges are idempotent."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from slotgrid.plans.enrollment.upkeep import merge_signup_changes, quarantine_signups
from slotgrid.plans.occupancy.upkeep import merge_slot_changes
from slotgrid.sources.schemas import SIGNUPS
from slotgrid.sources.tables import ParquetSources
from tests.support import rows_of

EARLY = datetime(2025, 3, 31, 9)
LATE = datetime(2025, 3, 31, 10)


def test_union_of_clean_and_quarantined_signups_equals_input(
    spark, awkward_dir, new_table
):
    sources = ParquetSources(spark, awkward_dir)
    clean = new_table()
    quarantined_df = quarantine_signups(sources, clean, new_table())
    assert rows_of(clean.read().union(quarantined_df.drop("reason"))) == rows_of(
        sources.signups
    )


def test_merge_applies_latest_valid_change_per_slot(make_sources, new_table):
    sources = make_sources(
        counseling=[
            (1, "a", 5),
            (1, "a", 6),
            (1, "b", 7),
            (1, "c", 8),
            (1, "c", 8),
            (1, None, 9),
        ],
        counseling_changes=[
            (1, "upsert", 1, "a", None, LATE),
            (2, "delete", 1, "a", None, EARLY),
            (3, "upsert", 1, "b", 1, LATE),
            (4, "delete", 1, "b", None, LATE),
            (5, "delete", 1, None, None, LATE),
            (6, "remove", 1, "c", None, LATE),
        ],
    )
    counseling = sources.working_copy("counseling")
    quarantine = new_table()
    merged_df = merge_slot_changes(counseling, sources.counseling_changes, quarantine)
    assert rows_of(merged_df) == [
        (1, None, 9, None),
        (1, "a", None, LATE),
        *[(1, "c", 8, None)] * 2,
    ]
    rejected_df = quarantine.read().select("change_id", "reason")
    assert rows_of(rejected_df) == [(5, "null_key"), (6, "unknown_op")]


@pytest.mark.parametrize(
    ("merge", "table", "feed"),
    [
        (merge_signup_changes, SIGNUPS, "enrollment_changes"),
        (merge_slot_changes, "counseling", "counseling_changes"),
    ],
)
def test_merge_is_atomic_and_idempotent(
    spark, awkward_dir, new_table, merge, table, feed
):
    sources = ParquetSources(spark, awkward_dir)
    target = sources.working_copy(table)
    changes_df = sources.read(feed)
    quarantine = new_table()
    expected = rows_of(merge(sources.working_copy(table), changes_df, quarantine))

    valid_df = changes_df.dropna().where("op = 'upsert'")
    failing_df = valid_df.withColumn(
        "changed_at", F.raise_error("feed cut").cast("timestamp_ntz")
    )
    with pytest.raises(Exception, match="feed cut"):
        merge(target, failing_df, quarantine)
    assert rows_of(target.read()) == rows_of(sources.read(table))
    for _ in range(2):
        assert rows_of(merge(target, changes_df, quarantine)) == expected
