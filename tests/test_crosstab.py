"""Tests for every crosstab output format against a reference dictionary."""

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from slotgrid.operators import crosstab
from slotgrid.operators.crosstab import Axis, Crosstab, distinct_column_names
from slotgrid.plans.enrollment.queries import pivot_counts
from slotgrid.plans.occupancy.queries import pivot_flags
from tests.support import cells_to_grid, rows_of, session_settings

LABELS = st.text("aA .`*é\U0001f600\uffee", max_size=2)


def build_crosstab(spark, entries, columns=None):
    table = pa.Table.from_pylist(
        [{"r": r, "c": c, "v": v} for (r, c), v in entries.items()]
    )
    df = spark.createDataFrame(table, "r string, c string, v bigint")
    return Crosstab(Axis.of(df, "r"), Axis.of(df, "c", columns), df, "v", fill=0)


def assert_all_formats_match(matrix, entries):
    rows, columns = (sorted(set(axis)) for axis in zip(*entries))
    values = {
        row: [entries.get((row, column), 0) for column in columns] for row in rows
    }
    text_rows = [[row, *map(str, values[row])] for row in rows]
    assert cells_to_grid(matrix.to_grid("#").cells) == [["#", *columns], *text_rows]
    assert rows_of(matrix.to_records()) == list(enumerate(text_rows, start=1))
    assert rows_of(matrix.to_wide()) == [(row, *values[row]) for row in rows]
    assert rows_of(matrix.to_labelled_arrays("cs")) == [
        (row, columns, values[row]) for row in rows
    ]
    assert rows_of(matrix.to_long()) == [
        (row, column, value)
        for row in rows
        for column, value in zip(columns, values[row])
    ]


@given(
    st.dictionaries(
        st.tuples(LABELS, LABELS), st.integers(-9, 9), min_size=5, max_size=30
    )
)
def test_all_formats_return_entries_in_code_point_order(spark, entries):
    assert_all_formats_match(build_crosstab(spark, entries), entries)


def test_all_formats_match_with_large_axes_and_chunked_rows(
    spark, spread_out, monkeypatch
):
    monkeypatch.setattr(crosstab, "SHORT_AXIS", 2)
    monkeypatch.setattr(crosstab, "STRIP_WIDTH", 3)
    entries = {(f"r{n % 7}", f"c{n % 11}"): n for n in range(1, 20)}
    entries |= {("\U0001f600", "\uffee"): 1, ("\uffee", "\U0001f600"): 2}
    assert_all_formats_match(build_crosstab(spark, entries), entries)


def test_explicit_columns_preserve_order_and_fill_missing_values(spark):
    matrix = build_crosstab(
        spark, {("x", "a"): 1, ("x", "b"): 2, ("y", "c"): 3}, ["b", "new", "a"]
    )
    assert matrix.to_wide().columns == ["r", "b", "new", "a"]
    assert rows_of(matrix.to_wide()) == [("x", 2, 0, 1), ("y", 0, 0, 0)]
    with pytest.raises(ValueError, match="differ"):
        build_crosstab(spark, {("x", "a"): 1}, ["a", "a"])


def test_arbitrary_labels_produce_selectable_columns(spark):
    labels = sorted(
        ["Art", "art", "art_2", "a.b", "a`b", "r", "R", "*", "", "null", "it's\n\\"]
    )
    wide_df = build_crosstab(
        spark, {("x", label): n for n, label in enumerate(labels)}
    ).to_wide()
    assert [field.metadata["label"] for field in wide_df.schema.fields[1:]] == labels
    assert rows_of(wide_df.select(*wide_df.columns)) == [("x", *range(len(labels)))]


def test_renames_only_invalid_or_conflicting_columns():
    names = distinct_column_names(["Art", "art", "a.b", "id"], reserved=["ID"])
    assert names == ["Art", "art_2", "a_b", "id_2"]


def test_only_wide_format_enforces_pivot_max_values(spark):
    matrix = build_crosstab(spark, {("x", label): 1 for label in "abc"})
    with session_settings(spark, {"spark.sql.pivotMaxValues": "2"}):
        assert matrix.to_long().count() == 3
        with pytest.raises(ValueError, match="pivotMaxValues"):
            matrix.to_wide()


def test_to_bands_splits_columns_across_dataframes(spark):
    matrix = build_crosstab(
        spark, {("x", label): n for n, label in enumerate("abcde")} | {("y", "a"): 9}
    )
    bands = list(matrix.to_bands(2))
    assert [band.columns for band in bands] == [
        ["r", "a", "b"],
        ["r", "c", "d"],
        ["r", "e"],
    ]
    assert rows_of(bands[1]) == [("x", 2, 3), ("y", 0, 0)]


def test_pivot_queries_succeed_above_pivot_max_values(spark, make_sources):
    data_dir = make_sources(
        seminars=list(enumerate("abc")),
        seminar_numbers=[(1, "09:00")],
        counselors=[(1, "Vera")],
        counseling=[(1, time, None) for time in "abc"],
    ).folder
    with session_settings(spark, {"spark.sql.pivotMaxValues": "2"}):
        assert rows_of(pivot_counts(spark, data_dir)) == [("09:00", [*"abc"], [0] * 3)]
        assert rows_of(pivot_flags(spark, data_dir)) == [("Vera", 1, [False] * 3)]
