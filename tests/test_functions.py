"""Tests for column expressions: A1 notation, cell parsing, wall-clock time and messages."""

import json
from datetime import datetime, timedelta
from itertools import product
from string import ascii_uppercase

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from slotgrid.functions import cells
from slotgrid.functions.a1 import CellRange, column_letters, column_number
from slotgrid.functions.clock import (
    microseconds_between,
    timestamp_literal,
    refresh_window,
)
from slotgrid.functions.labels import fold_label
from slotgrid.functions.messages import Button, MessageTemplate


def apply(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame(pa.table({"value": list(values)}), f"value {data_type}")
    return dict(df.select("value", column_fn(F.col("value"))).collect())


def test_column_letters_converts_numbers_to_a1_labels(spark):
    labels = [
        "".join(chars)
        for size in (1, 2, 3)
        for chars in product(ascii_uppercase, repeat=size)
    ]
    expected = dict(enumerate(labels, start=1))
    expected |= {
        column_number(label): label
        for label in ("AAAA", "ZZZZZZZ", "AAAAAAAA", "QWERTY")
    }
    assert (expected[26], expected[27], expected[702], expected[703]) == (
        "Z",
        "AA",
        "ZZ",
        "AAA",
    )
    assert apply(spark, column_letters, expected, "bigint") == expected


def test_ranges_are_parsed():
    assert CellRange.parse("C2:AB3") == CellRange(
        "C2:AB3", top=2, left=3, bottom=3, right=28
    )
    assert CellRange.parse("A2:A").bottom is None


@pytest.mark.parametrize(
    "label", ["", "A1", "a1:b2", "A0:B1", "B1:A1", "A2:B1", "A:B", "A1:B2\n"]
)
def test_malformed_ranges_are_rejected(label):
    with pytest.raises(ValueError):
        CellRange.parse(label)


@pytest.mark.parametrize(
    ("parse", "accepted", "rejected"),
    [
        (
            cells.parse_integer,
            {"007": 7, " +15 ": 15, "-9223372036854775808": -(2**63)},
            ["9223372036854775808", "1.0", "1_000", "３", "4\n", "\t4", ""],
        ),
        (
            cells.parse_float,
            {".5": 0.5, "2.": 2.0, "-1.5E2": -150.0},
            ["1d", "3f", "NaN", "Infinity", "1e999", ".", "3,5", "0x1p3"],
        ),
        (
            cells.parse_day_number,
            {"01": 1, "999999999": 999_999_999},
            ["1234567890", "-1", "+1"],
        ),
        (
            cells.parse_time_of_day,
            {"9:05": "09:05:00", " 23:59:59": "23:59:59", "0:00:07": "00:00:07"},
            ["24:00", "9:60", "7:5", "9.30", "009:05", "10:00\n", "10:00:00.5"],
        ),
        (
            cells.parse_flag,
            {" TRUE ": True, "false": False},
            ["falſe", "true\n", "1", "yes"],
        ),
    ],
)
def test_parsers_accept_only_valid_formats(spark, parse, accepted, rejected):
    expected = accepted | dict.fromkeys([*rejected, None])
    assert apply(spark, parse, expected) == expected


def test_time_formatting_preserves_times_in_session_timezone_dst_gap(spark):
    expected = {
        datetime(2025, 3, 9, 2, 30): "02:30:00",
        datetime(2025, 3, 9, 9, 5, 0, 250_000): "09:05:00.25",
        None: "",
    }
    assert apply(spark, cells.time_of_day_text, expected, "timestamp_ntz") == expected


def test_durations_ignore_daylight_saving(spark):
    start = timestamp_literal("2025-03-09 01:59:59.999999")
    end = timestamp_literal("2025-03-09 03:00:00")
    assert (
        spark.range(1).select(microseconds_between(start, end)).first()[0]
        == 3_600_000_001
    )


def test_timestamp_on_refresh_boundary_falls_in_next_window(spark):
    boundary = datetime(2025, 3, 9, 2, 2)
    just_before = boundary - timedelta(microseconds=1)
    expected = {just_before: boundary, boundary: boundary + timedelta(minutes=5)}
    assert (
        apply(spark, lambda ts: refresh_window(ts)["end"], expected, "timestamp_ntz")
        == expected
    )


def test_fold_label_normalizes_case_whitespace_and_unicode(spark):
    expected = {
        " Ａrt\t\r\n CLUB ": "art club",
        "café": "café",
        "ΟΔΟΣ": "οδος",
        None: None,
    }
    assert apply(spark, fold_label, expected) == expected


def test_template_inserts_values_verbatim(spark):
    template = MessageTemplate("{{{name}}} 100% {name}")
    actual = apply(spark, lambda name: template.render(name=name), ["{name} %s $1"])
    assert actual == {"{name} %s $1": "{{name} %s $1} 100% {name} %s $1"}


@pytest.mark.parametrize("text", ["{unknown}", "{}", "{name!r}", "{name:>5}"])
def test_template_rejects_unknown_or_unsupported_placeholders(spark, text):
    with pytest.raises(ValueError):
        MessageTemplate(text).render(name=F.lit("x"))


def test_inline_keyboard_preserves_row_layout(spark):
    yes = Button('"Да"', "yes")
    no = Button("No", "no")
    back = Button("Back", "back")
    template = MessageTemplate("", ((yes, no), (back,)))
    markup, callbacks = (
        spark.range(1).select(template.reply_markup(), template.callbacks()).first()
    )
    captions = [
        [button["text"] for button in row]
        for row in json.loads(markup)["inline_keyboard"]
    ]
    assert (captions, callbacks) == ([['"Да"', "No"], ["Back"]], ["yes", "no", "back"])
