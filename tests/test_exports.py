"""Tests for writing and reading worksheet CSV exports."""

import csv
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slotgrid.errors import MalformedExportError
from slotgrid.sinks.exports import export_worksheets
from slotgrid.sources.exports import ExportFolder, _merge_multiline_records
from tests.awkward import make_edge_case_tables
from tests.support import rows_of, session_settings

ROWS = st.lists(st.none() | st.text('a"\\, \r\n\0\ufeff я#', max_size=4), max_size=4)


def fit_rows_to_header(sheets):
    """Pad or truncate rows to the header width, dropping worksheets without a header."""
    widths = {
        sheet: len(cells) for sheet, row_no, cells in sheets if row_no == 1 and cells
    }
    return sorted(
        (
            sheet,
            row_no,
            [cell or "" for cell in (cells + [""] * widths[sheet])[: widths[sheet]]],
        )
        for sheet, row_no, cells in sheets
        if sheet in widths
    )


@given(
    st.dictionaries(st.tuples(st.integers(-2, 9), st.integers(1, 4)), ROWS, min_size=15)
)
def test_export_round_trips_arbitrary_text(spark, make_sources, tmp_path_factory, rows):
    sheets = [(*row_key, cells) for row_key, cells in rows.items()]
    export_dir = tmp_path_factory.mktemp("exports") / "csv"
    export_worksheets(make_sources(schedule_sheets=sheets).schedule_sheets, export_dir)
    assert rows_of(ExportFolder(spark, export_dir).worksheets()) == fit_rows_to_header(
        sheets
    )


def test_export_round_trips_special_character_combinations(
    spark, make_sources, tmp_path
):
    alphabet = 'a"\\, \r\n\0\ufeff\uffff'
    texts = [
        "".join(chars) for size in range(5) for chars in product(alphabet, repeat=size)
    ]
    sheets = [(1, row_no, [text, text]) for row_no, text in enumerate(texts, start=1)]
    export_worksheets(
        make_sources(schedule_sheets=sheets).schedule_sheets, tmp_path / "csv"
    )
    actual = rows_of(ExportFolder(spark, tmp_path / "csv").worksheets())
    assert [pair for pair in zip(actual, sheets, strict=True) if pair[0] != pair[1]][
        :5
    ] == []


def test_large_worksheets_are_split_into_valid_csv_files(
    spark, spread_out, make_sources, tmp_path
):
    sheets = make_edge_case_tables()["schedule_sheets"]
    export_dir = tmp_path / "csv"
    sources = make_sources(schedule_sheets=sheets)
    export_worksheets(sources.schedule_sheets, export_dir, file_bytes=20_000)
    csv_rows, sheet_one_file_count = [], 0
    for path in export_dir.rglob("part-*"):
        with path.open(encoding="utf-8", newline="") as file:
            _, *rows = csv.reader(file, strict=True)
        csv_rows += [(int(row[0]), int(row[1]), row[2:]) for row in rows]
        sheet_one_file_count += any(row[0] == "1" for row in rows)
    assert (
        sorted(csv_rows)
        == rows_of(ExportFolder(spark, export_dir).worksheets())
        == fit_rows_to_header(sheets)
    )
    assert sheet_one_file_count > 1


def test_plain_exports_are_parsed_with_per_file_headers(spark, tmp_path):
    (tmp_path / "programme-7.csv").write_bytes(
        '\ufeffA,B\r\n 1 ,"x\r\n""y"""\r\n,\r\n'.encode()
    )
    (tmp_path / "8.csv").write_text("B\n\n007")
    (tmp_path / "9.csv").write_text("Only,Header\n")
    exports = ExportFolder(spark, tmp_path)
    exports.require_well_formed()
    assert rows_of(exports.records()) == [
        (7, 2, 1, "A", " 1 "),
        (7, 2, 2, "B", 'x\r\n"y"'),
        (7, 3, 1, "A", ""),
        (7, 3, 2, "B", ""),
        (8, 2, 1, "B", ""),
        (8, 3, 1, "B", "007"),
    ]


def test_large_multiline_export_is_parsed_across_partitions(
    spark, spread_out, tmp_path
):
    # Some cells span several input splits, so splits begin both inside and outside quotes.
    rows = [
        ["A", "B"],
        *[[str(n), 'a "b"\n' * (n % 4 if n % 50 else 400)] for n in range(300)],
    ]
    with (tmp_path / "1.csv").open("w", newline="") as file:
        csv.writer(file).writerows(rows)
    # Intentionally malformed: the quote is never closed.
    (tmp_path / "2.csv").write_text('A\n"open\n' + "text\n" * 300)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        exports = ExportFolder(spark, tmp_path)
        assert rows_of(exports.worksheets()) == [
            (1, *row) for row in enumerate(rows, start=1)
        ]
        records_df = _merge_multiline_records(
            spark.read.text(str(tmp_path), lineSep="\n")
        )
        partition_sizes = [
            n
            for *_, n in rows_of(
                records_df.groupBy("file", F.spark_partition_id()).count()
            )
        ]
    assert (
        sum(partition_sizes) == len(rows) + 302 and max(partition_sizes) < len(rows) / 2
    )


def test_malformed_files_are_reported_and_excluded(spark, tmp_path):
    # These files are intentionally malformed.
    files = {
        "1.csv": (b"A,B\n1,2\n3\n", "does not fit"),
        "2.csv": (b"A,B\n1,2,3\n", "does not fit"),
        "3.csv": (b'A,B\n1,"open\n2,3\n', "out of place"),
        "4.csv": (b'"A,B\n', "out of place"),
        "5.csv": (b"A\n\xff\n", "not UTF-8"),
        "6.txt": (b"#sheet_id,#row_no,A\nx,2,a\n", "does not fit"),
        "notes.csv": (b"A\n1\n", "file name"),
    }
    for name, (content, _) in files.items():
        (tmp_path / name).write_bytes(content)
    (tmp_path / "0.csv").write_text("A\nfine\n")
    exports = ExportFolder(spark, tmp_path)
    errors = {
        path.rsplit("/", 1)[1]: error for path, error in rows_of(exports.malformed())
    }
    assert errors.keys() == files.keys()
    assert all(expected in errors[name] for name, (_, expected) in files.items())
    assert rows_of(exports.records()) == [(0, 2, 1, "A", "fine")]
    with pytest.raises(MalformedExportError, match="1.csv"):
        exports.require_well_formed()


def test_files_with_duplicate_worksheet_headers_or_rows_are_rejected(spark, tmp_path):
    (tmp_path / "hall-1.csv").write_text("Day,Event\n1,Lunch\n")
    (tmp_path / "chapel-1.csv").write_text("Event,Day\nOpening,2\n")
    (tmp_path / "2.csv").write_text("Day\n3\n")
    (tmp_path / "bundle.txt").write_text("#sheet_id,#row_no,A\n5,2,a\n5,2,b\n")
    exports = ExportFolder(spark, tmp_path)
    rejected_files = [
        path.rsplit("/", 1)[1] for path, _ in rows_of(exports.malformed())
    ]
    assert rejected_files == ["bundle.txt", "chapel-1.csv", "hall-1.csv"]
    with pytest.raises(MalformedExportError, match="two headers or a row twice"):
        exports.require_well_formed()
    assert rows_of(exports.records()) == [(2, 2, 1, "Day", "3")]
    assert not any(file.endswith(".csv") for file in exports.records().inputFiles())
