"""Read a directory of CSV worksheet exports, parsing each file against its own header.

Two file formats may be mixed. A plain export holds one worksheet and is named after its id, as in
``programme-17.csv``. A bundle, written by ``slotgrid.sinks.exports``, holds rows from worksheets
that share a header, with each row's worksheet id and row number in two leading columns.

Records are parsed with ``from_csv`` rather than the CSV data source. The data source skips blank
rows, which would shift subsequent row numbers, and silently accepts unclosed quotes and invalid
UTF-8. Files are read once, line by line, and are never loaded into memory in full.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotgrid.errors import MalformedExportError
from slotgrid.operators.grid import to_cells
from slotgrid.operators.joins import broadcast_if_small, lookup_join
from slotgrid.storage.scratch import materialize

# The two leading headers that identify a bundle.
ADDRESS_HEADERS = ("#sheet_id", "#row_no")

# RFC 4180: quotes are escaped by doubling, and leading and trailing spaces are preserved.
_DIALECT = {
    "escape": '"',
    # If unset, this defaults to the NUL character, which the parser then drops from cells.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_QUOTED_CELL = r'(?<![^,])(?:"[^"]*+")++(?![^,])'
_ID_IN_FILE_NAME = r"([0-9]+)\.csv\z"


class ExportFolder:
    """Reader for the CSV exports in a directory and its subdirectories."""

    def __init__(self, spark: SparkSession, path: str):
        self._lines = spark.read.text(str(path), lineSep="\n", recursiveFileLookup=True)

    def malformed(self) -> DataFrame:
        """Return the ``path`` and ``problem`` of each malformed file. Reads skip these files."""
        paths = self._records.where("number = 1").select("file", "path")
        return paths.join(self._problems, "file").select("path", "problem")

    def require_well_formed(self) -> None:
        """Raise ``MalformedExportError`` for the first malformed file, if there is one."""
        malformed_file = self.malformed().orderBy("path").first()
        if malformed_file:
            raise MalformedExportError(
                f"{malformed_file.path}: {malformed_file.problem}"
            )

    def worksheets(self) -> DataFrame:
        """Return ``sheet_id``, ``row_no`` and ``cells`` for every row, including headers."""
        return self._rows().drop("header")

    def records(self) -> DataFrame:
        """Return one row per data cell, with its column ``header``."""
        cells = to_cells(self._rows().where("row_no > 1"))
        header = F.element_at("header", F.col("col_no").cast("int")).alias("header")
        return cells.select("sheet_id", "row_no", "col_no", header, "cell_text")

    @cached_property
    def _records(self) -> DataFrame:
        """Every record with its worksheet id, row number, width and validation error, if any."""
        text = F.col("text")
        width = F.col("width")
        record_no = F.col("number")
        records = _merge_multiline_records(self._lines)
        records = records.withColumn(
            "unquoted", F.regexp_replace(text, _QUOTED_CELL, "")
        )
        metadata = F.struct(
            text.startswith(",".join(ADDRESS_HEADERS) + ",").alias("is_bundle"),
            F.regexp_extract(F.url_decode("path"), _ID_IN_FILE_NAME, 1).alias(
                "named_id"
            ),
            F.xxhash64(text).alias("layout"),
            width,
        )
        records = records.withColumn("width", _count_occurrences(",", "unquoted") + 1)
        headers = materialize(
            records.where(record_no == 1).select("file", metadata.alias("head"))
        )
        records = lookup_join(records, broadcast_if_small(headers), "file")

        is_bundle = F.col("head.is_bundle")
        sheet_id, row_no = (
            F.when(is_bundle, F.split_part(text, F.lit(","), F.lit(n))) for n in (1, 2)
        )
        key_cols = {
            "sheet_id": sheet_id.otherwise(F.col("head.named_id")).try_cast("long"),
            "row_no": row_no.otherwise(record_no.cast("string")).try_cast("long"),
        }
        has_null_key = F.isnull("sheet_id") | F.isnull("row_no")
        is_invalid_row = (width != F.col("head.width")) | has_null_key & (record_no > 1)
        error = (
            F.when(~F.col("is_utf8"), "the file is not UTF-8")
            .when(
                ~is_bundle & has_null_key,
                "the file name does not end in <worksheet id>.csv",
            )
            .when(
                F.col("unquoted").rlike('["\r]'),
                "a quote or carriage return is out of place",
            )
            .when(is_invalid_row, "a row does not fit the header")
        )
        record_cols = [
            "file",
            "path",
            "number",
            "head.is_bundle",
            "head.layout",
            "width",
            "text",
        ]
        keyed_records = records.withColumns(key_cols)
        return materialize(
            keyed_records.select(*record_cols, *key_cols, error.alias("problem"))
        )

    @cached_property
    def _problems(self) -> DataFrame:
        """The first ``problem`` found in each malformed ``file``."""
        has_multiple_headers = F.min("layout") != F.max("layout")
        has_conflict = has_multiple_headers | (
            F.count("*") > F.count_distinct("row_no")
        )
        per_sheet = self._records.dropna(subset=["sheet_id", "row_no"]).groupBy(
            "sheet_id"
        )
        conflicts = per_sheet.agg(has_conflict.alias("contested")).where("contested")
        invalid = lookup_join(self._records, conflicts, "sheet_id", "left")
        invalid = invalid.where("problem IS NOT NULL OR contested").groupBy("file")
        first_error = F.min_by(
            "problem", F.when(F.isnotnull("problem"), F.col("number"))
        )
        conflict_error = F.lit("a worksheet id has two headers or a row twice")
        return materialize(
            invalid.agg(F.coalesce(first_error, conflict_error).alias("problem"))
        )

    def _rows(self) -> DataFrame:
        valid_headers = self._records.where("number = 1").join(
            self._problems, "file", "anti"
        )
        max_width = valid_headers.agg(F.max("width")).first()[0] or 1
        headers = _with_cells(valid_headers, max_width).selectExpr(
            "file", "cells AS header"
        )
        rows = lookup_join(
            self._records.where("number > 1 OR NOT is_bundle"), headers, "file"
        )
        return _with_cells(rows, max_width).select(
            "sheet_id", "row_no", "cells", "header"
        )


def _count_occurrences(character: str, col_name: str) -> Column:
    return F.octet_length(col_name) - F.octet_length(
        F.replace(col_name, F.lit(character))
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge each line that starts inside quotes with the previous line, even across file splits.

    Records get a one-based ``number``, and only the first record of each file has a ``path``.
    """
    value = F.col("value")
    is_first = F.col("number") == 1
    indexed_lines = lines.select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
        F.col("_metadata.file_path").alias("path"),
        _count_occurrences('"', "value").alias("quotes"),
        value,
    )
    per_record = _with_record_number(materialize(indexed_lines)).groupBy(
        "file", "number"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "line", value)))
    records = per_record.agg(
        F.array_join(sorted_lines["value"], "\n").alias("value"),
        F.first(F.when(is_first, F.col("path"))).alias("path"),
    )
    text = F.when(is_first, F.ltrim(value, F.lit("\N{BYTE ORDER MARK}"))).otherwise(
        value
    )
    text = F.when(value.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(
        text
    )
    return records.withColumns({"is_utf8": F.is_valid_utf8(value), "text": text}).drop(
        "value"
    )


def _with_record_number(lines: DataFrame) -> DataFrame:
    """Add each line's record ``number``, counting per split and sharing only the split totals.

    A line is even if an even number of quotes precede it in its split. Records start at even
    lines, or at odd lines if the split itself starts inside quotes.
    """
    quotes = F.col("quotes")
    split_key = ["file", "split"]
    split_window = Window.partitionBy(*split_key).orderBy("line")
    parity = lines.withColumn(
        "is_even", (F.sum(quotes).over(split_window) - quotes) % 2 == 0
    )
    counts = {"lines": F.count("*"), "evens": F.count_if("is_even")}
    totals = parity.groupBy(*split_key).agg(
        F.sum(quotes).alias("quotes"),
        *[expr.alias(name) for name, expr in counts.items()],
    )
    file_window = Window.partitionBy("file").orderBy("split")
    quote_state = {
        "is_balanced": F.sum(quotes).over(Window.partitionBy("file")) % 2 == 0,
        "is_inside": (F.sum(quotes).over(file_window) - quotes) % 2 == 1,
    }
    # Don't merge lines if a quote is unclosed; otherwise one record could span the entire file.
    record_starts = (
        F.when(~F.col("is_balanced"), F.col("lines"))
        .when(F.col("is_inside"), F.col("lines") - F.col("evens"))
        .otherwise(F.col("evens"))
    )
    offset = (F.sum(record_starts).over(file_window) - record_starts).alias("before")
    splits = materialize(
        totals.withColumns(quote_state).select(*split_key, *quote_state, offset)
    )
    running = parity.withColumns(
        {name: expr.over(split_window) for name, expr in counts.items()}
    )
    joined = lookup_join(running, broadcast_if_small(splits), split_key)
    return joined.select(
        *lines.columns, (F.col("before") + record_starts).alias("number")
    )


def _with_cells(records: DataFrame, max_width: int) -> DataFrame:
    """Parse well-formed records into ``cells``, padding them first to fit a common schema."""
    names = [f"cell_{index}" for index in range(max_width + 1)]
    padded = F.concat("text", F.repeat(F.lit(","), len(names) - F.col("width")))
    parsed = F.from_csv(padded, ", ".join(f"{name} string" for name in names), _DIALECT)
    cells = F.array(*[F.coalesce(f"parsed.{name}", F.lit("")) for name in names])
    offset = F.when(F.col("is_bundle"), len(ADDRESS_HEADERS)).otherwise(0)
    # Explode a one-element array so Spark doesn't reparse the record for each cell and filter.
    parsed_df = records.withColumn("parsed", F.explode(F.array(parsed)))
    return parsed_df.withColumn(
        "cells", F.slice(cells, offset + 1, F.col("width") - offset)
    )
