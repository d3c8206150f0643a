"""Export worksheets as UTF-8 CSV files that ``slotgrid.sources.exports`` can read back."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotgrid.functions.cells import null_to_empty
from slotgrid.operators.joins import lookup_join, skew_split_join
from slotgrid.sources.exports import ADDRESS_HEADERS
from slotgrid.storage.scratch import materialize

FILE_BYTES = 8 * 1024 * 1024

# Small exports are split further, down to this file size, so all cores can read them in parallel.
_MIN_FILE_BYTES = 128 * 1024


def _csv_line(cells: Column, width: Column) -> Column:
    """Format cells as a quoted CSV line, padded with empty strings or truncated to ``width``."""

    def quote_cell(index: Column) -> Column:
        escaped = F.replace(null_to_empty(F.get(cells, index)), F.lit('"'), F.lit('""'))
        return F.concat(F.lit('"'), escaped, F.lit('"'))

    return F.array_join(F.transform(F.sequence(F.lit(0), width - 1), quote_cell), ",")


def export_worksheets(
    sheets: DataFrame, path: str, file_bytes: int = FILE_BYTES
) -> None:
    """Write every worksheet that has a header to a new directory as CSV.

    Rows are padded or truncated to the header width. Worksheets with the same header share files of
    up to roughly ``file_bytes``. This avoids many small files for short worksheets and lets a very
    long one be written in parallel.
    """
    cells = F.col("cells")
    header = _csv_line(cells, F.size(cells))
    layouts = sheets.where((F.col("row_no") == 1) & (F.size(cells) > 0)).withColumns(
        {"width": F.size(cells), "header": header, "layout": F.sha2(header, 256)}
    )
    with_layout = skew_split_join(
        sheets, layouts.select("sheet_id", "width", "layout"), "sheet_id"
    )
    line = F.concat_ws(",", "sheet_id", "row_no", _csv_line(cells, F.col("width")))
    lines = materialize(with_layout.select("layout", line.alias("line")))

    df = _assign_lines_to_files(
        lines, layouts.select("layout", "header").distinct(), file_bytes
    )
    sorted_df = df.repartition("layout", "file").sortWithinPartitions(
        "layout", "file", "is_data"
    )
    # Disable maxRecordsPerFile, since rolling over would create files without a header.
    writer = sorted_df.drop("is_data").write.option("maxRecordsPerFile", 0)
    writer.partitionBy("layout", "file").text(str(path))


def _assign_lines_to_files(
    lines: DataFrame, headers: DataFrame, file_bytes: int
) -> DataFrame:
    """Hash-partition each layout's lines into numbered files and add a header line per file."""
    size = F.sum(F.octet_length("line"))
    cores = lines.sparkSession.sparkContext.defaultParallelism
    min_files = F.least(F.lit(cores), F.ceil(size / _MIN_FILE_BYTES))
    num_files = F.greatest(F.ceil(size / file_bytes), min_files).alias("files")
    file_counts = lines.groupBy("layout").agg(num_files)
    data_lines = skew_split_join(lines, file_counts, "layout").selectExpr(
        "layout", "pmod(xxhash64(line), files) AS file", "true AS is_data", "line"
    )
    header_lines = lookup_join(headers, file_counts, "layout").select(
        "layout",
        F.explode(F.sequence(F.lit(0), F.col("files") - 1)),
        F.lit(False),
        F.concat_ws(",", F.lit(list(ADDRESS_HEADERS)), "header"),
    )
    return data_lines.union(header_lines)
