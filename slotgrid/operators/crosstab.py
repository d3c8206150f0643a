"""Crosstabs whose row and column labels are derived from the data.

A matrix is stored in sparse form, as two indexed axes plus its entries. Labels are stored as values
rather than column names, so they can be arbitrary text and neither axis has to fit on one machine.
Missing cells are filled only in the final step, after all shuffles.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Any, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructField, StructType

from slotgrid.errors import CellConflictError
from slotgrid.functions.arrays import densify_entries, sorted_entries
from slotgrid.functions.cells import cell_text, plain_text
from slotgrid.operators.grid import Grid
from slotgrid.operators.joins import lookup_join
from slotgrid.operators.ordering import number_rows
from slotgrid.storage.scratch import materialize
from slotgrid.storage.table import Table

# Marker shown in the top-left cell of reports: U+271D U+FE0F.
CORNER_MARKER = "✝️"

POSITION = "position"

# Axes with at most this many labels are inlined in the query plan. Larger axes stay distributed.
SHORT_AXIS = 2048

# Rows are densified in strips of at most this many columns to bound the size of each group.
STRIP_WIDTH = 1024


@dataclass(frozen=True)
class Axis:
    """The row or column labels of a matrix, in column ``name``, with a 1-based ``position``."""

    name: str
    labels: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, name: str, labels: Sequence[Any] | None = None) -> Self:
        """Build an axis from a column's distinct values, ascending by code point with nulls last.

        If ``labels`` is given, use exactly those labels in that order without running a Spark job.
        """
        if labels is None:
            ordered = df.select(name).distinct().orderBy(F.asc_nulls_last(name))
            labels = [label for (label,) in ordered.take(SHORT_AXIS + 1)]
            if len(labels) > SHORT_AXIS:
                return cls.distributed(df, name)
        if len(set(labels)) != len(labels):
            raise ValueError(f"the listed values of {name} must differ from each other")
        schema = StructType().add(name, df.schema[name].dataType).add(POSITION, "long")
        numbered = pa.table(
            [labels, range(1, len(labels) + 1)], schema=to_arrow_schema(schema)
        )
        return cls(name, df.sparkSession.createDataFrame(numbered, schema), len(labels))

    @classmethod
    def distributed(cls, df: DataFrame, name: str) -> Self:
        """Like ``of``, but for high-cardinality labels, which are never collected to the driver."""
        numbered = number_rows(
            df.select(name).distinct(), [F.asc_nulls_last(name)], POSITION
        )
        return cls(name, numbered.rows, numbered.size)

    def in_one_row(self) -> DataFrame:
        """Return a single row containing an ordered array of all labels."""
        numbered = F.sort_array(F.collect_list(F.struct(POSITION, self.name)))
        return self.labels.agg(numbered[self.name].alias(self.name))

    def repeat_for_each_label(self, df: DataFrame) -> DataFrame:
        """Cross join ``df`` with the labels, for reports that include empty combinations.

        Positions are exploded within each partition and then equi-joined to the labels, so neither
        side has to be small.
        """
        exploded = df.withColumn(POSITION, F.explode(_position_sequence(self.size)))
        return lookup_join(exploded, self.labels, POSITION).drop(POSITION)


@dataclass(frozen=True)
class Crosstab:
    """A sparse matrix. ``entries`` has both axis columns and ``value``, at most one row per cell.

    Entries with a null label or a label not on the axes are ignored. Missing cells use ``fill``.
    """

    rows: Axis
    columns: Axis
    entries: DataFrame
    value: str
    fill: Any = None

    def materialized(self) -> Self:
        """Return a copy with materialized entries, for reuse across multiple output formats."""
        return replace(self, entries=materialize(self.entries))

    def to_long(self) -> DataFrame:
        """Return long format: one row per cell with its row label, column label and value."""
        labelled = lookup_join(self._every_cell(), self.columns.labels, POSITION)
        return labelled.select(self.rows.name, self.columns.name, self.value)

    def to_arrays(self) -> DataFrame:
        """Return each row label with its ``position`` and an array of values in column order."""
        dense_rows = self._strips(max(self.columns.size, 1))
        return dense_rows.select(
            self.rows.name, F.col("_row").alias(POSITION), self.value
        )

    def to_labelled_arrays(self, labels_col: str) -> DataFrame:
        """Like ``to_arrays``, with an array of column labels. Empty if there are no columns."""
        labels = self.columns.in_one_row().scalar().alias(labels_col)
        dense_rows = self.to_arrays().where(F.lit(self.columns.size > 0))
        return dense_rows.select(self.rows.name, labels, self.value)

    def to_wide(self) -> DataFrame:
        """Pivot to one typed column per column label, named by ``distinct_column_names``.

        Each column's metadata stores its original ``label``. The number of labels must not exceed
        ``spark.sql.pivotMaxValues``; ``to_bands`` has no such limit.
        """
        limit = int(self.entries.sparkSession.conf.get("spark.sql.pivotMaxValues"))
        if self.columns.size > limit:
            raise ValueError(
                f"{self.columns.size} columns exceed spark.sql.pivotMaxValues ({limit}); "
                "list the wanted labels, or use the banded, long or array form"
            )
        return next(self.to_bands(limit))

    def to_bands(self, width: int = STRIP_WIDTH) -> Iterator[DataFrame]:
        """Yield the ``to_wide`` format in bands of ``width`` columns, each with the row label."""
        for start in range(1, max(self.columns.size, 1) + 1, width):
            labels_df = self.columns.labels.where(
                F.col(POSITION).between(start, start + width - 1)
            )
            labels = [
                label
                for _, label in sorted(
                    labels_df.select(POSITION, self.columns.name).collect()
                )
            ]
            names = distinct_column_names(labels, reserved=[self.rows.name])
            exprs = [f"`{self.value}`[{index}]" for index in range(len(names))]
            fields = [
                StructField(name, self._value_type, metadata={"label": label})
                for name, label in zip(names, labels)
            ]
            schema = StructType([self.rows.labels.schema[self.rows.name], *fields])
            band = replace(
                self, columns=Axis.of(labels_df, self.columns.name, labels)
            ).to_arrays()
            yield band.selectExpr(f"`{self.rows.name}`", *exprs).toDF(*schema.names).to(
                schema
            )

    def store_bands(self, folder: str) -> None:
        """Write the output of ``to_bands`` to tables ``band-0``, ``band-1``, etc. in ``folder``."""
        for index, band in enumerate(self.to_bands()):
            Table(band.sparkSession, f"{folder}/band-{index}").replace(band)

    def to_records(self) -> DataFrame:
        """Return the worksheet body: a 1-based ``row_no`` and text ``cells``, row label first."""
        formatted = F.transform(
            self.value, lambda value: cell_text(value, self._value_type)
        )
        cells = F.concat(F.array(plain_text(F.col(self.rows.name))), formatted)
        return self.to_arrays().select(
            F.col(POSITION).alias("row_no"), cells.alias("cells")
        )

    def to_rows(self, corner: str = CORNER_MARKER) -> DataFrame:
        """Return the ``to_grid`` worksheet as full rows: a header plus the ``to_records`` body."""
        has_cells = F.lit(bool(self.rows.size and self.columns.size))
        labels = F.when(
            has_cells, F.transform(self.columns.name, plain_text)
        ).otherwise(F.array())
        header = self.columns.in_one_row().select(
            F.lit(1), F.array_prepend(labels, corner)
        )
        body = self.to_records().where(has_cells)
        return body.withColumn("row_no", F.col("row_no") + 1).union(header)

    def to_grid(self, corner: str = CORNER_MARKER) -> Grid:
        """Build a worksheet with column labels in row 1, row labels in column 1 and text values.

        If either axis is empty, the worksheet contains only the corner cell.
        """
        top_left = Grid.single_cell(self.entries.sparkSession, corner)
        if not (self.rows.size and self.columns.size):
            return top_left

        def to_cells(
            df: DataFrame, row_no: Column, col_no: Column, text: Column
        ) -> DataFrame:
            return df.select(row_no, col_no, text).toDF("row_no", "col_no", "cell_text")

        first = F.lit(1).cast("long")
        position = F.col(POSITION) + 1
        value = cell_text(F.col(self.value), self._value_type)
        header = to_cells(
            self.columns.labels, first, position, plain_text(F.col(self.columns.name))
        )
        row_labels = to_cells(
            self.rows.labels, position, first, plain_text(F.col(self.rows.name))
        )
        body = to_cells(self._every_cell(), F.col("_row") + 1, position, value)
        all_cells = top_left.cells.union(header).union(row_labels).union(body)
        return Grid(all_cells, self.rows.size + 1, self.columns.size + 1)

    @property
    def _value_type(self) -> DataType:
        return self.entries.schema[self.value].dataType

    def _every_cell(self) -> DataFrame:
        """Return one row per cell with its row label, ``_row``, column ``position`` and value."""
        exploded = F.posexplode(self.value).alias("_offset", self.value)
        cells = self._strips(STRIP_WIDTH).select(
            self.rows.name, "_row", "_first", exploded
        )
        return cells.withColumn(POSITION, F.col("_first") + F.col("_offset"))

    def _strips(self, width: int) -> DataFrame:
        """Split rows into dense arrays of ``width`` values, each starting at column ``_first``."""
        offset = (F.col(POSITION) - 1) % width
        sparse_strips = (
            lookup_join(self.entries, self.columns.labels, self.columns.name)
            .groupBy(self.rows.name, (F.col(POSITION) - offset).alias("_first"))
            .agg(sorted_entries(offset, F.col(self.value)).alias("_entries"))
        )
        starts = F.sequence(
            F.lit(1).cast("long"), F.lit(max(self.columns.size, 1)), F.lit(width)
        )
        strips = self.rows.labels.select(
            self.rows.name,
            F.col(POSITION).alias("_row"),
            F.explode(starts).alias("_first"),
        )
        length = F.least(F.lit(width), self.columns.size + 1 - F.col("_first")).cast(
            "int"
        )
        values = densify_entries(
            F.col("_entries"), length, F.lit(self.fill).cast(self._value_type)
        )
        strips = strips.join(sparse_strips, [self.rows.name, "_first"], "left")
        return strips.select(self.rows.name, "_row", "_first", values.alias(self.value))


def _position_sequence(size: int) -> Column:
    positions = F.sequence(F.lit(1), F.lit(size)) if size else F.array()
    return positions.cast("array<bigint>")


def count_rows_per_cell(df: DataFrame, labels: Sequence[str], value: str) -> DataFrame:
    """Return each cell's row count (``claims``) and ``value``, valid only if the count is 1."""
    return df.groupBy(*labels).agg(
        F.count("*").alias("claims"), F.max(value).alias(value)
    )


def require_unique_cells(counts: DataFrame, labels: Sequence[str]) -> None:
    """Raise ``CellConflictError`` naming the first cell that has more than one source row.

    The check runs eagerly. As a column expression, it would be optimised away when the caller only
    counts rows or selects other columns.
    """
    conflict = (
        counts.where(F.col("claims") > 1)
        .select(*labels, "claims")
        .orderBy(*labels)
        .first()
    )
    if conflict:
        cell_description = ", ".join(f"{label} {conflict[label]!r}" for label in labels)
        raise CellConflictError(f"{conflict['claims']} rows claim {cell_description}")


def distinct_column_names(
    labels: Sequence[Any], reserved: Sequence[str] = ()
) -> list[str]:
    """Return a unique column name per label that ``DataFrame.select`` accepts without quoting.

    Dots, backticks and asterisks become underscores. Collisions are case-insensitive, as in Spark,
    and are resolved with a numeric suffix: ``Art`` and ``art`` become ``Art`` and ``art_2``.
    """
    used_names = {name.upper().lower() for name in reserved}
    names = []
    for label in labels:
        name = base_name = str(label).translate(str.maketrans(".`*", "___")) or "_"
        suffix = 1
        while name.upper().lower() in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names.add(name.upper().lower())
        names.append(name)
    return names
