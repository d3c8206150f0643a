"""Row numbers, ranks and lag/lead over data too large to sort in one task.

A Spark window processes each group in a single task, or the whole table if it is unpartitioned.
This module first sorts such data into balanced range partitions. Each partition is processed
independently, and only per-partition aggregates are exchanged between them.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from slotgrid.operators.joins import broadcast_if_small, lookup_join, split_by
from slotgrid.storage.scratch import materialize

_RANGE = "_range"
_INDEX = "_index_in_range"
_CARRY = "_carry"
_UNSPLIT = -1

# The low 33 bits of ``monotonically_increasing_id`` are the 0-based row index within a partition.
_INDEX_MASK = (1 << 33) - 1


def _range_partition_and_index(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort ``df``, adding each row's partition ID and index within it.

    Range boundaries come from a random sample, so the result is materialized to give every
    downstream step and retry the same partitions.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    index = F.monotonically_increasing_id().bitwiseAND(_INDEX_MASK)
    return materialize(
        sorted_df.withColumns({_RANGE: F.spark_partition_id(), _INDEX: index})
    )


class NumberedRows(NamedTuple):
    """A DataFrame with row numbers, and its total row count."""

    rows: DataFrame
    size: int


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> NumberedRows:
    """Add consecutive 1-based row numbers, breaking ties arbitrarily.

    Only partition sizes are collected to the driver.
    """
    indexed = _range_partition_and_index(df, order_by)
    sizes = dict(indexed.groupBy(_RANGE).count().collect())
    ordered_sizes = [
        sizes.get(range_id, 0) for range_id in range(max(sizes, default=0) + 1)
    ]
    *offsets, n_rows = accumulate(ordered_sizes, initial=0)
    offset = F.get(F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), _RANGE)
    return NumberedRows(
        indexed.withColumn(output_col, offset + F.col(_INDEX) + 1).drop(_RANGE, _INDEX),
        n_rows,
    )


def rank_rows(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Rank rows by ``keys`` like SQL ``RANK``, in ascending order with nulls last.

    Keys are salted with the input partition ID to spread a hot key over many range partitions. Tied
    rows are numbered individually, then all receive their minimum row number.
    """
    salted = df.withColumn("_salt", F.spark_partition_id())
    order_by = [*[F.asc_nulls_last(key) for key in keys], "_salt"]
    numbered = number_rows(salted, order_by, "_number").rows
    ties = numbered.groupBy(*keys).agg(
        F.min("_number").alias("_first"), F.count("*").alias("_n")
    )
    ties = broadcast_if_small(materialize(ties.where("_n > 1").drop("_n")))
    ranked = lookup_join(numbered, ties, keys, "left", match_nulls=True)
    return ranked.select(*df.columns, F.coalesce("_first", "_number").alias(output_col))


@dataclass(frozen=True)
class SortedGroups:
    """Skew-tolerant window functions over sorted groups of any size.

    Create an instance with ``SortedGroups.of``, chain transformations, then call ``rows``. Only hot
    groups are range-partitioned; the others cost the same as a regular window.
    """

    _rows: DataFrame
    _group: Sequence[str]
    _order: Sequence[str]
    _has_cuts: bool

    @classmethod
    def of(cls, df: DataFrame, order_by: Sequence[str], hot_keys: DataFrame) -> Self:
        """Group ``df`` by the columns of ``hot_keys`` and order each group by ``order_by``.

        ``hot_keys`` is the result of ``find_hot_keys``, or a superset that is cheaper to compute.
        """
        group_cols = hot_keys.columns
        if hot_keys.isEmpty():
            return cls(
                df.withColumn(_RANGE, F.lit(_UNSPLIT)), group_cols, order_by, False
            )
        hot_df, other_df = split_by(df, hot_keys)
        partitioned = _range_partition_and_index(hot_df, [*group_cols, *order_by])
        combined = other_df.withColumn(_RANGE, F.lit(_UNSPLIT)).unionByName(
            partitioned.drop(_INDEX)
        )
        return cls(combined, group_cols, order_by, True)

    def rows(self) -> DataFrame:
        """Return the DataFrame with all added columns. Row order is not guaranteed."""
        return self._rows.drop(_RANGE)

    def where(self, condition: Column) -> Self:
        """Filter rows by ``condition``. Later steps see only the remaining rows."""
        return replace(self, _rows=self._rows.where(condition))

    def with_row_number(self, output_col: str) -> Self:
        """Add a 1-based row number within each group."""
        df = self._carry(
            F.count("*"), lambda size, window: F.sum(size).over(window) - size
        )
        row_number = F.row_number().over(self._piece()).cast("long") + F.coalesce(
            _CARRY, F.lit(0)
        )
        return replace(self, _rows=df.withColumn(output_col, row_number).drop(_CARRY))

    def with_running_count(self, output_col: str, condition: Column) -> Self:
        """Add a per-group running count of rows meeting ``condition``, including the current row."""
        df = self._carry(
            F.count_if(condition), lambda n, window: F.sum(n).over(window) - n
        )
        running_window = self._piece().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        count = F.count_if(condition).over(running_window) + F.coalesce(
            _CARRY, F.lit(0)
        )
        return replace(self, _rows=df.withColumn(output_col, count).drop(_CARRY))

    def with_previous(self, output_col: str, value: Column) -> Self:
        """Add ``value`` from the group's previous row (lag), or null for its first row."""
        return self._with_neighbour(output_col, value, F.lag, F.max_by)

    def with_next(self, output_col: str, value: Column) -> Self:
        """Add ``value`` from the group's next row (lead), or null for its last row."""
        return self._with_neighbour(output_col, value, F.lead, F.min_by)

    def with_least_from_here(self, output_col: str, value: Column) -> Self:
        """Add the minimum ``value`` over the current row, its ties and the group's later rows."""

        def min_over_following(range_min: Column, window: WindowSpec) -> Column:
            following = window.orderBy(F.desc(_RANGE)).rowsBetween(
                Window.unboundedPreceding, -1
            )
            return F.min(range_min).over(following)

        # Reverse the sort: Spark recomputes an unbounded-following frame for every row, but
        # evaluates an unbounded-preceding frame incrementally.
        desc_window = self._piece().orderBy(*[F.desc(column) for column in self._order])
        df = self._carry(F.min(value), min_over_following)
        suffix_min = F.least(F.min(value).over(desc_window), _CARRY)
        return replace(self, _rows=df.withColumn(output_col, suffix_min).drop(_CARRY))

    def _with_neighbour(
        self, output_col: str, value: Column, shift_fn: Callable, boundary_fn: Callable
    ) -> Self:
        # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
        wrapped = F.struct(value.alias("value"))
        boundary_value = boundary_fn(wrapped, F.struct(*self._order))
        df = self._carry(
            boundary_value, lambda boundary, window: shift_fn(boundary).over(window)
        )
        neighbour = F.coalesce(shift_fn(wrapped).over(self._piece()), _CARRY)
        return replace(
            self, _rows=df.withColumn(output_col, neighbour["value"]).drop(_CARRY)
        )

    def _piece(self) -> WindowSpec:
        return Window.partitionBy(*self._group, _RANGE).orderBy(*self._order)

    def _carry(
        self, agg_expr: Column, combine: Callable[[Column, WindowSpec], Column]
    ) -> DataFrame:
        """Aggregate each range of a hot group, ``combine`` across ranges and join the result back.

        There is at most one aggregate per range partition plus one per hot group. The values can be
        large, so they are broadcast only if their measured size is small.
        """
        if not self._has_cuts:
            return self._rows.withColumn(_CARRY, F.lit(None))
        range_key = [*self._group, _RANGE]
        hot_df = self._rows.where(F.col(_RANGE) != _UNSPLIT)
        range_aggs = hot_df.groupBy(*range_key).agg(agg_expr.alias(_CARRY))
        window = Window.partitionBy(*self._group).orderBy(_RANGE)
        carry_df = materialize(
            range_aggs.withColumn(_CARRY, combine(F.col(_CARRY), window))
        )
        return lookup_join(
            self._rows,
            broadcast_if_small(carry_df),
            range_key,
            "left",
            match_nulls=True,
        )
