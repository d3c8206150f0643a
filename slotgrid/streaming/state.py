"""Streaming state tables with idempotent micro-batch writes and reads pruned to each batch."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotgrid.functions.clock import time_bucket
from slotgrid.operators.joins import fits_broadcast, lookup_join
from slotgrid.storage.table import Table
from slotgrid.streaming.runner import Batch

# Number of same-generation folders that triggers their compaction into one.
FOLDERS_PER_MERGE = 8

# Hash partitions per keyed table. Larger tables need more, set before their first batch.
KEY_PARTITIONS = 8

SORT_KEY = "place"

# Maximum number of sort key ranges that a batch reads from a history store.
_RANGE_BUCKETS = 256

# Maximum size, in 64-bit words, of the bitmap used to broadcast the keys of a large batch.
_SIEVE_WORDS = 2**20

_SECOND = timedelta(seconds=1)
_DAY = timedelta(days=1)

Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def append_idempotent(
    table: Table, rows: DataFrame, batch: Batch, transform: Transform = _identity
) -> None:
    """Append ``transform(rows)``, unless this batch is already committed to the table."""
    if batch.is_in(table):
        return
    generations = [*table.latest().notes.get("generations", []), 0]
    table.append(transform(rows), generations=generations, **batch.notes)
    # Tiered compaction keeps the folder count low with only logarithmic write amplification.
    while (num_folders := generations.count(generations[-1])) >= FOLDERS_PER_MERGE:
        generations = [*generations[:-num_folders], generations[-1] + 1]
        table.compact(num_folders, transform, generations=generations, **batch.notes)


@dataclass(frozen=True)
class KeyedTable:
    """A table that always holds one row per key, so readers never need to deduplicate.

    ``fold`` merges the rows of each key into one row with the same columns, and must be commutative
    and associative. ``part`` is a low-cardinality integer partition expression that depends only
    on the key. An upsert rewrites only the partitions that contain its keys.
    """

    table: Table
    fold: Transform
    part: Column

    def upsert(
        self, rows: DataFrame, batch: Batch, partition_ids: list[int] | None = None
    ) -> list[int]:
        """Upsert ``rows`` unless this batch is already committed, and return ``partition_ids``.

        ``partition_ids`` must include every existing partition that ``rows`` map to. It defaults
        to all partitions of ``rows``, which costs an extra pass over them.
        """
        if partition_ids is None:
            partition_ids = [
                partition_id
                for (partition_id,) in rows.select(self.part).distinct().collect()
            ]
        if not batch.is_in(self.table):
            merged_df = self.fold(
                self.table.read_parts(partition_ids).unionByName(rows)
            )
            self.table.replace_parts(merged_df, self.part, partition_ids, **batch.notes)
        return partition_ids


@dataclass(frozen=True)
class ScanBounds:
    """The ordered sort key ranges that cover a set of rows, and an upper bound on the row count.

    ``parts`` lists the keyed table partitions that the rows map to, if requested.
    """

    spans: list[tuple[int, int]]
    row_count: int
    parts: list[int] | None = None

    def widened(self, margin: timedelta) -> list[tuple[int, int]]:
        """Return the ranges extended by ``margin`` at both ends."""
        margin_seconds = -(-margin // _SECOND)
        return _merge_ranges(
            [(low - margin_seconds, high + margin_seconds) for low, high in self.spans]
        )

    def close_to(self, other: Self, margin: timedelta) -> Self:
        """Narrow these bounds to within ``margin`` of ``other``. The result may be a superset."""
        overlaps = [
            (max(low, start), min(high, end))
            for start, end in other.widened(margin)
            for low, high in self.spans
            if low <= end and start <= high
        ]
        return replace(self, spans=_merge_ranges(sorted(overlaps)))


@dataclass(frozen=True)
class HistoryStore:
    """A stream's past rows, ordered by the sort key ``place`` to enable Parquet page skipping.

    A batch's sort keys are summarised as one min/max range per bucket of width ``stretch``, and
    only those ranges are read. A very late row therefore scans only its own timestamp, not the
    whole history since. Computing the ranges takes a pass over the batch, which is skipped if the
    caller supplies ``extent``.
    """

    table: Table
    place: Column
    stretch: int
    fold: Transform = _identity

    @classmethod
    def by_time(cls, table: Table, timestamp_col: str) -> Self:
        """Create a store sorted by a timestamp column in seconds, with one-day buckets."""
        return cls(table, time_bucket(F.col(timestamp_col), _SECOND), _DAY // _SECOND)

    @classmethod
    def by_key(
        cls, table: Table, key: Sequence[str], fold: Transform = _identity
    ) -> Self:
        """Create a store sorted by key hash. A batch with thousands of keys scans most of it."""
        return cls(table, F.hash(*key).cast("long"), 2**32 // _RANGE_BUCKETS, fold)

    def begin_with(self, rows: DataFrame) -> None:
        """Overwrite the history with ``rows``."""
        self.table.replace(self._stored_form(rows))

    def append(self, rows: DataFrame, batch: Batch) -> None:
        """Append ``rows``, unless this batch is already committed to the table."""
        append_idempotent(self.table, rows, batch, self._stored_form)

    def append_unseen(
        self, rows: DataFrame, batch: Batch, extent: ScanBounds | None = None
    ) -> DataFrame:
        """Append the distinct ``rows`` not yet stored, tagged with ``batch_no``, and return them."""
        if not batch.is_in(self.table):
            combined_df = rows.withColumn("batch_no", F.lit(batch.number).cast("long"))
            if self.table.exists():
                combined_df = combined_df.unionByName(
                    self.near(rows, rows.columns, extent=extent)
                )
            first_seen_df = combined_df.groupBy(*rows.columns).agg(
                F.min("batch_no").alias("batch_no")
            )
            self.append(first_seen_df.where(F.col("batch_no") == batch.number), batch)
        return (
            self.table.read()
            .where(F.col("batch_no") == batch.number)
            .drop("batch_no", SORT_KEY)
        )

    def extent_of(
        self, rows: DataFrame, partition_expr: Column | None = None
    ) -> ScanBounds:
        """Compute the sort key ranges, row count and ``partition_expr`` values in one pass."""
        bucket = F.pmod(F.floor(self.place / self.stretch), _RANGE_BUCKETS).alias(
            "stretch"
        )
        group_keys = (
            [bucket]
            if partition_expr is None
            else [bucket, partition_expr.alias("part")]
        )
        low = F.min(self.place).alias("low")
        high = F.max(self.place).alias("high")
        groups = (
            rows.groupBy(*group_keys)
            .agg(low, high, F.count("*").alias("rows"))
            .collect()
        )
        bounds_by_bucket = defaultdict(list)
        for group in groups:
            if group.stretch is not None:
                bounds_by_bucket[group.stretch] += [group.low, group.high]
        spans = sorted(
            (min(bounds), max(bounds)) for bounds in bounds_by_bucket.values()
        )
        partition_ids = (
            None if partition_expr is None else sorted({group.part for group in groups})
        )
        return ScanBounds(spans, sum(group.rows for group in groups), partition_ids)

    def around(self, extent: ScanBounds, margin: timedelta = timedelta()) -> DataFrame:
        """Read a superset of the stored rows within ``margin`` of ``extent``, regardless of key."""
        return (
            self.table.read()
            .where(_build_range_predicate(extent.widened(margin)))
            .drop(SORT_KEY)
        )

    def near(
        self,
        rows: DataFrame,
        join_keys: Sequence[str],
        margin: timedelta = timedelta(),
        extent: ScanBounds | None = None,
    ) -> DataFrame:
        """Read a superset of the stored rows that match ``rows`` on ``join_keys`` within ``margin``.

        Unmatched rows are filtered map-side to avoid shuffling them: all of them if ``rows`` is
        small, and otherwise those that a bitmap of the key hashes rules out.
        """
        extent = extent or self.extent_of(rows)
        history_df = self.around(extent, margin)
        keys_df = rows.select(*join_keys)
        # Above one key value per 64-bit word the bitmap is smaller, so skip the size check.
        if extent.row_count * len(join_keys) <= _SIEVE_WORDS and fits_broadcast(
            keys_df
        ):
            return lookup_join(
                history_df, F.broadcast(keys_df), join_keys, "semi", match_nulls=True
            )
        return _prefilter_by_key_hash(history_df, keys_df)

    def _stored_form(self, rows: DataFrame) -> DataFrame:
        return (
            self.fold(rows.drop(SORT_KEY))
            .withColumn(SORT_KEY, self.place)
            .orderBy(SORT_KEY)
        )


def _prefilter_by_key_hash(history_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``history_df`` to the keys in ``keys_df``. Hash collisions cause false positives."""
    bit_index = F.pmod(F.xxhash64(*keys_df.columns), _SIEVE_WORDS * 64)
    index_cols = {
        "_word": F.shiftright(bit_index, 6),
        "_bit": (bit_index % 64).cast("int"),
    }
    bitmask = F.expr("bit_or(shiftleft(1L, _bit))")
    bitmap_df = (
        keys_df.withColumns(index_cols)
        .groupBy("_word")
        .agg(bitmask)
        .toDF("_at", "_bits")
    )
    is_bit_set = F.expr("_word = _at AND getbit(_bits, _bit) = 1")
    return (
        history_df.withColumns(index_cols)
        .join(F.broadcast(bitmap_df), is_bit_set, "semi")
        .drop(*index_cols)
    )


def _merge_ranges(spans: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge each sorted range into the previous one if the gap is at most a quarter of its width.

    The ranges of a large batch are nearly contiguous, and testing every stored row against each
    range would cost far more than reading the row.
    """
    merged = []
    for low, high in spans:
        if merged and low - merged[-1][1] <= (high - low) // 4:
            merged[-1] = (merged[-1][0], max(merged[-1][1], high))
        else:
            merged.append((low, high))
    return merged


def _build_range_predicate(spans: Sequence[tuple[int, int]]) -> str:
    """Build a SQL predicate for ``spans`` as a balanced OR tree, keeping its depth logarithmic."""
    if len(spans) < 2:
        return (
            "".join(
                f"{SORT_KEY} >= {low} AND {SORT_KEY} <= {high}" for low, high in spans
            )
            or "false"
        )
    return f"({_build_range_predicate(spans[::2])}) OR ({_build_range_predicate(spans[1::2])})"
