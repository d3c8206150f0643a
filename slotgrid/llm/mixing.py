"""Mix overlapping sources to target sizes with as little repetition as possible.

A document may belong to several sources, such as "news" and "German". Documents with the same set
of sources are interchangeable, so they are aggregated into one pool, and a min-cost flow decides
how much each pool allocates to each source. Each pool's documents are then put in a seeded order
that repeats every epoch, and its sources take consecutive ranges of that sequence.

Only one row per pool is collected to the driver. Offsets in the sequence are computed from short
segments and their totals, so a pool of any size is distributed across many tasks.
"""

import json
from collections import Counter
from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate, cycle
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotgrid.llm.min_cost_flow import allocate_quotas
from slotgrid.llm.words import count_words
from slotgrid.operators.joins import lookup_join
from slotgrid.storage.scratch import materialize

Source = str | None

_SEGMENT_TYPE = pa.struct(
    {
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "begin": pa.int64(),
        "end": pa.int64(),
    }
)


def sort_sources(sources) -> list[Source]:
    """Sort sources by code point, nulls last."""
    return sorted(sources, key=lambda source: (source is None, source or ""))


def assign_cyclic_weights(sources, weights: tuple[float, ...]) -> dict[Source, float]:
    """Assign ``weights`` to the sources in sorted order, cycling through the weights as needed."""
    return dict(zip(sort_sources(sources), cycle(weights)))


def compute_capped_targets(
    weights: Mapping[Source, float],
    sizes: Mapping[Source, int],
    total: float,
    max_repeats: int,
) -> dict[Source, float]:
    """Split ``total`` by weight, capping each source at ``max_repeats`` times its size.

    Any excess is redistributed by weight among the other sources until none exceeds its cap.
    """
    shares = {
        source: Fraction(weight) for source, weight in weights.items() if weight > 0
    }
    limits = {source: max_repeats * sizes.get(source, 0) for source in shares}
    targets = dict.fromkeys(weights, 0.0)
    remaining = Fraction(total)
    remaining_weight = sum(shares.values())
    for source in sorted(shares, key=lambda source: limits[source] / shares[source]):
        target = min(limits[source], remaining * shares[source] / remaining_weight)
        targets[source] = float(target)
        remaining = remaining - target
        remaining_weight = remaining_weight - shares[source]
    return targets


class Mixer:
    """Resample a corpus to any per-source targets, computing pool sizes only once.

    ``sources`` is an array of each document's sources and defaults to its ``source``. ``size``
    defaults to its word count. ``seed``, ``doc_id`` and ``text`` determine a document's sort order,
    so results are reproducible regardless of partitioning.

    Null is treated as a regular source. Documents with no sources or with size 0, such as null or
    empty texts, are never selected. Documents are never split, whatever their length. Rows with
    null ids and duplicate rows each count. Other columns pass through unchanged, and empty input
    produces no rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        sources: Column | None = None,
        size: Column | None = None,
        seed: int = 0,
    ):
        doc_sources = (F.array("source") if sources is None else sources).cast(
            "array<string>"
        )
        size = count_words() if size is None else size
        sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)
        # Using about sqrt(n) segments keeps both the segment count and the rows per segment small.
        n_segments = isqrt(docs.count()) + 1
        self._docs = docs
        self._measures = [
            F.to_json(
                F.array_sort(F.array_distinct(F.coalesce(doc_sources, F.array())))
            ).alias("pool"),
            F.floor(sort_key / 2.0**63 * n_segments).alias("segment"),
            sort_key.alias("place"),
            F.greatest(size, F.lit(0)).cast("long").alias("size"),
        ]
        per_segment = docs.select(self._measures).groupBy("pool", "segment")
        self._segments = materialize(per_segment.agg(F.sum("size").alias("length")))
        self._pools = dict(
            sorted(self._segments.groupBy("pool").sum("length").collect())
        )

    def source_sizes(self) -> dict[Source, int]:
        """Return the total size of each source. A document counts toward each of its sources."""
        sizes = Counter()
        for pool, size in self._pools.items():
            sizes.update(dict.fromkeys(json.loads(pool), size))
        return dict(sizes)

    def select(
        self, targets: Mapping[Source, float], max_repeats: int, *columns: str
    ) -> DataFrame:
        """Return each row's ``columns`` as a ``doc`` struct, plus ``size``, ``copies`` and ``uses``.

        ``uses`` has one entry per source of the document: ``source``, ``source_size``, ``target``
        and the ``copies`` attributed to it. Each pool deviates from its share of a target by less
        than the size of its largest document. If the targets cannot all be met within
        ``max_repeats``, the total allocation is maximized. Sources without a target get nothing.
        """
        pool_window = Window.partitionBy("pool").orderBy("segment")
        segment_offset = F.sum("length").over(pool_window) - F.col("length")
        segments = self._segments.select(
            "pool", "segment", segment_offset.alias("before")
        )
        segments = lookup_join(segments, self._stretches(targets, max_repeats), "pool")
        rows = self._docs.select(F.struct(*columns).alias("doc"), *self._measures)
        segment_window = Window.partitionBy("pool", "segment").orderBy("place", "size")
        segment_window = segment_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        midpoint = (
            F.col("before")
            + F.sum("size").over(segment_window)
            - F.expr("(size + 1) DIV 2")
        )
        with_midpoint = rows.join(segments, ["pool", "segment"], "left").withColumn(
            "middle", midpoint
        )
        with_uses = with_midpoint.select(
            "doc", "size", F.transform("stretches", _count_repeats).alias("uses")
        )
        copies = F.aggregate(
            "uses.copies", F.lit(0).cast("long"), lambda acc, x: acc + x
        )
        return with_uses.select("doc", "size", copies.alias("copies"), "uses")

    def mix(self, targets: Mapping[Source, float], max_repeats: int) -> DataFrame:
        """Return the resampled corpus, with one row per selected copy of each document."""
        selected = self.select(targets, max_repeats, "*")
        exploded_copies = F.explode(
            F.array_repeat(F.lit(True), F.col("copies").cast("int"))
        )
        return selected.select("doc", exploded_copies).select("doc.*")

    def _stretches(
        self, targets: Mapping[Source, float], max_repeats: int
    ) -> DataFrame:
        sizes = self.source_sizes()
        sources = sort_sources(sizes)
        source_index = {source: i for i, source in enumerate(sources)}
        quotas = [float(targets.get(source, 0)) for source in sources]
        memberships = [
            [source_index[source] for source in json.loads(pool)]
            for pool in self._pools
        ]
        pool_sizes = list(self._pools.values())
        flows = allocate_quotas(
            pool_sizes, memberships, [round(quota) for quota in quotas], max_repeats
        )
        source_ranges = [
            [
                (sources[i], sizes[sources[i]], quotas[i], end - flow.get(i, 0), end)
                for i, end in zip(
                    source_ids, accumulate(flow.get(i, 0) for i in source_ids)
                )
            ]
            for source_ids, flow in zip(memberships, flows)
        ]
        plan = {
            "pool": pa.array(list(self._pools), pa.string()),
            "lap": pa.array(pool_sizes, pa.int64()),
            "stretches": pa.array(source_ranges, pa.list_(_SEGMENT_TYPE)),
        }
        return self._docs.sparkSession.createDataFrame(pa.table(plan))


def _count_repeats(stretch: Column) -> Column:
    """Count one copy of a document per epoch in which the source's range contains its midpoint."""

    def count_epochs_before(position: Column) -> Column:
        return F.call_function(
            "div", position - F.col("middle") + F.col("lap") - 1, F.col("lap")
        )

    n_epochs = count_epochs_before(stretch["end"]) - count_epochs_before(
        stretch["begin"]
    )
    copies = F.when(F.col("size") > 0, n_epochs).otherwise(0)
    return stretch.dropFields("begin", "end").withField("copies", copies)
