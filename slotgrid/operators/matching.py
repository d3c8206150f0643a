"""Maximal matching of requests to available slots.

A slot is a ``(pool, time)`` pair. A request belongs to a ``person`` and accepts any slot in its
pool at a time when that person is not busy. Neither slots nor people are double-booked. In each
iteration, every task matches its candidates locally, random priorities resolve the few conflicts
between tasks, and unmatched requests are retried.

Large pools are hashed into buckets of a few slots, called stripes. A request initially probes one
stripe, which avoids a cross join of a pool's requests and slots. A request with no candidates
doubles the number of stripes it probes. It is left unassigned only after probing every available
slot, which makes the matching maximal.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotgrid.operators.batches import iter_chunks
from slotgrid.operators.joins import broadcast_if_small, lookup_join
from slotgrid.storage.scratch import materialize

STRIPE_SIZE = 32

_REQUEST_KEY = ["request", "person", "pool"]
_PLACE = ["pool", "time"]
_ENGAGEMENT = ["person", "time"]

# Assignments must be unique on each of these keys.
_UNIQUE_KEYS = (_REQUEST_KEY, _ENGAGEMENT, _PLACE)


def assign_slots(
    requests: DataFrame,
    places: DataFrame,
    busy_times: DataFrame,
    stripe_size: int = STRIPE_SIZE,
) -> DataFrame:
    """Assign each distinct ``(request, person, pool)`` a ``time``, or null if none is available.

    ``places`` holds distinct ``(pool, time)`` slots and ``busy_times`` holds ``(person, time)``
    pairs. None of these columns may be null.
    """
    requests = materialize(requests.select(*_REQUEST_KEY))

    def filter_to_requested(df: DataFrame, key: str) -> DataFrame:
        return lookup_join(
            df, broadcast_if_small(requests.select(key).distinct()), key, "semi"
        )

    places = materialize(filter_to_requested(places, "pool").select(*_PLACE))
    busy_times = materialize(
        filter_to_requested(busy_times, "person").select(*_ENGAGEMENT).distinct()
    )
    assigned = requests.withColumn(
        "time", F.lit(None).cast(places.schema["time"].dataType)
    ).limit(0)
    pending = requests.withColumn("reach", F.lit(1).cast("long"))
    for seed in count():
        free_slots = places.join(assigned, _PLACE, "anti")
        bookings = busy_times.union(assigned.select(*_ENGAGEMENT))
        candidates = materialize(
            _find_candidates(pending, free_slots, bookings, stripe_size, seed)
        )
        if candidates.isEmpty():
            return requests.join(assigned, _REQUEST_KEY, "left")
        matched = materialize(
            _select_random_matching(candidates.where("time IS NOT NULL"), seed)
        )
        assigned = assigned.union(matched)
        probe_count = F.max("reach") * F.when(F.count("time") == 0, 2).otherwise(1)
        unmatched = candidates.join(matched, _REQUEST_KEY, "anti")
        pending = unmatched.groupBy(*_REQUEST_KEY).agg(probe_count.alias("reach"))


def _find_candidates(
    pending: DataFrame,
    free_slots: DataFrame,
    bookings: DataFrame,
    stripe_size: int,
    seed: int,
) -> DataFrame:
    """Probe ``reach`` stripes per request and return candidate times, partitioned by stripe.

    A request with unprobed stripes also keeps unavailable times, as nulls, so it stays pending.
    """
    pools = free_slots.groupBy("pool").agg(
        F.ceil(F.count("*") / stripe_size).alias("stripes")
    )
    stripe = F.pmod(F.xxhash64("time", F.lit(seed)), "stripes").alias("stripe")
    places = lookup_join(free_slots, pools, "pool").select(*_PLACE, stripe)
    start = F.pmod(F.xxhash64(*_REQUEST_KEY, F.lit(seed)), "stripes")
    probes = (
        lookup_join(pending, pools, "pool")
        .withColumn(
            "stripe",
            F.explode(F.sequence(start, start + F.least("reach", "stripes") - 1)),
        )
        .withColumn("stripe", F.pmod("stripe", "stripes"))
    )
    candidates = lookup_join(probes, places, ["pool", "stripe"], "left")
    return (
        lookup_join(
            candidates, bookings.withColumn("taken", F.lit(True)), _ENGAGEMENT, "left"
        )
        .withColumn("time", F.when(F.isnull("taken"), F.col("time")))
        .where("time IS NOT NULL OR reach < stripes")
        .hint("rebalance", "pool", "stripe")
        .select(*_REQUEST_KEY, "reach", "time")
    )


def _select_random_matching(candidates: DataFrame, seed: int) -> DataFrame:
    """Select conflict-free candidates by random priority; at least one if any exist."""
    assignment_cols = [*_REQUEST_KEY, "time"]
    matches = candidates.select(
        F.xxhash64(*assignment_cols, F.lit(seed)).alias("lot"), *assignment_cols
    )
    matches = matches.mapInArrow(_match_locally, matches.schema)
    for unique_key in _UNIQUE_KEYS:
        best_match = F.min(F.struct(*matches.columns)).alias("lowest")
        matches = matches.groupBy(*unique_key).agg(best_match).select("lowest.*")
    return matches.drop("lot")


def _match_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a greedy maximal matching for each chunk, preferring lower ``lot`` values."""
    for chunk in iter_chunks(batches):
        pdf = chunk.to_pandas()
        group_ids_by_key = [
            pdf.groupby(key, sort=False).ngroup().to_numpy() for key in _UNIQUE_KEYS
        ]
        remaining = np.argsort(pdf["lot"].to_numpy(), kind="stable")
        while len(remaining):
            selected = remaining
            for group_ids in group_ids_by_key:
                selected = selected[
                    np.sort(np.unique(group_ids[selected], return_index=True)[1])
                ]
            for group_ids in group_ids_by_key:
                remaining = remaining[
                    ~np.isin(group_ids[remaining], group_ids[selected])
                ]
            yield from chunk.take(selected).to_batches()
