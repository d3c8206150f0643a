"""Salted joins that spread a hot key across many tasks without penalizing other keys.

Each row is assigned one of 64 salts. The per-key aggregation also builds a bitmask of the salts in
use, and each aggregate row is replicated for only those salts. Adaptive query execution (AQE) can
split the salted partitions further.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotgrid.operators.joins import lookup_join

_SALT_BUCKETS = 64


def join_group_aggregates(
    df: DataFrame,
    key: str,
    *aggregates: Column,
    spread_by: Column | str,
    refine: Callable[[DataFrame], DataFrame] = lambda aggregated: aggregated,
    how: str = "inner",
) -> DataFrame:
    """Compute ``aggregates`` per ``key`` and attach them to each row with a salted join.

    ``refine`` receives the aggregates, one row per key, and may filter them or join in more
    columns. ``spread_by`` is hashed to derive the salt, so it should vary within a key (e.g. an id).
    """
    salted = df.withColumn("_salt", F.pmod(F.hash(spread_by), _SALT_BUCKETS))
    salt_mask = F.bit_or(F.expr("shiftleft(1L, _salt)")).alias("_salts")
    aggregated = refine(salted.groupBy(key).agg(salt_mask, *aggregates))
    replicated = aggregated.withColumn(
        "_salt", F.explode(F.lit(list(range(_SALT_BUCKETS))))
    )
    replicated = replicated.where(F.getbit("_salts", "_salt") == 1).drop("_salts")
    return lookup_join(salted, replicated, [key, "_salt"], how, match_nulls=True).drop(
        "_salt"
    )
