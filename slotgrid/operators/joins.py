"""Join helpers that handle skewed keys."""

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotgrid.jvm import estimated_bytes
from slotgrid.storage.scratch import materialize

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024

# Approximate row count at which a key is considered hot.
HOT_KEY_ROWS = 20_000

# Cap on the number of hot keys. Any key beyond the cap has under 1 / MAX_HOT_KEYS of all rows.
MAX_HOT_KEYS = 10_000

# Size limits for treating a key as hot and for broadcasting the hot keys' dimension rows.
_HOT_KEY_BYTES = 1024
_HOT_ROWS_BYTES = 32 * 1024 * 1024

# Expected number of sampled rows for a key at the hot-key threshold.
_SAMPLE_HITS = 50

_BYTES_PER_FIELD = 16


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. An empty input evaluates to false."""
    return reduce(or_, conditions, F.lit(False))


def all_present(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when all ``columns`` are non-null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``facts``, whose keys may be skewed, to a ``dimension`` with few rows per key.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. Spark broadcasts a side only if its
    measured size is small; otherwise adaptive query execution (AQE) splits skewed partitions. AQE
    skips this when the join shares a shuffle with an upstream or downstream aggregation on the same
    key. Null-safe equality hashes the key differently, which gives this join its own shuffles and
    keeps it eligible for skew handling. For the same reason, combine dimensions that share a join
    key before the lookup instead of chaining two lookups.
    """
    keys = _as_list(on)
    if not match_nulls:
        keys_not_null = all_present(keys)
        dimension = dimension.where(keys_not_null)
        if how in ("inner", "semi"):
            facts = facts.where(keys_not_null)
    aliases = {key: f"_looked_up_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return facts.join(dimension.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def skew_split_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Run a ``lookup_join`` that avoids shuffling hot keys, for facts that can't be pre-aggregated.

    ``dimension`` must have one row per key. A small dimension is broadcast in full. Otherwise only
    its hot-key rows are broadcast, if they fit, and the remaining facts use a shuffle join. Hot
    keys are sampled from ``facts``, or from ``sample_from``, a cheaper DataFrame with the same
    keys. Both inputs are scanned several times, so materialize any that are expensive to compute.
    """
    if fits_broadcast(dimension):
        return lookup_join(facts, F.broadcast(dimension), on, how)
    hot_keys = find_hot_keys(facts if sample_from is None else sample_from, on)
    if hot_keys.isEmpty():
        return lookup_join(facts, dimension, on, how)
    hot_facts, other_facts = split_by(facts, hot_keys)
    hot_dimension = materialize(split_by(dimension, hot_keys)[0])
    if _measure_bytes(hot_dimension) <= _HOT_ROWS_BYTES:
        hot_dimension = F.broadcast(hot_dimension)
    hot_joined = lookup_join(hot_facts, hot_dimension, on, how)
    return lookup_join(other_facts, dimension, on, how).union(hot_joined)


def find_hot_keys(df: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the top ``MAX_HOT_KEYS`` keys among those with roughly ``HOT_KEY_ROWS`` rows or more.

    Counts are estimated from a sample, which affects only how rows are partitioned, never results.
    """
    keys = _as_list(on)
    fraction = min(1.0, _SAMPLE_HITS / HOT_KEY_ROWS)
    sample = df.select(*keys).sample(fraction, seed=0)
    counts = (
        sample.where(f"{_row_bytes_expr(sample)} <= {_HOT_KEY_BYTES}")
        .groupBy(*keys)
        .count()
    )
    frequent = counts.where(F.col("count") >= fraction * HOT_KEY_ROWS).orderBy(
        F.desc("count")
    )
    hot_keys = frequent.limit(MAX_HOT_KEYS).select(*keys)
    return df.sparkSession.createDataFrame(hot_keys.toArrow(), hot_keys.schema)


def split_by(df: DataFrame, hot_keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that match ``hot_keys`` and rows that do not, without a shuffle."""
    matched, unmatched = (
        lookup_join(df, F.broadcast(hot_keys), hot_keys.columns, how, match_nulls=True)
        for how in ("semi", "anti")
    )
    return matched, unmatched


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast.

    Spark estimates a small subset of a large table at the full table size. Unless the estimate is
    already small, the data is therefore measured and compared with ``BROADCAST_LIMIT_BYTES``.
    """
    if estimated_bytes(df) <= _get_broadcast_threshold(df):
        return True
    return _measure_bytes(df) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough; otherwise leave it to a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df) else df


def _measure_bytes(df: DataFrame) -> int:
    return df.selectExpr(f"sum({_row_bytes_expr(df)})").first()[0] or 0


def _row_bytes_expr(df: DataFrame) -> str:
    varlen_cols = [
        name
        for name, dtype in df.dtypes
        if dtype in ("string", "binary") or "<" in dtype
    ]
    size_exprs = [f"zeroifnull(octet_length(string(`{name}`)))" for name in varlen_cols]
    return " + ".join([str(_BYTES_PER_FIELD * len(df.columns)), *size_exprs])


def _get_broadcast_threshold(df: DataFrame) -> int:
    setting = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
