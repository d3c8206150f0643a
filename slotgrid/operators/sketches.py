"""Single-pass approximate aggregations. Only sketches are shuffled, never the input rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotgrid.storage.scratch import materialize

# A frequent-items sketch of N rows with m counters overcounts by at most 3.5 N / m, and omits only
# values with at most twice that many rows.
_ERROR_FACTOR = 7

# Number of groups for merging per-task sketches, so no single task has to merge them all.
_MERGE_GROUPS = 256


def find_heavy_hitters(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return values found in at least a ``min_support`` fraction of the non-null rows.

    All such values are returned with an ``estimate`` of their count, and none below half the
    threshold is. Estimates are off by at most a quarter of the threshold. These bounds are
    deterministic, not probabilistic.
    """
    n_counters = math.ceil(_ERROR_FACTOR * 4 / min_support)
    top_k = F.expr(f"approx_top_k(item, {n_counters}, {n_counters})")
    sketches = materialize(
        df.select(F.col(column).alias("item"))
        .dropna()
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(top_k.alias("frequent"), F.count("*").alias("n_rows"))
    )
    n_rows = sketches.agg(F.sum("n_rows")).first()[0] or 0
    return (
        sketches.select(F.inline("frequent"))
        .groupBy(F.col("item").alias(column))
        .agg(F.sum("count").alias("estimate"))
        .where(F.col("estimate") >= 0.75 * min_support * n_rows)
    )
