"""Checks of the keys that a table is assumed to have."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotgrid.operators.joins import all_present, any_of, lookup_join


def flag_unknown(rows: DataFrame, known: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``unknown_<column>`` for each ``{column: its allowed values}``. Null is not unknown.

    Repeats among the allowed values multiply no row.
    """
    for column, values in known.items():
        allowed = values.toDF(column).distinct().withColumn("_found", F.lit(True))
        unknown = F.isnotnull(column) & F.isnull("_found")
        rows = lookup_join(rows, allowed, column, "left").withColumn(
            f"unknown_{column}", unknown
        )
        rows = rows.drop("_found")
    return rows


def audit_key(
    rows: DataFrame,
    key: Sequence[str],
    foreign_keys: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """One row that counts how far ``rows`` break their key and their foreign keys.

    ``repeated_keys`` and ``surplus_rows`` concern the rows with a whole key. ``orphan_rows``
    counts, once each, the rows with a non-null foreign key that matches nothing.
    """
    foreign_keys = foreign_keys or {}
    is_orphan = any_of(F.col(f"unknown_{column}") for column in foreign_keys)
    copies, whole = F.col("copies"), all_present(key)
    # Copies are merged before the lookups, so a hot value enters them once per key at most.
    columns = list(dict.fromkeys([*key, *foreign_keys]))
    merged = rows.groupBy(*columns).agg(F.count("*").alias("copies"))
    per_key = flag_unknown(merged, foreign_keys).withColumn(
        "orphans", F.when(is_orphan, copies)
    )
    if len(columns) > len(key):
        per_key = (
            per_key.groupBy(*key)
            .sum("copies", "orphans")
            .toDF(*key, "copies", "orphans")
        )
    amounts = {
        "n_rows": copies,
        "null_key_rows": F.when(~whole, copies),
        "repeated_keys": F.when(whole & (copies > 1), 1),
        "surplus_rows": F.when(whole, copies - 1),
        "orphan_rows": F.col("orphans"),
    }
    return per_key.agg(
        *[F.zeroifnull(F.sum(each)).alias(name) for name, each in amounts.items()]
    )
