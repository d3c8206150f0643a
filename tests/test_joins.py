"""Check that lookup joins match plain joins and split skewed partitions where plain joins cannot."""

import pytest
from pyspark.sql import functions as F

from slotgrid.operators import joins
from slotgrid.operators.joins import (
    fits_broadcast,
    find_hot_keys,
    lookup_join,
    skew_split_join,
)
from tests.support import get_physical_plan, rows_of, session_settings

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


@pytest.fixture
def facts(spark):
    return spark.sql(
        "VALUES (0, 'a'), (0, 'b'), (2, 'c'), (NULL, 'd') AS facts(key, fact)"
    )


@pytest.fixture
def dimension(spark):
    return spark.sql(
        "VALUES (0, 'x'), (0, 'y'), (3, 'z'), (NULL, 'n') AS dimension(key, label)"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_plain_join(facts, dimension, how):
    expected_df = facts.join(dimension, "key", how)
    assert rows_of(lookup_join(facts, dimension, "key", how)) == rows_of(expected_df)


def test_lookup_join_matches_null_keys_when_enabled(facts, dimension):
    assert (None, "d", "n") in rows_of(
        lookup_join(facts, dimension, "key", match_nulls=True)
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_splits_skew_when_dimension_is_grouped_by_join_key(spark, how):
    join_key = F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("key")
    facts_df = spark.range(0, 60_000, numPartitions=8).select(
        join_key, F.xxhash64("id").alias("payload")
    )
    dimension_df = (
        spark.range(0, 500).groupBy(F.col("id") % 400).count().toDF("key", "count")
    )
    with session_settings(spark, SKEW_JOIN_CONF):
        plain_df = facts_df.join(dimension_df, "key", how)
        lookup_df = lookup_join(facts_df, dimension_df, "key", how)
        assert len(plain_df.collect()) == len(lookup_df.collect())
    assert "skew=true" in get_physical_plan(lookup_df)
    assert "skew=true" not in get_physical_plan(plain_df)


@pytest.fixture
def skewed(spark, monkeypatch):
    """Return a DataFrame of six partitions; in each, a third of the keys are 7 and a third null."""
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 300)
    df = spark.range(0, 3_000, numPartitions=6)
    return df.selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 200 END AS key", "id"
    )


def test_hot_keys_are_detected_by_sampling(skewed):
    assert rows_of(find_hot_keys(skewed, "key")) == [(None,), (7,)]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_split_join_matches_plain_join_without_partition_skew(
    spark, spread_out, skewed, how
):
    labels_df = spark.range(100).selectExpr("id AS key", "string(id) AS label")
    actual_df = skew_split_join(skewed, labels_df, "key", how)
    assert rows_of(actual_df) == rows_of(skewed.join(labels_df, "key", how))
    assert (
        max(
            size
            for _, size in rows_of(actual_df.groupBy(F.spark_partition_id()).count())
        )
        < 400
    )


@pytest.mark.parametrize(
    ("threshold", "limit_bytes", "fits"),
    [("10m", 0, True), ("1", 10_000, True), ("1", 1_000, False), ("-1", 10_000, True)],
    ids=[
        "estimated small",
        "measured small",
        "measured large",
        "no automatic broadcasts",
    ],
)
def test_fits_broadcast_respects_size_limits(
    spark, monkeypatch, threshold, limit_bytes, fits
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit_bytes)
    df = spark.range(3).withColumn("texts", F.array(F.repeat(F.lit("x"), 500)))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert fits_broadcast(df) == fits
