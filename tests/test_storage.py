"""Test that table writes are atomic and scratch data is written to the shared folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from slotgrid.errors import ConcurrentWriteError, ConfigurationError, MissingTableError
from slotgrid.storage.scratch import materialize, shared_folder
from slotgrid.storage.table import Table
from tests.support import rows_of


def create_failing_dataframe(spark, bad_id):
    value = F.when(F.col("id") == bad_id, F.raise_error("lost on the way")).otherwise(
        F.col("id")
    )
    return spark.range(0, 8, numPartitions=8).select(value.alias("id"))


def test_reading_missing_table_raises(new_table):
    table = new_table()
    assert not table.exists()
    with pytest.raises(MissingTableError):
        table.read()


def test_replace_append_and_update(spark, new_table):
    table = new_table()
    table.append(spark.range(5))
    table.replace(spark.range(2))
    table.append(spark.range(1))
    table.update(lambda df: df.selectExpr("id + 10 AS id"))
    assert rows_of(Table(spark, table.path).read()) == [(10,), (10,), (11,)]
    assert table.latest().version == 4


def test_reads_have_snapshot_isolation(spark, new_table):
    table = new_table()
    table.replace(spark.range(1))
    snapshot_df = table.read()
    table.replace(spark.range(3))
    assert (snapshot_df.count(), table.read().count()) == (1, 3)


@pytest.mark.parametrize("write", [Table.replace, Table.append])
def test_failed_write_leaves_table_unchanged_and_writable(spark, new_table, write):
    table = new_table()
    table.replace(spark.range(100, 101))
    with pytest.raises(Exception, match="lost on the way"):
        write(table, create_failing_dataframe(spark, 7))
    assert rows_of(table.read()) == [(100,)]
    table.append(spark.range(1))
    assert rows_of(table.read()) == [(0,), (100,)]


def test_update_fails_on_concurrent_commit(spark, new_table):
    table = new_table()
    table.replace(spark.range(1))

    def simulate_concurrent_write(df):
        Table(spark, table.path).replace(spark.range(5, 6))
        return df

    with pytest.raises(ConcurrentWriteError):
        table.update(simulate_concurrent_write)
    assert rows_of(table.read()) == [(5,)]


def test_append_allows_new_columns_and_rejects_missing_columns(spark, new_table):
    table = new_table()
    table.replace(spark.range(1))
    table.append(spark.range(1, 2).withColumn("note", F.lit("new")))
    assert rows_of(table.read()) == [(0, None), (1, "new")]
    with pytest.raises(ValueError, match="note"):
        table.append(spark.range(1))


def test_updating_working_copy_leaves_source_unchanged(spark, make_sources):
    sources = make_sources(counselors=[(1, "Vera")])
    copy = sources.working_copy("counselors")
    assert rows_of(copy.read()) == [(1, "Vera")]
    copy.update(lambda df: df.limit(0))
    assert (copy.read().count(), sources.counselors.count()) == (0, 1)
    assert copy.unused_folders() == []


def test_superseded_folders_are_listed_but_not_deleted(spark, new_table):
    table = new_table()
    table.replace(spark.range(1))
    old_folders = table.folders()
    table.replace(spark.range(2))
    assert table.unused_folders() == old_folders
    assert spark.read.parquet(*old_folders).count() == 1


def test_materialize_writes_to_shared_folder(spark):
    shared_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(shared_uri) for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
