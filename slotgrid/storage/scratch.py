"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from slotgrid.errors import ConfigurationError
from slotgrid.storage.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ConfigurationError(
            f"set {SHARED_FOLDER_SETTING} to a folder all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="slotgrid-"))
    return sc.getCheckpointDir()


@cache
def _session_folder(spark: SparkSession, shared: str) -> str:
    return Folder(spark, shared).create_temporary_child("slotgrid")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path whose contents are deleted when the application ends."""
    return f"{_session_folder(spark, shared_folder(spark))}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and return a DataFrame that reads it back.

    This truncates the lineage and survives executor loss. Unlike an RDD checkpoint, the copy is
    columnar and has size statistics, which enable pruning and accurate join planning downstream.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
