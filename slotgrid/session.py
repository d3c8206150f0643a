"""SparkSession builder with defaults tuned for these jobs. Any other session also works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Let AQE split skewed join partitions at runtime, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark reports only average block sizes, which would hide the skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Use a shuffled hash join to avoid sorting when every partition of one side is below this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs run many short plans and streaming queries repeat theirs, so cache generated code and
    # share it across streaming sessions.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "slotgrid", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` override ``DEFAULT_SETTINGS``."""
    conf = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
