"""Wrappers for Spark JVM calls that have no public PySpark API."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def java_class(spark: SparkSession, name: str):
    """Look up a JVM class by its fully qualified name."""
    return getattr(spark._jvm, name)


def hadoop_configuration(spark: SparkSession):
    """Return the Hadoop configuration used for file system access."""
    return spark._jsc.hadoopConfiguration()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate for ``df`` in bytes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def jdbc_connection(spark: SparkSession, url: str, properties: Mapping[str, str]):
    """Open a JDBC connection through Spark's dialect, so drivers from ``--jars`` are also found."""
    settings = {"url": url, "dbtable": "unused", **properties}
    options = java_class(
        spark, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
    )(java_class(spark, "org.apache.spark.api.python.PythonUtils").toScalaMap(settings))
    dialect = java_class(spark, "org.apache.spark.sql.jdbc.JdbcDialects").get(url)
    return dialect.createConnectionFactory(options).apply(-1)
