"""Model backtests over a directory of Parquet tables. Each logs its model and baseline scores."""

from pyspark.sql import DataFrame, SparkSession

from slotgrid.plans.models.forecast import backtest_forecast
from slotgrid.plans.models.recommendations import backtest_recommendations
from slotgrid.plans.models.response import backtest_response_model
from slotgrid.sources.tables import ParquetSources


def enrollment_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each seminar's daily sign-ups for the last week using only earlier data."""
    sources = ParquetSources(spark, data_dir)
    return backtest_forecast(sources.signups, sources.seminars).report("predicted")


def seminar_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five additional seminars to each user, training on all but the last week."""
    sources = ParquetSources(spark, data_dir)
    return backtest_recommendations(sources.signups, sources.seminars).report("score")


def reminder_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which recipients of the latest campaign sign up after receiving its message."""
    sources = ParquetSources(spark, data_dir)
    return backtest_response_model(sources.send_log, sources.signups).report(
        "probability"
    )
