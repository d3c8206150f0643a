"""Broadcast a model of bounded size so that it is sent to each executor only once."""

import pickle
from dataclasses import dataclass
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class _CloudpickleWrapper:
    value: Any

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast ``model`` and its code via cloudpickle, so executors don't need this package."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))
