"""Evaluation of a model or optimiser against a simple baseline."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationResult:
    """Result rows with one evaluation metric. A score is None if it cannot be computed from the data."""

    rows: DataFrame
    metric: str
    achieved: float | None
    baseline: float | None

    def report(self, column: str) -> DataFrame:
        """Log both scores and return the rows with the scores in the metadata of ``column``.

        Parquet preserves column metadata, so the evaluation is stored with the predictions.
        """
        _log.info(
            "%s: %s, against %s for the baseline",
            self.metric,
            self.achieved,
            self.baseline,
        )
        summary = {
            "metric": self.metric,
            "achieved": self.achieved,
            "baseline": self.baseline,
        }
        metadata = {name: value for name, value in summary.items() if value is not None}
        return self.rows.withMetadata(column, metadata)
