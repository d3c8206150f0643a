"""Fixtures for the corpus tests."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame


@pytest.fixture
def store(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Provide a function that writes named Parquet tables to a new folder and returns its path."""

    def write_corpus(**tables: DataFrame) -> str:
        folder = tmp_path_factory.mktemp("corpus")
        for name, df in tables.items():
            df.write.parquet(f"{folder}/{name}.parquet")
        return str(folder)

    return write_corpus
