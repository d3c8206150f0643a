"""Small synthetic corpora and helpers for the corpus tests."""

import re
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import rows_of

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, plus two that need quoting.
COLLIDING_COLUMNS = (
    "_salt a.b blob_id block content count digest doc draw findings grade group ids kept n_words "
    "node payload pool rank scores size turn verdict version"
).split() + ["two words"]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: Random, num_words: int) -> str:
    """Generate random text in which about a third of the words are stop words."""
    random_words = [
        "".join(rng.choices("aeioubdgklmnrst", k=6)) for _ in range(num_words)
    ]
    return " ".join(
        rng.choice([rng.choice(["the", "of", "and"]), w, w]) for w in random_words
    )


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame, padding short rows with nulls and adding the ``COLLIDING_COLUMNS``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_cols = [
        F.lit("extra").alias(name)
        for name in COLLIDING_COLUMNS
        if name not in arrow_schema.names
    ]
    return spark.createDataFrame(table, schema).select("*", *extra_cols).coalesce(2)


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def make_edge_case_documents() -> list[tuple]:
    """Build documents that cover edge cases.

    Includes nulls in every column; empty, blank, tiny and very long texts; duplicate rows and ids.
    """
    rng = Random(0)
    duplicate_row = (-7, prose(rng, 60), "en", "b", 0)
    return [
        (-1, None, None, None, None),
        (-2, "", "en", "a", 0),
        (-3, " \t\r\n\x0b\x0c", "en", "a", 6),
        (-4, " É x \x1c\x85 \U0001f600 <|endoftext|> é ́Σ\n", "xx", "", 9),
        (-5, prose(rng, 30_000), "en", "b", None),
        (None, prose(rng, 70), "en", None, 1),
        duplicate_row,
        duplicate_row,
        (-7, prose(rng, 55), None, "a", 2),
    ]


def sort_rows(rows) -> list[tuple]:
    """Sort rows in the same order as ``rows_of``, with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_equals_corpus_sql(
    df: DataFrame, sql: str, folder: str, table_name: str
) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/{table_name}.parquet/*.parquet").create_view(
            table_name
        )
        actual = connection.from_arrow(df.limit(0).toArrow())
        expected = connection.sql(sql)
        assert (actual.columns, actual.types) == (expected.columns, expected.types)
        assert rows_of(df) == sort_rows(expected.fetchall())
