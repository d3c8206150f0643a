"""Helpers for building inputs and comparing results."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slotgrid.sources.schemas import SCHEMAS


def write_rows(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Write source table rows to a Parquet file, filling missing trailing columns with null."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **rows_by_table: Sequence[tuple]) -> str:
    """Write every source table to ``folder``. Tables with no rows provided are written empty."""
    assert set(rows_by_table) <= set(SCHEMAS)
    for table_name in SCHEMAS:
        write_rows(
            folder / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, ()),
        )
    return str(folder)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    return _to_tuples(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def rows_of(frame: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sorted(_to_tuples(frame.toArrow()), key=_sort_key)


def _sort_key(value: Any) -> tuple:
    if isinstance(value, tuple | list):
        return (1, [_sort_key(item) for item in value])
    return (0,) if value is None else (1, value)


def cells_to_grid(cells_df: DataFrame) -> list[list[str | None]]:
    """Convert worksheet cells to a list of rows, with None for missing cells."""
    cells = rows_of(cells_df.select("row_no", "col_no", "cell_text"))
    texts = {(row, col): text for row, col, text in cells}
    assert len(texts) == len(cells), "a position is held twice"
    height, width = (max(axis) for axis in zip(*texts))
    return [
        [texts.get((row + 1, col + 1)) for col in range(width)] for row in range(height)
    ]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view registered for each source table."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection


def assert_equals_sql(frame: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows, including duplicates, match the DuckDB query result."""

    def normalize(value: Any) -> Any:
        if isinstance(value, tuple | list):
            return tuple(normalize(item) for item in value)
        return f"{value:.11g}" if isinstance(value, float) else value

    with connect_duckdb(data_dir) as connection:
        actual = connection.from_arrow(frame.toArrow())
        expected = connection.sql(sql)
        assert (actual.columns, actual.types) == (expected.columns, expected.types)
        assert Counter(normalize(actual.fetchall())) == Counter(
            normalize(expected.fetchall())
        )


def get_physical_plan(frame: DataFrame) -> str:
    """Return the formatted physical plan, which is final if the DataFrame has been collected."""
    with redirect_stdout(StringIO()) as output:
        frame.explain("formatted")
    return output.getvalue()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for each Spark stage run in the block."""
    sc, stages = spark.sparkContext._jsc.sc(), []
    first_stage_id = int(sc.dagScheduler().nextStageId())
    yield stages
    sc.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, int(sc.dagScheduler().nextStageId()))
    stages.extend(sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids)


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame via Arrow to avoid Python worker tasks. Requires at least one row."""
    columns = dict(zip(StructType.fromDDL(schema).names, zip(*rows)))
    return spark.createDataFrame(pa.table(columns), schema)


def assert_valid_maximal_assignment(
    assignments: Sequence[tuple], places: set, busy_times: set
) -> None:
    """Assert that ``(person, pool, time or None)`` rows form a conflict-free maximal assignment.

    ``places`` holds the available ``(pool, time)`` slots and ``busy_times`` holds the
    unavailable ``(person, time)`` pairs.
    """
    assigned_slots = [(pool, time) for _, pool, time in assignments if time is not None]
    bookings = [(person, time) for person, _, time in assignments if time is not None]
    assert (
        len(set(assigned_slots)) == len(assigned_slots)
        and set(assigned_slots) <= places
    )
    assert len(set(bookings)) == len(bookings) and not set(bookings) & busy_times
    free_slots = places - set(assigned_slots)
    unavailable = busy_times | set(bookings)
    for person, pool, time in assignments:
        if time is None:
            assert all(
                (person, slot_time) in unavailable
                for slot_pool, slot_time in free_slots
                if slot_pool == pool
            )
