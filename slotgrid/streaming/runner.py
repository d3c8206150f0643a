"""Helpers for reading streaming sources and starting streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotgrid.errors import ConfigurationError
from slotgrid.functions.clock import REFRESH_INTERVAL
from slotgrid.sources.schemas import SCHEMAS
from slotgrid.storage.files import Folder
from slotgrid.storage.table import Table

STATE_PARTITIONS = 8

_STATE_STORES = "org.apache.spark.sql.execution.streaming.state"
HDFS_STATE_STORE = f"{_STATE_STORES}.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_STORE = f"{_STATE_STORES}.RocksDBStateStoreProvider"


def read_parquet_stream(
    spark: SparkSession, folder: str, table: str, **options: str
) -> DataFrame:
    """Read the Parquet files in ``folder`` as a stream, using the declared schema of ``table``.

    ``options`` are passed to Spark's file source; use ``maxBytesPerTrigger`` to limit batch size.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(str(folder))


def empty_batch_like(stream: DataFrame) -> DataFrame:
    """Return an empty static DataFrame with the stream's schema, for initializing output tables."""
    return stream.sparkSession.createDataFrame([], stream.schema).where("false")


@dataclass(frozen=True)
class Batch:
    """A single micro-batch. Spark may reprocess the last batch after a failure."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def notes(self) -> dict[str, str | int]:
        """Metadata to commit with this batch so that ``is_in`` can detect a retry."""
        return {"stream_id": self.stream_id, "batch": self.number}

    def is_in(self, table: Table) -> bool:
        """Return whether this batch has already been committed to ``table``."""
        notes = table.latest().notes
        if notes.get("stream_id", self.stream_id) != self.stream_id:
            raise ConfigurationError(
                f"{table.path} belongs to a stream with another checkpoint"
            )
        return notes.get("batch", -1) >= self.number


@dataclass(frozen=True)
class Runner:
    """Runs a streaming query with a given checkpoint location and trigger interval.

    If ``interval`` is None, the query processes all available data and stops. ``state_partitions``
    is the number of state store partitions for a stateful query. It is fixed in the checkpoint on
    the first start, so choose it based on the expected eventual size of the state.
    """

    checkpoint: str
    interval: str | None = REFRESH_INTERVAL
    state_partitions: int = STATE_PARTITIONS

    def state_table(self, spark: SparkSession, name: str) -> Table:
        """Return an internal state table stored under the checkpoint directory."""
        return Table(spark, f"{self.checkpoint}/tables/{name}")

    def start(
        self,
        stream: DataFrame,
        batch_handler: Callable[[Batch], None],
        *,
        stateful: Callable[[DataFrame], DataFrame] | None = None,
        output_mode: str = "append",
        store: str = HDFS_STATE_STORE,
        even_if_idle: bool = False,
    ) -> StreamingQuery:
        """Start a streaming query that calls ``batch_handler`` for every micro-batch.

        ``stateful`` is an aggregation or deduplication to apply first, and ``store`` is its state
        store provider. With ``even_if_idle``, a batch runs on every start and trigger interval,
        even without new data.
        """
        tick_dir = Folder(stream.sparkSession, f"{self.checkpoint}/ticks")

        def write_tick() -> None:
            if even_if_idle:
                tick_dir.publish_text(uuid4().hex, "\n")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            try:
                if stateful:
                    # Spark commits state only for consumed partitions, so evaluate the whole batch.
                    batch_df.persist().count()
                batch_handler(Batch(batch_df, stream_id, batch_id))
            finally:
                batch_df.unpersist()
            write_tick()

        if even_if_idle:
            write_tick()
            stream = _with_tick_trigger(stream, tick_dir)
        if stateful:
            stream = self._in_own_session(stateful(stream), store)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.option(
            "checkpointLocation", f"{self.checkpoint}/progress"
        ).start()

    def _in_own_session(self, stream: DataFrame, store: str) -> DataFrame:
        """Rebind ``stream`` to an isolated session with its own state store settings.

        These settings are per session, and the caller's session may be running other queries.
        """
        parent_session = stream.sparkSession
        session = stream.sparkSession.newSession()
        for key, value in (
            parent_session.conf.getAll.items() - session.conf.getAll.items()
        ):
            if session.conf.isModifiable(key) or not key.startswith("spark."):
                session.conf.set(key, value)
        session.conf.set("spark.sql.shuffle.partitions", self.state_partitions)
        session.conf.set("spark.sql.streaming.stateStore.providerClass", store)
        stream.createGlobalTempView(view_name := f"stream_{uuid4().hex}")
        try:
            return session.readStream.table(
                f"{parent_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
            )
        finally:
            parent_session.catalog.dropGlobalTempView(view_name)


def _with_tick_trigger(stream: DataFrame, tick_dir: Folder) -> DataFrame:
    """Add a source that triggers a batch when a file arrives in ``tick_dir`` but emits no rows."""
    null_columns = [F.lit(None).cast(column.dataType) for column in stream.schema]
    tick_stream = stream.sparkSession.readStream.text(tick_dir.path)
    return stream.union(tick_stream.where("value != ''").select(*null_columns))
