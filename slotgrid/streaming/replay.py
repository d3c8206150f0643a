"""Replay stored tables through a streaming job to backfill its output or test restart recovery."""

from collections.abc import Callable

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotgrid.sources.tables import ParquetSources
from slotgrid.storage.files import Folder
from slotgrid.storage.scratch import scratch_path
from slotgrid.streaming.runner import Runner, read_parquet_stream

NUM_REPLAY_BATCHES = 3


def replay(
    sources: ParquetSources,
    tables: list[str],
    start_query: Callable[..., StreamingQuery],
    num_batches: int = NUM_REPLAY_BATCHES,
) -> None:
    """Replay every row of ``tables`` once, unchanged, split randomly into ``num_batches`` batches.

    ``start_query`` takes one stream per table and a ``runner``. For each batch, the query restarts
    from its checkpoint and stops once it has processed all available data.
    """
    spark = sources.spark
    work_dir = Folder(spark, scratch_path(spark, "replay"))
    for table in tables:
        batched_df = sources.read(table).withColumn(
            "delivery", F.floor(F.rand(0) * num_batches)
        )
        batched_df.write.partitionBy("delivery").parquet(
            work_dir.resolve(f"held/{table}")
        )
        Folder(spark, work_dir.resolve(f"inbox/{table}")).create()

    streams = [
        read_parquet_stream(spark, work_dir.resolve(f"inbox/{table}"), table)
        for table in tables
    ]
    for batch_index in range(num_batches):
        for table in tables:
            partition_path = f"{table}/delivery={batch_index}"
            if work_dir.contains(f"held/{partition_path}"):
                work_dir.move(f"held/{partition_path}", f"inbox/{partition_path}")
        start_query(
            *streams, runner=Runner(work_dir.resolve("checkpoint"), None)
        ).awaitTermination()
