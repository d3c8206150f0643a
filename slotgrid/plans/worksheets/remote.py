"""Rate-limited delivery of report cells and chat messages to remote services.

A spreadsheet sender receives an ``address`` such as ``A1:BF100`` and its ``values`` in row-major
order. A null value leaves the cell unchanged, and an empty string clears it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import zip_longest
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotgrid.errors import DeliveryError
from slotgrid.functions.a1 import range_label
from slotgrid.functions.cells import null_to_empty
from slotgrid.operators.grid import CELL_KEY, to_blocks
from slotgrid.sinks.delivery import SENT, Quota, Sender, deliver_in_batches, throttle
from slotgrid.storage.scratch import materialize
from slotgrid.storage.table import Table

# Maximum number of rows and columns in a single spreadsheet request.
BLOCK_HEIGHT, BLOCK_WIDTH = 100, 100


@dataclass(frozen=True)
class Service:
    """The sender and optional request quota for a remote service."""

    sender: Sender
    quota: Quota | None

    def send(self, requests: DataFrame) -> Iterator[DataFrame]:
        """Yield batches of outcomes for requests with an ``address`` and an ``items`` count."""
        return deliver_in_batches(
            materialize(requests), self.sender, ["address", "items"], self.quota
        )


class SheetClient(Protocol):
    """A picklable spreadsheet client. Its methods raise the same exceptions as a sender."""

    def clear(self, worksheet_id: int) -> None:
        """Remove all cells from the worksheet."""

    def write(
        self, worksheet_id: int, address: str, values: list[list[str | None]]
    ) -> None:
        """Write a range in row-major order; None leaves a cell unchanged."""

    def size(self, worksheet_id: int) -> tuple[int, int]:
        """Return the row and column counts that bound all cells."""

    def read(self, worksheet_id: int, address: str) -> list[list[str | None]]:
        """Read a range in row-major order; missing cells are None, or omitted if trailing."""


def _sheet_requests(cells: DataFrame) -> DataFrame:
    """Group cells into rectangular blocks to minimize the number of requests."""
    return to_blocks(cells, BLOCK_HEIGHT, BLOCK_WIDTH).toDF(
        "address", "items", "values"
    )


def push_to_services(
    messages: DataFrame,
    cells: DataFrame,
    chat: Service,
    sheets: Service,
    receipts: Table,
) -> DataFrame:
    """Send an outbox to ``chat`` and a worksheet to ``sheets``, and return the stored receipts.

    Both services are called concurrently, each from its own tasks.
    """
    chat_results = chat.send(
        messages.selectExpr("*", "string(user_id) AS address", "1L AS items")
    )
    sheet_results = sheets.send(_sheet_requests(cells))
    batch_pairs = zip_longest(
        (batch.selectExpr("'sheets' AS service", "*") for batch in sheet_results),
        (batch.selectExpr("'chat' AS service", "*") for batch in chat_results),
    )
    receipts.append_as_computed(
        a.union(b) if a and b else a or b for a, b in batch_pairs
    )
    return receipts.read()


def mirror_worksheet(cells: DataFrame, sheets: Service, snapshot: Table) -> None:
    """Sync ``cells`` to a remote worksheet, sending only the changes since the last call.

    ``snapshot`` stores the last known remote state. Changed cells are marked as unknown until all
    writes succeed, so the next call resends them after a crash or a ``DeliveryError``.
    The remote worksheet is never read; use ``rewrite_worksheet`` to revert remote edits.
    """
    previous = snapshot.read() if snapshot.exists() else cells.limit(0)
    new_text = null_to_empty(F.col("cell_text"))
    old_text = F.col("shown")
    diff = materialize(
        cells.join(
            previous.withColumnRenamed("cell_text", "shown"), CELL_KEY, "full"
        ).select(
            *CELL_KEY,
            new_text.alias("cell_text"),
            new_text.eqNullSafe(old_text).alias("is_shown"),
        )
    )
    snapshot.replace(
        diff.selectExpr(*CELL_KEY, "if(is_shown, cell_text, NULL) AS cell_text")
    )
    _write_all(diff.where("NOT is_shown"), sheets)
    snapshot.replace(cells)


def rewrite_worksheet(
    cells: DataFrame, worksheet_id: int, client: SheetClient, quota: Quota | None = None
) -> None:
    """Clear a remote worksheet and write ``cells``, discarding stale cells and manual edits.

    The cells are materialized first, so an upstream failure leaves the worksheet unchanged.
    """
    cells = materialize(cells)
    client.clear(worksheet_id)
    write_cells(cells, worksheet_id, client, quota)


def write_cells(
    cells: DataFrame, worksheet_id: int, client: SheetClient, quota: Quota | None = None
) -> None:
    """Upsert ``cells`` into a remote worksheet, leaving all other cells unchanged."""

    def write_block(request: dict) -> None:
        client.write(worksheet_id, request["address"], request["values"])

    _write_all(cells, Service(write_block, quota))


def read_worksheet(
    spark: SparkSession,
    worksheet_id: int,
    client: SheetClient,
    quota: Quota | None = None,
) -> DataFrame:
    """Fetch the current cells of a remote worksheet in parallel, one block per request."""
    height, width = client.size(worksheet_id)
    parallelism = quota.lanes if quota else None
    top, left = F.col("top"), F.col("left")
    start_cols = F.explode(
        F.sequence(F.lit(1), F.lit(max(width, 1)), F.lit(BLOCK_WIDTH))
    )
    origins = (
        spark.range(1, height + 1, BLOCK_HEIGHT, parallelism)
        .select("id", start_cols)
        .toDF("top", "left")
    )
    bottom = F.least(top + BLOCK_HEIGHT - 1, F.lit(height))
    right = F.least(left + BLOCK_WIDTH - 1, F.lit(max(width, 1)))
    blocks = origins.withColumn("address", range_label(top, left, bottom, right))

    def fetch_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = throttle(partial(client.read, worksheet_id), quota)
        for block in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            values = pa.array(
                [read(block["address"][0].as_py())], pa.list_(pa.list_(pa.string()))
            )
            yield block.drop_columns("address").append_column("values", values)

    fetched = blocks.mapInArrow(
        fetch_blocks, "top long, left int, values array<array<string>>"
    )
    rows = fetched.select("top", "left", F.posexplode("values").alias("down", "line"))
    cells = rows.select("*", F.posexplode("line").alias("across", "cell_text")).dropna()
    return materialize(
        cells.selectExpr(
            "top + down AS row_no", "bigint(left + across) AS col_no", "cell_text"
        )
    )


def _write_all(cells: DataFrame, sheets: Service) -> None:
    for batch in sheets.send(_sheet_requests(cells)):
        last_attempt = F.max_by(F.struct("outcome", "error"), "call_no").alias("last")
        final_outcomes = materialize(batch).groupBy("address").agg(last_attempt)
        if failed := final_outcomes.where(F.col("last.outcome") != SENT).first():
            raise DeliveryError(
                f"could not write {failed.address}: {failed.last.error}"
            )
