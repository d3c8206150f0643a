"""Parallel, rate-limited delivery of rows to a remote service.

A sender is any picklable callable that takes one row as a dict. It returns if the service accepted
the row and raises otherwise. Spark retries the tasks of a lost executor, so delivery is
at-least-once: give each row an idempotency key so the receiver can deduplicate, and keep
``spark.speculation`` disabled.
"""

import math
import time
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from slotgrid.operators.ordering import number_rows
from slotgrid.storage.scratch import materialize

Sender = Callable[[dict[str, Any]], None]

# Outcomes recorded in the send log.
SENT = "sent"
BLOCKED = "blocked"
RATE_LIMITED = "rate_limited"
TIMEOUT = "timeout"
FAILED = "failed"

# Maximum retries per row. Only errors that specify a ``retry_after`` delay are retried.
MAX_RETRIES = 3

# A batch holds as many rows as the quota allows in WAVE_SECONDS, capped at MAX_BATCH_ROWS.
WAVE_SECONDS = 60
MAX_BATCH_ROWS = 1_000_000

_RESULT_SCHEMA = pa.schema(
    {
        "call_no": pa.int64(),
        "attempted_at": pa.int64(),
        "outcome": pa.string(),
        "latency_ms": pa.int64(),
        "error": pa.string(),
    }
)


class RecipientBlockedError(Exception):
    """Raised by a sender when the recipient has blocked messages."""

    outcome = BLOCKED


class RateLimitError(Exception):
    """Raised by a sender when rate limited. ``retry_after`` is the requested delay in seconds."""

    outcome = RATE_LIMITED

    def __init__(self, retry_after: float | None = None):
        super().__init__(retry_after)
        self.retry_after = retry_after


def contact_nobody(row: dict[str, Any]) -> None:
    """Accept the row without sending it. This no-op is the default sender."""


@dataclass(frozen=True)
class Quota:
    """A limit of ``requests`` per sliding window of ``seconds``, split evenly over ``lanes`` tasks.

    Each task enforces its own share, so no coordination between executors is needed.
    """

    requests: int
    seconds: float
    lanes: int = 1

    def __post_init__(self) -> None:
        if not 1 <= self.lanes <= self.requests or self.seconds <= 0:
            raise ValueError(
                "a quota needs a positive period and at least one request per lane"
            )

    @property
    def wave_rows(self) -> int:
        """The batch size: the number of rows sent between commits of their outcomes."""
        return min(
            self.requests * math.ceil(WAVE_SECONDS / self.seconds), MAX_BATCH_ROWS
        )


class _RateLimiter:
    """Sliding-window rate limiter that blocks a task while its share of the quota is exhausted."""

    def __init__(self, quota: Quota):
        self._seconds = quota.seconds
        self._finished: deque[float] = deque(maxlen=quota.requests // quota.lanes)
        context = TaskContext.get()
        if context and context.attemptNumber():
            # The previous task attempt may have just exhausted this share, so wait a full window.
            time.sleep(quota.seconds)

    def call(self, func: Callable, arg: Any) -> Any:
        if len(self._finished) == self._finished.maxlen:
            delay = self._finished[0] + self._seconds - time.monotonic()
            if delay > 0:
                time.sleep(delay)
        try:
            return func(arg)
        finally:
            self._finished.append(time.monotonic())


def throttle(func: Callable, quota: Quota | None) -> Callable:
    """Rate-limit ``func`` to one task's share of ``quota``. Call this from within that task."""
    return partial(_RateLimiter(quota).call, func) if quota else func


def deliver(
    df: DataFrame, sender: Sender, keep: Sequence[str], quota: Quota | None = None
) -> DataFrame:
    """Send each row and return one record per attempt. An error affects only its own row.

    Each record has the row's ``keep`` columns, a zero-based ``call_no``, ``attempted_at``,
    ``outcome``, ``latency_ms`` and ``error``. Rows are sent every time the result is evaluated, so
    write it exactly once.
    """
    schema = StructType([*df.select(*keep).schema, *from_arrow_schema(_RESULT_SCHEMA)])
    requests = df.repartition(quota.lanes) if quota else df
    results = requests.mapInArrow(
        partial(_send_all, sender=sender, keep=keep, quota=quota), schema
    )
    local_timestamp = F.timestamp_micros("attempted_at").cast("timestamp_ntz")
    return results.withColumn("attempted_at", local_timestamp)


def deliver_in_batches(
    df: DataFrame, sender: Sender, keep: Sequence[str], quota: Quota | None = None
) -> Iterator[DataFrame]:
    """Split a materialized ``df`` into bounded batches and yield the ``deliver`` result of each.

    Write each result before requesting the next, so a crash loses at most one batch of outcomes.
    """
    batch_size = quota.wave_rows if quota else MAX_BATCH_ROWS
    for batch_index, batch in enumerate(_split_into_batches(df, batch_size)):
        if batch_index and quota:
            # Rate limiter state does not carry over between batches, so wait a full window.
            time.sleep(quota.seconds)
        yield deliver(batch, sender, keep, quota)


def _split_into_batches(df: DataFrame, batch_size: int) -> Iterator[DataFrame]:
    """Yield batches of ``df``. Multiple batches are stored sorted, so each scans only its rows."""
    if df.count() <= batch_size:
        yield df
        return
    numbered, row_count = number_rows(df, [F.xxhash64(*df.columns)], "_line")
    materialized = materialize(numbered)
    row_number = F.col("_line")
    for start in range(1, row_count + 1, batch_size):
        yield materialized.where(
            row_number.between(start, start + batch_size - 1)
        ).drop("_line")


def _send_all(
    batches: Iterator[pa.RecordBatch],
    sender: Sender,
    keep: Sequence[str],
    quota: Quota | None,
) -> Iterator[pa.RecordBatch]:
    send = throttle(sender, quota)
    for batch in batches:
        names, columns = batch.schema.names, [
            _to_python_values(column) for column in batch.columns
        ]
        attempts = [
            _send_with_retries(send, dict(zip(names, values)))
            for values in zip(*columns)
        ]
        per_row = pa.array(attempts, pa.list_(pa.struct(list(_RESULT_SCHEMA))))
        inputs = batch.select(keep).take(per_row.value_parent_indices())
        results = per_row.flatten()
        yield pa.record_batch(
            [*inputs.columns, *results.flatten()], [*keep, *_RESULT_SCHEMA.names]
        )


def _to_python_values(column: pa.Array) -> list:
    """Convert like ``to_pylist``, but several times faster for strings and non-null integers."""
    is_non_null_integer = pa.types.is_integer(column.type) and not column.null_count
    if is_non_null_integer or pa.types.is_string(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def _send_with_retries(send: Sender, row: dict[str, Any]) -> list[tuple]:
    attempts = []
    while True:
        start_ns = time.time_ns()
        outcome = SENT
        error_message = None
        retry_after = None
        try:
            send(row)
        except Exception as error:
            default_outcome = TIMEOUT if isinstance(error, TimeoutError) else FAILED
            outcome, error_message = str(
                getattr(error, "outcome", default_outcome)
            ), repr(error)
            retry_after = getattr(error, "retry_after", None)
        latency_ms = (time.time_ns() - start_ns) // 1_000_000
        attempts.append(
            (len(attempts), start_ns // 1_000, outcome, latency_ms, error_message)
        )
        if len(attempts) > MAX_RETRIES or not isinstance(retry_after, int | float):
            return attempts
        time.sleep(max(retry_after, 0))
