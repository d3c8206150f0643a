"""Arrow batching helper for the few operators that run NumPy inside tasks."""

from collections.abc import Iterable, Iterator

import pyarrow as pa

CHUNK_BYTES = 32 * 1024 * 1024


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.Table]:
    """Combine a task's Arrow batches into non-empty tables of about ``size`` bytes.

    Larger chunks allow more map-side aggregation before the shuffle; the limit bounds memory use.
    """
    buffer, buffered_bytes = [], 0
    for batch in batches:
        if batch.num_rows:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
        if buffered_bytes >= size:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
