"""Read ZIP-packaged web archives, such as WACZ, without extracting them.

A package contains WARC members, stored so that any record can be read by byte range, and CDXJ
indexes of those ranges. Each ZIP directory and each index is read by a single task. The indexes
provide split points within members, so even one huge package is read in parallel by the cluster.

Packages can be on any file system PyArrow can access from the executors: a shared mount, HDFS, S3
or GCS.
"""

import gzip
import io
import json
import re
import zlib
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO, Self

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slotgrid.llm.salting import join_group_aggregates
from slotgrid.llm.warc_records import RESPONSE, REVISIT, read_records
from slotgrid.llm.zip_directory import (
    DEFLATED,
    STORED,
    MalformedArchiveError,
    read_members,
)
from slotgrid.operators.joins import broadcast_if_small, lookup_join
from slotgrid.storage.scratch import materialize

SPAN_BYTES = 8 * 1024 * 1024

_ARCHIVE = r"\.warc(\.gz)?$"
_INDEX = r"\.cdxj?(\.gz)?$"
_BATCH_BYTES = 4 * 1024 * 1024

_MEMBERS_SCHEMA = "package string, member string, method int, start long, size long"
_ENTRIES_SCHEMA = "package string, file string, offset long, size long, url string, payload_digest string"
_RECORDS_SCHEMA = (
    "package string, record_id string, record_type string, url string, date string, "
    "page_id string, refers_to string, payload_digest string, payload_bytes long, payload binary"
)


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and a path within it."""
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


class Packages:
    """A reader for the packages listed in the single-column DataFrame ``paths``.

    Empty input and empty packages produce no rows. A corrupt directory, index or record fails the
    job with a ``MalformedArchiveError`` naming the package; nothing is silently skipped.
    """

    def __init__(self, paths: DataFrame):
        self._paths = paths.toDF("package").dropna().distinct()

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Self:
        """Create a reader for all ``.wacz`` and ``.zip`` files under ``folder``, recursively."""
        reader = spark.read.options(
            pathGlobFilter="*.{wacz,zip}", recursiveFileLookup=True
        )
        return cls(reader.load(str(folder), "binaryFile").select("path"))

    @cached_property
    def members(self) -> DataFrame:
        """One row per ``package`` and ``member``, with its ``method``, ``start`` and ``size``."""
        return materialize(
            _read_distributed(self._paths, _list_members, _MEMBERS_SCHEMA, "package")
        )

    def index(self) -> DataFrame:
        """Return the URL, payload digest and byte range of indexed records in stored members."""
        indexes = self.members.where(F.col("member").rlike(_INDEX))
        entries = _read_distributed(
            indexes, _list_entries, _ENTRIES_SCHEMA, "package", "start"
        )
        stored = self._archives().where(F.col("method") == STORED).drop("size")
        stored = stored.withColumn("file", F.substring_index("member", "/", -1))
        # Spark estimates the size of the entries from the small list of index files, and would
        # broadcast them without the merge hint.
        joined = lookup_join(
            entries.hint("merge"), broadcast_if_small(stored), ["package", "file"]
        )
        return joined.withColumn("start", F.col("start") + F.col("offset")).drop(
            "file", "offset"
        )

    def fetch(self, entries: DataFrame) -> DataFrame:
        """Fetch the ``records`` for the given ``index`` rows, reading only their byte ranges."""
        ranges = entries.select("package", "method", "start", "size")
        return _records(ranges.withColumn("span", F.floor(F.col("start") / SPAN_BYTES)))

    def records(self, span_bytes: int = SPAN_BYTES) -> DataFrame:
        """Read all records from every WARC member, including unindexed records.

        Each row has ``record_id``, ``record_type``, ``url``, ``date``, ``page_id``,
        ``payload_digest``, ``payload_bytes`` and ``payload``. A revisit has no payload, but carries
        the payload size and digest of the record it ``refers_to``. Members are read in splits of
        about ``span_bytes``, each starting at an indexed record. A deflated or unindexed member is
        streamed by a single task.
        """
        keys = ["package", "member"]
        archives = self._archives().selectExpr(
            *keys, "method", "start", "start + size AS end"
        )
        starts = (
            self.index().select(*keys, "start").union(archives.select(*keys, "start"))
        )
        splits = starts.groupBy(
            *keys, F.floor(F.col("start") / span_bytes).alias("span")
        )
        splits = splits.agg(F.min("start").alias("start")).join(
            archives.drop("start"), keys
        )
        end = F.coalesce(
            F.lead("start").over(Window.partitionBy(*keys).orderBy("start")), "end"
        )
        return _records(splits.withColumn("size", end - F.col("start")))

    def _archives(self) -> DataFrame:
        return self.members.where(F.col("member").rlike(_ARCHIVE))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload from a response with the same digest, or null if none matches."""
    records = materialize(records)
    is_revisit = F.col("record_type").eqNullSafe(REVISIT)
    originals = records.where(F.col("record_type") == RESPONSE).select(
        "payload_digest", "payload"
    )
    originals = originals.dropDuplicates(["payload_digest"])
    resolved = join_group_aggregates(
        records.where(is_revisit).drop("payload"),
        "payload_digest",
        spread_by="record_id",
        refine=lambda digests: digests.join(originals, "payload_digest"),
        how="left",
    )
    return records.where(~is_revisit).unionByName(resolved)


def _records(ranges: DataFrame) -> DataFrame:
    records = _read_distributed(
        ranges, _list_records, _RECORDS_SCHEMA, "package", "span"
    )
    id_cols = {name: F.col(name).try_cast("long") for name in ("page_id", "refers_to")}
    return records.withColumns(id_cols)


Reader = Callable[[pa.NativeFile, dict], Iterator[tuple]]


def _read_distributed(
    requests: DataFrame, read: Reader, schema: str, *keys: str
) -> DataFrame:
    """Partition ``requests`` by ``keys`` and call ``read`` on each row with its open package.

    The rows are tiny but expensive to process, so an explicit partition count is used to stop
    adaptive query execution from coalescing the partitions.
    """
    spark = requests.sparkSession
    output_schema = StructType.fromDDL(schema)
    partitioned = requests.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), *keys
    )
    task = partial(
        _read_partition, read=read, row_type=pa.struct(to_arrow_schema(output_schema))
    )
    return partitioned.sortWithinPartitions(*keys).mapInArrow(task, output_schema)


def _read_partition(
    batches: Iterator[pa.RecordBatch], read: Reader, row_type: pa.StructType
) -> Iterator[pa.RecordBatch]:
    requests = (request for batch in batches for request in batch.to_pylist())
    buffer, buffered_bytes = [], 0
    for package, package_requests in groupby(requests, itemgetter("package")):
        file_system, path = resolve_file_system(package)
        with file_system.open_input_file(path) as file:
            try:
                for row in (
                    row for request in package_requests for row in read(file, request)
                ):
                    buffer.append((package, *row))
                    buffered_bytes += 500 + (
                        len(row[-1]) if isinstance(row[-1], bytes) else 0
                    )
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_struct_array(
                            pa.array(buffer, row_type)
                        )
                        buffer, buffered_bytes = [], 0
            except (
                MalformedArchiveError,
                gzip.BadGzipFile,
                zlib.error,
                EOFError,
            ) as error:
                raise MalformedArchiveError(f"{package}: {error}") from error
    if buffer:
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))


def _list_members(file: pa.NativeFile, order: dict) -> Iterator[tuple]:
    return read_members(file)


def _list_entries(file: pa.NativeFile, order: dict) -> Iterator[tuple]:
    """Parse the entries of a CDXJ index.

    Lines without a byte range, such as headers or legacy CDX lines, are skipped. This only reduces
    the number of split points.
    """
    for line in _open_range(file, order):
        _, brace, rest = line.partition(b" {")
        try:
            entry = json.loads(brace + rest) if brace else {}
            if entry.keys() >= {"filename", "offset", "length"}:
                loc = (
                    entry["filename"].split("/")[-1],
                    int(entry["offset"]),
                    int(entry["length"]),
                )
                yield *loc, entry.get("url"), entry.get("digest")
        except ValueError as error:
            raise MalformedArchiveError(f"an index line is damaged: {error}") from error


def _list_records(file: pa.NativeFile, order: dict) -> Iterator[tuple]:
    names = "record-id type target-uri date page-id refers-to-page-id payload-digest".split()
    names = [f"warc-{name}" for name in names]
    for record in read_records(_open_range(file, order)):
        headers, body = record.http_message()
        if record.fields.get("warc-type") == REVISIT:
            length = headers.get("content-length", "")
            yield *map(record.fields.get, names), (
                int(length) if length.isdecimal() else None
            ), None
        else:
            yield *map(record.fields.get, names), len(body), body


def _open_range(file: pa.NativeFile, order: dict) -> BinaryIO:
    """Open a byte range as a stream, decompressing ZIP deflate and gzip as needed."""
    if order["method"] not in (STORED, DEFLATED):
        raise MalformedArchiveError(f"ZIP method {order['method']} is not supported")
    raw = file.get_stream(order["start"], order["size"])
    stream = io.BufferedReader(
        _InflateStream(raw) if order["method"] == DEFLATED else raw, 1 << 18
    )
    if stream.peek(2).startswith(b"\x1f\x8b"):
        return io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 16)
    return stream


class _InflateStream(io.RawIOBase):
    """A readable stream that incrementally decompresses raw deflate data."""

    def __init__(self, deflated: pa.NativeFile):
        self._deflated = deflated
        self._inflater = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._deflated.read(1 << 16)
            data = self._inflater.decompress(compressed, len(buffer))
            if not (compressed or data or self._inflater.eof):
                raise EOFError("a deflated member is cut short")
        buffer[: len(data)] = data
        return len(data)
