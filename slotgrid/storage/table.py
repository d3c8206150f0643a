"""Parquet tables with atomic commits.

``mode("overwrite")`` deletes before it writes, so a failed job leaves readers with no data. Here
each write goes to a new folder, and a small versioned commit file then lists the folders that make
up the table. Data is never deleted or modified in place, so a job can read the table it is
overwriting, and a restart needs no cleanup.
"""

import json
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from slotgrid.errors import ConcurrentWriteError, MissingTableError
from slotgrid.storage.files import Folder
from slotgrid.storage.scratch import scratch_path

# With this writer option, a task's files become visible as soon as that task succeeds.
_COMMIT_EACH_TASK = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}

_PART = "part"


@dataclass(frozen=True)
class Commit:
    """A versioned table snapshot. ``notes`` holds writer metadata for recovery after a restart."""

    version: int = 0
    schema: dict[str, Any] | None = None
    folders: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)


class Table:
    """A versioned Parquet table that supports concurrent readers and a single writer."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = Folder(spark, path)
        self._commits = Folder(spark, f"{path}/commits")

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> Self:
        """Create a temporary table in shared storage that is deleted when the application ends."""
        return cls(spark, scratch_path(spark, prefix))

    @property
    def path(self) -> str:
        return self._root.path

    def latest(self) -> Commit:
        """Return the latest commit, or an empty version 0 if the table has no commits."""
        version, stride = 0, 1
        while stride:
            if self._commits.contains(_commit_file(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if not version:
            return Commit()
        return Commit(**json.loads(self._commits.read_text(_commit_file(version))))

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._commits.contains(_commit_file(1))

    def folders(self) -> list[str]:
        """Return the Parquet folders in the current snapshot, oldest first."""
        return [self._root.resolve(folder) for folder in self.latest().folders]

    def size_bytes(self) -> int:
        """Return the size on disk of the current snapshot."""
        return sum(Folder(self.spark, folder).size_bytes() for folder in self.folders())

    def unused_folders(self) -> list[str]:
        """List folders from old snapshots and failed or in-progress writes, for a retention job."""
        data_dir = Folder(self.spark, self._root.resolve("data"))
        return sorted(
            {data_dir.resolve(name) for name in data_dir.names()} - set(self.folders())
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        return self._read(self.latest())

    def has_parts(self) -> bool:
        """Return whether the table contains any partition written by ``replace_parts``."""
        return any(
            _parse_part_number(folder) is not None for folder in self.latest().folders
        )

    def read_parts(self, partitions: Collection[int]) -> DataFrame:
        """Read the given partitions of a table written by ``replace_parts``."""
        commit = self.latest()
        folders = [
            folder
            for folder in commit.folders
            if _parse_part_number(folder) in partitions
        ]
        return self._read(Commit(commit.version, commit.schema, folders))

    def start_from(self, parquet_path: str, schema: StructType) -> Self:
        """Initialize from existing Parquet data without copying it. No-op if the table exists."""
        if not self.exists():
            self._commit(Commit(), schema, [Folder(self.spark, parquet_path).path], {})
        return self

    def replace(
        self, df: DataFrame, partition_by: Sequence[str] = (), **notes: Any
    ) -> None:
        """Overwrite the table with ``df``. A partitioned table cannot be appended to afterwards."""
        base = self.latest()
        self._commit(base, df.schema, [self._write(df, partition_by)], notes)

    def replace_in_turn(self, dfs: Sequence[DataFrame]) -> None:
        """Overwrite the table with ``dfs``, writing them sequentially and committing once."""
        base = self.latest()
        self._commit(base, dfs[0].schema, [self._write(df) for df in dfs], {})

    def replace_parts(
        self,
        df: DataFrame,
        partition_expr: Column,
        partitions: Collection[int],
        **notes: Any,
    ) -> None:
        """Overwrite only the given ``partitions`` with ``df``, split by ``partition_expr``."""
        base = self.latest()
        folder = self._write(
            df.withColumn(_PART, partition_expr).hint("rebalance", _PART), [_PART]
        )
        names = Folder(self.spark, self._root.resolve(folder)).names()
        written = [f"{folder}/{name}" for name in names if name.startswith(f"{_PART}=")]
        retained = [
            path for path in base.folders if _parse_part_number(path) not in partitions
        ]
        self._commit(base, df.schema, retained + written or [folder], notes)

    def update(self, transform: Callable[[DataFrame], DataFrame], **notes: Any) -> None:
        """Overwrite the table with the result of applying ``transform`` to the current snapshot."""
        base = self.latest()
        df = transform(self._read(base))
        self._commit(base, df.schema, [self._write(df)], notes)

    def append(self, df: DataFrame, **notes: Any) -> None:
        """Append ``df`` atomically. A failed write adds no rows."""
        base = self.latest()
        _require_compatible_schema(base, df.schema)
        self._commit(base, df.schema, [*base.folders, self._write(df)], notes)

    def append_as_computed(self, batches: Iterable[DataFrame], **notes: Any) -> None:
        """Append ``batches`` sequentially, committing each task's output as soon as it succeeds.

        This is not atomic: completed output is kept if the job fails. Use it to log side effects,
        where a partial log is better than none.
        """
        base, folder = self.latest(), _new_data_folder()
        target = Folder(self.spark, self._root.resolve(folder))
        for batch_index, df in enumerate(batches):
            if not batch_index:
                _require_compatible_schema(base, df.schema)
                target.create()
                self._commit(base, df.schema, [*base.folders, folder], notes)
            df.write.mode("append").options(**_COMMIT_EACH_TASK).parquet(target.path)

    def compact(
        self, last_n: int, merge: Callable[[DataFrame], DataFrame], **notes: Any
    ) -> None:
        """Compact the ``last_n`` most recent folders into one, applying ``merge`` to their rows."""
        base = self.latest()
        df = merge(
            self._read(Commit(base.version, base.schema, base.folders[-last_n:]))
        )
        self._commit(base, df.schema, [*base.folders[:-last_n], self._write(df)], notes)

    def _read(self, commit: Commit) -> DataFrame:
        if commit.schema is None:
            raise MissingTableError(f"nothing has been committed to {self.path}")
        paths = [self._root.resolve(folder) for folder in commit.folders]
        return self.spark.read.schema(StructType.fromJson(commit.schema)).parquet(
            *paths
        )

    def _write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        folder = _new_data_folder()
        df.write.parquet(
            self._root.resolve(folder), partitionBy=list(partition_by) or None
        )
        return folder

    def _commit(
        self, base: Commit, schema: StructType, folders: list[str], notes: dict
    ) -> None:
        commit = Commit(base.version + 1, schema.jsonValue(), folders, notes)
        try:
            self._commits.publish_text(
                _commit_file(commit.version), json.dumps(asdict(commit))
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.path} changed during this write"
            ) from error


def _commit_file(version: int) -> str:
    return f"{version:012d}.json"


def _parse_part_number(folder: str) -> int | None:
    _, separator, partition_id = folder.rpartition(f"/{_PART}=")
    return int(partition_id) if separator else None


def _new_data_folder() -> str:
    return f"data/{uuid4().hex}"


def _require_compatible_schema(base: Commit, schema: StructType) -> None:
    """Allow added columns, but reject dropped or retyped ones, which would hide stored values."""
    if base.schema is None:
        return
    existing_columns = {
        column.simpleString() for column in StructType.fromJson(base.schema)
    }
    missing_columns = existing_columns - {column.simpleString() for column in schema}
    if missing_columns:
        raise ValueError(
            f"the appended rows lack the table's columns {sorted(missing_columns)}"
        )
