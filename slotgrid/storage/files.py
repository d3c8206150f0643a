"""File utilities for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession

from slotgrid.jvm import hadoop_configuration, java_class


class Folder:
    """A directory on HDFS, an object store or a local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._java_path = java_class(spark, "org.apache.hadoop.fs.Path")
        hadoop_path = self._java_path(str(path))
        self._file_system = hadoop_path.getFileSystem(hadoop_configuration(spark))
        self._root = self._file_system.makeQualified(hadoop_path)
        self.path: str = self._root.toString()

    def _child(self, name: str):
        return self._java_path(self._root, name)

    def resolve(self, name: str) -> str:
        """Resolve ``name`` against this directory. Fully qualified paths are returned unchanged."""
        return self._child(name).toString()

    def contains(self, name: str) -> bool:
        return self._file_system.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of this directory's entries."""
        if not self._file_system.exists(self._root):
            return []
        entries = self._file_system.listStatus(self._root)
        return sorted(entry.getPath().getName() for entry in entries)

    def size_bytes(self) -> int:
        """Return the total size of all files in this directory and its subdirectories."""
        return self._file_system.getContentSummary(self._root).getLength()

    def create(self) -> None:
        self._file_system.mkdirs(self._root)

    def create_temporary_child(self, prefix: str) -> str:
        """Create a subdirectory that is deleted on application exit, and return its path."""
        temp_dir = self._child(f"{prefix}-{uuid4().hex}")
        self._file_system.mkdirs(temp_dir)
        self._file_system.deleteOnExit(temp_dir)
        return temp_dir.toString()

    def move(self, source: str, target: str) -> None:
        """Rename an entry in this directory. Raises ``FileExistsError`` if ``target`` exists."""
        if self.contains(target):
            raise FileExistsError(self.resolve(target))
        if not self._file_system.rename(self._child(source), self._child(target)):
            raise OSError(
                f"could not move {self.resolve(source)} to {self.resolve(target)}"
            )

    def read_text(self, name: str) -> str:
        """Read the entire contents of a small UTF-8 file."""
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Fails if ``name`` exists."""
        temp_name = f".draft-{uuid4().hex}"
        stream = self._file_system.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)
