"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._file_system.getFileStatus(self._path).getLen()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )

    def summary(self) -> tuple[int, ...]:
        """Return file count, total size and modification time to detect added or replaced files."""
        if not self.exists():
            return ()
        content_summary = self._file_system.getContentSummary(self._path)
        modification_time = self._file_system.getFileStatus(
            self._path
        ).getModificationTime()
        return (
            content_summary.getFileCount(),
            content_summary.getLength(),
            modification_time,
        )

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def move_to(self, target: Location) -> None:
        """Move this directory to ``target``, which must not already exist."""
        self._file_system.mkdirs(target._path.getParent())
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def touch(self) -> None:
        """Create an empty file at this path."""
        self._file_system.createNewFile(self._path)

    def write_text(self, text: str) -> None:
        """Write ``text`` to this path as UTF-8. The file must not already exist."""
        with closing(self._file_system.create(self._path, False)) as stream:
            stream.write(text.encode())


class ScratchFolder(Location):
    """A uniquely named temporary directory created by the current run.

    These are the only directories the library deletes.
    """

    @classmethod
    def within(cls, parent: Location) -> ScratchFolder:
        return cls(parent.spark, f"{parent.path}/scratch-{uuid.uuid4().hex}")

    @classmethod
    def of_checkpoint(cls, df: DataFrame) -> ScratchFolder:
        """Return the directory that ``DataFrame.checkpoint`` just created for ``df``."""
        checkpoint_path = df._jdf.queryExecution().logical().rdd().getCheckpointFile()
        return cls(df.sparkSession, checkpoint_path.get())

    def remove(self) -> None:
        self._file_system.delete(self._path, True)
