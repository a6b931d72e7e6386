"""Lightweight metadata operations on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A path on HDFS, an object store or the local disk. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def literal(self) -> str:
        """The path with glob characters escaped, since Spark readers treat paths as globs."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._location)

    def children(self, pattern: str = "*") -> list[str]:
        """List the names of entries matching a glob pattern, in ascending order."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def last_child(self, pattern: str = "*") -> str | None:
        """Return the last name in sort order matching a glob pattern, or None if none match."""
        matches = self._glob(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def modified_at(self) -> float:
        """Return the file's modification time in epoch seconds."""
        return (
            self._file_system.getFileStatus(self._location).getModificationTime() / 1000
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        with closing(self._file_system.open((self / name)._location)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, name: str, text: str) -> bool:
        """Atomically create a small file unless it exists. Return whether it was created."""
        temp_path = (self / f".{uuid.uuid4().hex}.draft")._location
        target = self / name
        with closing(self._file_system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        return not target.exists() and self._file_system.rename(
            temp_path, target._location
        )

    def take_place_of(self, target: Folder) -> None:
        """Move this file to ``target``, overwriting any existing file."""
        if not target.exists():
            self._file_system.mkdirs(target._location.getParent())
            if self._file_system.rename(self._location, target._location):
                return
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        conf = self._file_system.getConf()
        options = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(self._file_system.getUri(), conf)
        context.rename(self._location, target._location, options)

    def make_temporary(self, name: str) -> ManagedFolder:
        """Create a temporary subfolder that is deleted when the application exits."""
        child = ManagedFolder(self.spark, (self / name).path)
        if child.exists():
            raise FileExistsError(child.path)
        self._file_system.mkdirs(child._location)
        self._file_system.deleteOnExit(child._location)
        return child

    def _glob(self, pattern: str):
        return (
            self._file_system.globStatus(self._hadoop_path(f"{self.literal}/{pattern}"))
            or []
        )

    def _hadoop_path(self, path: str):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(path)

    @cached_property
    def _location(self):
        return self._hadoop_path(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


class ManagedFolder(Folder):
    """A folder created by this application. Only managed folders are ever deleted."""

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
