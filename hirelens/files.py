"""Utilities for small files on any Hadoop-compatible file system."""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory, accessed with the session's Hadoop configuration and credentials."""

    spark: SparkSession
    uri: str

    def __truediv__(self, child: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{child}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, path = self._resolve()
        return fs.exists(path)

    def is_folder(self) -> bool:
        """Return whether this path is an existing directory."""
        fs, path = self._resolve()
        return fs.exists(path) and fs.getFileStatus(path).isDirectory()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a UTF-8 file with the same guarantees as `create_bytes`."""
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create a file atomically, raising `FileExistsError` if it already exists.

        With concurrent writers, exactly one succeeds on a mounted file system or HDFS. Object stores
        implement rename as a copy, so they only reject the write if the file existed beforehand.
        """
        fs, path = self._resolve()
        _, temp_path = (
            Location(self.spark, path.getParent().toString()) / f".{uuid.uuid4().hex}"
        )._resolve()
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        try:
            if fs.getUri().getScheme() == "file":
                # A local rename would overwrite a concurrent writer's file, whereas a hard link fails.
                os.link(
                    fs.pathToFile(temp_path).getPath(), fs.pathToFile(path).getPath()
                )
            elif fs.exists(path) or not fs.rename(temp_path, path):
                raise FileExistsError(f"{self.uri} exists already")
        finally:
            fs.delete(temp_path, False)

    def qualified(self) -> str:
        """Return the fully qualified URI, valid in sessions with any working directory or default file system."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def scratch_child(self) -> "ScratchFolder":
        """Create a uniquely named subdirectory that is deleted on application exit, if not removed earlier."""
        child = ScratchFolder(self.spark, (self / f"scratch-{uuid.uuid4().hex}").uri)
        fs, path = child._resolve()
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return child

    @contextmanager
    def temporary_child(self) -> Iterator["Location"]:
        """Yield a `scratch_child` directory and delete it when the context exits."""
        child = self.scratch_child()
        try:
            yield child
        finally:
            child.remove()

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class ScratchFolder(Location):
    """A temporary directory created by `Location.scratch_child`. The library deletes no other directories."""

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, path = self._resolve()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)
