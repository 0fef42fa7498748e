"""Directory listings and small marker files on any file system that Spark can write to."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A local, HDFS or object store directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def child(self, name: str) -> "Folder":
        """Return the named subdirectory, whether or not it exists."""
        return Folder(self.spark, f"{self.path}/{name}")

    def files(self) -> dict[str, int]:
        """Map the name of each top-level file to its size in bytes. Empty if the directory does not exist."""
        return {
            entry.getPath().getName(): entry.getLen()
            for entry in self._entries()
            if entry.isFile()
        }

    def folders(self) -> list[str]:
        """Return the sorted names of the immediate subdirectories."""
        return sorted(
            entry.getPath().getName()
            for entry in self._entries()
            if entry.isDirectory()
        )

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._file_system.exists(self._inside(name))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        with closing(self._file_system.open(self._inside(name))) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def first_line(self, name: str) -> str | None:
        """Return the first line of a UTF-8 file of any size, or None if the file is empty."""
        java_io = self.spark._jvm.java.io
        with closing(self._file_system.open(self._inside(name))) as stream:
            return java_io.BufferedReader(
                java_io.InputStreamReader(stream, "UTF-8")
            ).readLine()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small file atomically. An existing file is never overwritten."""
        temp_path = self._inside(f".draft-{uuid.uuid4().hex}")
        with closing(self._file_system.create(temp_path, False)) as stream:
            stream.write(text.encode("utf-8"))
        if self.has(name) or not self._file_system.rename(
            temp_path, self._inside(name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def join_files(
        self, name: str, header: str, source: "Folder", parts: Iterable[str]
    ) -> None:
        """Write ``header`` to the file ``name``, then append the files ``parts`` by streaming them from ``source``."""
        with closing(self._file_system.create(self._inside(name), True)) as target:
            target.write(header.encode("utf-8"))
            for part in parts:
                with closing(source._file_system.open(source._inside(part))) as stream:
                    stream.transferTo(target)

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, including the file system scheme."""
        return self._file_system.makeQualified(self._location).toUri().toASCIIString()

    def create(self) -> None:
        """Create the directory, which must not already exist."""
        if self._file_system.exists(self._location):
            raise FileExistsError(self.path)
        self._file_system.mkdirs(self._location)

    def create_for_this_application(self) -> None:
        """Create the directory, which must not already exist, and delete it when the Spark application exits."""
        self.create()
        self._file_system.deleteOnExit(self._location)

    @contextmanager
    def temporary_child(self) -> Iterator["Folder"]:
        """Yield a new, randomly named subdirectory and delete it when the context exits."""
        child = self.child(uuid.uuid4().hex)
        child.create()
        try:
            yield child
        finally:
            child._file_system.delete(child._location, True)

    @cached_property
    def _location(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._location.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _inside(self, name: str) -> JavaObject:
        return self._location.suffix(f"/{name}")

    def _entries(self) -> list[JavaObject]:
        return (
            list(self._file_system.listStatus(self._location))
            if self._file_system.exists(self._location)
            else []
        )
