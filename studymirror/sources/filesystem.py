"""File system helpers for any storage accessible to the Spark session."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        """Return the fully qualified path, including its scheme, so it is unambiguous across nodes."""
        return self._path.toString()

    def resolved(self) -> str:
        """Resolve an existing path to its physical location, for readers unaware of Hadoop mounts."""
        return self._fs.resolvePath(self._path).toString()

    def enclosing_folder(self) -> Location:
        """Return this path if it is a folder, or the nearest ancestor folder of a file or glob."""
        path = self._path
        while not self._fs.isDirectory(path):
            path = path.getParent()
        return Location(self._spark, path.toString())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    @contextmanager
    def temporary_child(self) -> Iterator[str]:
        """Yield a temporary path in this folder and delete it recursively on exit."""
        child = Location(self._spark, f"{self}/temporary-{uuid.uuid4().hex}")
        try:
            yield str(child)
        finally:
            self._fs.delete(child._path, True)

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> bool:
        """Create a text file atomically. Returns False if it already exists."""
        temp_path = Location(
            self._spark, f"{self._path.getParent()}/_draft-{uuid.uuid4().hex}"
        )._path
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        created = not self.exists() and self._fs.rename(temp_path, self._path)
        if not created:
            self._fs.delete(temp_path, False)
        return created
