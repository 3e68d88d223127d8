"""Helpers for folders and small files on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk, using Spark's path resolution."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self, subfolder: str = "") -> list[str]:
        """List the entries that Spark does not treat as hidden; empty if the folder is missing."""
        if not self.has(subfolder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._at(subfolder))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def move(self, name: str, destination: "Folder") -> None:
        """Move ``name``, if it exists, into ``destination``, which must not already contain it."""
        if not self.has(name):
            return
        target = destination._at(name)
        self._files.mkdirs(target.getParent())
        if destination.has(name) or not self._files.rename(self._at(name), target):
            raise OSError(f"cannot move {self.path}/{name} to {destination.path}")

    def create(self) -> str:
        """Create the folder if it is missing and return its fully qualified URI."""
        self._files.mkdirs(self._at(""))
        return self._files.makeQualified(self._at("")).toUri().toASCIIString()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        target = self._at(name)
        temp_path = self._hadoop_path(target.getParent(), f"_draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(f"{self.path}/{name}")

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A new, uniquely named subfolder of ``parent`` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/work-{uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._at(""))
        self._issued: set[str] = set()

    def new_path(self, label: str) -> str:
        path = f"{self.path}/{label}-{uuid4().hex}"
        self._issued.add(path)
        return path

    def discard(self, path: str) -> None:
        """Delete a path returned by :meth:`new_path`. Any other path raises ``KeyError``."""
        self._issued.remove(path)
        self._files.delete(self._hadoop_path(path), True)
