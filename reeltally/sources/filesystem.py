"""Hadoop FileSystem helpers for file operations that Spark's readers and writers do not cover."""

import uuid

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory on local disk, HDFS or an object store, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(location)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def absolute(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path).getLength()

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the sorted matches."""
        return sorted(
            status.getPath().toString()
            for status in self._system.globStatus(self._path) or []
        )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str = "") -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def rename(self, destination: str) -> None:
        if not self._system.rename(self._path, self._hadoop_path(destination)):
            raise OSError(f"Could not rename {self._path} to {destination}.")

    def rename_over(self, destination: str) -> None:
        """Rename this file, overwriting `destination`. This is atomic if the file system supports it."""
        hadoop_fs = self._spark._jvm.org.apache.hadoop.fs
        options = self._spark.sparkContext._gateway.new_array(
            hadoop_fs.Options.Rename, 1
        )
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        context = hadoop_fs.FileContext.getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        context.rename(self._path, self._hadoop_path(destination), options)


class NewFolder(StoragePath):
    """A directory created by this object, which must not already exist. Only such directories can be removed."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        if self.exists():
            raise FileExistsError(location)
        self.location = location
        self.make_folder()

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


class TemporaryFolder(NewFolder):
    """A uniquely named directory that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._system.deleteOnExit(self._path)
