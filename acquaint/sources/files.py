"""File utilities for any file system configured in Spark: local, HDFS or an object store."""

import re
import uuid

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory accessed through Hadoop's ``FileSystem`` API. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for readers unaware of Spark's default file system."""
        return self._file_system.makeQualified(self._locate("")).toUri().toASCIIString()

    def full_path(self, name: str) -> str:
        """Return an entry's fully qualified path, independent of the working directory."""
        return self._file_system.makeQualified(self._locate(name)).toString()

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._file_system.getContentSummary(self._locate(name)).getLength()

    def exists(self, name: str) -> bool:
        return self._file_system.exists(self._locate(name))

    def is_file(self, name: str) -> bool:
        return self._file_system.getFileStatus(self._locate(name)).isFile()

    def entries(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it doesn't exist."""
        if not self.exists(name):
            return []
        statuses = self._file_system.listStatus(self._locate(name))
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a text file. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._locate(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if self.exists(name) or not self._file_system.rename(
            temp_path, self._locate(name)
        ):
            self._file_system.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Use only for entries the caller created in this run."""
        self._file_system.delete(self._locate(name), True)


def resolve_executor_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified URI to a PyArrow file system and path, for use on executors."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
