"""Directory listing and small text file I/O on any file system that Spark supports."""

import re
import uuid

from pyarrow import fs
from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def url(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it."""
        return self._fs.makeQualified(self._at("")).toString().rstrip("/")

    def has(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def has_file(self, name: str) -> bool:
        return self._fs.isFile(self._at(name))

    def names_in(self, name: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.has(name):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._at(name))
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._at(name)):
            raise FileExistsError(self / name)

    def _at(self, name: str):
        return self._new_path(self / name)


def arrow_file_system(url: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a :meth:`Folder.url`, for use on executors."""
    if url.startswith("file:"):
        return fs.LocalFileSystem(), url.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", url))
