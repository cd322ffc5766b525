"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store. ``name`` arguments are relative paths."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._hadoop_path = self._hadoop.Path
        root = self._hadoop_path(str(location))
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location = self._files.makeQualified(root).toString()

    def _path(self, name: str):
        return self._hadoop_path(f"{self.location}/{name}")

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder exists."""
        return self._files.exists(self._path(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it doesn't exist."""
        if not self.has(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._path(name))
        )

    def count(self, name: str, pattern: str) -> int:
        """Count the entries in a subfolder that match a glob pattern such as ``*.csv``."""
        return len(
            self._files.listStatus(self._path(name), self._hadoop.GlobFilter(pattern))
        )

    def stamp(self, name: str) -> list[tuple[str, int, int]]:
        """Return the path, byte size and modification time of each data file at or under ``name``.

        Folders and hidden files are excluded because their times can change when the data does not.
        """
        file_stats = []
        listing = self._files.listFiles(self._path(name), True)
        while listing.hasNext():
            status = listing.next()
            path = status.getPath().toString()
            if not re.search("/[._]", path.removeprefix(self.location)):
                file_stats.append((path, status.getLen(), status.getModificationTime()))
        return sorted(file_stats)

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` if it already exists."""
        target_path = self._path(name)
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.partial")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, target_path):
            raise FileExistsError(
                f"{self.location}/{name} was created by another writer"
            )
