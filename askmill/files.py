"""Helpers for small marker files and directory listings on any file system that Spark supports."""

import json

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the session's Hadoop FileSystem API. Not used for table data."""

    def __init__(self, spark: SparkSession):
        self._path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self.locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file or directory tree, or 0 if the path does not exist."""
        fs, hadoop_path = self.locate(path)
        return (
            fs.getContentSummary(hadoop_path).getLength()
            if fs.exists(hadoop_path)
            else 0
        )

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self.locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def read_text(self, path: str) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        fs, hadoop_path = self.locate(path)
        if not fs.exists(hadoop_path):
            return ""
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_json(self, path: str) -> dict:
        """Read a small JSON file, returning an empty dict if it is missing or invalid (e.g. partially written)."""
        try:
            return json.loads(self.read_text(path))
        except json.JSONDecodeError:
            return {}

    def write_text(self, path: str, text: str = "") -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create or overwrite a small file, creating parent directories as needed."""
        fs, hadoop_path = self.locate(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def locate(self, path: str) -> tuple:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
