"""Directory listing and small-file I/O through the Hadoop FileSystem API."""

import posixpath
import uuid

from pyspark.sql import SparkSession


class FileSystemClient:
    """Client for the file systems configured on a Spark session, addressed by path or URI."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._jvm.org.apache.hadoop.fs.Path

    def is_file(self, path: str) -> bool:
        """Return whether `path` is an existing file."""
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def exists(self, path: str) -> bool:
        """Return whether `path` is an existing file or directory."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return `path` fully qualified with the scheme and authority that Spark would use."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def first_data_file(self, path: str) -> str | None:
        """Return the name of the first non-hidden file found at or below `path`, or None."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return None
        children = fs.listStatusIterator(hadoop_path)
        while children.hasNext():
            child = children.next()
            name = child.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            data_file = (
                name
                if child.isFile()
                else self.first_data_file(child.getPath().toString())
            )
            if data_file:
                return data_file
        return None

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a small file by renaming a temporary one. Fails if `path` exists."""
        fs, hadoop_path = self._locate(path)
        if fs.exists(hadoop_path):
            raise FileExistsError(path)
        temp_path = self._path(
            posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
        )
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, hadoop_path):
            raise OSError(f"could not publish {path}")

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
