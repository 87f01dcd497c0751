"""Read and write small text files through the Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._to_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.path = self._system.makeQualified(self._to_path(path)).toString()

    def _locate(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._system.exists(self._locate(name))

    def read(self, name: str) -> str | None:
        """Return the file's contents, or None if it does not exist."""
        if not self.has(name):
            return None
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a file atomically. Raise ``FileExistsError`` instead of overwriting an existing one."""
        temp_path = self._locate(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._locate(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name}")
