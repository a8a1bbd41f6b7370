"""File utilities for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class Folder:
    """A directory on the file system resolved from its path. Methods take names relative to that path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        client = spark.sparkContext._gateway._gateway_client
        self._java_path = JavaClass("org.apache.hadoop.fs.Path", client)
        self._file_util = JavaClass("org.apache.hadoop.fs.FileUtil", client)
        self._array_util = JavaClass("org.apache.commons.lang3.ArrayUtils", client)
        self._files = self._java_path(self.path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._java_path(f"{self.path}/{name}")

    @property
    def is_object_store(self) -> bool:
        return self._files.getUri().getScheme() not in ("file", "hdfs")

    def exists(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def is_folder(self, name: str) -> bool:
        return self._files.getFileStatus(self._at(name)).isDirectory()

    def modified_at(self, name: str) -> int:
        return self._files.getFileStatus(self._at(name)).getModificationTime()

    def children(self, name: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        paths = self._file_util.stat2Paths(self._files.listStatus(self._at(name)))
        if not paths:
            return []
        # Fetch all paths from the JVM as one string, "{a,b,c}", to avoid a slow Py4J call per path.
        separator = f",{paths[0].getParent().toString()}/"
        return sorted(f",{self._array_util.toString(paths)[1:-1]}".split(separator)[1:])

    def make(self, name: str) -> None:
        self._files.mkdirs(self._at(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory. The destination must not exist."""
        if self.exists(new_name) or not self._files.rename(
            self._at(name), self._at(new_name)
        ):
            raise FileExistsError(f"cannot move {name} to {self.path}/{new_name}")

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file. The file must not already exist."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)
