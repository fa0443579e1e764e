"""Path operations and small JSON files on any file system that Spark is configured for."""

import copy
import json
import uuid
from typing import Any
from urllib.parse import quote

from pyspark.sql import SparkSession


class StoragePath:
    """A local, HDFS or object-store path, for file and metadata operations. Spark does data I/O."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self.hadoop_path = self._new_path(path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, relative_path: str) -> "StoragePath":
        child = copy.copy(self)
        child.hadoop_path = self._new_path(self.hadoop_path, relative_path)
        return child

    def full_name(self) -> str:
        """Return the normalized, fully qualified path, including scheme and host."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def arrow_uri(self) -> str:
        """Return an Arrow-compatible URI, for tasks that access files directly."""
        return quote(self.full_name(), safe=":/@").replace("s3a://", "s3://", 1)

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def is_file(self) -> bool:
        return self.file_system.isFile(self.hadoop_path)

    def holds(self, relative_path: str) -> bool:
        """Return whether ``relative_path`` exists under this directory."""
        return (self / relative_path).exists()

    def names(self) -> list[str]:
        """List the names of direct children. A missing directory gives an empty list."""
        statuses = (
            self.file_system.listStatus(self.hadoop_path) if self.exists() else ()
        )
        return [status.getPath().getName() for status in statuses]

    def folder_values(self, column: str) -> list[str]:
        """Return the partition values of the immediate ``column=value`` subdirectories."""
        parts = (name.partition("=") for name in self.names())
        return [value for name, _, value in parts if name == column]

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def move_to(self, target: "StoragePath") -> None:
        """Rename this file or directory. An existing target is never overwritten."""
        parent_dir = target.hadoop_path.getParent()
        if not self.file_system.exists(parent_dir):
            self.file_system.mkdirs(parent_dir)
        if target.exists() or not self.file_system.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise FileExistsError(
                f"Another job has written {target.full_name()} meanwhile."
            )

    def read_record(self) -> Any:
        """Read and parse this file as JSON."""
        stream = self.file_system.open(self.hadoop_path)
        try:
            text = getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()
        return json.loads(text)

    def write_record(self, value: Any) -> None:
        """Atomically write a new JSON file."""
        temp_path = self / f"../.draft-{uuid.uuid4().hex}"
        stream = self.file_system.create(temp_path.hadoop_path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        temp_path.move_to(self)
