"""Path utilities for any Hadoop-compatible file system."""

import hashlib
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


def digest(value: object) -> str:
    """Return a short hash of a value composed of lists, tuples, strings and numbers."""
    return hashlib.blake2b(repr(value).encode(), digest_size=8).hexdigest()


@dataclass(frozen=True)
class Folder:
    """A path on local disk, HDFS or an object store; ``folder / name`` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def hadoop(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this path."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        file_system, path = self.hadoop()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        file_system, path = self.hadoop()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def n_bytes(self) -> int:
        """Return the total size in bytes of all files under this path."""
        file_system, path = self.hadoop()
        return file_system.getContentSummary(path).getLength()

    def fingerprint(self) -> str:
        """Hash the path, size and modification time of every file under this path."""
        file_system, path = self.hadoop()
        file_iterator = file_system.listFiles(path, True)
        file_metadata = []
        while file_iterator.hasNext():
            status = file_iterator.next()
            file_metadata.append(
                (
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
        return digest(sorted(file_metadata))

    def write_json(self, name: str, content: dict) -> None:
        """Create a small JSON file atomically by writing a temporary file and renaming it."""
        file_system, target_path = (self / name).hadoop()
        temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if not file_system.rename(temp_path, target_path):
            raise OSError(f"Could not create {name} in {self.path}")

    def read_json(self, name: str) -> dict:
        """Read a JSON file written by ``write_json``."""
        file_system, path = (self / name).hadoop()
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
