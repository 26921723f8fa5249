"""A minimal Hadoop FileSystem wrapper that works on any file system Spark can read."""

from __future__ import annotations

import re
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


class Folder:
    """A folder whose contents are addressed by relative paths."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._reserved: set[str] = set()
        self.path = self._files.makeQualified(hadoop_path).toString()

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or a relative path within it, exists."""
        return self._files.exists(self._child(name))

    def is_folder(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._files.isDirectory(self._child(""))

    def size(self) -> int:
        """Return the total size of the folder's contents in bytes."""
        return self._files.getContentSummary(self._child("")).getLength()

    def modified_at(self, name: str) -> datetime:
        """Return the modification time of a relative path in UTC."""
        milliseconds = self._files.getFileStatus(
            self._child(name)
        ).getModificationTime()
        return datetime.fromtimestamp(milliseconds / 1000, timezone.utc)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        return sorted(map(self._relative, self._matches(pattern)))

    def last_match(self, pattern: str) -> str | None:
        """Return the last glob match in sort order, or None, without fetching the others from the JVM."""
        statuses = self._matches(pattern)
        return self._relative(statuses[-1]) if statuses else None

    def _matches(self, pattern: str):
        """Return the file statuses that match a glob pattern; the file system sorts them by name."""
        escaped_root = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        return (
            self._files.globStatus(self._path_class(f"{escaped_root}/{pattern}")) or []
        )

    def _relative(self, status) -> str:
        return status.getPath().toString()[len(self.path) + 1 :]

    def read_bytes(self, name: str = "") -> bytes:
        """Read a small file in the folder, or the path itself if that is a file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        return self.read_bytes(name).decode()

    def write_once(self, name: str, text: str) -> bool:
        """Write a small file atomically; return False if it already exists."""
        temp_name = self.reserve(f"{name}.draft-")
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.move(temp_name, f"{self.path}/{name}"):
            return True
        self.remove(temp_name)
        return False

    def move(self, name: str, destination: str) -> bool:
        """Move a file or directory to a full path on the same file system; return False if the target exists."""
        target = self._path_class(destination)
        if not self._files.exists(target.getParent()):
            self._files.mkdirs(target.getParent())
        return not self._files.exists(target) and self._files.rename(
            self._child(name), target
        )

    def reserve(self, prefix: str) -> str:
        """Reserve a unique relative path that this instance is allowed to delete later."""
        name = prefix + uuid.uuid4().hex
        self._reserved.add(name)
        return name

    def owns(self, name: str) -> bool:
        """Return whether a relative path is at or under a path reserved by this instance."""
        parts = name.split("/")
        parents = ("/".join(parts[:depth]) for depth in range(1, len(parts) + 1))
        return ".." not in parts and any(parent in self._reserved for parent in parents)

    def remove(self, name: str) -> None:
        """Recursively delete a path owned by this instance. Any other path raises ``PermissionError``."""
        self._files.delete(self._own_child(name), True)

    def remove_at_exit(self, name: str) -> None:
        """Mark a path owned by this instance for deletion when the application exits."""
        self._files.deleteOnExit(self._own_child(name))

    def _own_child(self, name: str):
        if not self.owns(name):
            raise PermissionError(f"{name} in {self.path} wasn't made by this run.")
        return self._child(name)
