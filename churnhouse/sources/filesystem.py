"""List directories and read or write small metadata files on any storage accessible to Spark."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """Metadata for one file in a directory listing."""

    name: str
    size: int
    modified_millis: int


class FileSystem:
    """Wraps the Hadoop file system for ``location``. No delete operation is exposed."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._hadoop.exists(self._path(path))

    def folders_in(self, path: str) -> list[str]:
        """Return the sorted subdirectory names, or an empty list if the directory does not exist."""
        entries = self._hadoop.listStatus(self._path(path)) if self.exists(path) else []
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def files_in(self, path: str) -> list[FileEntry]:
        """List the files in a directory, sorted by name."""
        entries = (
            entry
            for entry in self._hadoop.listStatus(self._path(path))
            if entry.isFile()
        )
        return sorted(
            FileEntry(
                entry.getPath().getName(), entry.getLen(), entry.getModificationTime()
            )
            for entry in entries
        )

    def move_files(self, source_dir: str, target_dir: str) -> None:
        """Move files from ``source_dir`` to ``target_dir`` one at a time, never overwriting an existing file."""
        self._hadoop.mkdirs(self._path(target_dir))
        for entry in self._hadoop.listStatus(self._path(source_dir)):
            target_path = self._path(target_dir, entry.getPath().getName())
            if self._hadoop.exists(target_path) or not self._hadoop.rename(
                entry.getPath(), target_path
            ):
                raise OSError(f"Could not move {entry.getPath()} to {target_dir}")

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file."""
        self.create_bytes(path, text.encode())

    def create_bytes(self, path: str, content: bytes) -> None:
        """Create a small file atomically, so readers never see a partial write."""
        temp_path = self._path(f"{path}.draft")
        stream = self._hadoop.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._hadoop.rename(temp_path, self._path(path)):
            raise OSError(f"Could not create {path}")
