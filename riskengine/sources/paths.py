"""Paths on any file system that Spark can access: HDFS, an object store or the local disk."""

from dataclasses import dataclass, field
from functools import cache, cached_property

from pyspark.sql import SparkSession

COMPLETE_MARKER = "_SUCCESS"


@cache
def _get_path_class(jvm):
    """Return the Hadoop `Path` class. Cached because the lookup is slower than most path operations."""
    return jvm.org.apache.hadoop.fs.Path


@dataclass(frozen=True)
class SharedPath:
    """A minimal `pathlib`-style wrapper around the Hadoop FileSystem API, for listings and marker files."""

    spark: SparkSession = field(repr=False, compare=False)
    uri: str

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.uri

    @cached_property
    def _path(self):
        return _get_path_class(self.spark._jvm)(self.uri)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute(self) -> "SharedPath":
        return SharedPath(self.spark, self._fs.makeQualified(self._path).toString())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def _visible_entries(self) -> dict:
        entries = self._fs.listStatus(self._path) if self.exists() else []
        entries_by_name = {entry.getPath().getName(): entry for entry in entries}
        return {
            name: entries_by_name[name]
            for name in sorted(entries_by_name)
            if not name.startswith(("_", "."))
        }

    def names(self) -> list[str]:
        """Return sorted entry names, excluding markers and hidden files. Empty if the directory is missing."""
        return list(self._visible_entries())

    def file_sizes(self) -> dict[str, int]:
        """Return the size in bytes of each data file in this directory (non-recursive)."""
        entries = self._visible_entries()
        return {
            name: entry.getLen() for name, entry in entries.items() if entry.isFile()
        }

    def data_files(self) -> tuple[int, int]:
        """Return the count and total size in bytes of the data files under this directory (recursive)."""
        total_files, total_bytes = 0, 0
        for name, entry in self._visible_entries().items():
            num_files, num_bytes = (
                (1, entry.getLen()) if entry.isFile() else (self / name).data_files()
            )
            total_files = total_files + num_files
            total_bytes = total_bytes + num_bytes
        return total_files, total_bytes

    def read_text(self) -> str | None:
        if not self.exists():
            return None
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: "SharedPath") -> None:
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def is_complete(self) -> bool:
        """Return whether this directory has a `_SUCCESS` marker from a completed write."""
        return (self / COMPLETE_MARKER).exists()

    def mark_complete(self) -> None:
        (self / COMPLETE_MARKER).write_text("")
