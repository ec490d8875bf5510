"""Path utilities for the session's file system: HDFS, an object store or local disk."""

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor, wait
from functools import cached_property
from itertools import chain
from typing import ClassVar, Self

from pyspark.sql import SparkSession

# Run renames in parallel: each needs a file system round trip, plus a copy on object stores.
_move_executor = ThreadPoolExecutor(16, thread_name_prefix="loadwright-mover")


class Location:
    """A file or directory accessed through Hadoop using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(hadoop_path).toString()

    def __truediv__(self, child: str) -> "Location":
        """Build a child path without a JVM call, so creating thousands of paths stays fast."""
        location = object.__new__(Location)
        location.spark, location._path_class, location._fs = (
            self.spark,
            self._path_class,
            self._fs,
        )
        location.uri = f"{self.uri}/{child}" if child else self.uri
        return location

    @cached_property
    def _path(self):
        return self._path_class(self.uri)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file or directory tree, or 0 if it does not exist."""
        return (
            self._fs.getContentSummary(self._path).getLength() if self.exists() else 0
        )

    def names(self, depth: int = 1) -> list[str]:
        """List the relative paths of non-hidden entries `depth` levels below this directory."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        names = sorted(
            filter(_is_visible, (entry.getPath().getName() for entry in entries))
        )
        if depth == 1:
            return names
        return [
            f"{name}/{subpath}"
            for name in names
            for subpath in (self / name).names(depth - 1)
        ]

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename this path without overwriting. Raise `OSError` if the target already exists."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self.uri} to {target.uri}")

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.uri}.draft")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


def merge_directories(pairs: Iterable[tuple[Location, Location]]) -> None:
    """Move the files for each (source, target) directory pair in parallel."""

    def move_dir_or_list_files(
        source: Location, target: Location
    ) -> list[tuple[Location, Location]]:
        if not target.exists():
            source.move_to(target)
        return [(source / name, target / name) for name in source.names()]

    _run_in_parallel(
        Location.move_to,
        chain.from_iterable(_run_in_parallel(move_dir_or_list_files, pairs)),
    )


def _run_in_parallel(
    func: Callable, pairs: Iterable[tuple[Location, Location]]
) -> list:
    """Apply `func` to each pair in parallel and wait for every call, even if one fails."""
    futures = [_move_executor.submit(func, *pair) for pair in pairs]
    wait(futures)
    return [future.result() for future in futures]


class ScratchFolder(Location):
    """A uniquely named temporary directory. The library never deletes any other kind of path."""

    _made_by_this_run: ClassVar[dict[str, "ScratchFolder"]] = {}

    def __init__(self, parent: Location):
        super().__init__(parent.spark, f"{parent.uri}/{uuid.uuid4().hex}")
        self.make_folder()
        self._made_by_this_run[self.uri] = self

    @classmethod
    def discard_if_own(cls, directory: Location) -> None:
        """Delete the directory only if the current run created it."""
        if owned_dir := cls._made_by_this_run.get(directory.uri):
            owned_dir.discard()

    def discard(self) -> None:
        self._fs.delete(self._path, True)
        self._made_by_this_run.pop(self.uri, None)

    def discard_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
        self._made_by_this_run.pop(self.uri, None)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()


def _is_visible(name: str) -> bool:
    """Apply Spark's hidden-file rule: skip `.*` names, and `_*` names unless they are partitions."""
    return not name.startswith(".") and ("=" in name or not name.startswith("_"))
