"""Folder operations using the Hadoop FileSystem API, so that they work wherever Spark can write."""

import re
import uuid
from collections.abc import Mapping
from contextlib import closing
from functools import cached_property

from pyarrow import fs
from pyspark.sql import SparkSession

_LISTED_ENTRY = re.compile(r"\{path=(.*?); isDirectory=(true|false);", re.DOTALL)


def generate_unique_name() -> str:
    return uuid.uuid4().hex[:16]


def get_task_file_system(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Return a PyArrow file system and path for Python code on executors, which cannot call Hadoop."""
    if qualified_path.startswith("file:"):
        return fs.LocalFileSystem(), qualified_path.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", qualified_path))


class Folder:
    """A folder on a Hadoop-compatible file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _storage(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified_path(self) -> str:
        """Return the fully qualified path, which resolves identically in the catalog and on every executor."""
        return self._storage.makeQualified(self._location).toString()

    def absolute_path(self) -> str:
        """Return the absolute path without scheme or host."""
        return self._storage.makeQualified(self._location).toUri().getPath()

    def exists(self) -> bool:
        return self._storage.exists(self._location)

    def create(self) -> "Folder":
        self._storage.mkdirs(self._location)
        return self

    def create_temporary_child(self) -> "Folder":
        """Create an empty subfolder that is deleted when the Spark application exits."""
        child = (self / f"chargelake-{generate_unique_name()}").create()
        child._storage.deleteOnExit(child._location)
        return child

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        return sorted(path.rpartition("/")[2] for path, _ in self._entries())

    def hidden_files(self, suffix: str) -> list[str]:
        """List relative paths of files with `suffix` that Spark skips because a path segment starts with `_` or `.`."""
        root = self.qualified_path().rstrip("/")
        pending = [self]
        hidden_paths = []
        while pending:
            for path, is_folder in pending.pop()._entries():
                if is_folder:
                    pending.append(Folder(self.spark, path))
                elif path.endswith(suffix) and re.search("/[_.]", path[len(root) :]):
                    hidden_paths.append(path[len(root) + 1 :])
        return sorted(hidden_paths)

    def _entries(self) -> list[tuple[str, bool]]:
        """Return (full path, is_folder) pairs. The listing is fetched as one string to avoid a JVM call per entry."""
        if not self.exists():
            return []
        array_utils = getattr(self.spark._jvm, "org.apache.commons.lang3.ArrayUtils")
        listing = array_utils.toString(self._storage.listStatus(self._location))
        return [(path, flag == "true") for path, flag in _LISTED_ENTRY.findall(listing)]

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_file = self / f".{generate_unique_name()}"
        with closing(self._storage.create(temp_file._location)) as stream:
            stream.write(text.encode())
        temp_file.move_to(self / name)

    def read_text(self, name: str) -> str:
        with closing(self._storage.open((self / name)._location)) as stream:
            return stream.readAllBytes().decode()

    def move_to(self, destination: "Folder") -> None:
        target = destination._location
        self._storage.mkdirs(target.getParent())
        if self._storage.exists(target) or not self._storage.rename(
            self._location, target
        ):
            raise OSError(f"cannot move {self.path} to {destination.path}")

    def replace_children(self, replacements: Mapping[str, "Folder"]) -> None:
        """Replace the named subfolders with staged folders, leaving all other children unchanged.

        Replaced folders are moved to the sibling folder `<name>.replaced`. A replacement that does
        not exist is treated as an empty result, so the existing subfolder is only moved there.
        """
        backup_folder = (
            Folder(self.spark, f"{self.path}.replaced") / generate_unique_name()
        )
        existing_names = set(self.create().names())
        for name, replacement in replacements.items():
            if name in existing_names:
                (self / name).move_to(backup_folder / name)
            if replacement.exists():
                replacement.move_to(self / name)
