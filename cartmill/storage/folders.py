"""Helpers for listing, renaming and creating marker files on any file system Spark can write to."""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

from cartmill.errors import StorageError


class Folder:
    """A folder path that may not exist yet. `folder / "name"` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/") or "/"

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def pattern(self) -> str:
        """The path with glob characters such as `?` and `[` escaped for Spark readers."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)

    @property
    def qualified_path(self) -> str:
        return self._file_system.makeQualified(self._hadoop_path).toString()

    @property
    def path_without_scheme(self) -> str:
        return self._hadoop_path.toUri().getPath()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the folder does not exist."""
        return sorted(self.names_from_last())

    def names_from_last(self) -> Iterator[str]:
        """Yield non-hidden entry names in descending order, fetching them lazily from the JVM."""
        glob_path = Folder(self.spark, f"{self.pattern}/*")._hadoop_path
        for entry in reversed(self._file_system.globStatus(glob_path)):
            name = entry.getPath().getName()
            if not name.startswith(("_", ".")):
                yield name

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._file_system.mkdirs(self._hadoop_path)

    def mark(self, name: str) -> None:
        """Create an empty marker file in the folder. This is atomic even on an object store."""
        self._file_system.create((self / name)._hadoop_path, False).close()

    def move_to(self, target: Folder) -> None:
        """Rename this entry to `target`, which must not exist."""
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise StorageError(f"cannot move {self.path} to {target.path}")

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a hidden staging folder, then move its entries here, replacing any of the same name.

        Unlike Spark's overwrite mode, a failed write leaves existing entries intact. Nothing is
        deleted: replaced entries are archived under `_replaced`.
        """
        staging_id = (
            f"{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex[:8]}"
        )
        staging_folder = self / "_staging" / staging_id
        yield staging_folder
        existing_names = set(self.names())
        for name in staging_folder.names():
            if name in existing_names:
                (self / name).move_to(self / "_replaced" / staging_id / name)
            (staging_folder / name).move_to(self / name)

    @cached_property
    def _hadoop_path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> Any:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class RunOwnedFolder(Folder):
    """A folder whose unique name ensures it only contains data written by the current run.

    This is the only type of folder that the library deletes.
    """

    def __init__(self, parent: Folder, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex[:16]}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)


class TemporaryFolder(RunOwnedFolder):
    """A folder created on initialization and deleted on context exit or application shutdown."""

    def __init__(self, parent: Folder):
        super().__init__(parent, "cartmill-scratch")
        self.create()
        self._file_system.deleteOnExit(self._hadoop_path)

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *_: object) -> None:
        self._file_system.cancelDeleteOnExit(self._hadoop_path)
        self.remove()
