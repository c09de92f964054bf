"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `root`. Use it for small files and renames, not table data."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._store = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._store.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of `path`, including its scheme."""
        return self._store.makeQualified(self._path(path)).toString()

    def mounted_path(self, path: str) -> str | None:
        """Return the absolute OS path for `path`, or None if it is not on the local file system."""
        uri = self._store.makeQualified(self._path(path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._store.getContentSummary(self._path(path)).getLength()

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names in `directory`, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._store.listStatus(self._path(directory))
        )

    def require_replaceable(
        self, directory: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Raise if `directory` contains anything but Spark output, so a wrong path cannot cause data loss."""
        spark_output_prefixes = (
            "_",
            ".",
            "part-",
            *[f"{name}=" for name in partition_by],
        )
        unexpected_names = [
            name
            for name in self.names_in(directory)
            if not name.startswith(spark_output_prefixes)
        ]
        if unexpected_names:
            raise FileExistsError(
                f"will not replace {directory}, which holds other data: {unexpected_names[:5]}"
            )

    def read_json(self, path: str) -> Any:
        """Parse a small JSON file. Return None if it is missing or malformed, e.g. after a partial write."""
        if not self.exists(path):
            return None
        stream = self._store.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except ValueError:
            return None
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._store.create(self._path(path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self, directory: str) -> None:
        self._store.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target`. The target must not exist, but its parent directory must."""
        if not self._store.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def move_over(self, source: str, target: str) -> None:
        """Rename a file to `target`, overwriting it atomically if the file system supports that."""
        rename_enum = getattr(self._hadoop, "Options$Rename")
        rename_options = self._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self._store.getUri(), self._store.getConf()
        )
        context.rename(self._path(source), self._path(target), rename_options)

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Create a staging directory under `parent` and delete it when the block succeeds.

        On failure the directory is left in place so that a later run can recover from it.
        """
        staging_dir = f"{parent}/{uuid.uuid4().hex}"
        self.make_folder(staging_dir)
        yield staging_dir
        self._store.delete(self._path(staging_dir), True)
