"""Versioned output folders with atomic commits on any Hadoop file system.

Jobs never overwrite data. Each writes a new version folder and then adds a commit marker::

    output/
        v000001-3f2a9c1e/_COMMITTED     superseded
        v000002-b07d44aa/_COMMITTED     current: the latest committed version
        v000003-91c0e5d2/               in progress or aborted; not visible to readers

Creating the marker is atomic on all file systems, including object stores, and renames no data.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from tillbook.errors import ConcurrentWriteError, MissingInputError

COMMIT_MARKER = "_COMMITTED"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Folder:
    """A Hadoop path with the file system operations that Spark's writers do not provide."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def number(self) -> int:
        """The 1-based version number, or 0 if this is not a version folder."""
        match = re.fullmatch(r"v([0-9]{6,})-[0-9a-f]{8}", self.name)
        return int(match[1]) if match else 0

    @property
    def parent(self) -> Folder:
        return Folder(self.spark, self._hadoop()[1].getParent().toString() or ".")

    def _hadoop(self):
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self._hadoop()
        return fs.exists(path)

    def has_match(self, pattern: str) -> bool:
        """Return whether any path in this folder matches a glob. The listing stays in the JVM."""
        fs, path = (self / pattern)._hadoop()
        return bool(fs.globStatus(path))

    def is_same_as(self, other: Folder) -> bool:
        """Return whether both folders resolve to the same fully qualified path."""
        (fs, path), (other_fs, other_path) = self._hadoop(), other._hadoop()
        return fs.makeQualified(path).equals(other_fs.makeQualified(other_path))

    def depth(self) -> int:
        """Return the number of path components from the file system root to this folder."""
        fs, path = self._hadoop()
        return fs.makeQualified(path).depth()

    def is_file(self) -> bool:
        fs, path = self._hadoop()
        return fs.isFile(path)

    def make(self) -> None:
        fs, path = self._hadoop()
        fs.mkdirs(path)

    def make_temporary(self) -> None:
        """Create this folder, which must not exist, and mark it for deletion on application exit."""
        fs, path = self._hadoop()
        if fs.exists(path):
            raise FileExistsError(self.path)
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def discard(self) -> None:
        """Recursively delete a uniquely named staging or scratch folder created by this run."""
        fs, path = self._hadoop()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)

    def write_text(self, name: str, text: str) -> None:
        fs, path = (self / name)._hadoop()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def write_json(self, name: str, document: Any) -> None:
        """Write a small JSON file. Decimals and dates are serialized as strings to stay exact."""
        text = json.dumps(document, indent=2, ensure_ascii=False, default=str)
        self.write_text(name, text + "\n")
        log.info("wrote %s", (self / name).path)

    def read_text(self, name: str) -> str:
        fs, path = (self / name)._hadoop()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_json(self, name: str) -> Any:
        """Read a small JSON file, or return None if it does not exist."""
        return json.loads(self.read_text(name)) if (self / name).exists() else None

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the path is missing or a file."""
        fs, path = self._hadoop()
        statuses = fs.listStatus(path) if fs.isDirectory(path) else []
        return sorted(status.getPath().getName() for status in statuses)

    def versions(self) -> list[Folder]:
        """Return all versions in this output folder, committed or not, newest first."""
        version_folders = [
            folder for name in self.names() if (folder := self / name).number
        ]
        return sorted(
            version_folders,
            key=lambda folder: (folder.number, folder.name),
            reverse=True,
        )

    def latest_version(self) -> Folder | None:
        """Return the latest committed version, or None before the first commit."""
        return next(
            (folder for folder in self.versions() if (folder / COMMIT_MARKER).exists()),
            None,
        )


def get_current_version(spark: SparkSession, output: str) -> Folder:
    """Return the latest committed version in ``output``, or raise if there is none."""
    version = Folder(spark, output).latest_version()
    if version is None:
        raise MissingInputError(f"no run has finished in {output}")
    return version


@contextmanager
def new_version(spark: SparkSession, output: str | Folder) -> Iterator[Folder]:
    """Yield an empty staging folder and commit it as the current version of ``output`` on exit.

    The staging folder is deleted on error. If ``output`` is an already open version, the block
    writes into it instead, so a stage can run either standalone or as part of a larger job.
    """
    if isinstance(output, Folder):
        yield output
        return
    root = Folder(spark, output)
    with version_after(root, root.latest_version()) as staging_folder:
        yield staging_folder


@contextmanager
def version_after(root: Folder, previous: Folder | None) -> Iterator[Folder]:
    """Like :func:`new_version`, for a caller that knows the current version of ``root``."""
    prefix = f"v{previous.number + 1 if previous else 1:06d}"
    staging_folder = root / f"{prefix}-{uuid.uuid4().hex[:8]}"
    try:
        yield staging_folder
        if root.has_match(f"{prefix}-*/{COMMIT_MARKER}"):
            raise ConcurrentWriteError(root.path)
    except Exception:
        staging_folder.discard()
        log.warning("discarded %s", staging_folder.path)
        raise
    staging_folder.write_text(COMMIT_MARKER, "")
    log.info("committed %s", staging_folder.path)
