"""Lineage truncation that tolerates executor loss.

All data is written to the shared directory set in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillbook.errors import TillbookError
from tillbook.toolkit.folders import Folder

_scratch_dir_lock = threading.Lock()
_scoped_scratch_dirs: ContextVar[list[Folder]] = ContextVar("made_in_block")


def _create_scratch_subdir(spark: SparkSession, parent: str) -> str:
    folder = Folder(spark, parent) / f"tillbook-{uuid.uuid4().hex}"
    folder.make_temporary()
    return folder.path


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode may fall back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _scratch_dir_lock:
        if not sc.getCheckpointDir():
            if not configured_dir and not sc.master.startswith("local"):
                raise TillbookError(
                    "set spark.checkpoint.dir to a folder all executors share"
                )
            sc.setCheckpointDir(
                configured_dir or _create_scratch_subdir(spark, tempfile.gettempdir())
            )
    return configured_dir or sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    path = _create_scratch_subdir(spark, _get_checkpoint_dir(spark))
    _scoped_scratch_dirs.get([]).append(Folder(spark, path))
    return path


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created inside the block.

    A long-running application, such as a streaming query, would otherwise fill the shared directory.
    """
    scratch_dirs: list[Folder] = []
    token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for folder in scratch_dirs:
            folder.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, enabling column pruning and accurate size stats."""
    path = f"{create_scratch_dir(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint. Use this for results that are read back in full."""
    _get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
