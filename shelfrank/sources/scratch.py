"""Intermediate tables in the cluster's shared checkpoint directory.

A result that is reused, or whose long lineage needs truncating, is materialized as Parquet under
``spark.checkpoint.dir``. It survives executor loss and gives downstream plans accurate size statistics.
The shuffle files that produced it are no longer needed, so Spark is configured to clean them up.
"""

import re
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Threads share the session config, so the first to enter enables cleanup and the last to exit restores the setting.
_cleanup_lock = threading.Lock()
_cleanup_ref_counts: Counter[SparkSession] = Counter()
_previous_cleanup_settings: dict[SparkSession, str] = {}


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as each query in this context finishes, instead of waiting for garbage collection."""
    with _cleanup_lock:
        if not _cleanup_ref_counts[spark]:
            _previous_cleanup_settings[spark] = spark.conf.get(CLEANUP_SETTING)
            spark.conf.set(CLEANUP_SETTING, "true")
        _cleanup_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _cleanup_lock:
            _cleanup_ref_counts[spark] -= 1
            if not _cleanup_ref_counts[spark]:
                del _cleanup_ref_counts[spark]
                spark.conf.set(CLEANUP_SETTING, _previous_cleanup_settings.pop(spark))


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode may fall back to the system temp directory."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


class ScratchArea:
    """A new directory for intermediate tables, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession):
        self._folder = (
            Folder(spark, get_checkpoint_root(spark)) / f"scratch-{uuid.uuid4().hex}"
        )
        self._file_system, self._own_path = self._folder.hadoop()
        self._file_system.mkdirs(self._own_path)
        self._held: list[DataFrame] = []
        self._tables: list[str] = []

    def new_path(self, prefix: str) -> str:
        """Return a unique path in the scratch directory."""
        return (self._folder / f"{prefix}-{uuid.uuid4().hex}").path

    def materialize(self, rows: DataFrame, compression: str | None = None) -> DataFrame:
        """Write ``rows`` to Parquet and return a DataFrame that scans the written table."""
        name = f"table-{uuid.uuid4().hex}"
        path = (self._folder / name).path
        with dropping_shuffles(rows.sparkSession):
            rows.write.parquet(path, compression=compression)
        self._tables.append(name)
        return self._folder.spark.read.schema(rows.schema).parquet(path)

    def release(self, *dfs: DataFrame | None) -> None:
        """Delete the tables that ``dfs`` read from, but only those owned by this scratch area."""
        input_dirs = {
            file.split("/")[-2]
            for df in dfs
            if df is not None
            for file in df.inputFiles()
        }
        for name in [
            table_name for table_name in self._tables if table_name in input_dirs
        ]:
            self._tables.remove(name)
            self._file_system.delete((self._folder / name).hadoop()[1], True)

    def hold(self, rows: DataFrame) -> DataFrame:
        """Eagerly persist ``rows`` on the executors, preserving the partitioning that a written table would lose.

        Lineage is retained, so partitions on a lost executor are recomputed.
        """
        self._held.append(rows.persist())
        rows.count()
        return rows

    def keep_until_exit(self) -> "ScratchArea":
        """Register the directory for deletion when the application exits."""
        self._file_system.deleteOnExit(self._own_path)
        return self

    def __enter__(self) -> "ScratchArea":
        return self

    def __exit__(self, *exc_info) -> None:
        for df in self._held:
            df.unpersist()
        self._file_system.delete(self._own_path, True)


@cache
def _get_scratch_area(spark: SparkSession, root: str) -> ScratchArea:
    """Return the scratch area cached for this session and checkpoint directory."""
    return ScratchArea(spark).keep_until_exit()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for temporary files that are deleted when the application exits."""
    return _get_scratch_area(spark, get_checkpoint_root(spark)).new_path(prefix)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``rows`` as a Parquet table that stays readable until the application exits."""
    spark = rows.sparkSession
    return _get_scratch_area(spark, get_checkpoint_root(spark)).materialize(
        rows, compression
    )
