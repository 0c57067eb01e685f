"""Test helpers for inspecting a query's shuffles and the files it leaves on disk."""

import time
from pathlib import Path
from urllib.parse import urlparse

from pyspark import SparkFiles
from pyspark.sql import DataFrame


def list_shuffle_files() -> set[Path]:
    """Return the shuffle data files of the local Spark session."""
    env = SparkFiles._sc._jsc.sc().env()
    local_dirs = env.blockManager().diskBlockManager().localDirsString()
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def remaining_shuffle_ids(baseline_files: set[Path]) -> set[str]:
    """Return the IDs of shuffles with files not in ``baseline_files``. Waits first, as Spark deletes files asynchronously."""
    time.sleep(1)
    return {file.name.split("_")[1] for file in list_shuffle_files() - baseline_files}


def is_on_disk(table: DataFrame) -> bool:
    return any(Path(urlparse(file).path).exists() for file in table.inputFiles())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def record_calls(monkeypatch, target, name: str) -> list[tuple]:
    """Spy on ``target.<name>`` and return a list that records ``(*args, result)`` per call. The original still runs."""
    calls, original = [], getattr(target, name)

    def spy(*args, **kwargs):
        result = original(*args, **kwargs)
        calls.append((*args, result))
        return result

    monkeypatch.setattr(target, name, spy)
    return calls
