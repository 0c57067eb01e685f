"""Run independent stages concurrently so that small Spark jobs can use otherwise idle cores."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *stages: Callable[[], object]) -> list:
    """Run the stages in a thread pool and return their results in order.

    If a stage fails, the others run to completion before its exception is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(stage)) for stage in stages
        ]
    return [future.result() for future in futures]


def run_concurrently_by_name[Name, Result](
    spark: SparkSession, names: Iterable[Name], stage: Callable[[Name], Result]
) -> dict[Name, Result]:
    """Run ``stage`` for each name with ``run_concurrently`` and return the results keyed by name."""
    names = list(names)
    return dict(
        zip(names, run_concurrently(spark, *(partial(stage, name) for name in names)))
    )
