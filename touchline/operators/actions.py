"""Concurrency and caching helpers for jobs that run multiple Spark actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from touchline.session import defaults

Result = TypeVar("Result")

DEFAULT_THREADS = 4

# Lets AQE size a cached DataFrame's partitions, and therefore the files written from it.
_CACHED_PLAN_AQE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def run_concurrently(
    spark: SparkSession,
    actions: Mapping[str, Callable[[], Result]],
    threads: int = DEFAULT_THREADS,
) -> dict[str, Result]:
    """Run independent actions concurrently, so straggler tasks do not leave executors idle.

    The first failure is raised after the other actions finish. With one thread the actions run
    sequentially, and a failure skips the rest.
    """
    if threads == 1:
        return {name: action() for name, action in actions.items()}
    with ThreadPoolExecutor(threads) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    with defaults(rows.sparkSession, _CACHED_PLAN_AQE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
