"""Run independent Spark actions concurrently, so one job's stragglers overlap with the next job."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions in the caller's job group and return their results in order.

    All actions finish before any error is raised, so none is still writing during cleanup.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, items: Iterable[Item], action: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Run ``action`` concurrently on a few items, such as tables, and return results by item."""
    items = list(items)
    return dict(
        zip(items, run_concurrently(spark, *(partial(action, item) for item in items)))
    )


def memoize(action: Callable[[], Result]) -> Callable[[], Result]:
    """Cache the result of ``action`` across threads. The first caller runs it while others block."""
    cached_action = cache(action)
    lock = threading.Lock()

    def wrapper() -> Result:
        with lock:
            return cached_action()

    return wrapper
