"""Submit independent Spark actions concurrently so that they share cluster resources."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Return the results of ``actions`` in order, or raise the first error once all have finished.

    The actions inherit the caller's job group and tags, so cancelling the caller cancels them.
    """
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
