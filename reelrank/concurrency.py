"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int = 4
) -> list[Any]:
    """Run actions in a thread pool to make use of idle cores, and return their results in order.

    The threads inherit the caller's job group and scratch scope. If any actions fail, the first
    exception in argument order is raised after all of them have finished.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
