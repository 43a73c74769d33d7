"""Helpers for submitting independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextvars import copy_context
from functools import cached_property, partial
from threading import RLock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


class locked_cached_property(cached_property):
    """Thread-safe cached property: concurrent callers block instead of recomputing the value."""

    def __get__(self, instance: Any, owner: type | None = None) -> Any:
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", RLock()):
            return super().__get__(instance, owner)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run the jobs in a thread pool and return their results in submission order.

    The final stages of an aggregation use only a few cores, so independent fits and writes finish
    faster concurrently than sequentially. Each job inherits the caller's job group and tags. If a
    job fails, pending jobs are cancelled and the error is raised once running jobs have finished.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    try:
        wrapped_jobs = [inheritable_thread_target(spark)(job) for job in jobs]
        futures = [pool.submit(copy_context().run, job) for job in wrapped_jobs]
        wait(futures, return_when=FIRST_EXCEPTION)
    finally:
        pool.shutdown(cancel_futures=True)
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item concurrently."""
    return run_concurrently(spark, *(partial(func, item) for item in items))
