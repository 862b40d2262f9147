"""Spark session creation and concurrent execution of independent jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from datetime import datetime
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8


def get_session(
    master: str | None = None, settings: Mapping[str, Any] | None = None
) -> SparkSession:
    """Get or create a Spark session. Configure resources via ``spark-submit`` or ``settings``.

    The library works on any session; none of its results depend on the session's time zone.
    """
    builder = SparkSession.builder.appName("tillbook").config(
        map={
            "spark.ui.enabled": False,
            "spark.ui.showConsoleProgress": False,
            # Recording the Python call site of every expression slows down planning.
            "spark.python.sql.dataFrameDebugging.enabled": False,
            # One load compiles more than the 100 classes that Spark caches by default.
            "spark.sql.codegen.cache.maxEntries": 2_000,
            # With one user per application, a class loader per session only slows compilation.
            "spark.sql.artifact.isolation.enabled": False,
            # Parsing text costs far more than opening a file, so small splits are worth a task.
            "spark.sql.files.openCostInBytes": "512k",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def current_time() -> datetime:
    """Return the wall-clock time truncated to seconds, the default timestamp for job results."""
    return datetime.now().replace(microsecond=0)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first error, if any.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
