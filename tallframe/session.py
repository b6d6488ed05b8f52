"""SparkSession setup with defaults tuned for this library."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_CONCURRENT_FITS = 4

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Spark deletes a checkpoint once no DataFrame refers to it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Lets one task write the typed and quarantine tables concurrently, without sorting first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Without per-session JARs, isolation only adds an executor request for every generated class.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column operation dominates short query runtimes.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tallframe",
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session on ``local_cores`` local threads, or on the spark-submit master.

    All library functions also work with an externally created session.
    """
    builder = SparkSession.builder.appName(app_name).config(map=_SETTINGS)
    if local_cores is not None:
        builder = builder.master(f"local[{local_cores}]")
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    return builder.config(map=dict(settings or {})).getOrCreate()


def run_concurrent_fits(
    spark: SparkSession, fit: Callable[..., Result], settings: Iterable[tuple]
) -> dict[tuple, Result]:
    """Run several fits concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(_CONCURRENT_FITS) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(fit), *key)
            for key in settings
        }
        return {key: future.result() for key, future in futures.items()}
