"""Tests that query results are unchanged when shuffle output and cached blocks are lost mid-run."""

from __future__ import annotations

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tallframe.plans import catalog
from tests.support import assert_rows_equal, override_limits, settings

# One fewer than the number of failures that makes Spark abort a stage.
NUM_FAILURES = 3


@contextmanager
def losing_the_executor(spark: SparkSession, every_seconds: float) -> Iterator[None]:
    """Simulate repeated loss of the only executor by dropping its shuffle output and cached RDDs."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def inject_failures() -> None:
        for _ in range(NUM_FAILURES):
            if stop_event.wait(every_seconds):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    injector_thread = threading.Thread(target=inject_failures)
    injector_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        injector_thread.join()


@pytest.mark.parametrize(
    "name", ["running_sum", "self_join_by_user", "item_cosine_neighbours"]
)
def test_results_are_unchanged_after_executor_loss(spark, data_dir, name):
    run_query = catalog()[name].run
    with override_limits(spark, 4000), settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        start_time = time.monotonic()
        expected = run_query(spark, data_dir).collect()
        with losing_the_executor(
            spark, (time.monotonic() - start_time) / (NUM_FAILURES + 1)
        ):
            assert_rows_equal(run_query(spark, data_dir), expected)
