"""Simulate cluster failures in a local Spark session."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

POLL_SECONDS = 0.003


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by unregistering all shuffle output between jobs, forcing stages to rerun."""
    status_tracker = spark.sparkContext.statusTracker()
    spark_env = spark.sparkContext._jsc.sc().env()
    map_output_tracker = spark_env.mapOutputTracker()
    stop_event = Event()
    host = spark_env.blockManager().blockManagerId().host()

    def unregister_shuffle_outputs() -> None:
        was_busy = False
        while not stop_event.wait(POLL_SECONDS):
            is_busy = bool(status_tracker.getActiveJobsIds())
            if was_busy and not is_busy:
                map_output_tracker.removeOutputsOnHost(host)
            was_busy = is_busy

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(unregister_shuffle_outputs)
        try:
            yield
        finally:
            stop_event.set()
            future.result()
