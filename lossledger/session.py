"""Build a Spark session tuned for this dataset. Any other session also works."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Snapshots are highly redundant, so Parquet compresses them to a few bytes per row. Spark's
    # default splits would hold tens of millions of rows, and small inputs would not be split.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "128k",
    # One load generates more classes than the default codegen cache holds, so a streaming query
    # would recompile all of them for each micro-batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def build_session(settings: Mapping[str, object] | None = None) -> SparkSession:
    """Get or create a Spark session; ``settings`` override the defaults."""
    conf = {**DEFAULT_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName("lossledger").config(map=conf).getOrCreate()
    # Parallel listing runs one task per directory; in local mode that costs more than the listing.
    if is_local(spark) and spark.conf.get(LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None
