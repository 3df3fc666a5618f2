"""Exact row counts from observed metrics, even when Spark recomputes partitions."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    collect_set,
    count,
    lit,
    monotonically_increasing_id,
    size,
    spark_partition_id,
    when,
)

# monotonically_increasing_id() starts at a multiple of this in each partition.
IDS_PER_PARTITION = 2**33


class RowCounter:
    """Count rows during an action: run it on ``self.rows``, then call :meth:`total`.

    Metrics observed before a shuffle are double-counted when a lost executor's tasks are rerun,
    and discarded if the shuffle is empty. Only these cases fall back to a separate ``count()``.
    """

    def __init__(self, rows: DataFrame) -> None:
        self._given, self._tally = rows, Observation()
        is_first = monotonically_increasing_id() % IDS_PER_PARTITION == 0
        tagged = rows.withColumn("_partition", when(is_first, spark_partition_id()))
        counted_once = count("_partition") == size(collect_set("_partition"))
        metrics = count(lit(1)).alias("n_rows"), counted_once.alias("each_once")
        self.rows = tagged.observe(self._tally, *metrics).drop("_partition")

    def total(self) -> int:
        try:
            observed = self._tally.get
        except Py4JJavaError:
            # PySpark raises this when the observation was discarded.
            return self._given.count()
        return observed["n_rows"] if observed["each_once"] else self._given.count()
