"""Partition rows across tasks and output files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, spark_partition_id

# Minimum row count that justifies the overhead of a separate task.
MIN_ROWS_PER_TASK = 100_000

# A task can sort or group this many rows in a few hundred megabytes, without spilling.
MAX_ROWS_PER_TASK = 1_000_000

# Salt buckets are hash-partitioned, so the load is only balanced if each task gets several.
SLICES_PER_TASK = 4


def tasks_for(spark: SparkSession, n_rows: int) -> int:
    """Return a task count for ``n_rows`` that uses the cores and fits each partition in memory."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_rows // MIN_ROWS_PER_TASK
    )
    return max(parallelism, ceil(n_rows / MAX_ROWS_PER_TASK), 1)


@dataclass(frozen=True)
class SaltingSpec:
    """Salt each value of ``column`` into ``n_slices`` buckets, limiting how many tasks it spans."""

    column: str
    n_slices: int
    n_tasks: int

    @classmethod
    def fitting(cls, row_counts: DataFrame, column: str) -> SaltingSpec:
        """Build a spec sized by the total ``n_rows`` per ``column`` value in ``row_counts``."""
        totals = row_counts.groupBy(column).agg(F.sum("n_rows").alias("n_rows"))
        max_key_rows, n_rows = totals.agg(F.max("n_rows"), F.sum("n_rows")).first()
        n_tasks = tasks_for(row_counts.sparkSession, n_rows or 0)
        n_slices = (
            ceil(SLICES_PER_TASK * n_tasks * max_key_rows / n_rows) if n_rows else 1
        )
        return cls(column, n_slices, n_tasks)

    def place(self, df: DataFrame, salt_hash: Column) -> DataFrame:
        """Add a ``_slice`` salt derived from ``salt_hash`` and repartition by key and salt."""
        salted = df.withColumn("_slice", pmod(salt_hash, lit(self.n_slices)))
        return salted.repartition(self.n_tasks, self.column, "_slice")


def spread(df: DataFrame, n_rows: int, partition_by: Sequence[str]) -> DataFrame:
    """Repartition ``df`` if its input splits would leave most cores idle.

    Snapshots take a few bytes per row in Parquet, so one split can hold millions of rows that are
    expensive to parse. Inputs with enough splits, including all large ones, are not shuffled.
    """
    n_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, n_rows // MIN_ROWS_PER_TASK
    )
    if n_tasks <= 2 or n_tasks <= 2 * df.rdd.getNumPartitions():
        return df
    return df.repartition(n_tasks, *partition_by)


def range_partition_and_sort(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort by ``order_by`` to enable data skipping on the output files.

    The input partition id breaks ties, so a hot key can span several partitions.
    """
    tagged = df.withColumn("_origin", spark_partition_id())
    return (
        tagged.repartitionByRange(*order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order_by)
    )
