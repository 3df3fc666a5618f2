"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts lineage, survives the loss of any executor, and gives the planner real sizes.
Such tables lie under ``lossledger/scratch``. What a job makes for its own sake, such as a report or
a working store, lies apart from them under ``lossledger/outputs``.
"""

from __future__ import annotations

import atexit
import json
import logging
import shutil
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from lossledger.filesystem import HadoopPath
from lossledger.session import is_local

log = logging.getLogger(__name__)

# Each row group is read by one task. Snapshots compress to a few bytes per row, so a default-sized
# row group would hold tens of millions of rows, preventing parallel reads and row group pruning.
PARQUET_OPTIONS = {"parquet.block.row.count.limit": 250_000}

_SCRATCH = "lossledger/scratch"
_OUTPUTS = "lossledger/outputs"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@dataclass(frozen=True)
class WriteResult:
    """The result of a Parquet write: the table read back and the metrics observed while writing."""

    rows: DataFrame
    path: str
    n_rows: int
    measures: Mapping[str, Any]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _create_temp_dir()


@cache
def _create_temp_dir() -> str:
    """Create a local temporary directory whose intermediate tables are deleted on process exit."""
    temp_dir = tempfile.mkdtemp(prefix="lossledger-")
    atexit.register(shutil.rmtree, f"{temp_dir}/{_SCRATCH}", ignore_errors=True)
    return f"file:{temp_dir}"


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path for an intermediate table."""
    parent_dir = _scope.get() or f"{get_checkpoint_dir(spark)}/{_SCRATCH}"
    return f"{parent_dir}/{label}-{uuid4().hex}"


def output_folder(spark: SparkSession, label: str) -> str:
    """Return a unique output path that :func:`scratch_scope` does not clean up."""
    return f"{get_checkpoint_dir(spark)}/{_OUTPUTS}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate tables to a new directory and delete it on exit.

    DataFrames built inside the block must be consumed inside it.
    """
    scratch_dir = new_folder(spark, "run")
    token = _scope.set(scratch_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        HadoopPath(spark, scratch_dir).remove()


def write_table(rows: DataFrame, path: str, **measures: Column) -> WriteResult:
    """Write ``rows`` to a new Parquet directory, aggregating ``measures`` in the same pass."""
    observation = Observation()
    aggregates = [column.alias(name) for name, column in measures.items()]
    observed_df = rows.observe(observation, count(lit(1)).alias("n_rows"), *aggregates)
    observed_df.write.options(**PARQUET_OPTIONS).parquet(path)
    metrics = dict(observation.get)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return WriteResult(written_df, path, metrics.pop("n_rows"), metrics)


def save(rows: DataFrame, label: str, **measures: Column) -> WriteResult:
    """Write ``rows`` to a new intermediate table in the scratch directory."""
    write_result = write_table(rows, new_folder(rows.sparkSession, label), **measures)
    log.debug("wrote %d rows to %s", write_result.n_rows, write_result.path)
    return write_result


def materialise(rows: DataFrame, label: str) -> DataFrame:
    """Materialise ``rows`` to avoid recomputing them when a plan uses them several times."""
    return save(rows, label).rows


def keep(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a persistent output table and log its path."""
    write_result = write_table(rows, output_folder(rows.sparkSession, label))
    log.info("%s: %d rows in %s", label, write_result.n_rows, write_result.path)
    return write_result.rows


def report(spark: SparkSession, label: str, metrics: Mapping[str, Any]) -> None:
    """Log job metrics and write them to a JSON file in the output directory."""
    report_path = HadoopPath(spark, f"{output_folder(spark, label)}.json")
    report_path.create_text(json.dumps(dict(metrics), indent=2))
    log.info("%s: %s (kept in %s)", label, dict(metrics), report_path)
