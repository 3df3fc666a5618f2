"""Run a job file with per-task rules and custom task kinds; report outcomes per file and task."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lossledger.config import read_job
from lossledger.operators.grouping import union_by_name
from lossledger.operators.metadata import fragments_by_column
from lossledger.plans.loading.load import LoadResult, run_load
from lossledger.plans.loading.tasks import TaskKind
from lossledger.schema import NAME_RULES, SNAPSHOT_KEY, SNAPSHOT_ROWS, TYPE_KEY
from lossledger.sources.delivery import Source
from lossledger.sources.tables import read_table, create_working_store

TYPE_COUNTS_JOB = Path(__file__).with_name("type_counts_job.yaml")

# Example of a custom task kind: extracts the stated count for each type in each file.
TYPE_COUNT = TaskKind((*TYPE_KEY, "type_ttl_count"), lambda df: df.distinct())


def summarise_file_outcomes(load_result: LoadResult) -> DataFrame:
    """Return one row per file and task, with the task's metadata and the ``n_offered`` row count.

    The ``outcome`` is ``refused`` for the first task that rejected the file, ``skipped`` for
    subsequent tasks, and otherwise ``loaded``.
    """
    reports, rejected = [], None
    for task, delivery in load_result.turns:
        files = delivery.files.rows.select("file_path", *task.metadata)
        outcomes = {
            "loaded": files.join(task.count_per_file(delivery), "file_path", "left")
        }
        skipped = rejected
        rejected = delivery.refused.select("file_path")
        if skipped is None:
            outcomes["refused"] = rejected
        else:
            outcomes |= {"refused": rejected.subtract(skipped), "skipped": skipped}
        for outcome, df in outcomes.items():
            labels = {"table_name": lit(task.table), "outcome": lit(outcome)}
            reports.append(df.withColumns(labels))
    return union_by_name(reports).fillna({"n_offered": 0})


def run_job_file(
    spark: SparkSession, data_dir: str, source: Source | None = None
) -> DataFrame:
    """Populate a new store using a job file with per-task name rules and a custom task kind.

    Loads the CSV files in ``source``, defaulting to the pending snapshot rows. Rejection reasons
    are recorded in the store's ``refused_files`` table.
    """
    fragments = fragments_by_column(read_table(spark, data_dir, NAME_RULES))
    job = read_job(
        TYPE_COUNTS_JOB, fragments=fragments, kinds={"type_count": TYPE_COUNT}
    )
    source = read_table(spark, data_dir, SNAPSHOT_ROWS) if source is None else source
    outcomes = summarise_file_outcomes(
        run_load(spark, source, job, create_working_store(spark, data_dir))
    )
    return outcomes.select(
        "file_path", "table_name", "outcome", *SNAPSHOT_KEY, "n_offered"
    )
