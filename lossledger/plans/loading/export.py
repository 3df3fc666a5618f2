"""Write each task's rows to CSV folders named after the source files' metadata."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, concat_ws, count, lit

from lossledger.operators.grouping import max_row_per_group, union_by_name
from lossledger.plans.loading.tasks import ALL_TASKS, Task
from lossledger.schema import SNAPSHOT_ROWS
from lossledger.scratch import output_folder
from lossledger.sources.csv_writer import read_csv_folders, write_csv_folders
from lossledger.sources.delivery import Delivery, Source, receive_delivery
from lossledger.sources.tables import read_rules, read_table

# Number of source file lines per CSV part file in an output folder.
LINES_PER_PART = 250_000


def export_task(
    delivery: Delivery, task: Task, output: str, proofs: DataFrame | None = None
) -> DataFrame:
    """Write a task's rows to ``<metadata values>_<table>`` folders; return folder and source_file.

    If several files map to the same folder, only the latest to arrive is parsed and written.
    """
    folder_name = concat_ws("_", *task.metadata, lit(task.table))
    n_parts = ceil(col("n_rows") / LINES_PER_PART)
    files = delivery.files.rows.withColumns({"folder": folder_name, "n_parts": n_parts})
    latest = delivery.only(
        max_row_per_group(files, ["folder"], ["arrived_at", "file_path"])
    )
    folders = latest.files.rows.select("folder", col("file_path").alias("source_file"))
    write_csv_folders(
        task.rows(latest, proofs, carry=["folder", "n_parts"]), output, folders
    )
    return folders


def export_and_count(
    delivery: Delivery, tasks: Sequence[Task], output: str
) -> DataFrame:
    """Export ``tasks``, then read the output back and return each non-empty folder's row count."""
    manifests = []
    for task in tasks:
        folders = export_task(delivery, task, output)
        if folders.isEmpty():
            exported = folders
        else:
            pattern = f"{output}/*{task.table}"
            schema = task.rows(delivery).schema
            exported = read_csv_folders(folders.sparkSession, pattern, schema, folders)
            if task.kind == "proofs":
                exported = exported.where(col("proof") != "")
        counts = exported.groupBy("folder").agg(count("*").alias("n_rows"))
        manifests.append(
            folders.join(counts, "folder").withColumn("table_name", lit(task.table))
        )
    return union_by_name(manifests).select(
        "folder", "table_name", "source_file", "n_rows"
    )


def export_snapshot_folders(
    spark: SparkSession, data_dir: str, source: Source | None = None
) -> DataFrame:
    """Run the load without a store, writing to CSV folders named after each file's metadata.

    Exports the CSV files in ``source``, defaulting to the pending snapshot rows.
    """
    source = read_table(spark, data_dir, SNAPSHOT_ROWS) if source is None else source
    delivery = receive_delivery(spark, source, read_rules(spark, data_dir))
    return export_and_count(delivery, ALL_TASKS, output_folder(spark, "export"))
