"""Idempotent loads: each snapshot is read from its latest file and stored once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from lossledger.operators.grouping import count_rows_by_key, union_by_name
from lossledger.operators.joins import Dimension, null_safe_join
from lossledger.plans.loading.load import insert_task
from lossledger.plans.loading.tasks import ALL_TASKS, SnapshotTasks, Task
from lossledger.schema import SNAPSHOT_KEY, STORE_TABLES
from lossledger.scratch import materialise
from lossledger.sources.delivery import Delivery
from lossledger.sources.store import Store
from lossledger.sources.tables import read_pending_snapshots, create_working_store


def load_missing(
    delivery: Delivery, store: Store, tasks: Sequence[Task] = ALL_TASKS
) -> DataFrame:
    """Append the delivered snapshots missing from each table; return prior status and row counts.

    Each append is a single commit and depends only on the contents of its target table, so the
    job can be safely restarted after an interruption at any point.
    """
    tasks = SnapshotTasks.among(tasks)
    snapshots = Dimension.computed(delivery.latest_files(SNAPSHOT_KEY), SNAPSHOT_KEY)
    stored_counts = count_rows_by_key(
        SNAPSHOT_KEY,
        n_summary=snapshots.in_range(store.read(tasks.summary.table)),
        n_items=snapshots.in_range(store.read(tasks.items.table)),
    )
    files = snapshots.rows.join(stored_counts, list(SNAPSHOT_KEY), "left")
    latest = delivery.only(files.fillna(0, ["n_summary", "n_items"]))
    has_summary = col("n_summary") > 0
    has_items = col("n_items") > 0

    summary_result = insert_task(store, tasks.summary, latest.where(~has_summary))
    insert_task(store, tasks.proofs, latest)
    items_result = insert_task(store, tasks.items, latest.where(~has_items))

    inserted_counts = count_rows_by_key(
        SNAPSHOT_KEY,
        n_summary_added=summary_result.inserted,
        n_items_added=items_result.inserted,
    )
    status = when(has_summary & has_items, "complete").when(
        has_summary | has_items, "partial"
    )
    return (
        latest.files.rows.join(inserted_counts, list(SNAPSHOT_KEY), "left")
        .fillna(0, ["n_summary_added", "n_items_added"])
        .select(
            *SNAPSHOT_KEY,
            col("file_path").alias("source_file"),
            status.otherwise("absent").alias("found"),
            "n_summary_added",
            "n_items_added",
            (col("n_items") + col("n_items_added")).alias("n_items_after"),
        )
    )


def replace_snapshots(
    delivery: Delivery, store: Store, tasks: Sequence[Task] = ALL_TASKS
) -> DataFrame:
    """Replace the delivered snapshots in the store; return all snapshots' counts before and after.

    All three tables are updated in one commit, so a failure leaves existing snapshots intact. Only
    the data files that contain a replaced snapshot are rewritten.
    """
    tasks = SnapshotTasks.among(tasks)
    snapshots = Dimension.computed(delivery.latest_files(SNAPSHOT_KEY), SNAPSHOT_KEY)
    latest = delivery.only(snapshots.rows)
    counts_before = materialise(
        _count_stored_rows(store, tasks, "before"), "snapshot-counts"
    )
    # Look up only the snapshot keys already in the store. These can still be broadcast when the
    # full delivery is far too large, which avoids shuffling every stored row for its dates.
    existing_keys = null_safe_join(
        snapshots.select().rows,
        counts_before.select(*SNAPSHOT_KEY),
        SNAPSHOT_KEY,
        "left_semi",
    )
    keys_to_replace = Dimension.computed(existing_keys, SNAPSHOT_KEY)
    with store.transaction():
        insert_task(store, tasks.proofs, latest)
        for task in (tasks.summary, tasks.items):
            store.delete(task.table, keys_to_replace)
            insert_task(store, task, latest)

    count_columns = (
        "n_summary_before",
        "n_summary_after",
        "n_items_before",
        "n_items_after",
    )
    counts = (
        union_by_name([counts_before, _count_stored_rows(store, tasks, "after")])
        .groupBy(*SNAPSHOT_KEY)
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in count_columns))
    )
    source_files = latest.files.rows.select(
        *SNAPSHOT_KEY, col("file_path").alias("source_file")
    )
    return source_files.join(counts, list(SNAPSHOT_KEY), "right")


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete partially loaded snapshots and load missing ones without duplicating stored rows."""
    store = create_working_store(spark, data_dir, *STORE_TABLES)
    return load_missing(read_pending_snapshots(spark, data_dir), store)


def replace_redelivered_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending snapshots, replacing stored ones that were corrected or redelivered."""
    store = create_working_store(spark, data_dir, *STORE_TABLES)
    return replace_snapshots(read_pending_snapshots(spark, data_dir), store)


def _count_stored_rows(store: Store, tasks: SnapshotTasks, suffix: str) -> DataFrame:
    """Count stored rows per snapshot as ``n_summary_<suffix>`` and ``n_items_<suffix>``."""
    tables = {
        f"n_summary_{suffix}": tasks.summary.table,
        f"n_items_{suffix}": tasks.items.table,
    }
    return count_rows_by_key(
        SNAPSHOT_KEY, **{name: store.read(table) for name, table in tables.items()}
    )
