"""Load snapshot rows into the store as they arrive."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from lossledger.operators.joins import null_safe_join, lookup
from lossledger.plans.history.snapshots import with_proof_text
from lossledger.plans.intake.parsing import get_distinct_headings
from lossledger.plans.loading.load import insert_task
from lossledger.plans.loading.tasks import LoadJob, get_refused_files
from lossledger.schema import (
    HEADING_COLUMNS,
    LOSS_ITEM,
    PROOFS,
    SNAPSHOT_ROWS,
    STORE_TABLES,
    TableSpec,
    text_columns,
)
from lossledger.sources.delivery import Delivery, receive_delivery
from lossledger.sources.store import Store
from lossledger.sources.tables import read_rules, create_working_store
from lossledger.streaming.feed import ParquetFeed, start_exactly_once_stream

# A file's rows can span micro-batches. Track its headings so that each is summarised only once.
SEEN_HEADINGS = TableSpec("seen_headings", text_columns("file_path", *HEADING_COLUMNS))
REFUSED_ROWS = TableSpec("refused_rows", {**SNAPSHOT_ROWS.columns, "problem": "string"})


def start_load(feed: ParquetFeed, store: Store, job: LoadJob) -> StreamingQuery:
    """Start a stream that runs the job's tasks on each micro-batch, creating any missing tables.

    Rows from files whose name cannot be resolved are quarantined in ``refused_rows``.
    """

    def load_batch(batch_df: DataFrame) -> None:
        delivery = receive_delivery(store.spark, batch_df, job.rules)
        task_inputs = job.turns(delivery)
        if not (refused_files := get_refused_files(task_inputs)).isEmpty():
            store.insert(
                REFUSED_ROWS.name, lookup(batch_df, refused_files, ["file_path"])
            )
        headings = _record_new_headings(store, delivery)
        for task, task_input in task_inputs:
            insert_task(
                store,
                task,
                (
                    replace(task_input, rows=headings)
                    if task.kind == "summary"
                    else task_input
                ),
            )

    store.create_tables([*job.tables, SEEN_HEADINGS, REFUSED_ROWS])
    return start_exactly_once_stream(feed, store, "load", load_batch)


def _record_new_headings(store: Store, delivery: Delivery) -> DataFrame:
    """Insert and return the headings of accepted files that were not seen in an earlier batch."""
    headings = delivery.stamp(get_distinct_headings(delivery.rows), [])
    seen_headings = delivery.stamp(
        delivery.files.in_range(store.read(SEEN_HEADINGS.name)), []
    )
    new_headings = null_safe_join(
        headings, seen_headings.hint("merge"), seen_headings.columns, "left_anti"
    )
    return store.insert(SEEN_HEADINGS.name, new_headings).inserted


def stream_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream snapshot rows into a clone of the store, with exactly-once semantics across restarts.

    Returns the appended items with their proof URLs and a flag for URLs that are new to the store.
    """
    store = create_working_store(spark, data_dir, *STORE_TABLES)
    start_version = store.version
    last_known_id = store.last_id(PROOFS.name)
    job = LoadJob(read_rules(spark, data_dir))
    start_load(ParquetFeed.of_data_folder(data_dir), store, job).awaitTermination()

    items = with_proof_text(
        store.read(LOSS_ITEM.name, since=start_version), store.read(PROOFS.name)
    )
    is_new = coalesce(col("proof_id") > last_known_id, lit(False))
    return items.withColumn("proof_is_new", is_new).drop("proof_id")
