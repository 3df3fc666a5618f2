"""Append loads for a data directory. Each runs against its own copy of the store."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    isnotnull,
    isnull,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from lossledger.operators.bundles import bundle
from lossledger.operators.partitioning import MAX_ROWS_PER_TASK, tasks_for
from lossledger.plans.history.snapshots import with_proof_text
from lossledger.plans.loading.load import insert_task, run_load
from lossledger.plans.loading.tasks import (
    ITEMS_TASK,
    PROOFS_TASK,
    SUMMARY_TASK,
    LoadJob,
    Task,
)
from lossledger.schema import (
    INBOX_LINES,
    LOSS_ITEM,
    PROOFS,
    OBSERVATION_KEY,
    SNAPSHOT_KEY,
    SNAPSHOT_ROWS,
    STORE_TABLES,
    SUMMARY,
)
from lossledger.scratch import output_folder, report, save
from lossledger.sources.delivery import Source
from lossledger.sources.store import InsertResult, Store
from lossledger.sources.tables import (
    read_rules,
    read_table,
    read_pending_snapshots,
    create_working_store,
)

KEYED_LOSS_ITEM = replace(LOSS_ITEM, not_null=("type_name",), unique=(OBSERVATION_KEY,))


def build_snapshot_inventory(store: Store) -> DataFrame:
    """Return the stated total and summary, item and proof counts per snapshot with summary rows."""
    summary_stats = (
        store.read(SUMMARY.name)
        .groupBy(*SNAPSHOT_KEY)
        .agg(count("*").alias("n_summary_rows"), F.sum("total").alias("stated_total"))
    )
    joined = summary_stats.join(
        _count_items_per_snapshot(store.read(LOSS_ITEM.name)),
        list(SNAPSHOT_KEY),
        "left",
    )
    return joined.fillna(0, ["n_items", "n_proofs", "n_unlinked"])


def full_load(
    spark: SparkSession, data_dir: str, source: Source | None = None
) -> DataFrame:
    """Run the end-to-end load, from raw CSV to the store's three tables and their CSV folders.

    Loads the CSV files in ``source``, defaulting to the inbox. Returns the appended items as read
    back from the store, with each proof id resolved to its link.
    """
    store = create_working_store(spark, data_dir, *STORE_TABLES)
    source = read_table(spark, data_dir, INBOX_LINES) if source is None else source
    job = LoadJob(read_rules(spark, data_dir))
    load_result = run_load(spark, source, job, store, output_folder(spark, "csv"))
    items = load_result.tables[LOSS_ITEM.name].inserted
    return with_proof_text(items, store.read(PROOFS.name)).drop("proof_id")


def load_category_summary(
    spark: SparkSession, data_dir: str, source: Source | None = None
) -> DataFrame:
    """Append the counters of each file's headings to the summary table; return the new rows."""
    store = create_working_store(spark, data_dir, SUMMARY)
    return _run_single_task(SUMMARY_TASK, store, data_dir, source).inserted


def load_proofs(
    spark: SparkSession, data_dir: str, source: Source | None = None
) -> DataFrame:
    """Insert new proof links with generated ids, skipping existing links.

    Returns each incoming link with its id after the load, and ``stored_id`` if it already existed.
    """
    store = create_working_store(spark, data_dir, PROOFS)
    last_existing_id = store.last_id(PROOFS.name)
    incoming = _run_single_task(PROOFS_TASK, store, data_dir, source).offered
    ids = store.read(PROOFS.name).groupBy("proof").agg(F.min("id").alias("id"))
    stored_id = when(col("id") <= last_existing_id, col("id"))
    return ids.join(incoming.hint("merge"), "proof", "left_semi").withColumn(
        "stored_id", stored_id
    )


def load_loss_items(
    spark: SparkSession, data_dir: str, source: Source | None = None
) -> DataFrame:
    """Append one row per loss, with file metadata and stored proof id; return the new rows.

    The CSV copy is gzipped because, uncompressed, it is larger than all other output combined.
    """
    store = create_working_store(spark, data_dir, PROOFS, LOSS_ITEM)
    return _run_single_task(
        ITEMS_TASK, store, data_dir, source, compression="gzip"
    ).inserted


def init_store_and_backfill(
    spark: SparkSession, data_dir: str, source: Source | None = None
) -> DataFrame:
    """Create an empty store, backfill it from a full archive and return its snapshot inventory."""
    store = Store(spark, output_folder(spark, "store"))
    source = read_table(spark, data_dir, SNAPSHOT_ROWS) if source is None else source
    run_load(spark, source, LoadJob(read_rules(spark, data_dir)), store)
    return build_snapshot_inventory(store)


def append_or_ignore_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append items, skipping rows that violate the unique or not-null constraints."""
    store = create_working_store(spark, data_dir, PROOFS, KEYED_LOSS_ITEM)
    insert_result = insert_task(
        store, ITEMS_TASK, read_pending_snapshots(spark, data_dir)
    )
    report(spark, "loss_item-counts", insert_result.counts)
    return insert_result.inserted


def _count_items_per_snapshot(items: DataFrame) -> DataFrame:
    """Count the items, distinct proofs and items without a proof id in each snapshot.

    ``count_distinct`` would buffer, spill and shuffle the snapshot key with every proof id. Instead,
    ids are shuffled as arrays and hashed into enough buckets per snapshot for each to fit in a task.
    """
    n_unlinked = count_if(isnull("proof_id")).alias("n_unlinked")
    counts = items.groupBy(*SNAPSHOT_KEY).agg(count("*").alias("n_items"), n_unlinked)
    sizes = save(
        counts, "snapshot-sizes", largest=F.max("n_items"), total=F.sum("n_items")
    )
    n_buckets = (sizes.measures["largest"] or 0) // MAX_ROWS_PER_TASK + 1
    n_partitions = tasks_for(items.sparkSession, sizes.measures["total"] or 0)

    proof_refs = items.select(*SNAPSHOT_KEY, "proof_id").where(isnotnull("proof_id"))
    bucketed = proof_refs.withColumn(
        "_slice", pmod(xxhash64("proof_id"), lit(n_buckets))
    )
    proof_counts = (
        bundle(bucketed, ["proof_id"], repeats=False)
        .repartition(n_partitions, *SNAPSHOT_KEY, "_slice")
        .groupBy(*SNAPSHOT_KEY, "_slice")
        .agg(size(array_distinct(flatten(collect_list("proof_id")))).alias("n_proofs"))
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.sum("n_proofs").alias("n_proofs"))
    )
    joined = sizes.rows.join(proof_counts, list(SNAPSHOT_KEY), "left")
    return joined.select(*SNAPSHOT_KEY, "n_items", "n_proofs", "n_unlinked")


def _run_single_task(
    task: Task, store: Store, data_dir: str, source: Source | None, **csv_options: str
) -> InsertResult:
    """Run one task on the pending snapshot rows, or on CSV files with strict header validation."""
    spark = store.spark
    source = read_table(spark, data_dir, SNAPSHOT_ROWS) if source is None else source
    job = LoadJob(read_rules(spark, data_dir), (task,))
    output = output_folder(spark, "csv")
    load_result = run_load(
        spark, source, job, store, output, strict_headers=True, csv_options=csv_options
    )
    insert_result = load_result.tables[task.table]
    report(spark, f"{task.table}-counts", insert_result.counts)
    return insert_result
