"""Keep the current losses table in sync with each list's latest file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, struct, when

from lossledger.operators.grouping import union_by_name
from lossledger.plans.history.snapshots import get_current_records, with_proof_text
from lossledger.plans.loading.tasks import build_item_rows
from lossledger.schema import (
    LIST_KEY,
    LOSS_ITEM,
    PROOFS,
    RECORD_KEY,
    TYPE_KEY,
    TableSpec,
    text_columns,
)
from lossledger.scratch import materialise
from lossledger.sources.delivery import Delivery
from lossledger.sources.store import Store
from lossledger.sources.tables import (
    read_table,
    read_pending_snapshots,
    create_working_store,
)

CURRENT_LOSSES = TableSpec(
    "current_losses",
    {
        **text_columns(*LIST_KEY, *TYPE_KEY),
        "loss_id": "int",
        **text_columns("as_of", "loss_type", "proof"),
    },
)


def upsert_latest_snapshots(delivery: Delivery, store: Store) -> DataFrame:
    """Upsert each list's latest file into ``current_losses``; return every record's ``outcome``.

    A file older than its list's rows in the table is ignored. Inserts, updates and deletes are
    committed atomically, and ``as_of`` is set to the file's date on all rows of a merged list.
    """
    target = store.read(CURRENT_LOSSES.name)
    watermarks = target.groupBy(*LIST_KEY).agg(F.max("as_of").alias("merged_as_of"))
    latest = delivery.only(
        delivery.latest_files(LIST_KEY, first_by=["as_of"])
        .join(watermarks, list(LIST_KEY), "left")
        .where(col("as_of") >= coalesce("merged_as_of", "as_of"))
    )
    lists_to_merge = latest.files.keyed_by(LIST_KEY).select("as_of")
    source = build_item_rows(latest, LIST_KEY).withColumnRenamed("loss_proof", "proof")

    # A single aggregation deduplicates the source rows and matches them to the target.
    state = struct("loss_type", isnull("proof").alias("unproven"), "proof")
    dfs = [
        target.select(*RECORD_KEY, state.alias("old")),
        source.select(*RECORD_KEY, state.alias("new")),
    ]
    paired = (
        union_by_name(dfs)
        .groupBy(*RECORD_KEY)
        .agg(F.min("old").alias("old"), F.min("new").alias("new"))
    )
    old, new = col("old"), col("new")
    outcome = (
        when(old.isNull(), "inserted")
        .when(old != new, "updated")
        .when(new.isNull() & isnotnull("as_of"), "deleted")
        .otherwise("kept")
    )
    merged = lists_to_merge.join(materialise(paired, "merge"), "left").select(
        *RECORD_KEY,
        "as_of",
        coalesce(new, old)["loss_type"].alias("loss_type"),
        coalesce(new, old)["proof"].alias("proof"),
        outcome.alias("outcome"),
    )

    upserts = merged.where(isnotnull("as_of") & (col("outcome") != "deleted"))
    with store.transaction():
        store.delete(CURRENT_LOSSES.name, lists_to_merge)
        store.insert(CURRENT_LOSSES.name, upserts.drop("outcome"))
    return merged.drop("as_of")


def merge_current_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each list's latest snapshot into ``current_losses``; return each record's outcome."""
    current = get_current_records(read_table(spark, data_dir, LOSS_ITEM))
    proofs = read_table(spark, data_dir, PROOFS)
    store = create_working_store(spark, data_dir)
    store.create_tables([CURRENT_LOSSES])
    store.overwrite(CURRENT_LOSSES.name, with_proof_text(current, proofs, costly=True))
    return upsert_latest_snapshots(read_pending_snapshots(spark, data_dir), store)
