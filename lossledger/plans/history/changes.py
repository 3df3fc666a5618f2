"""Change data capture between consecutive snapshots of a list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, struct, when

from lossledger.operators.bitsets import (
    edges,
    deduplicate_bits,
    with_membership,
    union_bitsets,
)
from lossledger.operators.grouping import count_distinct
from lossledger.operators.joins import with_group_totals
from lossledger.plans.history.snapshots import (
    index_by_snapshot_no,
    build_presence_bitmaps,
    build_snapshot_calendar,
    find_presence_changes,
)
from lossledger.schema import LIST_KEY, LOSS_ITEM, RECORD_KEY, TYPE_KEY
from lossledger.scratch import materialise
from lossledger.sources.tables import read_table


def detect_state_changes(losses: DataFrame, state_cols: Sequence[str]) -> DataFrame:
    """Return a row per record and pair of consecutive snapshots in which ``state_cols`` differ.

    Duplicates within a snapshot resolve to the minimum state, nulls last. The ``old`` and ``new``
    structs hold the two states; one is null if the record is absent from that snapshot.
    """
    calendar = build_snapshot_calendar(losses)
    bitmaps = deduplicate_bits(
        build_presence_bitmaps(losses, calendar, [*RECORD_KEY, *state_cols]),
        RECORD_KEY,
        state_cols,
    )
    return (
        find_presence_changes(bitmaps, calendar)
        .groupBy(*RECORD_KEY, "as_of", "previous_as_of")
        .agg(*_old_and_new_value_aggs(state_cols))
        .where(~col("old").eqNullSafe(col("new")))
    )


def build_change_feed(losses: DataFrame) -> DataFrame:
    """Return the records added, removed or changed in each snapshot, with old and new values."""
    old, new = col("old"), col("new")
    kind = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return detect_state_changes(losses, ["loss_type", "proof_id"]).select(
        *RECORD_KEY,
        "as_of",
        "previous_as_of",
        kind.alias("change_kind"),
        old["loss_type"].alias("old_loss_type"),
        new["loss_type"].alias("new_loss_type"),
        old["proof_id"].alias("old_proof_id"),
        new["proof_id"].alias("new_proof_id"),
    )


def count_fate_transitions(losses: DataFrame) -> DataFrame:
    """Count status transitions per category, with each pair's share of its ``from_type`` total."""
    transitions = (
        detect_state_changes(losses, ["loss_type"])
        .dropna(subset=["old", "new"])
        .withColumns(
            {"from_type": col("old.loss_type"), "to_type": col("new.loss_type")}
        )
        .groupBy("category_name", "from_type", "to_type")
        .agg(
            count("*").alias("n_transitions"),
            count_distinct(*RECORD_KEY).alias("n_records"),
        )
    )
    with_totals = with_group_totals(
        materialise(transitions, "transitions"),
        ["category_name", "from_type"],
        n_from=F.sum("n_transitions"),
    )
    return with_totals.withColumn("share", col("n_transitions") / col("n_from")).drop(
        "n_from"
    )


def find_reclassified_proofs(losses: DataFrame) -> DataFrame:
    """Find proofs cited under exactly one type in a snapshot and exactly one other in the next.

    Types that start or stop citing a proof are counted per snapshot, and a running sum gives the
    number currently citing it. Even a gallery cited under every type needs only one row per date.
    """
    calendar = build_snapshot_calendar(losses)
    bitmaps = materialise(
        build_presence_bitmaps(losses, calendar, [*LIST_KEY, *TYPE_KEY, "proof_id"]),
        "citations",
    )
    running_window = Window.partitionBy(*LIST_KEY, "proof_id").orderBy("snapshot_no")
    reclassified = (
        edges(bitmaps.where(isnotnull("proof_id")), "snapshot_no")
        .groupBy(*LIST_KEY, "proof_id", "snapshot_no")
        .agg(
            count_if("begins").alias("n_starting"),
            count_if(~col("begins")).alias("n_stopping"),
            *_old_and_new_value_aggs(TYPE_KEY),
        )
        .withColumn(
            "n_citing",
            F.sum(col("n_starting") - col("n_stopping")).over(running_window),
        )
        .where("n_starting = 1 AND n_stopping = 1 AND n_citing = 1 AND old != new")
        .select(*LIST_KEY, "snapshot_no", "proof_id", "old.*", "new")
    )
    with_dates = index_by_snapshot_no(calendar, "as_of").join(reclassified, costly=True)
    with_presence = with_membership(
        with_dates, "snapshot_no", union_bitsets(bitmaps, [*LIST_KEY, *TYPE_KEY])
    )
    return with_presence.select(
        *LIST_KEY,
        "as_of",
        "proof_id",
        col("category_name").alias("old_category"),
        col("type_name").alias("old_type"),
        col("new.category_name").alias("new_category"),
        col("new.type_name").alias("new_type"),
        col("found").alias("old_type_remains"),
    )


def _old_and_new_value_aggs(columns: Sequence[str]) -> list[Column]:
    """Build aggregates over presence changes for the ``old`` and ``new`` values of ``columns``."""
    value = struct(*columns)
    is_start = col("begins")
    return [
        F.min(when(~is_start, value)).alias("old"),
        F.min(when(is_start, value)).alias("new"),
    ]


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a change feed of added, removed and changed losses from full snapshots."""
    return build_change_feed(read_table(spark, data_dir, LOSS_ITEM))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loss status transitions, such as abandoned to captured, per category."""
    return count_fate_transitions(read_table(spark, data_dir, LOSS_ITEM))


def reclassified_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find evidence that moved from one equipment type to another between snapshots."""
    return find_reclassified_proofs(read_table(spark, data_dir, LOSS_ITEM))
