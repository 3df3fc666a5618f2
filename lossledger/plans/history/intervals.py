"""Compact loss snapshots into validity intervals (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, explode, lag, lead, sequence

from lossledger.operators.bitsets import edges
from lossledger.operators.joins import Dimension, lookup
from lossledger.plans.history.snapshots import (
    index_by_snapshot_no,
    build_presence_bitmaps,
    build_snapshot_calendar,
)
from lossledger.schema import (
    LIST_KEY,
    LOSS_ITEM,
    SNAPSHOT_KEY,
    STATE_COLUMNS,
    TableSpec,
    text_columns,
)
from lossledger.sources.store import Store
from lossledger.sources.tables import create_working_store

LOSS_INTERVALS = TableSpec(
    "loss_intervals",
    {
        **{name: LOSS_ITEM.columns[name] for name in STATE_COLUMNS},
        **text_columns("valid_from", "valid_to"),
        "n_snapshots": "bigint",
    },
)
SNAPSHOT_DATES = TableSpec(
    "snapshot_dates", {**text_columns(*SNAPSHOT_KEY), "snapshot_no": "int"}
)


def build_validity_intervals(losses: DataFrame, calendar: Dimension) -> DataFrame:
    """Return one row per state and run of consecutive snapshots.

    ``valid_to`` is exclusive, or null for an open interval. Each window partition holds the
    boundaries of one state, at most two per date.
    """
    dates = index_by_snapshot_no(calendar, "as_of")
    boundaries = edges(
        build_presence_bitmaps(losses, calendar, STATE_COLUMNS), "snapshot_no"
    )
    state_window = Window.partitionBy(*STATE_COLUMNS).orderBy("snapshot_no")
    snapshot_no = col("snapshot_no")
    previous_no = lag(snapshot_no).over(state_window)
    next_no = lead(snapshot_no).over(state_window)
    return (
        dates.join(boundaries, "left", costly=True)
        .withColumn(
            "cancelled",
            snapshot_no.eqNullSafe(previous_no) | snapshot_no.eqNullSafe(next_no),
        )
        .where(~col("cancelled"))
        .withColumns(
            {
                "valid_to": lead("as_of").over(state_window),
                "n_snapshots": next_no - snapshot_no,
            }
        )
        .where("begins")
        .select(
            *STATE_COLUMNS, col("as_of").alias("valid_from"), "valid_to", "n_snapshots"
        )
    )


def expand_intervals(intervals: DataFrame, dates: DataFrame) -> DataFrame:
    """Expand ``intervals`` into distinct loss rows using each list's snapshot ``dates``."""
    starts = dates.select(*LIST_KEY, "as_of", "snapshot_no").toDF(
        *LIST_KEY, "valid_from", "first"
    )
    snapshot_numbers = sequence(
        "first", (col("first") + col("n_snapshots") - 1).cast("int")
    )
    with_starts = lookup(intervals, starts, [*LIST_KEY, "valid_from"])
    exploded = with_starts.withColumn("snapshot_no", explode(snapshot_numbers))
    return lookup(exploded, dates, [*LIST_KEY, "snapshot_no"]).select(
        *LOSS_ITEM.columns
    )


def compact_history(store: Store) -> DataFrame:
    """Write the store's losses as ``loss_intervals`` and ``snapshot_dates``; return the former."""
    losses = store.read(LOSS_ITEM.name)
    calendar = build_snapshot_calendar(losses)
    with store.transaction():
        store.create_tables([LOSS_INTERVALS, SNAPSHOT_DATES])
        store.overwrite(LOSS_INTERVALS.name, build_validity_intervals(losses, calendar))
        store.overwrite(SNAPSHOT_DATES.name, calendar.rows)
    return store.read(LOSS_INTERVALS.name)


def compact_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace repeated full snapshots with validity intervals."""
    return compact_history(create_working_store(spark, data_dir, LOSS_ITEM))
