"""Find when each record was first listed and when its loss type was first revised."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, when

from lossledger.operators.bitsets import deduplicate_bits, unpack_ranges
from lossledger.operators.joins import Dimension
from lossledger.plans.history.snapshots import (
    index_by_snapshot_no,
    build_presence_bitmaps,
)
from lossledger.schema import RECORD_KEY


def find_first_revisions(losses: DataFrame, calendar: Dimension) -> DataFrame:
    """Return each record's ``first_as_of``, ``first_loss_type`` and ``revised_as_of``, if any.

    Only snapshots in ``calendar`` are considered. Records are deduplicated to their minimum
    ``loss_type`` per snapshot, so each window partition holds at most one row per date.
    """
    bitmaps = build_presence_bitmaps(losses, calendar, [*RECORD_KEY, "loss_type"])
    loss_type_ranges = unpack_ranges(
        deduplicate_bits(bitmaps, RECORD_KEY, ["loss_type"])
    )
    dates = index_by_snapshot_no(calendar, "as_of")
    record_window = Window.partitionBy(*RECORD_KEY).orderBy("snapshot_no")
    is_revised = col("loss_type") != col("first_loss_type")
    return (
        dates.join(
            loss_type_ranges.withColumnRenamed("first", "snapshot_no"), costly=True
        )
        .withColumn("first_loss_type", first("loss_type").over(record_window))
        .groupBy(*RECORD_KEY, "first_loss_type")
        .agg(
            F.min("as_of").alias("first_as_of"),
            F.min(when(is_revised, col("as_of"))).alias("revised_as_of"),
        )
    )
