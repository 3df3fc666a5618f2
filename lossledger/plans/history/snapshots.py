"""Order each list's snapshots and query its current and month-end state.

One list can hold a large share of all rows, so to avoid skew its rows are never sorted in a window.
The order is computed on the calendar, which has one row per list and date, and then joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_first,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    isnotnull,
    lag,
    last_day,
    lead,
    lit,
    months_between,
    row_number,
    sequence,
    shiftright,
    trunc,
    xxhash64,
)

from lossledger.functions.dates import parse_strict_date
from lossledger.operators.bitsets import edges, pack
from lossledger.operators.bundles import bundle, unbundle
from lossledger.operators.grouping import (
    count_distinct,
    max_row_per_group,
    min_row_per_group,
)
from lossledger.operators.joins import Dimension
from lossledger.operators.neighbours import BLOCK_BITS
from lossledger.operators.partitioning import tasks_for
from lossledger.schema import (
    CATEGORY_KEY,
    LIST_KEY,
    LOSS_ITEM,
    PROOFS,
    RECORD_KEY,
    SNAPSHOT_KEY,
    TYPE_KEY,
)
from lossledger.sources.tables import read_table


def build_snapshot_calendar(losses: DataFrame) -> Dimension:
    """Compute ``snapshot_no``, ``previous_as_of`` and ``next_as_of`` in ``as_of`` string order."""
    list_window = Window.partitionBy(*LIST_KEY).orderBy("as_of")
    calendar_cols = {
        "snapshot_no": row_number().over(list_window),
        "previous_as_of": lag("as_of").over(list_window),
        "next_as_of": lead("as_of").over(list_window),
    }
    return Dimension.computed(
        losses.select(*SNAPSHOT_KEY).distinct().withColumns(calendar_cols), SNAPSHOT_KEY
    )


def index_by_snapshot_no(calendar: Dimension, *columns: str) -> Dimension:
    """Return the calendar's ``columns`` keyed by list and ``snapshot_no``."""
    return calendar.keyed_by([*LIST_KEY, "snapshot_no"]).select(*columns)


def build_dated_calendar(losses: DataFrame) -> Dimension:
    """Return snapshots with a valid date, adding ``day`` and the list's ``next_day``, if any."""
    parsed = (
        losses.select(*SNAPSHOT_KEY)
        .distinct()
        .withColumn("day", parse_strict_date(col("as_of")))
    )
    list_window = Window.partitionBy(*LIST_KEY).orderBy(asc_nulls_first("day"))
    days = parsed.withColumn("next_day", lead("day").over(list_window)).where(
        isnotnull("day")
    )
    return Dimension.computed(days, SNAPSHOT_KEY, final_day=F.max("as_of"))


def get_latest_snapshots(df: DataFrame) -> DataFrame:
    """Filter the loss or summary table to the rows with each list's maximum ``as_of``."""
    dates = max_row_per_group(df.select(*SNAPSHOT_KEY).distinct(), LIST_KEY, ["as_of"])
    latest = Dimension.computed(dates, SNAPSHOT_KEY)
    return latest.join(latest.in_range(df), "left_semi")


def get_current_records(losses: DataFrame) -> DataFrame:
    """Deduplicate each list's latest snapshot, keeping the lowest (loss type, proof ID) row."""
    return min_row_per_group(
        get_latest_snapshots(losses), RECORD_KEY, ["loss_type", "proof_id"]
    )


def with_proof_text(
    df: DataFrame, proofs: DataFrame, costly: bool = False
) -> DataFrame:
    """Add the ``proof`` text for each row's ``proof_id``, or null if it is not stored.

    If ``df`` has the loss table's columns and ``proofs`` is large, each loss state is joined once
    for all of its dates. Its output rows are then adjacent, so the repeated link compresses well.
    """
    proof_lookup = Dimension.stored(
        proofs.select(col("id").alias("proof_id"), "proof"), ["proof_id"]
    )
    if proof_lookup.is_small or costly or df.columns != list(LOSS_ITEM.columns):
        return proof_lookup.join(df, "left", costly)
    joined = proof_lookup.join(_group_dates_by_state(df), "left", costly=True)
    return unbundle(joined, ["as_of"]).select(*df.columns, "proof")


def _group_dates_by_state(losses: DataFrame) -> DataFrame:
    """Bundle rows that differ only in ``as_of``.

    Dates are stored separately, so rows are first repartitioned by type and ``loss_id`` block.
    """
    n_tasks = tasks_for(losses.sparkSession, losses.count())
    block_hash = xxhash64(*LIST_KEY, *TYPE_KEY, shiftright("loss_id", BLOCK_BITS))
    return bundle(
        losses.repartition(n_tasks, block_hash).sortWithinPartitions(block_hash),
        ["as_of"],
    )


def build_presence_bitmaps(
    losses: DataFrame, calendar: Dimension, columns: Sequence[str]
) -> DataFrame:
    """Build bitmaps of the snapshot numbers at which each value of ``columns`` is in its list.

    This is the only step of a history job that processes every row. See
    :mod:`lossledger.operators.bitsets` for the available bitmap operations.
    """
    return pack(calendar.select("snapshot_no").join(losses), columns, "snapshot_no")


def find_presence_changes(bitmaps: DataFrame, calendar: Dimension) -> DataFrame:
    """Find values added (``begins``) or removed between ``previous_as_of`` and ``as_of``."""
    dates = index_by_snapshot_no(
        calendar.where(isnotnull("previous_as_of")), "as_of", "previous_as_of"
    )
    return dates.join(edges(bitmaps, "snapshot_no"), costly=True)


def count_records_at_month_end(losses: DataFrame) -> DataFrame:
    """Count records per category in each list's latest snapshot as of every month end.

    Only snapshots that are current at a month end are aggregated, and each only once.
    """
    calendar = build_dated_calendar(losses)
    final_month_end = last_day(lit(calendar.measures["final_day"]).cast("date"))
    superseded_on = coalesce("next_day", date_add(final_month_end, 1))
    n_month_ends = months_between(trunc(superseded_on, "month"), trunc("day", "month"))

    counts = (
        calendar.where(n_month_ends > 0)
        .join(losses)
        .groupBy(*CATEGORY_KEY, "day", "next_day")
        .agg(count_distinct("type_name", "loss_id").alias("n_records"))
    )
    month_end = last_day(add_months("day", col("month_no") - 1))
    return counts.withColumn(
        "month_no", explode(sequence(lit(1), n_month_ends.cast("int")))
    ).select(
        month_end.alias("month_end"),
        *CATEGORY_KEY,
        col("day").alias("snapshot_date"),
        datediff(month_end, "day").alias("age_days"),
        "n_records",
    )


def current_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated losses in each list's latest snapshot, with their proof links."""
    current = get_current_records(read_table(spark, data_dir, LOSS_ITEM))
    return with_proof_text(
        current, read_table(spark, data_dir, PROOFS), costly=True
    ).select(*RECORD_KEY, "as_of", "loss_type", "proof_id", "proof")


def month_end_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report record counts from each list's latest snapshot as of every month end."""
    return count_records_at_month_end(read_table(spark, data_dir, LOSS_ITEM))
