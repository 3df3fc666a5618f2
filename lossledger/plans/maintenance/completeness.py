"""Completeness checks for the store: mismatched totals, missing loss ids and missing days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    isnotnull,
    lag,
    lit,
    shiftright,
    when,
    zeroifnull,
)

from lossledger.functions.dates import parse_strict_date
from lossledger.operators.bitsets import pack, unpack_ranges
from lossledger.operators.grouping import count_rows_by_key, union_by_name
from lossledger.schema import (
    FATES,
    LIST_KEY,
    LOSS_ITEM,
    SNAPSHOT_KEY,
    SUMMARY,
    TYPE_KEY,
)
from lossledger.scratch import materialise
from lossledger.sources.tables import read_table

# Loss ids are processed in blocks of 2**16, so the positive int range has at most 2**15 blocks.
BLOCK_BITS = 16


def find_inconsistent_counters(summary: DataFrame) -> DataFrame:
    """Find summary rows whose total is null or not the sum of their counters; count duplicates."""
    counter_sum = sum(col(fate).cast("bigint") for fate in FATES)
    return (
        summary.withColumn("counter_sum", counter_sum)
        .withColumn("difference", col("total") - col("counter_sum"))
        .where(~col("difference").eqNullSafe(0))
        .groupBy(*SNAPSHOT_KEY, "category_name", "total", "counter_sum", "difference")
        .agg(count("*").alias("n_rows"))
    )


def find_loss_id_gaps(losses: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Find the missing loss id ranges, from 1 to the maximum id, for each snapshot and type.

    Each range of consecutive ids is compared with the previous one, first within its block and
    then across blocks. This limits every window partition to one block's worth of rows, however
    large the type.
    """
    group_key = [*SNAPSHOT_KEY, *TYPE_KEY]
    range_start = col("first")
    prev_end = col("below")
    block = shiftright(range_start, block_bits)
    block_window = Window.partitionBy(*group_key, block).orderBy(range_start)
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # The first range of each block goes to a shared partition; the rest stay partitioned by block.
    cross_block_window = Window.partitionBy(
        *group_key, when(prev_end.isNotNull(), block)
    ).orderBy(range_start)
    return (
        unpack_ranges(pack(losses.where(col("loss_id") > 0), group_key, "loss_id"))
        .withColumn("below", lag("last").over(block_window))
        .withColumn("top", F.max("last").over(full_block_window))
        .where(prev_end.isNull() | (range_start - prev_end > 1))
        .withColumn(
            "below", coalesce(prev_end, lag("top", default=0).over(cross_block_window))
        )
        .where(range_start - prev_end > 1)
        .select(
            *group_key,
            (prev_end + 1).cast("int").alias("gap_from"),
            (range_start - 1).cast("int").alias("gap_to"),
            (range_start - prev_end - 1).alias("n_missing"),
        )
    )


def find_incomplete_days(summary: DataFrame, losses: DataFrame) -> DataFrame:
    """Find each list's date ranges that are ``absent``, ``summary_only`` or ``items_only``."""
    no_items = col("n_items") == 0
    no_summary = col("n_summary") == 0
    gap_kind = when(no_items, "summary_only").when(no_summary, "items_only")
    days = materialise(
        count_rows_by_key(SNAPSHOT_KEY, n_summary=summary, n_items=losses).select(
            *LIST_KEY,
            parse_strict_date(col("as_of")).alias("day"),
            gap_kind.alias("gap_kind"),
        ),
        "stored-days",
    ).where(isnotnull("day"))

    previous_day = lag("day").over(Window.partitionBy(*LIST_KEY).orderBy("day"))
    absent_ranges = days.select(
        *LIST_KEY,
        lit("absent").alias("gap_kind"),
        date_add(previous_day, 1).alias("first_day"),
        date_sub("day", 1).alias("last_day"),
    ).where(col("first_day") <= col("last_day"))
    row_number = F.row_number().over(
        Window.partitionBy(*LIST_KEY, "gap_kind").orderBy("day")
    )
    partial_ranges = (
        days.where(isnotnull("gap_kind"))
        .withColumn("run", date_sub("day", row_number))
        .groupBy(*LIST_KEY, "gap_kind", "run")
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
        .drop("run")
    )
    n_days = (datediff("last_day", "first_day") + 1).cast("bigint").alias("n_days")
    return absent_ranges.unionByName(partial_ranges).select(
        *LIST_KEY, "first_day", "last_day", "gap_kind", n_days
    )


def compare_totals_to_records(summary: DataFrame, losses: DataFrame) -> DataFrame:
    """Compare the heading total with the distinct record count for each snapshot and category.

    ``verdict`` is ``no_heading`` or ``no_items`` if the category is missing from a table, and
    ``unstated`` if the total is null. Otherwise it is ``match``, ``fewer`` or ``more``, describing
    the record count relative to the total.
    """
    category_key = [*SNAPSHOT_KEY, "category_name"]
    bitsets = pack(losses, [*category_key, "type_name"], "loss_id")
    inputs = [
        summary.select(*category_key, "total", lit(True).alias("is_heading")),
        bitsets.select(*category_key, bit_count("bits").alias("n_numbers")),
    ]
    stated_total = col("stated_total")
    n_records = col("n_records")
    status = (
        when(col("n_headings") == 0, "no_heading")
        .when(n_records == 0, "no_items")
        .when(stated_total.isNull(), "unstated")
        .when(n_records == stated_total, "match")
        .when(n_records < stated_total, "fewer")
        .otherwise("more")
    )
    return (
        union_by_name(inputs)
        .groupBy(*category_key)
        .agg(
            F.max("total").alias("stated_total"),
            zeroifnull(F.sum("n_numbers")).alias("n_records"),
            count("is_heading").alias("n_headings"),
        )
        .select(*category_key, stated_total, n_records, status.alias("verdict"))
    )


def reconcile_stored_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored heading totals with record counts to detect truncated loads."""
    summary = read_table(spark, data_dir, SUMMARY)
    return compare_totals_to_records(summary, read_table(spark, data_dir, LOSS_ITEM))


def summary_counter_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored summary rows whose four counters do not add up to the stated total."""
    return find_inconsistent_counters(read_table(spark, data_dir, SUMMARY))


def loss_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the loss ids missing within each type, a sign of dropped or withdrawn entries."""
    return find_loss_id_gaps(read_table(spark, data_dir, LOSS_ITEM))


def store_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days for which a list is missing or partially loaded, to plan a backfill."""
    summary = read_table(spark, data_dir, SUMMARY)
    return find_incomplete_days(summary, read_table(spark, data_dir, LOSS_ITEM))
