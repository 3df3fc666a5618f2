"""Time series reports on loss totals.

A *series* is one category of one list. Data is aggregated to one row per series and date before
applying window functions, so window partition size is bounded by the number of calendar days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    median,
    sequence,
    when,
)

from lossledger.functions.dates import parse_strict_date, week_start
from lossledger.plans.history.snapshots import build_dated_calendar
from lossledger.schema import CATEGORY_KEY, COUNTERS, LOSS_ITEM, RECORD_KEY, SUMMARY
from lossledger.sources.tables import read_table


def observations(summary_df: DataFrame) -> DataFrame:
    """Return the maximum non-null ``total`` per series and ``day``, dropping invalid dates."""
    return (
        summary_df.withColumn("day", parse_strict_date(col("as_of")))
        .dropna(subset=["day", "total"])
        .groupBy(*CATEGORY_KEY, "day")
        .agg(F.max("total").alias("total"))
    )


def compute_counter_deltas(summary_df: DataFrame) -> DataFrame:
    """Compute each cumulative counter's delta from the previous snapshot in its series."""
    snapshot_window = Window.partitionBy(*CATEGORY_KEY).orderBy("as_of")
    deltas = [
        (col(name).cast("bigint") - lag(name).over(snapshot_window)).alias(
            f"new_{name}"
        )
        for name in COUNTERS
    ]
    previous_as_of = lag("as_of").over(snapshot_window).alias("previous_as_of")
    return (
        summary_df.groupBy(*CATEGORY_KEY, "as_of")
        .agg(*(F.max(name).alias(name) for name in COUNTERS))
        .select(*CATEGORY_KEY, "as_of", previous_as_of, "total", *deltas)
    )


def build_daily_series(summary_df: DataFrame) -> DataFrame:
    """Forward-fill totals to daily frequency and add a seven-day rolling mean of new losses."""
    day_window = Window.partitionBy(*CATEGORY_KEY).orderBy("day")
    rolling_window = (
        Window.partitionBy(*CATEGORY_KEY).orderBy("calendar_day").rowsBetween(-6, 0)
    )
    valid_until = coalesce(date_sub(lead("day").over(day_window), 1), "day")
    delta = col("total").cast("bigint") - lag("total").over(day_window)
    is_observed = col("calendar_day") == col("day")
    return (
        observations(summary_df)
        .withColumns({"holds_until": valid_until, "change": delta})
        .withColumn("calendar_day", explode(sequence("day", "holds_until")))
        .select(
            *CATEGORY_KEY,
            "calendar_day",
            "total",
            is_observed.alias("observed"),
            when(is_observed, col("change")).otherwise(0).alias("new_losses"),
        )
        .withColumn("mean_7d", avg("new_losses").over(rolling_window))
    )


def detect_spikes(
    summary_df: DataFrame, min_changes: int = 7, mad_threshold: float = 4
) -> DataFrame:
    """Find daily changes more than ``mad_threshold`` MADs from their series' median change.

    The median absolute deviation (MAD) is floored at 1 to avoid flagging every loss in a flat
    series.
    """
    series_window = Window.partitionBy(*CATEGORY_KEY)
    day_window = series_window.orderBy("day")
    is_consecutive = datediff("day", lag("day").over(day_window)) == 1
    delta = when(
        is_consecutive, col("total").cast("bigint") - lag("total").over(day_window)
    )
    deviation = col("daily_change") - col("median_change")
    return (
        observations(summary_df)
        .select(
            *CATEGORY_KEY, col("day").alias("calendar_day"), delta.alias("daily_change")
        )
        .withColumn("median_change", median("daily_change").over(series_window))
        .withColumns(
            {
                "spread": median(F.abs(deviation)).over(series_window),
                "n": count(deviation).over(series_window),
            }
        )
        .where(col("n") >= min_changes)
        .where(F.abs(deviation) > mad_threshold * greatest("spread", lit(1.0)))
        .withColumn("direction", when(deviation > 0, "jump").otherwise("drop"))
        .drop("n")
    )


def count_new_records_per_week(losses_df: DataFrame) -> DataFrame:
    """Count new records per series and week, with the number still listed and a running total."""
    cumulative_window = Window.partitionBy(*CATEGORY_KEY).orderBy("week_start")
    return (
        build_dated_calendar(losses_df)
        .join(losses_df)
        .groupBy(*RECORD_KEY)
        .agg(
            F.min("day").alias("first_day"), bool_or(isnull("next_day")).alias("listed")
        )
        .groupBy(*CATEGORY_KEY, week_start(col("first_day")).alias("week_start"))
        .agg(count("*").alias("n_new"), count_if("listed").alias("n_still_listed"))
        .withColumn("n_so_far", F.sum("n_new").over(cumulative_window))
    )


def category_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative category counters to deltas between consecutive snapshots."""
    return compute_counter_deltas(read_table(spark, data_dir, SUMMARY))


def daily_loss_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gap-filled daily category totals with a seven-day rolling mean of new losses."""
    return build_daily_series(read_table(spark, data_dir, SUMMARY))


def loss_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with an anomalous increase or decrease in a category's total."""
    return detect_spikes(read_table(spark, data_dir, SUMMARY))


def weekly_new_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count losses by the week in which they were first listed."""
    return count_new_records_per_week(read_table(spark, data_dir, LOSS_ITEM))
