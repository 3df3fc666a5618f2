"""Totals, breakdowns and rankings from the latest snapshot of each list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    desc,
    greatest,
    grouping_id,
    isnotnull,
    lit,
    row_number,
    try_divide,
)

from lossledger.functions.fates import mentions_fate
from lossledger.operators.grouping import count_distinct
from lossledger.operators.joins import null_safe_join, with_group_totals
from lossledger.plans.history.snapshots import get_current_records, get_latest_snapshots
from lossledger.schema import FATES, LIST_KEY, LOSS_ITEM, SUMMARY, TYPE_KEY
from lossledger.scratch import materialise
from lossledger.sources.tables import read_table

ROLLUP_COLUMNS = (*LIST_KEY, *TYPE_KEY)


def roll_up_totals(current_df: DataFrame) -> DataFrame:
    """Count records and distinct proofs at each rollup level, identified by ``grouped_by``."""
    # A rollup of empty input has no rows, so add an uncounted placeholder to ensure a grand total.
    placeholder_df = current_df.sparkSession.range(1).select(
        lit(None).cast("int").alias("loss_id")
    )
    level = len(ROLLUP_COLUMNS) - bit_count(grouping_id())
    return (
        current_df.unionByName(placeholder_df, allowMissingColumns=True)
        .rollup(*ROLLUP_COLUMNS)
        .agg(
            level.alias("grouped_by"),
            count("loss_id").alias("n_records"),
            F.count_distinct("proof_id").alias("n_proofs"),
        )
        .where("grouped_by = 0 OR n_records > 0")
        .select("grouped_by", *ROLLUP_COLUMNS, "n_records", "n_proofs")
    )


def count_fates_per_type(current_df: DataFrame) -> DataFrame:
    """Count each type's records by fate; a record that mentions several fates counts under each."""
    fate_conditions = {fate: mentions_fate(col("loss_type"), fate) for fate in FATES}
    return current_df.groupBy(*ROLLUP_COLUMNS).agg(
        count("*").alias("n_records"),
        *(
            count_if(condition).alias(f"n_{fate}")
            for fate, condition in fate_conditions.items()
        ),
        count_if(~greatest(*fate_conditions.values())).alias("n_other"),
    )


def get_top_types_by_losses(losses_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each list's ``top_n`` types by current record count, with their share of the total.

    Null type names are excluded from both the ranking and the total. Spark applies the rank limit
    before the shuffle, so each window partition stays small.
    """
    counts_df = materialise(
        get_latest_snapshots(losses_df)
        .where(isnotnull("type_name"))
        .groupBy(*LIST_KEY, "type_name")
        .agg(count_distinct("category_name", "loss_id").alias("n_records")),
        "type-counts",
    )
    rank_window = Window.partitionBy(*LIST_KEY).orderBy(desc("n_records"), "type_name")
    top_df = counts_df.withColumn("place", row_number().over(rank_window)).where(
        col("place") <= top_n
    )
    totals_df = counts_df.groupBy(*LIST_KEY).agg(F.sum("n_records").alias("n_named"))
    share = (col("n_records") / col("n_named")).alias("share")
    return null_safe_join(top_df, totals_df, LIST_KEY).select(
        *LIST_KEY, "place", "type_name", "n_records", share
    )


def compute_party_shares(summary_df: DataFrame) -> DataFrame:
    """Compare each party's latest category totals with those of the conflict's other parties."""
    totals_df = materialise(
        get_latest_snapshots(summary_df)
        .dropna(subset=["category_name", "total"])
        .groupBy("conflict", "category_name", "party", "as_of")
        .agg(F.max("total").alias("total")),
        "party-totals",
    )
    others_total = col("all_parties") - col("total")
    return with_group_totals(
        totals_df, ["conflict", "category_name"], all_parties=F.sum("total")
    ).select(
        *totals_df.columns,
        others_total.alias("others_total"),
        try_divide("total", "all_parties").alias("share"),
        try_divide("total", others_total).alias("loss_ratio"),
    )


def loss_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up current loss and proof counts from equipment type to the grand total."""
    return roll_up_totals(get_current_records(read_table(spark, data_dir, LOSS_ITEM)))


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each equipment type's current losses by the four tracked fates."""
    return count_fates_per_type(
        get_current_records(read_table(spark, data_dir, LOSS_ITEM))
    )


def top_lost_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten equipment types by loss count for each conflict and party."""
    return get_top_types_by_losses(read_table(spark, data_dir, LOSS_ITEM))


def party_loss_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each party's loss share and ratio to the other parties, per conflict and category."""
    return compute_party_shares(read_table(spark, data_dir, SUMMARY))
