"""Reconcile the counts stated on a source page with the parsed item counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    explode_outer,
    size,
    when,
    zeroifnull,
)

from lossledger.functions.descriptions import extract_loss_numbers
from lossledger.functions.headings import stated_total
from lossledger.functions.text import try_parse_int
from lossledger.operators.bitsets import pack
from lossledger.plans.intake.parsing import trim_raw_columns
from lossledger.schema import SNAPSHOT_ROWS, TYPE_KEY
from lossledger.sources.tables import read_table


def compare_items_to_headings(df: DataFrame) -> DataFrame:
    """Return the stated total, parsed item count and dropped line count per file and category.

    Pre-aggregates by ``category_summary`` so each summary is parsed once instead of once per line.
    """
    per_summary = (
        trim_raw_columns(df)
        .withColumn("n_items", size(extract_loss_numbers(col("loss_item"))))
        .groupBy("file_path", "category_name", "category_summary")
        .agg(
            F.sum("n_items").alias("found"),
            count_if(col("n_items") == 0).alias("dropped"),
        )
    )
    return (
        per_summary.groupBy("file_path", "category_name")
        .agg(
            F.max(stated_total(col("category_summary"))).alias("stated_total"),
            F.sum("found").alias("n_items"),
            F.sum("dropped").alias("n_dropped_lines"),
        )
        .withColumn("difference", col("n_items") - col("stated_total"))
    )


def compare_items_to_type_counts(df: DataFrame) -> DataFrame:
    """Return the stated count, item count, distinct id count and ``verdict`` per file and type.

    Each type's loss ids are packed into bitsets, so the distinct count avoids shuffling item rows.
    """
    items = trim_raw_columns(df).select(
        "file_path",
        *TYPE_KEY,
        try_parse_int(col("type_ttl_count")).alias("stated"),
        explode_outer(extract_loss_numbers(col("loss_item"))).alias("loss_id"),
    )
    agg_exprs = (F.max("stated").alias("stated"), count("loss_id").alias("found"))
    bitsets = pack(items, ["file_path", *TYPE_KEY], "loss_id", *agg_exprs)
    stated_count = col("stated_count")
    n_ids = col("n_ids")
    match_status = (
        when(stated_count.isNull(), "unstated")
        .when(n_ids == stated_count, "match")
        .when(n_ids < stated_count, "fewer")
        .otherwise("more")
    )
    return (
        bitsets.groupBy("file_path", *TYPE_KEY)
        .agg(
            F.max("stated").alias("stated_count"),
            F.sum("found").alias("n_items"),
            zeroifnull(F.sum(bit_count("bits"))).alias("n_ids"),
        )
        .withColumn("verdict", match_status)
    )


def reconcile_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each heading's stated total with the items parsed under it."""
    return compare_items_to_headings(read_table(spark, data_dir, SNAPSHOT_ROWS))


def reconcile_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the count stated for each equipment type with the loss numbers parsed for it."""
    return compare_items_to_type_counts(read_table(spark, data_dir, SNAPSHOT_ROWS))
