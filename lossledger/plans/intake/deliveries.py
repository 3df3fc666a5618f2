"""Monitor the feed for late, truncated and duplicate files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    isnull,
    lag,
    lit,
    min_by,
    shiftright,
    struct,
    xxhash64,
)

from lossledger.functions.dates import parse_strict_date, to_utc_date
from lossledger.functions.text import base_name
from lossledger.operators.grouping import union_by_name
from lossledger.operators.joins import Dimension, null_safe_join, with_group_totals
from lossledger.schema import RAW_COLUMNS, LIST_KEY, SNAPSHOT_KEY, SNAPSHOT_ROWS
from lossledger.scratch import materialise, save
from lossledger.sources.delivery import Delivery
from lossledger.sources.tables import read_table, read_pending_snapshots


def audit_files(delivery: Delivery) -> DataFrame:
    """Report each accepted file's delay, and compare its arrival order and size within its list.

    The windows run over one list's file metadata, a few rows per date, rather than its data rows.
    A file is flagged as ``shrunk`` if it has fewer than 80% of the previous file's rows.
    """
    sort_cols = ["as_of", "arrived_at", "file_path"]
    oldest_first = Window.partitionBy(*LIST_KEY).orderBy(*sort_cols)
    newest_first = Window.partitionBy(*LIST_KEY).orderBy(*map(desc, sort_cols))
    arrival = col("arrived_at")
    has_shrunk = 5 * col("n_rows") < 4 * col("n_previous_rows")
    return delivery.files.rows.select(
        "file_path",
        *SNAPSHOT_KEY,
        "n_rows",
        datediff(to_utc_date(arrival), parse_strict_date(col("as_of"))).alias(
            "delay_days"
        ),
        (F.min(arrival).over(newest_first) < arrival).alias("out_of_order"),
        lag("n_rows").over(oldest_first).alias("n_previous_rows"),
    ).withColumn("shrunk", coalesce(has_shrunk, lit(False)))


def find_duplicate_files(df: DataFrame, row_hash: Column | None = None) -> DataFrame:
    """Return files with the same multiset of raw rows as an earlier file, along with that original.

    Summing ``row_hash`` per file finds candidates without shuffling the data rows. Each candidate
    is then compared row by row with the earliest file that has the same fingerprint. Hash
    collisions are rechecked against each other, so the result does not depend on the hash.
    """
    if row_hash is None:
        row_hash = xxhash64(*RAW_COLUMNS, *map(isnull, RAW_COLUMNS))
    pending = materialise(
        df.groupBy("file_path").agg(
            F.min("arrived_at").alias("arrival"),
            count("*").alias("n_rows"),
            F.sum(shiftright(row_hash, 40)).alias("fingerprint"),
        ),
        "fingerprints",
    )
    duplicates = []
    while True:
        comparisons = _compare_with_earliest(df, pending)
        saved = save(comparisons, "copies", n_collided=count_if(~col("identical")))
        duplicates.append(saved.rows.where("identical"))
        if saved.measures["n_collided"] < 2:
            break
        pending = saved.rows.where(~col("identical")).select(pending.columns)

    same_name = base_name(col("file_path")) == base_name(col("original_path"))
    return union_by_name(duplicates).select(
        "file_path", "original_path", "n_rows", same_name.alias("same_name")
    )


def _compare_with_earliest(df: DataFrame, files: DataFrame) -> DataFrame:
    """Return all but the earliest file per fingerprint, flagging those ``identical`` to it."""
    grouped = with_group_totals(
        files,
        ["n_rows", "fingerprint"],
        original_path=min_by("file_path", struct("arrival", "file_path")),
        n_files=count("*"),
    )
    candidates = Dimension.computed(grouped.where(col("n_files") > 1), ["file_path"])
    is_original = col("file_path") == col("original_path")

    def count_row_occurrences(file_filter: Column) -> DataFrame:
        selected_files = candidates.where(file_filter).select("original_path")
        return (
            selected_files.join(df)
            .groupBy("file_path", "original_path", *RAW_COLUMNS)
            .count()
        )

    originals = count_row_occurrences(is_original).drop("file_path").hint("merge")
    unmatched_rows = null_safe_join(
        count_row_occurrences(~is_original), originals, originals.columns, "left_anti"
    )
    differing_files = unmatched_rows.select(
        "file_path", lit(False).alias("identical")
    ).distinct()
    comparisons = candidates.rows.where(~is_original).join(
        differing_files, "file_path", "left"
    )
    return comparisons.fillna({"identical": True})


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag snapshot files that arrived late, out of order or truncated."""
    return audit_files(read_pending_snapshots(spark, data_dir))


def identical_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files with duplicate content, such as retries and stale scrapes."""
    return find_duplicate_files(read_table(spark, data_dir, SNAPSHOT_ROWS))
