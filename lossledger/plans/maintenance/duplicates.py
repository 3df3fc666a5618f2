"""Remove duplicate rows that reruns appended to tables without a unique key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lossledger.operators.grouping import count_rows_by_key, union_by_name
from lossledger.operators.joins import Dimension
from lossledger.schema import LOSS_ITEM, SNAPSHOT_KEY, SUMMARY
from lossledger.sources.store import Store
from lossledger.sources.tables import create_working_store


def remove_repeats(store: Store) -> DataFrame:
    """Deduplicate summary and item rows; return each snapshot's row counts before and after.

    Both tables are updated in one commit, so a failure leaves both unchanged.
    """
    with store.transaction():
        return union_by_name(
            [_dedupe_table(store, spec.name) for spec in (SUMMARY, LOSS_ITEM)]
        )


def _dedupe_table(store: Store, table: str) -> DataFrame:
    original = store.read(table)
    store.overwrite(table, original.distinct())
    counts = Dimension.computed(
        count_rows_by_key(SNAPSHOT_KEY, n_before=original, n_after=store.read(table)),
        SNAPSHOT_KEY,
    )
    # Only snapshots that shrank by at least half can have been fully duplicated, so skip the rest.
    candidates = counts.where(col("n_before") >= 2 * col("n_after")).join(
        original, "left_semi"
    )
    occurrences = candidates.groupBy(*original.columns).count()
    reruns = occurrences.groupBy(*SNAPSHOT_KEY).agg(
        (F.min("count") > 1).alias("all_repeated")
    )
    report = counts.rows.join(reruns, list(SNAPSHOT_KEY), "left").fillna(
        {"all_repeated": False}
    )
    return report.select(lit(table).alias("table_name"), "*")


def dedupe_rerun_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a copy of the store and report which snapshots were loaded more than once."""
    return remove_repeats(create_working_store(spark, data_dir, SUMMARY, LOSS_ITEM))
