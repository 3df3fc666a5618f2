"""Preview a load as a dry run, without modifying any store."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_and,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    regexp_replace,
    row_number,
    size,
    trim,
    xxhash64,
    zeroifnull,
)

from lossledger.functions.descriptions import extract_loss_numbers
from lossledger.functions.text import base_name
from lossledger.operators.bitsets import pack
from lossledger.operators.columns import add_constant_columns
from lossledger.operators.grouping import union_by_name
from lossledger.operators.joins import lookup
from lossledger.operators.numbering import assign_ids
from lossledger.plans.loading.tasks import LoadJob, Task
from lossledger.schema import PROOFS, SNAPSHOT_ROWS, STORE_TABLES
from lossledger.sources.delivery import Delivery, previewing
from lossledger.sources.tables import read_rules, read_table


def count_load(
    task_deliveries: Sequence[tuple[Task, Delivery]],
    stored_tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Count each task's stored and incoming rows, and how many it would insert or ignore.

    The counts assume a file-by-file load in which only the proofs table has a unique key.
    """

    def count_task_rows(task: Task, delivery: Delivery) -> DataFrame:
        if task.kind == "proofs":
            return _count_proofs(delivery, stored_tables[task.table])
        if task.kind == "loss_item":
            return _count_items(delivery, stored_tables[task.table])
        return _count_plain_append(
            stored_tables[task.table], task.rows(delivery).select(lit(1))
        )

    counts = (
        add_constant_columns(
            count_task_rows(task, delivery), {"table_name": task.table}
        )
        for task, delivery in task_deliveries
    )
    return union_by_name(counts).withColumn(
        "n_ignored", col("n_offered") - col("n_inserted")
    )


def _count_items(delivery: Delivery, stored_items: DataFrame) -> DataFrame:
    """Count loss items, parsing each distinct description only once because snapshots overlap."""
    descriptions = delivery.stamp(delivery.rows, []).groupBy("loss_item").count()
    n_items = col("count") * size(extract_loss_numbers(col("loss_item")))
    return _count_plain_append(stored_items, descriptions.select(n_items))


def _count_plain_append(stored: DataFrame, incoming_counts: DataFrame) -> DataFrame:
    """Count rows for an unconstrained append; ``incoming_counts`` has one column of row counts."""
    dfs = [stored.select(lit(1).alias("stored")), incoming_counts.toDF("offered")]
    n_incoming = zeroifnull(F.sum("offered"))
    return union_by_name(dfs).agg(
        count("stored").alias("n_stored"),
        n_incoming.alias("n_offered"),
        n_incoming.alias("n_inserted"),
    )


def _count_proofs(delivery: Delivery, proofs: DataFrame) -> DataFrame:
    """Count the stored proofs, the incoming links and the links that would be inserted.

    Each file contributes its distinct links, including null; only new non-null links are inserted.
    Files whose names differ only in digits form one list's series and are numbered consecutively,
    so the files that reference a link fit in a few bitset words.
    """
    series = xxhash64(regexp_replace(base_name(col("file_path")), r"\d", ""))
    file_no = row_number().over(Window.partitionBy(series).orderBy("file_path"))
    numbered_files = delivery.files.rows.select(
        "file_path", series.alias("series"), file_no.alias("no")
    )
    proof_refs = delivery.rows.select("file_path", trim("loss_proof").alias("proof"))
    bitsets = pack(
        replace(delivery.files, rows=numbered_files).join(proof_refs),
        ["proof", "series"],
        "no",
    )
    dfs = [
        proofs.select("proof", lit(1).alias("stored")),
        bitsets.select("proof", bit_count("bits").alias("n_files")),
    ]
    link_counts = (
        union_by_name(dfs)
        .groupBy("proof")
        .agg(count("stored").alias("n_ids"), F.sum("n_files").alias("n_files"))
    )
    return link_counts.agg(
        zeroifnull(F.sum("n_ids")).alias("n_stored"),
        zeroifnull(F.sum("n_files")).alias("n_offered"),
        count_if(isnotnull("proof") & (col("n_ids") == 0)).alias("n_inserted"),
    )


def get_cited_proofs(proofs: DataFrame, df: DataFrame) -> DataFrame:
    """Return stored proofs cited in ``df``; ``needs_trim`` flags those that match only if trimmed."""
    trimmed_link = trim("loss_proof")
    cited = df.groupBy(trimmed_link.alias("proof")).agg(
        bool_and(trimmed_link != col("loss_proof")).alias("needs_trim")
    )
    return lookup(proofs, cited.where(isnotnull("proof")), ["proof"])


def dry_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows each of the three tasks would produce and insert, without writing."""
    stored_tables = {
        spec.name: read_table(spark, data_dir, spec) for spec in STORE_TABLES
    }
    raw_df = read_table(spark, data_dir, SNAPSHOT_ROWS)
    rules = read_rules(spark, data_dir)
    with previewing(raw_df, rules) as delivery:
        counts = count_load(LoadJob(rules).turns(delivery), stored_tables)
        return spark.createDataFrame(counts.toArrow(), counts.schema)


def fetch_matching_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch stored proofs cited by pending snapshots, flagging those that match only if trimmed."""
    proofs = read_table(spark, data_dir, PROOFS)
    return get_cited_proofs(proofs, read_table(spark, data_dir, SNAPSHOT_ROWS))


def number_distinct_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ids from 1 to the distinct proof links in pending files, in lexicographic order."""
    links = read_table(spark, data_dir, SNAPSHOT_ROWS).select(
        trim("loss_proof").alias("proof")
    )
    return assign_ids(links.dropna().distinct(), ["proof"], "id")
