"""Evidence reports: host statistics, shared proofs and samples for manual audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    least,
    lit,
    row_number,
    when,
    xxhash64,
    zeroifnull,
)

from lossledger.functions.links import extract_host
from lossledger.operators.grouping import count_distinct
from lossledger.operators.joins import null_safe_join
from lossledger.plans.history.snapshots import get_current_records, with_proof_text
from lossledger.schema import (
    CATEGORY_KEY,
    LIST_KEY,
    LOSS_ITEM,
    PROOFS,
    RECORD_KEY,
    TYPE_KEY,
)
from lossledger.scratch import materialise
from lossledger.sources.tables import read_table


def summarise_evidence_by_host(proofs_df: DataFrame, losses_df: DataFrame) -> DataFrame:
    """Count proofs, cited proofs, citations and citing lists per web host.

    Citations are pre-aggregated by proof and list to avoid join skew from heavily cited proofs.
    """
    citations_df = losses_df.groupBy(col("proof_id").alias("id"), *LIST_KEY).count()
    is_cited = isnotnull("count")
    return (
        proofs_df.select("id", extract_host(col("proof")).alias("host"))
        .join(citations_df, "id", "left")
        .groupBy("host")
        .agg(
            F.count_distinct("id").alias("n_proofs"),
            F.count_distinct(when(is_cited, col("id"))).alias("n_cited_proofs"),
            zeroifnull(F.sum("count")).alias("n_citations"),
            F.count_distinct(*LIST_KEY).alias("n_lists"),
        )
    )


def find_cross_group_proofs(current_df: DataFrame, proofs_df: DataFrame) -> DataFrame:
    """Find proofs cited by multiple lists or types.

    ``both_sides`` is true if at least two citing lists belong to the same conflict.
    """
    shared_df = (
        current_df.where(isnotnull("proof_id"))
        .groupBy("proof_id")
        .agg(
            count("*").alias("n_records"),
            count_distinct(*LIST_KEY).alias("n_lists"),
            count_distinct(*TYPE_KEY).alias("n_types"),
            (count_distinct(*LIST_KEY) > F.count_distinct("conflict")).alias(
                "both_sides"
            ),
        )
        .where("n_lists > 1 OR n_types > 1")
    )
    proof_text_df = proofs_df.withColumnRenamed("id", "proof_id")
    return shared_df.join(proof_text_df, "proof_id", "left").select(
        "proof_id", "proof", *shared_df.columns[1:]
    )


def stratified_sample(
    current_df: DataFrame, per_stratum: int = 5, seed: int = 7
) -> DataFrame:
    """Uniformly sample up to ``per_stratum`` records from each category of each list.

    Records are ordered by a seeded hash of their key, so the sample is deterministic regardless of
    row order or task retries. ``weight`` is the number of records each sampled row represents.
    """
    records_df = materialise(current_df, "current")
    sampling_window = Window.partitionBy(*CATEGORY_KEY).orderBy(
        xxhash64(lit(seed), *RECORD_KEY), "type_name", "loss_id"
    )
    ranked_df = records_df.withColumn("draw_no", row_number().over(sampling_window))
    sizes_df = records_df.groupBy(*CATEGORY_KEY).agg(count("*").alias("n_stratum"))
    weight = col("n_stratum") / least("n_stratum", lit(per_stratum))
    sample_df = null_safe_join(
        ranked_df.where(col("draw_no") <= per_stratum), sizes_df, CATEGORY_KEY
    )
    return sample_df.withColumn("weight", weight)


def proof_host_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the evidence depends on each web host."""
    proofs_df = read_table(spark, data_dir, PROOFS)
    return summarise_evidence_by_host(proofs_df, read_table(spark, data_dir, LOSS_ITEM))


def shared_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find proofs shared across types or parties, suggesting joint incidents or double counting."""
    current_df = get_current_records(read_table(spark, data_dir, LOSS_ITEM))
    return find_cross_group_proofs(current_df, read_table(spark, data_dir, PROOFS))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample of current losses, stratified by category, for manual review."""
    sample_df = stratified_sample(
        get_current_records(read_table(spark, data_dir, LOSS_ITEM))
    )
    return with_proof_text(
        sample_df, read_table(spark, data_dir, PROOFS), costly=True
    ).select(
        *CATEGORY_KEY,
        "draw_no",
        "type_name",
        "loss_id",
        "loss_type",
        "proof",
        "n_stratum",
        "weight",
    )
