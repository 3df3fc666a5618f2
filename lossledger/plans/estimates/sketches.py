"""Single-pass sketches for distinct counts, frequent items, quantiles and set membership."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trim,
)

from lossledger.functions.dates import parse_strict_date
from lossledger.operators.bloom import BloomFilter
from lossledger.operators.grouping import union_by_name
from lossledger.plans.history.revisions import find_first_revisions
from lossledger.plans.history.snapshots import build_snapshot_calendar
from lossledger.schema import LOSS_ITEM, PROOFS, SNAPSHOT_ROWS
from lossledger.scratch import materialise, output_folder
from lossledger.sources.tables import read_table

log = logging.getLogger(__name__)

# Theta sketches are exact up to 2**14 values; beyond that their standard error is 0.8%.
THETA_BITS = 14

# Frequent-item sketches are merged in this many groups first, so no task merges all of them.
MERGE_GROUPS = 1024

DELAY_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def estimate_distinct_proofs(losses: DataFrame) -> DataFrame:
    """Estimate distinct proof ids at each ``grain``: conflict and date, conflict, and overall.

    Coarser grains are unions of the finer-grained sketches. A union keeps the smallest hashes, so
    an estimate depends only on the set of ids, not on their order or duplicates.
    """
    sketch = theta_sketch_agg("proof_id", THETA_BITS).alias("sketch")
    union = theta_union_agg("sketch", THETA_BITS)
    per_date = materialise(
        losses.groupBy("conflict", "as_of").agg(sketch), "proof-sketches"
    )
    per_conflict = per_date.groupBy("conflict").agg(union.alias("sketch"))
    grains = {
        "date": per_date.groupBy("conflict", "as_of"),
        "conflict": per_conflict.groupBy("conflict"),
        "all": per_conflict.groupBy(),
    }
    estimate = theta_sketch_estimate(union).alias("n_proofs_estimate")
    return union_by_name(
        groups.agg(lit(grain).alias("grain"), estimate)
        for grain, groups in grains.items()
    ).select("grain", "conflict", "as_of", "n_proofs_estimate")


def find_frequent_links(df: DataFrame, support: float = 0.001) -> DataFrame:
    """Return all links with a relative frequency of at least ``support``, and none below half that.

    The frequent-items sketch is sized to overcount by less than a quarter of ``support``, and it
    never undercounts. Only sketches are shuffled, regardless of link cardinality.
    """
    max_tracked = math.ceil(12 / support)
    top_k = math.ceil(2 / support)
    sketches = (
        df.where(isnotnull("loss_proof"))
        .select(trim("loss_proof").alias("proof"), spark_partition_id().alias("part"))
        .groupBy(col("part") % MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(proof, {max_tracked})").alias("sketch"),
            count("*").alias("n_rows"),
        )
    )
    # Grouping by a constant returns no rows for empty input, where a global aggregate would fail.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("n_rows").alias("n_total"),
    )
    return (
        merged.select(
            expr(f"inline(approx_top_k_estimate(sketch, {top_k}))"), "n_total"
        )
        .toDF("proof", "n_rows_estimate", "n_total")
        .where(col("n_rows_estimate") >= 0.75 * support * col("n_total"))
    )


def estimate_revision_delay_quantiles(losses: DataFrame) -> DataFrame:
    """Count revised records and estimate quantiles of days to first revision, per category."""
    valid_calendar = build_snapshot_calendar(losses).where(
        parse_strict_date(col("as_of")).isNotNull()
    )
    revisions = find_first_revisions(losses, valid_calendar)
    delay = datediff(col("revised_as_of").cast("date"), col("first_as_of").cast("date"))
    quantiles = percentile_approx(
        delay, list(DELAY_QUANTILES.values()), accuracy=10_000
    )
    return (
        revisions.where(isnotnull("revised_as_of"))
        .groupBy("category_name")
        .agg(
            count("*").alias("n_revised"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ),
        )
    )


def approx_distinct_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct evidence links per conflict and date, per conflict and overall."""
    return estimate_distinct_proofs(read_table(spark, data_dir, LOSS_ITEM))


def approx_heavy_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters among the evidence links, such as galleries and placeholders."""
    return find_frequent_links(read_table(spark, data_dir, SNAPSHOT_ROWS))


def approx_revision_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the days from a loss's first listing to its first status revision, by category."""
    return estimate_revision_delay_quantiles(read_table(spark, data_dir, LOSS_ITEM))


def approx_known_proof_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a Bloom filter of stored proofs and flag links as definitely new or probably known."""
    path = output_folder(spark, "proof-digest")
    bloom_filter = BloomFilter.build(read_table(spark, data_dir, PROOFS), "proof", path)
    log.info("saved the digest of the stored proofs in %s", path)
    links = read_table(spark, data_dir, SNAPSHOT_ROWS).select(
        trim("loss_proof").alias("proof")
    )
    return bloom_filter.screen(links, "proof")
