"""Cluster evidence into connected components of proofs cited by the same records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull

from lossledger.operators.graph import connected_components
from lossledger.operators.joins import with_group_totals
from lossledger.schema import LIST_KEY, LOSS_ITEM, RECORD_KEY, TYPE_KEY
from lossledger.scratch import materialise
from lossledger.sources.tables import read_table


def cluster_proofs(losses: DataFrame) -> DataFrame:
    """Return each cited proof id with its cluster's minimum id, proof count and record count.

    A record's proofs are linked to its minimum proof id (the anchor) rather than pairwise.
    Renumbering chains proofs together within a type, so edges are partitioned by type; the
    rebalance hint lets Spark split a type that is too large for one task.
    """
    citations = (
        losses.where(isnotnull("proof_id")).select(*RECORD_KEY, "proof_id").distinct()
    )
    with_anchors = materialise(
        with_group_totals(
            materialise(citations, "cited"), RECORD_KEY, anchor=F.min("proof_id")
        ),
        "anchored",
    )
    is_anchor = col("proof_id") == col("anchor")
    edges = (
        with_anchors.where(~is_anchor)
        .hint("rebalance", *LIST_KEY, *TYPE_KEY)
        .select("proof_id", "anchor")
    )
    components = connected_components(edges).withColumnRenamed("node", "proof_id")

    clustered = (
        with_anchors.groupBy("proof_id")
        .agg(count_if(is_anchor).alias("n_anchored"))
        .join(components, "proof_id", "left")
        .select(
            "proof_id",
            coalesce("component", "proof_id").alias("cluster_id"),
            "n_anchored",
        )
    )
    return with_group_totals(
        materialise(clustered, "clusters"),
        ["cluster_id"],
        n_proofs=count("*"),
        n_records=F.sum("n_anchored"),
    ).drop("n_anchored")


def evidence_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster evidence links that are connected through shared loss records."""
    return cluster_proofs(read_table(spark, data_dir, LOSS_ITEM))
