"""Cluster equipment types by their distribution of fates."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count

from lossledger.operators.joins import lookup
from lossledger.operators.numbering import assign_ids
from lossledger.plans.history.snapshots import get_current_records
from lossledger.plans.reports.standings import ROLLUP_COLUMNS, count_fates_per_type
from lossledger.schema import FATES, LOSS_ITEM
from lossledger.scratch import keep, materialise, save
from lossledger.sources.tables import read_table

SHARES = tuple(f"{fate}_share" for fate in FATES)

# k-means can produce an empty cluster, in which case it is retried with the next seed.
SEEDS = range(7, 27)


def cluster_types(current_df: DataFrame, n_clusters: int = 5) -> DataFrame:
    """Compute each type's four fate shares and assign it a ``cluster_no``.

    Many types have identical shares, so k-means runs on the distinct points, weighted by type
    count. With at most ``n_clusters`` distinct points, each point gets its own cluster.
    """
    shares = [
        (col(f"n_{fate}") / col("n_records")).alias(f"{fate}_share") for fate in FATES
    ]
    shares_df = materialise(
        count_fates_per_type(current_df).select(*ROLLUP_COLUMNS, *shares), "fate-shares"
    )
    points_result = save(
        shares_df.groupBy(*SHARES).agg(count("*").alias("weight")), "fate-points"
    )
    if points_result.n_rows > n_clusters:
        clustered_df = _fit_k_means(points_result.rows, n_clusters)
    else:
        clustered_df = assign_ids(points_result.rows, SHARES, "cluster_no", after=-1)
    return lookup(
        shares_df, clustered_df.select(*SHARES, col("cluster_no").cast("int")), SHARES
    )


def cluster_means(clustered_df: DataFrame) -> DataFrame:
    """Compute the mean fate shares and type count for each cluster."""
    means = [avg(share).alias(share) for share in SHARES]
    return clustered_df.groupBy("cluster_no").agg(*means, count("*").alias("n_types"))


def _fit_k_means(points_df: DataFrame, n_clusters: int) -> DataFrame:
    features_df = points_df.withColumn("features", array_to_vector(array(*SHARES)))
    k_means = KMeans(
        k=n_clusters,
        weightCol="weight",
        predictionCol="cluster_no",
        maxIter=100,
        tol=1e-3,
    )
    for seed in SEEDS:
        model = k_means.setSeed(seed).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            return model.transform(features_df)
    raise RuntimeError(f"k-means found no {n_clusters} non-empty clusters")


def cluster_type_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster equipment types by their destroyed, damaged, abandoned and captured shares."""
    clustered_df = cluster_types(
        get_current_records(read_table(spark, data_dir, LOSS_ITEM))
    )
    keep(cluster_means(clustered_df), "cluster-means")
    return clustered_df
