"""Estimate the probability that a newly listed loss will have its fate revised.

The initial fate is the strongest predictor: an abandoned vehicle is often captured later, while a
destroyed one stays destroyed. The score is a hierarchically smoothed revision rate: each group's
training rate is shrunk towards its parent group's rate, more strongly for smaller samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    substring_index,
    xxhash64,
    zeroifnull,
)

from lossledger.functions.fates import fuzzy_match_fates
from lossledger.operators.joins import lookup
from lossledger.operators.numbering import assign_ids
from lossledger.plans.history.revisions import find_first_revisions
from lossledger.plans.history.snapshots import build_snapshot_calendar
from lossledger.schema import LOSS_ITEM, RECORD_KEY
from lossledger.scratch import materialise, report, save
from lossledger.sources.tables import read_table

# Records whose loss_id is a multiple of this form the holdout set used for evaluation.
HOLD_OUT_EVERY = 5

# Ordered from coarsest to finest. The month captures how long a record has been open to revision.
GROUPINGS = (("fates",), ("first_loss_type",), ("first_loss_type", "first_month"))

# Prior strength: the parent group's rate is weighted as this many records of the child group.
PRIOR_RECORDS = 10


def score_revisions(losses_df: DataFrame) -> DataFrame:
    """Return each record with its initial fate, ``revised`` flag and revision ``probability``."""
    records_df = materialise(
        find_first_revisions(losses_df, build_snapshot_calendar(losses_df)).select(
            *RECORD_KEY,
            "first_loss_type",
            substring_index("first_as_of", "-", 2).alias("first_month"),
            isnotnull("revised_as_of").alias("revised"),
            (col("loss_id") % HOLD_OUT_EVERY == 0).alias("held_out"),
        ),
        "records",
    )
    return lookup(records_df, _estimate_revision_rates(records_df), GROUPINGS[-1]).drop(
        "first_month"
    )


def _estimate_revision_rates(records_df: DataFrame) -> DataFrame:
    """Estimate the smoothed ``probability`` per finest-grained group from training records only."""
    is_training = ~col("held_out")
    counts_df = records_df.groupBy(*GROUPINGS[-1]).agg(
        count_if(is_training).alias("seen"),
        count_if(is_training & col("revised")).alias("hit"),
    )
    counts_result = save(
        counts_df.withColumn("fates", fuzzy_match_fates(col("first_loss_type"))),
        "revision-counts",
        overall=(zeroifnull(F.sum("hit")) + 1) / (zeroifnull(F.sum("seen")) + 2),
    )
    rates_df = counts_result.rows.withColumn(
        "probability", lit(counts_result.measures["overall"])
    )
    prior_positives = PRIOR_RECORDS * col("probability")
    smoothed_rate = (col("n_hit") + prior_positives) / (col("n_seen") + PRIOR_RECORDS)
    for group_keys in GROUPINGS:
        totals_df = counts_result.rows.groupBy(*group_keys).agg(
            F.sum("seen").alias("n_seen"), F.sum("hit").alias("n_hit")
        )
        joined_df = lookup(rates_df, totals_df, group_keys, costly=True)
        rates_df = joined_df.withColumn("probability", smoothed_rate).drop(
            "n_seen", "n_hit"
        )
    return rates_df.select(*GROUPINGS[-1], "probability")


def area_under_roc(scored_df: DataFrame) -> float | None:
    """Compute ROC AUC for the ``revised`` label, or return None if either class is missing.

    Uses the Mann-Whitney rank-sum formula, with tied scores assigned their average rank.
    """
    # Break ties with a hash so that many records with the same score can span several partitions.
    outcomes_df = scored_df.select(
        "probability", "revised", xxhash64(*RECORD_KEY).alias("record")
    )
    ranked_df = assign_ids(outcomes_df, ["probability", "record"], "rank")
    score_stats_df = ranked_df.groupBy("probability").agg(
        avg("rank").alias("rank"),
        count_if("revised").alias("n"),
        count("*").alias("n_all"),
    )
    rank_sum, n_pos, n_all = score_stats_df.selectExpr(
        "sum(rank * n)", "sum(n)", "sum(n_all)"
    ).first()
    return (
        (rank_sum - n_pos * (n_pos + 1) / 2) / (n_pos * (n_all - n_pos))
        if n_pos and n_pos < n_all
        else None
    )


def predict_status_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each loss by how likely its fate is to be revised, so editors know what to recheck."""
    scored_df = score_revisions(read_table(spark, data_dir, LOSS_ITEM))
    report(
        spark,
        "revision-quality",
        {"held_out_auc": area_under_roc(scored_df.where("held_out"))},
    )
    return scored_df
