"""Detect renamed equipment types from the proofs shared by the old and new names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from lossledger.operators.bitsets import union_bitsets
from lossledger.operators.graph import resolve_chains
from lossledger.operators.grouping import min_row_per_group, union_by_name
from lossledger.operators.joins import null_safe_join, lookup, with_group_totals
from lossledger.plans.history.snapshots import (
    build_presence_bitmaps,
    build_snapshot_calendar,
    find_presence_changes,
)
from lossledger.schema import CATEGORY_KEY, LOSS_ITEM
from lossledger.scratch import materialise, save
from lossledger.sources.tables import read_table

# Identifies a category within one comparison of consecutive snapshots.
CATEGORY_SNAPSHOT_KEY = (*CATEGORY_KEY, "as_of")

# A proof cited by more than this many new names in one snapshot is a hub, such as a gallery page.
# The threshold affects only how shared proofs are counted, never the result.
HUB_DEGREE_THRESHOLD = 16


def detect_renames(
    losses: DataFrame, hub_threshold: int = HUB_DEGREE_THRESHOLD
) -> DataFrame:
    """Match each removed ``old_name`` to the ``new_name`` that shares the most proofs with it.

    The new name must have just appeared and must cite more than half of the old name's proofs.
    Ties are broken by name in ascending order.
    """
    citations = _get_rename_candidate_citations(losses)
    with_counts = with_group_totals(
        citations, [*CATEGORY_SNAPSHOT_KEY, "proof_id"], n_citing=count_if("begins")
    )
    flagged = save(
        with_counts.withColumn("is_hub", col("n_citing") > hub_threshold),
        "citations",
        any_hub=bool_or("is_hub"),
    )
    old = flagged.rows.where(~col("begins")).withColumnRenamed("type_name", "old_name")
    new = flagged.rows.where(col("begins")).withColumnRenamed("type_name", "new_name")
    pairs = _count_shared_proofs(old.where(~col("is_hub")), new.where(~col("is_hub")))
    if flagged.measures["any_hub"]:
        pairs = union_by_name(
            [
                _add_shared_hub_counts(pairs, old, new),
                _find_best_hub_only_matches(old, new),
            ]
        )

    proof_counts = old.groupBy(*CATEGORY_SNAPSHOT_KEY, "old_name").agg(
        count("*").alias("n_proofs")
    )
    best_matches = min_row_per_group(
        pairs, [*CATEGORY_SNAPSHOT_KEY, "old_name"], [-col("n_shared"), "new_name"]
    )
    renames = null_safe_join(
        best_matches, proof_counts, [*CATEGORY_SNAPSHOT_KEY, "old_name"]
    ).where("2 * n_shared > n_proofs")
    return renames.select(*CATEGORY_SNAPSHOT_KEY, "old_name", "new_name")


def _get_rename_candidate_citations(losses: DataFrame) -> DataFrame:
    """Return the initial proofs of added names (``begins``) and final proofs of removed names."""
    name_key = [*CATEGORY_KEY, "type_name"]
    calendar = build_snapshot_calendar(losses)
    named_losses = losses.where(isnotnull("type_name"))
    bitmaps = materialise(
        build_presence_bitmaps(named_losses, calendar, [*name_key, "proof_id"]),
        "citations",
    )
    name_changes = (
        find_presence_changes(union_bitsets(bitmaps, name_key), calendar)
        .groupBy(*name_key, "as_of")
        .count()
    )
    proof_changes = find_presence_changes(
        bitmaps.where(isnotnull("proof_id")), calendar
    )
    citations = lookup(
        proof_changes,
        name_changes.where("count = 1"),
        [*name_key, "as_of"],
        "left_semi",
    )
    return materialise(
        citations.select(*CATEGORY_SNAPSHOT_KEY, "type_name", "begins", "proof_id"),
        "citations",
    )


def _count_shared_proofs(old: DataFrame, new: DataFrame) -> DataFrame:
    new_proofs = new.select(*CATEGORY_SNAPSHOT_KEY, "proof_id", "new_name")
    pairs = null_safe_join(old, new_proofs, [*CATEGORY_SNAPSHOT_KEY, "proof_id"])
    return pairs.groupBy(*CATEGORY_SNAPSHOT_KEY, "old_name", "new_name").agg(
        count("*").alias("n_shared")
    )


def _add_shared_hub_counts(
    pairs: DataFrame, old: DataFrame, new: DataFrame
) -> DataFrame:
    """Add the number of hubs cited by both names to each pair's ``n_shared``."""
    old_hubs = old.where("is_hub").select(
        *CATEGORY_SNAPSHOT_KEY, "old_name", "proof_id"
    )
    new_hubs = new.where("is_hub").select(
        *CATEGORY_SNAPSHOT_KEY, "new_name", "proof_id"
    )
    pairs = materialise(pairs, "name-pairs")
    candidate_hubs = null_safe_join(
        pairs, old_hubs, [*CATEGORY_SNAPSHOT_KEY, "old_name"]
    )
    shared_hubs = null_safe_join(
        candidate_hubs, new_hubs, new_hubs.columns, "left_semi"
    )
    partial_counts = union_by_name([pairs, shared_hubs.withColumn("n_shared", lit(1))])
    return partial_counts.groupBy(*CATEGORY_SNAPSHOT_KEY, "old_name", "new_name").agg(
        F.sum("n_shared").alias("n_shared")
    )


def _find_best_hub_only_matches(old: DataFrame, new: DataFrame) -> DataFrame:
    """Match each old name that cites mostly hubs to the new name sharing the most of them.

    Names with the same hub set score equally, so on each side the smallest name represents the set.
    """
    mostly_hubs = (2 * count_if("is_hub") > count("*")).alias("mostly_hubs")
    old_sets = (
        old.groupBy(*CATEGORY_SNAPSHOT_KEY, "old_name")
        .agg(_hub_set_fingerprint(), mostly_hubs)
        .where("mostly_hubs")
    )
    old_sets = materialise(old_sets.drop("mostly_hubs"), "hub-sets")
    new_sets = (
        new.where("is_hub")
        .groupBy(*CATEGORY_SNAPSHOT_KEY, "new_name")
        .agg(_hub_set_fingerprint())
    )

    def get_representative_hubs(
        citations: DataFrame, hub_sets: DataFrame, name_col: str
    ) -> DataFrame:
        representatives = min_row_per_group(
            hub_sets, [*CATEGORY_SNAPSHOT_KEY, "hubs"], [name_col]
        )
        return lookup(
            citations.where("is_hub"),
            representatives,
            [*CATEGORY_SNAPSHOT_KEY, name_col],
            "left_semi",
        )

    candidates = _meetings_at_rarer_hubs(
        get_representative_hubs(old, old_sets, "old_name"),
        get_representative_hubs(new, new_sets, "new_name"),
    )
    with_counts = _add_shared_hub_counts(
        candidates.distinct().withColumn("n_shared", lit(0)), old, new
    )
    counts_by_set = null_safe_join(
        with_counts, old_sets, [*CATEGORY_SNAPSHOT_KEY, "old_name"]
    ).drop("old_name")
    best_matches = min_row_per_group(
        counts_by_set, [*CATEGORY_SNAPSHOT_KEY, "hubs"], [-col("n_shared"), "new_name"]
    )
    return lookup(old_sets, best_matches, [*CATEGORY_SNAPSHOT_KEY, "hubs"]).drop("hubs")


def _meetings_at_rarer_hubs(old_hubs: DataFrame, new_hubs: DataFrame) -> DataFrame:
    """Generate candidate pairs by joining on the rarer half of each old name's hubs.

    This is prefix filtering: a name that cites over half of another's hubs must cite one in the
    rarer half. A gallery cited by every name thus yields no pairs unless it is a name's only hub.
    """
    name_window = Window.partitionBy(*CATEGORY_SNAPSHOT_KEY, "old_name")
    n_rarer = row_number().over(name_window.orderBy("n_citing", "proof_id")) - 1
    rare_hubs = old_hubs.withColumn(
        "rare", 2 * n_rarer < count("*").over(name_window)
    ).where("rare")
    join_keys = [*CATEGORY_SNAPSHOT_KEY, "proof_id"]
    candidates = lookup(
        new_hubs, rare_hubs.select(*join_keys, "old_name"), join_keys, costly=True
    )
    return candidates.select(*CATEGORY_SNAPSHOT_KEY, "old_name", "new_name")


def _hub_set_fingerprint() -> Column:
    """Aggregate the cited hubs into a 128-bit fingerprint to avoid collecting them."""
    hashes = (when(col("is_hub"), xxhash64(lit(seed), "proof_id")) for seed in (1, 2))
    return array(*map(bit_xor, hashes)).alias("hubs")


def resolve_rename_chains(renames: DataFrame) -> DataFrame:
    """Add each rename's ``final_name`` and the number of steps to reach it, ``n_renamings``."""
    renames = materialise(renames, "renamings")
    rename = struct(*CATEGORY_SNAPSHOT_KEY, "old_name", "new_name")

    # A name is renamed at most once per snapshot, which bounds the size of the collected arrays.
    outgoing = renames.groupBy(*CATEGORY_KEY, "old_name").agg(
        collect_list(rename).alias("onward")
    )
    next_rename = array_min(
        F.filter("onward", lambda step: step["as_of"] > col("as_of"))
    )
    links = (
        lookup(
            renames,
            outgoing.withColumnRenamed("old_name", "new_name"),
            [*CATEGORY_KEY, "new_name"],
        )
        .select(rename.alias("node"), next_rename.alias("successor"))
        .where(isnotnull("successor"))
    )
    return (
        renames.withColumn("node", rename)
        .join(resolve_chains(links), "node", "left")
        .select(
            *renames.columns,
            coalesce("last.new_name", "new_name").alias("final_name"),
            (zeroifnull("n_steps") + 1).alias("n_renamings"),
        )
    )


def type_rename_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect renamed equipment types and resolve each rename chain to its final name."""
    return resolve_rename_chains(detect_renames(read_table(spark, data_dir, LOSS_ITEM)))
