"""Repair references from losses to proofs, and remove duplicate and unreferenced proofs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    trim,
    when,
    xxhash64,
)

from lossledger.functions.links import canonicalize_link
from lossledger.operators.constraints import find_missing_foreign_keys
from lossledger.operators.grouping import union_by_name
from lossledger.operators.joins import Dimension, lookup, with_group_totals
from lossledger.schema import (
    LOSS_ITEM,
    PROOFS,
    RECORD_KEY,
    OBSERVATION_KEY,
    SNAPSHOT_ROWS,
)
from lossledger.scratch import materialise
from lossledger.sources.store import Store
from lossledger.sources.tables import read_table, create_working_store


def mend_proof_ids(store: Store) -> DataFrame:
    """Replace null or orphan proof ids with the id from the record's nearest valid observation.

    Returns one row per record and date with invalid rows. These are detected by joining on the few
    missing ids rather than the many existing ones, so valid rows are copied without a shuffle.
    """
    (fk,) = LOSS_ITEM.foreign_keys
    stored = store.read(LOSS_ITEM.name)
    orphan_ids = find_missing_foreign_keys(
        stored, fk, store.read(PROOFS.name)
    ).withColumn("orphan", lit(True))
    losses = lookup(stored, orphan_ids, ["proof_id"], "left").select(
        *stored.columns, (isnull("proof_id") | isnotnull("orphan")).alias("broken")
    )
    invalid_rows = materialise(losses.where("broken"), "broken-rows")

    # Hashing keeps this lookup small. Collisions only add records that have nothing to repair.
    record_hash = xxhash64(*RECORD_KEY).alias("record")
    affected_hashes = invalid_rows.select(record_hash).distinct()
    observations = lookup(
        losses.select("*", record_hash), affected_hashes, ["record"], "left_semi"
    )
    repairs = Dimension.computed(
        _find_nearest_valid_observations(observations), OBSERVATION_KEY, "repairs"
    )

    repaired = repairs.select("new_proof_id").join(invalid_rows, "left")
    repaired = repaired.withColumn("proof_id", coalesce("new_proof_id", "proof_id"))
    store.overwrite(
        LOSS_ITEM.name, union_by_name([losses.where(~col("broken")), repaired])
    )
    return repairs.rows


def _find_nearest_valid_observations(losses: DataFrame) -> DataFrame:
    """Match each ``broken`` observation to the latest valid one on or before its date.

    Falls back to the earliest valid one after it. The window has one row per record and date.
    """
    is_invalid = col("broken")
    running_window = Window.partitionBy(*RECORD_KEY).orderBy("as_of")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidate = when(isnotnull("sound_id"), struct("as_of", "sound_id"))
    return (
        losses.groupBy(*OBSERVATION_KEY)
        .agg(
            count_if(is_invalid).alias("n_broken"),
            F.min(when(~is_invalid, col("proof_id"))).alias("sound_id"),
        )
        .withColumn(
            "donor",
            coalesce(
                F.max(candidate).over(running_window),
                F.min(candidate).over(full_window),
            ),
        )
        .where(col("n_broken") > 0)
        .select(
            *OBSERVATION_KEY,
            "n_broken",
            col("donor.as_of").alias("donor_as_of"),
            col("donor.sound_id").alias("new_proof_id"),
        )
    )


def canonicalise_links(proofs: DataFrame) -> DataFrame:
    """Return each proof's id, ``canonical`` link and ``kept_id``, the smallest id for that link."""
    canonical = canonicalize_link(col("proof")).alias("canonical")
    links = materialise(proofs.select("id", canonical), "links")
    grouped = with_group_totals(links, ["canonical"], kept_id=F.min("id"))
    kept_id = when(isnull("canonical"), col("id")).otherwise(col("kept_id"))
    return grouped.withColumn("kept_id", kept_id)


def merge_spellings(store: Store) -> DataFrame:
    """Deduplicate proofs by canonical link and remap the losses' proof ids, in one commit.

    Returns the output of :func:`canonicalise_links` with ``n_repointed``, the number of loss rows
    remapped from each id.
    """
    losses = store.read(LOSS_ITEM.name)
    id_mapping = canonicalise_links(store.read(PROOFS.name))
    duplicates = Dimension.computed(
        id_mapping.where("id != kept_id").select("id", "kept_id"), ["id"]
    )
    references = losses.withColumnRenamed("proof_id", "id")
    with store.transaction():
        remapped = duplicates.join(references, "left").withColumn(
            "proof_id", coalesce("kept_id", "id")
        )
        store.overwrite(LOSS_ITEM.name, remapped)
        store.delete(PROOFS.name, duplicates)

    reference_counts = references.groupBy("id").agg(count("*").alias("n_repointed"))
    remapped_counts = reference_counts.join(duplicates.rows, "id", "left_semi")
    return id_mapping.join(remapped_counts, "id", "left").fillna({"n_repointed": 0})


def purge_proofs(store: Store, pending_rows: DataFrame | None = None) -> DataFrame:
    """Delete and return the proofs not referenced by any stored loss or by ``pending_rows``."""
    referenced_ids = (
        store.read(LOSS_ITEM.name).select(col("proof_id").alias("id")).distinct()
    )
    unused = store.read(PROOFS.name).join(referenced_ids, "id", "left_anti")
    if pending_rows is not None:
        links = (
            pending_rows.select(trim("loss_proof").alias("proof")).dropna().distinct()
        )
        unused = lookup(unused, links, ["proof"], "left_anti", costly=True)
    purged = Dimension.computed(unused.select("id", "proof"), ["id"])
    store.delete(PROOFS.name, purged)
    return purged.rows


def repair_proof_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair null and orphan proof ids in a store copy, using each record's other observations."""
    return mend_proof_ids(create_working_store(spark, data_dir, PROOFS, LOSS_ITEM))


def merge_proof_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge proofs that share a canonical link, in a copy of the store."""
    return merge_spellings(create_working_store(spark, data_dir, PROOFS, LOSS_ITEM))


def purge_unused_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete unreferenced proofs from a copy of the store."""
    store = create_working_store(spark, data_dir, PROOFS, LOSS_ITEM)
    return purge_proofs(store, read_table(spark, data_dir, SNAPSHOT_ROWS))
