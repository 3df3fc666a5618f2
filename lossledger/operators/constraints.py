"""Table constraint checks: find violations, or filter to the rows that can be inserted."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    concat_ws,
    count,
    explode,
    isnull,
    lit,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from lossledger.operators.columns import INTEGER_TYPES
from lossledger.operators.grouping import union_by_name
from lossledger.operators.joins import lookup
from lossledger.operators.neighbours import BLOCK_BITS
from lossledger.operators.numbering import assign_ids
from lossledger.operators.partitioning import SaltingSpec
from lossledger.schema import ForeignKey, TableSpec
from lossledger.scratch import materialise, save


def any_null(columns: Sequence[str]) -> Column:
    return reduce(operator.or_, map(isnull, columns), lit(False))


def find_null_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return rows with nulls in required columns, listing those columns in ``null_columns``."""
    null_columns = concat_ws(",", *(when(isnull(name), name) for name in spec.required))
    return df.where(any_null(spec.required)).withColumn("null_columns", null_columns)


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate non-null keys with total (``n_rows``) and distinct (``n_variants``) counts."""
    variants = (
        df.where(~any_null(key)).groupBy(*df.columns).agg(count("*").alias("_copies"))
    )
    return (
        variants.groupBy(*key)
        .agg(F.sum("_copies").alias("n_rows"), count("*").alias("n_variants"))
        .where(col("n_rows") > 1)
    )


def find_primary_key_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return invalid primary keys with ``n_rows`` and ``problem``: ``null_key``, else ``duplicate``."""
    problem = when(any_null(spec.primary_key), "null_key").when(
        col("n_rows") > 1, "duplicate"
    )
    return (
        df.groupBy(*spec.primary_key)
        .agg(count("*").alias("n_rows"))
        .withColumn("problem", problem)
        .where(col("problem").isNotNull())
    )


def find_missing_foreign_keys(
    df: DataFrame, key: ForeignKey, parent: DataFrame
) -> DataFrame:
    """Return the distinct non-null foreign key values missing from the ``parent`` table."""
    parent_keys = parent.select(col(key.parent_column).alias(key.column)).distinct()
    return (
        df.select(key.column)
        .dropna()
        .distinct()
        .join(parent_keys, key.column, "left_anti")
    )


def find_orphan_rows(df: DataFrame, key: ForeignKey, parent: DataFrame) -> DataFrame:
    """Return rows whose non-null foreign key is missing from the ``parent`` table.

    Only distinct keys are joined to the parent. The missing keys are usually few enough to
    broadcast, which avoids shuffling ``df`` regardless of the parent's size.
    """
    return lookup(
        df, find_missing_foreign_keys(df, key, parent), [key.column], "left_semi"
    )


def filter_insertable_rows(
    incoming: DataFrame,
    existing: DataFrame,
    required: Sequence[str],
    unique_keys: Sequence[Sequence[str]],
    order_by: Sequence[str] = (),
    slicing: SaltingSpec | None = None,
) -> DataFrame:
    """Return the ``incoming`` rows that a row-by-row insert would accept, skipping violations.

    Rows are sorted by ``order_by``, then by their values. Keys containing a null never conflict.
    If there is one unique key and ``slicing`` salts one of its columns, the output is partitioned
    accordingly.
    """
    candidates = incoming.where(~any_null(required))
    order_by = list(dict.fromkeys([*order_by, *incoming.columns]))
    if not unique_keys:
        return candidates
    if len(unique_keys) == 1 and slicing:
        return _deduplicate_in_slices(
            candidates, existing, unique_keys[0], order_by, slicing
        )
    if len(unique_keys) == 1:
        return _deduplicate_on_single_key(
            candidates, existing, unique_keys[0], order_by
        )
    return _deduplicate_on_multiple_keys(candidates, existing, unique_keys, order_by)


def _deduplicate_on_single_key(
    candidates: DataFrame,
    existing: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Keep the first candidate per key not in ``existing``, in one scan each and one aggregation.

    Rows with a null in the key are grouped only with exact duplicates, which are counted and kept.
    """
    value_cols = [name for name in order_by if name not in key]
    payload = struct(*value_cols) if value_cols else lit(0)
    incoming = candidates.select(
        *key, payload.alias("_rest"), when(any_null(key), payload).alias("_own")
    )
    combined = union_by_name([incoming, existing.where(~any_null(key)).select(*key)])
    # The aggregation is sort-based, and a leading hash resolves nearly every comparison.
    groups = combined.groupBy(xxhash64(*key), *key, "_own").agg(
        F.min("_rest").alias("_rest"),
        count("_rest").alias("_offers"),
        count("*").alias("_all"),
    )
    n_copies = when(any_null(key), col("_offers")).otherwise(1)
    accepted = groups.where("_offers = _all").select(
        "*", explode(sequence(lit(1), n_copies))
    )
    unpacked = accepted.withColumns({name: col("_rest")[name] for name in value_cols})
    return unpacked.select(candidates.columns)


def _deduplicate_in_slices(
    candidates: DataFrame,
    existing: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    slicing: SaltingSpec,
) -> DataFrame:
    """Keep the first candidate per key not in ``existing``, using a single salted shuffle.

    Keys that differ only by nearby integer values are co-located, so they compress well in the
    shuffle and in the output files.
    """
    types = dict(candidates.dtypes)
    coarse_key = [
        shiftright(c, BLOCK_BITS) if types[c] in INTEGER_TYPES else c for c in key
    ]
    incoming = candidates.withColumn("_offered", lit(True))
    combined = union_by_name([incoming, existing.where(~any_null(key)).select(*key)])
    by_key = Window.partitionBy(xxhash64(*coarse_key), *reversed(key), "_slice")
    window = by_key.orderBy(
        asc_nulls_first("_offered"), *(c for c in order_by if c not in key)
    )
    return (
        slicing.place(combined, xxhash64(*coarse_key))
        .withColumn("_turn", row_number().over(window))
        .where(col("_offered") & ((col("_turn") == 1) | any_null(key)))
        .select(candidates.columns)
    )


def _deduplicate_on_multiple_keys(
    candidates: DataFrame,
    existing: DataFrame,
    keys: Sequence[Sequence[str]],
    order_by: Sequence[str],
) -> DataFrame:
    """Deduplicate iteratively, since a row rejected on one key leaves its other keys available.

    Each iteration accepts the rows that rank first on all their keys and drops conflicting rows.
    """

    def drop_conflicts(df: DataFrame, reference: DataFrame) -> DataFrame:
        for key in keys:
            used_keys = reference.where(~any_null(key)).select(*key).distinct()
            df = lookup(df, used_keys, key, "left_anti")
        return df

    all_keys_have_nulls = reduce(operator.and_, map(any_null, keys))
    accepted = candidates.where(all_keys_have_nulls)
    eligible = drop_conflicts(
        candidates.where(~all_keys_have_nulls).distinct(), existing
    )
    pending = save(assign_ids(eligible, order_by, "_turn"), "waiting")
    while pending.n_rows:
        top_ranked = pending.rows
        for key in keys:
            min_ranks = pending.rows.groupBy(*key).agg(F.min("_turn").alias("_first"))
            is_first = any_null(key) | (col("_turn") == col("_first"))
            top_ranked = (
                lookup(top_ranked, min_ranks, key).where(is_first).drop("_first")
            )
        top_ranked = materialise(top_ranked, "admitted")
        accepted = accepted.unionByName(top_ranked.drop("_turn"))
        pending = save(drop_conflicts(pending.rows, top_ranked), "waiting")
    return accepted
