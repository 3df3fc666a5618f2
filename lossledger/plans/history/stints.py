"""Split a list's history into record spans, which are later linked into stable identities.

An *entry* is a run of consecutive numbers of one type that cite the same evidence in a snapshot,
such as those on one line of the source page. A *span* is a run of snapshots in which neither a
record nor the bounds of its entry change. When ``5, 6 and 7`` become ``4, 5 and 6``, records 5 and
6 look unchanged but now refer to different losses, so their spans end too.

Spans are shuffled many times, so they use integer surrogate keys instead of list and type names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    dense_rank,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    row_number,
    stack,
    when,
    zeroifnull,
)

from lossledger.operators.bitsets import (
    run_boundary_bits,
    deduplicate_bits,
    pack_ranges,
    unpack_ranges,
)
from lossledger.operators.joins import (
    Dimension,
    null_safe_join,
    lookup,
    with_group_totals,
)
from lossledger.operators.neighbours import with_run_bounds
from lossledger.plans.history.snapshots import build_presence_bitmaps
from lossledger.plans.maintenance.proofs import canonicalise_links
from lossledger.schema import LIST_KEY, STATE_COLUMNS, TYPE_KEY
from lossledger.scratch import materialise

ENCODED_TYPE_KEY = ("category_no", "type_no")
ENCODED_RECORD_KEY = (*ENCODED_TYPE_KEY, "loss_id")


@dataclass(frozen=True)
class RecordSpans:
    """Span ``rows`` with the ``names`` and ``calendar`` lookups for their surrogate keys."""

    rows: DataFrame
    names: DataFrame
    calendar: Dimension


def build_record_spans(
    losses: DataFrame, proofs: DataFrame, calendar: Dimension, block_bits: int
) -> RecordSpans:
    """Build one row per span, with ID ``stint``, covering snapshot numbers ``first`` to ``last``.

    ``evidence`` is the canonical ID for all variants of a link, and ``position`` is the record's
    position among the ``n_peers`` records of its entry. Duplicates of a record within a snapshot
    resolve to the row with the lowest proof ID.
    """
    states = materialise(
        build_presence_bitmaps(losses, calendar, STATE_COLUMNS), "states"
    )
    type_dim = _build_type_dimension(states)
    encoded = type_dim.join(states).drop(*LIST_KEY, *TYPE_KEY)
    bitmaps = deduplicate_bits(
        encoded, ["list_no", *ENCODED_RECORD_KEY], ["proof_id", "loss_type"]
    )
    canonical_ids = (
        canonicalise_links(proofs).where("id != kept_id").select("id", "kept_id")
    )
    with_evidence = lookup(
        bitmaps,
        canonical_ids.toDF("proof_id", "evidence"),
        ["proof_id"],
        "left",
        costly=True,
    )
    with_evidence = materialise(
        with_evidence.withColumn("evidence", coalesce("evidence", "proof_id")), "cited"
    )

    # Compute entries once per period in which no record citing their evidence changes.
    evidence_key = ["list_no", *ENCODED_TYPE_KEY, "evidence"]
    with_boundaries = with_group_totals(
        with_evidence,
        [*evidence_key, "base"],
        cuts=bit_or(run_boundary_bits(col("bits"))),
    )
    periods = with_run_bounds(
        unpack_ranges(with_boundaries, col("cuts")),
        [*evidence_key, "first"],
        "loss_id",
        block_bits,
    )
    entry_offset = col("run_from") - 1
    position_cols = {
        "position": col("loss_id") - entry_offset,
        "n_peers": col("run_to") - entry_offset,
    }
    state_cols = [
        "list_no",
        *ENCODED_RECORD_KEY,
        "loss_type",
        "proof_id",
        "evidence",
        *position_cols,
    ]
    spans = unpack_ranges(pack_ranges(periods.withColumns(position_cols), state_cols))
    spans = materialise(
        spans.withColumn("stint", monotonically_increasing_id()), "stints"
    )

    lists = type_dim.rows.where("type_no = 1").select(*LIST_KEY, "list_no")
    dates = null_safe_join(calendar.rows, lists, LIST_KEY).select(
        "list_no", "snapshot_no", "as_of"
    )
    encoded_calendar = Dimension.computed(dates, ["list_no", "snapshot_no"])
    return RecordSpans(spans, type_dim.rows, encoded_calendar)


def _build_type_dimension(states: DataFrame) -> Dimension:
    """Assign surrogate keys: ``list_no`` per list, and ``category_no`` and ``type_no`` within it."""
    types = states.select(*LIST_KEY, *TYPE_KEY).distinct()
    list_window = Window.partitionBy(*LIST_KEY)
    surrogate_keys = {
        "list_no": F.min("list_no").over(list_window),
        "category_no": dense_rank().over(list_window.orderBy("category_name")),
        "type_no": row_number().over(list_window.orderBy(*TYPE_KEY)),
    }
    with_ids = types.withColumn("list_no", monotonically_increasing_id())
    return Dimension.computed(
        materialise(with_ids, "types").withColumns(surrogate_keys),
        [*LIST_KEY, *TYPE_KEY],
    )


def loose_ends(spans: RecordSpans) -> DataFrame:
    """Return endpoints where a span starts after its list's first snapshot or stops before the last.

    A stop's ``snapshot_no`` is exclusive, so adjacent endpoints share a number. ``telling`` flags
    unambiguous evidence: no other entry in the list cites it in the span's snapshot at that
    endpoint. Shared evidence may be a gallery page, which cannot identify a loss on its own.
    """
    both_ends = stack(lit(2), lit(True), "first", lit(False), col("last") + 1)
    span_cols = [
        "stint",
        "list_no",
        *ENCODED_RECORD_KEY,
        "evidence",
        "position",
        "n_peers",
    ]
    ends = spans.rows.select(*span_cols, both_ends.alias("starts", "snapshot_no"))

    group_keys = ["list_no", "evidence", "snapshot_no"]
    is_start = col("starts")
    entry_delta = F.sum(
        when(col("position") > 1, 0).when(is_start, 1).otherwise(-1)
    ).alias("gain")
    n_after = F.sum("gain").over(
        Window.partitionBy("list_no", "evidence").orderBy("snapshot_no")
    )
    entry_counts = {"n_before": n_after - col("gain"), "n_after": n_after}
    shared_evidence = (
        ends.groupBy(*group_keys)
        .agg(entry_delta)
        .withColumns(entry_counts)
        .where(greatest(*entry_counts) > 1)
    )

    n_citing = when(is_start, col("n_after")).otherwise(col("n_before"))
    is_unambiguous = isnotnull("evidence") & (zeroifnull(n_citing) <= 1)
    later_snapshots = spans.calendar.where(col("snapshot_no") > 1).select()
    with_counts = lookup(
        later_snapshots.join(ends, "left_semi"), shared_evidence, group_keys, "left"
    )
    return materialise(
        with_counts.select(*ends.columns, is_unambiguous.alias("telling")), "loose-ends"
    )
