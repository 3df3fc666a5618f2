"""Gaps-and-islands and forward/backward fill over arbitrarily large groups.

Sequence numbers are split into blocks. One window runs within each block, and a second, over one
or two rows per block, propagates results across block boundaries. The block size bounds both
windows and does not affect the results. Both operators read ``df`` more than once and require
sequence numbers to be unique within each group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    isnotnull,
    lag,
    last,
    max_by,
    min_by,
    pmod,
    row_number,
    shiftright,
    when,
)

from lossledger.operators.joins import Dimension

BLOCK_BITS = 12


def with_run_bounds(
    df: DataFrame, keys: Sequence[str], seq_col: str, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Add ``run_from`` and ``run_to``, the bounds of each row's run of consecutive numbers."""
    seq_no = col(seq_col).cast("bigint")
    run_from = col("run_from")
    run_to = col("run_to")
    block = shiftright(seq_no, block_bits)

    def add_block_run_bounds(input_df: DataFrame) -> DataFrame:
        # The sequence number minus the row number is constant within a run.
        rank = row_number().over(Window.partitionBy(*keys, "_block").orderBy(seq_col))
        run_window = Window.partitionBy(*keys, "_block", "_excess")
        ranked = input_df.withColumn("_block", block).withColumn(
            "_excess", seq_no - rank
        )
        bounds = {
            "run_from": F.min(seq_no).over(run_window),
            "run_to": F.max(seq_no).over(run_window),
        }
        return ranked.withColumns(bounds).drop("_block", "_excess")

    # A run can only cross a block boundary if its group contains the last number of a block.
    block_size = 1 << block_bits
    boundary_keys = df.where(pmod(seq_no + 1, block_size) == 0).select(*keys).distinct()
    boundary_groups = Dimension.computed(boundary_keys, keys, "long-groups")
    if not boundary_groups.n_rows:
        return add_block_run_bounds(df)

    group_window = Window.partitionBy(*keys).orderBy("run_from")
    start_after_gap = when(
        ~(lag(run_to).over(group_window) + 1).eqNullSafe(run_from), run_from
    )
    merged_runs = (
        add_block_run_bounds(boundary_groups.join(df, "left_semi"))
        .where(
            (seq_no == run_from)
            & ((run_from % block_size == 0) | ((run_to + 1) % block_size == 0))
        )
        .withColumn("_from", F.max(start_after_gap).over(group_window))
        .withColumn("_to", F.max(run_to).over(Window.partitionBy(*keys, "_from")))
        .select(*keys, "run_from", "_from", "_to")
    )
    run_lookup = Dimension.computed(merged_runs, [*keys, "run_from"], "long-runs")
    bounds = {
        "run_from": coalesce("_from", run_from),
        "run_to": coalesce("_to", run_to),
    }
    joined = run_lookup.join(add_block_run_bounds(df), "left", costly=True)
    return joined.withColumns(bounds).drop("_from", "_to")


def with_nearest_values(
    df: DataFrame,
    keys: Sequence[str],
    seq_col: str,
    value_col: str,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add ``value_col`` forward-filled as ``lower`` and backward-filled as ``higher``."""
    with_blocks = df.withColumn("_block", shiftright(seq_col, block_bits))
    seq_with_value = when(isnotnull(value_col), col(seq_col))
    blocks = with_blocks.groupBy(*keys, "_block").agg(
        max_by(value_col, seq_with_value).alias("_lower"),
        min_by(value_col, seq_with_value).alias("_higher"),
    )
    boundary_exprs, fill_exprs = {}, {}
    for side, order in (("lower", asc), ("higher", desc)):
        preceding_window = Window.partitionBy(*keys).orderBy(order("_block"))
        preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
        boundary_exprs[f"_{side}"] = last(f"_{side}", ignorenulls=True).over(
            preceding_window
        )
        block_window = Window.partitionBy(*keys, "_block").orderBy(order(seq_col))
        fill_exprs[side] = coalesce(
            last(value_col, ignorenulls=True).over(block_window), f"_{side}"
        )

    boundaries = blocks.withColumns(boundary_exprs).dropna(
        "all", subset=list(boundary_exprs)
    )
    joined = Dimension.computed(boundaries, [*keys, "_block"], "borders").join(
        with_blocks, "left"
    )
    return joined.withColumns(fill_exprs).drop("_block", *boundary_exprs)
