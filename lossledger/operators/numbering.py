"""Generate surrogate keys without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    monotonically_increasing_id,
    shiftright,
    zeroifnull,
)

from lossledger.scratch import save

# monotonically_increasing_id stores the partition id above this many bits of row number.
_ROW_BITS = 33


def assign_ids(
    df: DataFrame, order_by: Sequence[str], id_col: str, after: int = 0
) -> DataFrame:
    """Prepend a bigint column of consecutive ids from ``after + 1``, ordered by ``order_by``.

    Rows are range-partitioned and numbered within each partition, then offset using the partition
    row counts. The sorted rows are materialised first because range bounds are sampled and could
    differ between the counting and numbering passes.
    """
    partition_id = shiftright("_position", _ROW_BITS).cast("int")
    saved = save(
        df.orderBy(*order_by).withColumn("_position", monotonically_increasing_id()),
        "numbering",
        last_part=zeroifnull(F.max(partition_id)),
    )
    n_partitions = saved.measures["last_part"] + 1
    row_counts = (
        dict(saved.rows.groupBy(partition_id).count().collect())
        if n_partitions > 1
        else {}
    )

    offsets, next_id = [], after + 1
    for partition in range(n_partitions):
        offsets.append(f"{next_id - (partition << _ROW_BITS)}L")
        next_id += row_counts.get(partition, 0)
    offset = get(expr(f"array({', '.join(offsets)})"), partition_id)
    return saved.rows.select((col("_position") + offset).alias(id_col), *df.columns)
