"""Per-key integer sets stored as bitsets, with one machine word per row.

Snapshots overlap heavily and loss numbers are dense, so the snapshots containing a state, or the
numbers of a type, fit in a few words. Packing is a hash aggregation with a map-side combine, and
later steps process words instead of individual rows. A word consists of the columns ``base`` and
``bits``: bit ``n`` represents the integer ``base + n``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    col,
    explode,
    length,
    lit,
    pmod,
    sequence,
    shiftleft,
    when,
    xxhash64,
    zeroifnull,
)

from lossledger.operators.joins import lookup

# Leave two bits of each bigint unused so that arithmetic on a word cannot overflow.
WORD_BITS = 62

# Groups are first deduplicated in this many salt buckets, so no task gets all rows of a hot key.
N_SALT_BUCKETS = 4096


def pack(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Pack ``value_col`` into bitset words per key, computing any ``aggregates`` per word."""
    grouped = df.groupBy(*keys, _word_base(value_col).alias("base"))
    return grouped.agg(bit_or(_bit_mask(value_col)).alias("bits"), *aggregates)


def pack_ranges(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack ranges into one word per key and base; the inverse of :func:`unpack_ranges`."""
    bits = 2 * _bit_mask("last") - _bit_mask("first")
    return df.groupBy(*keys, _word_base("first").alias("base")).agg(
        bit_or(bits).alias("bits")
    )


def union_bitsets(bitsets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union the bitsets that share the same ``keys``."""
    return bitsets.groupBy(*keys, "base").agg(bit_or("bits").alias("bits"))


def with_membership(df: DataFrame, value_col: str, bitsets: DataFrame) -> DataFrame:
    """Add a ``found`` column that is true if the bitset for the row's key contains ``value_col``."""
    keys = bitsets.drop("bits").columns
    joined = lookup(
        df.withColumn("base", _word_base(value_col)), bitsets, keys, "left", costly=True
    )
    found = bit_get(zeroifnull("bits"), _place(value_col)) == 1
    return joined.withColumn("found", found).drop("base", "bits")


def run_boundary_bits(bits: Column) -> Column:
    """Return a mask marking the start of each run of set bits and the position just past its end."""
    return bits.bitwiseXOR(shiftleft(bits, 1))


def unpack_ranges(bitsets: DataFrame, boundaries: Column | None = None) -> DataFrame:
    """Explode each word into inclusive ranges of consecutive integers, ``first`` to ``last``.

    A run that spans several words yields adjacent ranges, one per word. To split runs further,
    pass a ``boundaries`` mask that is a superset of the word's :func:`run_boundary_bits`.
    """
    starts = col("bits").bitwiseAND(col("cuts"))
    position = col("place")
    # Most words contain a single range, so they generate only one position.
    positions = sequence(_lowest_set_bit_index(starts), length(F.bin(starts)) - 1)
    next_boundaries = call_function("shiftright", col("cuts"), position + 1)
    first = col("base") + position
    return (
        bitsets.withColumn(
            "cuts", run_boundary_bits(col("bits")) if boundaries is None else boundaries
        )
        .withColumn("place", explode(positions))
        .where(call_function("shiftright", starts, position) % 2 == 1)
        .withColumns(
            {"first": first, "last": first + _lowest_set_bit_index(next_boundaries)}
        )
        .drop("base", "bits", "cuts", "place")
    )


def edges(bitsets: DataFrame, value_col: str) -> DataFrame:
    """Emit each range's start and exclusive end as ``value_col``, with ``begins`` true for starts.

    A run that spans words produces both an end and a start at the word boundary, which cancel out.
    """
    return (
        unpack_ranges(bitsets)
        .withColumn("begins", explode(array(lit(True), lit(False))))
        .withColumn(
            value_col, when(col("begins"), col("first")).otherwise(col("last") + 1)
        )
        .drop("first", "last")
    )


def deduplicate_bits(
    bitsets: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Within each group, keep a bit only in the first row that has it, by ``order_by`` (nulls last).

    The salted first pass leaves at most one row per bit in each bucket, which bounds the second.
    """
    salt = pmod(xxhash64(*order_by), lit(N_SALT_BUCKETS))
    for partition_cols in ([*keys, "base", salt], [*keys, "base"]):
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(asc_nulls_last, order_by)
        )
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        seen_bits = zeroifnull(bit_or("bits").over(preceding))
        new_bits = col("bits").bitwiseAND(bitwise_not(seen_bits))
        bitsets = bitsets.withColumn("bits", new_bits).where(col("bits") != 0)
    return bitsets


def _place(value_col: str) -> Column:
    return pmod(value_col, lit(WORD_BITS)).cast("int")


def _bit_mask(value_col: str) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), _place(value_col))


def _lowest_set_bit_index(bits: Column) -> Column:
    """Return the index of the lowest set bit. Subtracting 1 flips that bit and all below it."""
    return bit_count(bits.bitwiseXOR(bits - 1)) - 1


def _word_base(value_col: str) -> Column:
    return col(value_col).cast("bigint") - _place(value_col)
