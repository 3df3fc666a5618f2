"""A split-block Bloom filter stored as a table, so that it never has to fit on one machine.

Each value hashes to one block of eight 64-bit words and sets one bit in each. At 24 values per
block, this uses about 3 bytes per value with a false positive rate of about 1 in 5,000.
"""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

WORDS = tuple(f"word_{i}" for i in range(8))
VALUES_PER_BLOCK = 24

_SCHEMA = ", ".join(f"{name} bigint" for name in ("block", *WORDS, "n_blocks"))


@dataclass(frozen=True)
class BloomFilter:
    blocks: DataFrame
    n_blocks: int

    @classmethod
    def build(
        cls, df: DataFrame, column: str, path: str, max_blocks: float = math.inf
    ) -> BloomFilter:
        """Build a filter from the non-null values of ``column`` in the new directory ``path``.

        Capping it at ``max_blocks`` raises the false positive rate but causes no false negatives.
        """
        n_blocks = max(1, min(math.ceil(df.count() / VALUES_PER_BLOCK), max_blocks))
        value = col(column)
        words = [bit_or(mask).alias(word) for word, mask in _bit_masks(value).items()]
        blocks = df.dropna(subset=column).groupBy(_block(value, n_blocks)).agg(*words)
        blocks.withColumn("n_blocks", lit(n_blocks).cast("bigint")).write.parquet(path)
        return cls(df.sparkSession.read.schema(_SCHEMA).parquet(path), n_blocks)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BloomFilter:
        blocks = spark.read.schema(_SCHEMA).parquet(path)
        first_row = blocks.select("n_blocks").first()
        return cls(blocks, first_row.n_blocks if first_row else 1)

    def mark(self, df: DataFrame, value: Column) -> DataFrame:
        """Add ``maybe_known``: true if ``value`` may be in the filter, false if definitely not."""
        blocks = self.blocks.select(
            col("block").alias("_block"), struct(*WORDS).alias("_set")
        )
        joined = df.join(blocks, _block(value, self.n_blocks) == col("_block"), "left")
        bit_checks = (
            col("_set")[word].bitwiseAND(mask) != 0
            for word, mask in _bit_masks(value).items()
        )
        maybe_known = coalesce(reduce(operator.and_, bit_checks), lit(False))
        return joined.withColumn("maybe_known", maybe_known).drop(*blocks.columns)

    def screen(self, df: DataFrame, column: str) -> DataFrame:
        """Apply :meth:`mark` to the distinct non-null values of ``column``."""
        return self.mark(df.select(column).dropna().distinct(), col(column))


def _block(value: Column, n_blocks: int) -> Column:
    return pmod(xxhash64(lit("block"), value), lit(n_blocks)).alias("block")


def _bit_masks(value: Column) -> dict[str, Column]:
    """Return a single-bit mask for each word, selected by six bits of the value's hash."""
    hashed = xxhash64(lit("bits"), value)
    one = lit(1).cast("bigint")
    positions = (
        shiftright(hashed, 6 * n).bitwiseAND(63).cast("int") for n in range(len(WORDS))
    )
    return {
        word: call_function("shiftleft", one, pos)
        for word, pos in zip(WORDS, positions)
    }
