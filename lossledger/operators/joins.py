"""Null-safe joins from a large fact table to a smaller dimension table, with skew handling.

The dimension is measured first, and its size determines the join strategy:

1. A small dimension is broadcast, avoiding a shuffle of the facts. So is a larger one that fits in
   memory, if there are far more fact rows. :mod:`~lossledger.operators.sizing` defines both limits.
2. If there are few fact rows, as when one file is joined to years of stored proofs, a semi join
   filters the dimension to the referenced keys, and the result is measured again.
3. Otherwise both sides are shuffled, and the fact table's hot keys are salted.

Adaptive query execution would also detect a small side, but only after shuffling the facts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    isnull,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from lossledger.operators.sizing import (
    get_broadcast_threshold,
    get_broadcast_memory_limit,
    get_shuffle_partitions,
    total_bytes,
)
from lossledger.scratch import materialise, save

# Fraction of fact rows sampled to estimate key frequencies. The sample only selects the join
# strategy; every strategy joins all rows.
PROBED_SHARE = 0.01

# At this ratio of fact rows to dimension rows, broadcasting a large dimension is cheaper than
# shuffling the facts.
BROADCAST_ROW_RATIO = 10

# A key is salted if it exceeds this fraction of an average task's rows and is among the most
# frequent keys. Any key outside the top MAX_SALTED_KEYS accounts for under 0.1% of the rows.
HOT_TASK_SHARE = 0.25
MAX_SALTED_KEYS = 1000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join on shared key columns, treating nulls as equal."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


@dataclass(frozen=True)
class Dimension:
    """A lookup table with few rows per join key; ``n_rows`` and ``n_bytes`` are upper bounds.

    ``measures`` holds additional aggregates collected with its size. ``path`` is its location if
    it was materialised.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    n_rows: int
    n_bytes: int
    measures: Mapping[str, Any] = field(default_factory=dict)
    path: str | None = None

    @classmethod
    def computed(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        label: str = "dimension",
        **measures: Column,
    ) -> Dimension:
        """Materialise ``rows``, collecting their size and any ``measures`` during the write."""
        saved = save(rows, label, **_size_and_range_aggregates(rows, keys), **measures)
        stats = saved.measures
        return cls(
            saved.rows, tuple(keys), saved.n_rows, stats["n_bytes"], stats, saved.path
        )

    @classmethod
    def stored(
        cls, rows: DataFrame, keys: Sequence[str], **measures: Column
    ) -> Dimension:
        """Measure ``rows`` without materialising them, for inputs that are cheap to rescan."""
        aggregates = {"n_rows": F.count("*"), "n_bytes": total_bytes(rows), **measures}
        stats = rows.agg(
            *(value.alias(name) for name, value in aggregates.items())
        ).first()
        return cls(rows, tuple(keys), stats.n_rows, stats.n_bytes, stats.asDict())

    @property
    def is_small(self) -> bool:
        """Whether this table is always broadcast, regardless of the fact table's size."""
        return self.n_bytes <= get_broadcast_threshold(self.rows.sparkSession)

    def is_broadcast_to(self, n_facts: float) -> bool:
        """Return whether a join with ``n_facts`` fact rows broadcasts this table unfiltered."""
        meets_row_ratio = n_facts >= BROADCAST_ROW_RATIO * self.n_rows
        fits_in_memory = self.n_bytes <= get_broadcast_memory_limit(
            self.rows.sparkSession
        )
        return self.is_small or (meets_row_ratio and fits_in_memory)

    def where(self, condition: Column) -> Dimension:
        return replace(self, rows=self.rows.where(condition))

    def keyed_by(self, keys: Sequence[str]) -> Dimension:
        return replace(self, keys=tuple(keys))

    def select(self, *columns: str) -> Dimension:
        """Select the join keys and ``columns``."""
        return replace(self, rows=self.rows.select(*self.keys, *columns))

    def least(self, column: str) -> Dimension:
        """Aggregate to one row per key, with the minimum value of ``column``."""
        return replace(
            self, rows=self.rows.groupBy(*self.keys).agg(F.min(column).alias(column))
        )

    def in_range(self, facts: DataFrame) -> DataFrame:
        """Filter out ``facts`` whose first join key is outside this table's min/max range.

        The predicate is pushed down to the scan, so a daily batch skips files for other dates.
        Bounds exist only for a computed table whose first key is a string; otherwise no filter
        is applied.
        """
        if not self.keys or f"min_{self.keys[0]}" not in self.measures:
            return facts
        key = self.keys[0]
        min_key = self.measures[f"min_{key}"]
        max_key = self.measures[f"max_{key}"]
        return facts.where(col(key).between(min_key, max_key) | isnull(key))

    def join(
        self, facts: DataFrame, how: str = "inner", costly: bool = False
    ) -> DataFrame:
        """Join ``facts`` (the left side) to this table using null-safe equality.

        Unless this table is small, ``facts`` is read more than once. Set ``costly`` to materialise
        it first in that case.
        """
        if self.is_small:
            return null_safe_join(facts, broadcast(self.rows), self.keys, how)

        if costly:
            facts = materialise(facts, "facts")
        n_facts, hot_hashes = self._probe(facts)
        if self.is_broadcast_to(n_facts):
            return null_safe_join(facts, broadcast(self.rows), self.keys, how)
        if n_facts * self.n_bytes < self.n_rows * get_broadcast_threshold(
            facts.sparkSession
        ):
            pruned = self._cited_by(facts)
            if pruned.is_small:
                return pruned.join(facts, how)
        return self._shuffled_join(facts, how, hot_hashes)

    def key_hash(self, facts: DataFrame) -> Column:
        """Hash the join key consistently on both sides, even if their column types differ."""
        types = dict(facts.dtypes)
        return xxhash64(*(col(key).try_cast(types[key]) for key in self.keys))

    def _probe(self, facts: DataFrame) -> tuple[float, list[int]]:
        """Sample ``facts`` and return the estimated row count and the hashes of the hot keys."""
        hashes = facts.select(self.key_hash(facts).alias("hash")).sample(
            PROBED_SHARE, seed=1
        )
        ranked = hashes.rollup("hash").count().orderBy(desc("count"))
        counts = dict(ranked.take(MAX_SALTED_KEYS + 1))
        n_sampled = counts.pop(None, 0)
        threshold = max(
            1, HOT_TASK_SHARE * n_sampled / get_shuffle_partitions(facts.sparkSession)
        )
        return n_sampled / PROBED_SHARE, [
            key for key, count in counts.items() if count > threshold
        ]

    def _cited_by(self, facts: DataFrame) -> Dimension:
        """Filter to the keys in ``facts``, or keep all rows if those keys cannot be broadcast."""
        fact_keys = Dimension.computed(facts.select(*self.keys).distinct(), self.keys)
        if not fact_keys.is_small:
            return self
        return Dimension.computed(fact_keys.join(self.rows, "left_semi"), self.keys)

    def _shuffled_join(
        self, facts: DataFrame, how: str, hot_hashes: Sequence[int]
    ) -> DataFrame:
        """Run a shuffle join, salting hot keys and replicating their dimension rows per salt.

        The salt is derived from the input partition id, so it splits even identical rows and is
        deterministic across task retries.
        """
        n_tasks = get_shuffle_partitions(facts.sparkSession)
        # A hash join avoids sorting the facts, but each dimension partition must fit in memory.
        fits_in_memory = self.n_bytes / n_tasks <= get_broadcast_threshold(
            facts.sparkSession
        )
        strategy = "shuffle_hash" if fits_in_memory else "merge"
        if not hot_hashes:
            return null_safe_join(facts, self.rows.hint(strategy), self.keys, how)

        is_hot = self.key_hash(facts).isin(*hot_hashes)
        salt = when(is_hot, spark_partition_id() % n_tasks).otherwise(0)
        salts = sequence(lit(0), when(is_hot, n_tasks - 1).otherwise(0))
        replicated = self.rows.withColumn("_salt", explode(salts)).hint(strategy)
        joined = null_safe_join(
            facts.withColumn("_salt", salt), replicated, [*self.keys, "_salt"], how
        )
        return joined.drop("_salt")


def lookup(
    facts: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    costly: bool = False,
) -> DataFrame:
    """Join ``facts`` to a computed, single-use ``lookup_df``; see :class:`Dimension`."""
    return Dimension.computed(lookup_df, keys).join(facts, how, costly)


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], **totals: Column
) -> DataFrame:
    """Add group aggregates to each row. Unlike with a window, no task holds an entire group.

    ``rows`` is read more than once, so materialise it if it is expensive to compute.
    """
    aggregates = [total.alias(name) for name, total in totals.items()]
    return lookup(rows, rows.groupBy(*keys).agg(*aggregates), keys)


def _size_and_range_aggregates(
    rows: DataFrame, keys: Sequence[str]
) -> dict[str, Column]:
    """Build aggregates for the size of ``rows`` and, if it is a string, the first key's min/max."""
    aggregates = {"n_bytes": total_bytes(rows)}
    if keys and dict(rows.dtypes)[keys[0]] == "string":
        aggregates |= {
            f"min_{keys[0]}": F.min(keys[0]),
            f"max_{keys[0]}": F.max(keys[0]),
        }
    return aggregates
