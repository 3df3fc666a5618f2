"""Tables that hold a running aggregate of the feed."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from lossledger.schema import TableSpec
from lossledger.sources.store import Store
from lossledger.streaming.feed import ParquetFeed, start_exactly_once_stream


@dataclass(frozen=True)
class IncrementalAggregateTable:
    """An aggregate table with one row per key, updated incrementally from each micro-batch.

    ``combine`` returns an aggregate expression per non-key column for merging rows in the table's
    schema. If these are associative and commutative, batch order and boundaries do not matter.
    The store holds a few segments of partial aggregates, which :meth:`read` merges.
    """

    spec: TableSpec
    keys: tuple[str, ...]
    combine: Callable[[], dict[str, Column]]

    def read(self, store: Store) -> DataFrame:
        """Return one row per key, as of the latest batch."""
        partials_df = store.read(self.spec.name)
        return (
            self._combined(partials_df)
            if len(store.paths(self.spec.name)) > 1
            else partials_df
        )

    def fold_in(self, store: Store, df: DataFrame) -> None:
        """Upsert ``df`` in a single commit by appending a new segment.

        A segment is compacted with all newer ones once their total row count reaches its own. This
        leaves at most log2(n) segments, rewrites a row about log2(n) times and keeps small batches cheap.
        """
        table = self.spec.name
        with store.transaction():
            store.insert(table, self._combined(df))
            segment_sizes = store.sizes(table)
            paths = list(segment_sizes)
            sizes = list(segment_sizes.values())
            compactable_indices = [
                i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
            ]
            if compactable_indices:
                store.rewrite(table, paths[compactable_indices[0] :], self._combined)

    def follow(
        self,
        feed: ParquetFeed,
        store: Store,
        columns: Sequence[str],
        transform_batch: Callable[[DataFrame], DataFrame],
    ) -> StreamingQuery:
        """Start a stream that applies ``transform_batch`` to each micro-batch and upserts the result."""
        store.create_tables([self.spec])

        def upsert_batch(batch_df: DataFrame) -> None:
            self.fold_in(store, transform_batch(batch_df))

        return start_exactly_once_stream(
            feed, store, self.spec.name, upsert_batch, columns
        )

    def _combined(self, df: DataFrame) -> DataFrame:
        aggregates = [column.alias(name) for name, column in self.combine().items()]
        return df.groupBy(*self.keys).agg(*aggregates)
