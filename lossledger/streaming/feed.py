"""Read snapshot rows as a stream and apply each micro-batch to a store exactly once."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from lossledger.schema import SNAPSHOT_ROWS, TableSpec, text_columns
from lossledger.scratch import materialise, scratch_scope
from lossledger.sources.csv_reader import CsvFiles, add_split_metadata, number_lines
from lossledger.sources.store import Store

log = logging.getLogger(__name__)

UNUSABLE_FILES = TableSpec(
    "unusable_files", text_columns("file_path", "problem"), primary_key=("file_path",)
)


@dataclass(frozen=True)
class ParquetFeed:
    """Streaming source for Parquet files of snapshot rows under ``path``, a directory or a glob.

    Each file is read once, so it must be complete when it appears. Without a trigger ``interval``
    such as ``"5 minutes"``, a job processes all available files and stops.

    The stream tracks processed filenames for ``max_file_age`` and ignores any file modified that
    long before the newest one. The default skips no files; reduce it for a feed of millions of
    files whose modification times match their arrival times.
    """

    path: str
    interval: str | None = None
    max_files_per_batch: int = 1000
    max_file_age: str = "36500d"

    @classmethod
    def of_data_folder(cls, data_dir: str) -> ParquetFeed:
        # The braces make the path a glob, so the file source accepts a single file as well as a directory.
        return cls(f"{data_dir}/{{{SNAPSHOT_ROWS.name}.parquet}}")

    def read(self, spark: SparkSession, columns: Sequence[str]) -> DataFrame:
        """Return a streaming DataFrame with the input needed to produce the snapshot ``columns``."""
        return (
            self._reader(spark)
            .schema(SNAPSHOT_ROWS.ddl)
            .parquet(self.path)
            .select(*columns)
        )

    def rows(self, batch_df: DataFrame, store: Store) -> DataFrame:
        """Return the snapshot rows of a micro-batch being applied to ``store``."""
        return batch_df

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        options = {
            "maxFilesPerTrigger": self.max_files_per_batch,
            "maxFileAge": self.max_file_age,
        }
        return spark.readStream.options(**options)


class CsvFeed(ParquetFeed):
    """Streaming source for CSV snapshots, discovered recursively under ``path``.

    Each file needs a header row, but column layouts can vary. Files with an invalid header
    produce no rows and are recorded in the store's ``unusable_files`` table.
    """

    def read(self, spark: SparkSession, columns: Sequence[str]) -> DataFrame:
        return add_split_metadata(
            self._reader(spark).text(self.path, recursiveFileLookup=True)
        )

    def rows(self, batch_df: DataFrame, store: Store) -> DataFrame:
        csv_files = CsvFiles(number_lines(batch_df))
        if csv_files.complaint:
            log.warning(csv_files.complaint)
            store.create_tables([UNUSABLE_FILES])
            store.insert(
                UNUSABLE_FILES.name,
                csv_files.files().select(*UNUSABLE_FILES.columns).dropna(),
            )
        return materialise(csv_files.rows(), "csv-rows")


def start_exactly_once_stream(
    feed: ParquetFeed,
    store: Store,
    name: str,
    apply_batch: Callable[[DataFrame], None],
    columns: Sequence[str] = ("*",),
) -> StreamingQuery:
    """Start a stream that runs ``apply_batch`` on the feed's ``columns``, one transaction per batch.

    Offsets are checkpointed in the store under ``name``, so a restart resumes where it stopped.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.last_batch(name):
            with scratch_scope(store.spark), store.transaction():
                apply_batch(feed.rows(batch_df, store))
                store.record_batch(name, batch_id)

    trigger = (
        {"processingTime": feed.interval} if feed.interval else {"availableNow": True}
    )
    return (
        feed.read(store.spark, columns)
        .writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )
