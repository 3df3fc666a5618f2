"""Load a delivery (a batch of snapshot files) and validate each of its files."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from lossledger.operators.columns import (
    MissingColumnsError,
    move_columns_first,
    require_columns,
)
from lossledger.operators.grouping import max_row_per_group
from lossledger.operators.joins import Dimension
from lossledger.operators.metadata import Rule, resolve_filename_metadata
from lossledger.schema import RAW_COLUMNS
from lossledger.scratch import materialise
from lossledger.sources.csv_reader import (
    CsvFiles,
    Paths,
    read_lines,
    ensure_arrival_column,
)

log = logging.getLogger(__name__)

Source = DataFrame | Paths


class RefusedFileError(ValueError):
    """Raised in strict mode when a file is rejected, e.g. because its name cannot be resolved."""


@dataclass(frozen=True)
class Delivery:
    """Raw ``rows``, the accepted ``files`` with their metadata, and the ``refused`` files.

    ``files`` also includes ``arrived_at`` and ``n_rows``. Filename metadata is resolved per file
    rather than per row, and joined back on ``file_path``. If ``strict``, rejections raise an error.
    """

    rows: DataFrame
    files: Dimension
    refused: DataFrame
    strict: bool = False

    @property
    def n_lines(self) -> int:
        """An upper bound on the row count of the accepted files."""
        return self.files.measures["n_lines"]

    @property
    def has_many_files(self) -> bool:
        """Whether the file metadata is too large to broadcast, so :meth:`stamp` needs a shuffle."""
        return not self.files.is_broadcast_to(self.n_lines)

    def stamp(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return the ``rows`` of accepted files with the given file metadata columns prepended."""
        return move_columns_first(
            self.files.select(*columns).join(rows.drop(*columns)), columns
        )

    def latest_files(
        self, group_by: Sequence[str], first_by: Sequence[str] = ()
    ) -> DataFrame:
        """Return the last file per group, ordered by ``first_by``, then arrival time, then path."""
        return max_row_per_group(
            self.files.rows, group_by, [*first_by, "arrived_at", "file_path"]
        )

    def only(self, files_df: DataFrame) -> Delivery:
        """Return a copy restricted to ``files_df``, exposing its extra columns to :meth:`stamp`."""
        n_lines = zeroifnull(F.sum("n_rows"))
        return replace(
            self, files=Dimension.computed(files_df, ["file_path"], n_lines=n_lines)
        )

    def where(self, condition: Column) -> Delivery:
        """Return a copy restricted to the files matching ``condition``, with metrics recomputed."""
        return self.only(self.files.rows.where(condition))

    def resolve(self, rules: Sequence[Rule]) -> Delivery:
        """Return a copy with metadata from additional ``rules``, rejecting files that fail them."""
        validated = _validate_files(self.rows, self.files.rows, rules, self.strict)
        return replace(validated, refused=self.refused.union(validated.refused))


def receive_delivery(
    spark: SparkSession,
    source: Source,
    rules: Sequence[Rule],
    required: Sequence[str] = RAW_COLUMNS,
    *,
    strict_headers: bool = False,
    strict_names: bool = False,
) -> Delivery:
    """Load ``source``, validate each file and report any rejections.

    ``source`` can be CSV files (paths, folders or globs), a DataFrame of their lines (file_path,
    line_no, line_text) or a DataFrame of parsed rows. With the strict options, an invalid header
    or filename raises an error instead. A file without data rows is rejected as ``no_rows``, so a
    failed scrape can never overwrite a snapshot.
    """
    if not isinstance(source, DataFrame):
        source = read_lines(spark, source)
    if "line_text" not in source.columns:
        require_columns(source, ["file_path", *required])
        return _validate_files(
            ensure_arrival_column(source), _summarise_files(source), rules, strict_names
        )

    csv_files = CsvFiles(source, required)
    if strict_headers and csv_files.complaint:
        raise MissingColumnsError(csv_files.complaint)
    delivery = _validate_files(csv_files.rows(), csv_files.files(), rules, strict_names)
    # Materialise the rows: every task reads them, and reparsing costs more than reading them back.
    return replace(delivery, rows=materialise(delivery.rows, "csv-rows"))


@contextmanager
def previewing(rows: DataFrame, rules: Sequence[Rule]) -> Iterator[Delivery]:
    """Yield a delivery without writing anything, caching validation results until the block exits."""
    validation_df = _resolve_file_metadata(_summarise_files(rows), rules).cache()
    try:
        validation = Dimension.stored(
            validation_df, ["file_path"], **_validation_metrics()
        )
        yield _build_delivery(ensure_arrival_column(rows), validation, strict=False)
    finally:
        validation_df.unpersist()


def _summarise_files(rows: DataFrame) -> DataFrame:
    aggregations = [F.max("arrived_at").alias("arrived_at"), count("*").alias("n_rows")]
    return ensure_arrival_column(rows).groupBy("file_path").agg(*aggregations)


def _resolve_file_metadata(files_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return every file with its resolved metadata or its validation error (``problem``)."""
    error = coalesce("problem", when(col("n_rows") == 0, "no_rows"))
    return resolve_filename_metadata(files_df, rules).withColumn("problem", error)


def _validation_metrics() -> dict[str, Column]:
    return {
        "n_lines": zeroifnull(F.sum(when(isnull("problem"), col("n_rows")))),
        "n_refused": count("problem"),
        "example": F.min(concat("file_path", lit(": "), "problem")),
    }


def _validate_files(
    rows: DataFrame, files_df: DataFrame, rules: Sequence[Rule], strict: bool
) -> Delivery:
    validation = Dimension.computed(
        _resolve_file_metadata(files_df, rules),
        ["file_path"],
        "files",
        **_validation_metrics(),
    )
    return _build_delivery(rows, validation, strict)


def _build_delivery(rows: DataFrame, validation: Dimension, strict: bool) -> Delivery:
    """Split files into accepted and rejected. Log any rejections, or raise if ``strict``."""
    if n_rejected := validation.measures["n_refused"]:
        message = (
            f"refused {n_rejected} file(s), such as {validation.measures['example']}"
        )
        if strict:
            raise RefusedFileError(message)
        log.warning(message)
    accepted_df = validation.rows.where(isnull("problem")).drop("problem")
    rejected_df = validation.rows.where(isnotnull("problem")).select(
        "file_path", "problem"
    )
    return Delivery(rows, replace(validation, rows=accepted_df), rejected_df, strict)
