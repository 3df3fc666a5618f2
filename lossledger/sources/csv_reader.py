"""Read CSV files that have headers and differing column layouts.

Spark's CSV source uses one header for all files and maps columns by position, so a file with
reordered columns would be silently misread. This module reads files as text lines and parses each
line against the header of its own file. All values remain strings.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    element_at,
    get,
    greatest,
    inline,
    input_file_name,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from lossledger.functions.csv_cells import (
    cell_value,
    has_unclosed_quote,
    split_raw_cells,
)
from lossledger.functions.text import ascii_lower, is_blank, percent_decode
from lossledger.operators.grouping import union_by_name
from lossledger.operators.joins import Dimension, lookup
from lossledger.schema import RAW_COLUMNS
from lossledger.scratch import materialise

Paths = str | os.PathLike | Sequence[str | os.PathLike]


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read files, folders or globs as lines with file_path, line_no, arrived_at and line_text.

    ``arrived_at`` is the file's modification time. A zero-byte file yields one empty line.
    """
    input_paths = [paths] if isinstance(paths, (str, os.PathLike)) else paths
    text_df = spark.read.text(
        [str(path) for path in input_paths], recursiveFileLookup=True
    )
    return number_lines(add_split_metadata(text_df), text_df.inputFiles())


def add_split_metadata(text_df: DataFrame) -> DataFrame:
    """Add file and input split metadata to each line of a batch or streaming text source."""
    return text_df.select(
        input_file_name().alias("uri"),
        col("_metadata.file_block_start").alias("split"),
        col("_metadata.file_modification_time").alias("arrived_at", metadata={}),
        col("value").alias("line_text"),
    )


def number_lines(lines_df: DataFrame, input_uris: Sequence[str] = ()) -> DataFrame:
    """Add per-file line numbers to the output of :func:`add_split_metadata` without shuffling it.

    Large files are read as multiple splits, so offsets are derived from each split's line count.
    Any file in ``input_uris`` without lines gets one empty line so that it can be reported.
    """
    raw_df = materialise(
        lines_df.withColumn("position", monotonically_increasing_id()), "lines"
    )
    file_path = percent_decode(col("uri")).alias("file_path")
    window = (
        Window.partitionBy("uri")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = zeroifnull(F.sum("n_lines").over(window)) + 1 - col("start")
    splits = Dimension.computed(
        raw_df.groupBy("uri", "split")
        .agg(F.min("position").alias("start"), count("*").alias("n_lines"))
        .select("uri", "split", file_path, offset.alias("shift")),
        ["uri", "split"],
        n_files=count_if(col("split") == 0),
    )
    line_no = (col("position") + col("shift")).alias("line_no")
    numbered_df = splits.join(raw_df).select(
        "file_path", line_no, "arrived_at", "line_text"
    )
    if len(input_uris) <= splits.measures["n_files"]:
        return numbered_df

    uris_df = lines_df.sparkSession.createDataFrame(
        [(uri,) for uri in input_uris], "uri string"
    )
    empty_files_df = materialise(
        uris_df.join(splits.rows, "uri", "left_anti"), "empty-files"
    )
    blank_df = empty_files_df.select(
        file_path, lit(1).alias("line_no"), lit("").alias("line_text")
    )
    return union_by_name([numbered_df, blank_df])


def ensure_arrival_column(df: DataFrame) -> DataFrame:
    """Add a null ``arrived_at`` column if it is missing."""
    if "arrived_at" in df.columns:
        return df
    return df.withColumn("arrived_at", lit(None).cast("timestamp"))


def inspect_headers(
    lines: DataFrame, required: Sequence[str] = RAW_COLUMNS
) -> DataFrame:
    """Check that each header contains every required column exactly once. Return one row per file.

    The header is the first non-blank line, with any byte-order mark stripped. Name matching ignores
    ASCII case. ``positions`` holds the 1-based header position of each required column.

    The header's line number is aggregated first and its text is fetched with a join. Selecting the
    text in the same aggregation would make Spark sort and spill the text of every line.
    """
    non_blank_line_no = when(~is_blank(col("line_text")), col("line_no"))
    lines_by_file = ensure_arrival_column(lines).groupBy("file_path")
    stats_df = lines_by_file.agg(
        coalesce(F.min(non_blank_line_no), F.min("line_no")).alias("line_no"),
        greatest(count(non_blank_line_no) - 1, lit(0)).alias("n_data_lines"),
        F.max("arrived_at").alias("arrived_at"),
    )
    headers_df = Dimension.computed(stats_df, ["file_path", "line_no"]).join(
        lines.drop("arrived_at")
    )

    cells = split_raw_cells(
        regexp_replace(ascii_lower(col("line_text")), "\\A\ufeff", "")
    )
    header_names = transform(cells, lambda cell: coalesce(cell_value(cell), lit("")))
    required_names = lit(list(required)).cast("array<string>")

    def count_occurrences(column: Column) -> Column:
        return size("names") - size(array_remove("names", column))

    missing = F.filter(required_names, lambda column: count_occurrences(column) == 0)
    duplicates = F.filter(required_names, lambda column: count_occurrences(column) > 1)
    return (
        headers_df.withColumn("names", header_names)
        .select(
            "file_path",
            "arrived_at",
            col("line_no").alias("header_line_no"),
            "n_data_lines",
            size("names").cast("bigint").alias("n_header_cells"),
            transform(required_names, lambda name: array_position("names", name)).alias(
                "positions"
            ),
            array_join(missing, ",").alias("missing_columns"),
            array_join(duplicates, ",").alias("doubled_columns"),
        )
        .withColumn("usable", concat("missing_columns", "doubled_columns") == "")
    )


class CsvFiles:
    """Validates headers and parses CSV files given as ``lines`` (file_path, line_no, line_text)."""

    def __init__(self, lines: DataFrame, required: Sequence[str] = RAW_COLUMNS) -> None:
        self.lines = lines
        self.required = tuple(required)
        header_errors = [
            when(col(name) != "", concat(lit(f"{name}: "), name))
            for name in ("missing_columns", "doubled_columns")
        ]
        error_message = when(~col("usable"), concat_ws("; ", *header_errors))
        self.headers = Dimension.computed(
            inspect_headers(lines, required).withColumn("problem", error_message),
            ["file_path"],
            "csv-headers",
            n_unusable=count("problem"),
            example=F.min(concat("file_path", lit(" with "), "problem")),
        )

    @property
    def complaint(self) -> str:
        """An error message summarising the invalid headers, or an empty string if all are valid."""
        n_unusable, example = (
            self.headers.measures[name] for name in ("n_unusable", "example")
        )
        if not n_unusable:
            return ""
        return (
            f"{n_unusable} unusable file(s), such as {example}; see {self.headers.path}"
        )

    def files(self) -> DataFrame:
        """Return each file's ``arrived_at``, ``n_rows`` and any header error (``problem``)."""
        n_rows = col("n_data_lines").alias("n_rows")
        return self.headers.rows.select("file_path", "arrived_at", n_rows, "problem")

    def rows(self) -> DataFrame:
        """Parse the required columns from every data line of the files with valid headers.

        Empty and missing cells become null; extra cells are dropped.
        """
        return self._bound(self._data_lines())

    def rejoined_rows(self) -> DataFrame:
        """Recover records split over two lines by a quoted newline, parsed as in :meth:`rows`.

        A line with an unclosed quote is concatenated with the next, preserving the newline. The
        result is a record if the quote is then closed and the cell count matches the header.
        """
        is_unclosed = has_unclosed_quote(element_at("cells", -1))
        unclosed_df = self._data_lines().where(is_unclosed).drop("cells")
        next_lines_df = self.lines.select(
            "file_path",
            (col("line_no") - 1).alias("line_no"),
            col("line_text").alias("tail"),
        )
        joined_df = lookup(
            next_lines_df, unclosed_df, ["file_path", "line_no"]
        ).withColumn("cells", split_raw_cells(concat_ws("\n", "line_text", "tail")))
        return self._bound(
            joined_df.where(~is_unclosed & (size("cells") == col("n_header_cells")))
        )

    def bad_lines(self) -> DataFrame:
        """Return lines with an unclosed quote or wrong cell count, which :meth:`rows` tolerates."""
        n_cells = size("cells").cast("bigint")
        reason = (
            when(has_unclosed_quote(element_at("cells", -1)), "open_quote")
            .when(n_cells < col("n_header_cells"), "too_few")
            .when(n_cells > col("n_header_cells"), "too_many")
        )
        # The generator expression blocks predicate pushdown, which would parse each line again.
        validation = inline(
            array(struct(reason.alias("reason"), n_cells.alias("n_cells")))
        )
        return (
            self._data_lines()
            .select("file_path", "line_no", validation, "n_header_cells", "line_text")
            .where(col("reason").isNotNull())
        )

    def _bound(self, lines: DataFrame) -> DataFrame:
        """Replace each line's text with the required columns, selected by header position."""
        passthrough_columns = [
            name for name in self.lines.columns if name != "line_text"
        ]
        raw_cells = [
            get("cells", (col("positions")[index] - 1).cast("int")).alias(name)
            for index, name in enumerate(self.required)
        ]
        parsed_values = {name: cell_value(col(name)) for name in self.required}
        return lines.select(*passthrough_columns, *raw_cells).withColumns(parsed_values)

    def _data_lines(self) -> DataFrame:
        valid_headers = self.headers.where(col("usable"))
        return (
            valid_headers.select("header_line_no", "n_header_cells", "positions")
            .join(self.lines.where(~is_blank(col("line_text"))))
            .where(col("line_no") > col("header_line_no"))
            .withColumn("cells", split_raw_cells(col("line_text")))
        )
