"""Write CSV files with headers, overwriting the output of previous runs.

Rows are written to a staging folder and then moved into place, so a failed write preserves the
previous output. Replaced folders are backed up under ``_replaced/`` in the output folder.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    from_csv,
    regexp_replace,
    spark_partition_id,
    struct,
    substring_index,
    to_csv,
    xxhash64,
)
from pyspark.sql.types import StructType

from lossledger.filesystem import HadoopPath
from lossledger.functions.text import percent_decode
from lossledger.operators.sizing import get_shuffle_partitions
from lossledger.sources.folder_writer import FolderReader, FolderWriter, folder_name

# Spark's CSV writer trims whitespace by default.
WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

TASKS_PER_CORE = 3


def write_csv(rows: DataFrame, output: str, name: str, **options: str) -> None:
    """Overwrite the folder ``name`` under ``output`` with ``rows``.

    Extra ``options``, such as ``compression``, are passed to Spark's CSV writer.
    """
    with _open_committer(rows.sparkSession, output) as committer:
        rows.write.options(**WRITE_OPTIONS | options).csv(
            str(committer.staging), header=True
        )
        committer.put_in_place(committer.staging, name)


def write_csv_folders(rows: DataFrame, output: str, folders_df: DataFrame) -> None:
    """Write ``rows``, partitioned by ``folder``, to the folders listed in ``folders_df``.

    Each folder gets up to ``n_parts`` files, so small folders have one file and large ones are
    written in parallel. Empty folders get a header-only file. One Spark job stages the files and
    a second commits them, so the folder list is not collected to the driver.
    """
    spark = rows.sparkSession
    columns = rows.drop("folder", "n_parts").columns
    header = ",".join(columns) + "\n"
    n_partitions = get_shuffle_partitions(spark)
    if len(columns) == 1:
        # A single null column would produce a blank line, which Spark neither writes nor reads.
        rows = rows.dropna(subset=columns)
    partitioned_df = rows.repartition(
        n_partitions, "folder", spark_partition_id() % col("n_parts")
    )
    with _open_committer(spark, output) as committer:
        if (writer := FolderWriter.reaching(*committer.locations, header)) is None:
            _write_through_hadoop(
                partitioned_df.drop("n_parts"), folders_df, header, committer
            )
            return
        line = to_csv(struct(*columns), WRITE_OPTIONS).alias("line")
        # Folder names share prefixes, so sorting by hash first speeds up most comparisons.
        sorted_df = partitioned_df.sortWithinPartitions(xxhash64("folder"), "folder")
        lines_df = sorted_df.select("folder", line)
        names_df = folders_df.select("folder").repartition(
            _get_folder_parallelism(spark), "folder"
        )
        for df, map_func in ((lines_df, writer.stage), (names_df, writer.put_in_place)):
            df.mapInArrow(map_func, "folder string").write.format("noop").mode(
                "append"
            ).save()


def read_csv_folders(
    spark: SparkSession,
    pattern: str,
    schema: StructType | str,
    folders_df: DataFrame | None = None,
) -> DataFrame:
    """Read the folders matching the glob ``<output>/<names>`` and add a ``folder`` column.

    Pass ``folders_df`` if the folder names are known. Each task then lists and reads its own
    folders, which avoids listing files on the driver.
    """
    if folders_df is not None:
        output = HadoopPath(spark, posixpath.dirname(pattern)).qualified()
        if reader := FolderReader.reaching(output):
            return _read_in_tasks(reader, folders_df, schema)
    df = spark.read.csv(pattern, schema=schema, header=True, multiLine=True)
    parent_folder = substring_index(
        substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    # Decode twice: the name is percent-encoded for the file system and again in the file URI.
    return df.withColumn("folder", percent_decode(percent_decode(parent_folder)))


def _read_in_tasks(
    reader: FolderReader, folders_df: DataFrame, schema: StructType | str
) -> DataFrame:
    names_df = folders_df.select("folder").repartition(
        _get_folder_parallelism(folders_df.sparkSession), "folder"
    )
    blocks_df = names_df.mapInArrow(reader.read, "folder string, records array<binary>")
    records_df = blocks_df.select("folder", explode("records").alias("record"))
    line = regexp_replace(col("record").cast("string"), r"\n\z", "")
    cells = from_csv(line, schema if isinstance(schema, str) else schema.toDDL())
    return records_df.select(cells.alias("cells"), "folder").select("cells.*", "folder")


def _get_folder_parallelism(spark: SparkSession) -> int:
    """Return the folder I/O task count. These tasks use little memory, so a few per core suffice."""
    return TASKS_PER_CORE * spark.sparkContext.defaultParallelism


class _OutputCommitter:
    def __init__(self, spark: SparkSession, output: str) -> None:
        run_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid4().hex}"
        self._output = HadoopPath(spark, output)
        self._replaced = self._output / "_replaced" / run_id
        self.staging = self._output / f"_staging-{run_id}"

    @property
    def locations(self) -> list[str]:
        return [
            path.qualified() for path in (self.staging, self._output, self._replaced)
        ]

    def put_in_place(self, staged_path: HadoopPath, name: str) -> None:
        target_path = self._output / folder_name(name)
        try:
            staged_path.move_to(target_path)
        except FileExistsError:
            self._replaced.make_folder()
            target_path.move_to(self._replaced / folder_name(name))
            staged_path.move_to(target_path)


@contextmanager
def _open_committer(spark: SparkSession, output: str) -> Iterator[_OutputCommitter]:
    committer = _OutputCommitter(spark, output)
    try:
        yield committer
    finally:
        committer.staging.remove()


def _write_through_hadoop(
    rows: DataFrame, folders_df: DataFrame, header: str, committer: _OutputCommitter
) -> None:
    """Write on executors and rename on the driver, for file systems that only Hadoop supports."""
    staging = committer.staging
    rows.write.options(**WRITE_OPTIONS).partitionBy("folder").csv(
        str(staging), header=True
    )
    partition_dirs = {unquote(dir_name): dir_name for dir_name in staging.names()}
    for (name,) in folders_df.select("folder").toLocalIterator():
        if (dir_name := partition_dirs.get(f"folder={name}")) is None:
            dir_name = uuid4().hex
            (staging / dir_name / "part-00000.csv").create_text(header)
        committer.put_in_place(staging / dir_name, name)
