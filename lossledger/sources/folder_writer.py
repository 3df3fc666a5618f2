"""Write, commit and read many small CSV folders directly on the executors.

Spark's built-in writer only supports ``column=value`` folder names and commits them sequentially.
Its reader lists all folders on the driver before reading any of them.
All steps here are idempotent, so they can be retried safely after an executor is lost.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext, cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Slashes and colons are not allowed in folder names.
_FOLDER_ESCAPES = str.maketrans({"/": "%2F", ":": "%3A", "%": "%25"})

# Match a record up to the first unquoted newline, or else the remainder as a partial record.
_RECORD = re.compile(rb'[^"\n]*(?:"[^"\\]*(?:\\.[^"\\]*)*"[^"\n]*)*\n|.+', re.DOTALL)

# Approximate block size for reading files and emitting record batches.
BLOCK_BYTES = 2**21


def folder_name(name: str) -> str:
    if name in ("", ".", ".."):
        raise ValueError(f"not the name of a folder: {name!r}")
    return name.translate(_FOLDER_ESCAPES)


@dataclass(frozen=True)
class FolderReader:
    """Reads CSV files with headers from the folders under ``output``."""

    files: FileSystem
    output: str
    block_bytes: int = BLOCK_BYTES

    @classmethod
    def reaching(cls, output: str) -> FolderReader | None:
        """Return a reader for a qualified path, or None if Arrow cannot open its file system."""
        try:
            return cls(*FileSystem.from_uri(quote(output, ":/@")))
        except (pa.ArrowException, OSError):
            return None

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the data ``records`` of each ``folder``, one block per row, keeping line endings."""
        schema = pa.schema({"folder": pa.string(), "records": pa.list_(pa.binary())})
        names, blocks, n_bytes = [], [], 0
        for name in (name for batch in batches for name in batch["folder"].to_pylist()):
            for records, size in self._blocks(name):
                names.append(name)
                blocks.append(records)
                n_bytes += size
                if n_bytes >= self.block_bytes:
                    yield pa.record_batch([names, blocks], schema=schema)
                    names, blocks, n_bytes = [], [], 0
        if names:
            yield pa.record_batch([names, blocks], schema=schema)

    def _blocks(self, name: str) -> Iterator[tuple[list[bytes], int]]:
        for entry in self.files.get_file_info(
            FileSelector(f"{self.output}/{folder_name(name)}")
        ):
            if not entry.is_file or entry.base_name.startswith(("_", ".")):
                continue
            with self.files.open_input_stream(entry.path) as file:
                buffer, n_headers = file.read(min(entry.size, self.block_bytes)), 1
                for _ in range(self.block_bytes, entry.size, self.block_bytes):
                    *records, remainder = _RECORD.findall(buffer)
                    if records:
                        yield records[n_headers:], len(buffer)
                        n_headers = 0
                    buffer = remainder + file.read(self.block_bytes)
                yield _RECORD.findall(buffer)[n_headers:], len(buffer)


@dataclass(frozen=True)
class FolderWriter:
    """Writes files to ``staging`` and commits them to ``output``, moving old ones to ``replaced``.

    Filenames from the current run end in ``suffix`` to distinguish them from previous output.
    """

    files: FileSystem
    staging: str
    output: str
    replaced: str
    header: str
    suffix: str

    @classmethod
    def reaching(
        cls, staging: str, output: str, replaced: str, header: str
    ) -> FolderWriter | None:
        """Return a writer for qualified paths, or None if Arrow cannot open their file system."""
        try:
            resolved = [
                FileSystem.from_uri(quote(uri, ":/@"))
                for uri in (staging, output, replaced)
            ]
        except (pa.ArrowException, OSError):
            return None
        return cls(
            resolved[0][0],
            *(path for _, path in resolved),
            header,
            f"-{uuid4().hex}.csv",
        )

    def stage(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stage a partition's lines as one file per folder. Input must be sorted by ``folder``."""
        partition_id = TaskContext.get().partitionId()
        for name, chunks in groupby(_group_lines_by_folder(batches), itemgetter(0)):
            self._write(name, partition_id, (chunk for _, chunk in chunks))
            yield pa.record_batch({"folder": [name]})

    def put_in_place(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Commit the staged files of each ``folder``, backing up the files they replace."""
        for batch in batches:
            for name in batch["folder"].to_pylist():
                roots = (self.staging, self.output, self.replaced)
                staging, target, backup = (
                    f"{root}/{folder_name(name)}" for root in roots
                )
                old_files = [
                    file
                    for file in self._names(target)
                    if not file.endswith(self.suffix)
                ]
                self._move(old_files, target, backup)
                if not self._names(staging) and not self._names(target):
                    self._write(name, 0, [])
                completed = [
                    file for file in self._names(staging) if file.endswith(self.suffix)
                ]
                self._move(completed, staging, target)
            yield batch

    def _write(self, name: str, partition_id: int, chunks: Iterable[bytes]) -> None:
        folder = f"{self.staging}/{folder_name(name)}"
        temp_path = f"{folder}/_{uuid4().hex}"
        self.files.create_dir(folder)
        with self.files.open_output_stream(temp_path) as file:
            file.write(self.header.encode())
            file.writelines(chunks)
        self.files.move(temp_path, f"{folder}/part-{partition_id:05d}{self.suffix}")

    def _names(self, folder: str) -> list[str]:
        entries = self.files.get_file_info(FileSelector(folder, allow_not_found=True))
        return [entry.base_name for entry in entries]

    def _move(self, names: Iterable[str], source: str, target: str) -> None:
        for name in names:
            self.files.create_dir(target)
            self.files.move(f"{source}/{name}", f"{target}/{name}")


def _group_lines_by_folder(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    """Concatenate consecutive lines of the same folder in each batch, yielding (folder, bytes)."""
    for batch in batches:
        runs = pc.run_end_encode(batch["folder"])
        lines = batch["line"].cast(pa.large_binary())
        grouped_lines = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], lines)
        chunks = pc.binary_join(grouped_lines, pa.scalar(b"\n", pa.large_binary()))
        for name, chunk in zip(runs.values.to_pylist(), chunks.to_pylist()):
            yield name, chunk + b"\n"
