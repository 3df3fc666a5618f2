"""Tests for CSV file I/O. All content, including malformed records, is synthetic."""

import gzip
from collections import Counter
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error, substring_index

from lossledger.plans.intake.files import read_snapshots
from lossledger.schema import RAW_COLUMNS, INBOX_LINES
from lossledger.sources.csv_reader import CsvFiles, read_lines
from lossledger.sources.csv_writer import read_csv_folders, write_csv, write_csv_folders
from lossledger.sources.folder_writer import FolderReader, FolderWriter
from tests.comparing import collect_multiset, read_folder_rows, settings, collect_tuples
from tests.odd_tables import format_csv_line, create_dataframe, write_inbox


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    inbox = write_inbox(
        tmp_path,
        {
            "plain.csv": [
                "a,b",
                "007, x ",
                "",
                '"1,2","say \\"hi\\""',
                "short",
                "3,4,surplus",
            ],
            "deep/turned 100%+.csv": ['﻿note,"B",A', "n,5,6"],
            "doubled.csv": ["a,b,A", "1,2,3"],
            "semicolons.csv": ["a;b", "1;2"],
            "empty.csv": [],
        },
    )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"b,a\r\n7,8\r\n"))
    files = CsvFiles(read_lines(spark, inbox), ["a", "b"])
    file_name = substring_index("file_path", "/", -1)

    assert collect_multiset(
        files.rows().select(file_name, "line_no", "a", "b")
    ) == Counter(
        [
            ("plain.csv", 2, "007", " x "),
            ("plain.csv", 4, "1,2", 'say "hi"'),
            ("plain.csv", 5, "short", None),
            ("plain.csv", 6, "3", "4"),
            ("turned 100%+.csv", 2, "6", "5"),
            ("packed.csv.gz", 2, "8", "7"),
        ]
    )
    assert dict(
        collect_tuples(files.files().select(file_name, "problem").dropna())
    ) == {
        "doubled.csv": "doubled_columns: a",
        "semicolons.csv": "missing_columns: a,b",
        "empty.csv": "missing_columns: a,b",
    }
    reasons = dict(collect_tuples(files.bad_lines().select("line_no", "reason")))
    assert reasons == {5: "too_few", 6: "too_many"}


def test_reassembles_multiline_records_split_anywhere_in_quoted_field(spark):
    text, expected, lines = '(1, "Gull", sunk)', [], ["b,a,c"]
    for i in range(len(text) + 1):
        expected.append((len(lines) + 1, f"{text[:i]}\n{text[i:]}", str(i), None))
        lines += format_csv_line([str(i), f"{text[:i]}|{text[i:]}", None]).split(
            "|"
        ) + ["1,sound,3"]
    lines += ['1,"never closed', "", '1,"too', 'many",3,4', '1,"at the end']
    numbered_lines = [
        ("torn.csv", line_no, line) for line_no, line in enumerate(lines, 1)
    ]
    other_file = [
        ("other.csv", 1, "a,b,c"),
        ("other.csv", len(lines) + 1, 'of another",3'),
    ]

    files = CsvFiles(
        create_dataframe(spark, INBOX_LINES, numbered_lines + other_file),
        ["a", "b", "c"],
    )
    assert collect_multiset(files.rejoined_rows().drop("file_path")) == Counter(
        expected
    )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = [f"line {line_no}" for line_no in range(1, 3001)]
    inbox = write_inbox(tmp_path, {"long.csv": lines})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        lines_df = read_lines(spark, inbox).select("line_no", "line_text")
        assert sorted(collect_tuples(lines_df)) == list(enumerate(lines, 1))


def test_unusable_files_are_logged(spark, tmp_path, caplog):
    files = {"good.csv": [",".join(RAW_COLUMNS), "1"], "error.csv": ["<html>", "gone"]}
    assert read_snapshots(spark, write_inbox(tmp_path, files)).count() == 1
    assert "1 unusable file(s)" in caplog.text and "error.csv" in caplog.text


def test_overwrite_backs_up_previous_output(spark, tmp_path):
    write_csv(create_dataframe(spark, "a string", [("old",)]), str(tmp_path), "table")
    write_csv(create_dataframe(spark, "a string", [(" new ",)]), str(tmp_path), "table")
    assert read_folder_rows(tmp_path / "table") == Counter([(" new ",)])
    (backup_dir,) = tmp_path.glob("_replaced/*/table")
    assert read_folder_rows(backup_dir) == Counter([("old",)])


def test_failed_write_preserves_previous_output(spark, tmp_path):
    write_csv(create_dataframe(spark, "a string", [("old",)]), str(tmp_path), "table")
    with pytest.raises(PySparkException):
        write_csv(
            spark.range(3).select(raise_error("lost").cast("int")),
            str(tmp_path),
            "table",
        )
    assert [path.name for path in tmp_path.iterdir()] == ["table"]
    assert read_folder_rows(tmp_path / "table") == Counter([("old",)])


@pytest.mark.parametrize("file_system", ["local", "known to Hadoop only"])
def test_special_characters_in_values_and_folder_names_round_trip(
    spark, tmp_path, file_system
):
    output = str(tmp_path)
    if file_system != "local":
        spark._jsc.hadoopConfiguration().set(
            "fs.viewfs.mounttable.csv.link./out", f"file:{output}"
        )
        output = "viewfs://csv/out"
    values = ['a,"b"', " padded\t", "back\\slash\\", "two\nlines", "Kølpuv 😀", None]
    names = ["plain", "a/b:c", "100%+ä [x]"]
    rows = [(value, 1, name) for value in values for name in names]
    input_df = create_dataframe(
        spark, "value string, n int, folder string", rows
    ).selectExpr("*", "2 n_parts")
    folders_df = create_dataframe(
        spark, "folder string", [(name,) for name in (*names, "without rows")]
    )
    for _ in range(2):
        write_csv_folders(input_df, output, folders_df)

    result_df = read_csv_folders(spark, f"{tmp_path}/[!_]*", "value string, n int")
    assert collect_multiset(result_df) == Counter(rows)
    assert [part.read_text() for part in tmp_path.glob("without rows/*.csv")] == [
        "value,n\n"
    ]
    (backup_dir,) = tmp_path.glob("_replaced/*/plain")
    assert read_folder_rows(backup_dir) == read_folder_rows(tmp_path / "plain")


def test_folder_commit_task_is_idempotent(tmp_path):
    uris = [f"file:{tmp_path}/{name}" for name in ("staging", "out 100%", "replaced")]
    writer = FolderWriter.reaching(*uris, "a\n")
    files = {f"staging/f/part{writer.suffix}": "new", "staging/f/_draft": "torn"}
    files["out 100%/f/part.csv"] = "old"
    write_inbox(tmp_path, {name: ["a", value] for name, value in files.items()})
    for _ in range(2):
        list(writer.put_in_place([pa.record_batch({"folder": ["f"]})]))
        assert [file.read_text() for file in tmp_path.glob("out 100%/f/*")] == [
            "a\nnew\n"
        ]
    assert read_folder_rows(tmp_path / "replaced" / "f") == Counter([("old",)])


def test_known_folders_are_read_on_executors_without_driver_listing(spark, tmp_path):
    values = [
        'a,"b"',
        " padded\t",
        "back\\slash\\",
        'two\nlines\\",\\',
        "end\n",
        "Køl 😀",
        None,
    ]
    rows = [(1, value, name) for value in values for name in ("a/b:c", "100%+ä [x]")]
    input_df = create_dataframe(
        spark, "n int, value string, folder string", rows
    ).selectExpr("*", "2 n_parts")
    folders_df = create_dataframe(
        spark, "folder string", [("a/b:c",), ("100%+ä [x]",), ("without rows",)]
    )
    write_csv_folders(input_df, str(tmp_path), folders_df)

    result_df = read_csv_folders(
        spark, f"{tmp_path}/*", "n int, value string", folders_df
    )
    assert collect_multiset(result_df) == Counter(rows) and not result_df.inputFiles()

    def read_records(block_bytes):
        reader = replace(
            FolderReader.reaching(f"file:{tmp_path}"), block_bytes=block_bytes
        )
        batches = reader.read([pa.record_batch({"folder": ["a/b:c"]})])
        return [
            record
            for batch in batches
            for record in batch["records"].flatten().to_pylist()
        ]

    assert len(read_records(1000)) == len(values)
    assert read_records(1) == read_records(7) == read_records(1000)
