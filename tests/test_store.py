"""Test the store's tables, constraints and commits."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lossledger.operators.joins import Dimension
from lossledger.schema import PROOFS, STORE_TABLES, ConfigurationError, TableSpec
from lossledger.scratch import materialise, scratch_scope, get_checkpoint_dir
from lossledger.sources.store import Store
from tests.comparing import collect_multiset, collect_tuples
from tests.odd_tables import create_dataframe

NOTES_SPEC = TableSpec("notes", {"day": "string", "n": "int"})


def links(spark, *proofs):
    return create_dataframe(spark, "proof string", [(proof,) for proof in proofs])


def test_create_tables_preserves_existing_schema_and_rows(spark, store):
    store.create_tables([NOTES_SPEC])
    store.insert(
        "notes",
        create_dataframe(spark, "n string, day string", [(" 7 ", "a"), ("junk", None)]),
    )
    reopened_store = Store(spark, store.root)
    reopened_store.create_tables(
        [replace(NOTES_SPEC, columns={"other": "int"}), *STORE_TABLES]
    )
    assert reopened_store.tables == ["notes", "summary", "proofs", "loss_item"]
    assert collect_multiset(reopened_store.read("notes")) == Counter(
        [("a", 7), (None, None)]
    )


def test_insert_ignores_existing_links_and_assigns_ids_to_new_links(spark, store):
    store.create_tables([PROOFS])
    store.insert("proofs", links(spark, "b", "a"))
    insert_result = store.insert("proofs", links(spark, "a", "", "c", "c", None))
    assert insert_result.counts == {"offered": 5, "inserted": 2, "ignored": 3}
    assert sorted(collect_tuples(store.read("proofs"))) == [
        (1, "a"),
        (2, "b"),
        (3, ""),
        (4, "c"),
    ]


def test_deleted_row_id_is_not_reused(spark, store):
    store.create_tables([PROOFS])
    store.insert("proofs", links(spark, "a", "b"))
    store.delete("proofs", Dimension.computed(links(spark, "b"), ["proof"]))
    reopened_store = Store(spark, store.root)
    reopened_store.insert("proofs", links(spark, "c"))
    assert sorted(collect_tuples(reopened_store.read("proofs"))) == [(1, "a"), (3, "c")]


def test_delete_rewrites_only_affected_files(spark, tmp_path):
    store = Store(spark, str(tmp_path / "a store 100%"))
    store.create_tables([NOTES_SPEC])
    store.insert("notes", create_dataframe(spark, NOTES_SPEC, [("kept", 1)]))
    unaffected_files = set(store.read("notes").inputFiles())
    store.insert(
        "notes",
        create_dataframe(
            spark, NOTES_SPEC, [("gone", 2), (None, 3), ("stays", 4)]
        ).coalesce(1),
    )
    delete_keys_df = create_dataframe(spark, "day string", [("gone",), (None,)])
    store.delete("notes", Dimension.computed(delete_keys_df, ["day"]))
    assert collect_multiset(store.read("notes")) == Counter([("kept", 1), ("stays", 4)])
    assert unaffected_files < set(store.read("notes").inputFiles())


def test_directory_is_listed_until_a_file_is_removed_and_superseded_when_all_are_removed(
    spark, store
):
    def delete_note(n):
        store.delete(
            "notes", Dimension.computed(create_dataframe(spark, "n int", [(n,)]), ["n"])
        )

    store.create_tables([NOTES_SPEC])
    for start in (0, 2):
        store.insert("notes", spark.range(start, start + 2, 1, 2).toDF("n"))
    (first_dir, second_dir), version = store.paths("notes"), store.version
    delete_note(2)
    assert store.read("notes", since=version).isEmpty()
    assert first_dir in store.paths("notes") and second_dir not in store.paths("notes")
    assert second_dir not in store.superseded()
    delete_note(3)
    assert store.paths("notes") == [first_dir]
    assert second_dir in store.superseded() and first_dir not in store.superseded()


def test_failed_transaction_rolls_back(spark, store):
    store.create_tables([NOTES_SPEC, PROOFS])
    store.insert("notes", create_dataframe(spark, NOTES_SPEC, [("old", 1)]))
    with pytest.raises(ZeroDivisionError), store.transaction():
        store.overwrite("notes", create_dataframe(spark, NOTES_SPEC, [("new", 2)]))
        store.insert("proofs", links(spark, "a"))
        assert collect_tuples(store.read("notes")) == [("new", 2)]
        assert collect_tuples(Store(spark, store.root).read("notes")) == [("old", 1)]
        raise ZeroDivisionError
    for reader in (store, Store(spark, store.root)):
        assert (
            collect_tuples(reader.read("notes")) == [("old", 1)]
            and reader.read("proofs").isEmpty()
        )


def test_stale_writer_fails_with_commit_conflict(spark, store):
    store.create_tables([NOTES_SPEC])
    stale_store = Store(spark, store.root)
    store.insert("notes", create_dataframe(spark, NOTES_SPEC, [("first", 1)]))
    with pytest.raises(FileExistsError):
        stale_store.insert(
            "notes", create_dataframe(spark, NOTES_SPEC, [("second", 2)])
        )
    assert collect_tuples(Store(spark, store.root).read("notes")) == [("first", 1)]


def test_unknown_tables_and_columns_are_rejected(spark, store):
    store.create_tables([NOTES_SPEC])
    with pytest.raises(ConfigurationError, match="no table"):
        store.read("absent")
    with pytest.raises(ConfigurationError, match="cannot insert"):
        store.insert("notes", links(spark, "a"))
    with pytest.raises(ConfigurationError, match="unknown columns"):
        replace(NOTES_SPEC, primary_key=("absent",))


def test_single_task_output_is_split_into_multiple_row_groups(spark):
    (file,) = materialise(spark.range(0, 600_000, 1, 1), "long").inputFiles()
    assert pq.ParquetFile(file.removeprefix("file://")).num_row_groups == 3


def test_scratch_scope_cleans_up_only_its_own_intermediate_tables(spark):
    def get_table_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    unscoped_dir = get_table_dir(materialise(spark.range(1), "outside"))
    with scratch_scope(spark):
        scoped_dir = get_table_dir(materialise(spark.range(1), "inside"))
        assert scoped_dir.is_relative_to(get_checkpoint_dir(spark))
    assert unscoped_dir.exists() and not scoped_dir.exists()
