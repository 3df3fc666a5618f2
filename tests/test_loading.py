"""Tests for loading CSV files, including store state after reruns, interruptions and failures."""

import os
from collections import Counter

import pytest
from pyspark import TaskContext

from lossledger.catalog import equivalent_sql
from lossledger.operators.columns import MissingColumnsError
from lossledger.operators.metadata import DateRule, FragmentRule
from lossledger.plans.history.snapshots import with_proof_text
from lossledger.plans.loading import load, reloads
from lossledger.plans.loading.appends import (
    KEYED_LOSS_ITEM,
    load_loss_items,
    build_snapshot_inventory,
)
from lossledger.plans.loading.export import export_snapshot_folders
from lossledger.plans.loading.load import insert_task, run_load
from lossledger.plans.loading.merge import CURRENT_LOSSES, upsert_latest_snapshots
from lossledger.plans.loading.reloads import load_missing, replace_snapshots
from lossledger.plans.loading.tasks import ITEMS_TASK, PROOFS_TASK, LoadJob
from lossledger.schema import PROOFS, SNAPSHOT_ROWS, STORE_TABLES
from lossledger.sources.delivery import RefusedFileError, receive_delivery
from lossledger.sources.store import Store
from lossledger.sources.tables import read_rules, read_table, read_pending_snapshots
from tests.comparing import (
    assert_matches_sql,
    collect_multiset,
    read_folder_rows,
    collect_tuples,
)
from tests.odd_tables import create_dataframe, build_snapshot_lines, write_inbox

RULES = (
    DateRule("as_of"),
    FragmentRule("conflict", {"north": "North"}),
    FragmentRule("party", {"red": "Red", "blue": "Blue"}),
)
JOB = LoadJob(RULES)
FIRST, SECOND = "2024-03-01", "2024-03-02"
FILES = {
    f"{FIRST}_north-red.csv": build_snapshot_lines(
        ("(1 and 2, sunk)", " a "), ("(3, lost)", None)
    ),
    f"{SECOND}_north-red.csv": build_snapshot_lines(
        ("(1, sunk)", "a"), ("4 'Gull' lost", "b")
    ),
    "undated_north-red.csv": build_snapshot_lines(("(9, sunk)", "never")),
    f"{FIRST}_north-blue.csv": ["category_name,loss_item", "Guns,1 sunk"],
}
EXPECTED_ITEMS = Counter(
    [
        *[(FIRST, 1, "sunk", "a"), (FIRST, 2, "sunk", "a"), (FIRST, 3, "lost", None)],
        *[(SECOND, 1, "sunk", "a"), (SECOND, 4, " lost", "b")],
    ]
)


class SimulatedFailure(Exception):
    """Raised by tests to simulate a job failing partway through."""


@pytest.fixture(scope="module")
def inbox(tmp_path_factory):
    return write_inbox(tmp_path_factory.mktemp("inbox"), FILES)


@pytest.fixture(scope="module")
def delivery(spark, inbox):
    return receive_delivery(spark, inbox, RULES)


def read_loss_items(store):
    store = Store(store.spark, store.root)
    joined_df = with_proof_text(store.read("loss_item"), store.read("proofs"))
    return collect_multiset(joined_df.select("as_of", "loss_id", "loss_type", "proof"))


def inject_task_failure(monkeypatch, module, failing_task):
    def insert_or_fail(store, task, delivery):
        if task == failing_task:
            raise SimulatedFailure
        return insert_task(store, task, delivery)

    monkeypatch.setattr(module, "insert_task", insert_or_fail)


def test_load_writes_store_and_exports_and_rerun_appends_all_but_proofs(
    spark, inbox, store, tmp_path
):
    output_dir = tmp_path / "out"
    result = run_load(spark, inbox, JOB, store, str(output_dir))
    assert read_loss_items(store) == EXPECTED_ITEMS
    assert collect_multiset(store.read("summary")) == Counter(
        (as_of, "North", "Red", "Guns", 1, 0, 0, 0, 2) for as_of in (FIRST, SECOND)
    )
    assert result.tables["proofs"].counts == {"offered": 3, "inserted": 2, "ignored": 1}
    rejected = {
        os.path.basename(path): reason
        for path, reason in read_folder_rows(output_dir / "refused_files")
    }
    assert rejected["undated_north-red.csv"] == "no_date"
    assert rejected[f"{FIRST}_north-blue.csv"].startswith(
        "missing_columns: category_counter"
    )

    run_load(spark, inbox, JOB, store, str(output_dir))
    assert read_loss_items(store) == EXPECTED_ITEMS + EXPECTED_ITEMS
    assert sorted(collect_tuples(store.read("proofs"))) == [(1, "a"), (2, "b")]
    exported = read_folder_rows(output_dir / "loss_item")
    assert exported.total() == 5
    assert (SECOND, "North", "Red", "Guns", "XG-12", "1", "sunk", "1") in exported


def test_failed_task_leaves_its_table_unchanged(
    spark, inbox, store, tmp_path, monkeypatch
):
    def fail_on_loss_items(df, output, name):
        if name == "loss_item":
            raise SimulatedFailure

    monkeypatch.setattr(load, "write_csv", fail_on_loss_items)
    with pytest.raises(SimulatedFailure):
        run_load(spark, inbox, JOB, store, str(tmp_path / "out"))
    reopened_store = Store(spark, store.root)
    assert [reopened_store.read(spec.name).count() for spec in STORE_TABLES] == [
        2,
        2,
        0,
    ]


def test_load_stores_and_counts_rows_exactly_once_despite_task_retries(
    spark, odd_dir, store, without_broadcasts
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    df = read_table(spark, odd_dir, SNAPSHOT_ROWS)
    flaky_df = df.mapInArrow(fail_first_attempt, df.schema)
    result = run_load(spark, flaky_df, LoadJob(read_rules(spark, odd_dir)), store)

    expected_sql = equivalent_sql()["init_store_and_backfill"]
    assert_matches_sql(build_snapshot_inventory(store), expected_sql, odd_dir)
    for table, insert_result in result.tables.items():
        assert insert_result.n_inserted == store.read(table).count()


def test_strict_loads_fail_before_anything_is_stored(spark, inbox, store):
    with pytest.raises(MissingColumnsError, match="missing_columns: category_counter"):
        run_load(spark, inbox, JOB, store, strict_headers=True)
    with pytest.raises(RefusedFileError, match="refused 2 file"):
        run_load(spark, inbox, JOB, store, strict_names=True)
    with pytest.raises(MissingColumnsError, match="loss_proof"):
        run_load(
            spark,
            create_dataframe(spark, "file_path string", []),
            LoadJob(RULES, (PROOFS_TASK,)),
            store,
        )
    assert store.tables == []


def test_named_load_queries_accept_csv_source(spark, odd_dir, tmp_path):
    source = write_inbox(
        tmp_path, {f"{FIRST}_north-red.csv": build_snapshot_lines(("5 sunk", "n/a"))}
    )
    ((*item, proof_id),) = collect_tuples(load_loss_items(spark, odd_dir, source))
    assert (
        item == [FIRST, "North_War", "Red", "Guns", "XG-12", 5, "sunk"]
        and proof_id is not None
    )
    assert export_snapshot_folders(spark, odd_dir, source).count() == 3


def test_export_folders_are_named_from_metadata_and_contain_latest_file(
    spark, tmp_path
):
    filename = f"{FIRST}_north-red.csv"
    output_dir = tmp_path / "out"
    files = {
        f"late/{filename}": build_snapshot_lines(("(2, sunk)", "b")),
        f"z/{filename}": FILES[filename],
    }
    source = write_inbox(tmp_path / "in", files)
    os.utime(tmp_path / "in" / "z" / filename, (0, 0))
    for _ in range(2):
        run_load(spark, source, JOB, output=str(output_dir), named_folders=True)
        assert read_folder_rows(output_dir / "North_proofs") == Counter([("b",)])
        assert read_folder_rows(output_dir / f"{FIRST}_North_Red_summary").total() == 1
        assert read_folder_rows(output_dir / f"{FIRST}_North_Red_loss_item") == Counter(
            [(FIRST, "North", "Red", "Guns", "XG-12", "2", "sunk", "b")]
        )


@pytest.mark.parametrize("task", [PROOFS_TASK, ITEMS_TASK], ids=lambda task: task.kind)
def test_interrupted_load_resumes_without_data_loss_or_duplicates(
    spark, delivery, store, monkeypatch, task
):
    store.create_tables(STORE_TABLES)
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        inject_task_failure(patch, reloads, task)
        load_missing(delivery, store)
    for expected_status in ("partial", "complete"):
        report_df = load_missing(delivery, Store(spark, store.root))
        assert collect_tuples(report_df.select("found").distinct()) == [
            (expected_status,)
        ]
    assert (
        read_loss_items(store) == EXPECTED_ITEMS
        and Store(spark, store.root).read("summary").count() == 2
    )


def test_correction_replaces_snapshot_atomically(
    spark, delivery, store, tmp_path, monkeypatch
):
    store.create_tables(STORE_TABLES)
    load_missing(delivery, store)
    files = {
        f"{SECOND}_north-red.csv": build_snapshot_lines(("(7, sunk)", "c")),
        f"{FIRST}_north-red.csv": build_snapshot_lines(),
    }
    correction = receive_delivery(spark, write_inbox(tmp_path / "in", files), RULES)
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        inject_task_failure(patch, reloads, ITEMS_TASK)
        replace_snapshots(correction, store)
    assert read_loss_items(store) == EXPECTED_ITEMS

    unchanged_items = Counter(item for item in EXPECTED_ITEMS if item[0] == FIRST)
    for _ in range(2):
        replace_snapshots(correction, store)
        assert read_loss_items(store) == unchanged_items + Counter(
            [(SECOND, 7, "sunk", "c")]
        )
        assert store.read("summary").count() == 2


def test_replacing_backfilled_snapshot_rewrites_only_its_date_partition(
    spark, inbox, store, tmp_path
):
    def list_files(table):
        return set(store.read(table).inputFiles())

    run_load(spark, inbox, JOB, store)
    files_before = {table: list_files(table) for table in ("summary", "loss_item")}
    corrected_files = {
        f"{SECOND}_north-red.csv": build_snapshot_lines(("(7, sunk)", "c"))
    }
    replace_snapshots(
        receive_delivery(spark, write_inbox(tmp_path / "in", corrected_files), RULES),
        store,
    )
    for table, old_paths in files_before.items():
        for paths, day in (
            (list_files(table) & old_paths, FIRST),
            (list_files(table) ^ old_paths, SECOND),
        ):
            assert set(collect_tuples(spark.read.parquet(*paths).select("as_of"))) == {
                (day,)
            }
    assert sum(folder.endswith("=20240302") for folder in store.superseded()) == 2


def test_replayed_batch_inserts_only_rows_with_null_in_key(spark, odd_dir, store):
    store.create_tables([PROOFS, KEYED_LOSS_ITEM])
    pending = read_pending_snapshots(spark, odd_dir)
    first, second = (insert_task(store, ITEMS_TASK, pending) for _ in range(2))
    assert 0 < second.n_inserted < first.n_inserted < first.n_offered
    assert collect_multiset(second.inserted) == collect_multiset(
        first.inserted.where("category_name IS NULL")
    )


def test_merge_inserts_updates_and_deletes_idempotently(spark, delivery, store):
    def make_record(party, loss_id, as_of, loss_type, proof):
        return ("North", party, "Guns", "XG-12", loss_id, as_of, loss_type, proof)

    unrelated = make_record("Blue", 1, FIRST, "sunk", None)
    before = [
        make_record("Red", 1, FIRST, "lost", "a"),
        make_record("Red", 2, FIRST, "sunk", "a"),
        unrelated,
    ]
    after = [
        make_record("Red", 1, SECOND, "sunk", "a"),
        make_record("Red", 4, SECOND, " lost", "b"),
        unrelated,
    ]
    store.create_tables([CURRENT_LOSSES])
    store.insert(CURRENT_LOSSES.name, create_dataframe(spark, CURRENT_LOSSES, before))
    for expected_outcomes in (["deleted", "inserted", "kept", "updated"], ["kept"] * 3):
        merged_df = upsert_latest_snapshots(delivery, store)
        assert (
            sorted(
                outcome for (outcome,) in collect_tuples(merged_df.select("outcome"))
            )
            == expected_outcomes
        )
        assert collect_multiset(store.read(CURRENT_LOSSES.name)) == Counter(after)
