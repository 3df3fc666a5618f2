"""Test streaming queries with out-of-order micro-batches, interruptions and restarts."""

from collections import Counter, defaultdict
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lossledger.catalog import equivalent_sql
from lossledger.plans.history.snapshots import with_proof_text
from lossledger.plans.loading.load import run_load
from lossledger.plans.loading.tasks import LoadJob
from lossledger.schema import PROOFS, STORE_TABLES, TableSpec
from lossledger.sources.store import Store
from lossledger.sources.tables import read_rules, read_table, create_working_store
from lossledger.streaming import feed as feed_module
from lossledger.streaming import monitors
from lossledger.streaming.feed import CsvFeed, ParquetFeed
from lossledger.streaming.load import start_load
from lossledger.streaming.running import IncrementalAggregateTable
from tests.comparing import (
    assert_matches_sql,
    collect_multiset,
    connect_duckdb,
    settings,
    collect_tuples,
)
from tests.odd_tables import create_dataframe, generate_edge_case_tables, write_inbox

SQL = equivalent_sql()


def run_with_crash_and_restart(start_query, store, data_dir, feed_dir, monkeypatch):
    """Stream half the rows, crash after that batch commits, then restart and stream the rest.

    The crash happens before Spark checkpoints the batch as complete, so it is replayed on restart.
    """
    rows = pq.read_table(Path(data_dir, "snapshot_rows.parquet"))
    midpoint = rows.num_rows // 2
    original_scope = feed_module.scratch_scope
    feed_dir.mkdir()
    feed = ParquetFeed(str(feed_dir), max_files_per_batch=1)

    @contextmanager
    def crashing_scope(spark):
        with original_scope(spark):
            yield
        raise SystemError("made-up crash")

    pq.write_table(rows[:midpoint], feed_dir / "first.parquet")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(feed_module, "scratch_scope", crashing_scope)
        start_query(feed, store).awaitTermination()

    pq.write_table(rows[midpoint:], feed_dir / "second.parquet")
    reopened_store = Store(store.spark, store.root)
    assert reopened_store.version > 1
    start_query(feed, reopened_store).awaitTermination()
    return reopened_store


@pytest.mark.parametrize(
    ("query", "table", "start"),
    [
        ("stream_new_proofs", monitors.NEW_PROOFS, monitors.start_new_proofs),
        (
            "stream_latest_summary",
            monitors.LATEST_SUMMARY,
            monitors.start_latest_summary,
        ),
        (
            "stream_arrival_windows",
            monitors.ARRIVAL_WINDOWS,
            monitors.start_arrival_windows,
        ),
        (
            "stream_record_tracker",
            monitors.TRACKED_RECORDS,
            monitors.start_record_tracker,
        ),
    ],
)
def test_monitors_match_batch_results_after_crash_and_restart(
    spark, odd_dir, store, tmp_path, monkeypatch, query, table, start
):
    needs_proofs = table is monitors.NEW_PROOFS
    static_input = (
        read_table(spark, odd_dir, PROOFS)
        if needs_proofs
        else read_rules(spark, odd_dir)
    )
    store = run_with_crash_and_restart(
        lambda feed, target_store: start(feed, target_store, static_input),
        store,
        odd_dir,
        tmp_path / "feed",
        monkeypatch,
    )
    columns = connect_duckdb(odd_dir).sql(SQL[query]).columns
    assert_matches_sql(table.read(store).select(columns), SQL[query], odd_dir)


@pytest.mark.parametrize(
    "threshold", ["10m", "-1"], ids=["small batches", "large batches"]
)
def test_incremental_aggregate_merges_batches_of_any_size(spark, store, threshold):
    spec = TableSpec("sums", {"key": "string", "n": "bigint"})
    sums = IncrementalAggregateTable(spec, ("key",), lambda: {"n": F.sum("n")})
    store.create_tables([spec])
    batches = [
        [("a", 1), ("b", 2), (None, 4)],
        [("b", 8), ("b", 8), ("c", 1)],
        [],
        [(None, 1)],
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        for batch in batches:
            sums.fold_in(store, create_dataframe(spark, spec, batch))
    assert collect_multiset(sums.read(store)) == Counter(
        [("a", 1), ("b", 18), ("c", 1), (None, 5)]
    )


def test_small_batches_are_compacted_without_rewriting_large_state(spark, store):
    spec = TableSpec("sums", {"key": "bigint", "n": "bigint"})
    sums = IncrementalAggregateTable(spec, ("key",), lambda: {"n": F.sum("n")})
    store.create_tables([spec])

    def count_written_rows():
        return sum(
            pq.read_metadata(file).num_rows for file in store_dir.rglob("*.parquet")
        )

    store_dir = Path(store.root.removeprefix("file:"))
    sums.fold_in(store, spark.range(400_000).selectExpr("id as key", "1L as n"))
    for batch_index in range(9):
        sums.fold_in(
            store,
            spark.range(batch_index, 400_000, 8000).selectExpr("id as key", "1L as n"),
        )
        assert (
            count_written_rows() - 400_000
            <= 50 * (batch_index + 1) * (batch_index + 1).bit_length()
        )
    assert list(store.sizes("sums").values()) == [400_000, 400, 50]
    assert dict(collect_tuples(sums.read(store).groupBy("n").count())) == {
        1: 399_550,
        2: 450,
    }


def test_streaming_load_writes_each_row_exactly_once(
    spark, odd_dir, tmp_path, monkeypatch
):
    store = create_working_store(spark, odd_dir, *STORE_TABLES)
    job = LoadJob(read_rules(spark, odd_dir))
    start_version = store.version
    feed_dir = tmp_path / "feed"
    store = run_with_crash_and_restart(
        partial(start_load, job=job), store, odd_dir, feed_dir, monkeypatch
    )

    items_df = with_proof_text(
        store.read("loss_item", since=start_version), store.read("proofs")
    )
    rejected_df = store.read("refused_rows").select("file_path", "line_no", "problem")
    actual_by_sql = {
        SQL["load_category_summary"]: store.read("summary", since=start_version),
        f"SELECT * EXCLUDE (proof_is_new) FROM ({SQL['stream_full_load']})": items_df.drop(
            "proof_id"
        ),
        f"SELECT proof FROM ({SQL['load_proofs']}) WHERE stored_id IS NULL": (
            store.read("proofs", since=start_version).select("proof")
        ),
        f"""SELECT file_path, line_no, problem
            FROM snapshot_rows JOIN ({SQL["file_name_metadata"]}) USING (file_path)
            WHERE NOT accepted""": rejected_df,
    }
    for sql, actual_df in actual_by_sql.items():
        assert_matches_sql(actual_df, sql, odd_dir)


def test_streaming_csv_load_over_two_runs_matches_batch_load(
    spark, odd_dir, store, tmp_path
):
    lines_by_file = defaultdict(list)
    for path, _, line in generate_edge_case_tables(seed=1)["inbox_lines"]:
        lines_by_file[f"{path}part"].append(line)
    job = LoadJob(read_rules(spark, odd_dir))
    inbox = tmp_path / "inbox"
    for offset in (0, 1):
        write_inbox(inbox, dict(list(lines_by_file.items())[offset::2]))
        start_load(CsvFeed(str(inbox)), store, job).awaitTermination()

    batch_store = Store(spark, str(tmp_path / "at once"))
    rejected_df = run_load(spark, str(inbox), job, batch_store).refused

    def collect_tables(loaded_store):
        items_df = with_proof_text(
            loaded_store.read("loss_item"), loaded_store.read("proofs")
        ).drop("proof_id")
        return (
            collect_multiset(items_df),
            collect_multiset(loaded_store.read("summary")),
            collect_multiset(loaded_store.read("proofs").drop("id")),
        )

    assert collect_tables(store) == collect_tables(batch_store) and all(
        collect_tables(store)
    )
    bad_headers_df = rejected_df.where(rejected_df.problem.contains("_columns"))
    assert (
        sorted(collect_tuples(store.read("unusable_files")))
        == sorted(collect_tuples(bad_headers_df))
        != []
    )
