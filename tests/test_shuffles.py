"""Test what data jobs shuffle when their lookup tables are too large to broadcast."""

import re
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lossledger.operators.bundles import (
    SLOTS_PER_BLOCK,
    BundledLookup,
    bundle,
    unbundle,
)
from lossledger.operators.constraints import filter_insertable_rows
from lossledger.operators.joins import Dimension, null_safe_join
from lossledger.operators.partitioning import SaltingSpec
from lossledger.plans.history import identity
from lossledger.plans.loading import appends, job_files, reloads
from lossledger.plans.loading.tasks import ITEMS_TASK, PROOFS_TASK
from lossledger.schema import LOSS_ITEM, PROOFS, SNAPSHOT_KEY, STORE_TABLES, SUMMARY
from lossledger.sources.tables import read_table, read_pending_snapshots
from lossledger.streaming.load import stream_full_load
from tests.comparing import collect_multiset, get_query_plan, settings
from tests.odd_tables import create_dataframe, write_tables

# Synthetic loss list with one duplicate line and one line without a link.
DAYS = [f"2024-03-0{day}" for day in range(1, 7)]
LINES = [
    ("(1 and 2, sunk)", " a "),
    ("(3, lost)", "b"),
    ("(3, lost)", "b"),
    ("(4, lost)", None),
]
N_DISTINCT_LINES = 3
HEADING = "Guns (4, of which destroyed: 4)"


@pytest.fixture(scope="module")
def repeating_dir(tmp_path_factory):
    """Write input tables in which every daily snapshot contains the same lines."""
    rows = [
        (f"{day}_north-red.csv", line_no, 0, "1", "Guns", HEADING, "XG-12", "4", *line)
        for day in DAYS
        for line_no, line in enumerate(LINES)
    ]
    return write_tables(
        tmp_path_factory.mktemp("repeating"),
        snapshot_rows=rows,
        name_rules=[("conflict", "north", "North"), ("party", "red", "Red")],
        stored_proofs=[(7, "a")],
    )


@pytest.fixture
def shuffled(monkeypatch, without_broadcasts):
    """Record the fact DataFrames passed to each shuffle join, grouped by join keys."""
    facts_by_keys = defaultdict(list)
    original_join = Dimension._shuffled_join

    def spy_shuffled_join(self, facts, *args):
        facts_by_keys[self.keys].append(facts)
        return original_join(self, facts, *args)

    monkeypatch.setattr(Dimension, "_shuffled_join", spy_shuffled_join)
    return facts_by_keys


@pytest.fixture
def narrowly_shuffled(spark, shuffled):
    """Yield ``shuffled`` with a broadcast threshold that fits one snapshot's file but not all files."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 50}):
        yield shuffled


def count_shuffled_rows(shuffled, join_key):
    return sum(facts_df.count() for facts_df in shuffled[(join_key,)])


def get_max_shuffled_rows(shuffled, *join_keys):
    return max((facts_df.count() for facts_df in shuffled[join_keys]), default=0)


def build_expected_daily_items(*items):
    return Counter(
        (day, "North", "Red", "Guns", "XG-12", *item) for day in DAYS for item in items
    )


@pytest.mark.parametrize("chunk_bytes", [1, 2**20])
def test_bundle_round_trip_preserves_nulls_and_duplicates(spark, chunk_bytes):
    columns = [
        "nullif(id % 5, 0) a",
        "string(nullif(id % 3, 0)) b",
        "nullif(id % 7, 0) c",
    ]
    df = spark.range(0, 25_000, 1, 1).selectExpr(*columns)
    bundles_df = bundle(df, ["b", "c"], chunk_bytes)
    assert collect_multiset(unbundle(bundles_df, ["b", "c"])) == collect_multiset(df)
    assert bundles_df.count() == (15 if chunk_bytes == 1 else 5)


@pytest.mark.parametrize("chunk_bytes", [1, 2**20])
def test_bundled_lookup_matches_join_for_null_missing_and_duplicate_keys(
    spark, chunk_bytes
):
    n_keys = 2 * SLOTS_PER_BLOCK + 1
    key_expr = f"string(nullif(id % {n_keys}, 1)) key"
    facts_df = spark.range(0, 25_000, 1, 2).selectExpr(
        key_expr, "nullif(id % 3, 0) a", "id % 2 b"
    )
    dimension_df = (
        spark.range(n_keys + 50)
        .where("id % 7 > 0")
        .selectExpr(key_expr, "nullif(id, 2) c")
    )
    lookup = BundledLookup.of(
        facts_df, Dimension.stored(dimension_df, ["key"]), ["b"], chunk_bytes
    )
    joined_df = lookup.unbundle(lookup.place(lookup.bundles))
    assert collect_multiset(joined_df) == collect_multiset(
        null_safe_join(facts_df, dimension_df, ["key"]).drop("key")
    )


def test_task_output_is_independent_of_join_strategy(spark, odd_dir):
    delivery = read_pending_snapshots(spark, odd_dir)
    proofs_df = read_table(spark, odd_dir, PROOFS)
    broadcastable_delivery = replace(delivery, files=replace(delivery.files, n_bytes=0))

    def collect_task_outputs(delivery):
        item_dfs = [
            ITEMS_TASK.rows(delivery, proof_ids_df)
            for proof_ids_df in (proofs_df, None)
        ]
        link_dfs = [
            PROOFS_TASK.rows(delivery, carry=extra_columns)
            for extra_columns in ([], ["party"])
        ]
        return [(df.dtypes, collect_multiset(df)) for df in (*item_dfs, *link_dfs)]

    expected = collect_task_outputs(delivery)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1}):
        assert (
            collect_task_outputs(delivery)
            == collect_task_outputs(broadcastable_delivery)
            == expected
        )


def test_salted_insert_filter_matches_unsalted_and_shuffles_once(spark):
    incoming_df = spark.range(300).selectExpr(
        "nullif(id * 7 % 11, 0) turn",
        "string(id % 3) day",
        "nullif(id % 20, 0) n",
        "id % 2 v",
    )
    stored_df = incoming_df.where("id < 9")
    unique_keys = [["day", "n"]]
    salted_df = filter_insertable_rows(
        incoming_df, stored_df, ["v"], unique_keys, slicing=SaltingSpec("day", 2, 3)
    )
    assert get_query_plan(salted_df, "simple").count("Exchange") == 1
    assert collect_multiset(salted_df) == collect_multiset(
        filter_insertable_rows(incoming_df, stored_df, ["v"], unique_keys)
    )


def test_keyed_append_deduplicates_lines_before_lookup(spark, repeating_dir, shuffled):
    inserted_df = appends.append_or_ignore_losses(spark, repeating_dir)
    items = [(1, "sunk", 7), (2, "sunk", 7), (3, "lost", None), (4, "lost", None)]
    assert collect_multiset(inserted_df) == build_expected_daily_items(*items)
    assert count_shuffled_rows(shuffled, "loss_proof") == N_DISTINCT_LINES


def test_streaming_load_joins_each_item_to_its_link_once_across_dates(
    spark, repeating_dir, shuffled
):
    known_link_items = [(n, "sunk", "a", False) for n in (1, 2)]
    new_link_item = (3, "lost", "b", True)
    expected = build_expected_daily_items(
        *known_link_items, new_link_item, new_link_item, (4, "lost", None, False)
    )
    assert collect_multiset(stream_full_load(spark, repeating_dir)) == expected
    assert count_shuffled_rows(shuffled, "proof_id") == 4


def create_renumbered_losses(spark):
    """Return two synthetic snapshots of 200 losses and an empty proofs DataFrame.

    In the second snapshot, the type is renamed and every loss ID is incremented by one.
    """
    rows = [
        (
            day,
            "North",
            "Red",
            None,
            type_name,
            n + offset,
            "sunk",
            n if n % 10 == 0 else None,
        )
        for day, type_name, offset in ((DAYS[0], None, 0), (DAYS[1], "XG-12", 1))
        for n in range(200)
    ]
    return create_dataframe(spark, LOSS_ITEM, rows), create_dataframe(spark, PROOFS, [])


def test_stint_linking_excludes_string_columns_and_output_restores_them(
    spark, monkeypatch
):
    input_dtypes = set()
    original_link_stints = identity._link_stints

    def spy_link_stints(endpoints_df, block_bits):
        input_dtypes.update(dtype for _, dtype in endpoints_df.dtypes)
        return original_link_stints(endpoints_df, block_bits)

    monkeypatch.setattr(identity, "_link_stints", spy_link_stints)
    lifecycles_df = identity.summarise_loss_lifecycles(*create_renumbered_losses(spark))
    actual_df = lifecycles_df.select(
        "party", "category_name", "type_name", "loss_id", "first_as_of"
    )
    assert collect_multiset(actual_df) == Counter(
        ("Red", None, "XG-12", n + 1, DAYS[0]) for n in range(200)
    )
    assert input_dtypes and "string" not in input_dtypes


def test_skewed_category_is_matched_across_partitions_without_shuffling_keys(
    spark, monkeypatch
):
    plans = []
    original_materialise = identity.materialise

    def spy_materialise(df, label):
        plans.append(get_query_plan(df, "simple"))
        return original_materialise(df, label)

    monkeypatch.setattr(identity, "materialise", spy_materialise)
    monkeypatch.setattr(identity, "MAX_ROWS_PER_TASK", 10)
    monkeypatch.setattr(identity, "tasks_for", lambda *_: 5)
    tracked_df = identity.assign_loss_uids(*create_renumbered_losses(spark))
    id_ranges_df = (
        tracked_df.groupBy("loss_uid")
        .agg(F.min("loss_id"), F.max("loss_id"))
        .drop("loss_uid")
    )
    assert collect_multiset(id_ranges_df) == Counter((n, n + 1) for n in range(200))
    exchanges = [
        line for plan in plans for line in plan.splitlines() if "Exchange" in line
    ]
    assert exchanges and not any("key_no" in line for line in exchanges)


def test_csv_export_of_loaded_items_is_compressed_and_complete(
    spark, repeating_dir, tmp_path
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(appends, "output_folder", lambda *_: str(tmp_path))
        inserted_df = appends.load_loss_items(spark, repeating_dir)
    part_files = [str(path) for path in tmp_path.glob("loss_item/part-*")]
    assert part_files and all(path.endswith(".csv.gz") for path in part_files)
    exported_df = spark.read.csv(
        part_files, LOSS_ITEM.ddl, header=True, enforceSchema=False
    )
    assert collect_multiset(exported_df) == collect_multiset(
        inserted_df
    ) and exported_df.count() == 5 * len(DAYS)


def test_per_file_link_counts_do_not_shuffle_links_with_file_paths(
    spark, repeating_dir
):
    counts_df = PROOFS_TASK.count_per_file(read_pending_snapshots(spark, repeating_dir))
    assert collect_multiset(counts_df) == Counter(
        (f"{day}_north-red.csv", 3) for day in DAYS
    )
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+]: (.*)", get_query_plan(counts_df)
    )
    assert exchange_inputs and not any(
        "proof" in columns and "file" in columns for columns in exchange_inputs
    )


def test_job_file_deduplicates_lines_before_lookup(spark, repeating_dir, shuffled):
    outcomes_df = job_files.run_job_file(spark, repeating_dir).select(
        "table_name", "n_offered"
    )
    expected_counts = {"proofs": 3, "summary": 1, "loss_item": 5, "type_count": 1}
    assert collect_multiset(outcomes_df) == dict.fromkeys(
        expected_counts.items(), len(DAYS)
    )
    assert count_shuffled_rows(shuffled, "loss_proof") == N_DISTINCT_LINES


def test_backfill_deduplicates_lines_before_lookup(spark, repeating_dir, shuffled):
    inventory_df = appends.init_store_and_backfill(spark, repeating_dir)
    assert collect_multiset(inventory_df) == Counter(
        (day, "North", "Red", 1, 4, 5, 2, 1) for day in DAYS
    )
    assert count_shuffled_rows(shuffled, "loss_proof") == N_DISTINCT_LINES


def test_backfill_of_many_files_shuffles_file_paths_instead_of_lines(
    spark, repeating_dir, shuffled
):
    inventory_df = appends.init_store_and_backfill(spark, repeating_dir)
    assert collect_multiset(inventory_df.select("as_of", "n_items")) == Counter(
        (day, 5) for day in DAYS
    )
    assert get_max_shuffled_rows(shuffled, "file_path") == len(DAYS)


def test_inventory_counts_distinct_proofs_across_partitions_and_files_using_bundles(
    spark, store, monkeypatch
):
    monkeypatch.setattr(appends, "MAX_ROWS_PER_TASK", 10)
    proof_ids_by_day = {DAYS[0]: [*range(40), None], DAYS[1]: [None], DAYS[2]: []}
    headings = [
        (day, "North", "Red", "Guns", 0, 0, 0, 0, 4) for day in proof_ids_by_day
    ]
    items = [
        (day, "North", "Red", "Guns", None, 1, "sunk", n)
        for day in proof_ids_by_day
        for n in proof_ids_by_day[day]
    ]
    store.create_tables(STORE_TABLES)
    store.insert(SUMMARY.name, create_dataframe(spark, SUMMARY, headings))
    for _ in range(2):
        store.insert(LOSS_ITEM.name, create_dataframe(spark, LOSS_ITEM, items))
    inventory_df = appends.build_snapshot_inventory(store)
    counts_df = inventory_df.select("as_of", "n_items", "n_proofs", "n_unlinked")
    assert collect_multiset(counts_df) == Counter(
        [(DAYS[0], 82, 40, 2), (DAYS[1], 2, 0, 2), (DAYS[2], 0, 0, 0)]
    )
    exchanges = [
        line
        for line in get_query_plan(inventory_df, "simple").splitlines()
        if "Exchange" in line
    ]
    assert exchanges and not any("proof_id" in line for line in exchanges)


def test_snapshot_replacement_deduplicates_lines_before_lookup(
    spark, repeating_dir, shuffled
):
    counts_df = reloads.replace_redelivered_snapshots(spark, repeating_dir)
    assert collect_multiset(counts_df.select("as_of", "n_items_after")) == Counter(
        (day, 5) for day in DAYS
    )
    assert count_shuffled_rows(shuffled, "loss_proof") == N_DISTINCT_LINES


def test_large_replacement_joins_snapshots_without_shuffling_lines_or_stored_rows(
    spark, repeating_dir, store, narrowly_shuffled
):
    existing_rows = [
        (DAYS[1], "North", party, "Guns", "XG-12", 9, "lost", None)
        for party in ("Red", "Blue")
    ]
    store.create_tables(STORE_TABLES)
    store.insert(
        LOSS_ITEM.name, create_dataframe(spark, LOSS_ITEM, existing_rows * 1000)
    )
    counts_df = reloads.replace_snapshots(
        read_pending_snapshots(spark, repeating_dir), store
    )
    expected = [(day, "Red", 1000 if day == DAYS[1] else 0, 5) for day in DAYS]
    actual_df = counts_df.select("as_of", "party", "n_items_before", "n_items_after")
    assert collect_multiset(actual_df) == Counter(
        [*expected, (DAYS[1], "Blue", 1000, 1000)]
    )
    assert get_max_shuffled_rows(narrowly_shuffled, *SNAPSHOT_KEY) == 0
    assert get_max_shuffled_rows(narrowly_shuffled, "file_path") == len(DAYS)


def test_resumed_load_deduplicates_lines_before_lookup(spark, repeating_dir, shuffled):
    counts_df = reloads.resume_stopped_load(spark, repeating_dir)
    assert collect_multiset(counts_df.select("as_of", "n_items_added")) == Counter(
        (day, 5) for day in DAYS
    )
    assert count_shuffled_rows(shuffled, "loss_proof") == N_DISTINCT_LINES


def test_resumed_load_of_many_files_parses_only_missing_files(
    spark, repeating_dir, store, narrowly_shuffled
):
    delivery = read_pending_snapshots(spark, repeating_dir)
    store.create_tables(STORE_TABLES)
    reloads.load_missing(delivery.where(col("as_of") > DAYS[0]), store)
    narrowly_shuffled.clear()
    counts_df = reloads.load_missing(delivery, store).select(
        "as_of", "n_items_added", "n_items_after"
    )
    assert collect_multiset(counts_df) == Counter(
        (day, 5 if day == DAYS[0] else 0, 5) for day in DAYS
    )
    shuffled_row_counts = [
        facts_df.count() for facts_df in narrowly_shuffled[("file_path",)]
    ]
    assert shuffled_row_counts == [
        len(DAYS)
    ], "only links are taken from all files, by sending each path once"
