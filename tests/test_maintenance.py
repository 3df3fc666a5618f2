"""Tests for the tables written by the maintenance jobs."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, input_file_name

from lossledger.catalog import equivalent_sql
from lossledger.functions.dates import DATE_PATTERN
from lossledger.plans.maintenance.completeness import find_loss_id_gaps
from lossledger.plans.maintenance.duplicates import remove_repeats
from lossledger.plans.maintenance.layouts import (
    DIMENSIONS,
    LookupTable,
    compact_files,
    write_star_schema,
)
from lossledger.plans.maintenance.proofs import (
    mend_proof_ids,
    merge_spellings,
    purge_proofs,
)
from lossledger.schema import LOSS_ITEM, STORE_TABLES
from lossledger.sources.store import Store
from lossledger.sources.tables import read_table, create_working_store
from tests.comparing import (
    assert_matches_sql,
    collect_multiset,
    get_query_plan,
    collect_tuples,
)
from tests.odd_tables import create_dataframe, write_tables


@pytest.fixture
def stored(spark, odd_dir):
    return create_working_store(spark, odd_dir, *STORE_TABLES)


def read_proof_ids(store):
    return {proof_id for proof_id, _ in collect_tuples(store.read("proofs"))}


def test_deduplication_removes_only_duplicate_rows(stored):
    before = {
        table: collect_multiset(stored.read(table))
        for table in ("summary", "loss_item")
    }
    remove_repeats(stored)
    for table, row_counts in before.items():
        assert row_counts.total() > len(row_counts) and collect_multiset(
            stored.read(table)
        ) == Counter(row_counts.keys())
    assert remove_repeats(stored).where("n_before != n_after OR all_repeated").isEmpty()


def test_failed_rewrite_leaves_both_tables_unchanged(spark, stored, monkeypatch):
    original_overwrite = Store.overwrite

    def fail_on_loss_items(store, table, df):
        if table == "loss_item":
            raise OSError("disk full")
        original_overwrite(store, table, df)

    paths_before = stored.paths("summary")
    monkeypatch.setattr(Store, "overwrite", fail_on_loss_items)
    with pytest.raises(OSError):
        remove_repeats(stored)
    assert Store(spark, stored.root).paths("summary") == paths_before


def test_proof_id_repair_updates_only_invalid_rows_and_matches_report(stored):
    before = collect_tuples(stored.read("loss_item"))
    valid_ids = read_proof_ids(stored)
    replacement_ids = {
        tuple(key): new_id
        for *key, _, _, new_id in collect_tuples(mend_proof_ids(stored))
    }
    expected = Counter(
        (
            row
            if row[-1] in valid_ids
            else (*row[:-1], replacement_ids[row[:6]] or row[-1])
        )
        for row in before
    )
    assert collect_multiset(stored.read("loss_item")) == expected != Counter(before)


def test_merging_url_variants_remaps_losses_to_canonical_proof_ids(stored):
    before = collect_tuples(stored.read("loss_item"))
    canonical_ids = dict(
        collect_tuples(merge_spellings(stored).select("id", "kept_id"))
    )
    assert read_proof_ids(stored) == set(canonical_ids.values()) != set(canonical_ids)
    expected = Counter(
        (*row[:-1], canonical_ids.get(row[-1], row[-1])) for row in before
    )
    assert collect_multiset(stored.read("loss_item")) == expected
    assert merge_spellings(stored).where("id != kept_id").isEmpty()


def test_purge_keeps_proofs_referenced_by_stored_or_pending_rows(spark, stored):
    ids_before = read_proof_ids(stored)
    pending_df = create_dataframe(
        spark, "loss_proof string", [(" https://pics.example/unused ",), (None,)]
    )
    purged_ids = {
        proof_id for proof_id, _ in collect_tuples(purge_proofs(stored, pending_df))
    }
    referenced_ids = {row[-1] for row in collect_tuples(stored.read("loss_item"))}
    assert (
        purged_ids == ids_before - referenced_ids - {8}
        and read_proof_ids(stored) == ids_before - purged_ids
    )


def test_star_schema_joins_back_to_original_rows(stored):
    write_star_schema(stored)
    df = stored.read("loss_facts")
    for spec in DIMENSIONS:
        id_column, *key_columns = spec.columns
        dimension_df = stored.read(spec.name)
        assert (
            dimension_df.count() == dimension_df.select(*key_columns).distinct().count()
        )
        df = df.join(dimension_df, id_column)
    assert collect_multiset(df.select(*LOSS_ITEM.columns)) == collect_multiset(
        stored.read("loss_item")
    )


def test_compaction_writes_one_sorted_file_per_date_and_preserves_rows(stored):
    stored.insert("loss_item", stored.read("loss_item").repartition(5))
    before = {table: collect_multiset(stored.read(table)) for table in stored.tables}
    compact_files(stored)
    assert {
        table: collect_multiset(stored.read(table)) for table in stored.tables
    } == before

    rows_by_file = defaultdict(list)
    indexed_df = stored.read("loss_item").select(input_file_name(), *LOSS_ITEM.indexed)
    for file, *values in collect_tuples(indexed_df):
        rows_by_file[file].append([(value is not None, value) for value in values])
    days = {
        re.fullmatch(DATE_PATTERN, row[0]) and row[0] for row in before["loss_item"]
    }
    assert len(rows_by_file) == len(days) and all(
        rows == sorted(rows) for rows in rows_by_file.values()
    )


def test_date_lookup_prunes_partitions_and_finds_malformed_dates(
    spark, odd_dir, tmp_path
):
    losses_df = read_table(spark, odd_dir, LOSS_ITEM)
    table = LookupTable(spark, str(tmp_path / "t"))
    table.write(losses_df)
    for as_of in ("2024-03-01", "2024-03-01 ", ""):
        result_df = table.find({"as_of": as_of}).drop("lookup_column")
        assert (
            collect_multiset(result_df)
            == collect_multiset(losses_df.where(col("as_of") == as_of))
            != Counter()
        )
    plan = get_query_plan(table.find({"as_of": "2024-03-01"}))
    assert re.search(r"PartitionFilters: .* = 20240301\)", plan)


@pytest.mark.parametrize("block_bits", [2, 7, 16])
def test_gap_detection_is_independent_of_block_size(spark, tmp_path, block_bits):
    loss_ids = [*range(4, 130), *range(131, 400, 3), 5000, 2**31 - 1, -1]
    rows = [
        ("d", "c", "p", None, type_name, n, "lost", None)
        for type_name in ("a", None)
        for n in loss_ids
    ]
    data_dir = write_tables(tmp_path, stored_losses=rows)
    gaps_df = find_loss_id_gaps(read_table(spark, data_dir, LOSS_ITEM), block_bits)
    assert_matches_sql(gaps_df, equivalent_sql()["loss_id_gaps"], data_dir)
