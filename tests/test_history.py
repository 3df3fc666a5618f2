"""Tests for history jobs on long histories; jobs without SQL use hand-computed expected results."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from lossledger.catalog import equivalent_sql, named_queries
from lossledger.plans.history import renames
from lossledger.plans.history.evidence import evidence_clusters
from lossledger.plans.history.identity import (
    assign_loss_uids,
    summarise_loss_lifecycles,
    track_renumbered_losses,
)
from lossledger.plans.history.intervals import compact_history, expand_intervals
from lossledger.plans.history.renames import resolve_rename_chains, detect_renames
from lossledger.schema import LOSS_ITEM, PROOFS, RECORD_KEY
from lossledger.sources.tables import read_table, create_working_store
from tests.comparing import (
    assert_matches_sql,
    collect_multiset,
    reference_connected_components,
    collect_tuples,
)
from tests.odd_tables import generate_changing_losses, create_dataframe, write_tables

DAYS = [str(date(2023, 11, 1) + timedelta(days)) for days in range(140)]


@pytest.fixture(scope="module")
def long_dir(tmp_path_factory):
    """Write a history with more snapshots than fit in two bitmap words."""
    losses = generate_changing_losses(random.Random(2), DAYS)
    return write_tables(tmp_path_factory.mktemp("long"), stored_losses=losses)


@pytest.fixture(scope="module")
def tracked(spark, odd_dir):
    return track_renumbered_losses(spark, odd_dir).cache()


@pytest.mark.parametrize(
    "name",
    [
        "snapshot_changes",
        "status_transitions",
        "reclassified_losses",
        "compact_loss_history",
        "type_rename_chains",
    ],
)
def test_long_histories_match_sql(spark, long_dir, name):
    result_df = named_queries()[name](spark, long_dir)
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, equivalent_sql()[name], long_dir)


def test_intervals_expand_to_distinct_stored_rows(spark, long_dir):
    store = create_working_store(spark, long_dir, LOSS_ITEM)
    expanded_df = expand_intervals(compact_history(store), store.read("snapshot_dates"))
    assert collect_multiset(expanded_df) == Counter(
        collect_multiset(store.read("loss_item")).keys()
    )


@pytest.mark.parametrize("hub_names", [0, 1])
def test_rename_detection_is_independent_of_hub_threshold(spark, odd_dir, hub_names):
    renames_df = detect_renames(read_table(spark, odd_dir, LOSS_ITEM), hub_names)
    assert_matches_sql(
        resolve_rename_chains(renames_df),
        equivalent_sql()["type_rename_chains"],
        odd_dir,
    )


def test_detects_bulk_renames_of_types_with_shared_proofs(spark, tmp_path):
    rng, rows = random.Random(3), []
    for as_of in DAYS[:3]:
        for n in range(60):
            shared_proofs = rng.sample(range(4), rng.randrange(4))
            type_proofs = rng.sample(range(100 + 3 * n, 105 + 3 * n), rng.randrange(4))
            rows += [
                (as_of, "c", "p", None, f"{as_of} {n}", 1, "lost", p)
                for p in shared_proofs + type_proofs
            ]
    data_dir = write_tables(tmp_path, stored_losses=rows)
    result_df = named_queries()["type_rename_chains"](spark, data_dir)
    assert result_df.count() > 30
    assert_matches_sql(result_df, equivalent_sql()["type_rename_chains"], data_dir)


def test_proof_shared_by_all_renamed_types_does_not_cause_join_explosion(
    spark, monkeypatch
):
    # Each type references the shared proof and its own pair of smaller hubs (20 types per hub).
    n_types, n_hubs = 5000, 500
    proofs_by_type = {
        n: [-1, n % n_hubs, (n + 1 + n // n_hubs) % n_hubs] for n in range(n_types)
    }
    proofs_by_type |= {n: [-1] for n in range(n_types, n_types + 500)}
    rows = [
        (as_of, "c", "p", None, f"{as_of} {n:04}", 1, "lost", proof)
        for as_of in "12"
        for n, proofs in proofs_by_type.items()
        for proof in proofs
    ]
    candidate_dfs = []
    find_candidates = renames._meetings_at_rarer_hubs

    def capture_candidates(*args):
        candidate_dfs.append(find_candidates(*args))
        return candidate_dfs[0]

    monkeypatch.setattr(renames, "_meetings_at_rarer_hubs", capture_candidates)
    renames_df = detect_renames(create_dataframe(spark, LOSS_ITEM, rows)).select(
        "old_name", "new_name"
    )
    assert dict(collect_tuples(renames_df)) == {
        f"1 {n:04}": f"2 {n if n < n_types else 0:04}" for n in proofs_by_type
    }
    assert candidate_dfs[0].count() <= 42 * n_types


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_evidence_clusters_match_reference_connected_components(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    losses_df = read_table(spark, data_dir, LOSS_ITEM)
    proofs_by_record = defaultdict(set)
    for *record_key, proof_id in collect_tuples(
        losses_df.select(*RECORD_KEY, "proof_id")
    ):
        if proof_id is not None:
            proofs_by_record[tuple(record_key)].add(proof_id)
    components = reference_connected_components(
        (min(ids), other) for ids in proofs_by_record.values() for other in ids
    )
    n_proofs = Counter(components.values())
    n_records = Counter(components[min(ids)] for ids in proofs_by_record.values())
    expected = [
        (node, root, n_proofs[root], n_records[root])
        for node, root in components.items()
    ]
    assert collect_multiset(evidence_clusters(spark, data_dir)) == Counter(expected)


def generate_history_with_ground_truth(rng):
    """Generate snapshots with one edit per day and map each row to its ground-truth ID.

    An entry is [proof_id, fate, true_ids]; each type's losses are numbered from 1 in entry order.
    """
    true_ids = iter(range(10**6))
    proof_ids = iter(range(100, 10**6))

    def generate_entry():
        proof_id = 1 if rng.random() < 0.1 else next(proof_ids)
        return [
            proof_id,
            "abandoned",
            [next(true_ids) for _ in range(rng.choice([1, 1, 3]))],
        ]

    entries_by_type = {
        f"type {n}": [generate_entry() for _ in range(8)] for n in range(12)
    }
    ground_truth = {}
    for day, as_of in enumerate(DAYS[:70]):
        type_name, target_type = rng.sample(sorted(entries_by_type), 2)
        entries = entries_by_type[type_name]
        index = rng.randrange(len(entries))
        edit = ("add", "insert", "withdraw", "revise", "relink", "move", "rename")[
            day % 7
        ]
        if edit in ("add", "insert"):
            entries.insert(len(entries) if edit == "add" else index, generate_entry())
        elif edit == "withdraw":
            del entries[index]
        elif edit == "revise":
            entries[index][1] = "captured"
        elif edit == "relink":
            entries[index][0] = next(proof_ids)
        elif edit == "move":
            entries_by_type[target_type].append(entries.pop(index))
        else:
            entries_by_type[f"{type_name}M"] = entries_by_type.pop(type_name)
        for type_name, entries in entries_by_type.items():
            losses = [
                (fate, proof_id, true_id)
                for proof_id, fate, ids in entries
                for true_id in ids
            ]
            for loss_id, (fate, proof_id, true_id) in enumerate(losses, 1):
                ground_truth[
                    as_of, "North", "Red", "Guns", type_name, loss_id, fate, proof_id
                ] = true_id
    return ground_truth


def get_uids_by_row(spark, rows, **options):
    tracked_df = assign_loss_uids(
        create_dataframe(spark, LOSS_ITEM, rows),
        create_dataframe(spark, PROOFS, []),
        **options,
    )
    return {tuple(row): uid for uid, *row, _ in collect_tuples(tracked_df)}


@pytest.fixture(scope="module")
def planted(spark):
    ground_truth = generate_history_with_ground_truth(random.Random(1))
    return ground_truth, get_uids_by_row(spark, ground_truth)


def test_uids_track_ground_truth_across_all_edit_types(planted):
    ground_truth, uids_by_row = planted
    assert uids_by_row.keys() == ground_truth.keys()

    pairs = {(uids_by_row[row], true_id) for row, true_id in ground_truth.items()}
    n_true_ids = len(set(ground_truth.values()))
    n_uids = len(set(uids_by_row.values()))
    assert len(pairs) - n_uids <= 0.02 * n_true_ids, "different losses were merged"
    assert len(pairs) - n_true_ids <= 0.05 * n_true_ids, "losses were split"


@pytest.mark.parametrize("block_bits", [1, 4])
def test_uids_are_independent_of_block_size(spark, planted, block_bits):
    ground_truth, uids_by_row = planted
    assert get_uids_by_row(spark, ground_truth, block_bits=block_bits) == uids_by_row


def test_uids_are_unaffected_by_later_snapshots_and_other_lists(
    spark, odd_dir, tracked
):
    predicate = "conflict = 'North_War' AND party = 'Red' AND as_of < '2024-02-25'"
    losses_df, proofs_df = (
        read_table(spark, odd_dir, spec) for spec in (LOSS_ITEM, PROOFS)
    )
    assert collect_multiset(
        assign_loss_uids(losses_df.where(predicate), proofs_df)
    ) == collect_multiset(tracked.where(predicate))


def test_register_lists_renumbered_and_moved_losses_once(spark):
    before = [
        ("A", 4094, 1),
        ("A", 4095, 2),
        ("A", 4096, 2),
        ("A", 4097, 2),
        ("A", 7, 3),
    ]
    after = [("A", 4094, 2), ("A", 4095, 2), ("A", 4096, 2), ("B", 1, 3)]
    unrelated = [(f"other {n}", 1, 3) for n in range(20)]
    rows = [
        (day, conflict, "p", None, type_name, loss_id, "lost", proof_id)
        for day, conflict, snapshot in (
            ("1", "c", before),
            ("2", "c", after),
            ("3", "far", unrelated),
        )
        for type_name, loss_id, proof_id in snapshot
    ]
    lifecycles_df = summarise_loss_lifecycles(
        create_dataframe(spark, LOSS_ITEM, rows), create_dataframe(spark, PROOFS, [])
    )
    columns = ["type_name", "loss_id", "n_snapshots", "n_edits", "still_listed"]
    assert sorted(
        collect_tuples(lifecycles_df.where("conflict = 'c'").select(columns))
    ) == [
        ("A", 4094, 1, 0, False),
        *(("A", loss_id, 2, 1, True) for loss_id in (4094, 4095, 4096)),
        ("B", 1, 2, 1, True),
    ]


def test_uid_is_stable_across_url_variants_and_snapshot_gaps(spark):
    proofs = [
        (1, "https://pics.example/a"),
        (2, "http://www.pics.example/a/"),
        (3, "other"),
    ]
    observations = [
        ("1", "a", 5, 1),
        ("2", "b", 9, 2),
        ("3", "c", 1, 3),
        ("4", "b", 9, 2),
    ]
    rows = [
        (day, "c", "p", None, type_name, n, "lost", proof_id)
        for day, type_name, n, proof_id in observations
    ]
    tracked_df = assign_loss_uids(
        create_dataframe(spark, LOSS_ITEM, rows),
        create_dataframe(spark, PROOFS, proofs),
    )
    uids, changes = zip(
        *collect_tuples(tracked_df.orderBy("as_of").select("loss_uid", "change"))
    )
    assert changes == ("new", "moved", "new", "relisted")
    assert uids[0] == uids[1] == uids[3] != uids[2]


def test_loss_is_matched_via_neighbours_when_all_attributes_change(spark):
    before = [
        ("1", "Old", 1, "lost", 11),
        ("1", "Old", 2, "lost", 12),
        ("1", "Old", 3, "lost", 13),
    ]
    after = [
        ("2", "New", 1, "lost", 12),
        ("2", "New", 2, "sunk", 99),
        ("2", "New", 3, "lost", 14),
    ]
    rows = [(day, "c", "p", None, *values) for day, *values in before + after]
    lifecycles_df = summarise_loss_lifecycles(
        create_dataframe(spark, LOSS_ITEM, rows), create_dataframe(spark, PROOFS, [])
    )
    assert collect_multiset(
        lifecycles_df.drop("loss_uid", "conflict", "party", "category_name")
    ) == Counter(
        [
            ("1", "1", "Old", 1, "lost", "lost", 1, 0, False),
            ("1", "2", "New", 1, "lost", "lost", 2, 1, True),
            ("1", "2", "New", 2, "lost", "sunk", 2, 1, True),
            ("2", "2", "New", 3, "lost", "lost", 1, 0, True),
        ]
    )


def test_register_aggregates_observations_per_loss_on_edge_cases(
    spark, odd_dir, tracked
):
    rows = sorted(collect_tuples(tracked), key=lambda row: row[1])
    history_by_uid = defaultdict(list)
    latest_dates = {row[2:4]: row[1] for row in rows}
    for row in rows:
        history_by_uid[row[0]].append(row)

    def summarise_history(history):
        first, last = history[0], history[-1]
        n_edits = sum(row[-1] not in ("new", "unchanged") for row in history)
        metrics = (len(history), n_edits, last[1] == latest_dates[last[2:4]])
        return (
            last[0],
            *last[2:4],
            first[1],
            last[1],
            *last[4:7],
            first[7],
            last[7],
            *metrics,
        )

    register_df = named_queries()["physical_loss_register"](spark, odd_dir)
    assert collect_multiset(register_df) == Counter(
        map(summarise_history, history_by_uid.values())
    )


def test_every_edge_case_observation_gets_uid_unique_within_snapshot(
    spark, odd_dir, tracked
):
    observations_df = (
        read_table(spark, odd_dir, LOSS_ITEM).select("as_of", *RECORD_KEY).distinct()
    )
    assert collect_multiset(tracked.select("as_of", *RECORD_KEY)) == collect_multiset(
        observations_df
    )
    assert max(collect_multiset(tracked.select("loss_uid", "as_of")).values()) == 1
    assert tracked.where("loss_uid IS NULL").isEmpty()
