"""Tests for the physical plan properties that job performance depends on."""

import re
from collections import Counter
from pathlib import Path

from lossledger.operators.grouping import min_row_per_group
from lossledger.plans.history.snapshots import get_latest_snapshots
from lossledger.plans.intake.deliveries import delivery_audit
from lossledger.plans.intake.files import file_name_metadata, read_snapshot_csv
from lossledger.plans.intake.parsing import parse_loss_items, parse_loss_items_legacy
from lossledger.plans.loading.appends import KEYED_LOSS_ITEM
from lossledger.plans.loading.load import insert_task
from lossledger.plans.loading.preview import count_load, dry_run_counts
from lossledger.plans.loading.tasks import ITEMS_TASK, LoadJob
from lossledger.plans.maintenance.integrity import constraint_report
from lossledger.schema import LOSS_ITEM, PROOFS, RECORD_KEY, SNAPSHOT_ROWS
from lossledger.scratch import new_folder, scratch_scope
from lossledger.sources.delivery import previewing, receive_delivery
from lossledger.sources.tables import (
    read_rules,
    read_table,
    read_pending_snapshots,
    create_working_store,
)
from tests.comparing import get_query_plan, settings

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_LIMIT = 8000


def linked_items(spark, data_dir):
    return ITEMS_TASK.rows(
        read_pending_snapshots(spark, data_dir), read_table(spark, data_dir, PROOFS)
    )


def test_item_parsing_and_proof_join_avoid_input_shuffle_and_prune_columns(
    spark, sample_dir
):
    plan = get_query_plan(linked_items(spark, sample_dir))
    (shuffled_columns,) = re.findall(r"\) Exchange\nInput \[\d+]: (.*)", plan)
    assert re.fullmatch(
        r"\[loss_proof#\d+, min#\d+L]", shuffled_columns
    ), "only stored links are shuffled"
    assert "Python" not in plan and "category_summary" not in plan


def test_row_level_pipeline_codegen_stays_under_jit_limit(spark, sample_dir):
    pipelines = (
        read_snapshot_csv,
        parse_loss_items,
        parse_loss_items_legacy,
        linked_items,
    )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        for pipeline in pipelines:
            generated_code = get_query_plan(pipeline(spark, sample_dir), "codegen")
            assert (
                max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
                < JIT_LIMIT
            )


def test_filename_rules_are_not_evaluated_per_row(spark, sample_dir):
    for job in (delivery_audit, linked_items):
        assert "map_filter" not in get_query_plan(job(spark, sample_dir))


def test_filename_metadata_filter_is_not_pushed_below_shuffle(spark, sample_dir):
    plan = get_query_plan(
        file_name_metadata(spark, sample_dir).where("accepted"), "simple"
    )
    per_file_plan, per_row_plan = plan.split("Exchange")
    assert "map_filter" in per_file_plan and "map_filter" not in per_row_plan


def test_dry_run_writes_no_intermediate_tables(spark, sample_dir):
    with scratch_scope(spark):
        scratch_dir = Path(new_folder(spark, "unused")).parent
        assert dry_run_counts(spark, sample_dir).where("n_inserted > 0").count() == 3
        assert not scratch_dir.exists()


def with_scan_counter(df):
    """Return an instrumented copy of `df` and a function reporting how many times it was scanned."""
    n_rows = df.count()
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / n_rows


def test_dry_run_scans_input_once_for_file_list_and_once_per_task(spark, sample_dir):
    df, get_scan_count = with_scan_counter(read_table(spark, sample_dir, SNAPSHOT_ROWS))
    job = LoadJob(read_rules(spark, sample_dir))
    proofs_df = read_table(spark, sample_dir, PROOFS)
    with previewing(df, job.rules) as delivery:
        count_load(
            job.turns(delivery), {task.table: proofs_df for task in job.tasks}
        ).collect()
    assert get_scan_count() == 4


def test_item_constraints_are_enforced_in_one_pass_without_materializing(
    spark, sample_dir
):
    df, get_scan_count = with_scan_counter(read_table(spark, sample_dir, SNAPSHOT_ROWS))
    store = create_working_store(spark, sample_dir, PROOFS, KEYED_LOSS_ITEM)
    delivery = receive_delivery(spark, df, read_rules(spark, sample_dir))
    with scratch_scope(spark):
        insert_task(store, ITEMS_TASK, delivery)
        scratch_paths = Path(new_folder(spark, "unused")).parent.iterdir()
        assert not any(
            "loss_id" in spark.read.parquet(str(path)).columns for path in scratch_paths
        )
    assert get_scan_count() == 2


def test_constraint_report_scans_each_table_once_per_key(spark, sample_dir):
    scanned_tables = re.findall(
        r"stored_(\w+)\.parquet", get_query_plan(constraint_report(spark, sample_dir))
    )
    assert Counter(scanned_tables) == {"summary": 1, "proofs": 3, "losses": 2}


def test_latest_snapshots_push_down_date_filter(spark, sample_dir):
    plan = get_query_plan(
        get_latest_snapshots(read_table(spark, sample_dir, LOSS_ITEM))
    )
    assert "GreaterThanOrEqual(as_of," in plan


def test_min_row_per_group_applies_group_limit_before_shuffle(spark, sample_dir):
    earliest_df = min_row_per_group(
        read_table(spark, sample_dir, LOSS_ITEM), RECORD_KEY, ["as_of"]
    )
    assert re.search(
        r"Exchange.*WindowGroupLimit.*Partial",
        get_query_plan(earliest_df, "simple"),
        re.DOTALL,
    )
