"""Tests for config file parsing and the CLI commands."""

from pathlib import Path

import pytest

from lossledger.cli import main
from lossledger.config import read_job, read_settings, read_tables
from lossledger.operators.metadata import CopyRule, DateRule
from lossledger.plans.loading.tasks import ALL_TASKS, Task
from lossledger.schema import STORE_TABLES, ConfigurationError, ForeignKey, TableSpec
from lossledger.scratch import new_folder, output_folder
from lossledger.sources.store import Store
from tests.comparing import read_folder_rows, collect_tuples
from tests.odd_tables import NOON, build_snapshot_lines, write_inbox, write_tables

CONFIG = Path(__file__).parent.parent / "config"
JOB_CONFIG_PATH = str(CONFIG / "job.yaml")
FILE_NAME = "2024-03-04_north-front-red_parsed.csv"


def write_config(tmp_path, text):
    (tmp_path / "made.yaml").write_text(text)
    return str(tmp_path / "made.yaml")


@pytest.fixture
def inbox(tmp_path):
    lines = build_snapshot_lines(("(1 and 2, sunk)", "https://pics.example/a"))
    return write_inbox(tmp_path / "in", {FILE_NAME: lines, "x": lines})


def test_example_configs_match_defaults():
    assert read_tables(CONFIG / "schema.yaml") == STORE_TABLES
    assert read_job(JOB_CONFIG_PATH).tasks == ALL_TASKS
    assert read_settings(CONFIG / "spark.yaml", "local")["spark.master"] == "local[*]"


def test_read_job_accepts_class_names_and_optional_metadata(tmp_path):
    text = """
    tasks:
      - {class: ListedProofs, table: links, steps: etl}
      - class: ListedItem
        legacy_numbers: true
        metadata:
          generated: [{column: day, method: date_from_filename}]
          static: [{column: seen, value: day}]
    """
    rules = (DateRule("day"), CopyRule("seen", "day"))
    assert read_job(write_config(tmp_path, text)).tasks == (
        Task("proofs", "links"),
        Task(
            "loss_item", "loss_item", ("day", "seen"), legacy_numbers=True, rules=rules
        ),
    )


def test_read_tables_parses_single_and_composite_keys(tmp_path):
    text = """
    tables:
      a: {columns: {x: {type: INTEGER}}, primary_key: x}
      b:
        columns: {x: {type: INTEGER, not_null: true}, y: {type: REAL, unique: false}}
        primary_key: [y, x]
        unique: [[x]]
        foreign_keys: [{column: x, references_table: a, references_column: x}]
    """
    assert read_tables(write_config(tmp_path, text)) == (
        TableSpec("a", {"x": "bigint"}, primary_key=("x",)),
        TableSpec(
            "b",
            {"x": "bigint", "y": "double"},
            not_null=("x",),
            unique=(("x",),),
            primary_key=("y", "x"),
            foreign_keys=(ForeignKey("x", "a", "x"),),
        ),
    )


@pytest.mark.parametrize(
    ("read", "text", "complaint"),
    [
        (read_job, "", "no entry 'tasks'"),
        (read_job, "tasks: [", "made.yaml"),
        (read_job, "tasks: [{class: Pledges}]", "unknown task 'Pledges'"),
        (read_job, "tasks: [{kind: proofs, steps: e}]", "unknown steps"),
        (read_tables, "tables: {a: {columns: {x: {}}}}", "no entry 'type'"),
        (read_tables, "tables: {a: {columns: {}, primary_key: x}}", "unknown columns"),
    ],
)
def test_invalid_config_raises_descriptive_error(tmp_path, read, text, complaint):
    with pytest.raises(ConfigurationError, match=complaint):
        read(write_config(tmp_path, text))


def test_load_check_maintain_and_query(spark, inbox, tmp_path, capsys):
    root, output, result = (str(tmp_path / name) for name in ("store", "csv", "result"))
    load_args = ["load", inbox, "--job", JOB_CONFIG_PATH, "--store", root]
    assert main([*load_args, "--output", output]) == 0
    assert "no_date" in capsys.readouterr().out
    assert (
        read_folder_rows(Path(output, "2024-03-04_North_War_Red_loss_item")).total()
        == 2
    )

    def count_items():
        return Store(spark, root).read("loss_item").count()

    assert main([*load_args, "--mode", "missing"]) == 0 and count_items() == 2
    assert main(load_args) == 0 and count_items() == 4
    assert main(["check", "--store", root]) == 0
    schema_yaml = "tables: {loss_item: {columns: {loss_id: {type: INT, unique: true}}}}"
    assert (
        main(
            ["check", "--store", root, "--schema", write_config(tmp_path, schema_yaml)]
        )
        == 1
    )
    assert "loss_item\tunique\tloss_id\t2" in capsys.readouterr().out
    assert (
        main(["maintain", "remove-repeats", "--store", root]) == 0
        and count_items() == 2
    )

    assert main(["query", "top_lost_types", root, "--output", result]) == 0
    assert collect_tuples(spark.read.parquet(result)) == [
        ("North_War", "Red", 1, "XG-12", 2, 1.0)
    ]


def test_dry_run_and_strict_mode_failure_write_nothing(spark, inbox, tmp_path, capsys):
    load_args = [
        "load",
        inbox,
        "--job",
        JOB_CONFIG_PATH,
        "--store",
        str(tmp_path / "store"),
    ]
    assert main([*load_args, "--dry-run"]) == 0
    assert "\nloss_item\t0\t2\t2\t0\n" in capsys.readouterr().out
    assert main([*load_args, "--strict"]) == 2
    assert "no_date" in capsys.readouterr().err
    assert not (tmp_path / "store").exists()


@pytest.mark.parametrize("mode", ["append", "missing", "replace"])
def test_load_modes_respect_job_and_schema_config(spark, inbox, tmp_path, mode):
    job, schema, root = (
        tmp_path / name for name in ("job.yaml", "schema.yaml", "store")
    )
    custom_task = "table: items\n    legacy_numbers: true"
    job.write_text(
        Path(JOB_CONFIG_PATH).read_text().replace("table: loss_item", custom_task)
    )
    schema.write_text(
        (CONFIG / "schema.yaml").read_text().replace("loss_item", "items")
    )
    write_inbox(Path(inbox), {FILE_NAME: build_snapshot_lines(("12 sunk", "a"))})

    options = [
        f"--job={job}",
        f"--schema={schema}",
        f"--store={root}",
        f"--mode={mode}",
    ]
    assert main(["load", inbox, *options]) == 0
    assert collect_tuples(
        Store(spark, str(root)).read("items").select("loss_id", "proof_id")
    ) == [(1, 1)]


def test_single_task_job_needs_only_its_columns_but_rejects_replace_mode(
    spark, tmp_path, capsys
):
    source = write_inbox(tmp_path / "in", {"links.csv": ["loss_proof", "a", " a", "b"]})
    load_args = [
        "load",
        source,
        "--job",
        write_config(tmp_path, "tasks: [{kind: proofs}]"),
    ]
    assert main(load_args) == 0
    assert "\nproofs\t0\t2\t2\t0\n" in capsys.readouterr().out
    assert (
        main([*load_args, "--store", str(tmp_path / "store"), "--mode", "replace"]) == 2
    )
    assert "one task each" in capsys.readouterr().err


@pytest.mark.parametrize("mode", ["append", "replace"])
def test_load_without_valid_files_fails_and_reports_all_rejections(
    spark, tmp_path, capsys, mode
):
    problems = {f"undated {n}.csv": "no_date" for n in range(30)}
    files = dict.fromkeys(problems, build_snapshot_lines(("(1, sunk)", "a")))
    source = write_inbox(tmp_path / "in", files | {FILE_NAME: build_snapshot_lines()})
    root = str(tmp_path / "store")
    assert (
        main(
            ["load", source, "--job", JOB_CONFIG_PATH, "--store", root, "--mode", mode]
        )
        == 2
    )

    stdout_rows = [
        line.split("\t") for line in capsys.readouterr().out.splitlines()[-31:]
    ]
    for report in (
        stdout_rows,
        collect_tuples(Store(spark, root).read("refused_files")),
    ):
        assert {Path(path).name: reason for path, reason in report} == problems | {
            FILE_NAME: "no_rows"
        }


def test_load_supports_per_task_rules_and_custom_task_kinds(
    spark, inbox, tmp_path, capsys
):
    text = """
    tasks:
      - kind: proofs
      - kind: stated
        metadata:
          generated:
            - {column: party, method: resolve_from_filename, args: {-red: R}, keep_fragment: true}
      - kind: loss_item
        metadata:
          generated: [{column: party, method: resolve_from_filename, args: {-red: Red, x: X}}]
    """
    root = str(tmp_path / "store")
    load_args = ["load", inbox, "--job", write_config(tmp_path, text), "--store", root]
    assert main(load_args) == 2 and "unknown task 'stated'" in capsys.readouterr().err
    assert (
        main(
            [
                *load_args,
                "--kind",
                "stated=lossledger.plans.loading.job_files:TYPE_COUNT",
            ]
        )
        == 0
    )

    store = Store(spark, root)
    assert collect_tuples(store.read("stated")) == [("-red", "Guns", "XG-12", "3")]
    assert (
        collect_tuples(store.read("loss_item").select("party", "proof_id"))
        == [("Red", 1)] * 2
    )
    assert collect_tuples(store.read("refused_files").select("problem")) == [
        ("no_party",)
    ]


def test_purge_keeps_proofs_referenced_by_pending_files(spark, inbox, tmp_path):
    proofs = [(1, "https://pics.example/a"), (2, "https://pics.example/unused")]
    store_args = ["--store", str(tmp_path / "store")]
    main(
        [
            "init",
            *store_args,
            "--adopt",
            write_tables(tmp_path / "data", stored_proofs=proofs),
        ]
    )
    assert main(["maintain", "purge-proofs", *store_args]) == 2
    assert main(["maintain", "purge-proofs", *store_args, "--waiting", inbox]) == 0
    assert collect_tuples(Store(spark, store_args[1]).read("proofs")) == proofs[:1]


def test_query_keeps_outputs_and_cleans_up_intermediate_tables(spark, odd_dir):
    def list_entries(get_folder):
        return set(Path(get_folder(spark, "unused")).parent.glob("*"))

    scratch_before = list_entries(new_folder)
    outputs_before = list_entries(output_folder)
    assert main(["query", "quarantine_csv_lines", odd_dir]) == 0
    (new_output,) = list_entries(output_folder) - outputs_before
    assert (
        list_entries(new_folder) == scratch_before
        and not spark.read.parquet(str(new_output)).isEmpty()
    )


def test_compacts_imported_store_and_reports_superseded_data(
    spark, odd_dir, tmp_path, capsys
):
    store_args = ["--store", str(tmp_path / "store")]
    assert main(["init", *store_args, "--adopt", str(tmp_path)]) == 2
    assert main(["init", *store_args, "--adopt", odd_dir]) == 0
    for _ in range(2):
        assert main(["maintain", "compact-files", *store_args]) == 0
    assert main(["status", *store_args]) == 0
    lines = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    n_proofs = spark.read.parquet(f"{odd_dir}/stored_proofs.parquet").count()
    assert ["table", "proofs", f"{n_proofs} rows", "1 files"] in lines
    assert sum(line[0] == "superseded" for line in lines) == len(STORE_TABLES)


def test_stream_and_monitor_commands_process_feed(spark, tmp_path):
    row = (
        FILE_NAME,
        2,
        NOON,
        "1",
        "Guns",
        "Guns (2, of)",
        "XG-12",
        "2",
        "(1 and 2, sunk)",
        "a",
    )
    data_dir = write_tables(tmp_path / "data", snapshot_rows=[row])
    feed_args = [
        f"{data_dir}/snapshot_*",
        "--format",
        "parquet",
        "--store",
        str(tmp_path / "store"),
    ]
    assert main(["stream", *feed_args, "--job", JOB_CONFIG_PATH]) == 0
    assert (
        main(["monitor", "record-tracker", *feed_args, "--job", JOB_CONFIG_PATH]) == 0
    )
    assert main(["monitor", "new-proofs", *feed_args, "--known", data_dir]) == 0
    assert main(["monitor", "new-proofs", *feed_args]) == 2

    store = Store(spark, str(tmp_path / "store"))
    expected_counts = {
        "loss_item": 2,
        "tracked_records": 2,
        "new_proofs": 1,
        "refused_rows": 0,
    }
    assert {
        table: store.read(table).count() for table in expected_counts
    } == expected_counts


def test_listed_queries_have_descriptions_and_appear_in_readme(capsys):
    assert main(["list"]) == 0
    readme = (CONFIG.parent / "README.md").read_text()
    queries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert len(queries) > 80 and all(
        f"`{name}`" in readme and description for name, description in queries
    )
