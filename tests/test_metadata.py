"""Tests for extracting metadata from file names."""

import pytest

from lossledger.operators.metadata import (
    CopyRule,
    DateRule,
    FragmentRule,
    resolve_filename_metadata,
    rules_from_config,
)
from lossledger.plans.intake.files import add_file_metadata
from lossledger.schema import ConfigurationError
from lossledger.sources.delivery import RefusedFileError
from tests.comparing import collect_tuples
from tests.odd_tables import create_dataframe

RULES = (
    DateRule("as_of"),
    FragmentRule("party", {"red": "Red", "reddish": "Red", "b.ue": "", "'": "it's"}),
    CopyRule("lost_by", "party"),
)


def test_resolves_filename_metadata_or_reports_rejection_reason(spark):
    expected = {
        "2020-01-01/reddish/2024-02-30_2024-03-01_red.csv": (
            "2024-02-30",
            "Red",
            "Red",
            None,
        ),
        "2024-03-01_b.ue.csv": ("2024-03-01", "", "", None),
        "2024-03-01_'.csv": ("2024-03-01", "it's", "it's", None),
        "2024-03-01_blue_RED.csv": ("2024-03-01", None, None, "no_party"),
        "2024-03-01_reddish.csv": ("2024-03-01", None, None, "ambiguous_party"),
        "2024-03-01/red.csv": (None, "Red", "Red", "no_date"),
    }
    files_df = resolve_filename_metadata(
        create_dataframe(spark, "file_path string", [(path,) for path in expected]),
        RULES,
    )
    actual = collect_tuples(
        files_df.select("file_path", "as_of", "party", "lost_by", "problem")
    )
    assert {path: tuple(values) for path, *values in actual} == expected


def test_metadata_columns_are_prepended_and_replace_existing_columns(spark, caplog):
    rows = [(" x ", "old", "2024-03-01_red.csv"), ("y", "old", "red.csv")]
    schema = "cell string, party string, file_path string"
    result_df = add_file_metadata(create_dataframe(spark, schema, rows), RULES)
    assert result_df.columns == ["as_of", "party", "lost_by", "cell", "file_path"]
    assert collect_tuples(result_df) == [
        ("2024-03-01", "Red", "Red", " x ", "2024-03-01_red.csv")
    ]
    assert "refused 1 file(s), such as red.csv: no_date" in caplog.text


def test_strict_mode_raises_on_invalid_filename(spark):
    with pytest.raises(RefusedFileError, match="no_date"):
        add_file_metadata(
            create_dataframe(spark, "file_path string", [("red.csv",)]),
            RULES,
            strict=True,
        )


@pytest.mark.parametrize(
    ("config", "complaint"),
    [
        (
            {"generated": [{"column": "a", "method": "guess"}]},
            "unknown metadata method",
        ),
        (
            {"generated": [{"column": "a", "method": "resolve_from_filename"}]},
            "needs args",
        ),
        (
            {"generated": [{"column": "file_path", "method": "date_from_filename"}]},
            "cannot be",
        ),
        ({"static": [{"column": "a", "value": "b"}]}, "no earlier rule"),
    ],
)
def test_invalid_rules_are_rejected(config, complaint):
    with pytest.raises(ConfigurationError, match=complaint):
        rules_from_config(config)
