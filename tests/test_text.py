"""Test column expressions against hand-computed results and Python reference implementations.

All input strings are synthetic.
"""

import csv
import io
import random
import re

import pytest
from pyspark.sql.functions import col, element_at, transform

from lossledger.functions.csv_cells import (
    cell_value,
    has_unclosed_quote,
    split_raw_cells,
)
from lossledger.functions.dates import parse_strict_date
from lossledger.functions.descriptions import (
    extract_loss_numbers,
    loss_type,
    extract_missed_numbers,
    find_range_errors,
)
from lossledger.functions.fates import fuzzy_match_fates
from lossledger.functions.headings import extract_counters
from lossledger.functions.links import canonicalize_link, extract_host
from lossledger.functions.text import try_parse_int
from tests.comparing import settings, collect_tuples
from tests.odd_tables import DESCRIPTIONS, create_dataframe


@pytest.fixture
def text(spark):
    return col("text")


def evaluate_columns(spark, texts, *columns):
    """Map each input string to the result of ``columns``, as a tuple if there are several."""
    result_df = create_dataframe(
        spark, "text string", [(value,) for value in texts]
    ).select("text", *columns)
    return {
        row[0]: row[1] if len(columns) == 1 else row[1:]
        for row in collect_tuples(result_df)
    }


def parse_description_reference(description, legacy):
    """Parse a description's loss numbers and fate in plain Python, as a reference for Spark."""
    if description is None:
        return [], None
    text = description.strip(" ").replace("(", "").replace(")", "")
    text = re.sub(
        r"\b\d{1,4}(?=\s)",
        lambda match: "1," if legacy else f"{match[0]},",
        text,
        flags=re.A,
    )
    tokens = [
        token.strip(" \t\n\r\f\v") for token in text.replace("and", ",").split(",")
    ]
    numbers = [
        int(token.split(".")[0])
        for token in tokens
        if re.fullmatch(r"[+-]?\d+(\.\d*)?", token, re.A)
    ]
    fate = text.rsplit(",", 1)[1].lstrip(" \t\n\r\f\v") if "," in text else text
    return [n for n in numbers if -(2**31) <= n < 2**31], re.sub("'[^']*'", "", fate)


def test_extracts_loss_numbers_and_fate_from_descriptions(spark, text):
    expected = {
        "12 destroyed": ([12], "destroyed"),
        "(1, 2 and 3, destroyed)": ([1, 2, 3], "destroyed"),
        "(7, damaged and captured)": ([7], "damaged and captured"),
        "(1, and 2, abandoned)": ([1, 2], "abandoned"),
        "(8, 9 and 10, 'Gull', damaged by 2 mines)": ([8, 9, 10], "mines"),
        "(4 'Osprey', sunk)": ([4], "sunk"),
        "(4, 'Osprey' sunk)": ([4], " sunk"),
        "(12345 destroyed)": ([], "12345 destroyed"),
        "(5, 99999999999, lost,)": ([5], ""),
        None: ([], None),
    }
    assert (
        evaluate_columns(spark, expected, extract_loss_numbers(text), loss_type(text))
        == expected
    )


def test_legacy_parser_replaces_numbers_before_whitespace_with_one(spark, text):
    expected = {
        "12 destroyed": [1],
        "(1, 2 and 3, destroyed)": [1, 1, 3],
        "(7, damaged)": [7],
    }
    assert (
        evaluate_columns(spark, expected, extract_loss_numbers(text, legacy=True))
        == expected
    )


@pytest.mark.parametrize("legacy", [False, True])
@pytest.mark.parametrize("ansi", [True, False])
def test_random_descriptions_match_reference_parser(spark, text, legacy, ansi):
    rng = random.Random(5)
    fragments = [*"(),,''.-+_é \t\n\xa0", "and", " and ", ", "]
    fragments += ["7", "42", "007", "12345", "9" * 10, "x"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(4000)
    ]
    mutated_texts = [
        f"({rng.randrange(10**5)} and 8{rng.choice(fragments)} sand)"
        for _ in random_texts
    ]
    texts = {*DESCRIPTIONS, *random_texts, *mutated_texts}
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = evaluate_columns(
            spark, texts, extract_loss_numbers(text, legacy), loss_type(text, legacy)
        )
    assert actual == {
        value: parse_description_reference(value, legacy) for value in texts
    }


def test_long_description_is_parsed_without_truncation(spark, text):
    numbers = list(range(50_000))
    description = f"({', '.join(map(str, numbers))}, sunk)"
    actual = evaluate_columns(
        spark, [description, description.upper()], extract_loss_numbers(text)
    )
    assert list(actual.values()) == [numbers, numbers]


def test_extracts_missed_numbers_from_ranges_and_ampersands(spark, text):
    expected = {
        "(2, 2-5, sunk)": [3, 4, 5],
        "(3 & 4, sunk)": [4],
        "(1, T-72-1 sunk on 2024-03-04)": [],
        "(9-7, sunk)": [],
        "(10001-10003, destroyed)": [10001, 10002, 10003],
        "(9998-10001, destroyed)": [9998, 9999, 10000, 10001],
        "(3 - 5, destroyed)": [4, 5],
        "(1, 'Gull' and 3-4 captured)": [3, 4],
        "(7, destroyed 03-2024)": [],
        "(7, destroyed in winter 2022-2023)": [],
        "(7, destroyed, 2022-2023, by units 8 & 9)": [],
        "(5, destroyed 10-20 km from the river)": [],
        "(5, 10-20 km from the river)": [],
        "(4, 'Unit 12-19', sunk)": [],
    }
    assert evaluate_columns(spark, expected, extract_missed_numbers(text)) == expected


def test_invalid_ranges_are_reported_without_affecting_valid_ranges(spark, text):
    expected = {
        "(9-7, 1-2, sunk)": ([1, 2], ["descending"]),
        "(7, 03-2024, sunk)": ([], ["too_wide"]),
        "(1-99999999999, sunk)": ([], ["overflow"]),
        "(1-1000, sunk)": (list(range(1, 1001)), []),
    }
    assert (
        evaluate_columns(
            spark, expected, extract_missed_numbers(text), find_range_errors(text)
        )
        == expected
    )


def test_extracts_five_counters_from_headings(spark, text):
    expected = {
        "Tanks (30, of which destroyed: 20, damaged: 3, captured:7)": (20, 3, 0, 7, 30),
        "1,234, of which destroyed: 5": (5, 0, 0, 0, 1),
        "Destroyed: 4": (0, 0, 0, 0, None),
        "undamaged: 2 destroyed: 99999999999": (0, 2, 0, 0, None),
        None: (0, 0, 0, 0, None),
    }
    assert evaluate_columns(spark, expected, *extract_counters(text)) == expected


def test_try_parse_int_is_lenient_and_returns_null_for_invalid_input(spark, text):
    valid_cases = {" 3 ": 3, "+3": 3, "007": 7, "3\t": 3, "1.5": 1, "-1.9": -1, "1.": 1}
    invalid_cases = dict.fromkeys(
        ["", ".5", "1e2", "0x10", "12+", "--1", "٣", "2147483648", None]
    )
    assert (
        evaluate_columns(spark, valid_cases | invalid_cases, try_parse_int(text))
        == valid_cases | invalid_cases
    )


def test_parse_strict_date_accepts_only_valid_iso_dates(spark, text):
    texts = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-1",
        "2024-02-01 ",
        "2024",
        "0000-01-01",
        None,
    ]
    is_valid = evaluate_columns(spark, texts, parse_strict_date(text).isNotNull())
    assert [value for value in texts if is_valid[value]] == ["2024-02-29"]


def test_canonicalizes_links_and_extracts_hosts(spark, text):
    expected = {
        "HTTP://WWW.Pics.Example/A/#top": ("pics.example/A", "pics.example"),
        "https://pics.example:80?Q=1": ("pics.example:80?Q=1", "pics.example"),
        "\thttps://pics.example//": ("pics.example", None),
        "https://": ("", None),
        "n/a": (None, None),
    }
    assert (
        evaluate_columns(spark, expected, canonicalize_link(text), extract_host(text))
        == expected
    )


def test_fuzzy_match_fates_tolerates_one_typo(spark, text):
    expected = {"Capturd and DAMAGED": "damaged,captured", "undamaged": None, "": None}
    assert evaluate_columns(spark, expected, fuzzy_match_fates(text)) == expected


@pytest.mark.parametrize("style", [{}, {"doublequote": False, "escapechar": "\\"}])
def test_cells_written_by_csv_module_round_trip(spark, text, style):
    rng, expected = random.Random(3), {}
    for _ in range(500):
        cells = ["".join(rng.choices('ab ,"é', k=rng.randrange(5))) for _ in range(4)]
        buffer = io.StringIO()
        csv.writer(buffer, quoting=csv.QUOTE_ALL, lineterminator="", **style).writerow(
            cells
        )
        expected[buffer.getvalue()] = [cell or None for cell in cells]
    assert (
        evaluate_columns(spark, expected, transform(split_raw_cells(text), cell_value))
        == expected
    )


def test_unclosed_quote_extends_to_end_of_line(spark, text):
    expected = {
        'a"b,"c, d': (['a"b', "c, d"], True),
        '"c\\"': (['c"'], True),
        '"c",,': (["c", None, None], False),
    }
    cells = split_raw_cells(text)
    columns = transform(cells, cell_value), has_unclosed_quote(element_at(cells, -1))
    assert evaluate_columns(spark, expected, *columns) == expected
