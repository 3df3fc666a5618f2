"""Test reports against hand-computed results on small synthetic tables that cover edge cases."""

from collections import Counter
from datetime import date, timedelta

import pytest

from lossledger.catalog import named_queries
from tests.comparing import collect_multiset
from tests.odd_tables import NOON, write_tables

RULES = [("conflict", "north", "c"), ("party", "red", "p"), ("party", "reddish", "q")]


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(name, expected, **tables):
        result_df = named_queries()[name](spark, write_tables(tmp_path, **tables))
        assert collect_multiset(result_df) == Counter(expected)

    return assert_query_result


def make_loss_row(
    as_of, loss_id, *, party="p", category="Guns", name="A", fate="sunk", proof=None
):
    return as_of, "c", party, category, name, loss_id, fate, proof


def make_heading_row(as_of, total, *, party="p", category="Guns", destroyed=0):
    return as_of, "c", party, category, destroyed, 0, 0, 0, total


def make_march_heading_rows(totals_by_day, **kwargs):
    """Build a heading row for each day of March 2024 in ``totals_by_day``."""
    return [
        make_heading_row(f"2024-03-{day:02}", total, **kwargs)
        for day, total in totals_by_day.items()
    ]


def make_file_rows(path, hours_after_noon, *descriptions):
    arrival_time = NOON + timedelta(hours=hours_after_noon)
    return [
        (path, line_no, arrival_time, *[None] * 5, text, None)
        for line_no, text in enumerate(descriptions)
    ]


def test_rollup_distinguishes_null_name_from_subtotal(check):
    losses = [
        make_loss_row("1", 9, proof=9),
        make_loss_row("2", 1, proof=5),
        make_loss_row("2", 1, proof=5),
    ]
    losses += [
        make_loss_row("2", 1, name=None, proof=5),
        make_loss_row("1", 1, party="q"),
    ]
    expected = [
        (0, None, None, None, None, 3, 1),
        (1, "c", None, None, None, 3, 1),
        *[(2, "c", "p", None, None, 2, 1), (2, "c", "q", None, None, 1, 0)],
        *[(3, "c", "p", "Guns", None, 2, 1), (3, "c", "q", "Guns", None, 1, 0)],
        *[(4, "c", "p", "Guns", "A", 1, 1), (4, "c", "p", "Guns", None, 1, 1)],
        (4, "c", "q", "Guns", "A", 1, 0),
    ]
    check("loss_rollup", expected, stored_losses=losses)


def test_status_breakdown_counts_fate_under_every_matching_keyword(check):
    fates = ["DESTROYED", "damaged and captured", "undamaged", "sunk", ""]
    losses = [make_loss_row("1", n, fate=fate) for n, fate in enumerate(fates)]
    check(
        "status_breakdown",
        [("c", "p", "Guns", "A", 5, 1, 2, 0, 1, 2)],
        stored_losses=losses,
    )


def test_loss_share_uses_latest_date_per_party_and_avoids_division_by_zero(check):
    summary = [
        make_heading_row("1", 99),
        make_heading_row("2", 30),
        make_heading_row("2", 20),
        make_heading_row("1", 10, party="q"),
    ]
    summary += [
        make_heading_row("1", 7, party="r"),
        make_heading_row("2", None, party="r"),
    ]
    summary += [
        make_heading_row("2", 0, category="Boats"),
        make_heading_row("2", 5, category=None),
    ]
    expected = [
        ("c", "Guns", "p", "2", 30, 10, 0.75, 3.0),
        ("c", "Guns", "q", "1", 10, 30, 0.25, 1 / 3),
        ("c", "Boats", "p", "2", 0, 0, None, None),
    ]
    check("party_loss_share", expected, stored_summary=summary)


def test_increments_use_max_of_each_counter_and_can_be_negative(check):
    summary = [
        make_heading_row("1", 10, destroyed=1),
        make_heading_row("1", 8, destroyed=4),
    ]
    summary += [
        make_heading_row("2", 7, destroyed=6),
        make_heading_row("3", None, destroyed=6),
    ]
    expected = [
        ("c", "p", "Guns", "1", None, 10, None, None, None, None, None),
        ("c", "p", "Guns", "2", "1", 7, 2, 0, 0, 0, -3),
        ("c", "p", "Guns", "3", "2", None, 0, 0, 0, 0, None),
    ]
    check("category_increments", expected, stored_summary=summary)


def test_daily_trend_forward_fills_gaps_and_uses_seven_day_moving_average(check):
    summary = [
        *make_march_heading_rows({1: 10, 2: 24, 5: None, 9: 17}),
        make_heading_row("2024-02-30", 1),
    ]
    daily_values = [
        (1, 10, True, None, None),
        (2, 24, True, 14, 14.0),
        (9, 17, True, -7, -1.0),
    ]
    daily_values += [(day, 24, False, 0, 14 / (day - 1)) for day in range(3, 9)]
    expected = [
        ("c", "p", "Guns", date(2024, 3, day), *rest) for day, *rest in daily_values
    ]
    check("daily_loss_trend", expected, stored_summary=summary)


def test_spike_alert_requires_seven_changes_and_deviation_above_threshold(check):
    # Daily changes are 1, 1, 1, 1, 5, 6 and -4, with median 1 and spread 0.
    # Day 10 has no daily change because day 9 is missing.
    totals = {1: 0, 2: 1, 3: 2, 4: 3, 5: 4, 6: 9, 7: 15, 8: 11, 10: 99}
    short_series = make_march_heading_rows(
        {day: total for day, total in totals.items() if day > 1}, category="Boats"
    )
    expected = [
        ("c", "p", "Guns", date(2024, 3, 7), 6, 1.0, 0.0, "jump"),
        ("c", "p", "Guns", date(2024, 3, 8), -4, 1.0, 0.0, "drop"),
    ]
    check(
        "loss_spike_alerts",
        expected,
        stored_summary=make_march_heading_rows(totals) + short_series,
    )


def test_record_is_counted_in_week_of_first_valid_date(check):
    sunday, monday = "2024-03-03", "2024-03-04"
    losses = [
        make_loss_row(sunday, 1),
        make_loss_row(sunday, 2),
        make_loss_row(monday, 2),
        make_loss_row(monday, 3),
    ]
    losses += [make_loss_row("2024-02-30", 3), make_loss_row("2024-13-01", 4)]
    expected = [
        ("c", "p", "Guns", date(2024, 2, 26), 2, 1, 2),
        ("c", "p", "Guns", date(2024, 3, 4), 1, 1, 3),
    ]
    check("weekly_new_losses", expected, stored_losses=losses)


def test_standings_use_latest_snapshot_as_of_each_month_end(check):
    losses = [
        make_loss_row("2024-01-30", 7),
        *[make_loss_row("2024-01-31", 1, name=None)] * 2,
    ]
    losses += [
        make_loss_row("2024-03-01", 1),
        make_loss_row("2024-03-01", 2),
        make_loss_row("2024-02-30", 1),
    ]
    losses += [make_loss_row("2024-03-21", 1, party="q", category=None)]
    expected = [
        (date(2024, 1, 31), "c", "p", "Guns", date(2024, 1, 31), 0, 1),
        (date(2024, 2, 29), "c", "p", "Guns", date(2024, 1, 31), 29, 1),
        (date(2024, 3, 31), "c", "p", "Guns", date(2024, 3, 1), 30, 2),
        (date(2024, 3, 31), "c", "q", None, date(2024, 3, 21), 10, 1),
    ]
    check("month_end_standings", expected, stored_losses=losses)


def test_delivery_audit_flags_row_count_below_80_percent_and_treats_ties_as_in_order(
    check,
):
    file_names = [f"2024-{day}_north-red.csv" for day in ("02-30", "03-03", "03-04")]
    rows = [
        *make_file_rows(file_names[0], 0, *"abcde"),
        *make_file_rows(file_names[1], 12, *"abcd"),
    ]
    rows += [
        *make_file_rows(file_names[2], 0, *"abc"),
        *make_file_rows("undated.csv", 0, "a"),
    ]
    expected = [
        (file_names[0], "2024-02-30", "c", "p", 5, None, False, None, False),
        (file_names[1], "2024-03-03", "c", "p", 4, 2, True, 5, False),
        (file_names[2], "2024-03-04", "c", "p", 3, 0, False, 4, True),
    ]
    check("delivery_audit", expected, snapshot_rows=rows, name_rules=RULES)


def test_file_comparison_ignores_row_order_but_not_duplicate_counts_or_null_vs_empty(
    check,
):
    rows = [
        *make_file_rows("z/x.csv", 0, "a", "a", None),
        *make_file_rows("late/x.csv", 1, None, "a", "a"),
    ]
    rows += [
        *make_file_rows("z/y.csv", 0, "a", None, "a"),
        *make_file_rows("blank.csv", 2, "a", "a", ""),
    ]
    rows += make_file_rows("repeats.csv", 2, "a", None, None)
    expected = [("late/x.csv", "z/x.csv", 3, True), ("z/y.csv", "z/x.csv", 3, False)]
    check("identical_deliveries", expected, snapshot_rows=rows)


def test_linear_fit_requires_three_points_and_has_null_r_squared_for_constant_series(
    check,
):
    summary = [
        *make_march_heading_rows({1: 0, 2: 6, 3: 6}),
        *make_march_heading_rows({2: 1}),
        *make_march_heading_rows({1: 1, 2: 2}, category="Boats"),
    ]
    summary += make_march_heading_rows({1: 5, 2: 5, 9: 5}, category=None)
    expected = [
        ("c", "p", "Guns", 3, date(2024, 3, 3), 3.0, 7.0, 0.75),
        ("c", "p", None, 3, date(2024, 3, 9), 0.0, 5.0, None),
    ]
    check("fit_attrition_rates", expected, stored_summary=summary)


SPELLING_VARIANT_ROWS = [
    *(
        make_loss_row("1", 1, name=name)
        for name in ("T-7 Owl", "t7owl", "T7 Owls", "T7 Howls", "T7 Howls")
    ),
    *(make_loss_row("1", 1, name="T-8 Owl"), make_loss_row("1", 1, name=None)),
    make_loss_row("1", 1, name="T-7 Owl", category="Boats"),
]


def test_variants_require_same_digits_and_edit_distance_at_most_one(check):
    expected = [
        ("Guns", "T-7 Owl", "t7owl", 0),
        ("Guns", "T-7 Owl", "T7 Owls", 1),
        ("Guns", "T7 Owls", "t7owl", 1),
        ("Guns", "T7 Howls", "T7 Owls", 1),
    ]
    check("type_name_variants", expected, stored_losses=SPELLING_VARIANT_ROWS)


def test_transitive_variants_map_to_most_frequent_spelling(check):
    expected = [
        *(("Guns", name, "T7 Howls", 1, 5) for name in ("T-7 Owl", "t7owl", "T7 Owls")),
        ("Guns", "T7 Howls", "T7 Howls", 2, 5),
        ("Guns", "T-8 Owl", "T-8 Owl", 1, 1),
        ("Boats", "T-7 Owl", "T-7 Owl", 1, 1),
    ]
    check("usual_type_names", expected, stored_losses=SPELLING_VARIANT_ROWS)


def test_rule_usage_matches_files_by_basename_and_includes_unused_rules(check):
    rows = [
        *make_file_rows("north/red.csv", 0, "a", "b"),
        *make_file_rows("reddish.csv", 0, "a"),
    ]
    expected = [(*RULES[0], 0, 0), (*RULES[1], 2, 1), (*RULES[2], 1, 1)]
    check("name_rule_usage", expected, snapshot_rows=rows, name_rules=RULES)


def test_reconciliation_of_heading_totals_and_records_covers_every_verdict(check):
    stated_totals = {"match": 2, "fewer": 3, "more": 1, "unstated": None, "no_items": 2}
    summary = [
        make_heading_row(verdict, total, category=None)
        for verdict, total in stated_totals.items()
    ]
    verdicts_with_items = ("match", "fewer", "more", "unstated", "no_heading")
    losses = [
        make_loss_row(verdict, n, category=None)
        for verdict in verdicts_with_items
        for n in (1, 2, 2)
    ]
    expected = [
        (
            verdict,
            "c",
            "p",
            None,
            stated_totals.get(verdict),
            2 * (verdict in verdicts_with_items),
            verdict,
        )
        for verdict in {*stated_totals, *verdicts_with_items}
    ]
    check(
        "reconcile_stored_totals",
        expected,
        stored_summary=summary,
        stored_losses=losses,
    )
