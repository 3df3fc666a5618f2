"""Tests for preference pair formatting. All conversations are synthetic."""

import random
import re
from os.path import commonprefix

import pytest

from lossledger.llm.preferences import SIDES, ChatTemplate, format_preferences
from tests.comparing import get_query_plan, collect_tuples
from tests.llm.corpus import add_clashing_columns

SCHEMA = "conv_id bigint, side string, turn bigint, role string, text string"
TEMPLATE = ChatTemplate(turn_start="<", role_end=">", turn_end="|")
ASK = ("user", "2+2?")
GOOD = ("assistant", "4 \U0001f600")
BAD = ("assistant", "5")


def build_turn_rows(conv_id, chosen, rejected):
    sides = zip(SIDES, (chosen, rejected))
    return [
        (conv_id, side, i, *turn)
        for side, turns in sides
        for i, turn in enumerate(turns)
    ]


def formatted(spark, rows, **options):
    turns_df = add_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    return format_preferences(turns_df, TEMPLATE, **options)


def render(turns):
    return "".join(f"<{role}>{text}|" for role, text in turns)


def test_formats_known_pair_without_python_udfs(spark):
    examples_df = formatted(
        spark, build_turn_rows(7, [ASK, GOOD, ASK, GOOD], [ASK, BAD])
    )
    assert collect_tuples(examples_df) == [
        (
            *(7, 0, "ok", 1, "<user>2+2?|"),
            "<assistant>4 \U0001f600|<user>2+2?|<assistant>4 \U0001f600|",
            [{"start": 11, "end": 15}, {"start": 37, "end": 41}],
            "<assistant>5|",
            [{"start": 11, "end": 13}],
        )
    ]
    assert not re.search(
        "EvalPython|InArrow|InPandas", get_query_plan(examples_df, "simple")
    )


@pytest.mark.parametrize("turns_per_part", [1024, 3])
def test_prompt_is_longest_common_prefix(spark, turns_per_part):
    rng = random.Random(1)

    def generate_turns(max_turns):
        return rng.choices(
            [ASK, GOOD, BAD, ("system", "")], k=rng.randint(1, max_turns)
        )

    prefixes = [*(generate_turns(9) for _ in range(80)), [], generate_turns(3000)]
    pairs = [
        (prefix + generate_turns(5), prefix + generate_turns(5)) for prefix in prefixes
    ]
    rows = [row for i, pair in enumerate(pairs) for row in build_turn_rows(i, *pair)]
    rng.shuffle(rows)
    parts = (
        formatted(spark, rows, turns_per_part=turns_per_part).orderBy("part").collect()
    )

    for i, pair in enumerate(pairs):
        conv_parts, prompt_turns = [
            part for part in parts if part.conv_id == i
        ], commonprefix(pair)
        assert "".join(part.prompt for part in conv_parts) == render(prompt_turns)
        assert sum(part.n_prompt_turns for part in conv_parts) == len(prompt_turns)
        assert all(
            (part.status == "split") == (len(conv_parts) > 1) for part in conv_parts
        )
        for side, turns in zip(SIDES, pair):
            completion_turns = turns[len(prompt_turns) :]
            masked_texts = [
                part[side][start:end]
                for part in conv_parts
                for start, end in part[f"{side}_mask"]
            ]
            assert "".join(part[side] for part in conv_parts) == render(
                completion_turns
            )
            assert masked_texts == [
                f"{text}|" for role, text in completion_turns if role == "assistant"
            ]


def test_edge_case_pairs_are_retained_with_status(spark):
    valid_pair = [ASK, GOOD], [ASK, BAD]
    rows = [
        *build_turn_rows(1, *valid_pair) * 2,
        *build_turn_rows(2, [ASK, GOOD], []),
        *build_turn_rows(3, [(None, None), GOOD], [(None, ""), GOOD]),
        *build_turn_rows(4, [GOOD], [BAD]),
        *build_turn_rows(5, [ASK, GOOD], [ASK]),
        *build_turn_rows(6, *valid_pair),
        (6, "chosen", 0, "wizard", "a second first turn"),
        *build_turn_rows(7, *valid_pair),
        *((7, side, None, "system", "x" * 100_000) for side in SIDES),
        *build_turn_rows(None, *valid_pair),
        (8, None, 0, *ASK),
    ]
    assert sorted(
        collect_tuples(formatted(spark, rows).select("conv_id", "status", "prompt"))
    ) == [
        (1, "ok", render([ASK])),
        (2, "missing_side", ""),
        (3, "identical", render([("unknown", ""), GOOD])),
        (4, "no_prompt", ""),
        (5, "no_reply", render([ASK])),
        (6, "conflicting_turns", render([ASK])),
        (7, "ok", render([("system", "x" * 100_000), ASK])),
    ]


def test_empty_input_returns_no_examples(spark):
    assert collect_tuples(formatted(spark, [])) == []
