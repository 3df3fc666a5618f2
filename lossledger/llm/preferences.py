"""Format chosen/rejected conversation pairs for preference training.

The common prefix of turns is rendered once, as the prompt. The remaining turns on each side form
its completion, with a loss mask over the assistant's text. Only built-in expressions are used, and
texts are shuffled once: any conversation metadata needed up front is computed from digests.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    floor,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from lossledger.llm.documents import join_findings
from lossledger.llm.expressions import bind, running_totals, text_or_empty
from lossledger.scratch import materialise

SIDES = ("chosen", "rejected")
UNKNOWN_ROLE = "unknown"

_MESSAGE_KEY = ("conv_id", "side", "turn")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``turn_start``, role, ``role_end``, text and ``turn_end``."""

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def render(self, messages: Column) -> Column:
        return array_join(transform(messages, self._turn), "")

    def mask(self, messages: Column) -> Column:
        """Return the loss mask as (``start``, ``end``) spans, in code points.

        Each span covers the text and end marker of one ``trained_role`` turn.
        """

        def build_span(message: Column, end: Column) -> Column:
            start = end - length(self._body(message))
            is_trained_role = message.role == self.trained_role
            return when(is_trained_role, struct(start.alias("start"), end.alias("end")))

        lengths = transform(messages, lambda message: length(self._turn(message)))
        return array_compact(
            zip_with(messages, bind(lengths, running_totals), build_span)
        )

    def _turn(self, message: Column) -> Column:
        header = concat(lit(self.turn_start), message.role, lit(self.role_end))
        return concat(header, self._body(message))

    def _body(self, message: Column) -> Column:
        return concat(message.text, lit(self.turn_end))


def format_preferences(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``side``, ``turn``, ``role`` and ``text`` to training examples.

    The result has ``conv_id``, ``part``, ``status``, ``n_prompt_turns``, ``prompt``, ``chosen``,
    ``chosen_mask``, ``rejected`` and ``rejected_mask``. The prompt followed by a completion is that
    side's full conversation. There is one row per ``turns_per_part`` turn numbers, so no task holds
    an unbounded conversation; concatenate the parts in order to recover the full texts.

    ``status`` is ``ok``, or the reason the row is not a standalone example: ``conflicting_turns``,
    ``split`` (the pair has multiple parts), ``missing_side``, ``identical``, ``no_prompt``, or
    ``no_reply`` (a completion does not start with an assistant turn).

    Exact duplicates count once. When rows for a turn conflict, the one with the smallest (role,
    text hash) is used. A null text is treated as empty, a null role as ``unknown``, and a null turn
    sorts before turn 0. Rows with a null ``conv_id`` or a side not in ``SIDES`` belong to no pair
    and are ignored.
    """
    messages = turns.where(
        col("conv_id").isNotNull() & col("side").isin(*SIDES)
    ).select(
        *_MESSAGE_KEY,
        floor(zeroifnull("turn") / turns_per_part).alias("part"),
        coalesce("role", lit(UNKNOWN_ROLE)).alias("role"),
        text_or_empty().alias("text"),
    )
    digest = struct("role", xxhash64("text").alias("text"))
    digests = messages.groupBy(*_MESSAGE_KEY, "part").agg(
        F.min(digest).alias("winner"),
        (F.min(digest) != F.max(digest)).alias("contested"),
    )
    digests = materialise(digests, "turn_digests")

    conflicts = digests.where("contested").drop("part")
    annotated = join_findings(messages, conflicts, "left", _MESSAGE_KEY)
    parts = _group_into_parts(
        annotated.where(isnull("winner") | (col("winner") == digest))
    )
    return _build_examples(
        join_findings(parts, _find_first_divergent_parts(digests), "left", ["conv_id"]),
        template,
    )


def _group_into_parts(messages: DataFrame) -> DataFrame:
    """Group messages by pair and part into one array per side, sorted by turn."""

    def collect_side(side: str) -> Column:
        side_messages = collect_set(
            when(col("side") == side, struct("turn", "role", "text"))
        )
        return transform(
            sort_array(side_messages), lambda m: m.dropFields("turn")
        ).alias(side)

    has_conflict = coalesce(bool_or("contested"), lit(False)).alias("contested")
    return messages.groupBy("conv_id", "part").agg(
        *map(collect_side, SIDES), has_conflict
    )


def _find_first_divergent_parts(digests: DataFrame) -> DataFrame:
    """For each multi-part pair, find the first part in which the two sides differ."""
    # Nearly all pairs fit entirely in part 0, so exclude their digests from the second shuffle.
    long_conv_ids = digests.where("part != 0").select("conv_id").distinct()
    long_conv_digests = join_findings(digests, long_conv_ids, "left_semi", ["conv_id"])
    parts = _group_into_parts(
        long_conv_digests.select(*_MESSAGE_KEY, "part", "contested", "winner.*")
    )
    first_divergent_part = F.min(
        when(col("chosen") != col("rejected"), col("part"))
    ).alias("fork")
    return (
        parts.groupBy("conv_id")
        .agg(first_divergent_part, (count("*") > 1).alias("split"))
        .where("split")
    )


def _build_examples(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    turn_matches = zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    prefix_length = (array_position(array_append(turn_matches, False), False) - 1).cast(
        "int"
    )
    with_prompt_length = parts.withColumn(
        "n", when(col("part") > col("fork"), 0).otherwise(prefix_length)
    )
    examples = with_prompt_length.withColumns(
        {
            "prompt": F.slice("chosen", 1, "n"),
            **{side: F.slice(side, col("n") + 1, size(side)) for side in SIDES},
        }
    )
    completion_columns = [
        column
        for side in SIDES
        for column in (
            template.render(col(side)).alias(side),
            template.mask(col(side)).alias(f"{side}_mask"),
        )
    ]
    return examples.select(
        "conv_id",
        "part",
        _status(template).alias("status"),
        col("n").alias("n_prompt_turns"),
        template.render(col("prompt")).alias("prompt"),
        *completion_columns,
    )


def _status(template: ChatTemplate) -> Column:
    sizes = [size(side) for side in SIDES]
    starts_with_reply = [
        get(side, 0).role.eqNullSafe(template.trained_role) for side in SIDES
    ]
    return (
        when(col("contested"), "conflicting_turns")
        .when(col("split"), "split")
        .when(col("n") + least(*sizes) == 0, "missing_side")
        .when(greatest(*sizes) == 0, "identical")
        .when(col("n") == 0, "no_prompt")
        .when(starts_with_reply[0] & starts_with_reply[1], "ok")
        .otherwise("no_reply")
    )
