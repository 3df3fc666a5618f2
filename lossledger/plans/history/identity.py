"""Assign a stable ID to each physical loss across changes of number, type, loss type and link.

Span stops (see :mod:`~lossledger.plans.history.stints`) are matched to span starts in three
stages, each of which handles only the endpoints that are still unmatched:

1. by evidence, between consecutive snapshots;
2. by neighbours: a loss with an ambiguous or changed link probably shifted as its neighbours did;
3. by evidence again, across snapshots from which the loss was absent.

A rule applies only if it matches exactly one span on each side. Ambiguous cases therefore split an
identity rather than merge two, candidate pairs are never enumerated, and IDs are unique within a
snapshot.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    md5,
    min_by,
    pmod,
    posexplode,
    sequence,
    shiftright,
    stack,
    struct,
    to_json,
    when,
)

from lossledger.operators.bitsets import with_membership, pack
from lossledger.operators.graph import resolve_chains
from lossledger.operators.grouping import union_by_name
from lossledger.operators.joins import Dimension, lookup
from lossledger.operators.neighbours import BLOCK_BITS, with_nearest_values
from lossledger.operators.partitioning import MAX_ROWS_PER_TASK, tasks_for
from lossledger.plans.history.snapshots import (
    index_by_snapshot_no,
    build_snapshot_calendar,
)
from lossledger.plans.history.stints import (
    ENCODED_RECORD_KEY,
    ENCODED_TYPE_KEY,
    build_record_spans,
    loose_ends,
)
from lossledger.schema import (
    LIST_KEY,
    LOSS_ITEM,
    PROOFS,
    OBSERVATION_KEY,
    STATE_COLUMNS,
    TYPE_KEY,
)
from lossledger.scratch import materialise
from lossledger.sources.tables import read_table

EVIDENCE_POSITION_KEY = ("evidence", "n_peers", "position")
NEIGHBOUR_PREDICTION_COLUMNS = ("as_above", "as_below")

# Numbers that differ only in these low bits share a partition, as a stop's predictions usually do.
VENUE_BITS = 6


@dataclass(frozen=True)
class MatchRule:
    """A rule that matches a span stop to a span start in the same list on ``keys``.

    If ``guesses`` is set, the stop's type and number are read from each of those struct columns.
    """

    keys: tuple[str, ...]
    guesses: tuple[str, ...] = ()
    needs_telling_evidence: bool = False

    def values(self) -> Iterator[Column]:
        """Yield a match key per prediction, in a schema shared by all rules; null if unusable."""
        for prediction in self.guesses or [None]:
            fields = []
            for name in (*ENCODED_RECORD_KEY, *EVIDENCE_POSITION_KEY):
                source = (
                    f"{prediction}.{name}"
                    if prediction and name in ENCODED_RECORD_KEY
                    else name
                )
                fields.append(
                    (col(source) if name in self.keys else lit(None)).alias(name)
                )
            yield when(
                col("telling") | (not self.needs_telling_evidence), struct(*fields)
            )

    def venue(self, value: Column, skewed: bool) -> Column:
        """Return a partition hash of the part of a :meth:`values` key that similar rules share.

        Rules that require unambiguous evidence hash the evidence and position. The others hash the
        category, or a finer key if the data is too ``skewed`` for one task per category.
        """
        if self.needs_telling_evidence:
            hash_cols = [value["evidence"], shiftright(value["position"], VENUE_BITS)]
        elif not skewed:
            hash_cols = [value["category_no"]]
        elif "loss_id" in self.keys:
            loss_id = value["loss_id"].cast("bigint")
            hash_cols = [value["category_no"], shiftright(loss_id, VENUE_BITS)]
        else:
            hash_cols = [value[name] for name in self.keys if name != "position"]
        return when(value.isNotNull(), F.hash(*hash_cols))


# Match rules for each stage, in descending order of confidence.
EVIDENCE_MATCH_RULES = (
    MatchRule((*ENCODED_TYPE_KEY, *EVIDENCE_POSITION_KEY), needs_telling_evidence=True),
    MatchRule(
        ("category_no", "loss_id", *EVIDENCE_POSITION_KEY), needs_telling_evidence=True
    ),
    MatchRule(EVIDENCE_POSITION_KEY, needs_telling_evidence=True),
)
NEIGHBOUR_MATCH_RULES = (
    MatchRule(
        (*ENCODED_RECORD_KEY, *EVIDENCE_POSITION_KEY), NEIGHBOUR_PREDICTION_COLUMNS
    ),
    MatchRule((*ENCODED_RECORD_KEY, "evidence"), NEIGHBOUR_PREDICTION_COLUMNS),
    MatchRule((*ENCODED_TYPE_KEY, *EVIDENCE_POSITION_KEY)),
    MatchRule(("category_no", "loss_id", "evidence")),
    MatchRule(ENCODED_RECORD_KEY, NEIGHBOUR_PREDICTION_COLUMNS),
    MatchRule(ENCODED_RECORD_KEY),
)
GAP_MATCH_RULES = (
    MatchRule((*ENCODED_RECORD_KEY, *EVIDENCE_POSITION_KEY)),
    MatchRule((*ENCODED_TYPE_KEY, *EVIDENCE_POSITION_KEY), needs_telling_evidence=True),
    MatchRule(EVIDENCE_POSITION_KEY, needs_telling_evidence=True),
)


def assign_loss_uids(
    losses: DataFrame, proofs: DataFrame, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Return one row per record and snapshot, with the ``loss_uid`` of the physical loss first.

    The UID is a hash of the loss's first observation and is independent of row order, other lists
    and later snapshots. ``change`` compares a row with the loss's previous row and is the first
    that applies of: new, relisted, relinked, unchanged, renumbered, renamed (type name only) and
    moved. ``block_bits`` affects only the query plan; see :mod:`~lossledger.operators.neighbours`.
    """
    calendar = build_snapshot_calendar(losses)
    observations = _assign_span_uids(losses, proofs, calendar, block_bits).withColumn(
        "snapshot_no", explode(sequence("first", "last"))
    )
    change = when(col("snapshot_no") > col("first"), "unchanged").otherwise(
        col("change")
    )
    with_dates = index_by_snapshot_no(calendar, "as_of").join(observations, costly=True)
    return with_dates.select("loss_uid", *LOSS_ITEM.columns, change.alias("change"))


def summarise_loss_lifecycles(losses: DataFrame, proofs: DataFrame) -> DataFrame:
    """Return each physical loss's date range, latest state and whether it is still listed."""
    calendar = build_snapshot_calendar(losses)
    spans = _assign_span_uids(losses, proofs, calendar).withColumn(
        "snapshot_no", col("last")
    )
    with_end_dates = index_by_snapshot_no(calendar, "as_of", "next_as_of").join(
        spans, costly=True
    )
    return with_end_dates.groupBy("loss_uid", *LIST_KEY, "first_as_of").agg(
        F.max("as_of").alias("last_as_of"),
        *(max_by(name, "last").alias(name) for name in (*TYPE_KEY, "loss_id")),
        min_by("loss_type", "last").alias("first_loss_type"),
        max_by("loss_type", "last").alias("last_loss_type"),
        F.sum(col("last") - col("first") + 1).alias("n_snapshots"),
        count_if(~col("change").isin("new", "unchanged")).alias("n_edits"),
        bool_or(isnull("next_as_of")).alias("still_listed"),
    )


def _assign_span_uids(
    losses: DataFrame,
    proofs: DataFrame,
    calendar: Dimension,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Return each span with the ``change`` that started it and its loss's UID and ``first_as_of``.

    Each window partition holds the spans of one loss, at most one per date.
    """
    spans = build_record_spans(losses, proofs, calendar, block_bits)
    matches = _link_stints(loose_ends(spans), block_bits)
    origins = resolve_chains(matches.toDF("node", "successor")).select("node", "last")
    loss_window = Window.partitionBy("origin").orderBy("first")

    def is_unchanged(*columns: str) -> Column:
        return lag(struct(*columns)).over(loss_window) == struct(*columns)

    last_seen = lag("last").over(loss_window)
    change = (
        when(last_seen.isNull(), "new")
        .when(last_seen + 1 < col("first"), "relisted")
        .when(~is_unchanged("evidence"), "relinked")
        .when(is_unchanged(*ENCODED_RECORD_KEY), "unchanged")
        .when(is_unchanged(*ENCODED_TYPE_KEY), "renumbered")
        .when(is_unchanged("category_no", "loss_id"), "renamed")
        .otherwise("moved")
    )
    origin_cols = {
        "snapshot_no": "first",
        "first_type_no": "type_no",
        "first_loss_id": "loss_id",
    }
    linked_spans = (
        spans.rows.join(origins.toDF("stint", "origin"), "stint", "left")
        .withColumn("origin", coalesce("origin", "stint"))
        # Repartition first: the window's own shuffle would also carry every comparison struct.
        .repartition("origin")
        .select(
            *(
                "list_no",
                "type_no",
                "loss_id",
                "loss_type",
                "proof_id",
                "first",
                "last",
            ),
            *(
                first(source).over(loss_window).alias(name)
                for name, source in origin_cols.items()
            ),
            change.alias("change"),
        )
    )
    return _decode_surrogate_keys(materialise(linked_spans, "traced"), spans)


def _decode_surrogate_keys(linked_spans: DataFrame, spans: Stints) -> DataFrame:
    """Replace surrogate keys with names and dates, and hash each loss's first observation."""
    join_keys = ["list_no", "type_no", "first_type_no"]
    first_aliases = {
        name: f"first_{name}" for name in (*TYPE_KEY, "type_no", "loss_id")
    }
    first_names = spans.names.select(
        "list_no", "type_no", *TYPE_KEY
    ).withColumnsRenamed(first_aliases)
    names = (
        linked_spans.select(join_keys)
        .distinct()
        .join(spans.names, ["list_no", "type_no"])
        .join(first_names, ["list_no", "first_type_no"])
    )
    decoded = lookup(spans.calendar.join(linked_spans), names, join_keys)
    first_observation = struct(
        *(col(first_aliases.get(name, name)).alias(name) for name in OBSERVATION_KEY)
    )
    return decoded.sortWithinPartitions(
        "list_no", "first_type_no", "first_loss_id"
    ).select(
        md5(to_json(first_observation)).alias("loss_uid"),
        col("as_of").alias("first_as_of"),
        *STATE_COLUMNS,
        "first",
        "last",
        "change",
    )


def _link_stints(ends: DataFrame, block_bits: int) -> DataFrame:
    """Run all three matching stages and return the (``stint``, ``predecessor``) pairs."""
    evidence_matches = _match_endpoints(ends, EVIDENCE_MATCH_RULES)
    with_predictions = _add_neighbour_predictions(ends, evidence_matches, block_bits)
    unmatched = materialise(
        _get_unmatched_endpoints(with_predictions, evidence_matches), "loose-ends"
    )
    neighbour_matches = _match_endpoints(unmatched, NEIGHBOUR_MATCH_RULES)
    unmatched = materialise(
        _get_unmatched_endpoints(
            unmatched.drop(*NEIGHBOUR_PREDICTION_COLUMNS), neighbour_matches
        ),
        "loose-ends",
    )
    gap_matches = _match_endpoints(unmatched, GAP_MATCH_RULES, across_gaps=True)
    return union_by_name([evidence_matches, neighbour_matches, gap_matches])


def _match_endpoints(
    ends: DataFrame, rules: Sequence[MatchRule], across_gaps: bool = False
) -> DataFrame:
    """Match span starts to stops one-to-one, using the highest-confidence rule that applies.

    Endpoints are counted per key and snapshot, so a window partition holds one row per date. Each
    endpoint is shuffled once to every task its rules hash to, and its match keys are exploded only
    after the shuffle.
    """

    def unique_span_id(side: Column) -> Column:
        return when(count_if(side) == 1, F.min(when(side, col("stint"))))

    def get_task_id(partition_hash: Column) -> Column:
        return when(
            partition_hash.isNotNull(),
            pmod(F.hash(*scope, partition_hash), lit(n_tasks)),
        )

    ranks, keys = zip(
        *((rank, key) for rank, rule in enumerate(rules) for key in rule.values())
    )
    scope = ["list_no"] if across_gaps else ["list_no", "snapshot_no"]
    sizes = ends.groupBy(*scope, "category_no").agg(
        (count("*") * len(keys)).alias("n_keys")
    )
    n_keys, max_category_keys = (
        n or 0 for n in sizes.agg(F.sum("n_keys"), F.max("n_keys")).first()
    )
    n_tasks = tasks_for(ends.sparkSession, n_keys)
    skewed = max_category_keys > MAX_ROWS_PER_TASK
    tasks = [
        get_task_id(rules[rank].venue(key, skewed)) for rank, key in zip(ranks, keys)
    ]
    local_keys = [when(task == col("task"), key) for task, key in zip(tasks, keys)]
    candidates = (
        ends.withColumn("task", explode(array_distinct(array(*tasks))))
        .where(isnotnull("task"))
        .repartitionById(n_tasks, "task")
        .select("*", posexplode(array(*local_keys)).alias("key_no", "key"))
        .where(isnotnull("key"))
        .groupBy("task", "list_no", "key_no", "key", "snapshot_no")
        .agg(
            unique_span_id(col("starts")).alias("stint"),
            unique_span_id(~col("starts")).alias("predecessor"),
        )
    )
    if across_gaps:
        key_window = Window.partitionBy("list_no", "key_no", "key", "task").orderBy(
            "snapshot_no"
        )
        candidates = candidates.withColumn(
            "predecessor", lag("predecessor").over(key_window)
        )

    # Prefer the earliest start so that later snapshots cannot change an existing match.
    rank = (
        col("snapshot_no").cast("bigint") * len(rules) + lit(list(ranks))[col("key_no")]
    )
    grouped_pairs = candidates.dropna(subset=["stint", "predecessor"]).groupBy(
        "task", "stint", "predecessor"
    )
    pairs = grouped_pairs.agg(F.min(rank).alias("rank"))
    matches = _select_best_matches(
        _select_best_matches(pairs, "predecessor", "stint"), "stint", "predecessor"
    )
    return materialise(matches.select("stint", "predecessor"), "matches")


def _select_best_matches(pairs: DataFrame, side: str, partner: str) -> DataFrame:
    """Return the ``partner`` with the minimum rank for each ``side``, dropping ties.

    Each side has at most one pair per rule and prediction, so the raw pairs are smaller to shuffle
    than their partial aggregates.
    """
    lowest, highest = (
        min_by(partner, struct("rank", sign * col(partner))) for sign in (1, -1)
    )
    best = when(lowest == highest, lowest).alias(partner)
    return (
        pairs.repartition(side)
        .groupBy(side)
        .agg(best, F.min("rank").alias("rank"))
        .dropna()
    )


def _get_unmatched_endpoints(ends: DataFrame, matches: DataFrame) -> DataFrame:
    both_ends = stack(lit(2), "stint", lit(True), "predecessor", lit(False))
    # Span IDs are dense, so the bitmap of matched endpoints is small enough to broadcast.
    matched_bitmap = pack(
        matches.select(both_ends.alias("stint", "starts")), ["starts"], "stint"
    )
    return (
        with_membership(ends, "stint", matched_bitmap).where("not found").drop("found")
    )


def _add_neighbour_predictions(
    ends: DataFrame, matches: DataFrame, block_bits: int
) -> DataFrame:
    """Predict each stop's next type and number from the shift of its nearest matched neighbours.

    ``as_above`` uses the lower-numbered neighbour and ``as_below`` the higher-numbered one. With no
    lower neighbour, ``as_above`` is the current type and number; with no higher neighbour,
    ``as_below`` equals ``as_above``. Starts are never shifted.
    """
    loss_id = col("loss_id").cast("bigint")

    def shift_to(target: Column) -> Column:
        return target.withField("by", target["loss_id"] - loss_id)

    def predict_key(*shift_cols: str) -> Column:
        shift = coalesce(*shift_cols, shift_to(struct(*ENCODED_RECORD_KEY)))
        return shift.withField("loss_id", loss_id + shift["by"])

    starts = ends.where("starts")
    successors = matches.join(starts, "stint").select(
        "predecessor", struct(*ENCODED_RECORD_KEY)
    )
    stops = ends.where("not starts").join(
        successors.toDF("stint", "shift"), "stint", "left"
    )
    stops = materialise(stops.withColumn("shift", shift_to(col("shift"))), "stops")
    group_keys = ["list_no", "type_no", "snapshot_no"]
    with_shifts = with_nearest_values(stops, group_keys, "loss_id", "shift", block_bits)
    predictions = [
        starts.withColumns(dict.fromkeys(NEIGHBOUR_PREDICTION_COLUMNS, predict_key())),
        with_shifts.withColumns(
            {
                "as_above": predict_key("lower"),
                "as_below": predict_key("higher", "lower"),
            }
        ),
    ]
    return union_by_name(predictions).select(
        *ends.columns, *NEIGHBOUR_PREDICTION_COLUMNS
    )


def track_renumbered_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a stable ID to each physical loss across all stored snapshots."""
    losses = read_table(spark, data_dir, LOSS_ITEM)
    return assign_loss_uids(losses, read_table(spark, data_dir, PROOFS))


def physical_loss_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each physical loss once regardless of renumbering, including withdrawn losses."""
    losses = read_table(spark, data_dir, LOSS_ITEM)
    return summarise_loss_lifecycles(losses, read_table(spark, data_dir, PROOFS))
