"""Monitoring tables that are updated incrementally as snapshot rows arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    lpad,
    regexp_replace,
    replace,
    struct,
    trim,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from lossledger.functions.dates import to_utc_date
from lossledger.functions.headings import extract_counters
from lossledger.functions.text import is_blank
from lossledger.operators.joins import Dimension
from lossledger.operators.metadata import Rule, resolve_filename_metadata
from lossledger.plans.intake.parsing import explode_items, trim_raw_columns
from lossledger.schema import (
    CATEGORY_KEY,
    COUNTERS,
    LIST_KEY,
    PROOFS,
    RECORD_KEY,
    SNAPSHOT_KEY,
    TYPE_KEY,
    TableSpec,
    text_columns,
)
from lossledger.scratch import materialise
from lossledger.sources.delivery import receive_delivery
from lossledger.sources.store import Store
from lossledger.sources.tables import read_rules, read_table, create_working_store
from lossledger.streaming.feed import ParquetFeed
from lossledger.streaming.running import IncrementalAggregateTable

WINDOW_LENGTH = "24 hours"
WINDOW_SLIDE = "6 hours"

_WINDOW_COUNTS = ("n_rows", "n_refused", "n_late", "n_without_proof")
_RECENCY_COLUMNS = {
    "as_of": "string",
    "arrived_at": "timestamp",
    "file_path": "string",
    "line_no": "bigint",
}


def _first_arrival_aggs() -> dict[str, Column]:
    first = F.min(struct("first_arrived_at", "first_file"))
    return {
        "first_arrived_at": first["first_arrived_at"],
        "first_file": first["first_file"],
        "n_rows": F.sum("n_rows"),
    }


def _latest_summary_aggs() -> dict[str, Column]:
    latest = F.max(struct(*_RECENCY_COLUMNS, *COUNTERS))
    return {name: latest[name] for name in (*_RECENCY_COLUMNS, *COUNTERS)}


def _first_and_last_observation_aggs() -> dict[str, Column]:
    first = F.min(struct("first_as_of", "first_loss_type"))
    last = F.min(
        struct(-_date_to_int(col("last_as_of")), "last_as_of", "last_loss_type")
    )
    # An unrevised partial aggregate has a single loss type, so comparing first_loss_type is enough.
    loss_types_differ = F.min("first_loss_type") != F.max("first_loss_type")
    return {
        "first_as_of": first["first_as_of"],
        "last_as_of": last["last_as_of"],
        "first_loss_type": first["first_loss_type"],
        "last_loss_type": last["last_loss_type"],
        "n_sightings": F.sum("n_sightings"),
        "revised": bool_or("revised") | loss_types_differ,
    }


def _date_to_int(as_of: Column) -> Column:
    """Convert ``2024-02-30`` to 20240230, preserving sort order. All accepted files use this format."""
    return replace(as_of, lit("-")).cast("int")


def _int_to_date_string(date_int: Column) -> Column:
    return regexp_replace(
        lpad(date_int.cast("string"), 8, "0"), "(....)(..)(..)", "$1-$2-$3"
    )


NEW_PROOFS = IncrementalAggregateTable(
    TableSpec(
        "new_proofs",
        {
            "proof": "string",
            "first_arrived_at": "timestamp",
            "first_file": "string",
            "n_rows": "bigint",
        },
    ),
    ("proof",),
    _first_arrival_aggs,
)
LATEST_SUMMARY = IncrementalAggregateTable(
    TableSpec(
        "latest_summary",
        {
            **text_columns(*CATEGORY_KEY),
            **_RECENCY_COLUMNS,
            **dict.fromkeys(COUNTERS, "int"),
        },
    ),
    CATEGORY_KEY,
    _latest_summary_aggs,
)
ARRIVAL_WINDOWS = IncrementalAggregateTable(
    TableSpec(
        "arrival_windows",
        {
            "window_start": "timestamp",
            "conflict": "string",
            **dict.fromkeys(_WINDOW_COUNTS, "bigint"),
        },
    ),
    ("window_start", "conflict"),
    lambda: {name: F.sum(name) for name in _WINDOW_COUNTS},
)
TRACKED_RECORDS = IncrementalAggregateTable(
    TableSpec(
        "tracked_records",
        {
            **text_columns(*LIST_KEY, *TYPE_KEY),
            "loss_id": "int",
            **text_columns(
                "first_as_of", "last_as_of", "first_loss_type", "last_loss_type"
            ),
            "n_sightings": "bigint",
            "revised": "boolean",
        },
    ),
    RECORD_KEY,
    _first_and_last_observation_aggs,
)


def start_new_proofs(
    feed: ParquetFeed, store: Store, known_proofs: DataFrame
) -> StreamingQuery:
    """Maintain ``new_proofs``: the first arrival and row count of each URL not in ``known_proofs``."""

    def extract_new_proofs(batch_df: DataFrame) -> DataFrame:
        citations = batch_df.where(isnotnull("loss_proof")).select(
            trim("loss_proof").alias("proof"),
            col("arrived_at").alias("first_arrived_at"),
            col("file_path").alias("first_file"),
            lit(1).alias("n_rows"),
        )
        return proofs_dim.join(citations, "left_anti")

    proofs_dim = Dimension.computed(known_proofs.select("proof").distinct(), ["proof"])
    return NEW_PROOFS.follow(
        feed, store, ["file_path", "arrived_at", "loss_proof"], extract_new_proofs
    )


def start_latest_summary(
    feed: ParquetFeed, store: Store, rules: Sequence[Rule]
) -> StreamingQuery:
    """Maintain ``latest_summary``: the counters from each category's latest row.

    Rows are ordered by ``as_of`` first, so a late file with an older date never overwrites newer counters.
    """

    def extract_summaries(batch_df: DataFrame) -> DataFrame:
        group_keys = ["file_path", "arrived_at", "category_name", "category_summary"]
        headings = trim_raw_columns(
            batch_df.groupBy(*group_keys).agg(F.max("line_no").alias("line_no"))
        )
        delivery = receive_delivery(
            store.spark, materialise(headings, "headings"), rules, required=()
        )
        enriched_df = delivery.stamp(delivery.rows, SNAPSHOT_KEY)
        return enriched_df.select(
            *CATEGORY_KEY, *_RECENCY_COLUMNS, *extract_counters(col("category_summary"))
        )

    columns = [
        "file_path",
        "line_no",
        "arrived_at",
        "category_name",
        "category_summary",
    ]
    return LATEST_SUMMARY.follow(feed, store, columns, extract_summaries)


def start_arrival_windows(
    feed: ParquetFeed, store: Store, rules: Sequence[Rule]
) -> StreamingQuery:
    """Maintain ``arrival_windows``: total, rejected, late and missing-proof row counts per conflict.

    Rows are pre-aggregated by file and arrival time before resolving filenames and expanding windows.
    """

    def compute_window_counts(batch_df: DataFrame) -> DataFrame:
        arrivals = batch_df.groupBy("file_path", "arrived_at").agg(
            count("*").alias("n_rows"),
            count_if(is_blank(col("loss_proof"))).alias("n_without_proof"),
        )
        is_refused = isnotnull("problem")
        is_late = ~is_refused & (
            col("as_of") < to_utc_date(col("arrived_at")).cast("string")
        )
        return resolve_filename_metadata(arrivals, rules).select(
            window("arrived_at", WINDOW_LENGTH, WINDOW_SLIDE)["start"].alias(
                "window_start"
            ),
            "conflict",
            "n_rows",
            when(is_refused, col("n_rows")).otherwise(0).alias("n_refused"),
            when(is_late, col("n_rows")).otherwise(0).alias("n_late"),
            "n_without_proof",
        )

    columns = ["file_path", "arrived_at", "loss_proof"]
    return ARRIVAL_WINDOWS.follow(feed, store, columns, compute_window_counts)


def start_record_tracker(
    feed: ParquetFeed, store: Store, rules: Sequence[Rule]
) -> StreamingQuery:
    """Maintain ``tracked_records``: each record's first and last observation and a revision flag.

    A line repeats in nearly every snapshot of its list, so identical lines are aggregated before
    parsing. Encoding dates as integers lets Spark use a hash aggregation.
    """

    def extract_observations(batch_df: DataFrame) -> DataFrame:
        enriched_df = receive_delivery(store.spark, batch_df, rules, required=()).stamp(
            batch_df, SNAPSHOT_KEY
        )
        date_int = _date_to_int(col("as_of"))
        lines = enriched_df.groupBy(*LIST_KEY, *TYPE_KEY, "loss_item").agg(
            _int_to_date_string(F.min(date_int)).alias("first_as_of"),
            _int_to_date_string(F.max(date_int)).alias("last_as_of"),
            count("*").alias("n_sightings"),
        )
        loss_type = col("loss_type")
        items = explode_items(trim_raw_columns(lines)).withColumns(
            {
                "first_loss_type": loss_type,
                "last_loss_type": loss_type,
                "revised": lit(False),
            }
        )
        return items.drop("loss_type")

    return TRACKED_RECORDS.follow(
        feed, store, ["file_path", *TYPE_KEY, "loss_item"], extract_observations
    )


def stream_new_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally track the proof URLs that are not yet in the store."""
    feed = ParquetFeed.of_data_folder(data_dir)
    store = create_working_store(spark, data_dir)
    start_new_proofs(
        feed, store, read_table(spark, data_dir, PROOFS)
    ).awaitTermination()
    return NEW_PROOFS.read(store)


def stream_latest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each category's latest counters without letting late-arriving files overwrite them."""
    feed = ParquetFeed.of_data_folder(data_dir)
    store = create_working_store(spark, data_dir)
    start_latest_summary(feed, store, read_rules(spark, data_dir)).awaitTermination()
    return LATEST_SUMMARY.read(store).select(*CATEGORY_KEY, "as_of", *COUNTERS)


def stream_arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the feed per conflict in 24-hour windows that slide every six hours."""
    feed = ParquetFeed.of_data_folder(data_dir)
    store = create_working_store(spark, data_dir)
    start_arrival_windows(feed, store, read_rules(spark, data_dir)).awaitTermination()
    return ARRIVAL_WINDOWS.read(store)


def stream_record_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each loss was first and last listed, and whether its loss type was revised."""
    feed = ParquetFeed.of_data_folder(data_dir)
    store = create_working_store(spark, data_dir)
    start_record_tracker(feed, store, read_rules(spark, data_dir)).awaitTermination()
    return TRACKED_RECORDS.read(store)
