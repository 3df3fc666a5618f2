"""Remove lines shared by many documents, using an index that supports inserts and deletes.

A line's *key* is the line with ASCII whitespace trimmed and A-Z lowercased; blank lines have no
key. Keys are compared by their 128-bit hashes. The index has three components:

- exact reference counts (documents per key), stored as one table of deltas per batch;
- the *frequent* keys, whose count has reached the threshold;
- one cuckoo filter per shard of those keys. A key is inserted when it becomes frequent and deleted
  when it falls below the threshold, so deleting documents fully undoes their insertion.

Lines are probed against the filters without shuffling the texts. Only the candidates are looked up
in the exact table, so a false positive never removes a line.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    conv,
    explode,
    length,
    lit,
    sequence,
    size,
    split,
    substring,
    transform,
    when,
)

from lossledger.filesystem import HadoopPath
from lossledger.llm.cuckoo import CuckooFilter
from lossledger.llm.documents import (
    DOCUMENT_KEY,
    join_findings,
    packed,
    prepare_texts_for_arrow,
)
from lossledger.llm.words import slice_text_batches, encode_utf8
from lossledger.operators.joins import lookup
from lossledger.scratch import materialise, save

TABLES = {
    "members": "doc_id bigint, text_hash bigint, change bigint",
    "counts": "key binary, change bigint",
    "frequent": "key binary",
    "filters": "shard bigint, buckets binary",
}

# Maximum total size of the filters sent to tasks. Lines in shards whose filters do not fit are
# looked up directly in the exact table.
MAX_SHIPPED_FILTER_BYTES = 2**26


@dataclass(frozen=True)
class IndexSettings:
    """Index configuration. ``n_shards`` doubles when shards average over ``keys_per_shard`` frequent keys."""

    min_documents: int = 10
    keys_per_shard: int = 250_000
    n_shards: int = 16


@dataclass(frozen=True)
class LineIndex:
    """An immutable index of document lines. Updates return a new index and leave this one valid.

    ``parts`` maps each of the ``TABLES`` to its Parquet folders, which live in the session's
    checkpoint folder until the index is saved. Duplicate documents are counted once.
    """

    spark: SparkSession
    settings: IndexSettings = IndexSettings()
    parts: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LineIndex:
        settings = json.loads((HadoopPath(spark, folder) / "settings.json").read_text())
        parts = {name: (f"{folder}/{name}",) for name in TABLES}
        return cls(spark, IndexSettings(**settings), parts)

    def save(self, folder: str) -> LineIndex:
        """Write the index to a new folder, compacting the deltas of all batches."""
        for name in TABLES:
            table = self._table(name)
            (_sum_changes(table) if "change" in table.columns else table).write.parquet(
                f"{folder}/{name}"
            )
        settings = json.dumps(asdict(self.settings))
        (HadoopPath(self.spark, folder) / "settings.json").create_text(settings)
        return LineIndex.load(self.spark, folder)

    def insert(self, docs: DataFrame) -> LineIndex:
        """Add documents, skipping any that are already indexed."""
        batch = _extract_document_keys(docs)
        if self.parts:
            batch = lookup(batch, self._members_among(batch), DOCUMENT_KEY, "left_anti")
        return self._changed(batch, 1)

    def delete(self, docs: DataFrame) -> LineIndex:
        """Remove documents, matching on id and originally inserted text. Unmatched rows are ignored."""
        batch = _extract_document_keys(docs)
        return self._changed(
            lookup(batch, self._members_among(batch), DOCUMENT_KEY, "left_semi"), -1
        )

    def reference_counts(self) -> DataFrame:
        """Return each ``key`` with ``n_documents``, the number of documents containing it."""
        return _sum_changes(self._table("counts")).toDF("key", "n_documents")

    def strip(self, docs: DataFrame) -> DataFrame:
        """Return all rows with frequent lines removed from ``text``. Null texts stay null."""
        cleaned_text = when(col("row.text").isNotNull(), col("kept"))
        stripped = self._stripped(docs).select(
            col("row").withField("text", cleaned_text).alias("row")
        )
        return stripped.select("row.*")

    def report(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_lines``, ``n_dropped`` and the remaining ``text`` for every row.

        A null or empty text counts as one empty line.
        """
        cleaned_text = col("kept").alias("text")
        return self._stripped(docs).select(
            "doc_id", "n_lines", "n_dropped", cleaned_text
        )

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(*self.parts.get(name, ()))

    def _members_among(self, batch: DataFrame) -> DataFrame:
        changes = lookup(
            self._table("members"),
            batch.select(*DOCUMENT_KEY),
            DOCUMENT_KEY,
            "left_semi",
        )
        return _sum_changes(changes).select(*DOCUMENT_KEY)

    def _changed(self, batch: DataFrame, sign: int) -> LineIndex:
        """Apply ``batch`` as inserts (``sign`` 1) or deletes (-1), then update the frequent keys."""
        change = lit(sign).cast("bigint").alias("change")
        members = save(batch.select(*DOCUMENT_KEY, change), "line_members")
        counts = save(
            _sum_changes(batch.select(explode("keys").alias("key"), change)),
            "line_counts",
        )

        history = counts.rows.withColumn("before", lit(0).cast("bigint"))
        if self.parts:
            prior_counts = lookup(
                self._table("counts"), counts.rows.select("key"), ["key"], "left_semi"
            )
            history = history.union(prior_counts.withColumn("before", col("change")))
            history = (
                history.groupBy("key").sum("change", "before").toDF(*history.columns)
            )
        was_frequent, is_frequent = (
            col(name) >= self.settings.min_documents for name in ("before", "change")
        )
        changed_keys = history.where(was_frequent != is_frequent).select("key", change)

        existing_keys = self._table("frequent").withColumn("change", lit(0))
        keys = (
            existing_keys.union(changed_keys)
            .groupBy("key")
            .agg(F.sum("change").alias("change"))
        )
        return self._with_frequent(
            materialise(keys, "line_keys"), members.path, counts.path
        )

    def _with_frequent(self, keys: DataFrame, members: str, counts: str) -> LineIndex:
        """Return a new index with updated frequent keys and filters.

        In ``keys``, ``change`` is 1 for newly frequent, 0 for still frequent and -1 for no longer frequent.
        """
        frequent = save(keys.where("change >= 0").select("key"), "frequent_lines")
        n_shards = self.settings.n_shards
        filters = self._table("filters")
        while frequent.n_rows > n_shards * self.settings.keys_per_shard:
            n_shards, filters = 2 * n_shards, filters.limit(0)

        shard = conv(F.hex(substring("key", 13, 4)), 16, 10).cast("bigint") % n_shards
        shards = (
            keys.withColumn("shard", shard)
            .groupBy("shard")
            .cogroup(filters.groupBy("shard"))
        )
        updated_filters = save(
            shards.applyInArrow(_update_filter, TABLES["filters"]), "line_filters"
        )
        parts = {
            "members": (*self.parts.get("members", ()), members),
            "counts": (*self.parts.get("counts", ()), counts),
            "frequent": (frequent.path,),
            "filters": (updated_filters.path,),
        }
        return LineIndex(self.spark, replace(self.settings, n_shards=n_shards), parts)

    def _shipped_filters(self) -> dict[int, bytes]:
        filters = self._table("filters")
        max_filter_bytes = filters.agg(F.max(length("buckets"))).first()[0] or 1
        return dict(
            filters.where(
                col("shard") < MAX_SHIPPED_FILTER_BYTES // max_filter_bytes
            ).collect()
        )

    def _stripped(self, docs: DataFrame) -> DataFrame:
        probe = partial(
            _find_candidate_lines, self._shipped_filters(), self.settings.n_shards
        )
        candidates = prepare_texts_for_arrow(docs).mapInArrow(
            probe, "doc_id bigint, text_hash bigint, line int, key binary"
        )
        frequent_lines = lookup(
            candidates, self._table("frequent"), ["key"], "left_semi", costly=True
        )
        lines_to_drop = frequent_lines.groupBy(*DOCUMENT_KEY).agg(
            collect_set("line").alias("dropped")
        )

        annotated = join_findings(packed(docs), lines_to_drop, "left").withColumns(
            {
                "lines": split(coalesce("row.text", lit("")), "\n"),
                "dropped": coalesce("dropped", array()),
            }
        )
        retained_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
        return annotated.select(
            "doc_id",
            "row",
            size("lines").cast("bigint").alias("n_lines"),
            size("dropped").cast("bigint").alias("n_dropped"),
            array_join(
                transform(retained_indices, lambda i: col("lines")[i]), "\n"
            ).alias("kept"),
        )


def drop_frequent_lines(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """Return all rows, removing lines whose key appears in at least ``min_documents`` documents."""
    return (
        LineIndex(docs.sparkSession, IndexSettings(min_documents))
        .insert(docs)
        .strip(docs)
    )


def _sum_changes(changes: DataFrame) -> DataFrame:
    """Sum ``change`` grouped by all other columns, dropping groups that net to zero."""
    net_changes = changes.groupBy(*changes.drop("change").columns).agg(
        F.sum("change").alias("change")
    )
    return net_changes.where("change != 0")


def _line_keys(text: bytes) -> dict[int, bytes]:
    """Map the line number of each non-blank line to its hashed key."""
    stripped = map(bytes.strip, text.lower().split(b"\n"))
    return {
        line_number: xxhash.xxh3_128_digest(key)
        for line_number, key in enumerate(stripped)
        if key
    }


def _extract_document_keys(docs: DataFrame) -> DataFrame:
    def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            keys = [
                set(_line_keys(text).values()) for text in encode_utf8(batch["text"])
            ]
            column = pa.array(keys, pa.list_(pa.binary()))
            yield batch.select(DOCUMENT_KEY).append_column("keys", column)

    schema = "doc_id bigint, text_hash bigint, keys array<binary>"
    docs_with_keys = prepare_texts_for_arrow(docs).mapInArrow(extract_keys, schema)
    return materialise(docs_with_keys.dropDuplicates(DOCUMENT_KEY), "document_lines")


def _key_fields(keys: Sequence[bytes]) -> np.ndarray:
    """Split each key into disjoint byte ranges for the filter hash and the shard assignment."""
    return np.frombuffer(
        b"".join(keys), [("place", "<u8"), ("unused", "<u4"), ("shard", ">u4")]
    )


def _update_filter(keys: pa.Table, stored: pa.Table) -> pa.Table:
    """Apply a shard's changes to its filter, rebuilding it only if it is missing or overflows."""
    hashes = _key_fields(keys["key"].to_pylist())["place"]
    changes = keys["change"].to_numpy()
    shard_filter = None
    if stored.num_rows:
        shard_filter = CuckooFilter.from_bytes(stored["buckets"][0].as_py())
        shard_filter.delete(hashes[changes < 0])
    if shard_filter is None or not shard_filter.insert(hashes[changes > 0]):
        shard_filter = CuckooFilter.holding(hashes[changes >= 0])
    shard = (stored if stored.num_rows else keys)["shard"][:1]
    return pa.table({"shard": shard, "buckets": [shard_filter.to_bytes()]})


def _find_candidate_lines(
    shipped: Mapping[int, bytes], n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the lines that match their shard's filter or whose shard has no filter in ``shipped``."""
    filters = {shard: CuckooFilter.from_bytes(data) for shard, data in shipped.items()}
    for batch in slice_text_batches(batches):
        lines = [_line_keys(text) for text in encode_utf8(batch["text"])]
        keys = [key for doc_lines in lines for key in doc_lines.values()]
        fields = _key_fields(keys)
        is_candidate = np.ones(len(keys), bool)
        shards = fields["shard"] % n_shards
        for shard, shard_filter in filters.items():
            in_shard = shards == shard
            is_candidate[in_shard] = shard_filter.contains(fields["place"][in_shard])

        rows = batch.select(DOCUMENT_KEY).take(
            np.repeat(np.arange(len(lines)), list(map(len, lines)))
        )
        rows = rows.append_column(
            "line", pa.array(chain.from_iterable(lines), pa.int32())
        )
        yield rows.append_column("key", pa.array(keys, pa.binary())).filter(
            is_candidate
        )
