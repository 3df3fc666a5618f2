"""Small synthetic corpora, including edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that collide with the operators' intermediate columns.
CLASHING_COLUMNS = (
    "row",
    "text_hash",
    "size",
    "count",
    "copies",
    "kept",
    "lines",
    "score",
    "key",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n ",
    "\n",
    "one",
    "\x00",
    "a b   \U0001f600 İß",
    "x" * 70_000,
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_random_words(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghiklmnoprstué"
) -> list[str]:
    """Generate random words; two generated texts are very unlikely to share a 5-gram."""
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n_words)
    ]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions or deletions."""
    edited = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + 1] = rng.choice(
            [
                generate_random_words(rng, 1),
                [edited[pos], *generate_random_words(rng, 1)],
                [],
            ]
        )
    return edited


def with_edge_case_rows(texts: Sequence[str]) -> list[tuple[int | None, str | None]]:
    """Assign IDs to the texts and add edge-case texts, a duplicate row, a duplicate ID and null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS], -2))
    return [
        *rows,
        rows[0],
        (rows[1][0], "a second text"),
        (None, texts[2]),
        (None, None),
    ]


def create_docs_df(
    spark: SparkSession,
    rows: Sequence[tuple],
    *extra_columns: str,
    id_name: str = "doc_id",
) -> DataFrame:
    """Create a three-partition DataFrame with ID and text columns, plus string ``extra_columns``."""
    schema = pa.schema(
        [
            (id_name, pa.int64()),
            *((name, pa.string()) for name in ("text", *extra_columns)),
        ]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def add_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit(name) for name in CLASHING_COLUMNS})
