"""Identify the language of texts with a byte-level convolutional network.

The network is trained on a bounded sample of labelled rows. Inference runs over all windows of
each text in a single pass without a shuffle, using only the lowercased text as input.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    substring,
    xxhash64,
)

from lossledger.llm.byte_cnn import ByteCNN, Windows
from lossledger.llm.documents import limit_arrow_batches
from lossledger.llm.words import encode_lowercase_utf8, slice_text_batches
from lossledger.operators.joins import lookup

UNDETERMINED = "und"
LETTER = r"\p{L}"

# Length of the excerpt taken from each training text, starting at a random offset.
EXCERPT_CHARACTERS = 500


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier and its class labels. Without a network, every text is undetermined."""

    languages: tuple[str, ...]
    network: ByteCNN | None

    def predict(self, text: Column) -> Column:
        """Return a struct of the most likely language ``lang_pred`` and its probability ``score``.

        Texts that are null or have no letters get ``und`` with score 0. Ties go to the first label.
        """

        @arrow_udf("lang_pred string, score double")
        def predict_udf(texts: pa.Array) -> pa.Array:
            batches = slice_text_batches([pa.record_batch({"text": texts})])
            return pa.concat_arrays([self._predict(batch["text"]) for batch in batches])

        # Mark the UDF nondeterministic so Spark does not rerun it for a filter on its result.
        return predict_udf.asNondeterministic()(make_valid_utf8(text))

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.network is not None:
            has_letter = pc.match_substring_regex(texts, LETTER).fill_null(False)
            probabilities = self.network.classify(
                encode_lowercase_utf8(texts.filter(has_letter))
            )
            mask = has_letter.to_numpy(zero_copy_only=False)
            labels[mask] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[mask] = probabilities.max(axis=1)
        # Round the scores, since their last digits depend on how the windows were batched.
        columns = [pa.array(labels, pa.string()), pa.array(scores.round(4))]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def train_language_model(
    labelled_docs: DataFrame, max_rows: int = 8000, seed: int = 0
) -> LanguageModel:
    """Train on ``text`` and ``lang`` from a language-balanced sample of up to ``max_rows`` rows.

    Rows with no label or no letters are ignored. Sampling depends only on row content, so the
    same rows produce the same model regardless of order.
    """
    labelled_docs = labelled_docs.select("text", "lang").where(col("lang").isNotNull())
    with_counts = lookup(labelled_docs, labelled_docs.groupBy("lang").count(), ["lang"])
    sample_hash = pmod(xxhash64("text", lit(seed)), 2**40)
    n_offsets = greatest(length("text") - EXCERPT_CHARACTERS + 1, lit(1))
    excerpt = substring(
        "text", (sample_hash % n_offsets + 1).cast("int"), EXCERPT_CHARACTERS
    )
    sample = (
        # Scale by the class count so each language has about one row per unit of priority.
        with_counts.withColumn("priority", sample_hash / 2**40 * col("count"))
        .where((col("priority") <= max_rows) & col("text").rlike(LETTER))
        .select("priority", "lang", make_valid_utf8(excerpt).alias("text"))
        .distinct()
        .orderBy("priority", "lang", "text")
        .limit(max_rows)
        .toArrow()
    )
    if not sample.num_rows:
        return LanguageModel((), None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows = Windows.of(encode_lowercase_utf8(sample["text"]))
    network = ByteCNN.train(windows.data, labels[windows.owners], seed)
    return LanguageModel(tuple(languages), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` per row; see :meth:`LanguageModel.predict`."""
    limit_arrow_batches(docs.sparkSession)
    predictions = docs.select("doc_id", model.predict(col("text")).alias("prediction"))
    return predictions.select("doc_id", "prediction.*")


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep the rows classified as one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Texts that are null or have no letters
    are always dropped. An untrained model keeps all other rows.
    """
    if model.network is None:
        return docs.where(col("text").rlike(LETTER))
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    limit_arrow_batches(docs.sparkSession)
    predictions = docs.select(
        struct("*").alias("row"), model.predict(col("text")).alias("guess")
    )
    is_accepted = col("guess.lang_pred").isin(sorted(allowed_languages)) & (
        col("guess.score") >= min_score
    )
    return predictions.where(is_accepted).select("row.*")
