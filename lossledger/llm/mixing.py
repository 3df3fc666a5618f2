"""Mix sources to target weights by repeating and sampling their documents.

1. A word budget is allocated across sources by weight. Each target is capped at ``max_copies``
   times the source's size, and the excess is redistributed to the other sources.
2. Each source's target is allocated across its documents in the same way, by size and length
   preference, giving each an expected number of copies. The integer part is always included.
3. The fractional parts are inclusion probabilities for Pareto order sampling (Rosén, 1997).
   Documents are ranked by their random odds divided by their inclusion odds, and selected in that
   order. The sample size is fixed in words, so a source misses its target by at most half a document.

Only ids and sizes are shuffled, and no task ranks an entire source. The result is a few sampling
rates and one cutoff rank per source, so each row's copy count is computed without shuffling texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    floor,
    inline,
    isnull,
    least,
    lit,
    log2,
    nullif,
    pmod,
    regexp_count,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from lossledger.llm.documents import (
    DOCUMENT_KEY,
    join_findings,
    select_with_document_key,
    packed,
)
from lossledger.llm.expressions import WORD_PATTERN, text_or_empty
from lossledger.operators.joins import Dimension, null_safe_join, lookup
from lossledger.operators.numbering import assign_ids
from lossledger.scratch import materialise, save

# Documents of similar size share a sampling rate, so a source has at most a few dozen rates.
CLASSES_PER_DOUBLING = 4

_SAMPLING_KEY = (*DOCUMENT_KEY, "source")
_SIZE_CLASS_KEY = ("source", "size_class")
_EMPTY_SIZE_CLASS = -1


@dataclass(frozen=True)
class Mixture:
    """Configuration for a data mixture.

    ``weights`` has ``source`` and ``weight`` columns. A null source is treated like any other.
    Sources without a positive weight are excluded, and duplicate entries are summed. The word budget
    is ``budget_share`` times the input word count, subject to ``max_copies``. Within a source, a
    document's expected copy count is proportional to its size raised to ``length_preference``.
    """

    weights: DataFrame
    budget_share: float = 1.0
    max_copies: int = 2
    length_preference: float = 0.0
    seed: int = 0


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the weights in ``pattern`` round-robin to sources sorted by code point, nulls last."""
    sources = docs.select(isnull("source").alias("is_null"), "source").distinct()
    numbered = assign_ids(sources, ["is_null", "source"], "number", after=-1)
    weight = lit([float(w) for w in pattern])[
        (col("number") % len(pattern)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def plan_mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per row.

    Sizes are word counts, and texts with no words are never selected. Duplicate rows of a document
    within a source get the same copy count. Random odds are derived from a hash of the document and
    the seed, so sampling is deterministic across reruns and task retries.
    """
    sizes = _sizes(docs)
    with_quotas = lookup(sizes, _compute_quotas(sizes, mixture), _SIZE_CLASS_KEY)
    copies = _copies(mixture.seed).alias("copies")
    return with_quotas.select(
        "doc_id", "source", "size", "source_size", "target", copies
    )


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Replicate each row according to its copy count from :func:`plan_mix`."""
    packed_docs = packed(docs, "source", _size_class(_word_count()))
    with_quotas = join_findings(
        packed_docs, _compute_quotas(_sizes(docs), mixture), keys=_SIZE_CLASS_KEY
    )
    return with_quotas.select(inline(array_repeat("row", _copies(mixture.seed))))


def _word_count() -> Column:
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")


def _size_class(size: Column) -> Column:
    """Bucket sizes on a log scale. Texts with no words get a separate class below all others."""
    nearest_class = floor(CLASSES_PER_DOUBLING * log2(size) + 0.5)
    return coalesce(nearest_class, lit(_EMPTY_SIZE_CLASS)).alias("size_class")


def _sizes(docs: DataFrame) -> DataFrame:
    sizes = materialise(
        select_with_document_key(docs, "source", _word_count().alias("size")), "sizes"
    )
    return sizes.select("*", _size_class(col("size")))


def _compute_source_targets(size_classes: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each source's target as its weight times a common scale factor, up to its cap.

    Each iteration caps the over-allocated sources and raises the factor to redistribute the excess.
    """
    weights = mixture.weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    source_sizes = size_classes.groupBy("source").agg(
        F.sum("words").alias("source_size")
    )
    weighted = null_safe_join(
        source_sizes, weights.where("weight > 0"), ["source"], "left"
    ).fillna({"weight": 0})
    sources = save(weighted, "sources", words=zeroifnull(F.sum("source_size")))

    weight = col("weight").cast("double")
    cap = mixture.max_copies * col("source_size")
    budget = mixture.budget_share * sources.measures["words"]
    factor = 0.0
    prev_n_capped = None
    while True:
        is_capped = factor * weight >= cap
        n_capped, capped_words, uncapped_weight = sources.rows.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.rows.withColumn("target", least(factor * weight, cap)).drop(
                "weight"
            )
        factor = max(factor, (budget - (capped_words or 0)) / uncapped_weight)
        prev_n_capped = n_capped


def _compute_sampling_rates(sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute the expected copy count (``rate``) per source and size class.

    Rates are proportional to the length preference, capped at ``max_copies``. Each class yields a
    candidate scale factor that meets the target if all more-preferred classes are capped; the
    largest candidate is the correct one. ``open_words`` is the source's budget remaining after the
    integer copies, to be filled by sampling.
    """
    size_classes = sizes.groupBy(*_SIZE_CLASS_KEY).agg(F.sum("size").alias("words"))
    words = col("words")
    target = col("target")
    cap = mixture.max_copies
    log2_size = nullif("size_class", lit(_EMPTY_SIZE_CLASS)) / CLASSES_PER_DOUBLING
    preference = zeroifnull(F.pow(2, mixture.length_preference * log2_size))

    source_window = Window.partitionBy("source")
    cumulative_window = source_window.orderBy(preference, "size_class")
    capped_words = F.sum(words).over(source_window) - F.sum(words).over(
        cumulative_window
    )
    factor = try_divide(
        target - cap * capped_words, F.sum(words * preference).over(cumulative_window)
    )
    rate = least(zeroifnull(F.max("factor").over(source_window)) * preference, lit(cap))
    return (
        null_safe_join(
            size_classes, _compute_source_targets(size_classes, mixture), ["source"]
        )
        .withColumn("factor", factor)
        .withColumn("rate", F.round(rate, 12))
        .withColumn(
            "open_words", target - F.sum(floor("rate") * words).over(source_window)
        )
        .drop("words", "factor")
    )


def _compute_quotas(sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Extend :func:`_compute_sampling_rates` with ``last``, the cutoff rank of each source's sample."""
    rates = Dimension.computed(
        _compute_sampling_rates(sizes, mixture), _SIZE_CLASS_KEY, "mix_rates"
    )
    sampling_units = sizes.groupBy(*_SAMPLING_KEY, "size_class").agg(
        F.sum("size").alias("words")
    )
    candidates = (
        rates.select("rate", "open_words")
        .join(sampling_units)
        .where(_extra_copy_probability() > 0)
    )
    ranked = _with_preceding_word_count(
        candidates.withColumn("rank", _sampling_rank(mixture.seed)).drop("rate")
    )

    sampled = ranked.where(col("words_ahead") + col("words") / 2 <= col("open_words"))
    cutoffs = sampled.groupBy("source").agg(
        F.max(struct("rank", *DOCUMENT_KEY)).alias("last")
    )
    return null_safe_join(rates.rows, cutoffs, ["source"], "left")


def _copies(seed: int) -> Column:
    """Return a row's copy count, given the quota of its size class."""
    in_sample = struct(_sampling_rank(seed).alias("rank"), *DOCUMENT_KEY) <= col("last")
    return floor("rate").cast("int") + when(
        (_extra_copy_probability() > 0) & in_sample, 1
    ).otherwise(0)


def _extra_copy_probability() -> Column:
    return col("rate") - floor("rate")


def _sampling_rank(seed: int) -> Column:
    uniform_draw = (pmod(xxhash64(*_SAMPLING_KEY, lit(seed)), 2**50) + 0.5) / 2**50
    return try_divide(_odds(uniform_draw), _odds(_extra_copy_probability()))


def _odds(probability: Column) -> Column:
    return probability / (1 - probability)


def _with_preceding_word_count(ranked: DataFrame) -> DataFrame:
    """Add ``words_ahead``, the total word count of earlier-ranked rows in the same source.

    Rows are range-partitioned, so the running sum within each partition only needs to be offset by
    the totals of the preceding partitions.
    """
    sort_keys = ["rank", *DOCUMENT_KEY]
    partition_keys = ["source", "range"]
    partitioned = ranked.repartitionByRange("source", *sort_keys).withColumn(
        "range", spark_partition_id()
    )
    ranges = materialise(partitioned, "mix_ranks")

    def sum_preceding_words(window: WindowSpec) -> Column:
        return F.sum("words").over(window) - col("words")

    totals = ranges.groupBy(*partition_keys).agg(F.sum("words").alias("words"))
    offset = sum_preceding_words(Window.partitionBy("source").orderBy("range")).alias(
        "offset"
    )
    local_offset = sum_preceding_words(
        Window.partitionBy(*partition_keys).orderBy(*sort_keys)
    )
    joined = lookup(ranges, totals.select(*partition_keys, offset), partition_keys)
    return joined.withColumn("words_ahead", col("offset") + local_offset)
