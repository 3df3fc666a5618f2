"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical shingle sets into a single set.
2. Prune sets with too many unshared shingles, and encode the rest as *paths*: short lists of
   weighted tokens in a global order (:mod:`~lossledger.llm.shingle_sets`).
3. Similar paths share one of their rarest tokens. Use those tokens to assign each path a *pivot*,
   its most central candidate match, then partition each pivot's paths into size-bounded *blocks*.
4. Build a prefix tree per block (:mod:`~lossledger.llm.prefix_tree`) and probe it with its own
   paths and those of every block that shares a rare token with it. Each task returns counts and
   one edge per path rather than all matching pairs.
5. Compute the connected components of those edges to get the near-duplicate groups.

A large family of near-duplicates spans many blocks, which need not be compared with each other.
Jaccard distance is a metric, so sets within half the maximum distance of their pivot are all
linked. If link counts are not needed, it is enough for a set to be linked to its pivot.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    bool_or,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    greatest,
    inline,
    least,
    log,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from lossledger.llm.documents import (
    DOCUMENT_KEY,
    join_findings,
    packed,
    document_sort_key,
)
from lossledger.llm.expressions import bind, total
from lossledger.llm.prefix_tree import PrefixTree, TokenSets, is_similar
from lossledger.llm.shingle_sets import FINGERPRINT_COLUMNS, ShingleSets
from lossledger.operators.graph import EDGES_PER_CHUNK, connected_components
from lossledger.operators.joins import Dimension, lookup, with_group_totals
from lossledger.scratch import materialise, save

# Each pivot's paths are split into enough blocks to keep the average block within both limits.
PATHS_PER_BLOCK = 256
TOKENS_PER_BLOCK = 100_000

_PATH_COLUMNS = ("path", "size", "copies", "tokens", "pivot")


def jaccard_components(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    A text's shingle set contains its distinct n-grams of ``shingle_words`` words, with A-Z
    lowercased. A shorter text forms a single shingle. Two rows are linked if their Jaccard
    similarity is at least ``threshold``, including duplicate rows of the same document. Texts
    without words have no links. ``component_id`` is the lowest ``doc_id`` in the connected
    component, and is null only if all its ids are null.
    """
    components = _assign_components(docs, shingle_words, threshold, count_links=True)
    component_id = col("leader.doc_id").alias("component_id")
    return components.select("doc_id", "n_shingles", component_id, "n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each component of :func:`jaccard_components`.

    Null ids sort last, and row hashes break ties. Texts without words are always kept.
    """
    is_leader = document_sort_key() == col("leader")
    components = _assign_components(
        docs, shingle_words, threshold, count_links=False
    ).where("n_shingles > 0")
    key_counts = components.groupBy(*DOCUMENT_KEY, is_leader.alias("leads")).count()
    duplicate_keys = Dimension.computed(
        key_counts.where("not leads or count > 1").drop("count"),
        DOCUMENT_KEY,
        "near_duplicates",
        n_leaders=count_if("leads"),
    )
    deduplicated = join_findings(packed(docs), duplicate_keys, "left_anti")
    if duplicate_keys.measures["n_leaders"]:
        duplicate_leaders = join_findings(
            packed(docs), duplicate_keys.where(col("leads")), "left_semi"
        )
        window = Window.partitionBy(*DOCUMENT_KEY).orderBy(
            xxhash64(col("row").cast("string"))
        )
        first_rows = duplicate_leaders.withColumn(
            "number", row_number().over(window)
        ).where("number = 1")
        deduplicated = deduplicated.union(first_rows.drop("number"))
    return deduplicated.select("row.*")


def _assign_components(
    docs: DataFrame, shingle_words: int, threshold: float, count_links: bool
) -> DataFrame:
    """Return each row with its component's ``leader``, plus ``n_links`` if ``count_links``."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    sets = ShingleSets.of(docs, shingle_words, min_similarity)
    path_results = _join_paths(
        sets.paths,
        min_similarity,
        (1 + min_similarity) / 2 if count_links else min_similarity,
    )

    # The count for a self-linked path already includes each set's own rows.
    n_uncounted = when(col("inner"), 0).otherwise(col("copies"))
    set_results = sets.distinct.join(
        sets.on_paths.join(path_results, "digest"), list(FINGERPRINT_COLUMNS), "left"
    )
    set_components = set_results.select(
        *FINGERPRINT_COLUMNS,
        coalesce("leader", "first").alias("leader"),
        (zeroifnull("n_links") + n_uncounted - 1).alias("n_links"),
    )
    joined = lookup(
        sets.rows, set_components.where("n_links > 0"), FINGERPRINT_COLUMNS, "left"
    )
    components = joined.withColumn("leader", coalesce("leader", document_sort_key()))
    return (
        components.fillna({"n_links": 0}) if count_links else components.drop("n_links")
    )


def _join_paths(
    paths: DataFrame, threshold: Fraction, pivot_threshold: Fraction
) -> DataFrame:
    """Return the ``digest``, ``leader`` and linked row count ``n_links`` of each linked path.

    ``inner`` is true if the sets on the path are linked to each other.
    """
    blocked_paths = _assign_blocks(
        materialise(_with_pivots(paths, pivot_threshold), "members")
    )
    links = save(_join_blocks(blocked_paths, threshold), "links")
    edges = links.rows.select("path", "partner").coalesce(
        links.n_rows // EDGES_PER_CHUNK + 1
    )
    components = connected_components(edges).toDF("path", "component")
    path_components = (
        links.rows.groupBy("path")
        .agg(F.sum("n_links").alias("n_links"), bool_or("inner").alias("inner"))
        .join(paths.select("path", "digest", "first"), "path")
        .join(components, "path", "left")
        .withColumn("component", coalesce("component", "path"))
    )
    with_leaders = with_group_totals(
        materialise(path_components, "groups"), ["component"], leader=F.min("first")
    )
    return with_leaders.select("digest", "leader", "n_links", "inner")


def _with_pivots(paths: DataFrame, pivot_threshold: Fraction) -> DataFrame:
    """Add each path's ``pivot``, and set ``close`` if their similarity meets ``pivot_threshold``.

    A path's centrality is the weighted mean log frequency of its tokens.
    """
    weighted_log_freqs = transform(
        "tokens", lambda token: token.weight * log(token.frequency)
    )
    candidate = struct(
        (total(weighted_log_freqs, "double") / col("size")).alias("centrality"), "path"
    )
    token_candidates = arrays_zip(
        array_repeat(candidate, size("rarest")), "rarest.token"
    )
    rare_tokens = paths.select("path", inline(token_candidates).alias("bid", "token"))
    best_per_token = with_group_totals(rare_tokens, ["token"], best=F.max("bid"))
    assignments = best_per_token.groupBy("path").agg(
        F.max("best")["path"].alias("pivot")
    )
    pivots = paths.select("path", "size", "tokens").toDF(
        "pivot", "pivot_size", "pivot_tokens"
    )

    overlap = _weighted_overlap(col("tokens"), col("pivot_tokens"))
    is_close = is_similar(overlap, col("size") + col("pivot_size"), pivot_threshold)
    joined = paths.join(assignments, "path").join(pivots, "pivot")
    return joined.select(*_PATH_COLUMNS, "rarest", is_close.alias("close"))


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Assign each path a ``block`` and a ``family``. Blocks in one family need not be compared.

    Paths that are close to the same pivot form a family, and every other block is its own family.
    ``n_family`` is the row count of a family that spans multiple blocks.
    """
    load = greatest(
        count("*") / PATHS_PER_BLOCK, F.sum(size("tokens")) / TOKENS_PER_BLOCK
    )
    group_sizes = members.groupBy("pivot", "close").agg(
        ceil(load).alias("n_blocks"), F.sum("copies").alias("n_rows")
    )
    block_id = xxhash64(
        "pivot", "close", zeroifnull(pmod(xxhash64("path"), "n_blocks"))
    )
    return lookup(
        members, group_sizes.where("n_blocks > 1"), ["pivot", "close"], "left"
    ).select(
        *_PATH_COLUMNS,
        "rarest",
        block_id.alias("block"),
        when(col("close"), xxhash64("pivot")).otherwise(block_id).alias("family"),
        zeroifnull(when(col("close"), col("n_rows"))).alias("n_family"),
    )


def _weighted_overlap(left: Column, right: Column) -> Column:
    """Return the total weight of the tokens present in both arrays."""

    def find_duplicates(merged: Column) -> Column:
        return F.filter(merged, lambda x, i: x.token == get(merged, i + 1).token)

    return total(bind(sort_array(concat(left, right)), find_duplicates)["weight"])


def _meetings(placed: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate (``stored``, ``probing``) pairs of different blocks that may be linked.

    The overlap of two sets is at most the weight remaining from their rarest shared token onward.
    """
    rare_tokens = placed.select("family", "block", "size", inline("rarest"))
    bounds = [F.max("remaining").alias("remaining"), F.min("size").alias("size")]
    blocks = materialise(
        rare_tokens.groupBy("token", "family", "block").agg(*bounds), "block_tokens"
    )

    # Join through families so the join never produces block pairs within a family. Each pair is
    # found from its smaller set, which must be able to meet the threshold with an equal-sized set.
    families = blocks.groupBy("token", "family").agg(*bounds)
    smaller_side = families.where(
        is_similar(col("remaining"), 2 * col("size"), threshold)
    )
    other_families = smaller_side.toDF(
        "token", "other", "other_remaining", "other_size"
    )
    max_overlap = least("remaining", "other_remaining")
    may_match = is_similar(max_overlap, col("size") + col("other_size"), threshold)
    block_family_pairs = (
        blocks.join(other_families, "token").where("family != other").where(may_match)
    )
    other_blocks = blocks.select("token", "family", "block").toDF(
        "token", "other", "host"
    )
    candidates = block_family_pairs.join(other_blocks, ["token", "other"])
    pairs = candidates.select(least("host", "block"), greatest("host", "block"))
    return pairs.distinct().toDF("stored", "probing")


def _join_blocks(placed: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the linked row count ``n_links`` and a ``partner`` per path and linked block.

    The (path, partner) edges produce the same connected components as the full set of links.
    """
    pair_blocks = explode(array("stored", "probing"))
    block_pairs = _meetings(placed, threshold).withColumn("block", pair_blocks)
    block_rows = placed.select("block", "n_family", *_PATH_COLUMNS)

    def join_group(rows: pa.Table) -> pa.Table:
        return _join_block_group(rows, threshold)

    within_block = block_rows.withColumns(
        {"stored": col("block"), "probing": col("block")}
    )
    cross_block = join_findings(block_rows, block_pairs, keys=["block"])
    grouped = within_block.unionByName(cross_block).groupBy("stored", "probing")
    return grouped.applyInArrow(
        join_group, "path bigint, partner bigint, n_links bigint, inner boolean"
    )


def _join_block_group(rows: pa.Table, threshold: Fraction) -> pa.Table:
    ids, sizes, copies, blocks = (
        rows[c].to_numpy() for c in ("path", "size", "copies", "block")
    )
    tokens, weights = _encode_tokens(rows["tokens"].combine_chunks())
    build_idx, probe_idx = (
        np.flatnonzero(blocks == rows[c][0].as_py()) for c in ("stored", "probing")
    )
    tree = PrefixTree(
        TokenSets([tokens[i] for i in build_idx], sizes[build_idx]), weights
    )

    adjacency = np.zeros((len(ids), len(ids)), bool)
    probes = TokenSets([tokens[i] for i in probe_idx], sizes[probe_idx])
    adjacency[np.ix_(probe_idx, build_idx)] = tree.links(probes, threshold)
    adjacency |= adjacency.T
    columns = {
        "partner": ids[_roots(adjacency)],
        "n_links": adjacency @ copies,
        "inner": adjacency.diagonal(),
    }
    links = [pa.table({"path": ids, **columns}).filter(adjacency.any(axis=1))]

    # A block's self-join also emits its links to the rest of its family.
    n_other_family_rows = rows["n_family"].to_numpy() - copies.sum()
    if len(build_idx) == len(ids) and n_other_family_rows[0] > 0:
        columns = {
            "partner": rows["pivot"],
            "n_links": n_other_family_rows,
            "inner": adjacency.diagonal(),
        }
        links.append(pa.table({"path": ids, **columns}))
    return pa.concat_tables(links)


def _encode_tokens(token_lists: pa.ListArray) -> tuple[list[np.ndarray], np.ndarray]:
    """Assign token ids from 0 by descending frequency. Return each set's ids and the weights."""
    frequencies, tokens, weights = (
        field.to_numpy() for field in token_lists.flatten().flatten()
    )
    _, first_idx, inverse = np.unique(tokens, return_index=True, return_inverse=True)
    order = np.argsort(frequencies[first_idx], kind="stable")[::-1]
    token_ids = np.split(
        np.argsort(order)[inverse],
        np.cumsum(token_lists.value_lengths().to_numpy())[:-1],
    )
    return [rarest_first[::-1] for rarest_first in token_ids], weights[first_idx][order]


def _roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if np.array_equal(min_roots, roots):
            return roots
        roots = min_roots[min_roots]
