"""Find spelling variants of type names and fates using fuzzy matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    md5,
    min_by,
    regexp_replace,
    sequence,
    struct,
    substr,
    to_json,
    translate,
    unhex,
    xxhash64,
)

from lossledger.functions.fates import fuzzy_match_fates
from lossledger.functions.text import ascii_lower
from lossledger.operators.graph import connected_components
from lossledger.operators.joins import with_group_totals
from lossledger.operators.numbering import assign_ids
from lossledger.schema import LOSS_ITEM, TYPE_KEY
from lossledger.scratch import materialise
from lossledger.sources.tables import read_table

# Ignored when comparing type names: space, no-break space, hyphen, apostrophe, double quote.
IGNORED_CHARACTERS = " \N{NO-BREAK SPACE}-'\""


def find_similar_type_names(losses: DataFrame) -> DataFrame:
    """Find all name pairs in a category with the same digits and an edit distance of at most 1.

    Blocking avoids a cross join. Each normalised name gets a (prefix, suffix) blocking key around
    every character and every gap between characters. Two distinct normalised names are one edit
    apart if and only if a character key of one equals any key of the other, so an equi-join on the
    keys yields only matching pairs. Keys are hashed for the shuffle and pairs are then verified.
    """
    names = _add_normalised_names(losses.select(*TYPE_KEY).dropna().distinct())
    name_hash = xxhash64("category_name", "plain")
    names = materialise(names.withColumn("form", name_hash), "type-names")
    normalised = names.drop("type_name").distinct()

    char_keys, gap_keys = (
        _generate_blocking_keys(normalised, width, "form") for width in (1, 0)
    )
    all_keys = char_keys.union(gap_keys).withColumnRenamed("form", "partner")
    candidate_pairs = (
        char_keys.join(all_keys.hint("merge"), "cut")
        .where(col("form") != col("partner"))
        .select(least("form", "partner"), greatest("form", "partner"))
    )
    hash_pairs = (
        candidate_pairs.union(normalised.select("form", "form"))
        .toDF("form_a", "form_b")
        .distinct()
    )

    def alias_names(alias: str) -> DataFrame:
        return names.select(
            col("form").alias(f"form_{alias}"), struct("*").alias(alias)
        )

    a, b = col("a"), col("b")
    return (
        hash_pairs.join(alias_names("a"), "form_a")
        .join(alias_names("b"), "form_b")
        .where(
            (a["category_name"] == b["category_name"]) & (a["digits"] == b["digits"])
        )
        .where((a["form"] != b["form"]) | (a["type_name"] < b["type_name"]))
        .select(
            a["category_name"].alias("category_name"),
            least(a["type_name"], b["type_name"]).alias("name_a"),
            greatest(a["type_name"], b["type_name"]).alias("name_b"),
            levenshtein(a["plain"], b["plain"], threshold=1).alias("distance"),
        )
        .where(col("distance") >= 0)
    )


def canonicalise_type_names(losses: DataFrame) -> DataFrame:
    """Map each type name to its canonical ``usual_name``, with row counts per name and cluster.

    A cluster is a connected component of the :func:`find_similar_type_names` pairs. Its canonical
    name is the most frequent one, with ties broken by ascending name. Node ids are assigned in that
    order, so the canonical name has the smallest id in its component. All names sharing a blocking
    key are similar, so one edge from each to their smallest node replaces all pairwise edges.
    """
    counts = (
        losses.select(*TYPE_KEY)
        .dropna()
        .groupBy(*TYPE_KEY)
        .agg(count("*").alias("n_rows"))
    )
    names = assign_ids(
        counts.withColumn("rarity", -col("n_rows")), ["rarity", *TYPE_KEY], "node"
    )
    normalised = _add_normalised_names(names)
    blocking_keys = _generate_blocking_keys(normalised, 1, "node").union(
        _generate_blocking_keys(normalised, 0, "node")
    )
    edges = with_group_totals(blocking_keys, ["cut"], least=F.min("node")).where(
        "node != least"
    )

    members = names.join(
        connected_components(edges.select("node", "least")), "node", "left"
    )
    return with_group_totals(
        materialise(
            members.withColumn("family", coalesce("component", "node")), "families"
        ),
        ["family"],
        usual_name=min_by("type_name", "node"),
        n_family_rows=F.sum("n_rows"),
    ).select(*TYPE_KEY, "usual_name", "n_rows", "n_family_rows")


def _add_normalised_names(names: DataFrame) -> DataFrame:
    normalised = translate(ascii_lower(col("type_name")), IGNORED_CHARACTERS, "")
    return names.withColumns(
        {"plain": normalised, "digits": regexp_replace("type_name", r"\D", "")}
    )


def _generate_blocking_keys(names: DataFrame, width: int, id_column: str) -> DataFrame:
    """Hash the text around each ``width``-character substring of a normalised name as ``cut``."""
    prefix = left("plain", "at")
    suffix = substr("plain", col("at") + width + 1)
    blocking_key = unhex(md5(to_json(array("category_name", "digits", prefix, suffix))))
    positions = explode(sequence(lit(0), length("plain") - width))
    exploded = names.where(length("plain") >= width).withColumn("at", positions)
    return exploded.select(blocking_key.alias("cut"), id_column)


def map_loss_types_to_fates(losses: DataFrame) -> DataFrame:
    """Return each distinct ``loss_type`` with its matching standard ``fates`` and ``n_rows``."""
    counts = losses.groupBy("loss_type").agg(count("*").alias("n_rows"))
    return counts.select(
        "loss_type", fuzzy_match_fates(col("loss_type")).alias("fates"), "n_rows"
    )


def type_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of type names that probably refer to the same equipment."""
    return find_similar_type_names(read_table(spark, data_dir, LOSS_ITEM))


def usual_type_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a canonical name for each cluster of similar type names, so counts can be merged."""
    return canonicalise_type_names(read_table(spark, data_dir, LOSS_ITEM))


def normalise_loss_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the stored free-text loss types, including misspellings, to the four standard fates."""
    return map_loss_types_to_fates(read_table(spark, data_dir, LOSS_ITEM))
