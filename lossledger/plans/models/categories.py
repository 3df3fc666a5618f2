"""Predict an equipment type's category from its name.

The model is a table that maps each token in the training names to its most frequent category and
a confidence weight. A name is classified by a weighted vote of its tokens. The vocabulary and the
categories both grow with the data, so the model is a lookup table rather than a dense matrix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    ceil,
    col,
    concat,
    count_if,
    explode,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    lower,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    when,
)

from lossledger.operators.grouping import min_row_per_group
from lossledger.operators.joins import lookup
from lossledger.plans.intake.parsing import trim_raw_columns
from lossledger.schema import SNAPSHOT_ROWS, TYPE_KEY
from lossledger.scratch import materialise, report, save
from lossledger.sources.tables import read_table

# Names whose length is a multiple of this form the holdout set used to measure accuracy.
HOLD_OUT_EVERY = 5

# Scale weights to integers so that vote sums are independent of row order.
_WEIGHT_SCALE = 1_000_000


def label_type_names(raw_df: DataFrame) -> DataFrame:
    """Label each type name with its most frequent non-null category, if any, and a holdout flag."""
    counts_df = (
        trim_raw_columns(raw_df)
        .groupBy(*TYPE_KEY)
        .count()
        .where(col("type_name") != "")
    )
    sort_keys = [isnull("category_name"), -col("count"), "category_name"]
    return min_row_per_group(counts_df, ["type_name"], sort_keys).select(
        "type_name",
        col("category_name").alias("known_category"),
        (length("type_name") % HOLD_OUT_EVERY == 0).alias("held_out"),
    )


def tokenise_name(name: Column) -> Column:
    """Tokenise a name into words, stems, its first model code and a constant bias token."""
    lowercased = lower(name)
    words = regexp_extract_all(lowercased, lit(r"\p{L}{2,}"), 0)
    stems = transform(words, lambda word: concat(left(word, lit(4)), lit("*")))
    model_code = regexp_replace(
        regexp_extract(lowercased, r"\p{L}++\W?\d++", 0), r"\W", ""
    )
    return array_distinct(concat(words, stems, array(model_code, lit("*"))))


def fit_token_weights(training_df: DataFrame) -> DataFrame:
    """Return each token's most frequent ``category`` and a ``weight`` based on class purity."""
    counts_df = training_df.groupBy(
        col("token"), col("known_category").alias("category")
    ).count()
    purity = F.max("count") / (F.sum("count") + 1)
    return counts_df.groupBy("token").agg(
        min_by("category", struct(-col("count"), "category")).alias("category"),
        ceil(purity**4 * _WEIGHT_SCALE).alias("weight"),
    )


def predict_categories(names_df: DataFrame) -> DataFrame:
    """Add ``predicted_category`` to :func:`label_type_names` output; train on non-holdout rows."""
    tokens_df = names_df.withColumn("token", explode(tokenise_name(col("type_name"))))
    weights_df = fit_token_weights(
        tokens_df.where(isnotnull("known_category") & ~col("held_out"))
    )
    votes_df = (
        lookup(tokens_df, weights_df, ["token"], "left")
        .groupBy(*names_df.columns, col("category").alias("predicted_category"))
        .agg(F.sum("weight").alias("votes"))
    )
    predictions_df = min_row_per_group(
        votes_df, ["type_name"], [-col("votes"), "predicted_category"]
    )
    return predictions_df.drop("votes")


def predict_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each type's category from its name, to impute it for rows scraped without one."""
    names_df = materialise(
        label_type_names(read_table(spark, data_dir, SNAPSHOT_ROWS)), "names"
    )
    is_test_row = col("held_out") & isnotnull("known_category")
    is_correct = col("predicted_category").eqNullSafe(col("known_category"))
    write_result = save(
        predict_categories(names_df),
        "predicted-categories",
        n_held_out=count_if(is_test_row),
        accuracy=avg(when(is_test_row, is_correct.cast("int"))),
    )
    report(spark, "category-accuracy", write_result.measures)
    return write_result.rows
