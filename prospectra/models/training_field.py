"""Classify a programme's training field from the words in its name and specializations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospectra.functions.text import null_if_blank, is_stated, name_key
from prospectra.operators.joins import skew_join
from prospectra.session import checkpoint

# Programmes whose code ends in one of these digits are held out for evaluation, along with all their tracks.
HOLDOUT_SUFFIXES = ("0", "5")

_TEXT_COLUMNS = ["specialization", "specializations"]


def predict_training_fields(offerings: DataFrame) -> DataFrame:
    """Return each named offering's actual and predicted field, with the majority class as ``baseline``.

    Each word votes for the field it occurs in most often, weighted by how frequently and exclusively it occurs
    there. The model is a DataFrame with one row per word, so neither the vocabulary nor the set of fields has to
    fit on a single node. Names with only out-of-vocabulary words fall back to the baseline.
    """
    examples_df = checkpoint(
        offerings.filter(is_stated("specialization"))
        .fillna("", _TEXT_COLUMNS)
        .select(
            "record_id",
            F.right("ramz_code", F.lit(1)).isin(*HOLDOUT_SUFFIXES).alias("held_out"),
            null_if_blank("training_field").alias("actual_field"),
            *_TEXT_COLUMNS,
        )
    )
    training_df = examples_df.filter(
        "NOT held_out AND actual_field IS NOT NULL"
    ).withColumnRenamed("actual_field", "field")
    majority_class_df = (
        training_df.groupBy("field").count().agg(_select_top_field("count"))
    )
    votes_df = skew_join(
        _tokenize(examples_df.select(*_TEXT_COLUMNS)),
        _compute_word_votes(training_df),
        ["word"],
        "inner",
    )
    vote_totals_df = (
        votes_df.repartition(*_TEXT_COLUMNS)
        .groupBy(*_TEXT_COLUMNS, "field")
        .agg(F.sum("weight").alias("weight"))
    )
    predictions_df = vote_totals_df.groupBy(*_TEXT_COLUMNS).agg(
        _select_top_field("weight")
    )
    return (
        skew_join(examples_df, predictions_df, _TEXT_COLUMNS)
        .withColumn("baseline", majority_class_df.scalar())
        .selectExpr(
            "record_id",
            "held_out",
            "actual_field",
            "coalesce(field, baseline) AS predicted_field",
            "baseline",
        )
    )


def compute_accuracy_metrics(predictions: DataFrame) -> DataFrame:
    """Return one row with the accuracy of the model and the baseline on the holdout set."""
    return predictions.filter("held_out AND actual_field IS NOT NULL").selectExpr(
        "count(*) AS n_tested",
        "avg(IF(predicted_field = actual_field, 1D, 0D)) AS model_accuracy",
        "avg(IF(baseline = actual_field, 1D, 0D)) AS baseline_accuracy",
    )


def _tokenize(df: DataFrame) -> DataFrame:
    """Explode deduplicated rows into distinct words, so a programme counts once regardless of its number of tracks."""
    words = F.regexp_extract_all(
        F.lower(F.concat_ws(" ", *_TEXT_COLUMNS)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return df.distinct().withColumn(
        "word", F.explode(F.array_distinct(F.transform(words, name_key)))
    )


def _compute_word_votes(training_df: DataFrame) -> DataFrame:
    """Return each word's most frequent field and vote weight. Weights are decimals so sums are order-independent."""
    counts_df = (
        _tokenize(training_df.select(*_TEXT_COLUMNS, "field"))
        .groupBy("word", "field")
        .count()
    )
    weight = F.expr(
        "CAST(pow(max(count) / (sum(count) + 1), 2) AS DECIMAL(8, 7)) AS weight"
    )
    return counts_df.groupBy("word").agg(_select_top_field("count"), weight)


def _select_top_field(order_col: str) -> Column:
    return F.max_by("field", F.struct(order_col, "field")).alias("field")
