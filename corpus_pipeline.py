"""Corpus preprocessing pipeline: language filtering, exact and near deduplication, source mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage except the last
preserves its input columns, regardless of their names. Empty input produces empty output.
"""

import warnings
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospectra.llm import (
    exact_dedup,
    jaccard_join,
    jobs,
    language_id,
    mixing,
    tokenization,
)
from prospectra.llm.scratch import read_or_build_table
from prospectra.session import new_shared_path

MIN_LANGUAGE_SCORE = 0.65


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has a low-confidence language prediction.

    Texts tied between two languages are dropped, and duplicate rows get the same result. A null label or id only
    excludes a row from the training or holdout set. Very long texts are scored in full but not used for training.
    If no language can be trained, there is no basis for filtering by language, so a warning is issued and every text
    containing a letter is kept.
    """
    model = language_id.train_language_model(docs.filter(~jobs.is_held_out()))
    if not model.trees:
        warnings.warn(
            "No document teaches a language, so only texts without letters are dropped."
        )
        return docs.filter(language_id.has_letter())
    predictions = language_id.predict_languages(
        docs.select("text", F.struct("*").alias("row")), model
    )
    return predictions.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the row with the largest id.

    Null text is treated as empty, and null ids rank lowest. Duplicate rows, and rows with the same id and text, are
    reduced to one row. Texts are compared in full, regardless of length.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Two documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8 (inclusive). Texts
    that are null or have no words are not clustered. Null ids rank last, and a hash of the text breaks ties between
    equal ids. Duplicate rows are reduced to one row. All shingles are used, even for very long texts.
    """
    return jaccard_join.drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, excerpt or drop documents to bring each source within about one block of its target word count.

    A null source is treated as its own source, and texts that are null or have no words are dropped. Duplicate rows
    count separately, and ties between allocation quotients go to the first source in code point order. A very long
    text may be excerpted from any position.
    """
    return mixing.materialize_mix(docs, jobs.plan_default_mix(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ``ids`` and flag whether decoding them reproduces the text.

    Null text is encoded as empty text, and long texts are not truncated. Ties between merges go to the leftmost one.
    All rows are kept, including duplicates.
    """
    return tokenization.round_trip(docs, jobs.load_default_piece_model()).selectExpr(
        "doc_id",
        "lang",
        "source",
        "ids",
        "bigint(size(ids)) n_tokens",
        "decoded = coalesce(text, '') AS round_trips",
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each one as Parquet under the output directory.

    Reusing the directory of an interrupted run resumes after its last completed stage, so new input requires a new
    directory. A stage's intermediate tables are deleted as soon as its output is written.
    """
    run_dir = out_dir or new_shared_path(spark)
    docs = jobs.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = read_or_build_table(
            spark, f"{run_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs
