"""Jobs that run the corpus operators on the ``documents``, ``embeddings`` and ``pages`` tables in a data directory.

Each job returns a compact report, with digests in place of texts and token ids, for comparing runs.
"""

import hashlib
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prospectra.llm import (
    clustering,
    embedding_dedup,
    exact_dedup,
    jaccard_join,
    language_id,
    licenses,
    line_dedup,
    mixing,
    sharding,
    substring_dedup,
    tokenization,
    url_filter,
    whitening,
)
from prospectra.llm.columns import lookup_literal, normalize_whitespace, text_or_empty
from prospectra.llm.piece_model import PieceModel, read_piece_model
from prospectra.llm.scratch import stored
from prospectra.llm.url_filter import UrlRule
from prospectra.session import new_shared_path

PIECE_MODEL_FILE = "piece_bpe_32k.model"

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory, with all columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_default_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the 32,000-piece tokenizer model from a local directory, which defaults to ``$TOKENIZER_DIR``."""
    model_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not model_dir:
        raise ValueError(
            f"Set TOKENIZER_DIR to the folder that holds {PIECE_MODEL_FILE}."
        )
    return read_piece_model(Path(model_dir) / PIECE_MODEL_FILE)


def plan_default_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 1.5 times the corpus size, with source weights cycling through 5, 2 and 1 and at most two epochs."""
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, (5, 2, 1)), budget=1.5, max_epochs=2
    )


def is_held_out() -> Column:
    """Check whether a document is in the 25% holdout split. Documents with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license families in each document and return them with the matching paragraphs."""
    docs = read_corpus_table(spark, data_dir)
    model = licenses.train_license_model(licenses.build_training_examples(docs))
    return licenses.find_licenses(docs, model).select(
        "doc_id", "license", "licenses", "findings"
    )


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings connected by a cosine similarity of at least 0.9, and keep the first of each group."""
    return embedding_dedup.link_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def tokenize_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return its token count and the SHA-256 of its token ids and decoded text."""

    @F.arrow_udf("string")
    def sha256_of_ids(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in id_lists
            ],
            pa.string(),
        )

    return tokenization.round_trip(
        read_corpus_table(spark, data_dir), load_default_piece_model(tokenizer_dir)
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha256_of_ids("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def shard_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write 16 byte-balanced shards, clustered by source, language and length, and return each document's placement.

    ``grown_shard`` is null because a balanced layout must be recomputed when the number of shards changes.
    """
    docs = read_corpus_table(spark, data_dir)
    strategy = "bytes"
    sharded = sharding.write_shards(
        docs,
        out_dir or new_shared_path(spark),
        ["source", "lang", "n_chars"],
        16,
        strategy,
    )
    return sharded.select(
        "doc_id",
        sharding.document_size().alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit(strategy).alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "run",
        "curve_index",
    )


def find_exact_copies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index the texts and report, for each document, which of its exact duplicates (ignoring ASCII case) is kept."""
    results = exact_dedup.find_exact_duplicates(
        read_corpus_table(spark, data_dir), out_dir or new_shared_path(spark)
    )
    return results.drop("text_hash")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words :func:`plan_default_mix` samples from each document, with its source's size and target."""
    return plan_default_mix(read_corpus_table(spark, data_dir)).documents


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents, and predict the language of every document."""
    docs = read_corpus_table(spark, data_dir)
    predictions = language_id.predict_languages(
        docs, language_id.train_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 20-word span that occurs earlier, and report the removals and the SHA-256 of the remaining words."""
    deduplicated = substring_dedup.remove_duplicate_passages(
        read_corpus_table(spark, data_dir), window=20
    )
    digest = F.sha2(normalize_whitespace("text"), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest, "removed")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.85 over four-word shingles."""
    groups = jaccard_join.find_jaccard_groups(
        read_corpus_table(spark, data_dir), width=4, threshold=0.85
    )
    return groups.documents.select("doc_id", "n_shingles", "component_id", "kept")


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using :data:`URL_RULES`. URLs that match no rule are allowed."""
    classified = url_filter.classify_urls(
        read_corpus_table(spark, data_dir, "pages"), URL_RULES
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's top eight whitened components, one per row, with their explained variance ratios.

    ``identity_error`` measures how far the covariance of the returned values is from the identity matrix.
    """
    quantized = stored(
        whitening.quantize_vectors(
            read_corpus_table(spark, data_dir, "embeddings"), scale=1024, offset=100_000
        )
    )
    model = whitening.fit_whitening(quantized, n_components=8)
    whitened = stored(whitening.whiten(quantized, model))
    variance_ratios = lookup_literal(
        [variance / model.total_variance for variance in model.variances],
        "array<double>",
    )
    return whitened.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        F.expr("pos + 1 AS component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(variance_ratios, "pos").alias("explained"),
        F.lit(whitening.compute_identity_error(whitened, len(model.variances))).alias(
            "identity_error"
        ),
    )


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the 64-dimensional embeddings to 40 clusters in five iterations, and report each centroid's SHA-256.

    Inertia is the sum of squared distances, per cluster or overall, and is null if it overflows a 64-bit integer.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    assignments, centroids = clustering.cluster_vectors(
        vectors, width=64, n_clusters=40, n_rounds=5, scale=256, seed=2
    )
    distance_sums = dict(
        assignments.groupBy("cluster")
        .agg(F.sum(F.col("distance").cast("decimal(28)")))
        .collect()
    )
    inertias = lookup_literal(
        [int(distance_sums.get(cluster, 0)) for cluster in range(len(centroids))],
        "array<decimal(38)>",
    )
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    return assignments.select(
        "vec_id",
        "cluster",
        "distance",
        F.get(inertias, "cluster").try_cast("long").alias("cluster_inertia"),
        F.lit(str(sum(map(int, distance_sums.values()))))
        .try_cast("long")
        .alias("inertia"),
        F.get(lookup_literal(digests, "array<string>"), "cluster").alias(
            "centroid_sha256"
        ),
        "n_candidates",
    )


def remove_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep lines of 40+ characters shared by 5+ documents only in the last one, and report each result's SHA-256."""
    deduplicated = line_dedup.drop_common_lines(
        read_corpus_table(spark, data_dir), min_documents=5, min_length=40
    )
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )
