"""Exact deduplication using an extendible hash index on shared storage, built with Spark SQL functions only.

The index has one *entry* per distinct dedup *key*, which is the ASCII-lowercased text. A *directory* maps the leading
bits of a key's hash to a *bucket*. An overflowing bucket is split on one more bit, and the directory doubles to address
both halves, while other buckets span several slots (Fagin et al., "Extendible Hashing", 1979). Each task owns a range
of buckets and writes them in order to one Parquet file. Keys are compared byte for byte, and distinct keys with the
same hash form a collision *chain*, so hash collisions never affect the result.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prospectra.llm.columns import ascii_lower, text_hash, text_or_empty
from prospectra.llm.groups import select_documents_by_key
from prospectra.llm.scratch import stored, temporary_folder, write_table
from prospectra.operators.joins import skew_join
from prospectra.operators.ranking import first_per_key
from prospectra.session import get_shuffle_partitions

_INDEX_ENTRY_SCHEMA = (
    "hash long, key binary, n_bytes long, keep_id long, group_size long, text_sha256 string, link int, "
    "chain_length long, bucket int"
)

# Cap the directory at 2 ** 22 slots to bound its broadcast size. This addresses 128 TiB at the default bucket size.
_MAX_DEPTH = 22

# Per-entry storage overhead in bytes, excluding the key.
_ENTRY_BYTES = 100

# Maximum number of hot keys to pre-aggregate before the shuffle. Any other key accounts for under 0.1% of the bytes.
_MAX_HOT_KEYS = 1000


@dataclass(frozen=True)
class HashIndex:
    """A persisted hash index. A bucket's id is its first slot; ``link`` is an entry's position in its collision chain."""

    directory: DataFrame
    entries: DataFrame
    depth: int
    hash_bits: int

    @classmethod
    def open(cls, spark: SparkSession, index_dir: str) -> "HashIndex":
        """Open the index that :func:`find_exact_duplicates` wrote to ``index_dir``."""
        directory = spark.read.parquet(f"{index_dir}/directory")
        header = directory.first()
        return cls(
            directory,
            spark.read.schema(_INDEX_ENTRY_SCHEMA).parquet(f"{index_dir}/buckets"),
            header.depth,
            header.hash_bits,
        )

    def look_up(self, docs: DataFrame) -> DataFrame:
        """Return each row's result as in :func:`find_exact_duplicates`. ``group_size`` is null for unindexed texts."""
        probes = _with_bucket(
            _with_dedup_key(docs, self.hash_bits),
            self.directory,
            self.depth,
            self.hash_bits,
        )
        return _select_dedup_results(
            skew_join(probes, self.entries, ["bucket", "hash", "key"])
        )


def find_exact_duplicates(
    docs: DataFrame,
    index_dir: str,
    base_index: HashIndex | None = None,
    bucket_bytes: int = 32 << 20,
    hash_bits: int = 63,
) -> DataFrame:
    """Write an index of the documents and any ``base_index`` entries to a new directory, and flag duplicate rows.

    Returns ``doc_id``, ``keep_id`` (the largest id with the same key), ``group_size`` (rows with that key), ``kept``,
    the key's ``text_sha256``, and ``text_hash``. Null text is treated as empty. Identical rows are each counted and get
    the same result. A row with a null id is kept only if all ids in its group are null. Other columns are ignored, and
    empty input returns no rows. ``bucket_bytes`` and ``hash_bits`` affect only the index layout, never the result; a
    key larger than a bucket is stored whole in its own bucket.
    """
    if not 1 <= hash_bits <= 63 or (base_index and base_index.hash_bits != hash_bits):
        raise ValueError("A hash has 1 to 63 bits, and as many as in the base index.")
    keyed = _with_dedup_key(docs, hash_bits)
    probes = stored(keyed.drop("key"))
    records = keyed.selectExpr(
        "hash", "key", "CAST(doc_id AS LONG) AS keep_id", "1L AS group_size", "n_bytes"
    )
    sizes = probes.select("hash", "n_bytes")
    if base_index:
        records = records.union(base_index.entries.select(records.columns))
        sizes = sizes.union(base_index.entries.select(sizes.columns))
    hash_counts = stored(sizes.groupBy("hash", "n_bytes").count())

    directory, depth = _build_bucket_directory(hash_counts, bucket_bytes, hash_bits)
    directory = write_table(directory, f"{index_dir}/directory")
    bucketed = _with_bucket(
        _preaggregate_hot_keys(records, hash_counts, bucket_bytes // 4),
        directory,
        depth,
        hash_bits,
    )
    entries = write_table(_build_hash_chains(bucketed, depth), f"{index_dir}/buckets")

    # Every key was compared while building the index, so entries without collisions can be joined on the hash alone.
    results = _select_dedup_results(
        skew_join(
            probes, entries.filter("chain_length = 1").drop("key"), ["hash"], "inner"
        )
    )
    collisions = entries.filter("chain_length > 1")
    if collisions.isEmpty():
        return results
    return results.union(
        _select_dedup_results(skew_join(keyed, collisions, ["hash", "key"], "inner"))
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the row with the largest id for each dedup key, with all columns. The index is deleted afterwards."""
    with temporary_folder(docs.sparkSession) as index_dir:
        kept = first_per_key(
            find_exact_duplicates(docs, index_dir).filter("kept"),
            ["text_sha256"],
            ["text_hash"],
        )
        keep_keys = stored(kept.select("doc_id", "text_hash"))
    return select_documents_by_key(docs, keep_keys)


def _with_dedup_key(docs: DataFrame, hash_bits: int) -> DataFrame:
    n_bytes = (F.octet_length(text_or_empty()).cast("long") + _ENTRY_BYTES).alias(
        "n_bytes"
    )
    keyed = docs.select(
        "doc_id",
        text_hash(),
        n_bytes,
        ascii_lower(text_or_empty()).cast("binary").alias("key"),
    )
    return keyed.withColumn(
        "hash", F.shiftrightunsigned(F.xxhash64("key"), 64 - hash_bits)
    )


def _hash_prefix(n_bits: int, hash_bits: int) -> Column:
    return F.shiftright("hash", hash_bits - n_bits).cast("int")


def _build_bucket_directory(
    hash_counts: DataFrame, bucket_bytes: int, hash_bits: int
) -> tuple[DataFrame, int]:
    """Split each overflowing bucket until it fits or cannot be divided. Return the directory and its global depth."""
    max_depth = min(_MAX_DEPTH, hash_bits)
    prefix_sizes = hash_counts.groupBy(
        _hash_prefix(max_depth, hash_bits).alias("cell")
    ).agg(F.sum("n_bytes").alias("n_bytes"))
    overflowing = stored(
        prefix_sizes.withColumn("local_depth", F.explode(F.lit(list(range(max_depth)))))
        .groupBy(
            "local_depth",
            F.expr(f"shiftright(cell, {max_depth} - local_depth) AS prefix"),
        )
        .agg(F.expr(f"sum(n_bytes) > {bucket_bytes} AND count(*) > 1 AS splits"))
        .filter("splits")
    )
    depth = overflowing.agg(F.max("local_depth") + 1).first()[0] or 0

    slots = hash_counts.sparkSession.range(0, 1, 1, 1).selectExpr(
        "int(id) slot", "int(id) local_depth", "int(id) prefix"
    )
    for _ in range(depth):
        doubled = slots.withColumn(
            "slot", F.expr("explode(array(2 * slot, 2 * slot + 1))")
        )
        slots = doubled.join(
            F.broadcast(overflowing), ["local_depth", "prefix"], "left"
        ).selectExpr(
            "slot",
            "IF(splits, local_depth + 1, local_depth) AS local_depth",
            "IF(splits, slot, prefix) AS prefix",
        )
    bucket_expr = f"shiftleft(prefix, {depth} - local_depth) AS bucket"
    return (
        slots.selectExpr(
            "slot",
            bucket_expr,
            "local_depth",
            f"{depth} AS depth",
            f"{hash_bits} AS hash_bits",
        ),
        depth,
    )


def _with_bucket(
    df: DataFrame, directory: DataFrame, depth: int, hash_bits: int
) -> DataFrame:
    slots = F.broadcast(directory.select("slot", "bucket"))
    return df.withColumn("slot", _hash_prefix(depth, hash_bits)).join(
        slots, "slot", "left"
    )


def _merge_duplicate_keys(records: DataFrame, *partition_cols: str) -> DataFrame:
    aggregations = F.max("keep_id").alias("keep_id"), F.sum("group_size").alias(
        "group_size"
    )
    return records.groupBy(*partition_cols, "hash", "key", "n_bytes").agg(*aggregations)


def _preaggregate_hot_keys(
    records: DataFrame, hash_counts: DataFrame, hot_key_bytes: int
) -> DataFrame:
    """Aggregate hot keys map-side so that their duplicates do not skew the target partition."""
    duplicate_bytes = F.expr("(count - 1) * n_bytes")
    hot_keys = (
        hash_counts.filter(duplicate_bytes > hot_key_bytes)
        .orderBy(duplicate_bytes.desc())
        .take(_MAX_HOT_KEYS)
    )
    if not hot_keys:
        return records
    # Check the length first: it rules out most texts without computing their key.
    is_hot = F.col("n_bytes").isin([row.n_bytes for row in hot_keys]) & F.col(
        "hash"
    ).isin([row.hash for row in hot_keys])
    return records.filter(~is_hot).unionByName(
        _merge_duplicate_keys(records.filter(is_hot))
    )


def _build_hash_chains(bucketed: DataFrame, depth: int) -> DataFrame:
    """Repartition by bucket range, merge duplicate keys, and chain distinct keys whose hashes collide."""
    n_partitions = min(1 << depth, get_shuffle_partitions(bucketed.sparkSession))
    partition_id = F.shiftright(
        F.col("bucket").cast("long") * n_partitions, depth
    ).cast("int")
    partitioned = bucketed.withColumn("owner", partition_id).repartitionById(
        n_partitions, "owner"
    )
    chain_window = Window.partitionBy("bucket", "owner", "hash").orderBy("key")
    entry_cols = {
        "text_sha256": F.sha2("key", 256),
        "link": F.row_number().over(chain_window) - 1,
        "chain_length": F.count("*").over(
            chain_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        ),
    }
    return (
        _merge_duplicate_keys(partitioned, "bucket", "owner")
        .withColumns(entry_cols)
        .drop("owner")
    )


def _select_dedup_results(joined: DataFrame) -> DataFrame:
    return joined.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "text_sha256",
        "text_hash",
    )
