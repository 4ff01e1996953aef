"""Joins for skewed data, where a single key may account for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospectra.session import get_shuffle_partitions, repartition_fixed

# Cap the number of salted keys to bound the broadcast size. Any other key accounts for under 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_HOT_KEY_THRESHOLD = 10_000

_AQE_SKEW_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
)


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that handles hot keys in ``left``.

    AQE splits a skewed join only if both sides come directly from a shuffle and nothing downstream relies on its
    partitioning. That fails in the most common case, when ``right`` was just aggregated by the same keys. Adding the
    keys' hash to the join keys gives the join its own shuffles and a cheap leading sort key. Spark still broadcasts
    ``right`` if it is small enough. If AQE skew join handling is disabled, the hot keys are salted instead.
    """
    key_hash = F.xxhash64(*keys)
    left, right = left.withColumn("_hash", key_hash), right.withColumn(
        "_hash", key_hash
    )
    if not all(
        left.sparkSession.conf.get(setting).lower() == "true"
        for setting in _AQE_SKEW_SETTINGS
    ):
        left, right = _salt_hot_hashes(left, right)
    return left.join(right, ["_hash", *keys], how).drop("_hash")


def repartition_unless_skewed(
    df: DataFrame, keys: Sequence[Column | str], hot_rows: int = _HOT_KEY_THRESHOLD
) -> DataFrame:
    """Repartition by ``keys``, or return ``df`` unchanged if any key has more than ``hot_rows`` rows."""
    hot_keys = df.groupBy(*keys).count().filter(F.col("count") > hot_rows)
    return repartition_fixed(df, *keys) if hot_keys.isEmpty() else df


def add_group_totals(
    df: DataFrame, keys: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Add group aggregates to each row without requiring the group to fit in one partition. Null keys get nulls."""
    return skew_join(df, df.groupBy(*keys).agg(*aggregations), keys)


def salted_lookup(
    df: DataFrame, lookup: DataFrame, key: str, hot_rows: int = _HOT_KEY_THRESHOLD
) -> DataFrame:
    """Left-join a lookup table that is too large to broadcast or reshuffle, such as a table of page bodies.

    ``lookup`` has one row per string ``key`` and stays partitioned by it. Keys with more than ``hot_rows`` rows
    go through a separate salted join, which Spark eliminates at runtime if there are none.
    """
    n_salts = get_shuffle_partitions(df.sparkSession)
    # Spark would infer this filter for only one of the two joins, which would prevent reuse of the lookup's shuffle.
    lookup = lookup.filter(F.isnotnull(key))
    row_hash = F.xxhash64(*df.columns)
    hot_keys = _find_hot_keys(df, key, hot_rows)

    # Null keys never match, so distribute them by row hash to avoid skewing a single partition.
    join_key = F.coalesce(key, row_hash.cast("string"))
    join_condition = (join_key == F.col("_key")) & F.isnotnull(key)
    cold_lookup = lookup.withColumnRenamed(key, "_key").hint("merge")
    cold_joined = (
        df.join(hot_keys, key, "left_anti")
        .join(cold_lookup, join_condition, "left")
        .drop("_key")
    )

    all_salts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_salts - 1)))
    hot_lookup = (
        lookup.join(hot_keys, key, "left_semi")
        .withColumn("_salt", all_salts)
        .hint("merge")
    )
    salted = df.join(hot_keys, key, "left_semi").withColumn(
        "_salt", F.pmod(row_hash, F.lit(n_salts))
    )
    return cold_joined.unionByName(
        salted.join(hot_lookup, [key, "_salt"], "left").drop("_salt")
    )


def _salt_hot_hashes(left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Salt each hot ``_hash`` in ``left``, and replicate the matching rows in ``right`` once per salt value.

    The salt comes from the row's source partition ID, which spreads even identical rows and is stable on task retry.
    """
    n_salts = get_shuffle_partitions(left.sparkSession)
    hot_hashes = _find_hot_keys(left, "_hash", _HOT_KEY_THRESHOLD).withColumn(
        "_n_salts", F.lit(n_salts)
    )

    def apply_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        with_salt = df.join(hot_hashes, "_hash", "left").withColumn(
            "_salt", F.expr(salt_sql)
        )
        return with_salt.withColumn("_hash", F.expr("_hash ^ _salt")).drop(
            "_n_salts", "_salt"
        )

    partition_salt_sql = "spark_partition_id() % nvl(_n_salts, 1)"
    all_salts_sql = "explode(sequence(0, nvl(_n_salts, 1) - 1))"
    return apply_salt(left, partition_salt_sql), apply_salt(right, all_salts_sql)


def _find_hot_keys(df: DataFrame, key: str, hot_rows: int) -> DataFrame:
    counts = (
        df.filter(F.isnotnull(key))
        .groupBy(key)
        .count()
        .filter(F.col("count") > hot_rows)
    )
    return F.broadcast(
        counts.orderBy(F.desc("count"), key).limit(_MAX_HOT_KEYS).select(key)
    )
