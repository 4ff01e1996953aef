"""Exact edit-distance join that uses blocking to avoid an all-pairs comparison.

Each string is split into equal segments. Two edits affect at most two segments, so everything outside some pair of
segments also appears in the other string: the same prefix, the same suffix, and the same middle part shifted by at most
one character. Strings are bucketed by a hash of those three parts, and distances are computed only within a bucket.

Many names can share three quarters of their characters, which skews the buckets. An oversized bucket is split
recursively in the same way, using the two segments excluded from its hash.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospectra.operators.joins import skew_join
from prospectra.session import checkpoint, repartition_fixed

MAX_EDIT_DISTANCE = 2

_N_SEGMENTS = 8


def fuzzy_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_col: str,
    right_col: str,
    max_bucket_size: int = 200,
) -> DataFrame:
    """Return all distinct string pairs with equal ``keys`` and a Levenshtein ``distance`` of at most two.

    A bucket is split again if it holds more than ``max_bucket_size`` right-side strings.
    """

    def bucket_by_key(df: DataFrame, text_col: str) -> DataFrame:
        return (
            df.select(*keys, text_col)
            .distinct()
            .withColumns({"bucket": F.xxhash64(*keys), "rest": F.col(text_col)})
        )

    candidate_dfs = (
        # Force a sort-merge join: Spark's size estimates ignore that both sides were exploded, so it could wrongly broadcast.
        probes.join(index.hint("merge"), ["bucket", *keys]).select(
            *keys, left_col, right_col
        )
        for probes, index in _generate_buckets(
            bucket_by_key(left, left_col),
            bucket_by_key(right, right_col),
            max_bucket_size,
        )
    )
    pairs = reduce(DataFrame.union, candidate_dfs).distinct()
    return pairs.withColumn(
        "distance", F.levenshtein(left_col, right_col, MAX_EDIT_DISTANCE)
    ).filter("distance >= 0")


def _generate_buckets(
    probes: DataFrame, index: DataFrame, max_bucket_size: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield ``(probes, index)`` at each split level, with the index filtered to buckets that need no further split."""
    while True:
        probes, index = _split_buckets(probes, growths=(-1, 0, 1)), checkpoint(
            _split_buckets(index, growths=(0,))
        )
        # Strings with at most two characters left are already within the edit distance, so no split can separate them.
        bucket_sizes = (
            index.filter(f"length(rest) > {MAX_EDIT_DISTANCE}")
            .groupBy("bucket")
            .count()
        )
        oversized_buckets = bucket_sizes.filter(f"count > {max_bucket_size}")
        if oversized_buckets.isEmpty():
            yield probes, index
            return
        yield probes, skew_join(index, oversized_buckets, ["bucket"], "left_anti")
        probes, index = (
            skew_join(side, oversized_buckets, ["bucket"], "left_semi").distinct()
            for side in (probes, index)
        )


def _split_buckets(df: DataFrame, growths: Sequence[int]) -> DataFrame:
    """Explode each row over every pair of possibly edited segments in ``rest`` and their length changes (``growths``).

    The text outside the two segments is hashed into ``bucket``, and the segments are concatenated into the new ``rest``.
    """
    edit_patterns = ", ".join(
        f"struct({first}, {second}, {first_growth}, {second_growth})"
        for first, second in combinations(range(_N_SEGMENTS), 2)
        for first_growth, second_growth in product(growths, growths)
    )
    offsets = {
        "first_start": f"size * first DIV {_N_SEGMENTS}",
        "first_end": f"size * (first + 1) DIV {_N_SEGMENTS} + first_growth",
        "second_start": f"size * second DIV {_N_SEGMENTS} + first_growth",
        "second_end": f"size * (second + 1) DIV {_N_SEGMENTS} + first_growth + second_growth",
    }
    prefix, first, middle, second, suffix = (
        F.expr(f"substr(rest, int({start}) + 1, int({end} - {start}))")
        for start, end in zip(["0", *offsets], [*offsets, "length(rest)"])
    )
    return (
        repartition_fixed(df)
        .selectExpr(
            "*",
            f"inline(array({edit_patterns})) AS (first, second, first_growth, second_growth)",
        )
        .selectExpr("*", "length(rest) - first_growth - second_growth AS size")
        .selectExpr("*", *(f"{offset} AS {name}" for name, offset in offsets.items()))
        .filter("size >= 0 AND first_end >= first_start AND second_end >= second_start")
        .withColumn(
            "bucket",
            F.xxhash64("bucket", "size", "first", "second", prefix, middle, suffix),
        )
        .withColumn("rest", F.concat(first, second))
        .select(df.columns)
    )
