"""Skew-tolerant top-N, row numbering, running totals and medians per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prospectra.functions.expressions import ColumnOrName
from prospectra.session import checkpoint


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based ``position``. Null keys are treated as equal.

    Spark applies the limit before and after the shuffle, so each task sends at most ``n`` rows even for a hot key.
    This applies when ``n`` is below ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("position", position).filter(f"position <= {n}")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key. The limit is applied before the shuffle, as in :func:`top_n_per_key`."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key."""
    return first_per_key(rows, keys, [F.desc(column) for column in order_by])


def deduplicate_by_id(rows: DataFrame, id_column: str) -> DataFrame:
    """Keep one arbitrary row per id. On wide rows this is cheaper than ``dropDuplicates``, which aggregates."""
    return first_per_key(rows, [id_column], [id_column])


def top_k_by_count(
    rows: DataFrame, name_column: str, count_column: str, k: int
) -> DataFrame:
    """Return the top ``k`` names by count, with ``position`` and their combined count as ``leaders_total``.

    Ties are broken by name.
    """
    top_k = rows.orderBy(F.desc(count_column), name_column).limit(k)
    ranked = F.sort_array(
        F.collect_list(F.struct(F.negative(count_column), name_column, count_column))
    )
    return (
        top_k.agg(ranked.alias("ranked"), F.sum(count_column).alias("leaders_total"))
        .selectExpr("posexplode(ranked)", "leaders_total")
        .selectExpr(
            f"col.`{name_column}`",
            f"col.`{count_column}`",
            "pos + 1 AS position",
            "leaders_total",
        )
    )


def add_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    block: Column,
    **measures: Column,
) -> DataFrame:
    """Add each measure's inclusive running total as ``<name>`` and its group total as ``<name>_total``.

    ``keys`` must be non-null. ``block`` splits a group into contiguous ranges and must be non-decreasing along
    ``order_by``. Rows are summed within each block, so the group-wide window processes only one subtotal per block.
    """
    block_key = [*keys, "_block"]
    block_window = (
        Window.partitionBy(*block_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    group_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    with_block = rows.withColumn("_block", block)
    subtotals = with_block.groupBy(*block_key).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    offsets = subtotals.select(
        *block_key,
        *(
            F.zeroifnull(F.sum(name).over(preceding_blocks)).alias(f"_{name}_before")
            for name in measures
        ),
        *(F.sum(name).over(all_blocks).alias(f"{name}_total") for name in measures),
    )
    return (
        with_block.withColumns(
            {
                name: F.sum(measure).over(block_window)
                for name, measure in measures.items()
            }
        )
        .join(offsets, block_key)
        .withColumns({name: F.expr(f"{name} + _{name}_before") for name in measures})
        .drop("_block", *(f"_{name}_before" for name in measures))
    )


def add_row_numbers(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **measures: Column
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group and the group size as ``position_total``.

    Any additional ``measures`` are summed as in :func:`add_running_totals`.
    """
    partitioned = _range_partition(rows, keys, order_by)
    return add_running_totals(
        partitioned, keys, order_by, F.col("_range"), position=F.lit(1), **measures
    ).drop("_range")


def compute_running_max(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_column: str
) -> DataFrame:
    """Replace ``value_column`` with its inclusive running maximum per group. ``keys`` must be non-null."""
    partitioned = _range_partition(rows, keys, order_by)
    block_key = [*keys, "_range"]
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_max = partitioned.groupBy(*block_key).agg(
        F.max(F.max(value_column)).over(preceding_blocks).alias("_carried")
    )
    local_max = partitioned.withColumn(
        value_column,
        F.max(value_column).over(Window.partitionBy(*block_key).orderBy(*order_by)),
    )
    return (
        local_max.join(preceding_max, block_key)
        .withColumn(value_column, F.greatest(value_column, "_carried"))
        .drop("_range", "_carried")
    )


def _range_partition(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition the rows to split large groups evenly regardless of their value distribution.

    The partition bounds are sampled, so the result is checkpointed to keep them stable.
    """
    return checkpoint(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )


def describe_values(
    rows: DataFrame, keys: Sequence[str], value_column: str, block: Column
) -> DataFrame:
    """Compute the ``count``, ``min``, ``max``, ``mean`` and exact ``median`` of a non-null numeric column per group.

    Duplicate values are pre-aggregated before the shuffle. ``block`` must be non-decreasing in ``value_column``.
    """
    return (
        _build_value_distribution(rows, keys, value_column, block)
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("count"),
            F.min(value_column).alias("min"),
            F.max(value_column).alias("max"),
            F.expr(f"sum(CAST(`{value_column}` AS DOUBLE) * n) / sum(n) AS mean"),
            F.avg("middle").alias("median"),
        )
    )


def compute_median_bounds(
    rows: DataFrame, keys: Sequence[str], value_column: str, block: Column
) -> DataFrame:
    """Compute the ``count`` and the ``lower`` and ``upper`` median per group.

    Like :func:`describe_values`, but for values that can be sorted and not averaged.
    """
    bounds = F.min("middle").alias("lower"), F.max("middle").alias("upper")
    return (
        _build_value_distribution(rows, keys, value_column, block)
        .groupBy(*keys)
        .agg(F.sum("n").alias("count"), *bounds)
    )


def _build_value_distribution(
    rows: DataFrame, keys: Sequence[str], value_column: str, block: Column
) -> DataFrame:
    counts = checkpoint(rows.groupBy(*keys, value_column).agg(F.count("*").alias("n")))
    cumulative_counts = add_running_totals(
        counts, keys, [value_column], block, through=F.col("n")
    )
    # A value is a median if at most half of the group lies on either side of it. Each group has one or two such values.
    median_value = F.expr(
        f"IF(2 * (through - n) <= through_total AND 2 * through >= through_total, `{value_column}`, NULL)"
    )
    return cumulative_counts.withColumn("middle", median_value)
