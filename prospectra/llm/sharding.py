"""Cluster documents into shards and files along a Hilbert curve over their metadata, using only Spark SQL functions.

Each dimension is quantized by rank, so skewed values still spread across the whole axis. Rows that are close on the
curve are close in every dimension. A *run* (a contiguous range of the curve, written as one file) therefore has a small
bounding box, and a reader filtering on any dimension can skip most files.

Run boundaries are computed from a narrow projection and kept in a table. Only a few are inlined in the query plan, and
each document finds its run through a shallow search tree. Full documents are shuffled once, directly to their files.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from prospectra.functions.expressions import let
from prospectra.llm.columns import lookup_literal, text_hash, text_or_empty
from prospectra.llm.scratch import stored, write_table
from prospectra.operators.ranking import first_per_key, add_row_numbers
from prospectra.session import run_concurrently

BALANCE_MODES = ("bytes", "rows")

_MAX_DIMENSIONS = 6
_MAX_BITS = 16

# Maximum number of run boundaries per search tree node. The root node is inlined in the query plan.
_FAN_OUT = 128


def document_size() -> Column:
    """Return the document size used by the ``bytes`` balance mode: UTF-8 text length plus one separator byte."""
    return F.octet_length(text_or_empty()).cast("long") + 1


def write_shards(
    docs: DataFrame,
    folder: str,
    dimensions: Sequence[str],
    n_shards: int,
    balance_mode: str = "bytes",
    bits: int = 8,
    file_bytes: int = 128 << 20,
    max_files: int = 1 << 20,
) -> DataFrame:
    """Write documents to ``documents/shard=<n>/run=<n>`` in a new folder, with a ``manifest`` of run bounding boxes.

    Returns the written rows, with ``curve_index``, ``shard``, ``run`` and ``slot`` (the gapless, zero-based position in
    the shard) replacing any existing columns of those names. In ``bytes`` mode each shard is within one document of an
    equal share of the total :func:`document_size`; in ``rows`` mode row counts differ by at most one. Each shard is
    split into runs of about ``file_bytes``. Runs grow larger if their count would exceed ``max_files``, which bounds
    the size of the broadcast boundary table.

    No rows are dropped, and nulls sort first in their dimension. Rows with the same curve index are ordered by text and
    id hashes, so a skewed cell can be split like any other range and duplicates stay adjacent. Boundaries can also fall
    inside a group of duplicate rows of any size. A document larger than one shard's share can leave neighboring shards
    empty, and empty input writes no runs.
    """
    if balance_mode not in BALANCE_MODES or n_shards < 1:
        raise ValueError(
            f"The law must be one of {BALANCE_MODES}, and there must be a shard."
        )
    if not (
        1 <= len(dimensions) <= _MAX_DIMENSIONS
        and 1 <= bits <= min(_MAX_BITS, 63 // len(dimensions))
    ):
        raise ValueError(
            f"Give 1 to {_MAX_DIMENSIONS} dimensions of at most {_MAX_BITS} bits, and 63 bits in all."
        )
    tiebreaker = F.struct(text_hash(), F.xxhash64("doc_id").alias("id_hash"))
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    axis_cols = [
        F.col(dimension).alias(axis) for dimension, axis in zip(dimensions, axes)
    ]
    narrow = stored(
        docs.select(*axis_cols, tiebreaker.alias("tie"), document_size().alias("size"))
    )
    rank_scales = run_concurrently(
        docs.sparkSession,
        *(partial(_build_rank_scale, narrow, axis, bits) for axis in axes),
    )

    def compute_curve_index(columns: Sequence[str]) -> Column:
        levels = [
            F.zeroifnull(_lookup_step(scale, F.col(name))["level"])
            for scale, name in zip(rank_scales, columns)
        ]
        return hilbert_index(levels, bits).alias("curve_index")

    total_bytes = narrow.agg(F.sum("size")).first()[0] or 0
    runs_per_shard = max(
        1, min(-(-total_bytes // (n_shards * file_bytes)), max_files // n_shards)
    )
    keyed_df = narrow.select(
        F.struct(compute_curve_index(axes), "tie").alias("key"), "size"
    )
    boundaries_df = _compute_run_boundaries(
        keyed_df,
        F.col("size") if balance_mode == "bytes" else F.lit(1),
        n_shards,
        runs_per_shard,
    )

    indexed_df = docs.withColumn("curve_index", compute_curve_index(dimensions))
    packed_df = indexed_df.select(
        F.struct("curve_index", tiebreaker.alias("tie")).alias("key"),
        F.struct("*").alias("row"),
    )
    n_runs = n_shards * runs_per_shard
    partitioned_df = (
        _with_run_boundaries(packed_df, boundaries_df, n_runs)
        .select("row", "place", "cut.*")
        .repartitionById(n_runs, "run")
    )
    slot = (
        F.col("slot")
        + F.row_number().over(Window.partitionBy("shard", "run").orderBy("place"))
        - 1
    )
    data_cols = [
        F.col("row")[name].alias(name)
        for name in indexed_df.columns
        if name.lower() not in ("slot", "shard", "run")
    ]
    output_df = partitioned_df.select(*data_cols, slot.alias("slot"), "shard", "run")
    written_df = write_table(output_df, f"{folder}/documents", "shard", "run")
    min_max_stats = [
        F.struct(F.min(dim).alias("low"), F.max(dim).alias("high")).alias(dim)
        for dim in dimensions
    ]
    manifest_df = written_df.groupBy("shard", "run").agg(
        F.count("*").alias("n_rows"), F.struct(*min_max_stats).alias("box")
    )
    write_table(manifest_df, f"{folder}/manifest")
    return written_df


def find_runs_in_box(
    spark: SparkSession, folder: str, box: Mapping[str, tuple]
) -> list[int]:
    """Return the runs whose bounding box overlaps the inclusive ``(low, high)`` range of every dimension in ``box``."""
    manifest_df = spark.read.parquet(f"{folder}/manifest")
    for name, (low, high) in box.items():
        manifest_df = manifest_df.filter(
            (F.col("box")[name]["high"] >= low) & (F.col("box")[name]["low"] <= high)
        )
    return sorted(row.run for row in manifest_df.select("run").collect())


def read_box(spark: SparkSession, folder: str, box: Mapping[str, tuple]) -> DataFrame:
    """Read the documents inside ``box``, pruning files with :func:`find_runs_in_box`. The dataset must be non-empty."""
    pruned_df = spark.read.parquet(f"{folder}/documents").filter(
        F.col("run").isin(find_runs_in_box(spark, folder, box))
    )
    return reduce(
        DataFrame.where,
        (F.col(name).between(*bounds) for name, bounds in box.items()),
        pruned_df,
    )


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert curve index of a point whose coordinates have ``bits`` bits each."""
    n = len(coordinates)
    transitions = lookup_literal(
        _build_hilbert_state_table(n), "array<struct<digit: long, frame: int>>"
    )

    def next_state(point: Column, state: Column, bit: Column) -> Column:
        corner = sum(F.bit_get(point[axis], bit) * (1 << axis) for axis in range(n))
        transition = F.get(transitions, state["frame"] * (1 << n) + corner)
        return transition.withField(
            "digit", state["digit"] * (1 << n) + transition["digit"]
        )

    def encode_point(point: Column) -> Column:
        bits_msb_first = F.sequence(F.lit(bits - 1), F.lit(0))
        return F.aggregate(
            bits_msb_first,
            F.get(transitions, 0),
            lambda state, bit: next_state(point, state, bit),
        )["digit"]

    return let(F.array(*coordinates), encode_point)


def _build_hilbert_state_table(n: int) -> list[dict]:
    """Build the transition table mapping each frame and ``n``-cube corner to its visit order (digit) and next frame.

    A frame is the curve's orientation: the corner where it enters the cube and the axis along which it exits. Within
    its own frame the curve visits the corners in Gray code order (Hamilton, "Compact Hilbert Indices", 2006).
    """
    n_corners = 1 << n
    gray_codes = [i ^ i >> 1 for i in range(n_corners)]

    def rotate_left(corner: int, shift: int) -> int:
        return (corner << shift % n | corner >> n - shift % n) % n_corners

    transitions = []
    for entry in range(n_corners):
        for axis in range(n):
            for corner in range(n_corners):
                digit = gray_codes.index(rotate_left(corner ^ entry, -axis - 1))
                odd_digit = (digit - 1) | 1
                inner_entry, inner_axis = (
                    (
                        gray_codes[odd_digit - 1],
                        (odd_digit ^ odd_digit + 1).bit_length() - 1,
                    )
                    if digit
                    else (0, 0)
                )
                frame = (entry ^ rotate_left(inner_entry, axis + 1)) * n + (
                    axis + inner_axis + 1
                ) % n
                transitions.append({"digit": digit, "frame": frame})
    return transitions


def _bucket_by_weight_midpoint(n_buckets: int) -> Column:
    """Return the equal-width bucket of the running total ``through`` containing the row's ``weight`` midpoint."""
    return F.expr(
        f"CAST(CAST(2 * through - weight AS DECIMAL(20)) * {n_buckets} DIV (2 * through_total) AS INT)"
    )


def _build_rank_scale(narrow: DataFrame, axis: str, bits: int) -> Column:
    """Build the step array that maps a dimension's values to quantized levels, using exact ranks over all rows."""
    counts_df = (
        narrow.filter(F.isnotnull(axis)).groupBy(axis).agg(F.count("*").alias("weight"))
    )
    ranked_df = add_row_numbers(counts_df, [], [axis], through=F.col("weight"))
    return _to_step_array(
        ranked_df.groupBy(_bucket_by_weight_midpoint(1 << bits).alias("level")).agg(
            F.min(axis).alias("start")
        )
    )


def _compute_run_boundaries(
    keyed_df: DataFrame, weight: Column, n_shards: int, runs_per_shard: int
) -> DataFrame:
    """Return the ``start``, ``shard`` and first ``slot`` of each non-empty ``run``.

    Like the ``place`` column, ``start`` is a sort key plus the row's index among duplicates of that key. Each row
    belongs to the run whose share of the cumulative weight contains the row's midpoint.
    """
    n_runs = n_shards * runs_per_shard
    key_counts_df = keyed_df.groupBy("key").agg(
        F.max(weight).alias("weight"), F.count("*").alias("n")
    )
    ranked_df = add_row_numbers(
        key_counts_df, [], ["key"], through=F.expr("weight * n"), n_through=F.col("n")
    )

    def midpoint_sql(dup_index: str) -> str:
        return f"CAST(2 * through - (2 * (n - {dup_index}) - 1) * weight AS DECIMAL(20)) * {n_runs}"

    def run_id_sql(dup_index: str) -> str:
        return f"int({midpoint_sql(dup_index)} DIV (2 * through_total))"

    step_sql = f"(2BD * weight * {n_runs})"
    first_dup_index_sql = f"greatest((2BD * through_total * run - {midpoint_sql('0')} + {step_sql} - 1) DIV {step_sql}, 0) AS repeat"
    candidate_runs_df = ranked_df.selectExpr(
        "*", f"explode(sequence({run_id_sql('0')}, {run_id_sql('(n - 1)')})) AS run"
    )
    grouped_by_run = (
        candidate_runs_df.selectExpr("*", first_dup_index_sql)
        .filter(f"{run_id_sql('repeat')} = run")
        .groupBy("run")
    )
    starts_df = grouped_by_run.agg(
        F.expr("min(struct(key, repeat)) AS start"),
        F.expr("min(n_through - n + repeat) AS slot"),
    )
    starts_df = starts_df.withColumn(
        "shard", F.expr(f"CAST(run DIV {runs_per_shard} AS INT)")
    )
    return stored(
        starts_df.withColumn(
            "slot", F.col("slot") - F.min("slot").over(Window.partitionBy("shard"))
        )
    )


def _with_run_boundaries(
    rows: DataFrame, boundaries_df: DataFrame, n_runs: int
) -> DataFrame:
    """Add each row's sort position (``place``) and run boundary (``cut``), numbering only duplicates that span runs."""
    assigned_df = _refine_run_boundaries(
        rows.withColumn("place", F.expr(f"struct(key, {2**63 - 1} AS repeat)")),
        boundaries_df,
        n_runs,
    )
    if boundaries_df.filter("start.repeat > 0").isEmpty():
        return assigned_df
    is_split_key = F.expr("cut.start.key = key AND cut.start.repeat > 0")
    order_cols = F.xxhash64(F.to_json("row")).alias(
        "row_hash"
    ), F.monotonically_increasing_id().alias("serial")
    duplicates_df = stored(
        assigned_df.filter(is_split_key).select("key", "row", *order_cols)
    )
    numbered_df = add_row_numbers(duplicates_df, ["key"], ["row_hash", "serial"])
    split_keys_df = numbered_df.selectExpr(
        "key", "row", "struct(key, position - 1 AS repeat) AS place"
    )
    return assigned_df.filter(~is_split_key).unionByName(
        _refine_run_boundaries(split_keys_df, boundaries_df, n_runs)
    )


def _refine_run_boundaries(
    rows: DataFrame, boundaries_df: DataFrame, n_runs: int, stride: int = 1
) -> DataFrame:
    """Add ``cut``, the last boundary at or before ``place``, searching the first boundary of every ``stride`` runs."""
    level_boundaries_df = (
        first_per_key(boundaries_df, [F.expr(f"run DIV {stride}")], ["run"])
        if stride > 1
        else boundaries_df
    )
    if n_runs <= stride * _FAN_OUT:
        return rows.withColumn(
            "cut", _lookup_step(_to_step_array(level_boundaries_df), F.col("place"))
        )
    steps = F.sort_array(F.collect_list(F.struct(*boundaries_df.columns))).alias(
        "steps"
    )
    nodes_df = level_boundaries_df.groupBy(
        F.expr(f"run DIV {stride * _FAN_OUT} AS node")
    ).agg(steps)
    coarse_df = _refine_run_boundaries(
        rows, boundaries_df, n_runs, stride * _FAN_OUT
    ).withColumn("node", F.expr(f"cut.run DIV {stride * _FAN_OUT}"))
    refined_df = coarse_df.join(F.broadcast(nodes_df), "node", "left").withColumn(
        "cut", _lookup_step(F.col("steps"), F.col("place"))
    )
    return refined_df.drop("node", "steps")


def _to_step_array(df: DataFrame) -> Column:
    """Collect a small DataFrame into a sorted array literal. ``start`` must increase with the first column."""
    steps_json = df.agg(
        F.to_json(F.sort_array(F.collect_list(F.struct(*df.columns))))
    ).first()[0]
    return F.from_json(F.lit(steps_json), ArrayType(df.schema))


def _lookup_step(steps: Column, value: Column) -> Column:
    """Binary search for the last step with ``start <= value``. Return null if there is none."""
    n_strides = F.length(F.bin(F.size(steps)))
    strides = F.slice(
        lookup_literal([1 << bit for bit in range(30, -1, -1)], "array<int>"),
        -n_strides,
        n_strides,
    )

    def binary_search(target: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            return F.when(
                F.get(steps, index + stride)["start"] <= target, index + stride
            ).otherwise(index)

        return F.get(steps, F.aggregate(strides, F.lit(-1), advance))

    return let(value, binary_search)
