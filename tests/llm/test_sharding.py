import random
import zlib
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from prospectra.llm import jobs, sharding
from prospectra.llm.sharding import (
    hilbert_index,
    read_box,
    find_runs_in_box,
    write_shards,
)
from tests.llm.corpus import make_corpus_df, with_extra_columns
from tests.support.compare import rows_of, collect_sorted_tuples


def validate_and_group_shards(sharded_df):
    """Return each shard's rows in slot order, asserting that slots are contiguous and shards are in Hilbert order."""
    rows = sorted(rows_of(sharded_df), key=lambda row: (row["shard"], row["slot"]))
    shards = defaultdict(list)
    for row in rows:
        assert row["slot"] == len(shards[row["shard"]])
        shards[row["shard"]].append(row)
    assert all(
        a["curve_index"] <= b["curve_index"] and a["run"] <= b["run"]
        for a, b in pairwise(rows)
    )
    return shards


@pytest.mark.parametrize(("n", "bits"), [(1, 4), (2, 5), (3, 3), (4, 3), (6, 2)])
def test_hilbert_index_is_bijective_and_consecutive_cells_are_adjacent(spark, n, bits):
    coords = [
        F.expr(f"int(shiftright(id, {axis * bits}) % {1 << bits}) AS x{axis}")
        for axis in range(n)
    ]
    cells = collect_sorted_tuples(
        spark.range(1 << n * bits).select(
            hilbert_index(coords, bits).alias("index"), *coords
        )
    )
    assert [index for index, *_ in cells] == list(range(1 << n * bits))
    assert all(
        sum(abs(x - y) for x, y in zip(a[1:], b[1:])) == 1 for a, b in pairwise(cells)
    )


def test_balances_rows_and_range_filter_on_either_dimension_skips_most_files(
    spark, tmp_path
):
    rng = random.Random(1)
    rows = [
        (n, "x" * 9, rng.expovariate(1), f"host{rng.randrange(100):02}")
        for n in range(3001)
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, quality double, host string"
    )
    shards = validate_and_group_shards(
        write_shards(
            docs_df, str(tmp_path), ["quality", "host"], 16, "rows", file_bytes=500
        )
    )
    assert list(shards) == list(range(16)) and {
        len(shard_rows) for shard_rows in shards.values()
    } == {187, 188}
    assert (
        len(find_runs_in_box(spark, str(tmp_path), {}))
        == len(list(tmp_path.glob("documents/*/*/*.parquet")))
        == 64
    )

    quality_range = {"quality": (2.5, 99.0)}
    host_range = {"host": ("host00", "host09")}
    assert [
        len(find_runs_in_box(spark, str(tmp_path), box)) <= 16
        for box in (quality_range, host_range)
    ] == [True, True]
    expected = [
        (doc_id,)
        for doc_id, _, quality, host in rows
        if quality >= 2.5 and host <= "host09"
    ]
    assert (
        collect_sorted_tuples(
            read_box(spark, str(tmp_path), quality_range | host_range), "doc_id"
        )
        == expected
    )


def test_splits_skewed_cell_evenly_regardless_of_input_partitioning(spark, tmp_path):
    docs_df = make_corpus_df(spark, [(n, "same", "en", None) for n in range(50)])
    baseline_df = write_shards(docs_df, f"{tmp_path}/a", ["lang", "source"], 4, "rows")
    assert sorted(map(len, validate_and_group_shards(baseline_df).values())) == [
        12,
        12,
        13,
        13,
    ]
    repartitioned_df = write_shards(
        docs_df.repartition(5), f"{tmp_path}/b", ["lang", "source"], 4, "rows"
    )
    assert collect_sorted_tuples(repartitioned_df) == collect_sorted_tuples(baseline_df)


@pytest.mark.parametrize(
    ("law", "fan_out"), [("bytes", 128), ("bytes", 4), ("rows", 128)]
)
def test_shards_and_slots_match_sort_based_reference_with_duplicate_rows(
    spark, tmp_path, monkeypatch, law, fan_out
):
    monkeypatch.setattr(sharding, "_FAN_OUT", fan_out)
    rng = random.Random(2)
    rows = [
        (
            n,
            "x" * rng.randrange(60),
            rng.choice(["en", "fr", None]),
            f"s{rng.randrange(9)}",
        )
        for n in range(200)
    ]
    rows += [(7000, "y" * 40, "en", "s4")] * 100 + [(7001, "z" * 400, "fr", "s1")] * 3
    docs_df = make_corpus_df(spark, rows)

    def get_quantile_bin(value, col_index):
        non_null_values = [row[col_index] for row in rows if row[col_index] is not None]
        return (
            value
            and (
                2 * sum(other < value for other in non_null_values)
                + non_null_values.count(value)
            )
            * 4
            // (2 * len(non_null_values))
            or 0
        )

    x = F.expr("int(id DIV 4)")
    y = F.expr("int(id % 4)")
    index_by_cell = {
        (a, b): index
        for a, b, index in spark.range(16)
        .select(x, y, hilbert_index([x, y], 2))
        .collect()
    }
    tiebreakers = {
        doc_id: hashes
        for doc_id, *hashes in docs_df.select(
            "doc_id", F.xxhash64("text"), F.xxhash64("doc_id")
        ).collect()
    }
    rows = sorted(
        rows,
        key=lambda row: (
            index_by_cell[get_quantile_bin(row[2], 2), get_quantile_bin(row[3], 3)],
            tiebreakers[row[0]],
        ),
    )
    weights = [len(row[1]) + 1 if law == "bytes" else 1 for row in rows]
    shard_ids = [
        (2 * sum(weights[:i]) + weight) * 16 // (2 * sum(weights))
        for i, weight in enumerate(weights)
    ]
    expected = [
        (shard, i - shard_ids.index(shard), row[0])
        for i, (shard, row) in enumerate(zip(shard_ids, rows))
    ]

    sharded_df = write_shards(
        docs_df, str(tmp_path), ["lang", "source"], 16, law, bits=2, file_bytes=300
    )
    assert collect_sorted_tuples(sharded_df, "shard", "slot", "doc_id") == expected
    shard_sizes = [
        sum(
            weight
            for row_shard, weight in zip(shard_ids, weights)
            if row_shard == shard
        )
        for shard in range(16)
    ]
    assert all(abs(size - sum(weights) / 16) <= max(weights) for size in shard_sizes)


def test_preserves_edge_case_rows(spark, tmp_path):
    rows = [
        (None, None),
        (None, None),
        (1, ""),
        (2, "é" * 1_000_000, "fr"),
        *[(3, "twice", "en", "web")] * 2,
    ]
    docs_df = with_extra_columns(
        make_corpus_df(spark, rows), "shard", "Slot", "cut", "key", "size"
    )
    sharded_df = write_shards(docs_df, f"{tmp_path}/odd", ["lang"], 16)
    assert sum(map(len, validate_and_group_shards(sharded_df).values())) == 6
    assert collect_sorted_tuples(
        sharded_df, "doc_id", "text", "cut", "size"
    ) == collect_sorted_tuples(docs_df, "doc_id", "text", "cut", "size")
    assert write_shards(
        make_corpus_df(spark, []), f"{tmp_path}/empty", ["lang"], 16
    ).isEmpty()


def test_job_balances_bytes_to_within_one_document(spark, sample_dir):
    docs = collect_sorted_tuples(
        jobs.read_corpus_table(spark, sample_dir), "doc_id", "text"
    )
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in docs
    ]
    result_df = jobs.shard_documents(spark, sample_dir)
    assert (
        collect_sorted_tuples(
            result_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
        )
        == expected
    )
    sizes = [size for _, size, *_ in expected]
    shards = validate_and_group_shards(result_df)
    assert list(shards) == list(range(16))
    assert all(
        abs(sum(row["size"] for row in rows) - sum(sizes) / 16) <= max(sizes)
        for rows in shards.values()
    )
