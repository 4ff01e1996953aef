"""Test operators that split large groups against brute-force results. Thresholds are lowered to force splitting."""

import random
from itertools import accumulate, product
from statistics import fmean, median

import pytest
from pyspark.sql import functions as F

from prospectra.operators import (
    fuzzy,
    graphs,
    joins,
    link_graph,
    matching,
    profiling,
    ranking,
)
from prospectra.plans import links as link_jobs
from prospectra.plans.inputs import load_current_offerings
from prospectra.sources.tables import read_table
from tests.support import plain
from tests.support.compare import assert_same_rows, rows_of, collect_sorted_tuples
from tests.support.tables import (
    SITE,
    detail_url,
    make_table_df,
    record,
    make_response,
    write_tables,
)


@pytest.fixture
def chance():
    return random.Random(0)


@pytest.mark.parametrize("keys", [["key"], []])
def test_rows_are_numbered_across_partitions(spark, with_settings, chance, keys):
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (chance.choice("aaabcd") if keys else "a", row_id, row_id % 3)
        for row_id in chance.sample(range(-(2**61), 2**61), 2000)
    ]
    df = spark.createDataFrame(rows, "key string, id long, amount long")
    expected = []
    for key in "abcd":
        group = sorted(row for row in rows if row[0] == key)
        running_totals = list(accumulate(amount for _, _, amount in group))
        expected += [
            (key, row[1], i + 1, len(group), running_totals[i])
            for i, row in enumerate(group)
        ]
    numbered_df = ranking.add_row_numbers(df, keys, ["id"], so_far=F.col("amount"))
    assert (
        collect_sorted_tuples(
            numbered_df, "key", "id", "position", "position_total", "so_far"
        )
        == expected
    )


def test_medians_are_exact_across_blocks(spark, chance):
    groups = {
        size: [chance.randrange(40) / 4 for _ in range(size)]
        for size in [*range(1, 30), 500, 501]
    }
    df = spark.createDataFrame(
        [(key, value) for key, values in groups.items() for value in values],
        "key int, value double",
    )
    expected = [
        dict(
            key=key,
            count=key,
            min=min(values),
            max=max(values),
            mean=fmean(values),
            median=median(values),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(
        rows_of(ranking.describe_values(df, ["key"], "value", F.floor("value"))),
        expected,
    )


def test_salted_lookup_matches_left_join_and_distributes_hot_and_null_keys(
    spark, with_settings
):
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(4000).selectExpr(
        "id", "elt(int(id % 4) + 1, 'hot', 'unknown', NULL, string(id)) AS key"
    )
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("3", 2), (None, 3)], "key string, value int"
    )
    joined_df = joins.salted_lookup(skewed_df, lookup_df, "key", hot_rows=100)
    assert collect_sorted_tuples(
        joined_df, "id", "key", "value"
    ) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "key", "left"), "id", "key", "value"
    )
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 700
    )


def test_connected_components_handles_long_chains_and_large_stars(spark, chance):
    nodes = chance.sample(range(10_000), 700)
    chain = nodes[:400]
    star = nodes[400:690]
    ring = nodes[690:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(ring, ring[1:] + ring[:1]),
    ]
    result_df = graphs.connected_components(
        spark.createDataFrame(edges * 2, "a long, b long")
    )
    assert collect_sorted_tuples(result_df) == sorted(
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    )


def test_click_depths_are_independent_of_block_size(spark, awkward_dir):
    depths_df = link_graph.compute_click_depths(
        read_table(spark, awkward_dir, "responses"), block_links=5
    )
    assert_same_rows(rows_of(depths_df), plain.link_depths(awkward_dir))


def test_shortest_depths_use_shorter_path_through_other_blocks(spark, with_settings):
    with_settings({"spark.sql.shuffle.partitions": "2"})
    chain = [(f"n{i}", 0, f"n{i + 1}", 0) for i in range(2000)]
    cross_block_edges = [
        ("n0", 0, "x", 1),
        ("x", 1, "y", 2),
        ("y", 2, "n1500", 0),
        ("n2000", 0, "end", 3),
        ("lost", 3, "n0", 0),
    ]
    edges_df = spark.createDataFrame(
        chain + cross_block_edges,
        "node string, block long, target string, target_block long",
    )
    depths_df = graphs.compute_shortest_depths(
        edges_df, spark.createDataFrame([("n0", 0)], "node string, block long")
    )
    expected = {f"n{i}": i if i < 1500 else i - 1497 for i in range(2001)} | {
        "x": 1,
        "y": 2,
        "end": 504,
    }
    assert dict(collect_sorted_tuples(depths_df)) == expected


def test_shortest_depths_converge_in_few_iterations_on_long_cross_block_chain(
    spark, monkeypatch, with_settings
):
    with_settings({"spark.sql.shuffle.partitions": "2"})
    links = [
        (page, target)
        for page in range(1000)
        for target in (page + 1, page - 1, 0)
        if 0 <= target < 1000
    ]
    links.append((300, 900))
    rows = [
        (f"n{page}", page % 97, f"n{target}", target % 97) for page, target in links
    ]
    edges_df = spark.createDataFrame(
        rows, "node string, block long, target string, target_block long"
    )
    calls, original_follow = [], graphs._follow
    monkeypatch.setattr(
        graphs, "_follow", lambda *args: calls.append(1) or original_follow(*args)
    )
    depths_df = graphs.compute_shortest_depths(
        edges_df, spark.createDataFrame([("n0", 0)], "node string, block long")
    )
    assert dict(collect_sorted_tuples(depths_df)) == {
        f"n{page}": min(page, 301 + abs(page - 900)) for page in range(1000)
    }
    assert len(calls) < 50


@pytest.mark.parametrize("crowd", [2, 200])
def test_fuzzy_join_finds_all_pairs_within_two_edits(spark, chance, crowd):
    def mutate(text):
        index = chance.randrange(len(text) + 1)
        return (
            text[:index]
            + chance.choice(["", "a", "🎓"])
            + text[index + chance.randrange(2) :]
        )

    right_texts = {
        "".join(chance.choices("ab🎓", k=chance.choice([0, 1, 2, 3, 7, 8, 9, 17, 30])))
        for _ in range(60)
    }
    right_texts |= {
        "higher institute of " + "".join(chance.choices("abc", k=4)) for _ in range(20)
    }
    left_texts = {mutate(mutate(text)) for text in sorted(right_texts) * 6} | {
        mutate(mutate(mutate(text))) for text in sorted(right_texts)
    }
    left_df, right_df = (
        spark.createDataFrame([(1, text) for text in texts], "key int, text string")
        for texts in (left_texts, right_texts)
    )
    result_df = fuzzy.fuzzy_join(
        left_df, right_df.toDF("key", "other"), ["key"], "text", "other", crowd
    )
    distances = (
        (left, right, plain.edit_distance(left, right))
        for left, right in product(left_texts, right_texts)
    )
    assert collect_sorted_tuples(result_df, "text", "other", "distance") == sorted(
        pair for pair in distances if pair[2] <= 2
    )


@pytest.mark.parametrize("band_rungs", [3, 1000])
def test_nearest_alternatives_skip_long_runs_of_same_institution(
    spark, chance, band_rungs
):
    institutions = chance.choices("ABC", [60, 2, 1], k=600)
    rows = [
        (record_id, chance.randrange(200), institution)
        for record_id, institution in enumerate(institutions)
    ]
    offerings = [
        record(
            record_id, cutoff=str(cutoff), institution=institution, specialization="Law"
        )
        for record_id, cutoff, institution in rows
    ]
    expected = []
    for record_id, cutoff, institution in rows:
        nearest = sorted(
            (abs(other_cutoff - cutoff), other_id)
            for other_id, other_cutoff, other_institution in rows
            if other_institution != institution
        )
        expected += [
            (record_id, position, other_id)
            for position, (_, other_id) in enumerate(nearest[:3], 1)
        ]
    result_df = matching.find_nearest_alternatives(
        make_table_df(spark, "detail_records", offerings), band_rungs=band_rungs
    )
    assert (
        collect_sorted_tuples(result_df, "record_id", "position", "other_record_id")
        == expected
    )


def test_recommendations_are_independent_of_band_size(spark, awkward_dir):
    students_df, tracks_df = (
        read_table(spark, awkward_dir, name)
        for name in ("student_profiles", "bac_tracks")
    )
    result_df = matching.find_reachable_offerings(
        students_df, load_current_offerings(spark, awkward_dir), tracks_df, band_rungs=1
    )
    assert_same_rows(rows_of(result_df), plain.sql_rows(awkward_dir, "match_students"))


def test_expansion_continues_until_code_gap_exceeds_probe_range(
    spark, tmp_path, chance
):
    gaps = chance.choices([1, 37, 99, 100, 500, 899, 900], k=150)
    codes = list(accumulate([10101, *gaps, 1100, 5, 5]))
    probes = [
        make_response(i, detail_url(f"1{code}"), method="HEAD")
        for i, code in enumerate([10100, *codes])
    ]
    data_dir = write_tables(
        tmp_path,
        responses=probes,
        bac_tracks=[dict(bac_value="1", bac_text="T1", prefix="1")],
    )
    actual = rows_of(link_jobs.expand_until_stable(spark, data_dir))
    assert_same_rows(actual, plain.expand_until_stable(data_dir))
    assert {(row["site"], int(row["ramz_code"])) for row in actual} == {
        (SITE, code) for code in codes[:-3]
    }
    assert max(row["found_round"] for row in actual) > 40


@pytest.mark.parametrize(
    ("values", "span", "counts"),
    [
        (["0", "10", "200", "-", "", "12,5", "NaN"], (0, 200), {1: 1, 2: 1, 20: 1}),
        (["5", "5.0"], (4.5, 5.5), {11: 2}),
        (["0.1", "0.3", "0.7", "2.1"], (0.1, 2.1), {1: 1, 3: 1, 7: 1, 20: 1}),
        (["0", "26" + "0" * 38, "1" + "0" * 40], (0, 1e40), {1: 1, 6: 1, 20: 1}),
    ],
)
def test_histogram_edges(spark, values, span, counts):
    bins = collect_sorted_tuples(
        profiling.compute_histogram(
            spark.createDataFrame([(value,) for value in values], "score string"),
            "score",
        )
    )
    assert [(bin_number, count) for bin_number, _, _, count in bins] == [
        (i, counts.get(i, 0)) for i in range(1, 21)
    ]
    assert (bins[0][1], bins[-1][2]) == pytest.approx(span)
