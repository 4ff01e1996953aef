"""Test numbers that exceed Spark decimal or double precision, using Python fractions as the reference."""

import random
from fractions import Fraction
from itertools import product

import pytest

from prospectra.functions import decimals
from prospectra.operators import profiling, scores
from prospectra.registry import JOBS
from tests.support.compare import collect_sorted_tuples
from tests.support.tables import RUN_IDS, SITE, make_table_df, record, write_tables


def make_tiny_decimal(n_decimals, digit=1):
    return f".{digit:0{n_decimals}d}"


def random_decimal_digits(rng):
    return "".join(rng.choices(["0" * 9, "9" * 9, "0", "1", "9"], k=rng.randint(1, 8)))


def test_order_keys_preserve_numeric_order(spark):
    rng = random.Random(0)
    integer_parts = ["0", "00", "7", "007", "10", "9" * 45, "1" + "0" * 45]
    values = [
        sign + integer_part
        for sign, integer_part in product(["", "+", "-"], integer_parts)
    ]
    values += [f"{value}.{random_decimal_digits(rng)}" for value in values * 6] + [
        "-0.000",
        "-7.1",
        "-7.10",
        "-7.101",
    ]
    keyed_df = spark.createDataFrame(
        [(value,) for value in values], "text string"
    ).select("text", decimals.order_key("text"))
    numbers = [(Fraction(value), key) for value, key in keyed_df.collect()]
    assert all(
        (a < b, a == b) == (x < y, x == y)
        for (a, x), (b, y) in product(numbers, repeat=2)
    )


def test_distances_and_sums_are_exact_across_digit_groups(spark):
    rng = random.Random(1)
    values = [
        "0",
        "220",
        *(
            f"{rng.choice([0, 99, 100, 219])}.{random_decimal_digits(rng)}"
            for _ in range(40)
        ),
    ]
    pairs_df = spark.createDataFrame(
        list(product(values, repeat=2)), "a string, b string"
    )
    digits_df = pairs_df.withColumns(
        {"x": decimals.to_digits("a"), "y": decimals.to_digits("b")}
    )
    result_df = digits_df.select(
        "a",
        "b",
        decimals.distance("x", "y"),
        decimals.add_decimals("x", "y"),
        decimals.digits_to_double("x"),
    )
    for a, b, distance, total, double in result_df.collect():
        assert Fraction(f"0.{distance}0") * 1000 == abs(Fraction(a) - Fraction(b))
        assert Fraction(f"0.{total}0") * 1000 == Fraction(a) + Fraction(b)
        assert double == float(a) and not (
            distance.endswith("0") or total.endswith("0")
        )


@pytest.mark.parametrize(
    ("texts", "bins"),
    [
        (
            [
                "0",
                "20",
                "7",
                "6." + "9" * 20,
                "7" + make_tiny_decimal(20),
                "19." + "9" * 60,
            ],
            20,
        ),
        ([str(10**24 + offset) for offset in (0, 1, 2, 3, 19, 20, 39, 40)], 20),
        (["-" + "9" * 400, "9" * 400, "-0" + make_tiny_decimal(400), "0", "-0"], 20),
        (["5" + make_tiny_decimal(45, digit) for digit in (1, 2, 11, 21)], 20),
        (["0", "1", "0." + "3" * 50, "0." + "3" * 49 + "4"], 3),
    ],
)
def test_histogram_assigns_high_precision_values_near_bin_edges(spark, texts, bins):
    numbers = list(map(Fraction, texts))
    expected_bins = [
        min(bins, (x - min(numbers)) * bins // (max(numbers) - min(numbers)) + 1)
        for x in numbers
    ]
    histogram_df = profiling.compute_histogram(
        spark.createDataFrame([(text,) for text in texts], "text string"), "text", bins
    )
    assert collect_sorted_tuples(histogram_df, "bin", "n_scores") == [
        (i, expected_bins.count(i)) for i in range(1, bins + 1)
    ]


def test_out_of_range_history_score_is_invalid_despite_double_rounding(spark):
    values = list(
        map(
            "".join,
            product(
                "+-",
                ["0", "00", "220"],
                ["", ".00", make_tiny_decimal(20), make_tiny_decimal(400)],
            ),
        )
    )
    values += [
        "219." + "9" * 30,
        " 0220" + make_tiny_decimal(30),
        "120.5",
        "22.01",
        "1.2201",
        "1220.5",
    ]
    records_df = make_table_df(
        spark,
        "detail_records",
        [record(n, score_history={"2024": value}) for n, value in enumerate(values)],
    )
    expected = [(n, 0 <= Fraction(value) <= 220) for n, value in enumerate(values)]
    assert (
        collect_sorted_tuples(
            scores.checked_scores(records_df, "record_id"), "record_id", "is_valid"
        )
        == expected
    )
    assert collect_sorted_tuples(
        scores.get_valid_scores(records_df, "record_id"), "record_id"
    ) == [(n,) for n, is_valid in expected if is_valid]
    merged_df = scores.merge_score_histories(records_df, records_df, range(2024, 2025))
    assert (
        collect_sorted_tuples(
            merged_df.selectExpr("record_id", "size(score_history) = 1")
        )
        == expected
    )


@pytest.mark.parametrize("n_decimals", [20, 45])
def test_similarity_ranking_and_five_point_threshold_use_full_precision(
    spark, tmp_path, n_decimals
):
    cutoffs = [
        "100",
        "105" + make_tiny_decimal(n_decimals, 2),
        "94." + "9" * n_decimals,
        "105" + make_tiny_decimal(n_decimals),
        "0" * 22 + "095",
    ]
    records = [
        record(n, cutoff=cutoff, institution=f"I{n}", specialization="Law")
        for n, cutoff in enumerate(cutoffs)
    ]
    result_df = JOBS["similar_programs"](
        spark, write_tables(tmp_path, detail_records=records)
    )
    expected = []
    for record_id, cutoff in enumerate(cutoffs):
        gaps = [
            (Fraction(value) - Fraction(cutoff), other_id)
            for other_id, value in enumerate(cutoffs)
            if other_id != record_id
        ]
        for position, (gap, other_id) in enumerate(
            sorted(gaps, key=lambda pair: (abs(pair[0]), pair[1]))[:3], 1
        ):
            difficulty = "Higher" if gap > 5 else "Lower" if gap < -5 else "Similar"
            expected.append((record_id, position, other_id, float(gap), difficulty))
    assert [row[2::2] for row in expected[:3]] == [
        (4, "Similar"),
        (2, "Lower"),
        (3, "Higher"),
    ]
    assert collect_sorted_tuples(result_df) == expected


def test_student_matches_ranks_and_alerts_use_full_precision(spark, tmp_path):
    cutoffs = [
        ("A", "120"),
        ("B", "120" + make_tiny_decimal(30)),
        ("C", "119." + "9" * 30),
        ("C", "120" + make_tiny_decimal(30)),
    ]
    records = [
        record(
            n, cutoff=cutoff, institution=name, training_field="Law", run_id=RUN_IDS[1]
        )
        for n, (name, cutoff) in enumerate(cutoffs)
    ]
    input_dir = write_tables(
        tmp_path,
        detail_records=[
            *records,
            *(record(10 + n, str(10000 + n), "125") for n in range(2)),
        ],
        student_profiles=[dict(student_id=1, site=SITE, bac_value="1", score=120.0)],
        bac_tracks=[dict(bac_value="1", bac_text="T1", prefix="1")],
    )
    assert collect_sorted_tuples(
        JOBS["match_students"](spark, input_dir), "position", "record_id"
    ) == [(1, 0), (2, 2)]
    ranks_df = JOBS["institution_positioning"](spark, input_dir)
    assert collect_sorted_tuples(ranks_df, "institution_key", "selectivity_rank") == [
        ("A", 2),
        ("B", 1),
        ("C", 2),
    ]
    assert collect_sorted_tuples(
        JOBS["stream_score_alerts"](spark, input_dir), "ramz_code", "direction"
    ) == [("10000", "down")]
