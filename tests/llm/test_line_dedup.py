"""Test line-level deduplication against a pure Python reference implementation."""

import random
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from prospectra.llm import jobs, line_dedup
from prospectra.llm.line_dedup import drop_common_lines
from prospectra.registry import get_reference_sql
from tests.llm.corpus import (
    make_corpus_df,
    get_executed_plan,
    make_text,
    with_extra_columns,
)
from tests.support.compare import collect_sorted_tuples

RESULT_COLUMNS = "doc_id", "text", "n_lines", "n_dropped", "dropped"
FOOTER = "Subscribe to the made-up newsletter for more of this"


def reference_line_dedup(rows, min_documents=5, min_length=40):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    keep_id_by_line = {
        line: max(ids, key=lambda x: (x is not None, x))
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= min_documents and len(line) >= min_length
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        dropped_indices = [
            i
            for i, line in enumerate(lines)
            if keep_id_by_line.get(normalize(line), doc_id) != doc_id
        ]
        deduped_text = "\n".join(
            line
            for line in lines
            if keep_id_by_line.get(normalize(line), doc_id) == doc_id
        )
        yield doc_id, text and deduped_text, len(lines), len(
            dropped_indices
        ), dropped_indices


def assert_matches_reference(spark, rows, *limits):
    actual = collect_sorted_tuples(
        drop_common_lines(make_corpus_df(spark, rows), *limits), *RESULT_COLUMNS
    )
    assert sorted(actual, key=repr) == sorted(
        reference_line_dedup(rows, *limits), key=repr
    )
    return actual


def test_keeps_all_occurrences_only_in_document_with_highest_id(spark):
    rows = [(n, f"own {n}\n{FOOTER}") for n in range(3)]
    rows += [(3, f"\t{FOOTER.upper()} \r"), (4, f"{FOOTER}\n\n{FOOTER}\n")]
    assert assert_matches_reference(spark, rows) == [
        *((n, f"own {n}", 2, 1, [1]) for n in range(3)),
        (3, "", 1, 1, [0]),
        (4, f"{FOOTER}\n\n{FOOTER}\n", 4, 0, []),
    ]


def test_thresholds_count_code_points_and_distinct_documents(spark):
    doc_counts = {"🎓" * 40: 5, "é" * 39: 6, f"  {'x' * 39}\t": 6, "y" * 40: 4}
    rows = [
        (n, "\n".join(line for line in [*doc_counts] * 2 if n < doc_counts[line]))
        for n in range(6)
    ]
    assert [row[3] for row in assert_matches_reference(spark, rows)] == [
        2,
        2,
        2,
        2,
        0,
        0,
    ]


@pytest.mark.parametrize("limits", [(5, 40), (2, 0), (1, 3)])
def test_random_lines_and_edge_case_rows_match_reference(spark, limits):
    rng = random.Random(0)
    shared_lines = [make_text(rng.randrange(12), seed, "fr") for seed in range(40)]
    formatters = [
        str,
        str,
        str.upper,
        str.title,
        "\v{}\f ".format,
        "\xa0{}".format,
        "{}\r".format,
        "{} ".format,
    ]

    def make_random_text():
        return "\n".join(
            rng.choice(formatters)(rng.choice(shared_lines))
            for _ in range(rng.randrange(9))
        )

    rows = [(n - 5, make_random_text()) for n in range(120)] + [
        (200, None),
        (201, ""),
        (202, "\n"),
        (7, make_random_text()),
    ]
    rows += [
        (None, make_random_text()),
        (None, make_random_text()),
        (None, None),
        *[rows[3]] * 6,
    ]
    assert sum(row[3] for row in assert_matches_reference(spark, rows, *limits)) > 50


def test_does_not_truncate_long_texts_or_lines(spark):
    long_line = make_text(200_000, 1)
    many_lines = "\n".join(f"{FOOTER} {n % 2 * n}" for n in range(100_000))
    rows = [
        (1, f"{many_lines}\n{long_line}"),
        (2, f"{long_line}\n{FOOTER} 0"),
        (3, f"{long_line}!"),
    ]
    assert [row[3] for row in assert_matches_reference(spark, rows, 2)] == [
        50_001,
        0,
        0,
    ]


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    docs_df = make_corpus_df(spark, [(1, FOOTER, "en", "web"), (2, FOOTER)])
    result_df = drop_common_lines(
        with_extra_columns(
            docs_df, "row", "document", "hash", "pos", "col", "a.b", "Dropped"
        ),
        2,
    )
    assert collect_sorted_tuples(result_df) == [
        (1, "", "en", "web", *["mine"] * 6, [0], 1, 1),
        (2, FOOTER, None, None, *["mine"] * 6, [], 1, 0),
    ]


def test_empty_input_returns_empty_result(spark):
    assert assert_matches_reference(spark, []) == []


def test_skewed_line_uses_salted_join_without_python_udf_or_broadcast(
    spark, with_settings, monkeypatch
):
    with_settings(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "10m",
        }
    )
    monkeypatch.setattr(line_dedup, "stored", lambda df: df)
    result_df = drop_common_lines(
        spark.range(3000).select(
            F.col("id").alias("doc_id"), F.lit(FOOTER).alias("text")
        )
    )
    plan = get_executed_plan(result_df)
    assert "Python" not in plan and "Broadcast" not in plan
    assert any(
        "SortMergeJoin [hash" in line and "salt" in line for line in plan.splitlines()
    )
    assert collect_sorted_tuples(result_df.filter("n_dropped = 0"), "doc_id") == [
        (2999,)
    ]


def test_job_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
        expected = sorted(
            conn.execute(get_reference_sql("remove_common_lines")).fetchall()
        )
    assert any(row[2] for row in expected)
    assert (
        collect_sorted_tuples(jobs.remove_common_lines(spark, sample_dir)) == expected
    )
