"""Tests for readers and writers. The malformed JSON and CSV inputs are synthetic."""

import csv
import io
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from prospectra.operators.ranking import last_per_key
from prospectra.sources import exports
from prospectra.sources.csv_text import parse_csv_records
from prospectra.sources.json_text import parse_json_object, prune_schema
from prospectra.sources.outputs import OutputFolder, resolve_run_id
from tests.support.compare import rows_of, collect_sorted_tuples

SCHEMA = "text string, count long, flag boolean, share double, items array<struct<id: long, name: string>>"
TEXT_STRATEGY = st.text(
    st.sampled_from('",\\\r\n #\t🎓ا') | st.characters(codec="utf-8"), max_size=6
)


def decode(spark, *payloads):
    df = spark.createDataFrame([(payload,) for payload in payloads], "payload string")
    return rows_of(
        parse_json_object(df, "payload", StructType.fromDDL(SCHEMA)).drop("payload")
    )


def test_well_formed_requires_single_complete_json_object(spark):
    malformed = [
        None,
        "",
        "null",
        "[]",
        '"{}"',
        '{"count": 1',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'count': 1}",
        '{"share": NaN}',
    ]
    assert [row["well_formed"] for row in decode(spark, " {}\n", *malformed)] == [
        True
    ] + [False] * len(malformed)


def test_type_mismatch_nulls_only_the_affected_field(spark):
    mistyped_row, duplicate_keys_row = decode(
        spark,
        '{"text": 5, "count": "5", "flag": 1, "share": "1.5", "items": [3, {"id": 1.5, "name": "a"}, [], {"id": 2}]}',
        '{"text": "a", "text": "b", "count": 1, "count": true, "flag": false, "share": 1e2, "items": {}}',
    )
    expected_items = [None, {"id": None, "name": "a"}, None, {"id": 2, "name": None}]
    assert mistyped_row == dict(
        well_formed=True,
        text=None,
        count=None,
        flag=None,
        share=None,
        items=expected_items,
    )
    assert duplicate_keys_row == dict(
        well_formed=True, text="b", count=None, flag=False, share=100.0, items=None
    )


def test_duplicate_json_keys_keep_last_value_on_both_sides_of_self_join(
    spark, with_settings
):
    with_settings({"spark.sql.variant.allowDuplicateKeys": "false"})
    payload = '{"count": 1, "count": 2, "items": [{"id": 3, "id": 4}]}'
    df = spark.createDataFrame([(0, payload)], "n int, payload string")
    parsed_df = parse_json_object(df, "payload", StructType.fromDDL(SCHEMA))
    # Spark copies the parser for the right side of the join, and each copy reads the config at execution time.
    assert collect_sorted_tuples(
        parsed_df.select("n", "count").join(
            parsed_df.selectExpr("n", "items[0].id"), "n"
        )
    ) == [(0, 2, 4)]


@pytest.mark.usefixtures("spark")
def test_prune_schema_keeps_only_requested_fields():
    schema = StructType.fromDDL(SCHEMA)
    assert prune_schema(schema, ["*"]) == schema
    assert prune_schema(schema, ["flag", "items.id"]) == StructType.fromDDL(
        "flag boolean, items array<struct<id: long>>"
    )
    with pytest.raises(KeyError):
        prune_schema(schema, ["items.missing"])


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    records=st.lists(
        st.lists(TEXT_STRATEGY, min_size=1, max_size=4), min_size=30, max_size=30
    )
)
def test_parses_stdlib_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["header"], *records])
    parsed_df = parse_csv_records(
        spark.createDataFrame([(buffer.getvalue(),)], "content string")
    )
    assert collect_sorted_tuples(parsed_df, "position", "fields") == list(
        enumerate(records, 1)
    )


def test_long_csv_field_is_not_truncated(spark):
    parsed_df = parse_csv_records(
        spark.createDataFrame([('header\n"' + 'a""\n' * 200_000,)], "content string")
    )
    assert collect_sorted_tuples(parsed_df, "fields") == [(['a"\n' * 200_000],)]


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(TEXT_STRATEGY, min_size=150, max_size=150))
def test_json_and_csv_exports_round_trip(spark, texts):
    texts = [
        None,
        "",
        '""',
        "\\",
        "\r",
        "\r\n",
        "\x00",
        "a\x00b",
        "\N{BYTE ORDER MARK}",
        *texts,
    ]
    rows = [
        (row_id, text, {text or "key": text}) for row_id, text in enumerate(texts)
    ] + [(-1, "a", {}), (-2, "b", None)]
    df = spark.createDataFrame(
        rows, "id long, text string, history map<string, string>"
    )
    json_df, csv_df = exports.export_json_and_csv(
        df, OutputFolder(spark), "rows", resolve_run_id(None)
    )
    assert sorted(map(tuple, json_df.collect())) == sorted(rows)
    assert sorted(map(tuple, csv_df.collect())) == sorted(
        (row_id, text or None, history) for row_id, text, history in rows
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = OutputFolder(spark, tmp_path).table("numbers")
    table.replace(spark.range(2))
    failing_df = spark.range(0, 4, 1, 4).withColumn(
        "id", F.when(F.col("id") < 3, 9).otherwise(F.raise_error("stopped"))
    )
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(failing_df)
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]

    table.replace(spark.range(5, 6))
    assert collect_sorted_tuples(table.read()) == [(5,)]
    assert Path(table.superseded()[0], "_SUCCESS").exists()


def test_commit_without_success_marker_is_ignored(spark, tmp_path):
    table = OutputFolder(spark, tmp_path).table("numbers")
    incomplete_commit_dir = tmp_path / "numbers" / "commit=000000001-delta-batch0"
    incomplete_commit_dir.mkdir(parents=True)
    (incomplete_commit_dir / "part-0.parquet").write_bytes(b"half a file")
    assert not table.exists()
    table.append(spark.range(1), batch_id=0)
    assert collect_sorted_tuples(table.read()) == [(0,)]


def test_batch_append_and_create_are_idempotent(spark, tmp_path):
    table = OutputFolder(spark, tmp_path).table("numbers")
    for batch_id in (0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert collect_sorted_tuples(table.create(lambda: pytest.fail("built again"))) == [
        (0,),
        (1,),
    ]


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    output_folder = OutputFolder(spark, tmp_path)
    output_folder.table("parts", partition_by="kind").replace(
        spark.range(0).selectExpr("id", "'a' AS kind")
    )
    assert output_folder.table("parts").read().dtypes == [
        ("id", "bigint"),
        ("kind", "string"),
    ]


def test_compaction_preserves_upserted_rows(spark, tmp_path):
    table = OutputFolder(spark, tmp_path).table(
        "latest", merge=lambda df: last_per_key(df, ["key"], ["commit"])
    )
    for batch_id in range(10):
        table.append(
            spark.range(0, 1, 1, 1).selectExpr(
                f"{batch_id % 3} AS key", f"{batch_id} AS step"
            ),
            batch_id,
        )
    assert collect_sorted_tuples(table.read()) == [(0, 9), (1, 7), (2, 8)]
    assert len(table.superseded()) == 8


def test_resolve_run_id_rejects_path_traversal():
    assert resolve_run_id("20250301_120000") == "20250301_120000"
    with pytest.raises(ValueError):
        resolve_run_id("../20250301_120000")
