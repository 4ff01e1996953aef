"""Tests for the physical plan properties that the jobs rely on at scale."""

import contextlib
import io
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from prospectra.models import admission
from prospectra.operators import (
    captures,
    enrichment,
    fetching,
    joins,
    parsing,
    profiling,
)
from prospectra.registry import JOBS
from prospectra.schemas import PROGRAMME_KEY
from prospectra.session import checkpoint
from prospectra.sources.outputs import StoredTable
from prospectra.sources.tables import read_table
from prospectra.streaming import jobs as streaming
from tests.support.tables import (
    detail_url,
    make_enrichment_document,
    make_table_df,
    record,
    make_response,
    write_tables,
)


def get_query_plan(df, *, executed=False):
    if executed:
        df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().split("== Initial Plan ==")[0]


@pytest.fixture(autouse=True)
def whole_plans(with_settings):
    with_settings({"spark.sql.maxMetadataStringLength": "10000"})


def test_parsing_evaluates_udf_once_without_shuffle(spark, sample_dir):
    parsed_df = parsing.parse_archive(
        read_table(spark, sample_dir, "raw_pages"), F.current_timestamp()
    )
    plan = get_query_plan(parsed_df.filter("university <> '' AND phone <> ''"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "job",
    ["page_tag_census", "script_year_scores", "skill_demand", "enrichment_backlog"],
)
def test_flat_html_and_json_parsing_avoids_python_udfs(spark, sample_dir, job):
    plan = get_query_plan(JOBS[job](spark, sample_dir))
    assert "Python" not in plan and plan.count("parseJson") <= 1


def test_latest_captures_prunes_columns_and_applies_group_limit_before_shuffle(
    spark, sample_dir
):
    plan = get_query_plan(
        captures.get_latest_captures(read_table(spark, sample_dir, "responses")).select(
            "url", "status"
        )
    )
    assert re.search(
        r"Exchange hashpartitioning\(url.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert "EqualTo(method,GET)" in plan and "body" not in plan


def test_fetching_shuffles_page_bodies_once_and_never_broadcasts_them(
    spark, sample_dir
):
    links_df, responses_df = (
        read_table(spark, sample_dir, name) for name in ("ramz_links", "responses")
    )
    fetches_df = fetching.fetch_links(links_df, responses_df)
    # The skewed and non-skewed joins reuse one shuffle only if their scans of the captures are identical.
    assert (
        len(
            {
                re.sub(r"#\d+", "", scan)
                for scan in re.findall(
                    "FileScan.*body:string", get_query_plan(fetches_df)
                )
            }
        )
        == 1
    )
    plan = get_query_plan(fetches_df, executed=True)
    assert plan.count("body:string") == plan.count("Exchange hashpartitioning(url") == 1
    assert "Broadcast" not in plan


def test_aqe_splits_skewed_partition_when_other_side_is_aggregated_by_join_key(
    spark, with_settings
):
    with_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(0, 50_000, 1, 8).selectExpr("id", "IF(id % 10 = 0, id, 1) AS key")
    assert "skew=true" in get_query_plan(
        joins.add_group_totals(df, ["key"], F.count("*")), executed=True
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_without_aqe_salts_hot_keys_and_matches_regular_join(
    spark, with_settings, how
):
    with_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    key_expr = "CASE id % 4 WHEN 0 THEN id WHEN 1 THEN 0 WHEN 2 THEN -1 END AS key"
    left_df = spark.range(0, 48_000, 1, 8).selectExpr(
        "map('equal', 'rows') AS payload", key_expr
    )
    right_df = spark.range(2000).selectExpr("id DIV 2 AS key", "id AS entry")
    actual_df = joins.skew_join(left_df, right_df, ["key"], how)
    expected_df = left_df.join(right_df, "key", how)
    assert actual_df.dtypes == expected_df.dtypes
    assert Counter(actual_df.drop("payload").collect()) == Counter(
        expected_df.drop("payload").collect()
    )

    key_counts_df = (
        actual_df.groupBy("key", F.spark_partition_id())
        .count()
        .groupBy("key")
        .agg(F.max("count"), F.sum("count"))
    )
    hot_key_counts = [
        (largest, total)
        for _, largest, total in key_counts_df.collect()
        if total > 10_000
    ]
    assert hot_key_counts and all(
        largest < 0.6 * total for largest, total in hot_key_counts
    )


def test_streaming_sends_html_to_python_once_and_never_shuffles_it(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(streaming, "append_to_files", lambda stream, *_, **__: stream)
    plan = get_query_plan(streaming.incremental_parse(spark, sample_dir))
    transfer_nodes = [
        line
        for line in plan.splitlines()
        if re.search("ArrowEvalPython|MapInArrow|Exchange", line)
    ]
    assert ["html" in line for line in transfer_nodes] == [False, False, True]


def test_catalogue_report_scans_records_twice(spark, sample_dir, monkeypatch):
    plans, checkpoint = [], profiling.checkpoint
    monkeypatch.setattr(
        profiling,
        "checkpoint",
        lambda df: plans.append(get_query_plan(df)) or checkpoint(df),
    )
    plans.append(
        get_query_plan(
            profiling.build_catalogue_report(
                read_table(spark, sample_dir, "detail_records")
            )
        )
    )
    assert sum(plan.count("FileScan") for plan in plans) == 2


def test_site_matching_spreads_colocated_captures_of_large_site_across_partitions(
    spark, with_settings, tmp_path
):
    with_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    data_dir = write_tables(
        tmp_path, responses=[make_response(n, detail_url(n)) for n in range(4000)]
    )
    responses_df = read_table(spark, data_dir, "responses")
    partition_counts_df = (
        captures.match_captures_to_sites(responses_df, responses_df)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) < 700


@pytest.fixture
def many_documents(with_settings, tmp_path):
    """Write test tables and set the broadcast threshold to a quarter of the documents' size on disk."""
    documents = [
        make_enrichment_document(n, {"verification_status": "Verified"})
        for n in range(2000)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        enrichments=documents,
        detail_records=list(map(record, range(2000))),
    )
    size_bytes = sum(
        path.stat().st_size for path in tmp_path.glob("data/enrichments.parquet/*")
    )
    with_settings({"spark.sql.autoBroadcastJoinThreshold": str(size_bytes // 4)})
    return data_dir


@pytest.mark.parametrize("member", ["*", "verification_status", "employment_data.*"])
def test_decoding_keeps_document_size_estimate_above_broadcast_threshold(
    spark, many_documents, member
):
    records_df, documents_df = (
        read_table(spark, many_documents, name)
        for name in ("detail_records", "enrichments")
    )
    latest_df = enrichment.current_documents(documents_df, member)
    for right_df in (latest_df, checkpoint(latest_df)):
        assert "Broadcast" not in get_query_plan(
            joins.skew_join(records_df, right_df, PROGRAMME_KEY)
        )


def test_score_forecasts_do_not_aggregate_or_shuffle_histories(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        admission,
        "checkpoint",
        lambda df: plans.append(get_query_plan(df)) or checkpoint(df),
    )
    histories = (
        {str(year): str(100 + n * year % 17) for year in range(2018, 2025)}
        for n in range(9)
    )
    offerings_df = make_table_df(
        spark,
        "detail_records",
        [record(n, score_history=history) for n, history in enumerate(histories)],
    )
    forecasts_df = admission.predict_admission_scores(offerings_df)
    assert not re.search(
        "Aggregate|Exchange|Window|Sort ",
        "".join([*plans, get_query_plan(forecasts_df)]),
    )
    assert forecasts_df.dropna().count() == 9


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the pre-execution plan of every DataFrame checkpointed or written during the test."""
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = StoredTable._write
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_query_plan(df)) or original_checkpoint(df),
    )
    monkeypatch.setattr(
        StoredTable,
        "_write",
        lambda table, df, target: plans.append(get_query_plan(df))
        or original_write(table, df, target),
    )
    return plans


def test_student_guide_avoids_estimate_based_broadcasts_and_restores_config(
    spark, tmp_path, stored_plans
):
    fields = dict(university="U", institution="I", specialization="Law")
    data_dir = write_tables(
        tmp_path,
        detail_records=[record(1, cutoff="100", **fields)],
        enrichments=[make_enrichment_document(1, {})],
    )
    threshold_keys = [
        "spark.sql.autoBroadcastJoinThreshold",
        "spark.sql.adaptive.autoBroadcastJoinThreshold",
    ]
    original_thresholds = list(map(spark.conf.get, threshold_keys))
    assert JOBS["publish_student_guide"](spark, data_dir).count() == 1
    assert stored_plans and not any("Broadcast" in plan for plan in stored_plans)
    assert list(map(spark.conf.get, threshold_keys)) == original_thresholds


def test_annual_update_shuffles_full_records_twice_and_full_documents_once(
    spark, tmp_path, stored_plans
):
    fields = dict(
        university="U",
        institution="I",
        specialization="Law",
        score_history={"2024": "100"},
    )
    data_dir = write_tables(
        tmp_path,
        detail_records=[record(1, cutoff="100", **fields)],
        enrichments=[make_enrichment_document(1, {})],
    )
    assert JOBS["annual_score_update"](spark, data_dir).count() == 1
    merge_plan, (write_plan,) = stored_plans[0], [
        plan
        for plan in stored_plans
        if "failed_gates" in plan and "future_trends" in plan
    ]
    # The merge shuffles the records and their histories; the write shuffles the records and six other inputs.
    assert (merge_plan.count("Exchange"), write_plan.count("Exchange")) == (2, 7)


def test_repartition_is_skipped_when_a_key_exceeds_skew_threshold(spark):
    df = spark.range(0, 100, 1, 4).selectExpr("id % 2 AS key")

    def count_partitions_per_key(skew_threshold):
        key_partitions_df = joins.repartition_unless_skewed(
            df, ["key"], skew_threshold
        ).select("key", F.spark_partition_id())
        return len(set(key_partitions_df.collect())) / 2

    assert (count_partitions_per_key(50), count_partitions_per_key(49)) == (1, 4)
