"""Tests that streaming jobs match batch results regardless of batching, row order, duplicates or replays."""

import random

import pyarrow.parquet as pq
import pytest

from prospectra.operators.ranking import last_per_key
from prospectra.registry import JOBS, get_reference_sql
from prospectra.sources.outputs import OutputFolder
from prospectra.streaming import jobs, state
from tests.support import plain
from tests.support.compare import assert_same_rows, rows_of, collect_sorted_tuples
from tests.support.tables import (
    RUN_IDS,
    add_parquet_file,
    timestamp_at,
    make_enrichment_document,
    link,
    record,
    run_sql,
    table_rows,
    write_tables,
)

JOB_INPUT_TABLES = {
    "incremental_parse": ["raw_pages"],
    "stream_fetch_outcomes": ["responses"],
    "stream_current_captures": ["responses"],
    "stream_link_fetches": ["ramz_links", "responses"],
    "stream_score_alerts": ["detail_records"],
    "stream_employment_stats": ["enrichments"],
    "stream_market_trends": ["job_postings"],
}


def split_into_batches(data_dir, table):
    rows = table_rows(data_dir, table)
    shuffled = random.Random(0).sample(rows, len(rows))
    return [shuffled[batch_index::3] for batch_index in range(3)]


def drop_last_checkpoint_commit(output_dir):
    """Simulate a crash after a batch writes its output but before Spark commits it to the checkpoint."""
    (commits_dir,) = output_dir.glob("_progress/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", JOB_INPUT_TABLES)
def test_streaming_matches_batch_result_after_restarts_and_replays(
    spark, awkward_dir, tmp_path, name
):
    data_dir = write_tables(tmp_path / "data")
    output_dir = tmp_path / "out"
    for batch_index in range(3):
        for table in JOB_INPUT_TABLES[name]:
            add_parquet_file(
                data_dir, table, split_into_batches(awkward_dir, table)[batch_index]
            )
        actual = rows_of(JOBS[name](spark, data_dir, output_dir))
        if batch_index == 1:
            drop_last_checkpoint_commit(output_dir)
    sql = get_reference_sql(name)
    assert_same_rows(
        actual,
        (
            rows_of(run_sql(awkward_dir, sql))
            if sql
            else plain.VERSIONS[name](awkward_dir)
        ),
    )

    written_files = set(output_dir.rglob("part-*"))
    assert_same_rows(rows_of(JOBS[name](spark, data_dir, output_dir)), actual)
    assert set(output_dir.rglob("part-*")) == written_files


def test_url_queue_is_deduplicated_and_append_only(spark, awkward_dir, tmp_path):
    data_dir, output_dir, queue = write_tables(tmp_path / "data"), tmp_path / "out", []
    for rows in split_into_batches(awkward_dir, "ramz_links"):
        add_parquet_file(data_dir, "ramz_links", rows)
        previous_queue, queue = queue, collect_sorted_tuples(
            jobs.stream_new_links(spark, data_dir, output_dir)
        )
        assert set(previous_queue) <= set(queue)
        drop_last_checkpoint_commit(output_dir)
    links = {
        (row["site"], row["url"], row["link_id"])
        for row in table_rows(awkward_dir, "ramz_links")
        if row["url"]
    }
    assert set(queue) <= links
    assert [row[:2] for row in queue] == sorted({row[:2] for row in links})


def test_late_arriving_run_retracts_alert(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    output_dir = tmp_path / "out"

    def ingest_and_collect_alerts(*rows):
        add_parquet_file(data_dir, "detail_records", list(rows))
        return collect_sorted_tuples(
            jobs.stream_score_alerts(spark, data_dir, output_dir),
            "previous_cutoff",
            "cutoff",
            "direction",
        )

    first_record = record(1, "10101", "123.01")
    last_record = record(2, "10101", "128.01", run_id=RUN_IDS[2])
    assert ingest_and_collect_alerts(first_record, last_record) == [
        (123.01, 128.01, "up")
    ]
    assert ingest_and_collect_alerts(record(3, "10101", "126", run_id=RUN_IDS[1])) == []


def count_rows_written(output_dir):
    return sum(
        pq.read_metadata(path).num_rows for path in output_dir.rglob("part-*.parquet")
    )


def test_compaction_bounds_active_commits_without_rewriting_large_base(spark, tmp_path):
    table = OutputFolder(spark, tmp_path).table(
        "state", merge=lambda rows: last_per_key(rows, ["id"], ["commit"])
    )
    table.append(spark.range(0, 50_000, 1, 1).selectExpr("id", "0 AS batch"), 0)
    for batch_id in range(1, 51):
        table.append(
            spark.range(batch_id, batch_id + 2, 1, 1).selectExpr(
                "id", f"{batch_id} AS batch"
            ),
            batch_id,
        )
        assert len(list(tmp_path.glob("state/commit=*"))) - len(table.superseded()) <= 8
    assert count_rows_written(tmp_path) < 50_000 + 50 * 10
    assert collect_sorted_tuples(table.read().filter("batch > 0")) == [
        (row_id, min(row_id, 50)) for row_id in range(1, 52)
    ]
    assert table.read().count() == 50_000


@pytest.mark.parametrize(
    ("name", "table", "row"),
    [
        (
            "stream_score_alerts",
            "detail_records",
            lambda n, site: record(n, cutoff="100", site=site),
        ),
        (
            "stream_employment_stats",
            "enrichments",
            lambda n, site: make_enrichment_document(n, {}, site=site),
        ),
        (
            "stream_link_fetches",
            "ramz_links",
            lambda n, site: link(n, site=site, collected_at=timestamp_at(n)),
        ),
    ],
)
def test_small_batch_does_not_read_or_rewrite_unrelated_history(
    spark, tmp_path, name, table, row
):
    data_dir = write_tables(
        tmp_path / "data", **{table: [row(n, "old.org") for n in range(100)]}
    )
    output_dir = tmp_path / "out"
    JOBS[name](spark, data_dir, output_dir)
    # Corrupt the stored history so that any attempt to read it fails.
    history_files = set(output_dir.rglob("part-*.parquet"))
    for path in history_files:
        path.write_bytes(b"unreadable")
    add_parquet_file(data_dir, table, [row(1000, "new.org")])
    JOBS[name](spark, data_dir, output_dir)
    assert (
        1
        <= sum(
            pq.read_metadata(path).num_rows
            for path in set(output_dir.rglob("part-*.parquet")) - history_files
        )
        <= 2
    )


def newest(rows):
    return last_per_key(rows, ["site", "ramz_code"], ["version"])


def test_site_state_is_preserved_across_empty_batches_and_compaction(spark, tmp_path):
    def make_batch(version):
        sites_df = spark.range(0, version % 4, 1, 1).selectExpr(
            "concat('s', id) AS site"
        )
        return sites_df.selectExpr(
            "site", "'10101' AS ramz_code", f"{version} AS version"
        )

    table = state.SiteState(
        OutputFolder(spark, tmp_path), "state", make_batch(0), newest
    )
    updated_keys_by_batch = [
        table.update(make_batch(batch_id), batch_id, "site") for batch_id in range(10)
    ]
    assert list(tmp_path.glob("state/commit=*-full"))
    assert table.rows_of(updated_keys_by_batch[8]).isEmpty()
    assert collect_sorted_tuples(
        table.rows_of(updated_keys_by_batch[3]), "site", "version"
    ) == [("s0", 9), ("s1", 7), ("s2", 7)]


def count_rows_scanned(rows, column):
    """Run the query and count the rows output by file scans that include `column`, before Spark's own filters."""
    rows.collect()
    leaves = rows._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        node
        for node in map(leaves.apply, range(leaves.size()))
        if column in node.schema().fieldNames()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_row_groups_are_pruned_when_batch_spans_all_buckets(
    spark, tmp_path, with_settings, monkeypatch
):
    def make_batch(start, step, version):
        columns = (
            "concat('s', id DIV 100, '.org') AS site",
            "string(id % 100) AS ramz_code",
            "md5(string(id)) AS text",
        )
        return spark.range(start, 600_000, step, 4).selectExpr(
            *columns, f"{version} AS version"
        )

    table = state.SiteState(
        OutputFolder(spark, tmp_path),
        "state",
        make_batch(0, 1, 0),
        newest,
        row_group_bytes=32 << 10,
    )
    table.update(make_batch(0, 1, 0), 0, "site")
    updated_keys = table.update(make_batch(7, 7500, 1), 1, "site")
    assert len(list(tmp_path.glob("state/commit=*-batch1/bucket=*"))) >= 15

    with_settings({"spark.sql.adaptive.enabled": "false"})
    expected = sorted(
        (f"s{n}.org", str(code), int(code == 7))
        for n in range(0, 6000, 75)
        for code in range(100)
    )
    assert (
        collect_sorted_tuples(
            table.rows_of(updated_keys), "site", "ramz_code", "version"
        )
        == expected
    )
    assert (
        len(expected)
        <= count_rows_scanned(table.rows_of(updated_keys), "text")
        < 120_000
    )

    monkeypatch.setattr(state, "_MAX_NAMED_SITES", 79)
    assert (
        collect_sorted_tuples(
            table.rows_of(updated_keys), "site", "ramz_code", "version"
        )
        == expected
    )
    assert count_rows_scanned(table.rows_of(updated_keys), "text") > 500_000
