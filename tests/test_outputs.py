"""Tests for batch job outputs, recovery from interruptions and reruns."""

import csv
import json
from collections import Counter

import pytest

from prospectra.plans import catalogue, fetching, institutions, links, parsing, scrape
from prospectra.registry import JOBS
from prospectra.schemas import PUBLISHED_FIELDS, RECORD_FIELDS
from prospectra.sources.archive import get_current_fetches, get_fetch_table
from prospectra.sources.outputs import OutputFolder, StoredTable
from tests.support import plain
from tests.support.compare import assert_same_rows, rows_of, collect_sorted_tuples
from tests.support.tables import (
    RUN_IDS,
    SITE,
    add_parquet_file,
    timestamp_at,
    data_file,
    detail_page,
    detail_url,
    make_enrichment_document,
    link,
    raw_page,
    record,
    make_response,
    write_tables,
)

RUN_ID = "20250801_000000"


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def stored(spark, out):
    return lambda name: OutputFolder(spark, out).table(name).read()


def get_data_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


def read_output_text(directory):
    return "".join(
        path.read_text(encoding="utf-8")
        for path in sorted(get_data_file_mtimes(directory))
    )


def read_json_lines(directory):
    return [
        json.loads(line) for line in read_output_text(directory).split("\n") if line
    ]


def inject_write_failure(monkeypatch, method, table_name):
    original_write = getattr(StoredTable, method)

    def write_or_raise(table, *args):
        if table.path.endswith(table_name):
            raise InterruptedError
        return original_write(table, *args)

    monkeypatch.setattr(StoredTable, method, write_or_raise)


def test_interrupted_scrape_resumes_without_rerunning_completed_stages(
    spark, awkward_dir, out, stored, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_write_failure(patch, "replace", "parsed")
        scrape.scrape_to_catalogue(spark, awkward_dir, out, RUN_ID)
    partial_mtimes = get_data_file_mtimes(out)

    expected = plain.scrape_to_catalogue(awkward_dir)
    assert_same_rows(
        rows_of(scrape.scrape_to_catalogue(spark, awkward_dir, out, RUN_ID)), expected
    )
    final_mtimes = get_data_file_mtimes(out)
    assert partial_mtimes and partial_mtimes.items() < final_mtimes.items()
    assert all(
        len(list(table_dir.glob("commit=*"))) == 1
        for table_dir in (out / RUN_ID).iterdir()
    )
    assert_same_rows(
        rows_of(scrape.scrape_to_catalogue(spark, awkward_dir, out, RUN_ID)), expected
    )
    assert get_data_file_mtimes(out) == final_mtimes

    outcome_counts = Counter(row["outcome"] for row in expected)
    assert (
        stored(f"{RUN_ID}/fetches").filter("kind = 'archive'").count()
        == outcome_counts["parsed"] + outcome_counts["rejected"]
    )
    quarantine_counts = dict(
        collect_sorted_tuples(stored(f"{RUN_ID}/quarantine").groupBy("stage").count())
    )
    assert quarantine_counts == {
        "fetch": outcome_counts["fetch_failed"],
        "parse": outcome_counts["rejected"],
    }
    assert (
        dict(
            collect_sorted_tuples(
                stored(f"{RUN_ID}/counts").groupBy("outcome").sum("n_links")
            )
        )
        == outcome_counts
    )
    assert set(
        collect_sorted_tuples(stored(f"{RUN_ID}/completeness"), "n_records")
    ) == {(outcome_counts["parsed"],)}
    assert [
        tuple(row) for row in read_json_lines(out / RUN_ID / f"catalogue_{RUN_ID}.json")
    ] == [RECORD_FIELDS] * outcome_counts["parsed"]
    assert get_data_file_mtimes(out / RUN_ID / f"catalogue_{RUN_ID}.csv")


def test_collect_links_writes_links_and_reports_sites_without_links(
    spark, tmp_path, out, stored
):
    snapshots = [
        data_file(1, "ramz.json", '[{"bac_text": "آداب"}, {}]'),
        data_file(2, "ramz.json", "[]", site="empty.org"),
    ]
    data_dir = write_tables(
        tmp_path,
        data_files=snapshots,
        responses=[make_response(1, "https://down.org/", site="down.org")],
    )
    links.collect_links(spark, data_dir, out, RUN_ID)
    assert "آداب" in read_output_text(out / f"collected_ramz_links_{RUN_ID}.json")
    assert collect_sorted_tuples(stored("links_per_track")) == [
        (SITE, "Unknown", 1, 1),
        (SITE, "آداب", 1, 2),
    ]
    assert collect_sorted_tuples(stored("sites_without_links")) == [
        ("down.org",),
        ("empty.org",),
    ]


def test_pattern_discovery_writes_snapshot_only_when_links_are_found(
    spark, awkward_dir, empty_dir, out
):
    snapshot_path = out / f"pattern_discovered_ramz_{RUN_ID}.json"
    links.discover_links_by_pattern(spark, empty_dir, out, RUN_ID)
    assert not snapshot_path.exists()
    discovered_links = rows_of(
        links.discover_links_by_pattern(spark, awkward_dir, out, RUN_ID)
    )
    assert_same_rows(read_json_lines(snapshot_path), discovered_links)


def test_rewriting_link_snapshot_overwrites_only_that_snapshot(spark, tmp_path, out):
    initial_links = [
        link(1, "10001"),
        link(2, "10002"),
        link(3, run_id=RUN_IDS[1]),
        link(4, site="b.example.org"),
    ]
    links.write_link_snapshots(
        spark, write_tables(tmp_path / "first", ramz_links=initial_links), out
    )
    result_df = links.write_link_snapshots(
        spark, write_tables(tmp_path / "again", ramz_links=[link(9)]), out
    )
    assert collect_sorted_tuples(result_df, "link_id", "position") == [
        (3, 1),
        (4, 1),
        (9, 1),
    ]


def test_refetch_archives_only_changes(spark, tmp_path, out, stored):
    urls = [detail_url(f"11000{index}") for index in range(3)]
    captures = [
        make_response(0, urls[0], "kept"),
        make_response(1, urls[1], "busy", status=503),
    ]
    data_dir = write_tables(
        tmp_path,
        ramz_links=[link(link_id, url=url) for link_id, url in enumerate(urls)],
        responses=captures,
    )
    fetching.fetch_and_archive(spark, data_dir, out)
    mtimes_before = get_data_file_mtimes(out / "fetches")
    fetching.fetch_and_archive(spark, data_dir, out)
    assert get_data_file_mtimes(out / "fetches") == mtimes_before
    assert collect_sorted_tuples(
        stored("fetches"), "ramz_info.url", "kind", "outcome", "html_content"
    ) == [
        (urls[0], "archive", "fetched", "kept"),
        (urls[1], "failed", "http_error", None),
        (urls[2], "failed", "no_response", None),
    ]

    add_parquet_file(
        data_dir,
        "responses",
        [make_response(2, urls[1], "retried", fetched_at=timestamp_at(1))],
    )
    assert collect_sorted_tuples(
        fetching.fetch_and_archive(spark, data_dir, out), "link_id", "html_length"
    ) == [(0, 4), (1, 7), (2, None)]
    assert collect_sorted_tuples(
        stored("fetches").dropna(subset="html_content"), "html_content"
    ) == [("kept",), ("retried",)]
    assert collect_sorted_tuples(stored("fetch_counts"), "outcome", "n_links") == [
        ("fetched", 2),
        ("no_response", 1),
    ]


def test_archive_tracks_deleted_updated_and_restored_links(
    spark, tmp_path, out, stored
):
    initial_links = [link(n, f"1000{n}") for n in range(10)]
    captures = [
        make_response(n, row["url"], f"page {n}")
        for n, row in enumerate(initial_links[:8])
    ]
    updated_links = [
        initial_links[0] | {"bac_text": "Arts"},
        initial_links[1] | {"run_id": RUN_IDS[1]},
        initial_links[9] | {"url": detail_url(7)},
    ]
    run_inputs = [
        (initial_links, captures),
        ([*updated_links, *initial_links[2:5]], captures),
        (
            initial_links[2:7],
            [*captures[:2], captures[2] | {"body": "corrected"}, *captures[3:]],
        ),
        ([], captures),
    ]
    for run_index, (ramz_links, responses) in enumerate(run_inputs):
        data_dir = write_tables(
            tmp_path / str(run_index), ramz_links=ramz_links, responses=responses
        )
        result_df = fetching.fetch_and_archive(spark, data_dir, out)
        bodies_by_url = {response["url"]: response["body"] for response in responses}
        expected = sorted(
            (row["link_id"], row["run_id"], row["url"], row["bac_text"])
            for row in ramz_links
        )
        assert collect_sorted_tuples(result_df, "link_id", "run_id", "url") == [
            row[:3] for row in expected
        ]
        archive_df = get_current_fetches(get_fetch_table(OutputFolder(spark, out)))
        columns = (
            "link_id",
            "run_id",
            "ramz_info.url",
            "ramz_info.bac_text",
            "html_content",
        )
        assert collect_sorted_tuples(archive_df, *columns) == [
            (*row, bodies_by_url.get(row[2])) for row in expected
        ]
        assert sum(
            n for (n,) in collect_sorted_tuples(stored("fetch_counts"), "n_links")
        ) == len(expected)

    # Rows per run: 10 inserts; 3 updates and 4 deletes; 1 changed page, 2 restores and 3 deletes; 5 deletes.
    assert stored("fetches").count() == 10 + 7 + 6 + 5
    mtimes_before = get_data_file_mtimes(out / "fetches")
    fetching.fetch_and_archive(spark, data_dir, out)
    assert get_data_file_mtimes(out / "fetches") == mtimes_before


def test_resume_fetch_appends_each_missing_page_once(spark, tmp_path, out, stored):
    data_dir = write_tables(
        tmp_path,
        ramz_links=[
            link(1, "10001"),
            link(2, "10002"),
            link(3, "10002"),
            link(4, "10003"),
            link(5, run_id=RUN_IDS[1]),
        ],
        raw_pages=[raw_page(7, "archived", "10001"), raw_page(8, None, "10002")],
        responses=[
            make_response(1, detail_url("110001"), "changed since"),
            make_response(2, detail_url("110002"), "resumed"),
        ],
    )
    initial_states = collect_sorted_tuples(
        fetching.resume_fetch(spark, data_dir, out), "link_id", "state"
    )
    mtimes_before = get_data_file_mtimes(out / "archive")
    assert (
        collect_sorted_tuples(
            fetching.resume_fetch(spark, data_dir, out), "link_id", "state"
        )
        == initial_states
    )
    assert initial_states == [
        (1, "archived"),
        (2, "resumed"),
        (3, "resumed"),
        (4, "failed"),
    ]
    assert get_data_file_mtimes(out / "archive") == mtimes_before
    (new_id, new_page), *copied_pages = collect_sorted_tuples(
        stored("archive"), "raw_id", "html_content"
    )
    assert (copied_pages, new_page) == (
        [(7, "archived"), (8, None)],
        "resumed",
    ) and new_id < 0
    assert collect_sorted_tuples(stored("failed_links"), "link_id", "outcome") == [
        (4, "no_response")
    ]

    add_parquet_file(
        data_dir, "raw_pages", [raw_page(9, "arrived between restarts", "10003")]
    )
    add_parquet_file(data_dir, "ramz_links", [link(6, "10004")])
    add_parquet_file(
        data_dir, "responses", [make_response(3, detail_url("110004"), "resumed later")]
    )
    updated_states = collect_sorted_tuples(
        fetching.resume_fetch(spark, data_dir, out), "link_id", "state"
    )
    assert updated_states[3:] == [(4, "archived"), (6, "resumed")]
    pages = dict(collect_sorted_tuples(stored("archive"), "raw_id", "html_content"))
    assert list(pages.values()) == [
        "resumed later",
        "resumed",
        "archived",
        None,
        "arrived between restarts",
    ]
    assert stored("archive").count() == 5 and stored("failed_links").isEmpty()


@pytest.mark.parametrize(
    ("job", "prefix"), [("export_records", "records"), ("publish_dataset", "published")]
)
def test_rerun_with_changed_input_writes_returned_rows(
    spark, tmp_path, out, stored, job, prefix
):
    name_fields = dict(university="U", institution="I", specialization="S")
    for attempt, codes in enumerate([{"a"}, {"a", "b"}, set()]):
        records = [
            record(record_id, code, **name_fields)
            for record_id, code in enumerate(codes)
        ]
        result_df = JOBS[job](
            spark,
            write_tables(tmp_path / str(attempt), detail_records=records),
            out,
            RUN_ID,
        )
        for df in (
            result_df,
            stored(f"{prefix}_{RUN_ID}.json"),
            stored(f"{prefix}_{RUN_ID}.csv"),
        ):
            assert {row.ramz_code for row in df.collect()} == codes


def test_parse_pages_writes_records_and_rejects_to_separate_partitions(
    spark, tmp_path, out, stored
):
    contact_text = "Institute A\nالعنوان : 1 Main St الهاتف : 00 000 000"
    page = raw_page(
        1,
        detail_page(
            '{"2022":95,"2023":120.5,"2024":130,"2024":131.25}',
            institution=contact_text,
        ),
    )
    parsing.parse_pages(
        spark,
        write_tables(
            tmp_path,
            raw_pages=[page, page, raw_page(2, ""), raw_page(3, "x", ramz_info=None)],
        ),
        out,
    )
    (parsed_record,) = (
        spark.read.parquet(f"{out}/parsed/*/kind=record")
        .select(*RECORD_FIELDS)
        .collect()
    )
    assert (
        parsed_record.institution,
        parsed_record.address,
        parsed_record.phone,
        parsed_record.university,
    ) == ("Institute A", "1 Main St", "00 000 000", "")
    assert (
        parsed_record.score_history == {"2023": "120.5", "2024": "131.25"}
        and parsed_record.extraction_timestamp
    )
    rejects_df = spark.read.parquet(f"{out}/parsed/*/kind=reject")
    assert collect_sorted_tuples(rejects_df, "raw_id", "reject_reason") == [
        (2, "no_html"),
        (3, "bad_link"),
    ]
    assert collect_sorted_tuples(
        stored("parse_counts"), "reject_reason", "n_pages"
    ) == [(None, 1), ("bad_link", 1), ("no_html", 1)]


def test_exports_are_readable_without_spark(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path,
        detail_records=[
            record(1, university='جامعة "A",\n', score_history={"2024": "99"})
        ],
    )
    catalogue.export_records(spark, data_dir, out, RUN_ID, prefix="guide")
    assert "جامعة" in read_output_text(out / f"guide_{RUN_ID}.json")
    (json_row,) = read_json_lines(out / f"guide_{RUN_ID}.json")
    assert (json_row["phone"], json_row["score_history"]) == (None, {"2024": "99"})
    csv_parts = (
        path.read_text(encoding="utf-8").splitlines(keepends=True)
        for path in get_data_file_mtimes(out / f"guide_{RUN_ID}.csv")
    )
    (csv_row,) = [row for lines in csv_parts for row in csv.DictReader(lines)]
    assert (csv_row["university"], json.loads(csv_row["score_history"])) == (
        'جامعة "A",\n',
        {"2024": "99"},
    )


def test_empty_export_writes_json_but_no_csv(spark, empty_dir, out):
    catalogue.export_records(spark, empty_dir, out, RUN_ID)
    assert [path.name for path in out.iterdir()] == [f"records_{RUN_ID}.json"]


def test_upserts_are_resumable_idempotent_and_order_independent(
    spark, tmp_path, out, stored, monkeypatch
):
    records = [
        record(1, "10001", university="stored"),
        record(2, "10002", university="stored", run_id=RUN_IDS[3]),
    ]
    older_pages = [
        raw_page(raw_id, detail_page(university="older"), f"1000{raw_id}")
        for raw_id in (1, 2, 3)
    ] + [raw_page(4, None)]
    newer_pages = [
        raw_page(0, detail_page(university="newer"), "10003", run_id=RUN_IDS[1])
    ]
    batch_dirs = [
        write_tables(tmp_path / str(index), detail_records=records, raw_pages=pages)
        for index, pages in enumerate([newer_pages, older_pages])
    ]

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_write_failure(patch, "append", "catalogue")
        catalogue.upsert_catalogue(spark, batch_dirs[0], out)
    assert collect_sorted_tuples(stored("catalogue"), "university") == [("stored",)] * 2

    for batch_dir in (*batch_dirs, batch_dirs[1]):
        merged_df = catalogue.upsert_catalogue(spark, batch_dir, out)
    expected = [
        ("10001", "updated", "older"),
        ("10002", "kept", "stored"),
        ("10003", "inserted", "newer"),
    ]
    assert (
        collect_sorted_tuples(merged_df, "ramz_code", "action", "university")
        == expected
    )
    assert set(
        collect_sorted_tuples(stored("rejected_pages"), "raw_id", "reject_reason")
    ) == {(4, "no_html")}


def test_publish_reports_incomplete_records_and_dropped_scores(
    spark, tmp_path, out, stored
):
    name_fields = dict(university="U", institution="I", specialization="S")
    history = {"2024": " 99.50", "2023": "221", "2022": "12,5", "1999": "100"}
    records = [
        record(1, score_history=history, **name_fields),
        record(2, **name_fields | {"institution": " - "}),
    ]
    catalogue.publish_dataset(
        spark, write_tables(tmp_path, detail_records=records), out, RUN_ID
    )
    (published,) = read_json_lines(out / f"published_{RUN_ID}.json")
    assert tuple(published) == PUBLISHED_FIELDS and published["historical_scores"] == {
        "2024": 99.5
    }
    assert '"{""2024"":99.5}"' in read_output_text(out / f"published_{RUN_ID}.csv")
    assert collect_sorted_tuples(
        stored("incomplete_records"), "record_id", "reason"
    ) == [(2, "no_institution")]
    expected_reasons = [
        ("1999", "year_out_of_range"),
        ("2022", "not_numeric"),
        ("2023", "score_out_of_range"),
    ]
    assert (
        collect_sorted_tuples(stored("dropped_scores"), "year_text", "reason")
        == expected_reasons
    )


def test_institution_dimension_is_written_in_order(
    spark, awkward_dir, out, with_settings
):
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    institutions.institution_dimension(spark, awkward_dir, out)
    expected = sorted(
        plain.sql_rows(awkward_dir, "institution_dimension"),
        key=lambda row: row["position"],
    )
    assert read_json_lines(out / "institutions.json") == expected


@pytest.fixture(scope="module")
def faulty_dir(tmp_path_factory):
    """Write one valid and one deliberately invalid input of each kind."""
    files = [
        ("ramz.json", "[{}]"),
        ("ramz.json", "[{}"),
        ("codes.csv", "h\na,1\nb"),
        ("published.csv", "h\nshort,row"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("faulty"),
        data_files=[data_file(file_id, *file) for file_id, file in enumerate(files)],
        enrichments=[
            make_enrichment_document(1, {"program_details": {"total_credits": 180}}),
            make_enrichment_document(2, "{"),
            make_enrichment_document(3, {}),
        ],
        detail_records=[record(1)],
        call_logs=[
            dict(log_id=len(payload), site=SITE, payload=payload)
            for payload in ("{}", "{", "{")
        ],
        ramz_links=[link(1)],
        responses=[
            make_response(1, f"https://{SITE}/index.php", "<form><input name=q>"),
            make_response(2, f"https://{SITE}/ar/", "gone", status=404),
            make_response(3, detail_url("110102"), method="HEAD"),
        ],
    )


@pytest.mark.parametrize(
    ("job", "outputs"),
    [
        ("read_link_snapshots", {"unusable_snapshots": ("content", ["[{}"])}),
        ("latest_snapshot", {"unusable_newest_snapshots": ("site", [SITE])}),
        ("read_code_lists", {"malformed_codes": ("record", ["b"])}),
        ("read_published_csv", {"faulty_published_rows": ("record", ["short,row"])}),
        ("flatten_enrichment", {"malformed_documents": ("payload", ["{"])}),
        ("call_log_summary", {"malformed_logs": ("payload", ["{"])}),
        ("completeness_gate", {"record_completeness": ("n_present", [0, 0, 1, 2])}),
        ("record_versions", {"record_versions": ("version", [1])}),
        ("expand_frontier", {"expansion_counts": ("n_links", [2, 2, 2])}),
        (
            "audit_site_structure",
            {
                "home_forms": ("control_name", ["q"]),
                "pages": ("storage_key", ["https__a_example_org_index_php.html"]),
            },
        ),
        (
            "build_enriched_catalogue",
            {
                "enhanced_records": ("program_details.total_credits", [180]),
                "malformed_documents": ("enrichment_id", [2]),
                "documents_without_record": ("enrichment_id", [3]),
            },
        ),
    ],
)
def test_side_outputs(spark, faulty_dir, out, stored, job, outputs):
    JOBS[job](spark, faulty_dir, out)
    assert {path.name for path in out.iterdir()} == outputs.keys()
    for table, (column, values) in outputs.items():
        assert collect_sorted_tuples(stored(table), column) == [
            (value,) for value in values
        ]
