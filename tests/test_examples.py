"""Test jobs on small synthetic inputs against hand-computed results: ties, boundaries, gaps, and null vs. ``''``."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

import pytest
from pytest import approx

from prospectra.registry import JOBS
from tests.support.compare import collect_sorted_tuples
from tests.support.tables import (
    RUN_IDS,
    SITE,
    timestamp_at,
    detail_url,
    make_enrichment_document,
    link,
    record,
    make_response,
    write_tables,
)


class Example(NamedTuple):
    """A job test case: input tables, columns to compare, expected sorted rows, and an output filter."""

    tables: dict
    columns: str
    rows: list
    where: str = "true"


def make_records(field, *values):
    return [record(n, **{field: value}) for n, value in enumerate(values)]


def institution(institution_id, name, site=SITE):
    return dict(
        institution_id=institution_id,
        site=site,
        university_id=10 * institution_id,
        university_name="U",
        table_institution=name,
    )


def call_log(log_id, institution_name, timestamp, **success_by_service):
    calls = {
        service: {"success": success} for service, success in success_by_service.items()
    }
    metadata = {
        "timestamp": timestamp,
        "test_university": {"institution": institution_name},
    }
    return dict(log_id=log_id, site=SITE, payload=json.dumps(metadata | calls))


def asset(
    asset_id,
    path,
    content=b"GIF89a",
    length=6,
    downloaded_at=datetime(2023, 8, 1, tzinfo=UTC),
    site=SITE,
):
    return dict(
        asset_id=asset_id,
        site=site,
        path=path,
        content=content,
        length=length,
        downloaded_at=downloaded_at,
    )


def make_city_jobs_payload(city, *positions):
    entries = [
        dict(zip(("skills_required", "demand_level", "average_salary"), position))
        for position in positions
    ]
    return {
        "location_details": {"city_profile": {"name": city}},
        "career_paths": {"entry_level_positions": entries},
    }


def make_employment_payload(rate=None, salary=None, year=None, updated=None):
    salary_stats = {"starting_salary_average": salary, "data_year": year}
    return {
        "last_updated": updated,
        "employment_data": {
            "employment_rate_12_months": rate,
            "salary_statistics": salary_stats,
        },
    }


ONE_MICROSECOND = timedelta(microseconds=1)

MISSING_VALUE_TABLES = dict(
    detail_records=[
        *make_records("university", "A", "A", "a", "", "\xa0", "-", None),
        record(7, score_history={}),
        record(8, score_history={"2024": ""}, phone="0"),
        record(9, bac_type=""),
    ]
)

ELEVEN_UNIVERSITY_TABLES = dict(
    detail_records=make_records(
        "university", *"zzz", " ", " ", *"-Babcdefg", *[None] * 5
    )
)

EXAMPLES = {
    "analyze_catalogue": Example(
        dict(
            detail_records=[
                record(1, cutoff="0", university="", institution="I"),
                record(2, cutoff=" 200", university="U", bac_type=""),
                record(3, cutoff="200.0", university="U"),
                record(4, cutoff="1,5"),
            ]
        ),
        "section item value",
        [
            *[
                ("bac_types", "", 1),
                ("bac_types", "T1", 3),
                ("completeness", "university", 50),
            ],
            *[
                ("overview", "bac_types", 2),
                ("overview", "institutions", 1),
                ("overview", "records", 4),
            ],
            *[
                ("overview", "universities", 2),
                ("score_histogram", "1", 1),
                ("score_histogram", "20", 2),
            ],
            *[
                ("top_universities", "", approx(100 / 3)),
                ("top_universities", "U", approx(200 / 3)),
            ],
        ],
        "value > 0 AND (section <> 'completeness' OR item = 'university')",
    ),
    "batch_progress": Example(
        dict(
            ramz_links=[
                link(7 * n, url="empty" if n in (0, 99, 100) else None)
                for n in range(201)
            ],
            responses=[make_response(1, "empty", "")],
        ),
        "batch n_processed n_successful n_failed n_total",
        [(1, 100, 2, 98, 201), (2, 200, 3, 197, 201), (3, 201, 3, 198, 201)],
    ),
    "candidate_grid": Example(
        dict(
            responses=[make_response(1, "one"), make_response(2, "two")],
            bac_tracks=[
                dict(bac_value="1", bac_text="T1", prefix="1"),
                dict(bac_value="2", bac_text="T2", prefix="9"),
            ],
        ),
        "bac_value form_rank url",
        [
            *[("1", 1, detail_url("110203")), ("1", 2, detail_url("10203"))],
            *[
                ("2", 1, detail_url("910203")),
                ("2", 2, detail_url("10203")),
                ("2", 3, detail_url("210203")),
            ],
        ],
        "ramz_code > '10202'",
    ),
    "capacity_totals": Example(
        dict(
            detail_records=[
                *make_records(
                    "capacity_2025", " 30\xa0", "999999999", "1000000000", "٣٠", "+1"
                ),
                record(
                    7,
                    "20000",
                    capacity_2025="5",
                    governorate="N",
                    training_field=" - ",
                    run_id=RUN_IDS[1],
                ),
                record(8, "20000", capacity_2025="77", governorate="N"),
                record(9, governorate="N", training_field="Law"),
            ]
        ),
        "level governorate training_field n_offerings n_with_capacity total_seats",
        [
            ("all", "", "", 7, 3, 1_000_000_034),
            ("field", "N", "Law", 1, 0, 0),
            ("field", "N", "Unknown", 1, 1, 5),
            ("field", "Unknown", "Unknown", 5, 2, 1_000_000_029),
            ("governorate", "N", "", 2, 1, 5),
            ("governorate", "Unknown", "", 5, 2, 1_000_000_029),
        ],
    ),
    "category_counts": Example(
        MISSING_VALUE_TABLES,
        "value n_records is_blank",
        [
            ("", 1, True),
            ("-", 1, False),
            ("A", 2, False),
            ("a", 1, False),
            ("\xa0", 1, True),
        ],
        "field = 'university'",
    ),
    "code_lookup": Example(
        dict(
            detail_records=[
                record(1, "10007", specialization="إدارة الأعمال"),
                record(2, "20007", specialization="Law"),
                record(3, "30007", specialization=" -"),
                record(4, "7", specialization="Law"),
            ],
            program_codes=[dict(program_code="007", program_name="ادارةالاعمال")],
        ),
        "record_id program_code found name_agrees",
        [
            (1, "007", True, True),
            (2, "007", True, False),
            (3, "007", True, None),
            (4, "7", False, None),
        ],
    ),
    "coerce_numeric": Example(
        dict(
            detail_records=make_records(
                "last_oriented_score_2024",
                "\xa0+1.50",
                "-300",
                "1.",
                "1e2",
                "NaN",
                "١",
                None,
            )
        ),
        "record_id score",
        [(0, 1.5), (1, -300)],
    ),
    "column_profile": Example(
        MISSING_VALUE_TABLES,
        "position field n_non_null n_records",
        [
            (4, "university", 6, 10),
            (5, "governorate", 0, 10),
            (19, "score_history", 2, 10),
        ],
        "position IN (4, 5, 19)",
    ),
    "completeness_drift": Example(
        dict(
            detail_records=[
                record(90 - 10 * run - n, run_id=RUN_IDS[run], phone=phone)
                for run, phones in enumerate(
                    [[" "], ["1", "-"], ["1", "", "", "-", None]]
                )
                for n, phone in enumerate(phones)
            ]
        ),
        "run_id percent previous_percent collapsed",
        [
            (RUN_IDS[0], 100, None, False),
            (RUN_IDS[1], 50, 100, False),
            (RUN_IDS[2], 20, 50, True),
        ],
        "field = 'phone'",
    ),
    "completeness_nonblank": Example(
        MISSING_VALUE_TABLES,
        "position field percent",
        [
            *[
                (1, "ramz_code", 100),
                (2, "ramz_url", 100),
                (3, "extraction_timestamp", 100),
                (4, "bac_type", 90),
            ],
            *[(5, "university", 40), (6, "phone", 10), (7, "score_history", 10)],
        ],
    ),
    "completeness_strict": Example(
        dict(
            detail_records=[
                *make_records("phone", " ", " -", "-", ""),
                record(9, address="A"),
            ]
        ),
        "position field percent",
        [
            (4, "phone", 40),
            (5, "address", 20),
            (6, "university", 0),
            (18, "last_oriented_score_2024", 0),
        ],
        "position BETWEEN 4 AND 6 OR position > 17",
    ),
    "dataset_cardinalities": Example(
        MISSING_VALUE_TABLES,
        "n_records n_columns n_universities n_institutions n_bac_types",
        [(10, 20, 5, 0, 2)],
    ),
    "dedup_keep_first": Example(
        dict(
            ramz_links=[
                link(9),
                link(2),
                link(3, track="2"),
                link(4, run_id=RUN_IDS[1]),
                link(5, "10102"),
            ]
        ),
        "link_id",
        [(2,), (3,), (4,), (5,)],
    ),
    "enrichment_backlog": Example(
        dict(
            institutions=[institution(1, "Law School")],
            call_logs=[
                *[
                    call_log(
                        1,
                        "LawSchool",
                        "2025-07-01 10:00:00",
                        web_search=False,
                        image_search=False,
                    )
                ]
                * 2,
                call_log(
                    2,
                    "Law  School",
                    "2025-07-02",
                    web_search=None,
                    institution_image_search=True,
                ),
                call_log(3, "Art School", "2025-07-03 10:00:00", gemini_analysis=True),
            ],
        ),
        "task state n_attempts last_attempt",
        [
            ("description", "untried", 0, None),
            ("web", "retry", 2, datetime(2025, 7, 1, 10)),
        ],
    ),
    "group_seed": Example(
        dict(
            ramz_links=[
                link(1, "1010x"),
                link(3, "10101"),
                link(2, "20399"),
                link(4, "10100", "2", ramz_id="10100"),
            ]
        ),
        "bac_value link_id prefix start",
        [("1", 2, "1", 20301), ("2", 4, "", 10101)],
    ),
    "image_coverage": Example(
        dict(
            enrichments=[
                make_enrichment_document(1, {"university_images": [*"aabcde", None]})
            ],
            assets=[
                *[
                    asset(1, "a", b"<html>"),
                    asset(2, "a"),
                    asset(3, "b", b"<html>", 99),
                    asset(4, "c", length=7),
                ],
                *[
                    asset(
                        5,
                        "d",
                        downloaded_at=datetime(2023, 8, 1, tzinfo=UTC)
                        - ONE_MICROSECOND,
                    ),
                    asset(6, "e", site="b.org"),
                ],
            ],
        ),
        "path asset_id state",
        [
            ("a", 2, "ok"),
            ("b", 3, "not_image"),
            ("c", 4, "truncated"),
            ("d", 5, "outdated"),
            ("e", None, "missing"),
        ],
    ),
    "institution_positioning": Example(
        dict(
            detail_records=[
                record(n, cutoff=cutoff, institution=name, training_field="Law")
                for n, (name, cutoff) in enumerate(
                    [
                        ("A a", "0.1"),
                        ("Aa", "0.2"),
                        ("B", "0.15"),
                        ("C", "0"),
                        ("C", "221"),
                        ("-", "9"),
                    ]
                )
            ]
        ),
        "institution_key median_cutoff selectivity_rank n_competitors offering_share",
        [("Aa", 0.15, 1, 3, 0.5), ("B", 0.15, 1, 3, 0.25), ("C", 0, 3, 3, 0.25)],
    ),
    "link_distribution": Example(
        dict(
            ramz_links=[
                link(n, bac_text=label)
                for n, label in enumerate(["a", None, "Unknown", "", "B"])
            ]
        ),
        "position track n_links",
        [(1, "Unknown", 2), (2, "", 1), (3, "B", 1), (4, "a", 1)],
    ),
    "link_list_changes": Example(
        dict(
            ramz_links=[
                link(-n, url=url, run_id=RUN_IDS[run])
                for n, (run, url) in enumerate(
                    [(0, "x"), (0, "x"), (0, "y"), (1, "y"), (2, None), (3, "x")]
                )
            ]
        ),
        "run_id previous_run_id url change",
        [
            (RUN_IDS[1], RUN_IDS[0], "x", "removed"),
            (RUN_IDS[2], RUN_IDS[1], "y", "removed"),
            (RUN_IDS[3], RUN_IDS[2], "x", "added"),
        ],
    ),
    "normalized_name_join": Example(
        dict(
            detail_records=make_records(
                "institution", "مبنى أ", "مبـني آ", " ", None, "Elsewhere"
            ),
            institutions=[
                *[institution(1, "مبنيا"), institution(2, "مبنى أ")],
                *[institution(3, " "), institution(4, "Elsewhere", "b.org")],
            ],
        ),
        "record_id match_kind n_candidates university_id",
        [
            (0, "exact", 2, 20),
            (1, "normalized", 2, 10),
            *[(n, "none", 0, None) for n in (2, 3, 4)],
        ],
    ),
    "page_storage_keys": Example(
        dict(
            responses=[
                *[
                    make_response(1, "h://a.b", ""),
                    make_response(2, "h://a/b", "x", method="POST"),
                ],
                *[
                    make_response(3, "h://a.B", "x"),
                    make_response(4, "h://a.B", "y"),
                    make_response(5, "h://a/B"),
                ],
            ]
        ),
        "url storage_key n_urls collides",
        [
            ("h://a.B", "h__a_B.html", 1, False),
            *[(url, "h__a_b.html", 2, True) for url in ("h://a.b", "h://a/b")],
        ],
    ),
    "record_preview": Example(
        dict(
            detail_records=make_records(
                "university", "🎓" * 60, " " + "🎓" * 60, None, "fourth"
            )
        ),
        "position university",
        [(1, "🎓" * 60), (2, " " + "🎓" * 59 + "..."), (3, None)],
    ),
    "run_summary": Example(
        dict(
            ramz_links=[
                *(link(n, url=url) for n, url in enumerate("abcdeff")),
                link(8, url="f", bac_text=None),
            ],
            responses=[
                *[
                    make_response(1, "a", "x", method="HEAD"),
                    make_response(2, "b", status=None),
                    make_response(3, "c", "older"),
                ],
                *[
                    make_response(4, "c", "x", status=404),
                    make_response(5, "d"),
                    make_response(6, "e", ""),
                    make_response(7, "f", "x"),
                ],
            ],
        ),
        "stage outcome n_links",
        [
            *[
                ("fetch", "error", 1),
                ("fetch", "fetched", 4),
                ("fetch", "http_error", 1),
                ("fetch", "no_body", 1),
            ],
            *[
                ("fetch", "no_response", 1),
                ("parse", "bad_link", 1),
                ("parse", "no_html", 1),
                ("parse", "parsed", 2),
            ],
        ],
    ),
    "score_trends": Example(
        dict(
            detail_records=[
                record(
                    1,
                    score_history={
                        "2010": "5",
                        "2011": "0",
                        "2015": "221",
                        "2021": "220",
                    },
                ),
                record(2, score_history={"2024": "99", "2025": "100"}),
            ]
        ),
        "record_id score_year previous_year change slope",
        [
            (1, 2011, None, None, 22),
            (1, 2021, 2011, 220, 22),
            (2, 2024, None, None, None),
        ],
    ),
    "skill_demand": Example(
        dict(
            enrichments=[
                make_enrichment_document(
                    1,
                    make_city_jobs_payload(
                        " ", (["SQL", " sql", ""], "High", 0), (["Sql"], "high", 900)
                    ),
                ),
                make_enrichment_document(
                    2, make_city_jobs_payload(None, (["SQL"], "High", None))
                ),
                make_enrichment_document(
                    3, make_city_jobs_payload("North", (["Superseded"], "High", 1))
                ),
                make_enrichment_document(
                    4,
                    make_city_jobs_payload("North", (["SQL", None], None, None)),
                    "10003",
                ),
            ]
        ),
        "city skill n_positions n_programs n_high_demand mean_salary",
        [("North", "sql", 1, 1, 0, None), ("Unknown", "sql", 3, 2, 2, 450)],
    ),
    "stale_enrichments": Example(
        dict(
            detail_records=[record(n) for n in range(6)],
            enrichments=[
                make_enrichment_document(0, "[]"),
                make_enrichment_document(
                    1, make_employment_payload(updated="2025-02-29", year=2025)
                ),
                make_enrichment_document(
                    2, make_employment_payload(updated="2024-07-31")
                ),
                make_enrichment_document(
                    3, make_employment_payload(updated="2024-08-01")
                ),
                make_enrichment_document(
                    4, make_employment_payload(updated="2025-08-02", year=2023)
                ),
                make_enrichment_document(
                    5, make_employment_payload(updated="2024-08-01", year=2024)
                ),
            ],
        ),
        "enrichment_id reason age_days",
        [
            *[
                (None, "no_document", None),
                (1, "undated", None),
                (2, "document_old", 366),
            ],
            *[(3, "no_statistics", 365), (4, "statistics_old", -1)],
        ],
    ),
    "top_categories": Example(
        ELEVEN_UNIVERSITY_TABLES,
        "position university",
        [(1, "z"), *zip(range(3, 11), "-Babcdef")],
    ),
    "top_share": Example(
        ELEVEN_UNIVERSITY_TABLES,
        "position university share_percent",
        [
            (1, "z", approx(300 / 13)),
            (2, " ", approx(200 / 13)),
            (10, "f", approx(100 / 13)),
        ],
        "position NOT BETWEEN 3 AND 9",
    ),
    "unseen_candidates": Example(
        dict(
            ramz_links=[
                *[
                    link(1, "99950", ramz_id="799950", bac_text=None),
                    link(2, "99902", ramz_id=None),
                ],
                link(3, "99903", track="2", ramz_id=None),
            ]
        ),
        "ramz_code url bac_text",
        [(code, detail_url(f"7{code}"), None) for code in ("100900", "99901", "99903")],
        "int(ramz_code) NOT BETWEEN 99904 AND 100899 OR ramz_code = '99950'",
    ),
    "validate_links": Example(
        dict(
            ramz_links=[
                *[
                    link(1, bac_text=""),
                    link(2, "101"),
                    link(3, ramz_id="110102"),
                    link(4, ramz_id="210101"),
                ],
                *[
                    link(5, url="?id=&id=9"),
                    link(6),
                    link(7, "10107", ramz_id="10107", url="?id=&id=1010%37"),
                ],
                link(8, ramz_id=None),
            ]
        ),
        "link_id id_prefix id_code verdict",
        [
            *[
                (1, "1", "10101", "missing_field"),
                (2, "", "1101", "bad_code"),
                (3, "1", "10102", "code_mismatch"),
            ],
            *[
                (4, "2", "10101", "track_mismatch"),
                (5, "1", "10101", "url_mismatch"),
                (6, "1", "10101", "repeat"),
            ],
            *[(7, "", "10107", "ok"), (8, None, None, "missing_field")],
        ],
    ),
    "yearly_score_summary": Example(
        dict(
            detail_records=[
                record(n, training_field=field, score_history={"2024": score})
                for n, (field, score) in enumerate(
                    [(None, "0"), ("-", "10"), (" ", "20"), ("", "210"), ("", "-1")]
                )
            ]
        ),
        "training_field n_scores min_score max_score mean_score median_score",
        [("Unknown", 4, 0, 210, 60, 15)],
    ),
    "stream_current_captures": Example(
        dict(
            responses=[
                *[
                    make_response(1, "u", "served", fetched_at=timestamp_at(1)),
                    make_response(2, "u", status=None, fetched_at=timestamp_at(1)),
                ],
                *[
                    make_response(3, "u", "older"),
                    make_response(4, "u", "🎓", params=""),
                    make_response(5, "u", "", method="HEAD"),
                ],
            ]
        ),
        "response_id status body_length",
        [(2, None, None), (4, 200, 1), (5, 200, 0)],
    ),
    "stream_employment_stats": Example(
        dict(
            enrichments=[
                make_enrichment_document(
                    1,
                    make_employment_payload("100 %", 900),
                    received_at=timestamp_at(1),
                ),
                make_enrichment_document(
                    2, make_employment_payload("10%", 10), "10001"
                ),
                make_enrichment_document(3, "{", "10001", received_at=timestamp_at(2)),
                make_enrichment_document(4, make_employment_payload("0", 0)),
                make_enrichment_document(
                    5, make_employment_payload("100.1", -1), site="b.org"
                ),
            ]
        ),
        "site n_programs n_rated mean_rate mean_starting_salary",
        [(SITE, 2, 2, 50, 900), ("b.org", 1, 0, None, None)],
    ),
    "stream_fetch_outcomes": Example(
        dict(
            responses=[
                *[
                    make_response(1, "u"),
                    make_response(1, "u"),
                    make_response(2, "u", status=204),
                    make_response(3, "u", status=429),
                ],
                make_response(
                    4, "u", status=None, fetched_at=timestamp_at(1) - ONE_MICROSECOND
                ),
                make_response(5, "u", status=503, fetched_at=timestamp_at(1)),
            ]
        ),
        "hour_start n_requests n_ok n_http_errors n_network_errors n_throttled",
        [
            (datetime(2025, 3, 1, 0), 4, 1, 2, 1, 1),
            (datetime(2025, 3, 1, 1), 1, 0, 1, 0, 1),
        ],
    ),
    "stream_link_fetches": Example(
        dict(
            ramz_links=[
                link(1, url="u", collected_at=timestamp_at(5)),
                link(2, url=None),
            ],
            responses=[
                *(
                    make_response(
                        n,
                        "u",
                        fetched_at=timestamp_at(5 + 24 * (n // 3))
                        + (n % 3 - 1) * ONE_MICROSECOND,
                    )
                    for n in (0, 1, 1, 3, 4, 5)
                ),
                *[
                    make_response(7, "u", fetched_at=timestamp_at(6), params=""),
                    make_response(8, "u", fetched_at=timestamp_at(6), method="HEAD"),
                ],
            ],
        ),
        "link_id response_id delay_seconds",
        [(1, 1, 0), (1, 3, 86_399), (1, 4, 86_400)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the jobs for all selected tests concurrently, since a single small job leaves most cores idle."""

    def run_job(name, input_dir):
        tables, columns, _, condition = EXAMPLES[name]
        return collect_sorted_tuples(
            JOBS[name](spark, write_tables(input_dir, **tables)).filter(condition),
            *columns.split(),
        )

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    assert results[name].result() == EXAMPLES[name].rows
