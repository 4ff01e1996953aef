"""Tests for pros and cons, career paths and institution descriptions, using synthetic data with known results."""

import json

from prospectra.plans import enrichment, predictions
from prospectra.sources.outputs import OutputFolder
from tests.support.compare import rows_of, collect_sorted_tuples
from tests.support.tables import (
    SITE,
    START_TIME,
    make_enrichment_document,
    record,
    write_tables,
)


def test_pros_and_cons_compare_programme_with_field_peers(spark, tmp_path):
    def make_payload(employment_rate, cost=70, salary=1000, currency="XTS"):
        salary_stats = {"starting_salary_average": salary, "currency": currency}
        return {
            "employment_data": {
                "employment_rate_12_months": employment_rate,
                "salary_statistics": salary_stats,
            },
            "location_details": {"city_profile": {"cost_of_living_index": cost}},
            "program_details": {
                "practical_training": {"internship_required": employment_rate == "45%"}
            },
        }

    payloads = [
        make_payload("95%", cost=140),
        make_payload("45%"),
        *[make_payload("70%")] * 4,
        make_payload("n/a", salary=9, currency="XXX"),
    ]
    records = [record(i, training_field="Law") for i in range(8)] + [
        record(8, training_field="Alone in its field")
    ]
    documents = [
        *(make_enrichment_document(*args) for args in enumerate(payloads)),
        make_enrichment_document(7, "{"),
        make_enrichment_document(8, make_payload("1%")),
    ]
    result_df = predictions.assess_pros_and_cons(
        spark, write_tables(tmp_path, detail_records=records, enrichments=documents)
    )
    notable_df = result_df.filter("importance IS NOT NULL")
    assert collect_sorted_tuples(
        notable_df, "ramz_code", "factor", "verdict", "importance", "peer_mean", "peers"
    ) == [
        ("10000", "Cost of living", "disadvantage", "Medium", 80, "field"),
        ("10000", "Employment rate", "advantage", "Critical", 70, "field"),
        ("10001", "Employment rate", "disadvantage", "Critical", 70, "field"),
        ("10001", "Practical training", "advantage", "High", 100 / 7, "field"),
        ("10008", "Employment rate", "disadvantage", "Critical", 421 / 7, "all"),
    ]
    rows = {(row["ramz_code"], row["factor"]): row for row in rows_of(result_df)}
    assert len(rows) == 9 * 6
    assert [
        rows[code, "Starting salary"]["verdict"] for code in ("10005", "10006", "10007")
    ] == [
        "typical",
        "no_peers",
        "not_stated",
    ]
    high_cost_row = rows["10000", "Cost of living"]
    assert (
        high_cost_row["description"]
        == "The city's cost index is 140, against 80 across the field."
    )
    assert rows["10008", "Employment rate"]["description"].endswith(
        "against 60 across all programmes."
    )


def test_career_path_uses_reachable_offering_with_highest_expected_salary(
    spark, tmp_path
):
    def make_payload(employment_rate, title, salary):
        jobs = [{"job_title": "Intern", "average_salary": 10}, None]
        jobs.append(
            {
                "job_title": title,
                "average_salary": salary,
                "skills_required": ["SQL ", "excel"],
            }
        )
        paths = {
            "entry_level_positions": jobs,
            "senior_positions": [{"job_title": "Head", "average_salary": 5000}],
        }
        return {
            "employment_data": {"employment_rate_12_months": employment_rate},
            "career_paths": paths,
        }

    # For the first student, the offering with the highest expected salary ranks only eighth by cutoff.
    cutoffs = [90, 100, 110, 200, *range(111, 117)]
    data_dir = write_tables(
        tmp_path,
        detail_records=[
            record(
                i,
                cutoff=str(cutoff),
                governorate="North",
                geographic_distribution="نعم",
            )
            for i, cutoff in enumerate(cutoffs)
        ],
        enrichments=[
            make_enrichment_document(1, make_payload("90%", "Analyst", 1000)),
            make_enrichment_document(2, make_payload("50%", "Artist", 1500)),
            make_enrichment_document(3, make_payload("100%", "Pilot", 9000)),
        ],
        student_profiles=[
            *(
                dict(student_id=i, site=SITE, bac_value="1", score=score)
                for i, score in enumerate([120, 95, 5, None, 221])
            ),
            dict(student_id=5, site=SITE, bac_value="7", score=120),
            dict(student_id=6, site=SITE, bac_value="1", score=95, governorate="North"),
        ],
        bac_tracks=[dict(bac_value="1", bac_text="T1", prefix="1")],
    )
    columns = [
        "student_id",
        "status",
        "record_id",
        "expected_salary",
        "entry_job",
        "mid_job",
        "senior_job",
        "skills",
    ]
    assert collect_sorted_tuples(
        predictions.suggest_career_paths(spark, data_dir), *columns
    ) == [
        (0, "suggested", 1, 900, "Analyst", None, "Head", "excel, sql"),
        (1, "no_career_data", 0, *[None] * 5),
        (2, "out_of_reach", *[None] * 6),
        (3, "invalid_score", *[None] * 6),
        (4, "invalid_score", *[None] * 6),
        (5, "unknown_track", *[None] * 6),
        (6, "suggested", 1, 900, "Analyst", None, "Head", "excel, sql"),
    ]


def test_describe_institutions_prefers_grounded_description_and_skips_invalid_images(
    spark, tmp_path
):
    def make_call_log(log_id, name="Law  School", **services):
        metadata = {
            "timestamp": f"2025-07-0{log_id} 00:00:00",
            "test_university": {"institution": name},
        }
        return dict(log_id=log_id, site=SITE, payload=json.dumps(metadata | services))

    content_by_path = {"a.jpg": b"<html>", "b.jpg": b"\xff\xd8\xff"}
    institution_defaults = dict(site=SITE, university_id=1, university_name="U")
    data_dir = write_tables(
        tmp_path,
        institutions=[
            institution_defaults | dict(institution_id=i, table_institution=name)
            for i, name in enumerate(["Law School", "X", "Y"])
        ],
        # The API responses are synthetic.
        call_logs=[
            make_call_log(
                1,
                gemini_search_grounding={
                    "success": True,
                    "has_grounding": True,
                    "response_preview": "Grounded.",
                },
            ),
            make_call_log(
                2,
                gemini_analysis={
                    "success": True,
                    "response": "Newer, but not grounded.",
                },
            ),
            make_call_log(
                3,
                gemini_search_grounding={
                    "success": False,
                    "has_grounding": True,
                    "response_preview": "Failed.",
                },
            ),
            make_call_log(
                4, "Y", gemini_analysis={"success": True, "response": "Whole."}
            ),
            make_call_log(
                5,
                "Y",
                gemini_search_grounding={
                    "success": True,
                    "response_preview": "Newer, but cut",
                },
            ),
        ],
        detail_records=[record(1, institution="LawSchool")],
        enrichments=[
            make_enrichment_document(
                1, {"institution_images": [*content_by_path, "never-downloaded.jpg"]}
            )
        ],
        assets=[
            dict(
                asset_id=i,
                site=SITE,
                path=path,
                content=content_by_path[path],
                downloaded_at=START_TIME,
            )
            for i, path in enumerate(content_by_path)
        ],
    )
    output = OutputFolder(spark, tmp_path / "out")
    result_df = enrichment.describe_institutions(spark, data_dir, output.path)
    assert collect_sorted_tuples(
        result_df,
        "institution_id",
        "state",
        "description",
        "log_id",
        "n_images",
        "cover_image",
    ) == [
        (0, "preview", "Grounded.", 1, 1, "b.jpg"),
        (1, "none", None, None, 0, None),
        (2, "full", "Whole.", 4, 0, None),
    ]
    assert collect_sorted_tuples(
        output.table("calls_used").read(), "institution_id", "log_id"
    ) == [(0, 1), (2, 4)]
    pending_calls_df = output.table("calls_open").read().filter("task = 'description'")
    assert collect_sorted_tuples(pending_calls_df, "institution_id", "state") == [
        (0, "incomplete"),
        (1, "untried"),
    ]


def test_web_search_queries_include_country_when_given(spark, awkward_dir):
    queries = rows_of(
        enrichment.enrichment_queries(spark, awkward_dir, country="Freedonia")
    )
    assert all(
        row["search_text"].endswith("Freedonia") == (row["service"] == "web_search")
        for row in queries
    )
