"""Tests for jobs run with custom site rules. The site and its pages are synthetic."""

import json
from dataclasses import replace

import pytest

from prospectra import cli
from prospectra.layout import STANDARD_RULES, SiteRules
from prospectra.operators import harvest, parsing
from prospectra.plans import scrape
from prospectra.registry import JOBS
from prospectra.schemas import PUBLISHED_FIELDS
from prospectra.sources.outputs import OutputFolder
from tests.support.compare import collect_sorted_tuples
from tests.support.tables import (
    SITE,
    detail_url,
    raw_page,
    record,
    make_response,
    write_tables,
)

NEXT_YEARS_PAGE = (
    '<table class="table"><tr><td>مجموع آخر موجه 2025</td><td>131.5</td></tr></table>'
    "<script>{2010: 100.0, 2024: 120.0, 2025: 131.5}</script>"
)


@pytest.mark.parametrize("job", ["parse_pages", "incremental_parse"])
def test_parses_next_year_label_with_custom_rules(spark, tmp_path, job):
    data_dir = write_tables(tmp_path, raw_pages=[raw_page(1, NEXT_YEARS_PAGE)])
    rules = SiteRules(
        labels=STANDARD_RULES.labels
        | {"last_oriented_score_2024": "مجموع آخر موجه 2025"}
    )
    assert collect_sorted_tuples(
        JOBS[job](spark, data_dir, rules=rules), "last_oriented_score_2024"
    ) == [("131.5",)]


@pytest.mark.parametrize(
    ("job", "columns", "expected"),
    [
        (
            "validate_scores",
            "year_text is_valid",
            [("2011", False), ("2024", True), ("2025", True)],
        ),
        ("score_trends", "score_year change", [(2024, None), (2025, 11.5)]),
        (
            "yearly_score_summary",
            "score_year median_score",
            [(2024, 120.0), (2025, 131.5)],
        ),
        ("approx_score_quantiles", "score_year p50", [(2024, 120.0), (2025, 131.5)]),
        ("publish_dataset", "historical_scores", [("2024=120;2025=131.5",)]),
        ("read_published_csv", "n_valid mean_score", [(2, 125.75)]),
    ],
)
def test_scores_are_valid_only_for_configured_years(
    spark, tmp_path, job, columns, expected
):
    history = {"2011": "100", "2024": "120", "2025": "131.5"}
    name_fields = dict(university="U", institution="I", specialization="S")
    published_csv = (
        ",".join(PUBLISHED_FIELDS)
        + '\n,,,,,,,,"{""2011"": 100, ""2024"": 120, ""2025"": 131.5}",,,,,\n'
    )
    data_dir = write_tables(
        tmp_path,
        detail_records=[record(1, score_history=history, **name_fields)],
        data_files=[
            dict(file_id=1, site=SITE, file_name="published.csv", content=published_csv)
        ],
    )
    assert (
        collect_sorted_tuples(
            JOBS[job](spark, data_dir, rules=SiteRules(years=range(2012, 2026))),
            *columns.split(),
        )
        == expected
    )


@pytest.mark.parametrize(
    "change", [{"labels": {"university": "U"}}, {"known_codes": ["1010"]}]
)
def test_rejects_incomplete_rules(change):
    with pytest.raises(ValueError):
        replace(STANDARD_RULES, **change)


def test_models_and_guide_include_last_configured_year(spark, tmp_path):
    history = {str(year): str(year - 1900) for year in range(2020, 2026)}
    name_fields = dict(university="U", institution="I", specialization="S")
    data_dir = write_tables(
        tmp_path / "data",
        detail_records=[record(1, score_history=history, **name_fields)],
    )
    rules = SiteRules(years=range(2011, 2026))
    forecast_df = JOBS["forecast_admission_scores"](spark, data_dir, rules=rules)
    assert collect_sorted_tuples(
        forecast_df, "last_score", "actual_2025", "predicted_2026"
    ) == [(124, 125, pytest.approx(126))]
    assert collect_sorted_tuples(
        JOBS["cluster_score_profiles"](spark, data_dir, rules=rules), "mean_score"
    ) == [(123,)]

    cli.main(
        [
            "run",
            "publish_student_guide",
            "--data",
            data_dir,
            "--out",
            str(tmp_path / "out"),
            "--years",
            "2024-2025",
        ]
    )
    [line] = "".join(
        path.read_text() for path in tmp_path.glob("out/student_guide.json/*/part-*")
    ).splitlines()
    assert json.loads(line)["historical_scores"] == {"2024": "124", "2025": "125"}


def test_single_scan_preserves_label_priority_per_label_set(spark):
    labels = STANDARD_RULES.labels
    page = f'<table class="table"><tr><td>{labels["university"]} {labels["measure"]}</td><td>both</td></tr></table>'
    pages_df = spark.createDataFrame([(page,)], "html string")
    fields_df = parsing.extract_fields_by_label_sets(
        pages_df, "html", [labels, dict(reversed(labels.items()))]
    )
    assert collect_sorted_tuples(fields_df, "rule_set", "university", "measure") == [
        (0, "both", ""),
        (1, "", "both"),
    ]


def test_rebuild_reports_changes_from_custom_endpoints_codes_labels_and_years(
    spark, tmp_path, monkeypatch
):
    scans = []
    select_elements = parsing.select_elements
    for module in (harvest, parsing):
        monkeypatch.setattr(
            module,
            "select_elements",
            lambda *args, **kwargs: scans.append(args)
            or select_elements(*args, **kwargs),
        )

    def make_search_capture(path, *detail_ids):
        anchors = "".join(
            f'<a href="/ar/dynamique/filiere.php?id={detail_id}"></a>'
            for detail_id in detail_ids
        )
        return dict(
            url=f"https://{SITE}{path}", body=anchors, params="nbac=1&univ=&inst=&spec="
        )

    captures = [
        dict(
            url=f"https://{SITE}/index.php",
            body="<form><select><option value=1>T1</select></form>",
        ),
        make_search_capture("/ar/dynamique/index_ar.php", 120001, 120002),
        make_search_capture("/index_ar.php", 120002),
        *(
            dict(url=detail_url(detail_id), body=NEXT_YEARS_PAGE)
            for detail_id in (120001, 120002)
        ),
        *(
            dict(
                url=detail_url(110999, "b.org"), site="b.org", body="<p>", method=method
            )
            for method in ("HEAD", "GET")
        ),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        responses=[
            make_response(index, **capture) for index, capture in enumerate(captures)
        ],
        bac_tracks=[dict(bac_value="1", bac_text="T1", prefix="1")],
    )
    output_folder = OutputFolder(spark, tmp_path / "out")
    assert collect_sorted_tuples(
        scrape.rebuild_with_site_rules(spark, data_dir, output_folder.path)
    ) == [
        (SITE, "20001", "T1", "", "removed", None, None),
        (SITE, "20002", "T1", "last_oriented_score_2024", "changed", "", "131.5"),
        (
            SITE,
            "20002",
            "T1",
            "score_history",
            "changed",
            "2024=120.0",
            "2024=120.0;2025=131.5",
        ),
        ("b.org", "10999", "T1", "", "added", None, None),
    ]
    assert collect_sorted_tuples(
        output_folder.table("rebuilt_catalogue").read(), "ramz_code"
    ) == [("10999",), ("20002",)]
    assert (
        collect_sorted_tuples(
            output_folder.table("change_counts").read(), "n_offerings"
        )
        == [(1,)] * 4
    )
    assert len(scans) == len(["home pages", "search results", "detail pages"])
