"""Test approximate and ML jobs for error bounds, holdout accuracy and data leakage."""

import math
import random
from collections import Counter
from statistics import fmean

import numpy as np
import pytest

from prospectra.models import admission, careers, segments, training_field
from prospectra.plans import predictions, scores, site_audit
from prospectra.sources.outputs import OutputFolder
from tests.support import plain
from tests.support.compare import assert_same_rows, rows_of, collect_sorted_tuples
from tests.support.tables import (
    make_enrichment_document,
    make_table_df,
    record,
    table_rows,
    write_tables,
)


def read_report(spark, output_dir, name):
    (row,) = rows_of(OutputFolder(spark, output_dir).table(name).read())
    return row


def mean_absolute_error(rows, label_col, predict):
    return fmean(abs(predict(row) - row[label_col]) for row in rows)


def split(rows, label_col):
    labeled_rows = [row for row in rows if row[label_col] is not None]
    return [row for row in labeled_rows if not row["held_out"]], [
        row for row in labeled_rows if row["held_out"]
    ]


def load_score_histories(data_dir):
    scores_by_record = plain.group_rows(
        plain.sql_rows(data_dir, "current_scores"), "record_id"
    )
    return {
        record_id: {row["score_year"]: row["score"] for row in rows}
        for record_id, rows in scores_by_record.items()
    }


def test_crawl_cardinalities_are_within_five_percent(spark, data_dir):
    responses = [
        row | {"period": f"{row['fetched_at']:%Y-%m-%d}"}
        for row in table_rows(data_dir, "responses")
    ]
    responses_by_period = plain.group_rows(responses, "period") | {"all": responses}
    estimates = {
        period: counts
        for period, *counts in collect_sorted_tuples(
            site_audit.approx_crawl_cardinalities(spark, data_dir)
        )
    }
    assert estimates.keys() == responses_by_period.keys()
    for period, rows in responses_by_period.items():
        distinct_sets = (
            {row["url"] for row in rows},
            {row["url"] for row in rows if row["status"] == 200},
            {row["site"] for row in rows},
        )
        assert estimates[period] == pytest.approx(
            list(map(len, distinct_sets)), rel=0.05, abs=2
        )


def test_score_quantile_rank_error_is_within_one_percent(spark, data_dir):
    groups = plain.group_rows(
        plain.sql_rows(data_dir, "current_scores"), "bac_type", "score_year"
    )
    quantile_rows = rows_of(scores.approx_score_quantiles(spark, data_dir))
    assert len(quantile_rows) == len(groups)
    for row in quantile_rows:
        values = sorted(
            score_row["score"]
            for score_row in groups[row["bac_type"], row["score_year"]]
        )
        assert row["n_scores"] == (size := len(values))
        for percentile in (10, 25, 50, 75, 90):
            acceptable_values = [
                value
                for rank, value in enumerate(values, 1)
                if abs(rank - percentile / 100 * size) <= 0.01 * size + 1
            ]
            assert row[f"p{percentile}"] in acceptable_values


def test_score_forecasts_cover_all_offerings_with_enough_history(spark, awkward_dir):
    expected = []
    for record_id, history in load_score_histories(awkward_dir).items():
        if len(prior_years := [year for year in history if year < 2024]) >= 3:
            expected.append(
                dict(
                    record_id=record_id,
                    last_score=history[max(prior_years)],
                    actual_2024=history.get(2024),
                )
            )
    forecasts = rows_of(predictions.forecast_admission_scores(spark, awkward_dir))
    assert_same_rows(
        [plain.select_fields(row, *expected[0]) for row in forecasts], expected
    )
    assert all(
        0 <= row[column] <= 220
        for row in forecasts
        for column in ("predicted_2024", "predicted_2025")
    )


def test_score_forecasts_beat_last_score_baseline(spark, sample_dir, tmp_path):
    forecasts = rows_of(
        predictions.forecast_admission_scores(spark, sample_dir, tmp_path).dropna()
    )
    model_error = mean_absolute_error(
        forecasts, "actual_2024", lambda row: row["predicted_2024"]
    )
    baseline_error = mean_absolute_error(
        forecasts, "actual_2024", lambda row: row["last_score"]
    )
    assert model_error < 0.95 * baseline_error
    expected = dict(
        n_tested=len(forecasts), model_error=model_error, baseline_error=baseline_error
    )
    assert read_report(spark, tmp_path, "backtest_error") == pytest.approx(expected)


def test_backtest_does_not_leak_target_year(spark):
    def run_backtest(target_score):
        rng = random.Random(0)
        histories = (
            {str(year): str(rng.randrange(90, 120)) for year in range(2016, 2024)}
            for _ in range(40)
        )
        rows = [
            record(
                i, cutoff=target_score, score_history=history | {"2024": target_score}
            )
            for i, history in enumerate(histories)
        ]
        return rows_of(
            admission.predict_admission_scores(
                make_table_df(spark, "detail_records", rows)
            ).select("record_id", "predicted_2024")
        )

    assert_same_rows(run_backtest("10"), run_backtest("200"))


def test_employment_predictions_beat_mean_baseline(spark, sample_dir, tmp_path):
    train_rows, test_rows = split(
        rows_of(predictions.predict_employment_rate(spark, sample_dir, tmp_path)),
        "actual_rate",
    )
    mean_rate = fmean(row["actual_rate"] for row in train_rows)
    model_error = mean_absolute_error(
        test_rows, "actual_rate", lambda row: row["predicted_rate"]
    )
    baseline_error = mean_absolute_error(test_rows, "actual_rate", lambda _: mean_rate)
    assert model_error < 0.8 * baseline_error
    expected = dict(
        n_tested=len(test_rows), model_error=model_error, baseline_error=baseline_error
    )
    assert read_report(spark, tmp_path, "employment_error") == pytest.approx(expected)


def test_salary_forecasts_beat_mean_growth_baseline(spark, sample_dir, tmp_path):
    train_rows, test_rows = split(
        rows_of(predictions.forecast_salary_progression(spark, sample_dir, tmp_path)),
        "actual_salary",
    )
    mean_growth = fmean(
        row["actual_salary"] / row["starting_salary"] for row in train_rows
    )
    model_error = mean_absolute_error(
        test_rows, "actual_salary", lambda row: row["predicted_salary"]
    )
    baseline_error = mean_absolute_error(
        test_rows, "actual_salary", lambda row: row["starting_salary"] * mean_growth
    )
    assert model_error < 0.8 * baseline_error
    expected = dict(
        n_tested=len(test_rows), model_error=model_error, baseline_error=baseline_error
    )
    assert read_report(spark, tmp_path, "salary_error") == pytest.approx(expected)


def test_predictions_cover_documents_with_missing_features(spark, awkward_dir):
    documents = plain.sql_rows(awkward_dir, "current_documents")
    rates = collect_sorted_tuples(
        predictions.predict_employment_rate(spark, awkward_dir),
        "enrichment_id",
        "held_out",
        "predicted_rate",
    )
    assert [row[:2] for row in rates] == sorted(
        (doc["enrichment_id"], doc["enrichment_id"] % 5 == 0) for doc in documents
    )
    assert all(0 <= rate <= 100 for _, _, rate in rates)
    salaries = dict(
        collect_sorted_tuples(
            predictions.forecast_salary_progression(spark, awkward_dir),
            "enrichment_id",
            "predicted_salary",
        )
    )
    assert salaries.keys() == {
        doc["enrichment_id"] for doc in documents if (doc["starting_salary"] or 0) > 0
    }
    assert all(0 < salary < math.inf for salary in salaries.values())


def test_held_out_rates_do_not_leak_into_training(spark):
    def predict(held_out_rate):
        rates = {i: f"{60 + i if i % 5 else held_out_rate}%" for i in range(30)}
        documents = [
            make_enrichment_document(
                i, {"employment_data": {"employment_rate_12_months": rate}}
            )
            for i, rate in rates.items()
        ]
        records_df = make_table_df(
            spark,
            "detail_records",
            [record(i, training_field=f"Field {i // 10}") for i in rates],
        )
        return rows_of(
            careers.predict_employment_rates(
                make_table_df(spark, "enrichments", documents), records_df
            ).drop("actual_rate")
        )

    assert_same_rows(predict(0), predict(100))


def test_training_field_classifier_beats_majority_class_baseline(
    spark, sample_dir, tmp_path
):
    prediction_rows = rows_of(
        predictions.fill_training_field(spark, sample_dir, tmp_path)
    )
    assert len(prediction_rows) == sum(
        row["has_programme"] for row in plain.sql_rows(sample_dir, "current_records")
    )
    train_rows, test_rows = split(prediction_rows, "actual_field")
    label_counts = Counter(row["actual_field"] for row in train_rows)
    assert {row["predicted_field"] for row in prediction_rows} <= label_counts.keys()
    model_accuracy = fmean(
        row["predicted_field"] == row["actual_field"] for row in test_rows
    )
    baseline_accuracy = fmean(
        label_counts.most_common(1)[0][0] == row["actual_field"] for row in test_rows
    )
    assert model_accuracy > baseline_accuracy + 0.3
    expected = dict(
        n_tested=len(test_rows),
        model_accuracy=model_accuracy,
        baseline_accuracy=baseline_accuracy,
    )
    assert read_report(spark, tmp_path, "field_accuracy") == pytest.approx(expected)


def test_labels_only_in_holdout_are_never_predicted(spark):
    rows = [
        record(1, specialization="Civil law", training_field="Law"),
        record(2, specialization="Tax law", training_field="Law"),
        record(3, specialization="Painting", training_field="Art"),
        record(
            4,
            specialization="Degree",
            specializations="oil-painting",
            training_field="-",
        ),
        record(5, specialization="Surgery", training_field="Medicine"),
    ]
    predictions_df = training_field.predict_training_fields(
        make_table_df(spark, "detail_records", rows)
    )
    assert [
        field
        for _, field in collect_sorted_tuples(
            predictions_df, "record_id", "predicted_field"
        )
    ] == ["Law", "Law", "Art", "Art", "Law"]
    assert (
        collect_sorted_tuples(
            training_field.predict_training_fields(
                make_table_df(spark, "detail_records", rows[3:])
            ),
            "predicted_field",
        )
        == [(None,)] * 2
    )


def test_segments_are_ordered_by_mean_score_and_explain_variance(spark, data_dir):
    recent_scores = {
        record_id: [history.get(year) for year in range(2020, 2025)]
        for record_id, history in load_score_histories(data_dir).items()
    }
    record_ids, mean_scores, labels, distances = zip(
        *collect_sorted_tuples(predictions.cluster_score_profiles(spark, data_dir))
    )
    assert list(record_ids) == sorted(
        record_id for record_id, profile in recent_scores.items() if None not in profile
    )
    profiles, labels = np.array(
        [recent_scores[record_id] for record_id in record_ids]
    ), np.array(labels)
    assert set(labels) == {1, 2, 3, 4, 5}
    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in range(1, 6)]
    )
    assert (np.diff(centroids.mean(axis=1)) >= 0).all()
    assert mean_scores == pytest.approx(profiles.mean(axis=1))
    assert distances == pytest.approx(
        np.linalg.norm(profiles - centroids[labels - 1], axis=1)
    )
    assert (
        len(profiles) < 500
        or np.square(distances).sum()
        <= 0.5 * np.square(profiles - profiles.mean(axis=0)).sum()
    )


@pytest.mark.parametrize(
    "levels",
    [
        ["100"],
        ["100", "100.0", "90"],
        ["100"] * 300 + ["100.001", "100.002", "0", "220"],
    ],
)
def test_low_cardinality_input_yields_one_segment_per_distinct_profile(spark, levels):
    rows = [
        record(i, score_history={str(year): level for year in range(2020, 2025)})
        for i, level in enumerate(levels)
    ]
    assignments = collect_sorted_tuples(
        segments.cluster_offerings_by_score(
            make_table_df(spark, "detail_records", rows)
        ),
        "record_id",
        "segment",
    )
    sorted_levels = sorted(set(map(float, levels)))
    assert assignments == [
        (i, sorted_levels.index(float(level)) + 1) for i, level in enumerate(levels)
    ]


def test_demand_forecast_extrapolates_trend_to_next_year(spark):
    def make_payload(year, index):
        names = ["Steady"] * (index % 2) + [
            "Rising" if index < 10 * (year - 2019) else "Falling"
        ]
        sectors = [{"sector": name} for name in names]
        return {
            "employment_data": {
                "employment_sectors": sectors,
                "salary_statistics": {"data_year": year},
            }
        }

    payloads = [
        make_payload(year, index) for year in range(2020, 2025) for index in range(100)
    ]
    payloads.append(
        {
            "career_paths": {
                "entry_level_positions": [None, {"skills_required": [" Undated", None]}]
            }
        }
    )
    demand_df = careers.predict_demand(
        make_table_df(
            spark,
            "enrichments",
            [make_enrichment_document(*args) for args in enumerate(payloads)],
        )
    )
    assert collect_sorted_tuples(
        demand_df.select(
            "name", "outlook", "forecast_year", "predicted_demand"
        ).distinct()
    ) == [
        ("Falling", "declining", 2025, pytest.approx(40, abs=1)),
        ("Rising", "growing", 2025, pytest.approx(60, abs=1)),
        ("Steady", "stable", 2025, pytest.approx(50, abs=1)),
        ("undated", "unknown", None, None),
    ]


def test_score_model_training_includes_earliest_years(spark):
    def forecast(old_scores):
        old_records = [
            record(i, score_history=dict(zip(map(str, range(2011, 2016)), old_scores)))
            for i in range(5)
        ]
        recent_record = record(
            9, score_history={"2021": "100", "2022": "100", "2023": "110"}
        )
        forecasts_df = admission.predict_admission_scores(
            make_table_df(spark, "detail_records", [*old_records, recent_record])
        )
        return dict(collect_sorted_tuples(forecasts_df, "record_id", "predicted_2024"))[
            9
        ]

    assert (
        forecast(["100", "100", "110", "100", "100"])
        < 105
        < 115
        < forecast(["100", "100", "110", "120", "130"])
    )


def test_demand_forecast_includes_old_statistics_and_quarantines_invalid_years(
    spark, tmp_path
):
    def make_payload(sector, year):
        statistics = {
            "employment_sectors": [{"sector": sector}],
            "salary_statistics": {"data_year": year},
        }
        return {"employment_data": statistics}

    payloads = [
        make_payload("Typo", 24),
        make_payload("Typo", 2026),
        *[make_payload("Telex", 1990), make_payload("Web", 2024)] * 10,
    ]
    input_dir = write_tables(
        tmp_path / "data",
        enrichments=[make_enrichment_document(*args) for args in enumerate(payloads)],
    )
    outlooks = set(
        collect_sorted_tuples(
            predictions.predict_industry_demand(spark, input_dir, tmp_path),
            "name",
            "outlook",
        )
    )
    assert outlooks == {("Telex", "declining"), ("Typo", "unknown"), ("Web", "growing")}
    invalid_years_df = OutputFolder(spark, tmp_path).table("impossible_years").read()
    assert collect_sorted_tuples(invalid_years_df, "data_year", "reason") == [
        (24, "before_1900"),
        (2026, "after_receipt"),
    ]
