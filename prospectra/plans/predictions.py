"""Prediction and recommendation jobs. Supervised jobs write their error metrics alongside a simple baseline's."""

from pyspark.sql import DataFrame, SparkSession

from prospectra.layout import STANDARD_RULES, SiteRules
from prospectra.models import admission, careers, segments, training_field
from prospectra.models.regression import compute_error_metrics
from prospectra.operators import advice
from prospectra.plans.inputs import load_documents, load_records, load_current_offerings
from prospectra.session import checkpoint
from prospectra.sources.outputs import OutputFolder
from prospectra.sources.tables import read_table


def forecast_admission_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rules: SiteRules = STANDARD_RULES,
) -> DataFrame:
    """Forecast each offering's admission score for the year following ``rules.years``, by default 2025.

    ``backtest_error`` compares the model's error in the final year of ``rules.years`` with a naive baseline that
    repeats the previous score.
    """
    forecasts = admission.predict_admission_scores(
        load_current_offerings(spark, data_dir), rules.years
    )
    final_year = rules.years[-1]
    metrics = compute_error_metrics(
        forecasts, f"actual_{final_year}", f"predicted_{final_year}", "last_score"
    )
    OutputFolder(spark, out_dir).save("backtest_error", metrics)
    return forecasts


def predict_employment_rate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each programme's twelve-month employment rate from its features. Writes ``employment_error``."""
    predictions = careers.predict_employment_rates(
        load_documents(spark, data_dir), load_records(spark, data_dir)
    )
    metrics = compute_error_metrics(
        predictions.filter("held_out"), "actual_rate", "predicted_rate", "baseline"
    )
    OutputFolder(spark, out_dir).save("employment_error", metrics)
    return predictions.drop("baseline")


def forecast_salary_progression(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast how each programme's starting salary grows with experience. Writes ``salary_error``."""
    forecasts = careers.predict_salaries(
        load_documents(spark, data_dir), load_records(spark, data_dir)
    )
    metrics = compute_error_metrics(
        forecasts.filter("held_out"), "actual_salary", "predicted_salary", "baseline"
    )
    OutputFolder(spark, out_dir).save("salary_error", metrics)
    return forecasts.drop("baseline")


def fill_training_field(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each offering's training field from its name, to impute missing values. Writes ``field_accuracy``."""
    predictions = checkpoint(
        training_field.predict_training_fields(load_current_offerings(spark, data_dir))
    )
    OutputFolder(spark, out_dir).save(
        "field_accuracy", training_field.compute_accuracy_metrics(predictions)
    )
    return predictions.drop("baseline")


def cluster_score_profiles(
    spark: SparkSession, data_dir: str, *, rules: SiteRules = STANDARD_RULES
) -> DataFrame:
    """Cluster the offerings into five market tiers by their admission scores in the last five of ``rules.years``."""
    return segments.cluster_offerings_by_score(
        load_current_offerings(spark, data_dir), final_year=rules.years[-1]
    )


def predict_industry_demand(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast next year's demand for each programme's sectors and skills, and report whether it is growing.

    Writes ``impossible_years``: the documents treated as undated because their year is invalid.
    """
    documents = load_documents(spark, data_dir)
    OutputFolder(spark, out_dir).save(
        "impossible_years", careers.impossible_years(documents)
    )
    return careers.predict_demand(documents)


def assess_pros_and_cons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate every programme against its peers on six factors, and describe its advantages and disadvantages."""
    return advice.assess_programme_factors(
        load_records(spark, data_dir), load_documents(spark, data_dir)
    )


def suggest_career_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each student the attainable offering with the best prospects, along with the jobs it leads to.

    Students with no recommendation are returned with a reason.
    """
    students = read_table(spark, data_dir, "student_profiles")
    tracks = read_table(spark, data_dir, "bac_tracks")
    return advice.career_paths(
        students,
        load_current_offerings(spark, data_dir),
        tracks,
        load_documents(spark, data_dir),
    )
