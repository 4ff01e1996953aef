"""Employment rates, salary growth and industry demand, learned from enrichment documents."""

from collections.abc import Mapping
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospectra.functions.expressions import first_matching_label
from prospectra.functions.text import UNKNOWN, is_stated, strip
from prospectra.functions.times import utc_day
from prospectra.models.regression import clamp, fit_ridge_regression
from prospectra.operators.advice import get_programme_attributes
from prospectra.operators.enrichment import (
    CITY_PROFILE_FIELD,
    ENTRY_POSITIONS_FIELD,
    EMPLOYMENT_RATE_FIELD,
    SALARY_STATS_FIELD,
    SECTORS_FIELD,
    PRACTICAL_TRAINING_FIELD,
    current_documents,
    get_valid_employment_rate,
    position_skills,
    get_positive_salary,
)
from prospectra.operators.joins import skew_join
from prospectra.schemas import PROGRAMME_KEY
from prospectra.session import checkpoint

# Documents whose ID is divisible by this value are held out for evaluation.
HOLDOUT_MODULUS = 5

_FEATURE_FIELDS = ("program_details.*", f"{CITY_PROFILE_FIELD}.cost_of_living_index")

# Target encoding smoothing: the weight of the overall mean in each training field's mean, in programmes.
_FIELD_PRIOR_WEIGHT = 3

_DATA_YEAR_FIELD = f"{SALARY_STATS_FIELD}.data_year"

# Minimum absolute z-score for a trend to be reported as growing or declining.
_SIGNIFICANCE_THRESHOLD = 2


def predict_employment_rates(enrichments: DataFrame, records: DataFrame) -> DataFrame:
    """Return each document's actual and predicted 12-month employment rate, with the training mean as ``baseline``."""
    rates_df = current_documents(
        enrichments, EMPLOYMENT_RATE_FIELD, *_FEATURE_FIELDS
    ).withColumn("actual_rate", get_valid_employment_rate())
    predictions_df = _fit_and_predict(
        rates_df,
        records,
        F.col("actual_rate"),
        _build_programme_features(),
        ["actual_rate"],
    )
    # Without training data, fall back to the midpoint of the range, which minimizes the worst-case error.
    predicted_rate = clamp(F.coalesce("prediction", F.lit(50.0)), 0, 100)
    return predictions_df.select(
        "enrichment_id",
        "held_out",
        "actual_rate",
        predicted_rate.alias("predicted_rate"),
        F.col("overall_mean").alias("baseline"),
    )


def predict_salaries(
    enrichments: DataFrame, records: DataFrame, max_growth: float = 150
) -> DataFrame:
    """Return each document's actual and predicted experienced salary, with a mean-growth ``baseline``.

    Predicted growth or decline is capped at a factor of ``max_growth`` to guard against outlier features.
    """
    salary_columns = {
        "starting_salary": get_positive_salary("starting_salary_average"),
        "actual_salary": get_positive_salary("experienced_salary_average"),
    }
    latest_df = current_documents(
        enrichments, f"{SALARY_STATS_FIELD}.*", *_FEATURE_FIELDS
    )
    salaries_df = latest_df.withColumns(salary_columns).filter(
        "starting_salary IS NOT NULL"
    )
    growth = F.col("actual_salary") / F.col("starting_salary")
    features = _build_programme_features() | {
        "log_starting_salary": F.log("starting_salary")
    }
    predictions_df = _fit_and_predict(
        salaries_df, records, F.log(growth), features, list(salary_columns)
    )

    predicted_growth = F.exp(
        clamp(F.zeroifnull("prediction"), -log(max_growth), log(max_growth))
    )
    mean_growth = predictions_df.filter("NOT held_out").agg(F.avg(growth)).scalar()
    return predictions_df.select(
        "enrichment_id",
        "held_out",
        *salary_columns,
        (F.col("starting_salary") * predicted_growth).alias("predicted_salary"),
        (F.col("starting_salary") * mean_growth).alias("baseline"),
    )


def _build_programme_features() -> dict[str, Column]:
    """Return the programme feature columns, which exclude employment data."""
    return {
        "mean_cutoff": F.col("mean_cutoff"),
        "partner_companies": F.col(f"{PRACTICAL_TRAINING_FIELD}.partner_companies"),
        "internship_required": F.col(
            f"{PRACTICAL_TRAINING_FIELD}.internship_required"
        ).cast("int"),
        "total_credits": F.col("program_details.total_credits"),
        "cost_of_living": F.col(f"{CITY_PROFILE_FIELD}.cost_of_living_index"),
    }


def _fit_and_predict(
    documents: DataFrame,
    records: DataFrame,
    label: Column,
    features: Mapping[str, Column],
    passthrough_cols: list[str],
) -> DataFrame:
    """Add a ``held_out`` flag and the ``prediction`` of a model trained only on the rows that are not held out.

    The training field is target-encoded from the training rows, which scales to any number of fields.
    """
    joined_df = documents.join(
        get_programme_attributes(records), list(PROGRAMME_KEY), "left"
    ).fillna({"training_field": UNKNOWN})
    held_out = F.col("enrichment_id") % HOLDOUT_MODULUS == 0
    columns = {"held_out": held_out, "label": F.when(~held_out, label), **features}
    features_df = checkpoint(
        joined_df.withColumns(columns).select(
            "enrichment_id", "training_field", *passthrough_cols, *columns
        )
    )

    overall_mean = F.lit(features_df.agg(F.avg("label")).first()[0]).cast("double")
    field_mean = (F.zeroifnull(F.sum("label")) + overall_mean * _FIELD_PRIOR_WEIGHT) / (
        F.count("label") + _FIELD_PRIOR_WEIGHT
    )
    field_means_df = features_df.groupBy("training_field").agg(
        field_mean.alias("field_mean"), overall_mean.alias("overall_mean")
    )
    encoded_df = checkpoint(skew_join(features_df, field_means_df, ["training_field"]))
    return encoded_df.withColumn(
        "prediction",
        fit_ridge_regression(
            encoded_df.filter("label IS NOT NULL"), ["field_mean", *features], "label"
        ),
    )


def impossible_years(enrichments: DataFrame) -> DataFrame:
    """Return the latest documents that have an invalid ``data_year``, with the ``reason``."""
    validated_df = current_documents(enrichments, _DATA_YEAR_FIELD).withColumn(
        "reason", _get_invalid_year_reason()
    )
    return validated_df.filter("reason IS NOT NULL").select(
        "enrichment_id", *PROGRAMME_KEY, _DATA_YEAR_FIELD, "reason"
    )


def _get_invalid_year_reason() -> Column:
    year = F.col(_DATA_YEAR_FIELD)
    return first_matching_label(
        [
            ("before_1900", year < 1900),
            ("after_receipt", year > F.year(utc_day("received_at"))),
        ]
    )


def predict_demand(enrichments: DataFrame) -> DataFrame:
    """Return each programme's sectors and skills, with their demand trend and next-year forecast.

    Demand in a year is the percentage of that year's documents that mention the sector or skill. The trend is the
    least-squares slope over all dated documents, in points per year, shrunk towards 0 according to its uncertainty.
    Documents flagged by :func:`impossible_years` are retained and treated as undated.
    """
    latest_df = current_documents(
        enrichments,
        f"{SECTORS_FIELD}.sector",
        f"{ENTRY_POSITIONS_FIELD}.skills_required",
        _DATA_YEAR_FIELD,
    )
    sectors = F.array_distinct(
        F.transform(F.filter(f"{SECTORS_FIELD}.sector", is_stated), strip)
    )
    skills = F.array_distinct(
        F.flatten(F.array_compact(F.transform(ENTRY_POSITIONS_FIELD, position_skills)))
    )
    valid_year = F.when(
        F.isnull(_get_invalid_year_reason()), F.col(_DATA_YEAR_FIELD)
    ).cast("int")
    extracted_df = checkpoint(
        latest_df.select(
            *PROGRAMME_KEY,
            valid_year.alias("year"),
            sectors.alias("sector"),
            skills.alias("skill"),
        )
    )
    unpivoted_df = extracted_df.unpivot(
        [*PROGRAMME_KEY, "year"], ["sector", "skill"], "kind", "names"
    ).filter("size(names) > 0")
    mentions_df = unpivoted_df.withColumn("name", F.explode("names"))

    kind_stats_df = unpivoted_df.groupBy("kind").agg(
        F.count("year").alias("n_documents"),
        F.avg("year").alias("mean_year"),
        F.expr("var_pop(year) * count(year) AS year_spread"),
        F.expr("max(year) + 1 AS forecast_year"),
    )
    mention_stats_df = mentions_df.groupBy("kind", "name").agg(
        F.count("year").alias("n_naming"), F.avg("year").alias("naming_year")
    )
    trends_df = (
        skew_join(mention_stats_df, kind_stats_df, ["kind"])
        .selectExpr(
            "*",
            "try_divide(100 * n_naming, n_documents) AS demand",
            "coalesce(try_divide(100 * n_naming * (naming_year - mean_year), year_spread), 0) AS slope",
        )
        .selectExpr(
            "*",
            "coalesce(try_divide(slope, sqrt(try_divide(demand * (100 - demand), year_spread))), 0) AS z",
        )
        .selectExpr("*", "slope * z * z / (1 + z * z) AS annual_growth")
    )
    predicted_demand = F.expr("demand + annual_growth * (forecast_year - mean_year)")
    outlook_rules = [
        ("unknown", F.col("n_naming") == 0),
        ("growing", F.col("z") >= _SIGNIFICANCE_THRESHOLD),
        ("declining", F.col("z") <= -_SIGNIFICANCE_THRESHOLD),
    ]
    return skew_join(mentions_df, trends_df, ["kind", "name"]).select(
        *PROGRAMME_KEY,
        "kind",
        "name",
        "demand",
        "annual_growth",
        "forecast_year",
        F.when(F.isnotnull("demand"), clamp(predicted_demand, 0, 100)).alias(
            "predicted_demand"
        ),
        first_matching_label(outlook_rules, "stable").alias("outlook"),
    )
