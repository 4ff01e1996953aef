"""Student guide: compare each offering with its alternatives and build the nested sections of its record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospectra.functions.expressions import size_or_zero
from prospectra.functions.scores import parse_capacity
from prospectra.operators.enrichment import (
    CITY_PROFILE_FIELD,
    EMPLOYMENT_RATE_FIELD,
    PRACTICAL_TRAINING_FIELD,
    current_documents,
    get_valid_employment_rate,
)
from prospectra.operators.joins import skew_join
from prospectra.operators.market import PROJECTION_YEARS
from prospectra.operators.matching import find_nearest_alternatives
from prospectra.schemas import PROGRAMME_KEY
from prospectra.session import checkpoint


def compare_with_alternatives(
    offerings: DataFrame, enrichments: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return each offering's nearest alternatives and the factors on which they are better, worse or not comparable.

    ``passthrough_cols`` are taken from the offering itself, not from the alternative.
    """
    # Higher is better for all of these metrics.
    metrics = {
        "capacity": parse_capacity(),
        "employment": get_valid_employment_rate(),
        "industry_connections": F.col(f"{PRACTICAL_TRAINING_FIELD}.partner_companies"),
        "living_cost": -F.col(f"{CITY_PROFILE_FIELD}.cost_of_living_index").cast(
            "decimal(20)"
        ),
        "practical_training": F.col(f"{PRACTICAL_TRAINING_FIELD}.internship_required"),
    }
    enriched_df = skew_join(
        offerings,
        current_documents(
            enrichments,
            EMPLOYMENT_RATE_FIELD,
            f"{PRACTICAL_TRAINING_FIELD}.*",
            f"{CITY_PROFILE_FIELD}.*",
        ),
        PROGRAMME_KEY,
    )
    fields = F.struct(
        "university",
        "institution",
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    metrics_df = checkpoint(
        enriched_df.select(*passthrough_cols, "record_id", fields.alias("own"))
    )
    pairs = skew_join(
        find_nearest_alternatives(offerings), metrics_df, ["record_id"], "inner"
    )
    pairs = skew_join(
        pairs,
        metrics_df.drop(*passthrough_cols).toDF("other_record_id", "other"),
        ["other_record_id"],
        "inner",
    )

    sign_exprs = {
        name: f"int(other.{name} > own.{name}) - int(other.{name} < own.{name})"
        for name in metrics
    }
    sign_exprs["competition"] = (
        "int(admission_difficulty = 'Lower') - int(admission_difficulty = 'Higher')"
    )

    def build_factors_expr(predicate: str) -> str:
        factor_exprs = (
            f"IF(({sign_exprs[name]}) {predicate}, '{name}', NULL)"
            for name in sorted(sign_exprs)
        )
        return f"concat_ws(',', {', '.join(factor_exprs)})"

    return pairs.selectExpr(
        *passthrough_cols,
        "record_id",
        "position",
        "other_record_id",
        "other.university",
        "other.institution",
        "admission_difficulty",
        f"{build_factors_expr('> 0')} AS advantages",
        f"{build_factors_expr('< 0')} AS disadvantages",
        f"{build_factors_expr('IS NULL')} AS not_compared",
    )


def build_decision_factors(assessments: DataFrame) -> DataFrame:
    """Aggregate each programme's advantages and disadvantages into a ``decision_factors`` struct."""
    factor = F.struct("factor", "importance", "description")
    factor_arrays = [
        _collect_sorted(F.when(F.col("verdict") == verdict, factor)).alias(
            f"{verdict}s"
        )
        for verdict in ("advantage", "disadvantage")
    ]
    return assessments.groupBy(*PROGRAMME_KEY).agg(
        F.struct(*factor_arrays).alias("decision_factors")
    )


def similar_programs(comparisons: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Collect the few :func:`compare_with_alternatives` rows of each offering into a ``similar_programs`` array.

    ``passthrough_cols`` remain top-level columns.
    """
    alternative = F.struct(*comparisons.drop(*passthrough_cols, "record_id").columns)
    return comparisons.groupBy(*passthrough_cols, "record_id").agg(
        _collect_sorted(alternative).alias("similar_programs")
    )


def collect_salary_projections(projections: DataFrame) -> DataFrame:
    """Collect each document's projected salaries into a sorted array."""
    projection = F.when(
        F.col("status") == "projected",
        F.struct("projection_year", "projected_salary", "basis"),
    )
    return projections.groupBy("enrichment_id").agg(
        _collect_sorted(projection).alias("salary_projections")
    )


def build_industry_outlook(forecasts: DataFrame) -> DataFrame:
    """Collect each programme's sector and skill demand forecasts into an array. Expects one document per programme."""
    outlook = F.struct(
        "kind", "name", "outlook", "annual_growth", "forecast_year", "predicted_demand"
    )
    return forecasts.groupBy(*PROGRAMME_KEY).agg(
        _collect_sorted(outlook).alias("industry_outlook")
    )


def evaluate_quality_gates(
    completeness: DataFrame, verification: DataFrame, verified_target: int
) -> DataFrame:
    """Return each site's result for every quality ``gate``: one per field group, plus ``verified``."""
    verified_gate = verification.selectExpr(
        "site", "'verified'", str(verified_target), "percent", "passed"
    )
    return completeness.selectExpr(
        "site", "field_group AS gate", "target", "percent", "passed"
    ).union(verified_gate)


def failed_gates(results: DataFrame) -> DataFrame:
    """Collect each site's failed gates from :func:`evaluate_quality_gates` into a sorted array."""
    return results.groupBy("site").agg(
        _collect_sorted(F.when(~F.col("passed"), F.col("gate"))).alias("failed_gates")
    )


def summarize_guide(guide: DataFrame) -> DataFrame:
    """Flatten the key fields of each nested guide record into columns."""
    salaries_expr = (
        "map_from_arrays(projections.projection_year, projections.projected_salary)"
    )
    alternatives_expr = "transform(similar_programs, it -> it.other_record_id || '=' || it.admission_difficulty)"
    trend_cols = {
        "projections": F.col("future_trends.salary_projections"),
        "n_outlooks": size_or_zero("future_trends.industry_outlook").cast("long"),
    }
    return guide.withColumns(trend_cols).selectExpr(
        "record_id",
        *PROGRAMME_KEY,
        "bac_type_name",
        "university_id",
        "enrichment_id",
        "verification_status",
        "data_completeness",
        *(
            f"concat_ws(',', decision_factors.{field}.factor) AS {field}"
            for field in ("advantages", "disadvantages")
        ),
        f"concat_ws(',', {alternatives_expr}) AS alternatives",
        *(f"{salaries_expr}[{year}] AS salary_{year}" for year in PROJECTION_YEARS),
        "n_outlooks",
        "concat_ws(',', failed_gates) AS failed_gates",
    )


def _collect_sorted(col: Column) -> Column:
    return F.sort_array(F.collect_list(col))
