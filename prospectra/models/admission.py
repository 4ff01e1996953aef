"""Forecasting of next year's admission scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospectra.functions.scores import MAX_SCORE, MIN_SCORE, parse_valid_history
from prospectra.layout import STANDARD_RULES
from prospectra.models.regression import clamp, fit_ridge_regression
from prospectra.session import checkpoint, run_concurrently

MIN_HISTORY = 3

_FEATURE_COLUMNS = ("to_recent_mean", "to_mean", "to_trend")


def predict_admission_scores(
    offerings: DataFrame,
    years: range = STANDARD_RULES.years,
    max_change: float = 30,
    *,
    keep_all: bool = False,
) -> DataFrame:
    """Backtest on the last of ``years`` and forecast the following year, for offerings with enough score history.

    A linear model learns how far a score moves from its last value towards its recent mean, its long-run mean and
    its trend. Each model is fitted on all years before the one it predicts. Changes beyond ``max_change`` points are
    mostly data errors, and are clipped so that these outliers cannot distort the fit.

    Features come from each offering's own row, so they need no grouping or shuffle and tasks process one row at a time.
    With ``keep_all``, all offerings and columns are kept, and offerings with insufficient history get nulls.
    """
    passthrough_cols = offerings.columns if keep_all else ["record_id"]
    history_df = checkpoint(
        offerings.select(
            *passthrough_cols,
            parse_valid_history("score_history", years).alias("_scores"),
        )
    )
    training_df = checkpoint(_build_training_examples(history_df, max_change))
    test_year = years[-1]
    has_history = F.size(_before(F.lit(test_year))) >= MIN_HISTORY

    def fit(year: int) -> Column:
        return F.zeroifnull(
            fit_ridge_regression(
                training_df.filter(f"year < {year}"), _FEATURE_COLUMNS, "move"
            )
        )

    def forecast(rows: DataFrame, year: int, change: Column) -> DataFrame:
        predicted = F.when(
            has_history, clamp(F.col("last_score") + change, MIN_SCORE, MAX_SCORE)
        )
        return _add_features(rows, F.lit(year), max_change).withColumn(
            f"predicted_{year}", predicted
        )

    backtest_change, forecast_change = run_concurrently(
        offerings.sparkSession, lambda: fit(test_year), lambda: fit(test_year + 1)
    )
    # Apply the backtest second so that its last_score overwrites the forecast's.
    forecasts_df = forecast(
        forecast(history_df, test_year + 1, forecast_change), test_year, backtest_change
    )
    result_df = forecasts_df.withColumn(
        f"actual_{test_year}",
        F.when(has_history, _get_score_for_year(F.lit(test_year))),
    )
    result_cols = (
        "last_score",
        f"actual_{test_year}",
        f"predicted_{test_year}",
        f"predicted_{test_year + 1}",
    )
    return (result_df if keep_all else result_df.filter(has_history)).select(
        *passthrough_cols, *result_cols
    )


def _build_training_examples(history_df: DataFrame, max_change: float) -> DataFrame:
    """Return the features and ``move`` label (score change) for each offering and year with a score and enough history."""
    year = F.col("year")
    exploded_df = history_df.select(
        "_scores", F.explode(F.array_distinct("_scores.year")).alias("year")
    )
    features_df = _add_features(
        exploded_df.filter(F.size(_before(year)) >= MIN_HISTORY), year, max_change
    )
    change = clamp(
        _get_score_for_year(year) - F.col("last_score"), -max_change, max_change
    )
    return features_df.select("year", change.alias("move"), *_FEATURE_COLUMNS)


def _add_features(rows: DataFrame, year: Column, max_change: float) -> DataFrame:
    """Add ``last_score`` and the feature columns, using only the scores before ``year``."""
    n = F.size("_earlier")
    last_score = F.try_element_at("_earlier", F.lit(-1))["score"]

    def build_terms(age: Column, gap: Column) -> dict[str, Column]:
        weight = F.pow(0.6, age)
        return dict(
            gap=gap,
            age=age,
            age_gap=age * gap,
            age_age=age * age,
            weight=weight,
            weight_gap=weight * gap,
        )

    def accumulate(acc: Column, entry: Column) -> Column:
        terms = build_terms(year - entry["year"], entry["score"] - last_score)
        return F.struct(
            *((acc[name] + term).alias(name) for name, term in terms.items())
        )

    def clip_change(change: Column) -> Column:
        return clamp(change, -max_change, max_change)

    zero, sums = F.lit(0.0), F.col("_sums")
    initial_sums = F.struct(*(zero.alias(name) for name in build_terms(zero, zero)))
    # Intercept of the least-squares fit of gap (score minus last score) against age.
    trend = F.try_divide(
        sums.gap * sums.age_age - sums.age * sums.age_gap,
        n * sums.age_age - sums.age * sums.age,
    )
    features = {
        "last_score": F.when(n >= MIN_HISTORY, last_score),
        "to_recent_mean": clip_change(F.try_divide(sums.weight_gap, sums.weight)),
        "to_mean": clip_change(F.try_divide(sums.gap, n)),
        # Shrink the trend towards zero for short histories, where it is mostly noise.
        "to_trend": clip_change(trend) * (n / (n + 10)),
    }
    return (
        rows.withColumn("_earlier", _before(year))
        .withColumn("_sums", F.aggregate("_earlier", initial_sums, accumulate))
        .withColumns(features)
    )


def _before(year: Column) -> Column:
    return F.filter("_scores", lambda entry: entry["year"] < year)


def _get_score_for_year(year: Column) -> Column:
    return F.array_max(
        F.filter("_scores", lambda entry: entry["year"] == year)["score"]
    )
