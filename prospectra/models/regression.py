"""Linear regression with missing-value handling, and error metrics against a baseline."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A minimal ridge penalty keeps the fit stable with collinear or constant features.
_L2_PENALTY = 1e-3


def fit_ridge_regression(
    training_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a ridge regression and return its prediction as a column expression, or null if there are no training rows.

    Each feature has its nulls imputed with 0 and a missing-value indicator, so the model can learn from missingness.
    """
    if training_df.isEmpty():
        return F.lit(None).cast("double")
    terms = [
        term
        for name in feature_cols
        for term in (f"coalesce(double({name}), 0D)", f"IF({name} IS NULL, 1D, 0D)")
    ]
    features = array_to_vector(F.expr(f"array({', '.join(terms)})"))
    examples_df = training_df.select(
        features.alias("features"), F.col(label_col).alias("label")
    )
    model = GeneralizedLinearRegression(family="gaussian", regParam=_L2_PENALTY).fit(
        examples_df
    )
    weighted_terms = (
        f"{weight!r}D * {term}"
        for weight, term in zip(model.coefficients.toArray().tolist(), terms)
    )
    return F.expr(" + ".join([f"{model.intercept!r}D", *weighted_terms]))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range from ``low`` to ``high``."""
    return F.least(F.greatest(value, F.lit(float(low))), F.lit(float(high)))


def compute_error_metrics(
    test_df: DataFrame, actual_col: str, predicted_col: str, baseline_col: str
) -> DataFrame:
    """Return one row with the mean absolute errors of the model and the baseline, ignoring null actual values."""
    return test_df.filter(F.isnotnull(actual_col)).selectExpr(
        "count(*) AS n_tested",
        f"avg(abs({predicted_col} - {actual_col})) AS model_error",
        f"avg(abs({baseline_col} - {actual_col})) AS baseline_error",
    )
