"""A pooled linear model, returned as a column expression."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit

_RIDGE_PENALTY = 1e-3
# Partial sums merge in nondeterministic order. Rounding the coefficients keeps reruns reproducible.
_DIGITS = 6


def fit_ridge_regression(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    weight: Column | None = None,
) -> Column:
    """Fit a ridge regression in one pass and return its prediction column, or 0 for empty input."""
    examples_df = train_df.select(
        array_to_vector(array(*feature_cols)).alias("features"),
        col(label_col).alias("label"),
        (lit(1.0) if weight is None else weight).alias("weight"),
    )
    if examples_df.isEmpty():
        return lit(0.0)
    model = LinearRegression(
        solver="normal", regParam=_RIDGE_PENALTY, weightCol="weight"
    ).fit(examples_df)
    coefficients = zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)
    terms = [
        col(name) * round(coefficient, _DIGITS) for name, coefficient in coefficients
    ]
    return sum(terms, lit(round(model.intercept, _DIGITS)))
