"""Shared helpers for fitting models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highground.functions.sql import double


def with_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a ``features`` vector column built from non-null numeric or boolean expressions."""
    feature_exprs = ", ".join(f"CAST({feature} AS DOUBLE)" for feature in features)
    return df.withColumn("features", array_to_vector(F.expr(f"array({feature_exprs})")))


def fit_linear(train_df: DataFrame, features: Sequence[str], label: str) -> str:
    """Fit a ridge regression in one pass and return it as a SQL expression. Requires at least one row."""
    examples = with_features(train_df, features).selectExpr(
        "features", f"{label} AS label"
    )
    model = LinearRegression(solver="normal", regParam=1e-4).fit(examples)
    terms = (
        f"{double(weight)} * CAST({feature} AS DOUBLE)"
        for weight, feature in zip(model.coefficients, features)
    )
    return f"({' + '.join([double(model.intercept), *terms])})"
