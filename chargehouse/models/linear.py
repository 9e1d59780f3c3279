"""Ridge regression that returns its prediction as a column expression."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when


def fit_ridge(
    training_df: DataFrame,
    features: Sequence[str],
    label: Column,
    weight: Column,
    penalty: float,
) -> Column:
    """Fit a weighted ridge regression of `label` in one pass and return the prediction expression.

    The expression works on any DataFrame with the feature columns. It is null if `training_df` is
    empty.
    """
    labelled = training_df.select(
        *features, label.alias("label"), weight.alias("weight")
    )
    if labelled.isEmpty():
        return lit(None).cast("double")
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        labelled
    )
    model = LinearRegression(solver="normal", regParam=penalty, weightCol="weight").fit(
        vectors
    )
    terms = (
        float(coefficient) * col(name)
        for coefficient, name in zip(model.coefficients, features)
    )
    return sum(terms, lit(model.intercept))


def clamp_rate(value: Column) -> Column:
    """Clamp a prediction to [0, 1] and round it to six decimals. Nulls are preserved."""
    return F.round(when(value < 0, 0.0).when(value > 1, 1.0).otherwise(value), 6)
