"""Logistic regression that returns the fitted model as a plain column expression."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit

# Task completion order adds floating-point noise to the weights. Rounding them makes scores reproducible.
_WEIGHT_DIGITS = 5


def fit_logistic_regression(df: DataFrame, feature_cols: list[str]) -> Column:
    """Train on rows with a non-null boolean `label` and return the predicted probability as an expression.

    Both classes must be present. Scoring is plain arithmetic on the feature columns, so it runs in codegen.
    """
    labelled = df.filter("label IS NOT NULL").withColumn(
        "label", col("label").cast("double")
    )
    training = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        labelled
    )
    model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(training)
    intercept, *weights = (
        round(float(w), _WEIGHT_DIGITS) for w in (model.intercept, *model.coefficients)
    )
    log_odds = sum(
        (col(name) * weight for name, weight in zip(feature_cols, weights)),
        lit(intercept),
    )
    return 1 / (1 + exp(-log_odds))
