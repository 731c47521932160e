"""Predict the probability that an ordered item is invoiced at a different price.

The model is a logistic regression on target encodings of the line's seller, item and order. Encodings are
computed out of fold, split by invoice, to avoid target leakage so that the weights generalize to later invoices.
"""

from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    expr,
    lit,
    log,
    log1p,
    pmod,
    when,
    xxhash64,
)

from tallyline.functions.times import timestamp_ntz_literal
from tallyline.learning.logistic import fit_logistic_regression
from tallyline.learning.sellers import ends_with_digit, infer_order_sellers
from tallyline.ledger import Ledger
from tallyline.operators import matching
from tallyline.operators.skew import join_skewed
from tallyline.schemas import ORDER_ITEM_KEY
from tallyline.workspace import materialize

NUM_FOLDS = 5
# Columns to target-encode, each with its smoothing weight: a pseudo-count of lines at the global mean.
TARGET_ENCODING_SMOOTHING = {"seller": 20, "item_code": 50, "purchase_order_id": 20}


def _compute_target_encoding(lines: DataFrame, key: str, base_rate: float) -> DataFrame:
    """Compute the smoothed out-of-fold log odds of a price discrepancy for each key and fold."""
    key_window = Window.partitionBy(key)
    smoothing = TARGET_ENCODING_SMOOTHING[key]
    positives, negatives = (
        F.sum(count_col).over(key_window) - col(count_col)
        for count_col in ("wrong", "right")
    )
    odds = (positives + smoothing * base_rate) / (
        negatives + smoothing * (1 - base_rate)
    )
    return (
        lines.groupBy(key, "fold")
        .agg(count_if("label").alias("wrong"), count_if(~col("label")).alias("right"))
        .select(key, "fold", log(odds).alias(f"{key}_odds"))
    )


def predict_price_discrepancy(ledger: Ledger, cutoff: datetime) -> DataFrame:
    """Train on invoices before `cutoff` and predict a probability for each ordered item on a later invoice.

    `price_differs` is the ground truth, included for evaluation. Later invoice prices never leak into predictions.
    """
    is_training = col("invoiced_at") < timestamp_ntz_literal(cutoff)
    price_differs = expr("unit_price != ordered_unit_price")
    fold = when(is_training, pmod(xxhash64("invoice_id"), lit(NUM_FOLDS))).otherwise(
        NUM_FOLDS
    )
    terms = join_skewed(
        matching.select_order_terms(ledger),
        infer_order_sellers(ledger.order_lines),
        ["purchase_order_id"],
    )
    lines = materialize(
        join_skewed(ledger.billed_lines, terms, ORDER_ITEM_KEY).select(
            "invoice_id",
            *TARGET_ENCODING_SMOOTHING,
            price_differs.alias("price_differs"),
            when(is_training, price_differs).alias("label"),
            fold.alias("fold"),
            log1p(F.abs("ordered_unit_price")).alias("price_level"),
            ends_with_digit().cast("double").alias("is_goods"),
        )
    )
    base_rate = lines.agg(avg(col("label").cast("int"))).first()[0]
    if base_rate in (None, 0, 1):
        scored = lines.withColumn(
            "probability", lit(0.5 if base_rate is None else base_rate)
        )
    else:
        encoded = lines
        for key in TARGET_ENCODING_SMOOTHING:
            encoded = join_skewed(
                encoded, _compute_target_encoding(lines, key, base_rate), [key, "fold"]
            )
        encoded = materialize(encoded)
        feature_cols = [
            *(f"{key}_odds" for key in TARGET_ENCODING_SMOOTHING),
            "price_level",
            "is_goods",
        ]
        scored = encoded.withColumn(
            "probability", fit_logistic_regression(encoded, feature_cols)
        )
    return scored.filter("label IS NULL").select(
        "invoice_id", "item_code", "price_differs", "probability"
    )


def price_risk_quality(predictions: DataFrame) -> dict[str, float | None]:
    """Return the prediction count, mean squared error and area under the ROC curve."""
    scored = predictions.selectExpr(
        "CAST(price_differs AS DOUBLE) AS label", "probability"
    )
    line_count, mse = scored.selectExpr(
        "count(*)", "avg(pow(probability - label, 2))"
    ).first()
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(scored)
        if line_count
        else None
    )
    return {"lines": line_count, "mean_squared_error": mse, "area_under_roc": auc}
