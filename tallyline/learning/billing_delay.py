"""Predict the delay between an order and its first invoice.

The delay varies mostly by seller, and the median minimizes absolute error. The model therefore uses each
seller's median delay, shrunk toward the global median for sellers with few orders.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    log1p,
    percentile_approx,
)

from tallyline.functions.times import days_between, timestamp_ntz_literal
from tallyline.learning.sellers import infer_order_sellers
from tallyline.ledger import Ledger
from tallyline.operators.skew import join_skewed
from tallyline.workspace import materialize

# Prior weight of the global median, as a pseudo-count of orders per seller.
PRIOR_ORDERS = 1


def predict_days_to_first_invoice(ledger: Ledger, cutoff: datetime) -> DataFrame:
    """Train on documents before `cutoff`, and predict the delay in days for orders placed at or after it.

    `actual_days` is the observed delay, included for evaluation. It is null for orders with no invoice.
    """
    first_billed = ledger.invoices.groupBy("purchase_order_id").agg(
        F.min("invoiced_at").alias("billed_at")
    )
    orders = materialize(
        ledger.orders.join(
            infer_order_sellers(ledger.order_lines), "purchase_order_id", "left"
        )
        .join(first_billed, "purchase_order_id", "left")
        .withColumn("actual_days", days_between("ordered_at", "billed_at"))
    )
    is_holdout = col("ordered_at") >= timestamp_ntz_literal(cutoff)
    train_df = orders.filter(
        ~is_holdout & (col("billed_at") < timestamp_ntz_literal(cutoff))
    )
    log_median = log1p(percentile_approx(greatest("actual_days", lit(0)), 0.5))
    seller_stats = train_df.groupBy("seller").agg(
        log_median.alias("own"),
        (count("*") / (count("*") + PRIOR_ORDERS)).alias("trust"),
    )
    return (
        join_skewed(orders.filter(is_holdout), seller_stats, ["seller"], "left")
        .withColumn("overall", train_df.agg(coalesce(log_median, lit(0.0))).scalar())
        .selectExpr(
            "purchase_order_id",
            "actual_days",
            "expm1(overall + coalesce(trust * (own - overall), 0)) AS predicted_days",
        )
    )


def billing_delay_quality(predictions: DataFrame) -> dict[str, float | None]:
    """Return the number of invoiced orders in `predictions` and their mean absolute error in days."""
    metrics = predictions.selectExpr(
        "count(actual_days) AS orders",
        "avg(abs(predicted_days - actual_days)) AS mean_absolute_error",
    )
    return metrics.first().asDict()
