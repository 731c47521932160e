"""Unsupervised anomaly detection for invoices.

Each feature's distribution is estimated with a histogram. An invoice's score is the sum of its per-feature
surprisals: the negative log of the fraction of invoices that are at least as extreme (based on ECOD, Li et al.,
TKDE 2022). The counts benefit from partial aggregation, the model is small, and every score is interpretable.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, log

from tallyline.functions.money import AMOUNT, null_to_zero
from tallyline.functions.times import days_between
from tallyline.learning.sellers import infer_order_sellers
from tallyline.ledger import Ledger
from tallyline.operators import matching
from tallyline.operators.skew import SplitWindow, join_skewed, row_number
from tallyline.workspace import materialize

# Each feature is zero or negative for normal invoices; larger values are more anomalous.
ANOMALY_FEATURES = {
    "LARGE_AMOUNT": "log_amount - usual_log_amount",
    "CREDIT": "-amount",
    "PRICE_OFF_ORDER": "price_gap",
    "QUANTITY_OVER_ORDER": "quantity_gap",
    "UNORDERED_ITEMS": "unordered_lines * unordered_lines / line_count",
    "LATE": "log_delay - usual_log_delay",
    "BEFORE_ORDER": "-delay",
    "UNKNOWN_ORDER": "int(delay IS NULL)",
    "NO_LINES": "int(line_count IS NULL)",
}
# Log-scale bins, each 5% wider than the previous one. Values below 10^18 need fewer than 1,000 bins per
# feature, which bounds the size of the broadcast model.
_BIN_SQL = "CAST(ceil(log1p(100 * greatest(value, 0)) * 20) AS INT)"


def _build_invoice_features(ledger: Ledger) -> DataFrame:
    price_deviation = (
        "abs(double(unit_price - ordered_unit_price)) / (abs(ordered_unit_price) + 0.1)"
    )
    quantity_deviation = (
        "(double(quantity) - ordered_qty) / (abs(double(ordered_qty)) + 1)"
    )
    invoice_stats = (
        matching.join_billed_to_order_lines(ledger, "left")
        .groupBy("invoice_id")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("sum(total_price) AS amount"),
            F.expr("count_if(ordered_qty IS NULL) AS unordered_lines"),
            F.expr(f"max({price_deviation}) AS price_gap"),
            F.expr(f"max({quantity_deviation}) AS quantity_gap"),
        )
    )
    orders = ledger.orders.join(
        infer_order_sellers(ledger.order_lines), "purchase_order_id", "left"
    )
    return (
        join_skewed(ledger.invoices, orders, ["purchase_order_id"], "left")
        .join(invoice_stats, "invoice_id", "left")
        .fillna({"seller": ""})
        .withColumn("amount", null_to_zero("amount").cast(AMOUNT))
        .withColumn("delay", days_between("ordered_at", "invoiced_at"))
        .selectExpr(
            "*",
            "log1p(abs(amount)) AS log_amount",
            "log1p(greatest(delay, 0)) AS log_delay",
        )
    )


def score_invoice_anomalies(ledger: Ledger) -> DataFrame:
    """Return each invoice's anomaly score, rank (most anomalous first) and top contributing feature.

    Amount and delay are measured against the baseline for the order's seller. Sums use decimals,
    so the ranking is deterministic regardless of row order.
    """
    features = materialize(_build_invoice_features(ledger))
    seller_baselines = features.groupBy("seller").agg(
        F.expr("avg(CAST(log_amount AS DECIMAL(9,6))) AS usual_log_amount"),
        F.expr("avg(CAST(log_delay AS DECIMAL(9,6))) AS usual_log_delay"),
    )
    stack_args = ", ".join(
        f"'{feature}', double({expr})" for feature, expr in ANOMALY_FEATURES.items()
    )
    invoice_cols = ["invoice_id", "purchase_order_id", "amount"]
    binned_features = (
        join_skewed(features, seller_baselines, ["seller"])
        .selectExpr(
            *invoice_cols,
            f"stack({len(ANOMALY_FEATURES)}, {stack_args}) AS (trait, value)",
        )
        .selectExpr(*invoice_cols, "trait", f"{_BIN_SQL} AS bin")
    )
    feature_window = Window.partitionBy("trait")
    inverse_tail_prob = F.sum("count").over(feature_window) / F.sum("count").over(
        feature_window.orderBy(desc("bin"))
    )
    model = (
        binned_features.groupBy("trait", "bin")
        .count()
        .withColumn("surprise", log(inverse_tail_prob).cast("decimal(9,6)"))
    )
    scores = materialize(
        binned_features.join(broadcast(model), ["trait", "bin"])
        .groupBy(invoice_cols)
        .agg(
            F.expr("double(-sum(surprise)) AS ordinariness"),
            F.expr(
                "max(if(surprise > 0, struct(surprise, trait), NULL)).trait AS main_reason"
            ),
        )
    )
    rank_window = SplitWindow([], ["ordinariness", "invoice_id"], like=scores)
    return rank_window.apply(scores, anomaly_rank=row_number()).selectExpr(
        *invoice_cols,
        "abs(ordinariness) AS anomaly_score",
        "anomaly_rank",
        "main_reason",
    )
