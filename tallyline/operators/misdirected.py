"""Detect invoices that appear to reference the wrong order, and suggest matching orders.

This is a set containment join. It runs on baskets (the distinct item sets of the suspect invoices) and
starts from each basket's rarest item, so frequent items and repeated invoices add little work.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, isnotnull, struct

from tallyline.functions.digests import digest
from tallyline.ledger import Ledger
from tallyline.operators import matching
from tallyline.operators.skew import (
    SplitWindow,
    join_skewed,
    join_in_blocks,
    running_min,
    running_sum,
)
from tallyline.schemas import ORDER_ITEM_KEY
from tallyline.workspace import materialize

_PRICE_LIST = "sort_array(collect_list(struct(item_code, unit_price)))"


def _find_suspect_invoices(ledger: Ledger) -> DataFrame:
    """Return invoices where at least two lines, and more than half of all lines, are not on the referenced order."""
    unmatched_counts = (
        matching.find_unordered_lines(ledger)
        .groupBy(
            "invoice_id",
            col("purchase_order_id").alias("named_order_id"),
            "invoiced_at",
        )
        .agg(count("*").alias("unordered_lines"))
        .filter("unordered_lines >= 2")
    )
    return (
        ledger.invoice_lines.join(unmatched_counts, "invoice_id")
        .groupBy(unmatched_counts.columns)
        .agg(count("*").alias("line_count"), expr(f"{_PRICE_LIST} AS billed"))
        .filter("2 * unordered_lines > line_count")
        .withColumn("basket", digest("billed.item_code"))
    )


def _find_candidate_orders(suspect_invoices: DataFrame, ledger: Ledger) -> DataFrame:
    """Return the orders containing every item in a basket. `offer` is a hash of the basket and its order `prices`."""
    baskets = suspect_invoices.selectExpr(
        "basket", "billed.item_code AS items"
    ).distinct()
    basket_items = baskets.select("*", explode("items").alias("item_code"))
    order_items = materialize(
        join_skewed(
            matching.aggregate_ordered_items(ledger).selectExpr(
                *ORDER_ITEM_KEY, "ordered_unit_price AS unit_price"
            ),
            basket_items.select("item_code").distinct(),
            ["item_code"],
            "left_semi",
        )
    )
    rarest_items = (
        join_skewed(
            basket_items,
            order_items.groupBy("item_code").count(),
            ["item_code"],
            "left",
        )
        .groupBy("basket", "items")
        .agg(F.min(struct("count", "item_code"))["item_code"].alias("item_code"))
    )
    required_items = join_in_blocks(
        rarest_items, order_items, ["item_code"]
    ).selectExpr(
        "basket",
        "purchase_order_id",
        "size(items) AS needed",
        "explode(items) AS item_code",
    )
    return (
        required_items.join(order_items, ORDER_ITEM_KEY)
        .groupBy("basket", "purchase_order_id", "needed")
        .agg(expr(f"{_PRICE_LIST}.unit_price AS prices"))
        .filter("size(prices) = needed")
        .join(ledger.orders, "purchase_order_id")
        .withColumn("offer", digest("basket", "prices"))
    )


def find_misdirected_invoices(ledger: Ledger) -> DataFrame:
    """Return each suspect invoice with the count of earlier orders containing all its items, and the best match.

    The best match has the most equal unit prices, with ties broken by latest order. Invoices are joined to
    offers (basket and price combinations) rather than to individual orders. A running window over each offer
    then gives its order count and latest order as of each invoice.
    """
    suspect_invoices = materialize(_find_suspect_invoices(ledger))
    candidate_orders = materialize(_find_candidate_orders(suspect_invoices, ledger))
    offers = candidate_orders.select("basket", "prices", "offer").distinct()
    invoice_events = join_in_blocks(suspect_invoices, offers, ["basket"]).selectExpr(
        "offer",
        "invoiced_at AS time",
        "invoice_id",
        "size(filter(prices, (price, i) -> price = billed[i].unit_price)) AS equal_prices",
    )
    age_sql = (
        "timestampdiff(MICROSECOND, ordered_at, TIMESTAMP_NTZ '1970-01-01') AS age"
    )
    order_events = candidate_orders.selectExpr(
        "offer", "ordered_at AS time", f"struct({age_sql}, purchase_order_id) AS order"
    )
    # Orders have a null invoice id, so they sort before invoices with the same timestamp.
    timeline = SplitWindow(["offer"], ["time", "invoice_id"], like=order_events).apply(
        order_events.unionByName(invoice_events, allowMissingColumns=True),
        orders=running_sum(isnotnull("order").cast("int")),
        latest=running_min("order"),
    )
    best_matches = (
        timeline.filter("invoice_id IS NOT NULL AND orders > 0")
        .groupBy("invoice_id")
        .agg(
            F.sum("orders").alias("candidates"),
            expr(
                "min(struct(-equal_prices, latest)).latest.purchase_order_id AS suggested_order_id"
            ),
            F.max("equal_prices").cast("bigint").alias("equal_prices"),
        )
    )
    invoice_details = suspect_invoices.select(
        "invoice_id", "named_order_id", "line_count", "unordered_lines"
    )
    return invoice_details.join(best_matches, "invoice_id", "left").fillna(
        {"candidates": 0}
    )
