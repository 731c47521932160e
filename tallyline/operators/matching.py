"""Joins between order lines and invoice lines, shared by the reports and audits.

The join key is order id and item code, compared as exact strings. Where possible, invoice lines are
pre-aggregated before the join, which reduces a hot key to one row per task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by

from tallyline.functions.money import total
from tallyline.ledger import Ledger
from tallyline.operators.skew import join_skewed
from tallyline.schemas import ORDER_ITEM_KEY


def select_order_terms(ledger: Ledger) -> DataFrame:
    """Return order lines with columns renamed to avoid collisions with invoice line columns."""
    column_mapping = {
        "id": "order_line_id",
        "description": "ordered_description",
        "quantity": "ordered_qty",
        "unit_price": "ordered_unit_price",
        "total_price": "ordered_price",
        "created_at": "line_ordered_at",
    }
    return ledger.order_lines.drop("updated_at").withColumnsRenamed(column_mapping)


def aggregate_ordered_items(ledger: Ledger) -> DataFrame:
    """Sum ordered quantity and amount per order and item, taking the unit price from the first line."""
    return ledger.order_lines.groupBy(ORDER_ITEM_KEY).agg(
        F.sum("quantity").alias("ordered_qty"),
        min_by("unit_price", "id").alias("ordered_unit_price"),
        total("total_price").alias("ordered_price"),
    )


def aggregate_invoiced_totals(billed_lines: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate billed line count, quantity and amount by order, item and any `extra_keys`."""
    return billed_lines.groupBy(*ORDER_ITEM_KEY, *extra_keys).agg(
        count("*").alias("invoice_count"),
        F.sum("quantity").alias("invoiced_qty"),
        total("total_price").alias("invoiced_price"),
    )


def match_lines(
    ledger: Ledger, how: str = "left", by_description: bool = False
) -> DataFrame:
    """Join order lines to their invoiced totals.

    A "left" join keeps unbilled lines. A "full" join also keeps unordered items, taking order id and
    item code from whichever side is present. With `by_description`, an order line appears once per
    distinct invoice line description.
    """
    extra_keys = ["description"] if by_description else []
    return select_order_terms(ledger).join(
        aggregate_invoiced_totals(ledger.billed_lines, *extra_keys), ORDER_ITEM_KEY, how
    )


def match_items(ledger: Ledger) -> DataFrame:
    """Full outer join the ordered and invoiced totals per order and item, counting every line exactly once."""
    return aggregate_ordered_items(ledger).join(
        aggregate_invoiced_totals(ledger.billed_lines), ORDER_ITEM_KEY, "full"
    )


def join_billed_to_order_lines(ledger: Ledger, how: str = "inner") -> DataFrame:
    """Join each billed line to the terms of its order line. A "left" join keeps unordered items."""
    return join_skewed(
        ledger.billed_lines, select_order_terms(ledger), ORDER_ITEM_KEY, how
    )


def find_unordered_lines(ledger: Ledger) -> DataFrame:
    """Return billed lines whose item is not on their order."""
    return join_billed_to_order_lines(ledger, "left_anti")


def find_uninvoiced_lines(ledger: Ledger) -> DataFrame:
    """Return order lines with no matching invoice line. A line billed with quantity zero counts as invoiced."""
    return ledger.order_lines.join(
        ledger.billed_lines.select(ORDER_ITEM_KEY).distinct(),
        ORDER_ITEM_KEY,
        "left_anti",
    )
