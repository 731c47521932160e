"""The six sheets of a report, each computed for all orders in a ledger at once.

The standard reconciliation and summary preserve three quirks that users rely on when comparing
reports over time: unordered items are excluded, unbilled lines are labelled "Item not in PO", and a
line billed under two descriptions appears twice. The `_corrected` variants have none of these quirks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tallyline.functions.money import PRICE, total
from tallyline.functions.variance import (
    billing_status,
    classify_variance,
    price_variance,
    qty_variance,
    total_variance,
)
from tallyline.ledger import Ledger
from tallyline.operators import matching
from tallyline.operators.skew import SplitWindow, row_number
from tallyline.schemas import LINE_VALUE_COLUMNS, ORDER_ITEM_KEY

SUMMARY_COLUMNS = [
    "ordered_total",
    "invoiced_total",
    "total_variance",
    "mismatch_count",
]


def mismatch_count() -> Column:
    """Count the matched rows whose quantities differ. A null on one side counts as a mismatch."""
    return expr("count_if(ordered_qty IS DISTINCT FROM invoiced_qty)")


def order_total_aggregates() -> list[Column]:
    """Return the summary aggregates over an order's matched rows, aliased to `SUMMARY_COLUMNS`."""
    ordered = total("ordered_price")
    invoiced = total("invoiced_price")
    aggregates = [
        ordered,
        invoiced,
        total_variance(ordered, invoiced),
        mismatch_count(),
    ]
    return [
        aggregate.alias(name) for aggregate, name in zip(aggregates, SUMMARY_COLUMNS)
    ]


def fill_missing_order_totals(ledger: Ledger, totals: DataFrame) -> DataFrame:
    """Return one row of totals per stored order, filling missing totals with zero."""
    return (
        ledger.orders.select("purchase_order_id")
        .join(totals, "purchase_order_id", "left")
        .fillna(0)
    )


def _with_variances(matched: DataFrame, status: Column) -> DataFrame:
    return matched.select(
        *ORDER_ITEM_KEY,
        "ordered_qty",
        "invoiced_qty",
        qty_variance().alias("qty_variance"),
        "ordered_price",
        "invoiced_price",
        price_variance().alias("price_variance"),
        status.alias("status"),
    )


def reconciliation(ledger: Ledger) -> DataFrame:
    """Compare ordered and invoiced quantities and amounts per order line and billed description."""
    matched = matching.match_lines(ledger, by_description=True)
    return _with_variances(matched, classify_variance(qty_variance()))


def reconciliation_corrected(ledger: Ledger) -> DataFrame:
    """Compare ordered and invoiced values, with exactly one row per order and ordered or billed item."""
    matched = _with_variances(matching.match_items(ledger), billing_status())
    stored_types = {"ordered_qty": "int", "ordered_price": PRICE}
    return matched.withColumns(
        {name: col(name).cast(dtype) for name, dtype in stored_types.items()}
    )


def order_summary(ledger: Ledger) -> DataFrame:
    """Return each order's totals and mismatch count from the standard reconciliation."""
    return fill_missing_order_totals(
        ledger,
        reconciliation(ledger)
        .groupBy("purchase_order_id")
        .agg(*order_total_aggregates()),
    )


def order_summary_corrected(ledger: Ledger) -> DataFrame:
    """Return each order's corrected totals and two amounts that explain why the standard summary differs.

    `unordered_total` is the billed amount that the standard summary excludes. `double_counted` is the
    ordered amount that it duplicates for each additional description.
    """
    billed_items = (
        matching.aggregate_invoiced_totals(ledger.billed_lines, "description")
        .groupBy(ORDER_ITEM_KEY)
        .agg(
            F.sum("invoiced_qty").alias("invoiced_qty"),
            total("invoiced_price").alias("invoiced_price"),
            count("*").alias("descriptions"),
        )
    )
    totals = (
        matching.aggregate_ordered_items(ledger)
        .join(billed_items, ORDER_ITEM_KEY, "full")
        .groupBy("purchase_order_id")
        .agg(
            *order_total_aggregates(),
            total(expr("if(ordered_qty IS NULL, invoiced_price, NULL)")).alias(
                "unordered_total"
            ),
            total(expr("ordered_price * (descriptions - 1)")).alias("double_counted"),
        )
    )
    return fill_missing_order_totals(ledger, totals)


def items_not_in_po(ledger: Ledger) -> DataFrame:
    """Return the invoice lines whose item was billed but never ordered."""
    lines = matching.find_unordered_lines(ledger)
    return lines.select(
        "purchase_order_id", "invoice_id", "item_code", *LINE_VALUE_COLUMNS
    )


def po_lines_without_invoice(ledger: Ledger) -> DataFrame:
    """Return the order lines that were never billed."""
    lines = matching.find_uninvoiced_lines(ledger).select(
        *ORDER_ITEM_KEY, *LINE_VALUE_COLUMNS
    )
    return lines.withColumnRenamed("quantity", "ordered_qty")


def raw_po_lines(ledger: Ledger) -> DataFrame:
    """Return every order line."""
    columns = [
        "purchase_order_id",
        "purchase_order_line_number AS po_line",
        "item_code",
        *LINE_VALUE_COLUMNS,
    ]
    return ledger.order_lines.selectExpr(*columns).withColumnRenamed(
        "quantity", "ordered_qty"
    )


def raw_invoice_lines(ledger: Ledger) -> DataFrame:
    """Return every billed line, whether or not its item was ordered."""
    lines = ledger.billed_lines.select(
        *ORDER_ITEM_KEY, *LINE_VALUE_COLUMNS, "invoice_id"
    )
    return lines.withColumnRenamed("quantity", "invoiced_qty")


def with_sheet_row_numbers(lines: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Add `sheet_row`, each line's row number within its order. `lines` is scanned several times."""
    return SplitWindow(["purchase_order_id"], sort_columns, like=lines).apply(
        lines, sheet_row=row_number()
    )
