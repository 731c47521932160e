"""Variances between ordered and invoiced values, and their status labels."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, when

from tallyline.functions.money import AMOUNT

# The status labels shown in reports.
NOT_IN_ORDER = "Item not in PO"
UNDER_INVOICED = "Under-Invoiced"
OVER_INVOICED = "Over-Invoiced"
FULLY_MATCHED = "Fully Matched"
NOT_INVOICED = "Not Invoiced"


def qty_variance(
    ordered: str = "ordered_qty", invoiced: str = "invoiced_qty"
) -> Column:
    """Return invoiced minus ordered quantity, or null if either is null."""
    return col(invoiced).cast("bigint") - col(ordered)


def price_variance(
    ordered: str = "ordered_price", invoiced: str = "invoiced_price"
) -> Column:
    """Return invoiced minus ordered line total, or null if either is null."""
    return (col(invoiced) - col(ordered)).cast(AMOUNT)


def total_variance(ordered_total: Column, invoiced_total: Column) -> Column:
    """Return an order's invoiced minus ordered total. Unlike summed line variances, this includes unbilled lines."""
    return (invoiced_total - ordered_total).cast(AMOUNT)


def classify_variance(variance: Column, if_missing: str = NOT_IN_ORDER) -> Column:
    """Map a quantity variance to a status label. Prices do not affect the status."""
    return (
        when(variance < 0, UNDER_INVOICED)
        .when(variance == 0, FULLY_MATCHED)
        .when(variance > 0, OVER_INVOICED)
        .otherwise(if_missing)
    )


def billing_status(
    ordered: str = "ordered_qty", invoiced: str = "invoiced_qty"
) -> Column:
    """Return the quantity variance status, distinguishing unordered items from unbilled lines."""
    quantity_status = classify_variance(
        qty_variance(ordered, invoiced), if_missing=NOT_INVOICED
    )
    return when(isnull(ordered), NOT_IN_ORDER).otherwise(quantity_status)
