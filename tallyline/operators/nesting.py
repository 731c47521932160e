"""Nested views with one record per order or invoice.

Only a document's lines, which come from a single sheet, and an invoice's report IDs are collected into
arrays. An order's invoices and reports are unbounded, so they are aggregated instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    sort_array,
    struct,
)

from tallyline.functions.money import AMOUNT, null_to_zero, total
from tallyline.ledger import Ledger
from tallyline.operators.audit_trail import get_latest_reports
from tallyline.schemas import LINE_VALUE_COLUMNS


def _collect_sorted_structs(*fields: Column | str) -> Column:
    return sort_array(collect_list(struct(*fields)))


def _coalesce_empty_array(column: str) -> Column:
    return coalesce(column, array()).alias(column)


def nest_order_documents(ledger: Ledger) -> DataFrame:
    """Return one record per order with its sorted lines and its invoice and report aggregates."""
    line_number = col("purchase_order_line_number").alias("line_number")
    child_dfs = [
        ledger.order_lines.groupBy("purchase_order_id").agg(
            _collect_sorted_structs(
                line_number, "item_code", *LINE_VALUE_COLUMNS
            ).alias("order_lines")
        ),
        ledger.invoices.groupBy("purchase_order_id").agg(
            count("*").alias("invoice_count"),
            F.max("invoiced_at").alias("last_invoiced_at"),
        ),
        ledger.billed_lines.groupBy("purchase_order_id").agg(
            F.sum("total_price").alias("billed_total")
        ),
        get_latest_reports(ledger),
    ]
    orders = ledger.orders
    for child_df in child_dfs:
        orders = orders.join(child_df, "purchase_order_id", "left")
    return orders.select(
        "purchase_order_id",
        _coalesce_empty_array("order_lines"),
        null_to_zero("invoice_count").alias("invoice_count"),
        null_to_zero("billed_total").cast(AMOUNT).alias("billed_total"),
        "last_invoiced_at",
        null_to_zero("report_count").alias("report_count"),
        col("report_id").alias("latest_report_id"),
    )


def nest_invoices(ledger: Ledger) -> DataFrame:
    """Return one record per invoice with its lines sorted by item code and its report IDs, oldest first."""
    lines = ledger.invoice_lines.groupBy("invoice_id").agg(
        _collect_sorted_structs("item_code", *LINE_VALUE_COLUMNS).alias("invoice_lines")
    )
    reports = (
        ledger.links.join(ledger.reports, "report_id")
        .groupBy("invoice_id")
        .agg(
            array_distinct(
                _collect_sorted_structs("reported_at", "report_id")["report_id"]
            ).alias("report_ids")
        )
    )
    return (
        ledger.invoices.withColumnRenamed("invoiced_at", "created_at")
        .join(lines, "invoice_id", "left")
        .join(reports, "invoice_id", "left")
        .withColumns(
            {
                name: _coalesce_empty_array(name)
                for name in ("invoice_lines", "report_ids")
            }
        )
    )


def get_report_invoices(ledger: Ledger) -> DataFrame:
    """Return the invoices covered by each report, with their line count and amount.

    The number of invoices per report is unbounded, so they are returned as rows rather than nested.
    """
    totals = ledger.invoice_lines.groupBy("invoice_id").agg(
        count("*").alias("line_count"), total("total_price").alias("amount")
    )
    invoices = (
        ledger.invoices.drop("purchase_order_id")
        .join(totals, "invoice_id", "left")
        .fillna(0)
    )
    report_invoices = ledger.links.join(ledger.reports, "report_id").join(
        invoices, "invoice_id"
    )
    return report_invoices.select(*ledger.reports.columns, *invoices.columns)
