"""Audit queries on past reports: historical summaries, subsequent changes and invoice link integrity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, struct

from tallyline.functions.money import AMOUNT, null_to_zero, total
from tallyline.functions.text import first_matching_label
from tallyline.functions.variance import billing_status, total_variance
from tallyline.ledger import Ledger
from tallyline.operators.matching import (
    aggregate_invoiced_totals,
    select_order_terms,
    aggregate_ordered_items,
)
from tallyline.operators.reports import SUMMARY_COLUMNS, mismatch_count
from tallyline.operators.skew import SplitWindow, join_skewed, lag, running_sum
from tallyline.schemas import ORDER_ITEM_KEY
from tallyline.workspace import materialize

INVOICES_PER_BUCKET = 1024

_LINK_KEYS = ["report_id", "invoice_id"]


def get_latest_reports(ledger: Ledger) -> DataFrame:
    """Return each reported order's `report_count` and latest `report_id`, breaking timestamp ties by id."""
    return ledger.reports.groupBy("purchase_order_id").agg(
        count("*").alias("report_count"),
        F.max(struct("reported_at", "report_id"))["report_id"].alias("report_id"),
    )


def _join_invoices_to_latest_report(ledger: Ledger) -> DataFrame:
    """Return the invoices of reported orders with the latest `report_id` and whether they are `linked` to it."""
    latest_reports = get_latest_reports(ledger).drop("report_count")
    links = ledger.links.distinct().withColumn("linked", lit(True))
    invoices = join_skewed(ledger.invoices, latest_reports, ["purchase_order_id"])
    return invoices.join(links, _LINK_KEYS, "left").fillna({"linked": False})


def find_stale_reports(ledger: Ledger) -> DataFrame:
    """The orders that are owed a report: never reported, or with invoices that their latest report misses."""
    latest_reports = get_latest_reports(ledger).drop("report_count")
    unreported = (
        join_skewed(ledger.invoices, latest_reports, ["purchase_order_id"], "left")
        .join(ledger.links, _LINK_KEYS, "left_anti")
        .groupBy("purchase_order_id")
        .agg(
            count("*").alias("invoices"),
            F.min("invoiced_at").alias("first_unreported_at"),
        )
    )
    return (
        ledger.orders.join(latest_reports, "purchase_order_id", "left")
        .join(unreported, "purchase_order_id", "left")
        .filter("report_id IS NULL OR invoices > 0")
        .selectExpr(
            "purchase_order_id",
            "if(report_id IS NULL, 'NEVER_REPORTED', 'STALE') AS state",
            "report_id AS latest_report_id",
            "coalesce(invoices, 0) AS unreported_invoices",
            "if(report_id IS NULL, ordered_at, first_unreported_at) AS due_since",
        )
    )


def get_changes_since_last_report(ledger: Ledger) -> DataFrame:
    """Compare the reported and current state of items billed on invoices missing from their order's latest report."""
    changed_items = (
        ledger.invoice_lines.join(_join_invoices_to_latest_report(ledger), "invoice_id")
        .groupBy(ORDER_ITEM_KEY)
        .agg(
            F.max("report_id").alias("report_id"),
            expr("sum(quantity) FILTER (WHERE linked) AS reported_qty"),
            F.sum("quantity").alias("current_qty"),
            expr("sum(total_price) FILTER (WHERE NOT linked)")
            .cast(AMOUNT)
            .alias("added_amount"),
        )
        .filter("added_amount IS NOT NULL")
    )
    return changed_items.join(
        aggregate_ordered_items(ledger), ORDER_ITEM_KEY, "left"
    ).select(
        *changed_items.columns,
        billing_status(invoiced="reported_qty").alias("reported_status"),
        billing_status(invoiced="current_qty").alias("current_status"),
    )


def rebuild_historical_reports(ledger: Ledger) -> DataFrame:
    """Rebuild each report's summary from its linked invoices, with the variance change since the previous report.

    To avoid joining reports to every line of their order, each report starts from the summary of the unbilled
    order and applies adjustments only for the items on its linked invoices.
    """
    linked_invoices = (
        join_skewed(ledger.links.distinct(), ledger.reports, ["report_id"])
        .join(ledger.invoices, ["invoice_id", "purchase_order_id"])
        .select(*_LINK_KEYS, "purchase_order_id")
    )
    billed = aggregate_invoiced_totals(
        ledger.invoice_lines.join(linked_invoices, "invoice_id"),
        "report_id",
        "description",
    )
    adjustments = (
        join_skewed(billed, select_order_terms(ledger), ORDER_ITEM_KEY)
        .groupBy("report_id", "order_line_id")
        .agg(
            (F.sum("ordered_price") - F.max("ordered_price")).alias("ordered"),
            F.sum("invoiced_price").alias("invoiced"),
            (mismatch_count() - 1).alias("mismatches"),
        )
    )
    unbilled = ledger.order_lines.groupBy("purchase_order_id").agg(
        F.sum("total_price").alias("ordered"), count("*").alias("mismatches")
    )
    summaries = materialize(
        join_skewed(ledger.reports, unbilled, ["purchase_order_id"], "left")
        .unionByName(adjustments, allowMissingColumns=True)
        .unionByName(linked_invoices.select(_LINK_KEYS), allowMissingColumns=True)
        .groupBy("report_id")
        .agg(
            F.max("purchase_order_id").alias("purchase_order_id"),
            F.max("reported_at").alias("reported_at"),
            count("invoice_id").alias("invoice_count"),
            total("ordered").alias("ordered_total"),
            total("invoiced").alias("invoiced_total"),
            null_to_zero(F.sum("mismatches")).alias("mismatch_count"),
            total_variance(total("ordered"), total("invoiced")).alias("total_variance"),
        )
    )
    window = SplitWindow(
        ["purchase_order_id"], ["reported_at", "report_id"], like=summaries
    )
    return window.apply(summaries, variance_before=lag("total_variance")).select(
        "report_id",
        "purchase_order_id",
        "invoice_count",
        *SUMMARY_COLUMNS,
        (col("total_variance") - col("variance_before"))
        .cast(AMOUNT)
        .alias("variance_change"),
    )


def _build_order_timeline(ledger: Ledger) -> DataFrame:
    """Union invoices and reports into a timeline, with each order's running invoice count in `number`."""
    invoices = ledger.invoices.withColumnRenamed("invoiced_at", "time").withColumn(
        "is_report", lit(0)
    )
    reports = ledger.reports.withColumnRenamed("reported_at", "time").withColumn(
        "is_report", lit(1)
    )
    events = invoices.unionByName(reports, allowMissingColumns=True)
    window = SplitWindow(
        ["purchase_order_id"], ["time", "is_report", "invoice_id"], like=events
    )
    return materialize(window.apply(events, number=running_sum(1 - col("is_report"))))


def _expand_incomplete_buckets(
    reports: DataFrame, valid_links: DataFrame, stretch: int
) -> DataFrame:
    """Return one row per report and invoice `number` for the buckets in which the report has too few valid links."""
    bucket_start = expr(f"number - (number - 1) % {stretch} AS start")
    return (
        reports.filter("expected > 0")
        .withColumn("start", expr(f"explode(sequence(1L, expected, {stretch}L))"))
        .withColumn("stop", expr(f"least(start + {stretch - 1}, expected)"))
        .join(
            valid_links.groupBy("report_id", bucket_start).count(),
            ["report_id", "start"],
            "left",
        )
        .filter("coalesce(count, 0) <= stop - start")
        .selectExpr(
            "report_id", "purchase_order_id", "explode(sequence(start, stop)) AS number"
        )
    )


def report_link_gaps(ledger: Ledger, stretch: int = INVOICES_PER_BUCKET) -> DataFrame:
    """Find missing or invalid report links, given the invoices that each order had when the report was issued.

    To avoid joining each report to all of its order's invoices, the invoices are numbered by time, so a report
    should link the first n. Valid links are counted in buckets of `stretch` numbers, and only incomplete
    buckets are exploded to find the missing links.
    """
    timeline = _build_order_timeline(ledger)
    invoices = timeline.filter("is_report = 0").select(
        "purchase_order_id", "number", "invoice_id"
    )
    reports = (
        timeline.filter("is_report = 1")
        .drop("invoice_id")
        .withColumnRenamed("number", "expected")
    )
    problem = first_matching_label(
        {
            "UNKNOWN_INVOICE": isnull("billed_order_id"),
            "OTHER_ORDER": expr("billed_order_id != purchase_order_id"),
            "LATER_INVOICE": expr("number > expected"),
        }
    )
    links = (
        join_skewed(ledger.links.distinct(), reports, ["report_id"])
        .join(
            invoices.withColumnRenamed("purchase_order_id", "billed_order_id"),
            "invoice_id",
            "left",
        )
        .withColumn("problem", problem)
    )
    missing_links = (
        _expand_incomplete_buckets(reports, links.filter("problem IS NULL"), stretch)
        .join(invoices, ["purchase_order_id", "number"])
        .join(ledger.links, _LINK_KEYS, "left_anti")
        .withColumn("problem", lit("MISSING_LINK"))
    )
    columns = [*_LINK_KEYS, "purchase_order_id", "problem"]
    return (
        links.filter("problem IS NOT NULL")
        .select(columns)
        .union(missing_links.select(columns))
    )
