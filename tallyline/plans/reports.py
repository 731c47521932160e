"""Plans that build report sheets for all orders, along with their workbooks and audit records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyline.jobs import reporting, summaries
from tallyline.jobs.loading import link_tables
from tallyline.operators import layout, matching, reports
from tallyline.plans.defaults import (
    BOOK_YEAR,
    RUN_AT,
    open_store,
    open_or_seed_store,
    workbook_folder,
)
from tallyline.sources import workbooks
from tallyline.sources.exports import export_sheet
from tallyline.sources.tables import read_ledger, read_table
from tallyline.workspace import run_concurrently, materialize, new_folder_path

LAST_MONTH = datetime(BOOK_YEAR, 12, 1)


def reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ordered and invoiced quantities and amounts for each order line, with variances and status."""
    return reports.reconciliation(read_ledger(spark, data_dir))


def reconciliation_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reconciliation with one row per order and item, including unordered items."""
    return reports.reconciliation_corrected(read_ledger(spark, data_dir))


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's ordered and invoiced totals, variance and mismatch count."""
    return reports.order_summary(read_ledger(spark, data_dir))


def order_summary_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's corrected totals and the amounts that the standard summary omits or double-counts."""
    return reports.order_summary_corrected(read_ledger(spark, data_dir))


def invoiced_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate billed lines by order, item and description, including unordered items."""
    return matching.aggregate_invoiced_totals(
        read_ledger(spark, data_dir).billed_lines, "description"
    )


def items_not_in_po(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice lines whose item is not on the purchase order."""
    return reports.items_not_in_po(read_ledger(spark, data_dir))


def po_lines_without_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines that have never been billed."""
    return reports.po_lines_without_invoice(read_ledger(spark, data_dir))


def _export_lines(lines: DataFrame, sheet: layout.Sheet, output_dir: str) -> DataFrame:
    numbered_df, _ = run_concurrently(
        lines.sparkSession,
        lambda: reports.with_sheet_row_numbers(lines, sheet.sorted_by),
        lambda: export_sheet(lines, sheet, output_dir),
    )
    return numbered_df


def raw_po_lines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export all order lines as sorted CSV with header labels, and return them with sheet row numbers."""
    lines = reports.raw_po_lines(read_ledger(spark, data_dir))
    return _export_lines(
        lines, layout.RAW_PO_LINES, work_dir or new_folder_path(spark, "raw-po-lines")
    )


def raw_invoice_lines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export all billed lines as sorted CSV with header labels, and return them with sheet row numbers."""
    lines = materialize(reports.raw_invoice_lines(read_ledger(spark, data_dir)))
    return _export_lines(
        lines,
        layout.RAW_INVOICE_LINES,
        work_dir or new_folder_path(spark, "raw-invoice-lines"),
    )


def write_report_workbooks(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Write a workbook for each order in `report_requests`, and return metadata for each written sheet."""
    ledger = read_ledger(spark, data_dir)
    requests_df = read_table(spark, data_dir, "report_requests")
    output_dir = work_dir or new_folder_path(spark, "workbooks")
    return workbooks.write_report_workbooks(
        ledger, output_dir, run_at, orders=requests_df
    ).drop("fingerprint")


def report_data_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a SHA-256 hash of each order's report data that is stable when the file is re-saved."""
    return layout.compute_report_data_hash(read_ledger(spark, data_dir))


def report_audit(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Record a report with its invoice links for each requested order, and return the new records."""
    tables = ["purchase_order", "invoice", "report", "report_invoice"]
    store = open_or_seed_store(spark, data_dir, work_dir, tables)
    store = reporting.queue_requests(
        store, read_table(spark, data_dir, "report_requests")
    )
    store = reporting.issue_queued_reports(store, None, run_at)
    link_stats_df = store.gained.links.groupBy("report_id").agg(
        count("*").alias("linked_invoices"),
        F.min("invoice_id").alias("first_invoice_id"),
        F.max("invoice_id").alias("last_invoice_id"),
    )
    report_counts_df = store.ledger.reports.groupBy("purchase_order_id").agg(
        count("*").alias("report_count")
    )
    return (
        store.gained.reports.withColumnRenamed("reported_at", "created_at")
        .join(link_stats_df, "report_id", "left")
        .join(report_counts_df, "purchase_order_id")
        .fillna({"linked_invoices": 0})
    )


def reissue_stale_reports(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Issue all missing or stale reports, and return the reason, file name and totals for each."""
    store = link_tables(open_store(spark, work_dir), data_dir)
    store = reporting.reissue_stale_reports(store, workbook_folder(store), run_at)
    files_df = (
        store.read("report_sheet")
        .filter("sheet_position = 1")
        .select("report_id", "file_name")
    )
    issued_df = reporting.issued_reports(store).join(files_df, "report_id")
    return issued_df.join(store.read("reissued_report"), "report_id").selectExpr(
        "purchase_order_id",
        "state",
        "unreported_invoices",
        "previous_report_id",
        "report_id",
        "reported_at AS created_at",
        "file_name",
        "linked_invoices",
        *reports.SUMMARY_COLUMNS,
    )


def refresh_reports(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    since: datetime = LAST_MONTH,
) -> DataFrame:
    """Summarize documents stored before `since`, then incrementally refresh orders affected by later ones."""
    ledger = read_ledger(spark, data_dir)
    store = open_store(spark, work_dir)
    if "order_summary" not in store.tables:
        store = summaries.build_summaries(store, ledger.before(since))
    store = summaries.refresh_reports(
        store, ledger, ledger.since(since), refresh=str(since)
    )
    return summaries.read_current_summaries(store)
