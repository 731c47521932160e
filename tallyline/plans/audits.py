"""Audit plans for billing and historical reports."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators import (
    audit_trail,
    billing,
    credits,
    duplicates,
    item_codes,
    misdirected,
    nesting,
    similarity,
    substitutions,
)
from tallyline.sources.tables import read_ledger
from tallyline.workspace import new_folder_path, write_table


def unit_price_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice lines whose unit price differs from the ordered price."""
    return billing.unit_price_discrepancies(read_ledger(spark, data_dir))


def variance_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each order's amount variance by cause."""
    return billing.variance_breakdown(read_ledger(spark, data_dir))


def description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines that were billed with a different description."""
    return billing.description_conflicts(read_ledger(spark, data_dir))


def running_billed_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order line's remaining quantity after each of its invoices."""
    return billing.running_billed_balance(read_ledger(spark, data_dir))


def invoice_match_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each invoice matches its order or must be put on hold."""
    return billing.invoice_match_verdicts(read_ledger(spark, data_dir))


def invoice_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of invoices, weighted by billed amount."""
    return billing.invoice_audit_sample(read_ledger(spark, data_dir))


def duplicate_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices that duplicate an earlier invoice for the same order under a new number."""
    return duplicates.find_duplicate_billing(read_ledger(spark, data_dir))


def near_duplicate_invoice_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group invoices that were reissued with minor corrections."""
    return duplicates.find_near_duplicate_invoice_groups(read_ledger(spark, data_dir))


def similar_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of orders placed close in time with nearly identical items."""
    return similarity.similar_orders(read_ledger(spark, data_dir))


def mistyped_item_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely ordered item code for each billed code that is not on the order."""
    return item_codes.mistyped_item_codes(read_ledger(spark, data_dir))


def misdirected_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices that appear to reference the wrong order, along with the order each one matches."""
    return misdirected.find_misdirected_invoices(read_ledger(spark, data_dir))


def pair_leftover_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair unbilled order lines with unordered items of nearly equal value."""
    return substitutions.pair_leftover_lines(read_ledger(spark, data_dir))


def credit_note_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each negative invoice line to the earlier line it reverses, if any."""
    return credits.match_credit_notes(read_ledger(spark, data_dir))


def reports_as_issued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the summary of each historical report from the invoices it covered."""
    return audit_trail.rebuild_historical_reports(read_ledger(spark, data_dir))


def changes_since_last_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items whose billing has changed since their order's latest report."""
    return audit_trail.get_changes_since_last_report(read_ledger(spark, data_dir))


def stale_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose report is missing or stale."""
    return audit_trail.find_stale_reports(read_ledger(spark, data_dir))


def report_link_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing and unexpected links between reports and invoices."""
    return audit_trail.report_link_gaps(read_ledger(spark, data_dir))


def order_related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one nested record per order, with its lines and a summary of its invoices and reports."""
    return nesting.nest_order_documents(read_ledger(spark, data_dir))


def nested_invoices(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write and return one nested record per invoice, with its lines and the reports that covered it."""
    nested_df = nesting.nest_invoices(read_ledger(spark, data_dir))
    return write_table(nested_df, work_dir or new_folder_path(spark, "nested-invoices"))


def report_related_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoices covered by each report, with their line counts and amounts."""
    return nesting.get_report_invoices(read_ledger(spark, data_dir))
