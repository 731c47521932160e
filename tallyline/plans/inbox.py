"""Inbox decoding, validation and diagnostics. These plans do not modify the store."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators import admission, intake, validation
from tallyline.schemas import INVOICE, ORDER
from tallyline.sources.inbox import decode, read_inbox
from tallyline.sources.tables import read_ledger, read_sheets, read_table, table_path
from tallyline.workspace import new_folder_path, write_table


def _load_inbox_files(
    spark: SparkSession, data_dir: str, inbox: str | None = None
) -> DataFrame:
    return read_inbox(spark, inbox or table_path(data_dir, "inbox_workbooks"))


def _assess_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return admission.assess_inbox(
        read_sheets(spark, data_dir), read_ledger(spark, data_dir)
    )


def scan_inbox(
    spark: SparkSession, data_dir: str, inbox: str | None = None
) -> DataFrame:
    """List the size, readability, header and kind of each file in the inbox table or flat folder `inbox`."""
    return intake.scan_inbox(_load_inbox_files(spark, data_dir, inbox))


def read_workbooks(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Decode each workbook's first sheet into the `rows` table, record `unreadable` files, and return the cells."""
    output_dir = work_dir or new_folder_path(spark, "decoded")
    decoded_df = write_table(
        decode(_load_inbox_files(spark, data_dir, inbox)), f"{output_dir}/rows"
    )
    write_table(intake.find_unreadable_files(decoded_df), f"{output_dir}/unreadable")
    return intake.explode_sheet_cells(decoded_df)


def same_data_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate inbox workbooks by cell values rather than file bytes."""
    return intake.group_duplicate_workbooks(_load_inbox_files(spark, data_dir))


def validate_purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first validation rule that each purchase order sheet fails, if any."""
    return validation.validate(read_sheets(spark, data_dir), ORDER)


def validate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first validation rule that each invoice sheet fails, if any."""
    return validation.validate(read_sheets(spark, data_dir), INVOICE)


def document_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every row-level rule for each order and invoice sheet, without stopping at the first failure."""
    return validation.run_document_checks(read_sheets(spark, data_dir))


def sheet_row_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every invalid cell, so that the sender can fix a file in one pass."""
    return validation.find_sheet_row_defects(read_sheets(spark, data_dir))


def unknown_header_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unsupported header layouts and how each differs from the closest supported one."""
    return intake.diagnose_unknown_headers(read_table(spark, data_dir, "sheet_files"))


def intake_outcome_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up accepted and rejected files by arrival date, kind and reason, with subtotals."""
    return intake.roll_up_intake_outcomes(_assess_inbox(spark, data_dir))


def affected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that would get a report if the inbox were ingested."""
    return admission.affected_orders(_assess_inbox(spark, data_dir))


def waiting_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize invoices pending on an unknown order, with their amounts and why the order is missing."""
    cells_df = validation.extract_named_cells(read_sheets(spark, data_dir))
    return intake.summarize_pending_invoices(
        _assess_inbox(spark, data_dir), cells_df, read_ledger(spark, data_dir)
    )


def resent_document_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each file rejected as a duplicate against the accepted document."""
    lines_df = validation.cast_lines(read_sheets(spark, data_dir))
    return intake.diff_resent_documents(
        _assess_inbox(spark, data_dir), lines_df, read_ledger(spark, data_dir)
    )


def rejected_file_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each invalid file was superseded by a valid copy or its document was never ingested."""
    cells_df = validation.extract_named_cells(read_sheets(spark, data_dir))
    return intake.track_rejected_files(
        _assess_inbox(spark, data_dir), cells_df, read_ledger(spark, data_dir)
    )
