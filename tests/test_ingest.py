"""Tests for inbox ingestion runs: stored data, reporting and failure recovery."""

import pytest
from tallyline.jobs.ids import get_id_high_water_mark
from tallyline.operators.integrity import find_orphan_rows
from tallyline.plans.reports import report_audit
from tallyline.sources.tables import read_table
from tests.support.books import line
from tests.support.compare import to_multiset, run_named_statement

BOLT = line("BOLT", 2, "1.10")


def test_new_reports_link_all_invoices_and_retry_is_idempotent(
    spark, odd_dir, tmp_path
):
    audit_df = report_audit(spark, odd_dir, str(tmp_path / "first"))
    assert to_multiset(audit_df.drop("report_id")) == run_named_statement(
        odd_dir, "requested_report_record"
    )
    assert audit_df.join(
        read_table(spark, odd_dir, "report_invoice"), "report_id"
    ).isEmpty()
    for store_name in ("first", "second"):
        assert to_multiset(
            report_audit(spark, odd_dir, str(tmp_path / store_name))
        ) == to_multiset(audit_df)
