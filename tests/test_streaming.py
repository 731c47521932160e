"""Streaming tests with hand-crafted micro-batches and interruptions before or after a commit."""

from datetime import datetime, timedelta

import pytest
from tallyline.jobs.loading import link_tables
from tallyline.schemas import HEADERS, ORDER
from tallyline.sources.store import Store
from tallyline.streaming import feeds, inbox
from tests.support.books import DatasetBuilder, invoice_sheet, line, order_sheet
from tests.support.compare import to_multiset
from tests.support.events import recording
from tests.support.landing import LandingZone
from tests.support.xlsx import build_workbook


def day(offset):
    return datetime(2026, 1, 1) + timedelta(days=offset)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "store")


def await_and_open_store(spark, root, query):
    query.awaitTermination()
    return Store.open(spark, root)


def test_micro_batch_reads_pending_lines_and_reported_invoices_once(
    spark, tmp_path, root
):
    builder = DatasetBuilder().order("A").order("Z")
    landing_zone = LandingZone(spark, tmp_path, "inbox_workbooks")
    num_invoices = 20
    for i in range(num_invoices):
        order_id = "AZ"[i % 2]
        builder.invoice(f"{order_id}{i}", order_id, line("BOLT", 1, "3"))
    link_tables(Store.open(spark, root), builder.save(tmp_path / "data"))
    items = [line("BOLT", 2, "3"), line("NUT", 1, "1")]

    def run_stream():
        return await_and_open_store(
            spark,
            root,
            inbox.stream_inbox(landing_zone.stream, root, str(tmp_path / "reports")),
        )

    landing_zone.deliver(
        ("Invoice early", day(1), build_workbook(invoice_sheet("I", "P", *items)))
    )
    run_stream()
    landing_zone.deliver(
        ("PurchaseOrder", day(2), build_workbook(order_sheet("P", *items)))
    )
    with recording(spark, tmp_path) as metrics:
        store = run_stream()

    assert to_multiset(store.ledger.links.select("invoice_id")) == to_multiset([("I",)])
    assert metrics.rows_read("/waiting_line/") == len(items)
    # One scan checks for existing invoice numbers. A second, including the new invoice, feeds both workbooks and links.
    assert (
        0 < metrics.rows_read("/invoice.parquet") <= num_invoices + (num_invoices + 1)
    )


def test_late_and_duplicate_updates_do_not_overwrite_newer_values(
    spark, tmp_path, root
):
    link_tables(
        Store.open(spark, root),
        DatasetBuilder().order("P", line("A", 1, "1")).save(tmp_path / "data"),
    )
    landing_zone = LandingZone(spark, tmp_path, "line_updates")
    older, newer, tied = (
        (update_id, "purchase_order", 1, timestamp, *line("A", update_id, "1")[1:])
        for update_id, timestamp in [(9, day(1)), (2, day(2)), (3, day(2))]
    )
    for batch, expected_quantity in [
        ([newer], 2),
        ([older], 2),
        ([tied, newer, older], 3),
    ]:
        landing_zone.deliver(*batch)
        store = await_and_open_store(
            spark, root, feeds.stream_line_updates(landing_zone.stream, root)
        )
        assert to_multiset(
            store.ledger.order_lines.select("quantity", "updated_at")
        ) == to_multiset([(expected_quantity, day(2))])
    assert to_multiset(store.read("update_log").select("reason")) == {(None,): 3}


def test_late_request_merges_two_session_windows(spark, tmp_path, root):
    orders_df = DatasetBuilder().order("P").ledger(spark, tmp_path)["purchase_order"]
    landing_zone = LandingZone(spark, tmp_path, "report_requests")
    first, middle, last, due = (
        day(0) + timedelta(seconds=600 * step) for step in range(4)
    )

    def run_stream():
        store = await_and_open_store(
            spark,
            root,
            feeds.stream_report_requests(landing_zone.stream, orders_df, root),
        )
        return to_multiset(store.read("due_report"))

    landing_zone.deliver(
        (1, first, "P"), (3, last, "P"), (4, middle, "p"), (5, middle, None)
    )
    assert run_stream() == to_multiset(
        [("P", first, first, 1, middle), ("P", last, last, 1, due)]
    )
    landing_zone.deliver((2, middle, "P"), (1, first, "P"))
    assert run_stream() == to_multiset([("P", first, last, 3, due)])


def test_running_stream_counts_late_file_in_its_event_time_hour(spark, tmp_path, root):
    landing_zone = LandingZone(spark, tmp_path, "sheet_files")
    query = inbox.stream_intake_counts(
        landing_zone.stream, root, every="200 milliseconds"
    )
    try:
        landing_zone.deliver(
            ("Invoice 1", day(0), None), ("Invoice 2", day(300), HEADERS[ORDER])
        )
        query.processAllAvailable()
        landing_zone.deliver(("scan", day(0) + timedelta(minutes=59), None))
        query.processAllAvailable()
    finally:
        query.stop()
    counts_df = Store.open(spark, root).read("intake_count")
    assert to_multiset(counts_df) == to_multiset(
        [(day(0), "unreadable", 2, 1, 0), (day(300), ORDER, 1, 0, 1)]
    )
