"""Tests for the state of the store after loads, corrections and deletes."""

from datetime import datetime

import pytest

from tallyline.jobs import ids, loading
from tallyline.operators.integrity import find_orphan_rows
from tallyline.operators.reports import order_summary
from tallyline.plans import upkeep
from tallyline.schemas import LEDGER_SCHEMAS
from tallyline.sources.store import Store
from tallyline.sources.tables import read_table
from tallyline.streaming.inbox import stream_inbox
from tallyline.workspace import session_settings
from tests.support.books import DEFAULT_DATE, DatasetBuilder, line, worked_example
from tests.support.compare import to_multiset
from tests.support.events import recording

LATER = datetime(2026, 1, 1)


def test_load_keeps_each_row_exactly_once_and_quarantines_orphans(
    spark, odd_dir, tmp_path
):
    first_run, second_run = (
        to_multiset(upkeep.load_store(spark, odd_dir, str(tmp_path))) for _ in range(2)
    )
    assert first_run == second_run
    store = Store.open(spark, str(tmp_path))
    assert find_orphan_rows(store.ledger).isEmpty()
    for name in list(LEDGER_SCHEMAS)[1:]:
        quarantined_df = store.read(f"quarantined_{name}").drop("outcome")
        assert to_multiset(store.read(name)) + to_multiset(
            quarantined_df
        ) == to_multiset(read_table(spark, odd_dir, name))


def test_load_quarantines_duplicate_items_and_links(spark, tmp_path):
    builder = DatasetBuilder().order(
        "P", line("A", 1, "1", total="9"), line("A", 2, "1"), line("B", 3, "1")
    )
    builder.invoice("I", "P", line("B", 1, "1"), line("B", 2, "1")).report(
        90, "P", "I", "I"
    )
    outcomes_df = upkeep.load_store(spark, builder.save(tmp_path)).filter(
        "outcome != 'LOADED'"
    )
    assert to_multiset(outcomes_df) == to_multiset(
        [
            ("purchase_order_line_item", "BAD_LINE", 1, 9),
            ("purchase_order_line_item", "REPEATED_KEY", 1, 2),
            ("invoice_line_item", "REPEATED_KEY", 1, 2),
            ("report_invoice", "REPEATED_KEY", 1, None),
        ]
    )


def test_load_validates_foreign_keys_and_totals_in_one_pass(spark, tmp_path):
    builder = worked_example().invoice("LOST", "NONE", line("A", 1, "1"))
    ledger = builder.invoice("STRAY", "P1", line("A", 1, "1"), header=False).ledger(
        spark, tmp_path
    )
    with recording(spark, tmp_path) as metrics:
        loading.load_store(Store.open(spark, str(tmp_path / "store")), ledger)
    # Two scans for invalid keys, one for row validation, and one each to write the loaded and quarantined rows.
    assert (
        0
        < metrics.rows_read("invoice_line_item.parquet")
        <= 5 * len(builder.tables["invoice_line_item"])
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_load_handles_null_keys_and_duplicate_ids(spark, tmp_path, broadcast_limit):
    builder = (
        DatasetBuilder()
        .order("P")
        .invoice("I", "P")
        .invoice("LOST", None)
        .report(7, "P")
    )
    lines = [
        (1, "I", "1"),
        (2, None, "9"),
        (3, "NONE", "9"),
        (4, "LOST", "9"),
        (5, "I", "9"),
        (5, "I", "1"),
    ]
    for i, (line_id, invoice_id, total) in enumerate([*lines, (None, "NONE", "1")]):
        builder.add(
            "invoice_line_item",
            line_id,
            invoice_id,
            *line(str(i), 1, "1", total=total),
            DEFAULT_DATE,
            DEFAULT_DATE,
        )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        store = loading.load_store(
            Store.open(spark, str(tmp_path / "store")), builder.ledger(spark, tmp_path)
        )
    assert to_multiset(store.read("invoice_line_item").select("id")) == to_multiset(
        [(1,), (None,)]
    )
    assert to_multiset(
        store.read("quarantined_invoice_line_item").select("id", "outcome")
    ) == to_multiset(
        [
            (2, "ORPHAN"),
            (3, "ORPHAN"),
            (4, "PARENT_REFUSED"),
            (5, "BAD_LINE"),
            (5, "BAD_LINE"),
        ]
    )


@pytest.mark.parametrize(
    "link", [(99, 7, "I"), (99, 7, "NONE"), (1, 99, "I"), (None, 99, "I")]
)
def test_load_reserves_ids_of_loaded_and_quarantined_links(spark, tmp_path, link):
    builder = (
        DatasetBuilder()
        .order("P")
        .invoice("I", "P")
        .report(7, "P")
        .add("report_invoice", *link)
    )
    store = loading.load_store(
        Store.open(spark, str(tmp_path / "store")), builder.ledger(spark, tmp_path)
    )
    assert ids.get_id_high_water_mark(store) == 99


@pytest.fixture
def deletion(spark, tmp_path):
    """Return a store holding the worked example, and delete requests for invoice I2 and then its order."""
    builder = worked_example().report(900, "P1", "I1", "I2")
    builder.add("delete_requests", 1, DEFAULT_DATE, None, "I2", None)
    builder.add("delete_requests", 2, LATER, "P1", None, None)
    data_dir = builder.save(tmp_path / "data")
    store = loading.link_tables(Store.open(spark, str(tmp_path / "store")), data_dir)
    return store, read_table(spark, data_dir, "delete_requests")
