"""Tests for reissuing stale reports, month-end close and exports. Edge-case strings are synthetic."""

import csv
import random
from datetime import datetime

import pytest

from tallyline.jobs import exporting
from tallyline.operators.audit_trail import find_stale_reports
from tallyline.plans.reports import reissue_stale_reports
from tallyline.plans.upkeep import export_for_database
from tallyline.schemas import LEDGER_SCHEMAS
from tallyline.sources.store import Store
from tallyline.workspace import session_settings
from tests.support.books import DEFAULT_ARRIVED_AT, DatasetBuilder, line, worked_example
from tests.support.compare import to_multiset, run_named_statement
from tests.support.events import recording

EDGE_CASE_TEXTS = [
    "",
    " ",
    '"',
    '""',
    "a,b",
    "\\",
    '\\"',
    "\r\n",
    "\n",
    "\r",
    "\\N",
    "007",
    "#",
    "\ufeffé😀\x85",
    '\0"',
]


def test_reissue_clears_stale_reports_and_is_idempotent(spark, odd_dir, tmp_path):
    reissued_df = reissue_stale_reports(spark, odd_dir, str(tmp_path))
    rows = reissued_df.collect()
    store = Store.open(spark, str(tmp_path))
    assert to_multiset(
        reissued_df.drop("report_id", "file_name")
    ) == run_named_statement(odd_dir, "reissued_report")
    assert {row.file_name for row in rows} == {
        path.name for path in (tmp_path / "workbooks").iterdir()
    }
    assert find_stale_reports(store.ledger).isEmpty()
    assert to_multiset(
        reissue_stale_reports(spark, odd_dir, str(tmp_path))
    ) == to_multiset(rows)
    assert Store.open(spark, str(tmp_path)).version == store.version


def test_reissue_is_timestamped_after_future_dated_report(spark, tmp_path):
    builder = (
        worked_example()
        .report(900, "P1", "I1", at=datetime(2030, 5, 1))
        .report(901, "P2")
    )
    (row,) = (
        reissue_stale_reports(spark, builder.save(tmp_path)).drop("report_id").collect()
    )
    assert row[:6] == (
        "P1",
        "STALE",
        1,
        900,
        datetime(2030, 5, 1, 0, 0, 1),
        "report_P1_20300501_000001.xlsx",
    )
    assert row[6:] == (2, 107, 117, 10, 5)


def test_export_preserves_values_and_renumbers_ids(spark, tmp_path):
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 1)
    lines = [line(text, -1, "0.10", text) for text in EDGE_CASE_TEXTS]
    builder = (
        DatasetBuilder()
        .invoice("LOST", "NONE", line("A", 1, "1"))
        .order("", *lines, at=timestamp)
        .invoice(" I\n", "")
    )
    builder.report(2**40, "", " I\n").report(-7, "")
    rows = export_for_database(
        spark, builder.save(tmp_path / "data"), str(tmp_path / "store")
    ).collect()

    exported_lines = sorted(
        (row for row in rows if row.item_code is not None),
        key=lambda row: int(row.export_id),
    )
    expected = [
        (str(n + 1), str(n), "", None, None, n, *values, timestamp, timestamp)
        for n, values in enumerate(lines, 1)
    ]
    assert [row[1:] for row in exported_lines] == expected
    assert to_multiset(
        [row[:6] for row in rows if row.table_name.startswith("report")]
    ) == to_multiset(
        [
            ("report", "-7", "1", "", None, None),
            ("report", str(2**40), "2", "", None, None),
            ("report_invoice", str(len(lines) + 2), "1", None, " I\n", 2),
        ]
    )
    csv_descriptions = []
    for part_file in (tmp_path / "store/export/purchase_order_line_item").glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as file:
            csv_descriptions += [row["description"] for row in csv.DictReader(file)]
    assert (
        sorted(csv_descriptions) == sorted(EDGE_CASE_TEXTS)
        and (tmp_path / "store/export" / exporting.VERIFIED_MARKER).exists()
    )


def test_export_row_counts_match_loaded_row_counts(spark, odd_dir):
    exported_counts_df = (
        export_for_database(spark, odd_dir).groupBy("table_name").count()
    )
    loaded_counts = [
        (name, count)
        for name, outcome, count, _ in run_named_statement(odd_dir, "load_store")
        if outcome == "LOADED"
    ]
    assert to_multiset(exported_counts_df) == to_multiset(loaded_counts) and len(
        loaded_counts
    ) == len(LEDGER_SCHEMAS)


def test_export_fails_on_orphans_duplicate_keys_and_id_overflow(
    spark, tmp_path, monkeypatch
):
    ledger = (
        DatasetBuilder()
        .order("P", line("A", 1, "1"), line("A", 1, "1"), header=False)
        .ledger(spark, tmp_path)
    )
    with pytest.raises(RuntimeError, match="has orphans.*has repeated keys"):
        exporting.export_for_database(ledger, str(tmp_path / "faulty"))
    monkeypatch.setattr(exporting, "MAX_ID", 1)
    with pytest.raises(OverflowError):
        exporting.export_for_database(ledger, str(tmp_path / "full"))


def test_export_shuffles_rows_once_and_maps_sparse_ids(spark, tmp_path):
    builder = DatasetBuilder().order("P")
    rng = random.Random(7)
    export_dir = str(tmp_path / "export")
    descriptions = {
        source_id: rng.randbytes(500).hex()
        for source_id in rng.sample(range(-(2**40), 2**40), 9_000)
    }
    for line_number, (source_id, text) in enumerate(descriptions.items(), 1):
        builder.add(
            "purchase_order_line_item",
            source_id,
            "P",
            line_number,
            *line(f"A{line_number}", 1, "1", text),
            DEFAULT_ARRIVED_AT,
            DEFAULT_ARRIVED_AT,
        )
    ledger = builder.ledger(spark, tmp_path)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), recording(spark, tmp_path) as metrics:
        exporting.export_for_database(ledger, export_dir)
    assert metrics.shuffled_bytes < 1.5 * sum(map(len, descriptions.values()))

    lines_df = exporting.read_exported_rows(spark, export_dir).filter(
        "item_code IS NOT NULL"
    )
    expected = [
        (str(source_id), str(export_id), descriptions[source_id])
        for export_id, source_id in enumerate(sorted(descriptions), 1)
    ]
    assert to_multiset(
        lines_df.select("source_id", "export_id", "description")
    ) == to_multiset(expected)


def test_export_avoids_redundant_scans(spark, tmp_path):
    row_count = 2_000
    builder = (
        DatasetBuilder()
        .order("P")
        .invoice("I", "P", *[line(f"A{i}", 1, "1") for i in range(row_count)])
    )
    ledger = builder.ledger(spark, tmp_path)
    with recording(spark, tmp_path) as metrics:
        exporting.export_for_database(ledger, str(tmp_path / "export"))
    # One source scan each for the row count, block boundaries, block sizes, ID mapping and file write.
    assert 0 < metrics.rows_read("invoice_line_item.parquet") <= 5 * row_count
    # One export scan verifies totals and IDs together, one the unique key, and one the foreign key.
    assert 0 < metrics.rows_read("export/invoice_line_item") <= 3 * row_count


def test_export_accepts_empty_ledger_and_fails_on_null_id(spark, tmp_path):
    exporting.export_for_database(
        DatasetBuilder().ledger(spark, tmp_path / "empty"), str(tmp_path / "export")
    )
    assert (tmp_path / "export" / exporting.VERIFIED_MARKER).exists()
    ledger = DatasetBuilder().order("P").report(None, "P").ledger(spark, tmp_path)
    with pytest.raises(
        RuntimeError, match="load: report has other rows than the store$"
    ):
        exporting.export_for_database(ledger, str(tmp_path / "faulty"))


def test_export_fails_on_duplicate_id_and_changed_value(spark, tmp_path):
    builder = (
        DatasetBuilder()
        .order("P", ("A", None, *line("A", 1, "1")[2:]))
        .report(5, "P")
        .report(5, "P")
    )
    with pytest.raises(
        RuntimeError,
        match="line_item has other rows than the store.*report has repeated keys",
    ):
        exporting.export_for_database(
            builder.ledger(spark, tmp_path), str(tmp_path / "faulty")
        )
