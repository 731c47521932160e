"""Tests that a run's cost scales with the number of new rows, not with store size or input file count."""

from datetime import datetime
from functools import partial

import pytest
from tallyline.jobs.loading import link_tables_for_ingestion
from tallyline.schemas import LEDGER_SCHEMAS
from tallyline.sources.store import Store
from tallyline.sources.tables import read_ledger, table_path
from tallyline.streaming import feeds
from tests.support.books import DEFAULT_DATE, line
from tests.support.events import recording
from tests.support.landing import LandingZone

ORDER_COUNT = 600_000


@pytest.fixture(scope="module")
def large_dir(spark, tmp_path_factory):
    """Write a large dataset of single-line orders with one invoice each, omitting the last invoice header."""
    data_dir = str(tmp_path_factory.mktemp("large"))
    timestamp_expr = f"TIMESTAMP_NTZ '{DEFAULT_DATE}'"
    order_id_expr, invoice_id_expr = (
        f"'{prefix}' || (id + 1000000)" for prefix in "PI"
    )
    line_exprs = [
        "'A'",
        "'A part'",
        "1",
        *["CAST(1 AS DECIMAL(10,2))"] * 2,
        timestamp_expr,
        timestamp_expr,
    ]
    table_specs = {
        "purchase_order": (ORDER_COUNT, [order_id_expr, timestamp_expr]),
        "purchase_order_line_item": (
            ORDER_COUNT,
            ["id", order_id_expr, "1", *line_exprs],
        ),
        "invoice": (ORDER_COUNT - 1, [invoice_id_expr, order_id_expr, timestamp_expr]),
        "invoice_line_item": (ORDER_COUNT, ["id", invoice_id_expr, *line_exprs]),
        "report": (0, ["id", order_id_expr, timestamp_expr]),
        "report_invoice": (0, ["id", "id", invoice_id_expr]),
    }
    for table_name, (row_count, column_exprs) in table_specs.items():
        df = spark.range(row_count, numPartitions=2).selectExpr(*column_exprs)
        df.toDF(
            *spark.createDataFrame([], LEDGER_SCHEMAS[table_name]).columns
        ).write.parquet(table_path(data_dir, table_name))
    return data_dir


def measure_small_batch_reads(spark, scratch_dir, start_query, *deliveries):
    """Return the number of rows a stream reads for a small batch after processing its initial backlog."""
    start_query().awaitTermination()
    for landing_zone, row in deliveries:
        landing_zone.deliver(row)
    with recording(spark, scratch_dir) as captured:
        start_query().awaitTermination()
    return captured.rows_read()


@pytest.fixture
def landed(spark, large_dir, tmp_path):
    def seed_landing_zone(table_name):
        landing_zone = LandingZone(spark, tmp_path, table_name)
        read_ledger(spark, large_dir)[table_name].write.mode("append").parquet(
            str(landing_zone.folder)
        )
        return landing_zone

    return seed_landing_zone


def test_small_line_update_batch_avoids_full_scan(spark, large_dir, tmp_path):
    store_root = link_tables_for_ingestion(
        Store.open(spark, f"{tmp_path}/store"), large_dir
    ).root
    landing_zone = LandingZone(spark, tmp_path, "line_updates")
    first_update, second_update = (
        (n, "invoice", 300_000, datetime(2026, 1, n), *line("A", n, "1")[1:])
        for n in (1, 2)
    )
    landing_zone.deliver(first_update)
    start_query = partial(feeds.stream_line_updates, landing_zone.stream, store_root)
    assert (
        0
        < measure_small_batch_reads(
            spark, tmp_path, start_query, (landing_zone, second_update)
        )
        < 0.1 * 2 * ORDER_COUNT
    )
