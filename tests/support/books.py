"""Helpers for building small test datasets. All data is synthetic."""

from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyline.schemas import HEADERS, INVOICE, ORDER, SCHEMAS
from tallyline.sources.tables import read_ledger, table_path

DEFAULT_DATE = datetime(2025, 3, 1)
DEFAULT_ARRIVED_AT = datetime(2026, 1, 5)


def line(item_code, quantity, unit_price, description=None, total=None):
    """Return a line item as (item code, description, quantity, unit price, total)."""
    unit_price = Decimal(unit_price)
    item_description = f"{item_code} part" if description is None else description
    return (
        item_code,
        item_description,
        quantity,
        unit_price,
        quantity * unit_price if total is None else Decimal(total),
    )


def order_sheet(order_id, *lines):
    return [
        HEADERS[ORDER],
        *([order_id, i, *values] for i, values in enumerate(lines, 1)),
    ]


def invoice_sheet(invoice_id, order_id, *lines):
    return [HEADERS[INVOICE], *([invoice_id, order_id, *values] for values in lines)]


def arrow_table(table_name, rows):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


class DatasetBuilder:
    """Builder that accumulates rows for all twelve tables and writes them as Parquet."""

    def __init__(self):
        self.tables = {table_name: [] for table_name in SCHEMAS}
        self.ids = count(1)

    def add(self, table_name, *row):
        self.tables[table_name].append(row)
        return self

    def order(self, order_id, *lines, at=DEFAULT_DATE, header=True):
        for line_number, values in enumerate(lines, 1):
            self.add(
                "purchase_order_line_item",
                next(self.ids),
                order_id,
                line_number,
                *values,
                at,
                at,
            )
        return self.add("purchase_order", order_id, at) if header else self

    def invoice(self, invoice_id, order_id, *lines, at=DEFAULT_DATE, header=True):
        for values in lines:
            self.add("invoice_line_item", next(self.ids), invoice_id, *values, at, at)
        return self.add("invoice", invoice_id, order_id, at) if header else self

    def report(self, report_id, order_id, *invoice_ids, at=DEFAULT_DATE, header=True):
        for invoice_id in invoice_ids:
            self.add("report_invoice", next(self.ids), report_id, invoice_id)
        return self.add("report", report_id, order_id, at) if header else self

    def sheet(self, file_name, rows, at=DEFAULT_ARRIVED_AT, step=1):
        header, *data_rows = rows
        for row_idx, cells in enumerate(data_rows, 1):
            self.add(
                "sheet_rows",
                file_name,
                row_idx * step,
                [None if c is None else str(c) for c in cells],
            )
        return self.add("sheet_files", file_name, at, header)

    def save(self, data_dir):
        Path(data_dir).mkdir(parents=True, exist_ok=True)
        for table_name, rows in self.tables.items():
            pq.write_table(
                arrow_table(table_name, rows), table_path(str(data_dir), table_name)
            )
        return str(data_dir)

    def ledger(self, spark, base_dir):
        return read_ledger(spark, self.save(Path(base_dir, "data")))


def worked_example():
    """Build a two-order dataset that covers every reconciliation scenario."""
    return (
        DatasetBuilder()
        .order(
            "P1",
            line("A", 10, "5.00"),
            line("B", 4, "2.50"),
            line("C", 2, "8.00"),
            line("D", 1, "7.00"),
            line("E", 6, "1.00"),
            line("F", 3, "4.00"),
        )
        .order("P2", line("X", 5, "3.00"))
        .invoice(
            "I1",
            "P1",
            line("A", 6, "5"),
            line("B", 3, "2.50"),
            line("C", 5, "8"),
            line("E", 2, "1"),
        )
        .invoice(
            "I2",
            "P1",
            line("A", 4, "5"),
            line("E", 4, "1", "flat"),
            line("F", 3, "4.50"),
            line("X", 1, "3"),
        )
    )
