"""A container for the six order, invoice and report tables, passed to operators as a single argument."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyline.functions.times import timestamp_ntz_literal
from tallyline.operators.lookup import KeyRanges, look_up
from tallyline.operators.skew import join_skewed
from tallyline.schemas import INVOICE, ORDER
from tallyline.workspace import materialize, materialize_all

Reader = Callable[[str], DataFrame]


class Ledger:
    """A snapshot of the six tables. Tables are loaded lazily, so unused ones need not exist.

    `ledger[name]` returns a table as stored. The properties rename id and timestamp columns so that tables
    join by column name. `on_record` reads a table including any soft-deleted rows.
    """

    def __init__(
        self, reader: Reader, on_record: Reader | None = None, **tables: DataFrame
    ):
        self._read = reader
        self.on_record = on_record or self.__getitem__
        self._tables = tables
        self._is_prepared = False

    @classmethod
    def of(cls, **tables: DataFrame) -> Ledger:
        """Create a ledger from arbitrary DataFrames, keyed by table name."""
        return cls(tables.__getitem__)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._read(name)
        return self._tables[name]

    def replace(self, **tables: DataFrame) -> Ledger:
        """Return a copy of the ledger with the given tables replaced."""
        return Ledger(self.__getitem__, **tables)

    @cached_property
    def orders(self) -> DataFrame:
        return self[ORDER].selectExpr(
            "id AS purchase_order_id", "created_at AS ordered_at"
        )

    @cached_property
    def order_lines(self) -> DataFrame:
        return self["purchase_order_line_item"]

    @cached_property
    def invoices(self) -> DataFrame:
        return self[INVOICE].selectExpr(
            "id AS invoice_id", "purchase_order_id", "created_at AS invoiced_at"
        )

    @cached_property
    def invoice_lines(self) -> DataFrame:
        return self["invoice_line_item"]

    @cached_property
    def billed_lines(self) -> DataFrame:
        """Invoice lines with their invoice's order id and timestamp. Orphaned lines are excluded."""
        return self.invoice_lines.join(self.invoices, "invoice_id")

    @cached_property
    def reports(self) -> DataFrame:
        return self["report"].selectExpr(
            "id AS report_id", "purchase_order_id", "created_at AS reported_at"
        )

    @cached_property
    def links(self) -> DataFrame:
        return self["report_invoice"].select("report_id", "invoice_id")

    def before(self, cutoff: datetime) -> Ledger:
        """Filter to orders and invoices created before `cutoff`, keeping all their lines."""
        return self._with_documents(col("created_at") < timestamp_ntz_literal(cutoff))

    def since(self, cutoff: datetime) -> Ledger:
        """Filter to orders and invoices created at or after `cutoff`, keeping all their lines."""
        return self._with_documents(col("created_at") >= timestamp_ntz_literal(cutoff))

    def _with_documents(self, condition: Column) -> Ledger:
        return Ledger(
            lambda name: (
                self[name].filter(condition) if name in (ORDER, INVOICE) else self[name]
            )
        )

    def for_orders(self, orders: DataFrame | list[str]) -> Ledger:
        """Filter the ledger to the given orders: a list of ids, or a DataFrame with `purchase_order_id`.

        A list is pushed down to the Parquet scans. Invoice lines and links have no order id; they are
        filtered when joined to their invoice or report.
        """
        order_id_cols = {
            "purchase_order": "id",
            "purchase_order_line_item": "purchase_order_id",
            "invoice": "purchase_order_id",
            "report": "purchase_order_id",
        }

        def read_filtered(name: str) -> DataFrame:
            table = self[name]
            column = order_id_cols.get(name)
            if column is None:
                return table
            if isinstance(orders, list):
                return table.filter(table[column].isin(orders))
            order_ids = orders.selectExpr(f"purchase_order_id AS {column}").distinct()
            return join_skewed(table, order_ids, [column], "left_semi").select(
                table.columns
            )

        return Ledger(read_filtered)

    def stored_orders(self, orders: DataFrame | list[str]) -> DataFrame:
        """Look up orders by id, avoiding a full table scan when there are only a few ids."""
        if isinstance(orders, list):
            return self.for_orders(orders).orders
        return look_up(self.orders, orders, "purchase_order_id")

    def prepared_for_reports(
        self, orders: DataFrame | list[str] | None = None
    ) -> Ledger:
        """Join and materialize the lines of all or selected stored orders once, for reuse by six report sheets.

        Line ids and timestamps are dropped because no sheet shows them. For a few orders, scans are pruned to
        the key ranges that can contain their rows. The result also includes these orders' `invoices`, without
        timestamps, and is marked as prepared so that downstream calls do not repeat the work.
        """
        if self._is_prepared and orders is None:
            return self
        unused_cols = ["id", "created_at", "updated_at", "invoiced_at"]
        order_key = ["purchase_order_id"]
        ledger = Ledger.of()
        ledger.orders = (
            self.orders if orders is None else materialize(self.stored_orders(orders))
        )
        range_filter = KeyRanges(ledger.orders, *order_key).cover()
        order_lines, invoices = materialize_all(
            *[
                join_skewed(
                    df.filter(range_filter), ledger.orders, order_key, "left_semi"
                ).drop(*unused_cols)
                for df in (self.order_lines, self.invoices)
            ]
        )
        # No-op filter. Spark otherwise infers it only for the summary, which prevents reusing the reconciliation's scan.
        ledger.order_lines = order_lines.filter("purchase_order_id IS NOT NULL")
        lines = self.invoice_lines.filter(KeyRanges(invoices, "invoice_id").cover())
        ledger.billed_lines = materialize(
            lines.join(invoices, "invoice_id").drop(*unused_cols)
        )
        ledger.invoices, ledger._is_prepared = invoices, True
        return ledger
