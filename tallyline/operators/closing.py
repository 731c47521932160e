"""Period-close reporting: control totals, open order aging and month-end balances."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
)

from tallyline.functions.money import WIDE_AMOUNT, total
from tallyline.functions.text import first_matching_label
from tallyline.functions.times import days_between, timestamp_ntz_literal, month_start
from tallyline.ledger import Ledger
from tallyline.operators import matching
from tallyline.operators.skew import join_skewed
from tallyline.schemas import ORDER_ITEM_KEY

AGE_BANDS = {"0-30": 30, "31-60": 60, "61-90": 90}
OLDEST_BAND = "91+"


def control_totals(ledger: Ledger) -> DataFrame:
    """Aggregate all invoice lines by month and reconciliation bucket.

    RECONCILED amounts appear in the summaries and UNORDERED amounts only on the exception sheet. NO_ORDER and
    NO_INVOICE amounts do not appear in any report.
    """
    invoices = join_skewed(
        ledger.invoices, ledger.orders, ["purchase_order_id"], "left"
    )
    lines = ledger.invoice_lines.join(invoices, "invoice_id", "left")
    ordered_items = ledger.order_lines.groupBy(ORDER_ITEM_KEY).agg(
        lit(True).alias("on_order")
    )
    bucket = first_matching_label(
        {
            "NO_INVOICE": isnull("invoiced_at"),
            "NO_ORDER": isnull("ordered_at"),
            "UNORDERED": isnull("on_order"),
        },
        otherwise="RECONCILED",
    )
    return (
        join_skewed(lines, ordered_items, ORDER_ITEM_KEY, "left")
        .groupBy(month_start("created_at").alias("month_start"), bucket.alias("bucket"))
        .agg(
            count("*").alias("line_count"),
            count_distinct("invoice_id").alias("invoice_count"),
            total("total_price").alias("amount"),
        )
    )


def open_order_aging(ledger: Ledger, cutoff: datetime) -> DataFrame:
    """Return the orders not fully billed as of `cutoff`, with their open value and age.

    An over-billed line does not offset an open one.
    """
    ledger = ledger.before(cutoff)
    open_orders = (
        matching.match_lines(ledger)
        .withColumn("open_qty", expr("ordered_qty - coalesce(invoiced_qty, 0)"))
        .filter("open_qty > 0")
        .groupBy("purchase_order_id")
        .agg(
            count("*").alias("open_lines"),
            total(expr("open_qty * ordered_unit_price"), WIDE_AMOUNT).alias(
                "open_value"
            ),
        )
    )
    last_invoiced_at = F.max("invoiced_at").alias("last_invoiced_at")
    age = days_between("ordered_at", timestamp_ntz_literal(cutoff))
    age_band = first_matching_label(
        {label: age <= limit for label, limit in AGE_BANDS.items()},
        otherwise=OLDEST_BAND,
    )
    return (
        open_orders.join(ledger.orders, "purchase_order_id")
        .join(
            ledger.invoices.groupBy("purchase_order_id").agg(last_invoiced_at),
            "purchase_order_id",
            "left",
        )
        .select(
            *open_orders.columns,
            age.alias("age_days"),
            age_band.alias("age_band"),
            "last_invoiced_at",
        )
    )


def month_end_open_value(ledger: Ledger, year: int) -> DataFrame:
    """Summarize open, settled and over-billed order lines and their balances at each month end of `year`.

    Each order line stores its cumulative billed quantity per month in an array, so the tables are
    joined once instead of twelve times.
    """

    def month_index(timestamp_col: str) -> Column:
        """Return the month number relative to `year`: 0 or less for earlier years, 13 or more for later years."""
        return (F.year(timestamp_col) - year) * 12 + F.month(timestamp_col)

    def sum_positive_value(quantity: Column) -> Column:
        return total(greatest(quantity, lit(0)) * col("unit_price"), WIDE_AMOUNT)

    cumulative_qty_sql = ", ".join(
        f"sum(if(billed_month <= {month}, quantity, 0))" for month in range(1, 13)
    )
    billed = (
        ledger.billed_lines.withColumn("billed_month", month_index("invoiced_at"))
        .groupBy(ORDER_ITEM_KEY)
        .agg(expr(f"array({cumulative_qty_sql}) AS billed_by_month"))
    )
    balances = (
        ledger.order_lines.join(ledger.orders, "purchase_order_id")
        .withColumn("first_month", greatest(month_index("ordered_at"), lit(1)))
        .filter("first_month <= 12")
        .join(billed, ORDER_ITEM_KEY, "left")
        .withColumn("month", expr("explode(sequence(first_month, 12))"))
        .selectExpr(
            "month",
            "quantity - coalesce(billed_by_month[month - 1], 0) AS balance",
            "unit_price",
        )
    )
    calendar = balances.sparkSession.range(1, 13, numPartitions=1).selectExpr(
        "int(id) AS month"
    )
    balance = col("balance")
    return (
        balances.unionByName(calendar, allowMissingColumns=True)
        .groupBy("month")
        .agg(
            expr(f"last_day(make_date({year}, month, 1)) AS month_end"),
            count_if(balance > 0).alias("open_lines"),
            count_if(balance == 0).alias("settled_lines"),
            count_if(balance < 0).alias("overbilled_lines"),
            sum_positive_value(balance).alias("open_value"),
            sum_positive_value(-balance).alias("overbilled_value"),
        )
        .drop("month")
    )
