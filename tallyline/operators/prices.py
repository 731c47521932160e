"""Item prices, derived from the order lines because the ledger has no item table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tallyline.functions.money import AMOUNT
from tallyline.ledger import Ledger
from tallyline.operators.skew import (
    SplitWindow,
    lead,
    join_skewed,
    row_number,
    lag,
    running_sum,
)
from tallyline.workspace import materialize


def build_item_price_history(ledger: Ledger) -> DataFrame:
    """Return each item's price periods: maximal runs of consecutive order lines with the same unit price.

    A period is identified by its first line. Its line count and quantity are the differences between the
    running totals before that line and before the next period's first line, so a long period is never
    collected into one task.
    """
    sort_columns = ["created_at", "purchase_order_id", "id"]
    lines = ledger.order_lines.select(
        "item_code", *sort_columns, "quantity", "unit_price"
    )
    window = SplitWindow(["item_code"], sort_columns, like=lines)
    period_starts = materialize(
        window.apply(
            lines,
            lines=row_number(),
            qty=running_sum("quantity"),
            old_price=lag("unit_price"),
        )
        .filter("unit_price IS DISTINCT FROM old_price")
        .withColumn(
            "before",
            expr("struct(created_at, lines - 1 AS lines, qty - quantity AS qty)"),
        )
        .drop("lines", "qty", "quantity")
    )
    totals = lines.groupBy("item_code").agg(
        count("*").alias("all_lines"), F.sum("quantity").alias("all_qty")
    )
    periods = window.apply(period_starts, period_no=row_number(), next=lead("before"))
    return join_skewed(periods, totals, ["item_code"]).selectExpr(
        "item_code",
        "period_no",
        "unit_price",
        "created_at AS valid_from",
        "next.created_at AS valid_to",
        "coalesce(next.lines, all_lines) - before.lines AS line_count",
        "coalesce(next.qty, all_qty) - before.qty AS ordered_qty",
        f"CAST(unit_price - old_price AS {AMOUNT}) AS price_change",
    )


def find_order_price_outliers(
    ledger: Ledger, factor: int = 3, min_lines: int = 5
) -> DataFrame:
    """Return order lines priced more than `factor` times above or below their item's median positive price.

    The median is exact and computed from line counts per price. Items whose prices are all within
    `factor` of each other cannot have an outlier and are filtered out first.
    """
    price_counts = materialize(
        ledger.order_lines.groupBy("item_code", "unit_price").count()
    )
    candidate_items = (
        price_counts.groupBy("item_code")
        .agg(
            expr("sum(count) FILTER (WHERE unit_price > 0) AS priced_lines"),
            expr(f"max(unit_price) > {factor} * min(unit_price) AS spread_out"),
        )
        .filter(f"spread_out AND priced_lines >= {min_lines}")
    )
    prices = join_skewed(
        price_counts.filter("unit_price > 0"), candidate_items, ["item_code"]
    )
    medians = (
        SplitWindow(["item_code"], ["unit_price"], like=price_counts)
        .apply(prices, up_to=running_sum("count"))
        .filter(
            "up_to >= (priced_lines + 1) DIV 2 AND up_to - count < (priced_lines + 1) DIV 2"
        )
        .selectExpr("item_code", "unit_price AS median_price", "priced_lines")
    )
    return (
        join_skewed(ledger.order_lines, medians, ["item_code"])
        .filter(
            f"unit_price > {factor} * median_price OR {factor} * unit_price < median_price"
        )
        .select(
            "purchase_order_id",
            "item_code",
            "unit_price",
            "median_price",
            "priced_lines",
        )
    )
