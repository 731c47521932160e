"""Near-duplicate detection for orders placed close in time with nearly the same items.

The search is exact and runs on baskets (distinct item sets), so an order placed a million times is
searched once. It uses prefix filtering (Xiao, Wang, Lin and Yu, WWW 2008): with items sorted by
ascending frequency, two similar baskets must share an item in their prefixes. Common items such as
freight therefore produce no candidates. Orders are bucketed into time periods, and only the same or
adjacent periods are compared. Large groups are joined in blocks to spread the work across tasks.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_set,
    count,
    expr,
    first,
    floor,
    size,
    sort_array,
    struct,
    to_date,
    unix_date,
)

from tallyline.functions.digests import digest
from tallyline.ledger import Ledger
from tallyline.operators.skew import join_skewed, join_in_blocks
from tallyline.workspace import materialize

MIN_SIMILARITY = Fraction(4, 5)


def _meets_ratio(numerator: str, denominator: str, min_ratio: Fraction) -> Column:
    return expr(
        f"({numerator}) * {min_ratio.denominator} >= ({denominator}) * {min_ratio.numerator}"
    )


def _orders_with_baskets(ledger: Ledger, max_days: int, min_lines: int) -> DataFrame:
    item_counts = ledger.order_lines.groupBy("item_code").count()
    items_by_frequency = sort_array(collect_set(struct("count", "item_code")))[
        "item_code"
    ]
    return (
        join_skewed(ledger.order_lines, item_counts, ["item_code"])
        .groupBy("purchase_order_id")
        .agg(items_by_frequency.alias("items"), count("*").alias("line_count"))
        .filter(col("line_count") >= min_lines)
        .join(ledger.orders, "purchase_order_id")
        .withColumn("day", unix_date(to_date("ordered_at")))
        .withColumns(
            {"period": floor(col("day") / (max_days + 1)), "basket": digest("items")}
        )
    )


def _prefix_filter_items(
    baskets: DataFrame, suffix: str, min_overlap: Fraction
) -> DataFrame:
    """Explode each basket into one row per prefix item and period.

    Any basket sharing at least a `min_overlap` fraction of its items must contain a prefix item.
    """
    max_missing = 1 - min_overlap
    prefix_length = (
        f"int(size(items) * {max_missing.numerator} DIV {max_missing.denominator}) + 1"
    )
    return baskets.withColumn(
        "item_code", expr(f"explode(slice(items, 1, {prefix_length}))")
    ).selectExpr(
        f"basket AS basket_{suffix}",
        f"size(items) AS size_{suffix}",
        "item_code",
        "explode(periods) AS period",
    )


def _find_similar_baskets(baskets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs of distinct baskets that meet the similarity threshold, smaller basket first."""
    adjacent_periods = expr(
        "array_distinct(flatten(transform(periods, p -> array(p - 1, p, p + 1))))"
    )
    smaller_prefixes = _prefix_filter_items(
        baskets, "a", 2 * threshold / (1 + threshold)
    )
    larger_prefixes = _prefix_filter_items(
        baskets.withColumn("periods", adjacent_periods), "b", threshold
    )
    return (
        join_in_blocks(larger_prefixes, smaller_prefixes, ["item_code", "period"])
        .filter("size_a < size_b OR size_a = size_b AND basket_a < basket_b")
        .filter(_meets_ratio("size_a", "size_b", threshold))
        .select("basket_a", "basket_b")
        .distinct()
        .join(baskets.selectExpr("basket AS basket_a", "items AS items_a"), "basket_a")
        .join(baskets.selectExpr("basket AS basket_b", "items AS items_b"), "basket_b")
        .withColumn("shared", size(array_intersect("items_a", "items_b")))
        .selectExpr(
            "basket_a",
            "basket_b",
            "shared",
            "size(items_a) + size(items_b) - shared AS combined",
        )
        .filter(_meets_ratio("shared", "combined", threshold))
    )


def similar_orders(
    ledger: Ledger,
    threshold: Fraction = MIN_SIMILARITY,
    max_days: int = 30,
    min_lines: int = 4,
) -> DataFrame:
    """Return order pairs within `max_days` whose item sets have a Jaccard similarity >= `threshold`."""
    orders = materialize(_orders_with_baskets(ledger, max_days, min_lines))
    baskets = materialize(
        orders.groupBy("basket").agg(
            first("items").alias("items"),
            collect_set("period").alias("periods"),
            count("*").alias("orders"),
        )
    )
    self_pairs = baskets.filter("orders > 1").selectExpr(
        "basket", "basket", "size(items)", "size(items)"
    )

    def alias_orders(suffix: str) -> DataFrame:
        columns = ["basket", "purchase_order_id", "day", "period"]
        return orders.selectExpr(
            *[f"{column} AS {column}_{suffix}" for column in columns]
        )

    candidates = join_skewed(
        alias_orders("a"),
        _find_similar_baskets(baskets, threshold).union(self_pairs),
        ["basket_a"],
    )
    candidates = candidates.withColumn(
        "period_b", expr("explode(array(period_a - 1, period_a, period_a + 1))")
    )
    return (
        join_in_blocks(candidates, alias_orders("b"), ["basket_b", "period_b"])
        .filter("basket_a != basket_b OR purchase_order_id_a < purchase_order_id_b")
        .selectExpr(
            "least(purchase_order_id_a, purchase_order_id_b) AS order_a",
            "greatest(purchase_order_id_a, purchase_order_id_b) AS order_b",
            "bigint(shared) AS shared_items",
            "shared / combined AS similarity",
            "abs(day_a - day_b) AS days_apart",
        )
        .filter(col("days_apart") <= max_days)
    )
