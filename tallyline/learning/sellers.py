"""Derive a proxy for the seller from item code prefixes, since the ledger does not record sellers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when


def extract_code_prefix(code_col: str = "item_code") -> Column:
    """Strip separators and up to four trailing digits. Codes with no trailing digit, like charges, become empty."""
    normalized = f"translate({code_col}, '-./_ ', '')"
    trimmed_length = f"length(trim(TRAILING '0123456789' FROM {normalized}))"
    prefix = expr(
        f"left({normalized}, greatest({trimmed_length}, length({normalized}) - 4))"
    )
    return when(ends_with_digit(code_col), prefix).otherwise("")


def ends_with_digit(code_col: str = "item_code") -> Column:
    """Check whether an item code ends in a digit, which distinguishes goods from charges such as freight."""
    return expr(f"right({code_col}, 1)").between("0", "9")


def infer_order_sellers(order_lines: DataFrame) -> DataFrame:
    """Infer each order's `seller` as its most frequent non-empty item code prefix, or empty if there is none."""
    return (
        order_lines.groupBy("purchase_order_id", extract_code_prefix().alias("seller"))
        .count()
        .groupBy("purchase_order_id")
        .agg(expr("max(struct(seller != '', count, seller)).seller AS seller"))
    )
