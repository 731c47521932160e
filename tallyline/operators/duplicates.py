"""Detect duplicate invoices reissued under new numbers, which a unique key cannot catch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, expr, struct

from tallyline.functions.money import total
from tallyline.functions.times import days_between
from tallyline.ledger import Ledger
from tallyline.operators.components import connected_components, build_star_edges
from tallyline.operators.skew import join_skewed
from tallyline.workspace import materialize

_SIGNATURE_COLUMNS = ["purchase_order_id", "high", "low"]


def _hash_invoice_lines(ledger: Ledger) -> DataFrame:
    """Hash each invoice's distinct (item, quantity, price) lines to 128 bits, split across `high` and `low`."""
    line_columns_sql = "item_code, quantity, unit_price"
    hash_columns = [
        expr(f"xxhash64('{half}', {line_columns_sql}) AS {half}")
        for half in ("high", "low")
    ]
    return ledger.invoice_lines.groupBy("invoice_id", *hash_columns).agg(
        count("*").alias("line_count"), F.sum("total_price").alias("amount")
    )


def _compute_invoice_signatures(ledger: Ledger, hashed_lines: DataFrame) -> DataFrame:
    """Compute each non-empty invoice's signature as the XOR of its line hashes.

    Unlike a sorted list, XOR benefits from partial aggregation.
    """
    signatures = hashed_lines.groupBy("invoice_id").agg(
        bit_xor("high").alias("high"),
        bit_xor("low").alias("low"),
        count("*").alias("distinct_lines"),
        F.sum("line_count").alias("line_count"),
        total("amount").alias("amount"),
    )
    return materialize(ledger.invoices.join(signatures, "invoice_id"))


def find_duplicate_billing(ledger: Ledger) -> DataFrame:
    """Find invoices with exactly the same items, quantities and prices as an earlier invoice for the same order."""
    invoices = _compute_invoice_signatures(ledger, _hash_invoice_lines(ledger))
    originals = (
        invoices.groupBy(_SIGNATURE_COLUMNS)
        .agg(
            F.min(struct("invoiced_at", "invoice_id")).alias("original"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    return (
        join_skewed(invoices, originals, _SIGNATURE_COLUMNS)
        .filter("invoice_id != original.invoice_id")
        .select(
            "invoice_id",
            "purchase_order_id",
            col("original.invoice_id").alias("original_invoice_id"),
            days_between("original.invoiced_at", "invoiced_at").alias("days_after"),
            "line_count",
            "amount",
        )
    )


def find_near_duplicate_invoice_groups(
    ledger: Ledger, min_shared: int = 3
) -> DataFrame:
    """Transitively group an order's invoices that were reissued with small corrections.

    Two invoices are linked if they share at least `min_shared` lines and each has at most one other line, so
    their line sets are equal after removing at most one line from each. Removing a line from a signature
    takes one more XOR, so links are found by matching signatures, without pairwise comparison.
    """
    hashed_lines = materialize(_hash_invoice_lines(ledger))
    invoices = _compute_invoice_signatures(ledger, hashed_lines)
    signatures = invoices.filter(col("distinct_lines") >= min_shared).select(
        "invoice_id", *_SIGNATURE_COLUMNS
    )
    leave_one_out = (
        hashed_lines.selectExpr("invoice_id", "high AS line_high", "low AS line_low")
        .join(invoices.filter(col("distinct_lines") > min_shared), "invoice_id")
        .selectExpr(
            "invoice_id", "purchase_order_id", "high ^ line_high", "low ^ line_low"
        )
    )
    components = connected_components(
        build_star_edges(
            signatures.union(leave_one_out), "invoice_id", _SIGNATURE_COLUMNS
        )
    )
    members = invoices.join(
        components.withColumnRenamed("node", "invoice_id"), "invoice_id"
    )
    groups = members.groupBy("component").agg(
        F.min(struct("invoiced_at", "invoice_id"))["invoice_id"].alias(
            "first_invoice_id"
        ),
        count("*").alias("group_size"),
    )
    grouped_invoices = join_skewed(members, groups, ["component"])
    return grouped_invoices.select(
        "invoice_id", "purchase_order_id", "first_invoice_id", "group_size", "amount"
    )
