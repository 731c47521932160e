"""Maintain the order summary table incrementally by recomputing only the affected orders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from tallyline.ledger import Ledger
from tallyline.operators.reports import SUMMARY_COLUMNS, order_summary
from tallyline.sources.store import Replace, Store, Upsert
from tallyline.workspace import discarding_intermediates, materialize


def get_affected_orders(arrived: Ledger) -> DataFrame:
    """Return the distinct order ids found in the new orders and invoices."""
    order_id_col = "purchase_order_id"
    return (
        arrived.orders.select(order_id_col)
        .union(arrived.invoices.select(order_id_col))
        .distinct()
    )


def build_summaries(store: Store, ledger: Ledger) -> Store:
    """Rebuild the `order_summary` table for all orders, and commit."""
    initial_refresh_exprs = [
        "total_variance AS previous_variance",
        "string(NULL) AS refresh",
    ]
    summary_df = order_summary(ledger).selectExpr("*", *initial_refresh_exprs)
    return store.write(order_summary=Replace(summary_df)).mark(refresh=None).commit()


@discarding_intermediates()
def refresh_reports(
    store: Store, ledger: Ledger, arrived: Ledger, refresh: str
) -> Store:
    """Upsert summaries for the orders affected by `arrived`, recomputed from their full history in `ledger`.

    `refresh` identifies this batch of documents. Rerunning the latest refresh is a no-op.
    """
    if store.marks.get("refresh") == refresh:
        return store
    affected_orders = materialize(get_affected_orders(arrived))
    previous_variances = (
        store.read("order_summary")
        .join(affected_orders, "purchase_order_id", "left_semi")
        .selectExpr("purchase_order_id", "total_variance AS previous_variance")
    )
    summary_df = order_summary(ledger.for_orders(affected_orders)).join(
        previous_variances, "purchase_order_id", "left"
    )
    upsert = Upsert(
        summary_df.withColumn("refresh", lit(refresh)), ["purchase_order_id"]
    )
    return store.write(order_summary=upsert).mark(refresh=refresh).commit()


def read_current_summaries(store: Store) -> DataFrame:
    """Read the summary table with each row's action in the latest refresh and its variance before that refresh."""
    is_refreshed = col("refresh") == lit(store.marks.get("refresh"))
    action = expr("if(previous_variance IS NULL, 'inserted', 'updated')")
    previous_variance = when(is_refreshed, col("previous_variance")).otherwise(
        col("total_variance")
    )
    return store.read("order_summary").select(
        "purchase_order_id",
        when(is_refreshed, action).otherwise("kept").alias("action"),
        previous_variance.alias("previous_variance"),
        *SUMMARY_COLUMNS,
    )
