"""Streams of line updates and report requests. Delivery is at least once and may be out of order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, window
from pyspark.sql.streaming import StreamingQuery

from tallyline.jobs.updating import draft_updates
from tallyline.operators.lookup import KeyRanges
from tallyline.sources.store import Store, Upsert
from tallyline.streaming.sink import into_store


def stream_line_updates(
    updates: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Merge a stream of updates into the line tables of the store at `root`.

    Updates are validated against a snapshot of the lines from when the stream first started, so validity
    does not depend on arrival order. A late or duplicate update never overwrites a newer one.
    """

    def process_batch(store: Store, batch: DataFrame) -> Store:
        baseline = Store.open(
            store.spark, root, store.marks.get("updates_baseline", store.version)
        )
        return draft_updates(store, batch, baseline.ledger).mark(
            updates_baseline=baseline.version
        )

    return into_store(updates, root, "line_updates", process_batch, every)


def _merge_spans(spans: DataFrame, group_key: Column) -> DataFrame:
    merged = spans.groupBy("purchase_order_id", group_key.alias("part")).agg(
        F.min("first_requested_at").alias("first_requested_at"),
        F.max("last_requested_at").alias("last_requested_at"),
        F.sum("request_count").alias("request_count"),
        F.max("due_at").alias("due_at"),
    )
    return merged.drop("part")


def sessionize_requests(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessionize each order's request spans, merging a span that starts by an earlier span's `due_at`.

    Spans that start in the same tumbling window of `gap_seconds` always merge, so they are pre-aggregated.
    This bounds the per-order sort by the number of windows, regardless of request volume.
    """
    order_window = Window.partitionBy("purchase_order_id").orderBy("first_requested_at")
    previous_due_at = F.max("due_at").over(
        order_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    windowed_spans = (
        _merge_spans(spans, window("first_requested_at", f"{gap_seconds} seconds"))
        .withColumn("starts_burst", col("first_requested_at") > previous_due_at)
        .withColumn("burst", count_if("starts_burst").over(order_window))
    )
    return _merge_spans(windowed_spans, col("burst"))


def stream_report_requests(
    requests: DataFrame,
    orders: DataFrame,
    root: str,
    gap_seconds: int = 600,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the `due_report` table, with one row per request session for an order in `purchase_order`.

    A report is due `gap_seconds` after the last request in its session. A late request can merge two
    sessions, so each micro-batch rewrites all sessions of the orders it references.
    """

    def process_batch(store: Store, batch: DataFrame) -> Store:
        join_keys = ["purchase_order_id"]
        batch_keys = batch.select(join_keys).distinct()
        range_filter = KeyRanges(batch, *join_keys).cover()
        spans = batch.selectExpr(
            "purchase_order_id",
            "requested_at AS first_requested_at",
            "requested_at AS last_requested_at",
            "1L AS request_count",
            f"requested_at + INTERVAL {gap_seconds} SECONDS AS due_at",
        )
        existing_spans = (
            store.read("due_report", if_absent=spans.schema)
            .filter(range_filter)
            .join(batch_keys, join_keys, "left_semi")
        )
        known_orders = (
            orders.selectExpr("id AS purchase_order_id")
            .filter(range_filter)
            .join(batch_keys, join_keys, "left_semi")
        )
        sessions = sessionize_requests(
            spans.unionByName(existing_spans), gap_seconds
        ).join(known_orders, join_keys, "left_semi")
        return store.write(due_report=Upsert(sessions, join_keys))

    deduplicated = requests.filter("purchase_order_id IS NOT NULL").dropDuplicates(
        ["request_id"]
    )
    return into_store(deduplicated, root, "report_requests", process_batch, every)
