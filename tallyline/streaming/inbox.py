"""End-to-end streaming pipeline and running counts of incoming files."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tallyline.functions import checks
from tallyline.jobs.ingest import FILE_IDENTITY, append_documents, unconsumed
from tallyline.jobs.reporting import draft_reports
from tallyline.operators import admission, validation
from tallyline.operators.lookup import look_up
from tallyline.schemas import ORDER
from tallyline.sources.inbox import decode_sheets, unwatched_files
from tallyline.sources.store import Append, Store, Upsert
from tallyline.streaming.sink import into_store
from tallyline.workspace import (
    discarding_intermediates,
    materialize,
    materialize_with_count,
)


def _stage_new_files(store: Store, files: DataFrame) -> Store:
    """Validate new files and pending invoices; stage accepted ones and buffer invoices with no order yet."""
    documents, lines = validation.validate_files_and_cast_lines(
        decode_sheets(unconsumed(files, store))
    )
    documents = materialize(documents)
    pending = store.read("waiting_file", if_absent=documents.schema)
    superseded = pending.join(documents, "file_name", "left_semi").selectExpr(
        "file_name", "true AS superseded"
    )
    retryable = pending.join(
        documents.filter(col("kind") == ORDER), "purchase_order_id", "left_semi"
    )
    # Materialize the files that are no longer pending and their lines, since several writes reuse them.
    resolved, resolved_count = materialize_with_count(
        retryable.join(documents, "file_name", "left_anti").unionByName(
            superseded, allowMissingColumns=True
        )
    )
    retried = resolved.filter("superseded IS NULL").drop("superseded")
    if resolved_count:
        lines = lines.unionByName(
            materialize(look_up(store.read("waiting_line"), retried, "file_name"))
        )

    admission_results = materialize(
        admission.admit(
            documents.unionByName(retried), store.ledger, admission.first_ready
        )
    )
    unmatched = admission_results.filter(col("reason") == admission.UNKNOWN_PO).select(
        documents.columns
    )
    return append_documents(
        store,
        admission_results,
        lines,
        stored_at=col("ready_at"),
        waiting_file=Upsert(
            unmatched.withColumn("reason", lit(None).cast("string")),
            ["file_name"],
            resolved,
        ),
        waiting_line=Upsert(
            lines.join(unmatched, "file_name", "left_semi"), ["file_name"], resolved
        ),
    )


@discarding_intermediates()
def _stage_ignored_files(store: Store, folder: str) -> Store:
    """Log each empty or hidden file in `folder` once. These files are never valid documents."""
    files = unwatched_files(store.spark, folder)
    files = materialize(
        files.join(
            store.read("unwatched_file", files.schema), FILE_IDENTITY, "left_anti"
        )
    )
    return (
        store
        if files.isEmpty()
        else _stage_new_files(store, files).write(unwatched_file=Append(files))
    )


def stream_inbox(
    files: DataFrame,
    root: str,
    reports_dir: str,
    every: str | None = None,
    folder: str | None = None,
) -> StreamingQuery:
    """Ingest a stream of workbooks into the store at `root` and generate reports for the affected orders.

    `files` must arrive in `arrived_at` order. An invoice that arrives before its order is decoded and
    buffered with no expiry; a new file with the same name replaces it. A document's `stored_at` is the
    time it became ready to store. Each micro-batch writes its reports to a separate directory and dates
    them by its latest arrival time, so replaying a batch is idempotent.

    Pass `folder` if `files` is a file source on that directory. Empty and hidden files, which Spark
    skips, are then logged at startup and on every micro-batch.
    """
    if folder:
        initial_store = Store.open(files.sparkSession, root)
        if (draft := _stage_ignored_files(initial_store, folder)) is not initial_store:
            draft.commit()

    def process_batch(store: Store, batch: DataFrame) -> Store:
        store = _stage_ignored_files(store, folder) if folder else store
        last_arrival = batch.agg(F.max("arrived_at").cast("string")).first()[0]
        if last_arrival is None:
            return store
        draft = _stage_new_files(store, batch)
        output_dir = f"{reports_dir}/run-{draft.marks['run']:06d}"
        return draft_reports(draft, output_dir, datetime.fromisoformat(last_arrival))

    return into_store(files, root, "inbox", process_batch, every)


def stream_intake_counts(
    files: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain `intake_count`: hourly counts by kind of files, invalid names and names of the wrong kind.

    There is no watermark, so a late file is still counted in its own hour. State grows by four rows per hour.
    """
    kind = checks.identify_document()
    kind_from_name = checks.infer_kind_from_file_name()
    kind_label = when(isnull("header"), "unreadable").otherwise(
        coalesce(kind, lit("unknown"))
    )
    counts = (
        files.groupBy(window("arrived_at", "1 hour"), kind_label.alias("kind"))
        .agg(
            count("*").alias("file_count"),
            count_if(kind_from_name.isNull()).alias("bad_names"),
            count_if(kind != kind_from_name).alias("swapped_names"),
        )
        .selectExpr("window.start AS hour_start", "* EXCEPT (window)")
    )

    def process_batch(store: Store, updated_counts: DataFrame) -> Store:
        return store.write(intake_count=Upsert(updated_counts, ["hour_start", "kind"]))

    return into_store(
        counts, root, "intake_counts", process_batch, every, mode="update"
    )
