"""Inbox diagnostics: which files arrived, which were rejected, and how to resolve the rejections."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    bit_count,
    col,
    count,
    count_if,
    expr,
    grouping_id,
    isnotnull,
    isnull,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tallyline.functions import checks, digests
from tallyline.functions.money import AMOUNT, total
from tallyline.functions.text import first_matching_label, normalize_text
from tallyline.functions.times import days_between
from tallyline.ledger import Ledger
from tallyline.operators.admission import (
    DOCUMENT,
    DUPLICATE_DOCUMENT,
    UNKNOWN_PO,
    accepted,
    stored_documents,
)
from tallyline.operators.corrections import stored_lines
from tallyline.operators.skew import join_skewed
from tallyline.schemas import HEADERS, INVOICE, LINE_VALUE_COLUMNS, ORDER
from tallyline.sources.inbox import decode, outlines, readable_rows
from tallyline.workspace import materialize


def scan_inbox(files: DataFrame) -> DataFrame:
    """Return one row per inbox file with its size, name validity, readability, header, row count and kind."""
    return decode(files, sheet_rows=False).select(
        "file_name",
        "size_bytes",
        checks.is_valid_file_name().alias("name_ok"),
        isnotnull("header").alias("readable"),
        "header",
        "row_count",
        checks.identify_document().alias("kind"),
    )


def explode_sheet_cells(decoded: DataFrame) -> DataFrame:
    """Explode `inbox.decode` output into one row per non-blank cell. The header is row 0, and column A is 1."""
    explode_sql = "explode(cells) AS (col_idx, cell_text)"
    return readable_rows(decoded).selectExpr("file_name", "row_idx", explode_sql)


def find_unreadable_files(decoded: DataFrame) -> DataFrame:
    """Return the files in `inbox.decode` output that could not be read as workbooks."""
    return outlines(decoded).filter("row_count IS NULL").drop("row_count", "header")


def group_duplicate_workbooks(files: DataFrame) -> DataFrame:
    """Group inbox files by a fingerprint of their cells, since re-saving a workbook changes its bytes."""
    fingerprints = materialize(
        decode(files.withColumn("bytes_digest", sha2("content", 256)))
        .withColumn("row_digest", digests.digest("row_idx", "cells"))
        .withColumns(digests.limbs("row_digest"))
        .groupBy("file_name", "arrived_at", "bytes_digest")
        .agg(
            digests.group_fingerprint().alias("fingerprint"),
            F.max(size("header")).alias("width"),
        )
        .filter("width > 0")
    )
    originals = fingerprints.groupBy("fingerprint").agg(
        F.min(struct("arrived_at", "file_name", "bytes_digest")).alias("first"),
        count("*").alias("copies"),
    )
    return join_skewed(fingerprints, originals, ["fingerprint"]).selectExpr(
        "file_name",
        "first.file_name AS first_file",
        "copies",
        "bytes_digest = first.bytes_digest AS same_bytes",
        "fingerprint",
    )


def diagnose_unknown_headers(files: DataFrame) -> DataFrame:
    """Group sheets by unsupported header and compare each header with that of the closest document kind.

    Label comparison ignores surrounding spaces and ASCII case. `problem` is SPELLING if the normalized
    labels match, ORDER if they differ only in order, and COLUMNS otherwise.
    """

    def compare_header(kind: str) -> Column:
        expected = lit([label.lower() for label in HEADERS[kind]])
        labels = col("labels")
        problems = {
            "SPELLING": labels == expected,
            "ORDER": sort_array(labels) == sort_array(expected),
        }
        missing = F.filter(
            lit(HEADERS[kind]),
            lambda label: array_position(labels, normalize_text(label)) == 0,
        )
        matched = F.filter(labels, lambda label: array_contains(expected, label))
        return struct(
            lit(kind).alias("nearest_kind"),
            missing.alias("missing_labels"),
            (size(labels) - size(matched)).alias("extra_count"),
            first_matching_label(problems, otherwise="COLUMNS").alias("problem"),
        )

    nearest_sql = "if(size(as_invoice.missing_labels) < size(as_order.missing_labels), as_invoice, as_order)"
    return (
        files.filter((size("header") > 0) & checks.identify_document().isNull())
        .groupBy("header")
        .agg(F.min("file_name").alias("first_file"), count("*").alias("file_count"))
        .withColumn("labels", transform("header", lambda label: normalize_text(label)))
        .withColumns(
            {"as_order": compare_header(ORDER), "as_invoice": compare_header(INVOICE)}
        )
        .withColumn("nearest", expr(nearest_sql))
        .select("first_file", "header", "file_count", "nearest.*")
    )


def roll_up_intake_outcomes(file_results: DataFrame) -> DataFrame:
    """Roll up file and row counts by arrival day, kind and outcome. `level` is the number of grouping columns."""
    outcomes = file_results.selectExpr(
        "to_date(arrived_at) AS arrival_day",
        "coalesce(kind, 'unknown') AS kind",
        "coalesce(reason, 'ACCEPTED') AS outcome",
        "reason",
        "line_count",
    )
    group_columns = ["arrival_day", "kind", "outcome"]
    counts = outcomes.rollup(*group_columns).agg(
        (len(group_columns) - bit_count(grouping_id())).alias("level"),
        count("*").alias("file_count"),
        count_if(isnull("reason")).alias("accepted_files"),
        F.sum("line_count").alias("row_count"),
    )
    return counts.select(
        "level", *group_columns, "file_count", "accepted_files", "row_count"
    )


def summarize_pending_invoices(
    file_results: DataFrame, rows: DataFrame, ledger: Ledger
) -> DataFrame:
    """Return the pending invoice count, total amount and likely cause for each missing order.

    `rows` is the inbox's `validation.extract_named_cells` output. Duplicate invoices use their earliest file.
    """
    file_results = materialize(file_results)
    first_file = F.min(struct("arrived_at", "file_name", "total_amount"))
    pending_totals = (
        file_results.filter(col("reason") == UNKNOWN_PO)
        .groupBy("purchase_order_id", "document_id")
        .agg(count("*").alias("files"), first_file.alias("first"))
        .groupBy("purchase_order_id")
        .agg(
            F.sum("files").alias("file_count"),
            count("*").alias("invoice_count"),
            total("first.total_amount").alias("waiting_amount"),
            F.min("first.arrived_at").alias("waiting_since"),
        )
    )
    normalized_id = normalize_text("purchase_order_id").alias("spelling")
    missing_order_ids = (
        file_results.filter(col("reason") == UNKNOWN_PO)
        .select(normalized_id)
        .distinct()
    )
    new_orders = (
        accepted(file_results).filter(col("kind") == ORDER).select("purchase_order_id")
    )
    likely_matches = (
        ledger.orders.select("purchase_order_id")
        .union(new_orders)
        .select("purchase_order_id", normalized_id)
        .join(missing_order_ids, "spelling", "left_semi")
        .groupBy("spelling")
        .agg(F.min("purchase_order_id").alias("likely_order_id"))
    )
    # If a missing order's id appears on an order sheet, that sheet must have been rejected.
    sent_orders = (
        rows.filter(col("kind") == ORDER)
        .groupBy("purchase_order_id")
        .agg(lit(True).alias("sent"))
    )
    causes = {"ORDER_REJECTED": col("sent"), "MISSPELLED": isnotnull("likely_order_id")}
    return (
        pending_totals.join(sent_orders, "purchase_order_id", "left")
        .select("*", normalized_id)
        .join(likely_matches, "spelling", "left")
        .select(
            *pending_totals.columns,
            "likely_order_id",
            first_matching_label(causes, "NEVER_SENT").alias("cause"),
        )
    )


def track_rejected_files(
    file_results: DataFrame, rows: DataFrame, ledger: Ledger
) -> DataFrame:
    """Return the document status for each invalid file, to limit follow-up to documents that were never loaded.

    `rows` is the inbox's `validation.extract_named_cells` output. Each invalid file is assigned its most frequent
    document id. Its `state` is UNIDENTIFIED, ALREADY_STORED, REPLACED (by an accepted file), WAITING (a valid
    invoice is pending its order) or OUTSTANDING. `failed_attempts` counts the invalid files for that document.
    """
    file_results = materialize(file_results)
    invalid = file_results.filter(~col("reason").isin(UNKNOWN_PO, DUPLICATE_DOCUMENT))
    doc_ids = (
        rows.dropna(subset=DOCUMENT)
        .join(invalid, "file_name", "left_semi")
        .groupBy("file_name", "document_id")
        .count()
        .groupBy("file_name")
        .agg(expr("min(struct(-count, document_id)).document_id AS document_id"))
    )
    files = materialize(
        invalid.select("file_name", "kind", "reason", "arrived_at").join(
            doc_ids, "file_name", "left"
        )
    )
    stored = stored_documents(
        files.withColumn("purchase_order_id", col("document_id")), ledger
    )
    status_sources = [
        files.selectExpr(*DOCUMENT, "true AS failed"),
        file_results.selectExpr(
            *DOCUMENT,
            f"reason = '{UNKNOWN_PO}' AS waiting",
            "if(reason IS NULL, struct(file_name, arrived_at), NULL) AS kept",
        ),
        stored.selectExpr(*DOCUMENT, "true AS stored"),
    ]
    document_statuses = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), status_sources)
        .groupBy(DOCUMENT)
        .agg(
            count("failed").alias("failed_attempts"),
            *[F.max(c).alias(c) for c in ("waiting", "kept", "stored")],
        )
    )
    state_conditions = {
        "UNIDENTIFIED": isnull("document_id"),
        "ALREADY_STORED": col("stored"),
        "REPLACED": isnotnull("kept"),
        "WAITING": col("waiting"),
    }
    return join_skewed(files, document_statuses, DOCUMENT, "left").select(
        "file_name",
        "kind",
        "reason",
        "document_id",
        first_matching_label(state_conditions, otherwise="OUTSTANDING").alias("state"),
        col("kept.file_name").alias("accepted_file"),
        days_between("arrived_at", "kept.arrived_at").alias("delay_days"),
        "failed_attempts",
    )


def _get_retained_documents(
    file_results: DataFrame, lines: DataFrame, ledger: Ledger
) -> tuple[DataFrame, DataFrame]:
    """Return the lines and totals of the stored or newly accepted version of each rejected duplicate."""
    retained = (
        file_results.filter(col("reason") == DUPLICATE_DOCUMENT)
        .select(*DOCUMENT, "kept_file")
        .distinct()
    )

    def select_retained(
        stored: DataFrame, incoming: DataFrame, *columns: Column | str
    ) -> DataFrame:
        from_store = stored.join(
            retained.filter("kept_file IS NULL"), DOCUMENT, "left_semi"
        )
        from_inbox = incoming.join(
            retained.selectExpr("kept_file AS file_name"), "file_name", "left_semi"
        )
        return from_store.select(*DOCUMENT, *columns).union(
            from_inbox.select(*DOCUMENT, *columns)
        )

    all_lines = stored_lines(ledger).withColumnRenamed("line_kind", "kind")
    invoices = ledger[INVOICE].selectExpr(
        f"'{INVOICE}' AS kind", "id AS document_id", "purchase_order_id"
    )
    retained_lines = materialize(
        select_retained(
            all_lines, lines, "item_code", struct(*LINE_VALUE_COLUMNS).alias("kept")
        )
    )
    retained_totals = (
        retained_lines.unionByName(
            select_retained(invoices, file_results, "purchase_order_id"),
            allowMissingColumns=True,
        )
        .groupBy(DOCUMENT)
        .agg(
            count("item_code").alias("kept_items"),
            total("kept.total_price").alias("kept_amount"),
            F.max("purchase_order_id").alias("kept_order_id"),
        )
    )
    return retained_lines, retained_totals


def diff_resent_documents(
    file_results: DataFrame, lines: DataFrame, ledger: Ledger
) -> DataFrame:
    """Compare each file rejected as a duplicate with the retained document, item by item.

    An identical resend is harmless. Any difference indicates an amendment that was never stored.
    Removed items are derived from counts to avoid replicating the retained lines for every duplicate.
    """
    file_results = materialize(file_results)
    duplicates = file_results.filter(col("reason") == DUPLICATE_DOCUMENT)
    retained_lines, retained_totals = _get_retained_documents(
        file_results, lines, ledger
    )
    overlap_counts = (
        join_skewed(
            lines.join(duplicates, "file_name", "left_semi"),
            retained_lines,
            [*DOCUMENT, "item_code"],
        )
        .groupBy("file_name")
        .agg(
            count("*").alias("shared_items"),
            count_if(struct(*LINE_VALUE_COLUMNS) != col("kept")).alias("changed_items"),
        )
    )
    return (
        join_skewed(
            duplicates.join(overlap_counts, "file_name", "left"),
            retained_totals,
            DOCUMENT,
            "left",
        )
        .fillna(0)
        .selectExpr(
            "file_name",
            *DOCUMENT,
            "kept_file",
            "line_count - shared_items AS added_items",
            "kept_items - shared_items AS removed_items",
            "changed_items",
            "(purchase_order_id != kept_order_id) IS TRUE AS order_differs",
            f"CAST(total_amount - kept_amount AS {AMOUNT}) AS amount_change",
        )
    )
