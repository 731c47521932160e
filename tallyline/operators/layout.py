"""Layout of the six labelled report sheets, and fingerprints of their contents."""

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import groupby, zip_longest
from operator import itemgetter
from string import ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Observation, Window
from pyspark.sql.functions import col, count, expr, floor, row_number, sha2

from tallyline.functions import digests
from tallyline.functions.export import MISSING
from tallyline.functions.money import AMOUNT
from tallyline.functions.text import string_array_literal
from tallyline.ledger import Ledger
from tallyline.operators import reports
from tallyline.operators.lookup import KeyRanges
from tallyline.operators.skew import BLOCK_COLUMN, SplitWindow, join_skewed
from tallyline.schemas import LINE_VALUE_COLUMNS
from tallyline.tasks import to_arrow_batches, iter_rows
from tallyline.workspace import materialize, materialize_with_count

ROWS_PER_CHUNK = 2048


class Sheet(NamedTuple):
    """Definition of a report sheet: row source, column labels, control amount column and sort order."""

    name: str
    rows: Callable[[Ledger], DataFrame]
    labels: dict[str, str]
    amount: str = "total_price"
    sorted_by: tuple[str, ...] = ("item_code",)


# The sheet names and column labels of a report.
SUMMARY = Sheet(
    "Summary",
    reports.order_summary,
    {
        "ordered_total": "Ordered Price Total",
        "invoiced_total": "Invoiced Price Total",
        "total_variance": "Total Variance",
        "mismatch_count": "Count of Mismatches",
    },
    amount="total_variance",
    sorted_by=(),
)
RECONCILIATION = Sheet(
    "Reconciliation Report",
    reports.reconciliation,
    {
        "purchase_order_id": "PO Number",
        "item_code": "Item Code",
        "ordered_qty": "Ordered Qty",
        "invoiced_qty": "Invoiced Qty",
        "qty_variance": "Qty Variance",
        "ordered_price": "Ordered Price",
        "invoiced_price": "Invoiced Price",
        "price_variance": "Price Variance",
        "status": "Status / Comments",
    },
    amount="ordered_price",
)
ITEMS_NOT_IN_PO = Sheet(
    "Items Not In PO",
    reports.items_not_in_po,
    {name: name for name in ("invoice_id", "item_code", *LINE_VALUE_COLUMNS)},
    sorted_by=("invoice_id", "item_code"),
)
PO_LINES_WITHOUT_INVOICE = Sheet(
    "PO Lines Without Invoice",
    reports.po_lines_without_invoice,
    {
        "purchase_order_id": "PO Number",
        "item_code": "Item Code",
        "description": "Description",
        "ordered_qty": "Ordered Qty",
        "unit_price": "Unit Price",
        "total_price": "Total Price",
    },
)
RAW_PO_LINES = Sheet(
    "Raw Data -- PO Lines",
    reports.raw_po_lines,
    {
        "purchase_order_id": "PO Number",
        "po_line": "PO Line",
        "item_code": "Item Code",
        "description": "Description",
        "ordered_qty": "Ordered Qty",
        "unit_price": "Unit Price",
        "total_price": "Total Price",
    },
    sorted_by=("po_line", "item_code"),
)
RAW_INVOICE_LINES = Sheet(
    "Raw Data -- Invoice Lines",
    reports.raw_invoice_lines,
    {
        "purchase_order_id": "PO Number",
        "item_code": "Item Code",
        "description": "Description",
        "invoiced_qty": "Invoiced Qty",
        "unit_price": "Unit Price",
        "total_price": "Total Price",
        "invoice_id": "Invoice Number",
    },
    sorted_by=("invoice_id", "item_code"),
)
SHEETS = [
    SUMMARY,
    RECONCILIATION,
    ITEMS_NOT_IN_PO,
    PO_LINES_WITHOUT_INVOICE,
    RAW_PO_LINES,
    RAW_INVOICE_LINES,
]

ORDER_SHEET_KEY = ["purchase_order_id", "sheet_position"]
# Each sort column, mapped to its default SQL value for sheets that are not sorted by it.
SORT_COLUMNS = {"po_line": "0", "invoice_id": "''", "item_code": "''"}

_TEXT_COLUMNS = {
    "purchase_order_id",
    "invoice_id",
    "item_code",
    "description",
    "status",
}
_CSV_QUOTE_TEMPLATE = """concat('"', replace({cell}, '"', '""'), '"')"""


def label_columns(df: DataFrame, sheet: Sheet) -> DataFrame:
    """Select a sheet's columns in display order and rename them to their labels."""
    return df.select(*sheet.labels).toDF(*sheet.labels.values())


def sheet_names() -> Column:
    """Return the sheet names as an array literal."""
    return string_array_literal(sheet.name for sheet in SHEETS)


def expand_orders_by_sheet(orders: DataFrame) -> DataFrame:
    """Explode each order into six rows, one per `sheet_position`."""
    return orders.selectExpr(
        "purchase_order_id", f"explode(sequence(1, {len(SHEETS)})) AS sheet_position"
    )


def render_cells_sql(text: str, number: str) -> str:
    """Build a SQL argument list that renders a row's `cells`, padded with nulls past the sheet's last column.

    `text` and `number` are SQL templates for text and numeric columns. `{cell}` is the placeholder for the
    value, and `{index}` and `{letter}` for its column. Unlike a SQL lambda, the result supports codegen.
    """
    cell_exprs = []
    for index, columns in enumerate(zip_longest(*(sheet.labels for sheet in SHEETS))):
        positions_by_template = defaultdict(list)
        for position, column in enumerate(columns, 1):
            if column:
                positions_by_template[
                    text if column in _TEXT_COLUMNS else number
                ].append(str(position))
        when_clauses = (
            f"WHEN sheet_position IN ({', '.join(positions)}) THEN {sql}"
            for sql, positions in positions_by_template.items()
        )
        case_sql = f"CASE {' '.join(when_clauses)} END"
        cell_exprs.append(
            case_sql.format(
                cell=f"get(cells, {index})", index=index, letter=ascii_uppercase[index]
            )
        )
    return ", ".join(cell_exprs)


def build_report_cells(
    ledger: Ledger,
    orders: DataFrame | list[str] | None = None,
    keep: Sequence[str] = ("*",),
    observation: Observation | None = None,
) -> DataFrame:
    """Union the six sheets for all or selected orders into one DataFrame, with each row's values in `cells`.

    The invoice join is computed once, so the sheets are consistent. The result is materialized.
    `keep` lists the output columns as SQL expressions. `observation` collects the row count as the
    `rows` metric during the write.
    """
    ledger = ledger.prepared_for_reports(orders)

    def build_sheet_rows(position: int, sheet: Sheet) -> DataFrame:
        cells_sql = ", ".join(f"string({column})" for column in sheet.labels)
        sort_key = [
            f"{c if c in sheet.sorted_by else default} AS {c}"
            for c, default in SORT_COLUMNS.items()
        ]
        return sheet.rows(ledger).selectExpr(
            "purchase_order_id",
            f"{position} AS sheet_position",
            *sort_key,
            f"array({cells_sql}) AS cells",
            f"CAST({sheet.amount} AS {AMOUNT}) AS amount",
        )

    rows = reduce(
        DataFrame.union,
        [build_sheet_rows(i, sheet) for i, sheet in enumerate(SHEETS, 1)],
    )
    projected = rows.selectExpr(*keep)
    return materialize(
        projected.observe(observation, count("*").alias("rows"))
        if observation
        else projected
    )


def extract_summaries(cells: DataFrame) -> DataFrame:
    """Extract the Summary rows from `build_report_cells` output, cast back to the `reports.order_summary` types."""
    column_types = zip(SUMMARY.labels, [AMOUNT, AMOUNT, AMOUNT, "bigint"])
    cast_exprs = [
        f"CAST(cells[{index}] AS {dtype}) AS {name}"
        for index, (name, dtype) in enumerate(column_types)
    ]
    return cells.filter("sheet_position = 1").selectExpr(
        "purchase_order_id", *cast_exprs
    )


def with_row_limbs(df: DataFrame) -> DataFrame:
    """Hash each row's `cells` and add the `digests.limbs` columns, before export or after reading a file back.

    Numbers are normalized by exact value, so 3.3 equals 3.30. A spreadsheet program re-saves 3.3 as
    3.3000000000000003, so values within floating-point error of a whole cent are rounded to that cent.
    """
    exact = "try_cast(cell AS DECIMAL(37,18))"
    has_float_error = f"length(cell) > 15 AND double(abs({exact} - round({exact}, 2))) < 1E-15 * double(abs({exact}))"
    # Inlining this rare case for every column would make the generated code too large to compile.
    rounded = f"transform(cells, cell -> if({has_float_error}, string(round({exact}, 2)), cell))"
    max_number_length = (
        f"greatest({render_cells_sql(text='0', number='octet_length({cell})')})"
    )
    df = df.withColumn(
        "held_cells", expr(f"if({max_number_length} > 15, {rounded}, cells)")
    )
    value = "get(held_cells, {index})"
    trimmed = f"if(contains({value}, '.'), trim(TRAILING '.' FROM trim(TRAILING '0' FROM {value})), {value})"
    values = render_cells_sql(
        text="coalesce(octet_length({cell}) || ':' || {cell}, '0:')",
        number=f"coalesce({trimmed}, {{cell}}, '{MISSING}')",
    )
    widths = ", ".join(str(len(sheet.labels)) for sheet in SHEETS)
    has_extra_cells = f"size(cells) > element_at(array({widths}), sheet_position)"
    hashed = df.withColumn(
        "row_digest", expr(f"sha2(concat_ws(',', {values}, {has_extra_cells}), 256)")
    )
    return hashed.withColumns(digests.limbs("row_digest")).drop(
        "row_digest", "held_cells"
    )


def _hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_order_hashes() -> Iterator[tuple]:
        for order_id, chunks in groupby(iter_rows(batches), itemgetter(0)):
            hasher, row_count = hashlib.sha256(), 0
            for _, chunk_row_count, text in chunks:
                hasher.update(text)
                row_count += chunk_row_count
            yield order_id, row_count, hasher.hexdigest()

    return to_arrow_batches(iter_order_hashes(), [pa.string(), pa.int64(), pa.string()])


def _concat_sorted_lines(grouped_lines: GroupedData) -> DataFrame:
    """Return each group's `row_count` and its sorted lines concatenated as `text`."""
    sorted_lines_sql = "sort_array(collect_list(struct(sheet_position, line))).line"
    text = expr(
        rf"CAST(array_join({sorted_lines_sql}, '\n') || '\n' AS BINARY) AS text"
    )
    return grouped_lines.agg(count("*").alias("row_count"), text)


def _hash_lines_in_chunks(lines: DataFrame, rows_per_chunk: int) -> DataFrame:
    """Sort and concatenate lines into chunks in parallel, then hash them sequentially, as SHA-256 requires.

    The lines are materialized first because they are sampled before being sorted.
    """
    lines, row_count = materialize_with_count(lines)
    sort_key = ["sheet_position", "line"]
    chunk_key = ["purchase_order_id", BLOCK_COLUMN, "chunk"]
    block_window = Window.partitionBy("purchase_order_id", BLOCK_COLUMN).orderBy(
        sort_key
    )
    blocks = SplitWindow(
        ["purchase_order_id"], sort_key, like=lines, row_count=row_count
    ).with_blocks(lines)
    chunks = blocks.withColumn(
        "chunk", floor(row_number().over(block_window) / rows_per_chunk)
    )
    return (
        _concat_sorted_lines(chunks.groupBy(chunk_key))
        .repartition("purchase_order_id")
        .sortWithinPartitions(chunk_key)
        .select("purchase_order_id", "row_count", "text")
        .mapInArrow(
            _hash_chunks, "purchase_order_id string, row_count bigint, data_hash string"
        )
    )


def compute_report_data_hash(
    ledger: Ledger, rows_per_chunk: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Compute the SHA-256 of each order's report as CSV: six sheets without headers, each with its rows sorted.

    The hash can be reproduced from a workbook with standard tools. Single-chunk reports use the built-in
    `sha2`. Larger reports may not fit in memory and are streamed, which gives the same result.
    """
    fields = render_cells_sql(
        text=_CSV_QUOTE_TEMPLATE, number=f"coalesce({{cell}}, '{MISSING}')"
    )
    lines = build_report_cells(
        ledger, keep=[*ORDER_SHEET_KEY, f"concat_ws(',', {fields}) AS line"]
    )
    large_reports = materialize(
        lines.groupBy("purchase_order_id").count().filter(col("count") > rows_per_chunk)
    )
    small_reports = _concat_sorted_lines(
        join_skewed(lines, large_reports, ["purchase_order_id"], "left_anti").groupBy(
            "purchase_order_id"
        )
    )
    pruned = lines.filter(KeyRanges(large_reports, "purchase_order_id").cover())
    streamed = _hash_lines_in_chunks(
        join_skewed(pruned, large_reports, ["purchase_order_id"], "left_semi"),
        rows_per_chunk,
    )
    return streamed.union(
        small_reports.select("purchase_order_id", "row_count", sha2("text", 256))
    )
