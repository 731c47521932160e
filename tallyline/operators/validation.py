"""Validate each sheet independently, at document level and at cell level.

All steps are keyed by file, so they share one shuffle. A file cannot become a hot key: the workbook
format limits a sheet to 1,048,576 rows.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    first,
    get,
    isnotnull,
    isnull,
    posexplode,
    row_number,
    when,
)

from tallyline.functions import checks
from tallyline.functions.cells import (
    get_cell,
    parse_exact_number,
    fits_integer,
    fits_price,
    parse_number,
)
from tallyline.functions.money import PRICE, null_to_zero, total
from tallyline.functions.text import first_matching_label, string_array_literal
from tallyline.schemas import HEADERS, INVOICE, ORDER
from tallyline.sources.tables import Sheets
from tallyline.workspace import materialize

# Row validation rules in evaluation order, mapping each rejection reason to its check.
ROW_RULES = {
    "INVOICE_NUMBER_VARIES": "one_invoice_number",
    "PO_NUMBER_VARIES": "one_po_number",
    "BAD_LINE_SEQUENCE": "lines_in_sequence",
    "DUPLICATE_ITEM": "items_unique",
    "QTY_NOT_INTEGER": "quantities_whole",
    "UNIT_PRICE_SCALE": "unit_prices_in_cents",
    "TOTAL_SCALE": "totals_in_cents",
    "OUT_OF_RANGE": "values_in_range",
    "TOTAL_MISMATCH": "totals_match",
    "MISSING_VALUE": "values_present",
}

_AMOUNTS = ["quantity", "unit_price", "total_price"]


def _sheet_order_window() -> WindowSpec:
    return Window.partitionBy("file_name").orderBy("row_idx")


def extract_named_cells(sheets: Sheets) -> DataFrame:
    """Extract each sheet row's cells into named string columns, with blanks as null.

    `document_id` is the document's own number: the PO Number of an order, or the Invoice Number.
    For an unrecognized header, `kind` is null and the rows are only usable for counting.
    """
    file_kinds = sheets.files.select(
        "file_name", checks.identify_document().alias("kind")
    )
    is_order = col("kind") == ORDER
    return sheets.rows.join(file_kinds, "file_name").select(
        "file_name",
        "kind",
        "row_idx",
        get_cell(1).alias("document_id"),
        when(is_order, get_cell(1)).otherwise(get_cell(2)).alias("purchase_order_id"),
        when(is_order, get_cell(2)).alias("po_line"),
        get_cell(3).alias("item_code"),
        get_cell(4).alias("description"),
        get_cell(5).alias("quantity"),
        get_cell(6).alias("unit_price"),
        get_cell(7).alias("total_price"),
    )


def _parse_cells(cells: DataFrame) -> DataFrame:
    numbered = cells.withColumn("position", row_number().over(_sheet_order_window()))
    return numbered.withColumns(
        {column: parse_number(column) for column in ("po_line", *_AMOUNTS)}
    )


def parse_rows(sheets: Sheets) -> DataFrame:
    """Parse the numeric columns of `extract_named_cells` and add each row's 1-based sheet `position`."""
    return _parse_cells(extract_named_cells(sheets))


def _rule_aggregates() -> dict[str, Column]:
    """Return one aggregate per rule over a sheet's `parse_rows` output. Each assumes earlier rules pass."""
    is_order = col("kind") == ORDER
    return {
        "one_invoice_number": is_order | checks.is_constant("document_id"),
        "one_po_number": checks.is_constant("purchase_order_id"),
        "lines_in_sequence": ~is_order | checks.is_line_sequence("po_line", "position"),
        "items_unique": checks.is_unique("item_code"),
        "quantities_whole": checks.is_integer("quantity"),
        "unit_prices_in_cents": checks.has_two_decimals("unit_price"),
        "totals_in_cents": checks.has_two_decimals("total_price"),
        "values_in_range": checks.in_range(*_AMOUNTS),
        "totals_match": checks.line_totals_match(*_AMOUNTS),
        "values_present": checks.all_rows_pass(
            isnotnull("item_code") & isnotnull("description")
        ),
    }


def run_document_checks(sheets: Sheets) -> DataFrame:
    """Evaluate every row rule independently for each non-empty order and invoice sheet.

    The range and totals checks are null when no row violates them but a cell is blank or non-numeric.
    """
    exact_columns = {
        f"exact_{column}": parse_exact_number(column) for column in _AMOUNTS
    }
    rules = _rule_aggregates() | {
        "values_in_range": checks.exactly_in_range(*exact_columns),
        "totals_match": checks.exact_totals_match(*exact_columns),
    }
    rows = _parse_cells(
        extract_named_cells(sheets)
        .filter("kind IS NOT NULL")
        .withColumns(exact_columns)
    )
    return rows.groupBy("file_name", "kind").agg(
        *[rule.alias(name) for name, rule in rules.items()]
    )


def _find_first_violations(parsed: DataFrame) -> DataFrame:
    """Return one row per non-empty sheet with its IDs, its total and the first violated rule as `reason`."""
    check_results = parsed.groupBy("file_name", "kind").agg(
        count("*").alias("line_count"),
        F.min("document_id").alias("document_id"),
        F.min("purchase_order_id").alias("purchase_order_id"),
        total(col("total_price.value").try_cast(PRICE)).alias("total_amount"),
        *[rule.alias(name) for name, rule in _rule_aggregates().items()],
    )
    violations = {reason: ~col(check) for reason, check in ROW_RULES.items()}
    return check_results.withColumn("reason", first_matching_label(violations))


def filter_by_kind(sheets: Sheets, kind: str) -> Sheets:
    """Return the sheets whose header matches the given document kind, regardless of file name."""
    return sheets._replace(
        files=sheets.files.filter(checks.identify_document() == kind)
    )


def validate(sheets: Sheets, kind: str) -> DataFrame:
    """Return the first row rule violated by each sheet of the given kind, or null if all rules pass."""
    return _find_first_violations(parse_rows(filter_by_kind(sheets, kind))).select(
        "file_name", "line_count", "reason"
    )


def validate_files(sheets: Sheets) -> DataFrame:
    """Return one row per file, with the first file-level or row-level violation as `reason`.

    A null `reason` means the document is valid. IDs and the total are populated only for valid documents.
    """
    return _validate_parsed_files(sheets.files, parse_rows(sheets))


def _validate_parsed_files(files: DataFrame, parsed: DataFrame) -> DataFrame:
    check_results = files.join(
        _find_first_violations(parsed).drop("kind"), "file_name", "left"
    )
    file_violation = first_matching_label(
        {
            "UNREADABLE": isnull("header"),
            "NO_DATA": ~checks.has_rows(),
            "BAD_FILE_NAME": ~checks.is_valid_file_name(),
            "UNKNOWN_HEADER": isnull("kind"),
        }
    )
    return (
        check_results.withColumn("kind", checks.identify_document())
        .withColumn("reason", coalesce(file_violation, "reason"))
        .select(
            "file_name",
            "arrived_at",
            "kind",
            "reason",
            null_to_zero("line_count").alias("line_count"),
            *[
                expr(f"if(reason IS NULL, {column}, NULL) AS {column}")
                for column in ("document_id", "purchase_order_id", "total_amount")
            ],
        )
    )


def cast_lines(sheets: Sheets) -> DataFrame:
    """Cast sheet rows to the store's types. The result is exact for valid documents, undefined otherwise."""
    return _cast_parsed_rows(parse_rows(sheets))


def validate_files_and_cast_lines(sheets: Sheets) -> tuple[DataFrame, DataFrame]:
    """Return the results of `validate_files` and `cast_lines`, reading and parsing the rows only once."""
    parsed = materialize(parse_rows(sheets))
    return _validate_parsed_files(sheets.files, parsed), _cast_parsed_rows(parsed)


def _cast_parsed_rows(parsed: DataFrame) -> DataFrame:
    return parsed.selectExpr(
        "file_name",
        "kind",
        "document_id",
        "purchase_order_id",
        "try_cast(po_line.value AS INT) AS po_line",
        "item_code",
        "description",
        "try_cast(quantity.value AS INT) AS quantity",
        f"try_cast(unit_price.value AS {PRICE}) AS unit_price",
        f"try_cast(total_price.value AS {PRICE}) AS total_price",
    )


def _number_defect_conditions(column: str, integer: bool) -> dict[str, Column]:
    return {
        "NOT_A_NUMBER": isnull(f"{column}.whole"),
        "FRACTION": ~col(f"{column}.whole" if integer else f"{column}.cents"),
        "OUT_OF_RANGE": ~(fits_integer(column) if integer else fits_price(column)),
    }


def _cell_defect_conditions() -> dict[str, dict[str, Column]]:
    """Return each column's defect conditions for non-blank cells, in evaluation order."""
    operands_valid = fits_integer("quantity") & fits_price("unit_price")
    total_matches = checks.total_matches(
        "quantity.value", "unit_price.value", "total_price.value"
    )
    return {
        "document_id": {"NUMBER_DIFFERS": expr("document_id != first_document_id")},
        "purchase_order_id": {
            "NUMBER_DIFFERS": expr("purchase_order_id != first_order_id")
        },
        "po_line": {
            **_number_defect_conditions("po_line", integer=True),
            "OUT_OF_SEQUENCE": expr("po_line.value != position"),
        },
        "item_code": {"REPEATED_ITEM": expr("occurrence > 1")},
        "description": {},
        "quantity": _number_defect_conditions("quantity", integer=True),
        "unit_price": _number_defect_conditions("unit_price", integer=False),
        "total_price": {
            **_number_defect_conditions("total_price", integer=False),
            "TOTAL_MISMATCH": operands_valid & ~total_matches,
        },
    }


def find_sheet_row_defects(sheets: Sheets) -> DataFrame:
    """Return every invalid cell in the order and invoice sheets, with its column header and first defect."""
    cumulative_window = _sheet_order_window().rowsBetween(Window.unboundedPreceding, 0)
    item_window = Window.partitionBy("file_name", "item_code").orderBy("row_idx")
    window_columns = {
        "first_document_id": first("document_id", ignorenulls=True).over(
            cumulative_window
        ),
        "first_order_id": first("purchase_order_id", ignorenulls=True).over(
            cumulative_window
        ),
        "occurrence": row_number().over(item_window),
    }
    rows = parse_rows(sheets).filter("kind IS NOT NULL").withColumns(window_columns)
    document_id_defect, order_id_defect, po_line_defect, *value_defects = [
        first_matching_label({"BLANK": isnull(column), **conditions})
        for column, conditions in _cell_defect_conditions().items()
    ]
    is_order = col("kind") == ORDER
    defects = array(
        document_id_defect,
        when(is_order, po_line_defect).otherwise(order_id_defect),
        *value_defects,
    )
    headers = when(is_order, string_array_literal(HEADERS[ORDER])).otherwise(
        string_array_literal(HEADERS[INVOICE])
    )
    return (
        rows.select(
            "file_name",
            "row_idx",
            "kind",
            posexplode(defects).alias("column", "defect"),
        )
        .filter("defect IS NOT NULL")
        .select(
            "file_name",
            "row_idx",
            get(headers, "column").alias("column_name"),
            "defect",
        )
    )
