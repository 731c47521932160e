"""The data model: sheet layouts, table schemas and key constraints."""

from typing import NamedTuple

ORDER = "purchase_order"
INVOICE = "invoice"

# The header row that identifies each document kind, and the accepted file name prefixes.
HEADERS = {
    ORDER: [
        "PO Number",
        "PO Line",
        "Item Code",
        "Description",
        "Ordered Qty",
        "Unit Price",
        "Total Amount",
    ],
    INVOICE: [
        "Invoice Number",
        "PO Number",
        "Item Code",
        "Description",
        "Invoiced Qty",
        "Unit Price",
        "Total Amount",
    ],
}
NAME_PREFIXES = {ORDER: "PurchaseOrder", INVOICE: "Invoice"}

ORDER_ITEM_KEY = ["purchase_order_id", "item_code"]
LINE_VALUE_COLUMNS = ["description", "quantity", "unit_price", "total_price"]

_LINE_VALUES_DDL = "description string, quantity int, unit_price decimal(10,2), total_price decimal(10,2)"
_TIMESTAMPS_DDL = "created_at timestamp_ntz, updated_at timestamp_ntz"

# Listed in dependency order: parent tables before child tables.
LEDGER_SCHEMAS = {
    "purchase_order": "id string, created_at timestamp_ntz",
    "purchase_order_line_item": (
        "id bigint, purchase_order_id string, purchase_order_line_number int, item_code string, "
        f"{_LINE_VALUES_DDL}, {_TIMESTAMPS_DDL}"
    ),
    "invoice": "id string, purchase_order_id string, created_at timestamp_ntz",
    "invoice_line_item": f"id bigint, invoice_id string, item_code string, {_LINE_VALUES_DDL}, {_TIMESTAMPS_DDL}",
    "report": "id bigint, purchase_order_id string, created_at timestamp_ntz",
    "report_invoice": "id bigint, report_id bigint, invoice_id string",
}

SCHEMAS = {
    **LEDGER_SCHEMAS,
    "inbox_workbooks": "file_name string, arrived_at timestamp_ntz, content binary",
    "sheet_files": "file_name string, arrived_at timestamp_ntz, header array<string>",
    "sheet_rows": "file_name string, row_idx int, cells array<string>",
    "line_updates": (
        f"change_id bigint, line_kind string, line_id bigint, changed_at timestamp_ntz, {_LINE_VALUES_DDL}"
    ),
    "delete_requests": (
        "request_id bigint, requested_at timestamp_ntz, purchase_order_id string, invoice_id string, "
        "report_id bigint"
    ),
    "report_requests": "request_id bigint, requested_at timestamp_ntz, purchase_order_id string",
}


class ForeignKey(NamedTuple):
    """A foreign key from `child.column` to `parent.id`."""

    child: str
    column: str
    parent: str


# The foreign key from each document kind's line table to its header table.
LINE_TABLES = {
    ORDER: ForeignKey(
        "purchase_order_line_item", "purchase_order_id", "purchase_order"
    ),
    INVOICE: ForeignKey("invoice_line_item", "invoice_id", "invoice"),
}

FOREIGN_KEYS = [
    *LINE_TABLES.values(),
    ForeignKey("invoice", "purchase_order_id", "purchase_order"),
    ForeignKey("report", "purchase_order_id", "purchase_order"),
    ForeignKey("report_invoice", "report_id", "report"),
    ForeignKey("report_invoice", "invoice_id", "invoice"),
]

# Unique constraints for each table, in addition to the primary key `id`.
UNIQUE_KEYS = {
    "purchase_order_line_item": [
        ["purchase_order_id", "purchase_order_line_number"],
        ORDER_ITEM_KEY,
    ],
    "invoice_line_item": [["invoice_id", "item_code"]],
    "report_invoice": [["report_id", "invoice_id"]],
}

# The lookup column of each store table. Files are sorted by this column to enable data skipping.
LOOKUP_COLUMNS = {
    "purchase_order": "id",
    "purchase_order_line_item": "purchase_order_id",
    "invoice": "purchase_order_id",
    "invoice_line_item": "invoice_id",
    "report": "purchase_order_id",
    "report_invoice": "report_id",
    "applied_update": "line_id",
    "billed_balance": "purchase_order_id",
    "consumed_file": "file_name",
    "due_report": "purchase_order_id",
    "held_line": "invoice_id",
    "live_reconciliation": "purchase_order_id",
    "order_billing": "purchase_order_id",
    "seen_invoice": "invoice_id",
    "unbilled_order": "purchase_order_id",
    "update_log": "change_id",
    "waiting_line": "file_name",
}

# Tables grouped by dependency level. Foreign keys only reference tables in earlier levels.
TABLE_DEPENDENCY_LEVELS = [
    ["purchase_order"],
    ["purchase_order_line_item", "invoice", "report"],
    ["invoice_line_item", "report_invoice"],
]


def get_foreign_keys(table: str) -> list[ForeignKey]:
    """Return the foreign keys defined on `table`."""
    return [key for key in FOREIGN_KEYS if key.child == table]
