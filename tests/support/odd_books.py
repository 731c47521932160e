"""Generate random synthetic datasets that cover the edge cases the schemas allow.

Values are drawn from small pools, so ties, duplicates, orphaned foreign keys and near matches are common.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support.books import DatasetBuilder, invoice_sheet, line, order_sheet
from tests.support.xlsx import build_workbook

ITEMS = [
    "AB-100",
    "AB-101",
    "ab100",
    "AB-1",
    "007",
    "7",
    "FREIGHT",
    "é-1",
    "Ａ",
    "😀",
    "--",
    " ",
    "ZZ-9",
]
DESCRIPTIONS = [
    "bolt",
    "Bolt",
    " bolt  ",
    'say "hi", <b>&',
    "two\r\nlines",
    "É",
    "é",
    "",
    " ",
    "--",
    "_x0041_",
]
QUANTITIES = [1, 1, 2, 3, 5, 0, -1]
PRICES = ["1.00", "1.00", "1.10", "1.25", "4.00", "0.00", "-2.00", "30000.00"]
EDGE_CASE_CELLS = [
    None,
    "",
    " ",
    "2.0",
    "1.5",
    "1.005",
    " 7 ",
    "+5.",
    "120E-1",
    "3000000000",
    "1e8",
    "ten",
    "1\n",
]
TIMES = [
    datetime(2024, 12, 31, 23, 59, 59, 999999),
    datetime(2025, 1, 23, 2, 30),
    datetime(2025, 2, 7),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 10),
    datetime(2025, 9, 1),
    datetime(2025, 10, 1),
    datetime(2025, 11, 17),
    datetime(2025, 11, 30, 23, 59, 59, 999999),
    datetime(2025, 12, 1),
    datetime(2026, 1, 1),
]
ARRIVALS = [
    datetime(2026, 1, day, hour) for day in (3, 10, 11, 21, 30) for hour in (0, 23)
]
HOT_ORDER = "HOT"
ORDERS = [
    HOT_ORDER,
    "p1",
    "P1 ",
    "A/10",
    "A/9",
    "Nº 1",
    "😀",
    "Ａ",
    *(f"P{i}" for i in range(40)),
]


def _random_lines(rng, line_counts, wordings=DESCRIPTIONS):
    def pick_description(item):
        return (
            rng.choice(wordings) if rng.random() < 0.3 and item in ITEMS[:7] else None
        )

    items = rng.sample(ITEMS[: rng.choice([6, len(ITEMS)])], rng.choice(line_counts))
    return [
        line(item, rng.choice(QUANTITIES), rng.choice(PRICES), pick_description(item))
        for item in items
    ]


def _random_order_id(rng):
    return HOT_ORDER if rng.random() < 0.35 else rng.choice([*ORDERS, "GONE"])


def _add_store(builder, rng):
    lines_by_order = {
        doc_id: _random_lines(rng, [0, 1, 4, 5, 5, 6]) for doc_id in ORDERS
    }
    lines_by_order[HOT_ORDER] = _random_lines(rng, [6])
    for doc_id, lines in lines_by_order.items():
        builder.order(
            doc_id, *lines, at=rng.choice(TIMES), header=doc_id not in ("P2", "P3")
        )
    builder.add(
        "purchase_order_line_item",
        -5,
        "P4",
        1,
        *line("ODD", 2, "1", total="3"),
        TIMES[0],
        TIMES[0],
    )

    invoices = {}
    for doc_id in ["P1", "A/10", "A/9", "😀", "Ａ", *(f"I{i}" for i in range(160))]:
        order_id, lines = _random_order_id(rng), _random_lines(rng, [0, 1, 2, 3, 4, 5])
        if invoices and rng.random() < 0.3:
            order_id, copied_lines = rng.choice(list(invoices.values()))
            lines = list(
                {v[0]: v for v in copied_lines + lines[: rng.randrange(2)]}.values()
            )
        elif rng.random() < 0.3:
            lines = lines_by_order.get(order_id, [])[rng.randrange(3) :]
        invoices[doc_id] = order_id, lines
        builder.invoice(
            doc_id, order_id, *lines, at=rng.choice(TIMES), header=rng.random() < 0.95
        )

    for doc_id in range(70):
        order_id = _random_order_id(rng)
        linked_invoice_ids = [
            i
            for i, (invoice_order_id, _) in invoices.items()
            if rng.random() < (0.8 if invoice_order_id == order_id else 0.005)
        ]
        builder.report(
            doc_id,
            order_id,
            *linked_invoice_ids,
            at=rng.choice(TIMES),
            header=doc_id < 67,
        )


def _random_sheet(rng):
    order_id = rng.choice(
        [HOT_ORDER, "P2", "P5", "p5 ", "NEVER", *(f"N{i}" for i in range(12))]
    )
    lines = _random_lines(rng, [0, 1, 1, 2, 2, 3, 4], wordings=DESCRIPTIONS[:7])
    if rng.random() < 0.3 and order_id not in ("NEVER", "p5 "):
        rows = order_sheet(order_id, *lines)
    else:
        rows = invoice_sheet(
            rng.choice(["I1", "I2", *(f"N{i}" for i in range(40))]), order_id, *lines
        )
    while lines and rng.random() < 0.35:
        rng.choice(rows[1:])[rng.randrange(7)] = rng.choice(EDGE_CASE_CELLS)
    if lines and rng.random() < 0.1:
        rows.insert(1, rng.choice([[], rows[-1], rows[-1][:4]]))
    if rng.random() < 0.12:
        header = rows[0]
        reformatted_header = [f" {label.upper()}" for label in header]
        rows[0] = rng.choice(
            [
                None,
                [],
                header[::-1],
                [*header, None],
                header[1:],
                reformatted_header,
                [None],
            ]
        )
    return rows


def _add_inboxes(builder, rng):
    for file_index in range(200):
        file_name = f"{rng.choice(['Invoice'] * 6 + ['PurchaseOrder'] * 4 + ['invoice'])} {file_index}.xlsx"
        rows = _random_sheet(rng)
        arrived_at = rng.choice(ARRIVALS)
        builder.sheet(file_name, rows, at=arrived_at, step=rng.choice([1, 1, 3]))
        content = (
            b"no workbook"
            if rows[0] is None
            else build_workbook(rows, shared=file_index % 2 == 0)
        )
        builder.add("inbox_workbooks", file_name, arrived_at, content)
    builder.add("sheet_rows", "no such file", 1, ["x"])


def _add_feeds(builder, rng):
    def deliver_at_least_once(table_name, *row):
        for _ in range(rng.choice([1, 1, 2])):
            builder.add(table_name, *row)

    for event_id in range(300):
        _, *values = line(
            "", rng.choice(QUANTITIES), rng.choice(PRICES), rng.choice(DESCRIPTIONS)
        )
        if rng.random() < 0.2:
            field_index, value = rng.choice(
                [(0, None), (1, None), (2, None), (3, None), (3, Decimal(7))]
            )
            values[field_index] = value
        doc_type = rng.choice(["purchase_order", "invoice"] * 5 + ["Invoice"])
        target = (
            ("purchase_order", 1)
            if rng.random() < 0.3
            else (doc_type, rng.randrange(500))
        )
        event_time = rng.choice(TIMES) + timedelta(
            days=rng.choice([0, rng.randrange(400)])
        )
        deliver_at_least_once("line_updates", event_id, *target, event_time, *values)
    for event_id in range(25):
        targets = [rng.choice(ORDERS[1:]), f"I{rng.randrange(170)}", rng.randrange(72)]
        delete_keys = [target if rng.random() < 0.5 else None for target in targets]
        deliver_at_least_once(
            "delete_requests", event_id, rng.choice(ARRIVALS), *delete_keys
        )
    for event_id in range(120):
        delay = timedelta(
            seconds=300 * rng.randrange(60), microseconds=rng.choice([0, 0, 1])
        )
        order_id = rng.choice([None, *[_random_order_id(rng)] * 9])
        deliver_at_least_once(
            "report_requests", event_id, ARRIVALS[0] + delay, order_id
        )


def generate_edge_case_dataset(seed):
    builder = DatasetBuilder()
    rng = random.Random(seed)
    _add_store(builder, rng)
    _add_inboxes(builder, rng)
    _add_feeds(builder, rng)
    for rows in builder.tables.values():
        rng.shuffle(rows)
    return builder


def with_duplicate_keys(builder):
    """Duplicate some order line items, with different quantities and prices, and some report-invoice links."""
    for (
        _,
        order_id,
        line_number,
        item_code,
        *_,
        created_at,
        updated_at,
    ) in builder.tables["purchase_order_line_item"][::6]:
        values = (
            order_id,
            100 + line_number,
            *line(item_code, 2, "1.05"),
            created_at,
            updated_at,
        )
        builder.add("purchase_order_line_item", next(builder.ids), *values)
    for _, *link in builder.tables["report_invoice"][::6]:
        builder.add("report_invoice", next(builder.ids), *link)
    return builder
