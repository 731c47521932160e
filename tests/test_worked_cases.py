"""Hand-calculated test cases for each audit and analysis plan, covering ties and boundary conditions."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support.books import DEFAULT_DATE, DatasetBuilder, line
from tests.support.compare import to_multiset, running_plans

CENT = Decimal("0.01")
CASES = {}


def case(build):
    """Register a function that populates a dataset and returns the expected rows. Its name must match the plan name."""
    CASES[build.__name__] = build
    return build


def day(offset):
    return DEFAULT_DATE + timedelta(days=offset)


def items(codes, price="1"):
    return [line(code, 1, price) for code in codes]


@case
def unit_price_discrepancies(books):
    books.order("P", *items("ABC"))
    books.invoice(
        "I",
        "P",
        line("A", 3, "1.01"),
        line("B", 0, "0.99"),
        line("C", 5, "1"),
        line("X", 1, "9"),
    )
    return [
        ("I", "A", "P", 3, 1, 1 + CENT, CENT, 3 * CENT),
        ("I", "B", "P", 0, 1, 1 - CENT, -CENT, 0),
    ]


@case
def description_conflicts(books):
    books.order(
        "P", line("A", 1, "1", "hex bolt"), line("B", 1, "1", "é"), line("C", 1, "1")
    )
    for index, description in enumerate(["hex bolt", "Hex  bolt", " hex bolt"]):
        books.invoice(
            f"I{index}",
            "P",
            line("A", 1, "1", description),
            line("B", 1, "1", "É"),
            line("C", 1, "1"),
        )
    return [("P", "A", 3, 2, " hex bolt", True), ("P", "B", 1, 3, "É", False)]


@case
def running_billed_balance(books):
    books.order("P", line("A", 5, "1")).invoice(
        "I1", "P", line("A", -4, "1"), line("X", 1, "1"), at=day(1)
    )
    books.invoice("I9", "P", line("A", 3, "1")).invoice("I10", "P", line("A", 5, "1"))
    return [
        ("I10", "A", "P", 1, 5, 5, 0, 0),
        ("I9", "A", "P", 2, 3, 8, -3, 3),
        ("I1", "A", "P", 3, -4, 4, 1, -3),
    ]


@case
def invoice_match_verdicts(books):
    books.order("P", line("A", 2, "1")).invoice("1", "P", line("A", 2, "1")).invoice(
        "4", "P"
    )
    books.invoice("2", "P", line("A", 3, "2"), line("X", 1, "1")).invoice(
        "3", "P", line("A", -1, "1")
    )
    return [
        ("1", "P", 1, 2, 0, 0, 0, "MATCHED"),
        ("2", "P", 2, 7, 1, 1, 1, "HOLD"),
        ("3", "P", 1, -1, 0, 0, 0, "MATCHED"),
        ("4", "P", 0, 0, 0, 0, 0, "EMPTY"),
    ]


@case
def invoice_audit_sample(books):
    for index, price in enumerate(["49999.99", "-0.01", "0", "99999.99", "100000.01"]):
        books.invoice(f"I{index}", "P", line("A", 1, price))
    return [("I1", "P", CENT, 50_000, 1), ("I4", "P", 100_000 + CENT, 250_000, 2)]


@case
def duplicate_billing(books):
    books.invoice("B", "P", *items("XY")).invoice("A", "P", *items("YX")).invoice(
        "other order", "Q", *items("XY")
    )
    books.invoice("0", "P", line("X", 1, "1", "reworded"), *items("Y"), at=day(2.5))
    books.invoice("dearer", "P", *items("XY", "1.01")).invoice("empty", "P").invoice(
        "empty too", "P"
    )
    return [("B", "P", "A", 0, 2, 2), ("0", "P", "A", 2, 2, 2)]


@case
def near_duplicate_invoice_groups(books):
    for codes in ("ABCD", "BCDE", "CDEF", "ABXY", "MN", "MNO"):
        books.invoice(codes, "P", *items(codes), at=day(codes != "CDEF"))
    books.invoice("other order", "Q", *items("ABCD"))
    return [(codes, "P", "CDEF", 3, 4) for codes in ("ABCD", "BCDE", "CDEF")]


@case
def similar_orders(books):
    books.order("1", *items("ABCD")).order("2", *items("ABCDE"), at=day(30.9)).order(
        "3", *items("ABCD"), at=day(31)
    )
    books.order("unlike", *items("ABCX")).order("short", *items("ABC")).order(
        "short too", *items("ABC")
    )
    return [("1", "2", 4, 0.8, 30), ("2", "3", 4, 0.8, 1)]


@case
def mistyped_item_codes(books):
    books.order("P", *items(["AB-100", "AB-101"])).invoice(
        "I", "P", *items(["ab100", "AB-102", "AB-2", "--"])
    )
    books.invoice("J", "P", *items(["ab100", "BA-100", "AB-100"]))
    return [
        ("P", "ab100", "AB-100", 0, 2, 2),
        ("P", "AB-102", "AB-100", 1, 2, 1),
        ("P", "BA-100", "AB-100", 2, 1, 1),
    ]


@case
def misdirected_invoices(books):
    books.order("named", *items("AB")).order("too late", *items("AXY"), at=day(6))
    books.order("older", *items("AXY")).order("newer", *items("AXYZ"), at=day(1))
    books.order("dearer", *items("AXY", "2"), at=day(5))
    for codes in ("AXY", "ABXY", "QR"):
        books.invoice(codes, "named", *items(codes), at=day(5))
    return [("AXY", "named", 3, 2, 3, "newer", 3), ("QR", "named", 2, 2, 0, None, None)]


@case
def pair_leftover_lines(books):
    books.order("P", *items("AB", "100"), *items("C", "8"), *items("D", "0"))
    books.invoice(
        "I",
        "P",
        *items("W", "101"),
        *items("X", "125"),
        *items("Y", "10.01"),
        *items("Z", "0"),
    )
    return [("P", "A", "W", 100, 101, 1), ("P", "B", "X", 100, 125, 25)]


@case
def reports_as_issued(books):
    books.order("P", line("A", 2, "5")).invoice("I", "P", line("A", 2, "6")).invoice(
        "other", "Q", *items("A")
    )
    books.report(71, "P", "I", "other", "unknown").report(70, "P").report(
        72, "no lines"
    )
    return [
        (70, "P", 0, 10, 0, -10, 1, None),
        (71, "P", 1, 10, 12, 2, 0, 12),
        (72, "no lines", 0, 0, 0, 0, 0, None),
    ]


@case
def changes_since_last_report(books):
    books.order("P", line("A", 2, "1"), *items("BC")).invoice(
        "I", "P", *items("AC")
    ).invoice("J", "P", *items("ABX"))
    books.report(70, "P", "I", "J").report(71, "P", "I").invoice(
        "K", "never reported", *items("A")
    )
    return [
        ("P", "A", 71, 1, 2, 1, "Under-Invoiced", "Fully Matched"),
        ("P", "B", 71, None, 1, 1, "Not Invoiced", "Fully Matched"),
        ("P", "X", 71, None, 1, 1, "Item not in PO", "Item not in PO"),
    ]


@case
def stale_reports(books):
    books.order("never").order("fine").invoice("F", "fine").report(69, "fine", "F")
    books.order("P").invoice("I", "P").invoice("J", "P", at=day(2)).report(
        70, "P", "I", "J"
    ).report(71, "P", "I")
    return [("never", "NEVER_REPORTED", None, 0, day(0)), ("P", "STALE", 71, 1, day(2))]


@case
def report_link_gaps(books):
    books.invoice("same time", "P").invoice("linked", "P").invoice(
        "later", "P", at=day(1)
    )
    books.invoice("other", "Q", at=day(1)).report(
        70, "P", "linked", "later", "other", "unknown"
    )
    problems = {
        "same time": "MISSING_LINK",
        "later": "LATER_INVOICE",
        "other": "OTHER_ORDER",
    }
    return [
        (70, invoice, "P", problem)
        for invoice, problem in {**problems, "unknown": "UNKNOWN_INVOICE"}.items()
    ]


@case
def order_related_documents(books):
    books.order("P", *items("BA")).order("bare").invoice(
        "I", "P", *items("AXY")
    ).invoice("J", "P", at=day(3))
    books.report(70, "P", at=day(1)).report(71, "P", at=day(1)).report(72, "P")
    lines = [
        (line_number, *values) for line_number, values in enumerate(items("BA"), 1)
    ]
    return [("P", lines, 2, 3, day(3), 3, 71), ("bare", [], 0, 0, None, 0, None)]


@case
def nested_invoices(books):
    books.invoice("I", "unknown", *items("aB")).invoice("bare", "P").report(
        69, "P", "I", header=False
    )
    books.report(70, "P", "I", at=day(1)).report(72, "P", "I").report(71, "Q", "I")
    return [
        ("I", "unknown", day(0), items("Ba"), [71, 72, 70]),
        ("bare", "P", day(0), [], []),
    ]


@case
def control_totals(books):
    books.order("P", *items("AB")).invoice("I", "P", *items("AB"), line("X", -3, "1"))
    books.invoice("J", "unknown", *items("A")).invoice(
        "K", "P", *items("A"), at=day(-1e-6), header=False
    )
    march_totals = [
        ("RECONCILED", 2, 1, 2),
        ("UNORDERED", 1, 1, -3),
        ("NO_ORDER", 1, 1, 1),
    ]
    return [
        (date(2025, 2, 1), "NO_INVOICE", 1, 1, 1),
        *((date(2025, 3, 1), *row) for row in march_totals),
    ]


@case
def open_order_aging(books):
    order_ts = datetime(2025, 12, 2, 23)
    cutoff = datetime(2026, 1, 1)
    books.order("30", line("A", 5, "2"), *items("B"), at=order_ts).order(
        "31", *items("A"), at=datetime(2025, 12, 1)
    )
    books.invoice("I", "30", line("A", 2, "9"), line("B", 7, "1"), at=order_ts)
    books.invoice("too late", "31", *items("A"), at=cutoff).order(
        "too late", *items("A"), at=cutoff
    )
    return [("30", 1, 6, 30, "0-30", order_ts), ("31", 1, 1, 31, "31-60", None)]


@case
def month_end_open_value(books):
    books.order("P", line("A", 3, "2"), at=datetime(2025, 2, 28, 23, 59))
    for month, quantity in [(1, 1), (4, 2), (11, 4)]:
        books.invoice(
            f"I{month}",
            "P",
            line("A", quantity, "9"),
            *items("X"),
            at=datetime(2025, month, 1),
        )
    snapshots = (
        [(0, 0, 0, 0, 0)]
        + [(1, 0, 0, 4, 0)] * 2
        + [(0, 1, 0, 0, 0)] * 7
        + [(0, 0, 1, 0, 8)] * 2
    )
    month_ends = (
        date(2025 + month // 12, month % 12 + 1, 1) - timedelta(days=1)
        for month in range(1, 13)
    )
    return [
        (month_end, *snapshot) for month_end, snapshot in zip(month_ends, snapshots)
    ]


@case
def top_overbilled_items(books):
    codes = "ABCDEFGHIJKLMNOPQRSTU"
    books.order("P", *items(codes)).invoice("I", "P", *items(codes, "2"))
    books.order("Q", *items("AU")).invoice(
        "J", "Q", *items("A", "0"), *items("U", "1.01")
    )
    tied_rows = [
        (date(2025, 3, 1), code, rank, 1, 1) for rank, code in enumerate(codes[:19], 2)
    ]
    return [(date(2025, 3, 1), "U", 1, 1 + CENT, 2), *tied_rows]


@case
def item_price_history(books):
    for order_id, day_offset, price in [
        ("1", 0, "5"),
        ("2", 1, "5"),
        ("4", 2, "5"),
        ("3", 2, "0"),
    ]:
        books.order(order_id, line("A", 2, price), at=day(day_offset))
    return [
        ("A", 1, 5, day(0), day(2), 2, 4, None),
        ("A", 2, 0, day(2), day(2), 1, 2, -5),
        ("A", 3, 5, day(2), None, 1, 2, 5),
    ]


@case
def order_price_outliers(books):
    for price in ["0", "0.99", "1", "3", "4", "9", "9.01"]:
        books.order(price, line("A", 1, price))
    for price in ["1", "2", "3", "100"]:
        books.order(f"too few {price}", line("B", 1, price))
    return [(price, "A", Decimal(price), 3, 6) for price in ("0", "0.99", "9.01")]


@case
def item_code_families(books):
    books.order(
        "P",
        line("c", 1, "1", "Hex  bolt"),
        line("b", 1, "1", " hex bolt"),
        line("y", 1, "1", " "),
    )
    books.invoice(
        "I",
        "P",
        line("b", 1, "1", "screw"),
        line("a", 1, "1", "SCREW"),
        line("z", 1, "1", ""),
    )
    return [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("y", "y", 1), ("z", "z", 1)]


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    expected, runs = {}, []
    for name, build in CASES.items():
        expected[name] = build(books := DatasetBuilder())
        runs.append((name, books.save(tmp_path_factory.mktemp(name))))
    with running_plans(spark, runs) as futures:
        yield {name: (future, expected[name]) for (name, _), future in futures.items()}


@pytest.mark.parametrize("name", CASES)
def test_plan_returns_expected_rows(outcomes, name):
    future, expected = outcomes[name]
    assert future.result()[1] == to_multiset(expected)
