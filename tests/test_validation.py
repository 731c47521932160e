"""Tests for validating individual sheets. Invalid cell values are synthetic."""

import re
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyline.functions.cells import parse_number
from tallyline.operators import validation
from tallyline.schemas import HEADERS, ORDER
from tallyline.sources.tables import read_sheets
from tests.support.books import DatasetBuilder, invoice_sheet, line, order_sheet

BOLT = line("BOLT", 10, "5")
NUT = line("NUT", 5, "5")


def single_line_order_sheet(po_number, quantity, price, total):
    return order_sheet(po_number, ("BOLT", "bolt", quantity, price, total))


CASES = {
    "one line": (order_sheet("A", BOLT), None),
    "ten lines from zero": (
        order_sheet("B", *(line(f"I{i}", i, i) for i in range(10))),
        None,
    ),
    "a total that floats get wrong": (
        single_line_order_sheet("C", 3, "1.10", "3.30"),
        None,
    ),
    "a credit": (single_line_order_sheet("D", -2, "5.00", "-10.00"), None),
    "unusual notation": (single_line_order_sheet("E", " 120E-1 ", "+.500", "6."), None),
    "the limits": (
        single_line_order_sheet("F", -(2**31), "0", "-0e99999999999999999999"),
        None,
    ),
    "the highest price": (
        single_line_order_sheet("G", 1, "99999999.99", "99999999.99"),
        None,
    ),
    "an invoice of this run's order": (invoice_sheet("A", "A", BOLT), None),
    "no header": ([None], "UNREADABLE"),
    "only a header": (order_sheet("H"), "NO_DATA"),
    "swapped columns": ([HEADERS[ORDER][::-1], ["x"]], "UNKNOWN_HEADER"),
    "one more column": ([[*HEADERS[ORDER], None], ["x"]], "UNKNOWN_HEADER"),
    "two invoices": (
        [*invoice_sheet("1", "A", BOLT), ["2", "B", *NUT]],
        "INVOICE_NUMBER_VARIES",
    ),
    "a blank row": ([*order_sheet("H", BOLT), [], ["H", 2, *NUT]], "PO_NUMBER_VARIES"),
    "a repeated line number": (
        [*order_sheet("H", BOLT), ["H", 1, *NUT]],
        "BAD_LINE_SEQUENCE",
    ),
    "lines out of order": (
        [HEADERS[ORDER], ["H", 2, *NUT], ["H", 1, *BOLT]],
        "BAD_LINE_SEQUENCE",
    ),
    "a repeated ordered item": (order_sheet("H", BOLT, BOLT), "DUPLICATE_ITEM"),
    "a repeated billed item": (
        invoice_sheet("3", "A", BOLT, line("BOLT", 5, "5")),
        "DUPLICATE_ITEM",
    ),
    "two blank items": (
        order_sheet("H", line(None, 1, "1"), line("", 1, "1")),
        "DUPLICATE_ITEM",
    ),
    "a word": (single_line_order_sheet("H", "ten", 1, 10), "QTY_NOT_INTEGER"),
    "a tiny fraction": (
        single_line_order_sheet("H", "1." + "0" * 60 + "1", 1, 1),
        "QTY_NOT_INTEGER",
    ),
    "half a cent": (
        single_line_order_sheet("H", 2, "1.005", "2.01"),
        "UNIT_PRICE_SCALE",
    ),
    "almost nothing": (single_line_order_sheet("H", 0, 1, "1e-400"), "TOTAL_SCALE"),
    "too many": (single_line_order_sheet("H", 2**31, 0, 0), "OUT_OF_RANGE"),
    "far too dear": (single_line_order_sheet("H", 1, "1e400", "1e400"), "OUT_OF_RANGE"),
    "a wrong ordered total": (single_line_order_sheet("H", 1, 2, 3), "TOTAL_MISMATCH"),
    "a wrong billed total": (
        invoice_sheet("4", "A", line("BOLT", 1, "2", total="3")),
        "TOTAL_MISMATCH",
    ),
    "no description": (order_sheet("H", line("BOLT", 1, "1", "")), "MISSING_VALUE"),
    "an invoice of a rejected order": (invoice_sheet("5", "H", BOLT), "UNKNOWN_PO"),
    "a stored order": (order_sheet("STORED", BOLT), "DUPLICATE_DOCUMENT"),
}


SINGLE_VIOLATION_CASES = [
    ("one_invoice_number", [*invoice_sheet("1", "A", BOLT), ["2", "A", *NUT]]),
    ("one_po_number", [*order_sheet("A", BOLT), ["B", 2, *NUT]]),
    ("lines_in_sequence", [*order_sheet("A", BOLT), ["A", 3, *NUT]]),
    ("items_unique", order_sheet("A", BOLT, BOLT)),
    ("quantities_whole", single_line_order_sheet("A", "1.5", "2.00", "3.00")),
    (
        "quantities_whole",
        single_line_order_sheet("A", "-2147483647.5", "0.02", "-42949672.95"),
    ),
    ("unit_prices_in_cents", single_line_order_sheet("A", 2, "1.005", "2.01")),
    ("values_in_range", single_line_order_sheet("A", 2**31, 0, 0)),
    ("values_in_range", single_line_order_sheet("A", -5, "2e400", "-1e401")),
    ("values_in_range", single_line_order_sheet("A", 1, "100000000", "1E8")),
    ("totals_match", single_line_order_sheet("A", 1, 2, 3)),
    ("totals_match", single_line_order_sheet("A", 1, 2, 20)),
    ("totals_match", single_line_order_sheet("A", -1, 2, 2)),
    ("values_present", order_sheet("A", line("BOLT", 1, "1", ""))),
    # An integer quantity times a whole-cent price gives a whole-cent total, so totals_in_cents cannot fail on its own.
    ("totals_in_cents totals_match", single_line_order_sheet("A", 1, 1, "1.001")),
    (
        "totals_in_cents unit_prices_in_cents",
        single_line_order_sheet("A", 1, "1.001", "1.001"),
    ),
]


def test_each_rule_is_evaluated_independently(spark, tmp_path):
    builder = DatasetBuilder().sheet("word", single_line_order_sheet("A", "ten", 1, 10))
    builder.sheet(
        "word and wrong",
        [
            *single_line_order_sheet("A", "ten", 1, 10),
            ["A", 2, "NUT", "nut", 1, "1e9", 3],
        ],
    )
    for case_index, (_, rows) in enumerate(SINGLE_VIOLATION_CASES):
        builder.sheet(str(case_index), rows)
    results = (
        validation.run_document_checks(read_sheets(spark, builder.save(tmp_path)))
        .drop("kind")
        .collect()
    )
    violations = {
        row.file_name: {
            rule: row[rule] for rule in validation.ROW_RULES.values() if not row[rule]
        }
        for row in results
    }
    assert violations.pop("word") == {
        "quantities_whole": False,
        "values_in_range": None,
        "totals_match": None,
    }
    assert list(violations.pop("word and wrong").values()) == [False] * 3
    assert violations == {
        str(i): dict.fromkeys(rules.split(), False)
        for i, (rules, _) in enumerate(SINGLE_VIOLATION_CASES)
    }


def parse_exact_number(text):
    if not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text):
        return None, None, None
    value = Fraction(text)
    is_whole_cents = (value * 100).denominator == 1
    return (
        value.denominator == 1,
        is_whole_cents,
        value if is_whole_cents and abs(value) < 10**12 else None,
    )


NUMBER_LIKE = st.one_of(
    st.from_regex(
        r" ?[+-]?[0019]{0,15}\.?[005]{0,4}0{0,40}([eE][+-]?[0-9]{1,2})? ?",
        fullmatch=True,
    ),
    st.text("019.e+- ,\n\t٣", max_size=5),
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(NUMBER_LIKE, min_size=50, max_size=50))
def test_parse_number_matches_exact_arithmetic(spark, texts):
    cells_df = spark.createDataFrame(
        [(text,) for text in texts], "text string"
    ).coalesce(1)
    for text, parsed in cells_df.select("text", parse_number("text")).collect():
        assert tuple(parsed) == parse_exact_number(text), text
